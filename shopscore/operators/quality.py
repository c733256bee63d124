"""Data-quality checks that return the violating rows with a ``check_name``.

They restate relational constraints (NOT NULL, UNIQUE / PRIMARY KEY, CHECK,
FOREIGN KEY, DEFAULT) as queries over data that is already stored.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _any_null(keys: Sequence[str]) -> Column:
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def _tag(df: DataFrame, name: str) -> DataFrame:
    return df.select(F.lit(name).alias("check_name"), *df.columns)


def dq_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows with a null in any of ``columns``."""
    return _tag(df.where(_any_null(columns)), "not_null")


def dq_unique(df: DataFrame, keys: Sequence[str], primary: bool = False) -> DataFrame:
    """Rows whose key occurs more than once (every copy is reported).

    A UNIQUE key allows nulls (null keys never collide); a primary key
    (``primary=True``) also reports rows with a null key part.
    """
    keys = list(keys)
    dup = (df.where(~_any_null(keys))
           .groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).drop("_n"))
    cond = [df[k].eqNullSafe(dup[k]) for k in keys]
    found = df.join(dup, cond, "left_semi")
    if primary:
        found = found.unionByName(df.where(_any_null(keys)))
    return _tag(found, "primary_key" if primary else "unique")


def dq_check(df: DataFrame, condition: Column, name: str = "check") -> DataFrame:
    """Rows where ``condition`` is false; a null result passes, as in SQL CHECK constraints."""
    return _tag(df.where(~F.coalesce(condition, F.lit(True))), name)


def dq_foreign_key(df: DataFrame, parent: DataFrame, keys: Sequence[str],
                   parent_keys: Sequence[str] | None = None) -> DataFrame:
    """Rows whose non-null key has no matching parent row."""
    keys = list(keys)
    pkeys = list(parent_keys or keys)
    p = parent.select(*[F.col(pk).alias(k) for pk, k in zip(pkeys, keys)]).distinct()
    present = df.where(~_any_null(keys))
    return _tag(present.join(p, keys, "left_anti"), "foreign_key")


def dq_default(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Fill missing values with column defaults (``DEFAULT`` on read)."""
    return df.select(*[F.coalesce(F.col(c), F.lit(defaults[c])).alias(c) if c in defaults else F.col(c)
                       for c in df.columns])
