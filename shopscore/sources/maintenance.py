"""Row-level table maintenance expressed as DataFrame transformations.

Each function returns the table's next version as a DataFrame; write it with
:func:`shopscore.sources.sinks.write_version` so readers switch atomically.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert_rows(target: DataFrame, changes: DataFrame, keys: Sequence[str],
                order: Sequence[Column] | None = None) -> DataFrame:
    """Insert new keys and replace the non-key columns of existing keys with the changes.

    ``changes`` may hold several rows per key; with ``order`` the first row
    under that order wins, otherwise keys must be unique in ``changes``.
    Columns missing from ``changes`` keep the target's values.
    """
    keys = list(keys)
    if order:
        from shopscore.operators.dedup import latest_per_key

        changes = latest_per_key(changes, keys, list(order))
    cols = target.columns
    supplied = [c for c in cols if c in changes.columns and c not in keys]
    ch = changes.select(*keys, *[F.col(c).alias(f"_new_{c}") for c in supplied]).withColumn("_hit", F.lit(True))
    j = target.withColumn("_old", F.lit(True)).join(ch, keys, "full")
    out = [F.col(k) for k in keys]
    for c in cols:
        if c in keys:
            continue
        if c in supplied:
            out.append(F.when(F.col("_hit").isNotNull(), F.col(f"_new_{c}")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return j.select(*out).select(*cols)


def update_where(target: DataFrame, condition: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns on the rows matching ``condition`` (``UPDATE ... SET ... WHERE``); others unchanged."""
    hit = F.coalesce(condition, F.lit(False))
    return target.select(*[F.when(hit, assignments[c]).otherwise(F.col(c)).alias(c) if c in assignments
                           else F.col(c) for c in target.columns])


def delete_rows(target: DataFrame, keys_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Remove the rows whose key appears in ``keys_df``."""
    return target.join(keys_df.select(*keys).distinct(), list(keys), "left_anti")


def insert_valid_rows(target: DataFrame, rows: DataFrame, key: str) -> DataFrame:
    """Append rows that carry a key (rows with a null key, such as header rows, are skipped)."""
    return target.unionByName(rows.where(F.col(key).isNotNull()).select(*target.columns))


def describe_columns(df: DataFrame) -> DataFrame:
    """The frame's columns as rows: position, name, type and nullability."""
    rows = [(i + 1, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")
