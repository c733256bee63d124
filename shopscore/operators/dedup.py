"""Keep one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Keep the first row per ``keys`` under ``order`` (e.g. newest first).

    Written as ``row_number() = 1`` so that Spark plans a partial group limit
    before the shuffle: each map task keeps only its best row per key, so a
    key repeated many times (a hot key) does not move all its copies.
    Columns not used downstream are pruned before the shuffle.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_pick", F.row_number().over(w)).where(F.col("_pick") == 1).drop("_pick")


def first_n_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int,
                    number_col: str) -> DataFrame:
    """Number rows per key under ``order`` and keep the first ``n``.

    The filter on the row number turns into a partial per-task limit ahead of
    the shuffle, so a key holding a large share of all rows ships at most
    ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(number_col, F.row_number().over(w)).where(F.col(number_col) <= n)


def latest_version(df: DataFrame, keys: Sequence[str], version: str) -> DataFrame:
    """Keep each key's row with the greatest ``version`` (rows tied on key and version must be copies).

    Planned as a hash aggregate of ``max_by(column, version)`` per column:
    it combines per task before the shuffle (a hot key ships one partial row
    per task), needs no sort, and columns a query does not use are pruned
    out of the aggregate. A null value in the newest row is kept as null.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys and c != version]
    agg = df.groupBy(*keys).agg(*[F.max_by(c, version).alias(c) for c in rest], F.max(version).alias(version))
    return agg.select(*df.columns)
