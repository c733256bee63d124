"""Top-k with an explicit, deterministic order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int | None, order: Sequence[Column], rank_col: str = "rank",
          by: Sequence[str] = ()) -> DataFrame:
    """Rank rows 1..n by ``order`` (optionally within ``by``) and keep ranks <= k.

    ``order`` must end in a unique key so ties are broken the same way on
    every run. With a limit, Spark keeps only the best k rows per task before
    moving rows to the final ranking task.
    """
    w = Window.partitionBy(*by).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        ranked = ranked.where(F.col(rank_col) <= k)
    return ranked


def global_rank(df: DataFrame, order: Sequence[Column | str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Number all rows 1..n along a total order without a single-task window.

    Rows are range-partitioned on ``order`` (balanced even when one value is
    very frequent, as long as the order ends in a unique key), sorted inside
    each partition, and given a per-partition position. Partition sizes (one
    row per partition) give each partition's offset. The ranked frame is
    checkpointed to the session's checkpoint folder so that both passes see
    the same partitioning and a lost executor cannot renumber rows.
    """
    from shopscore.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
               .withColumn("_mid", F.monotonically_increasing_id()))
    ordered = ordered.checkpoint(eager=True)
    ordered = ordered.select("*", F.shiftright("_mid", 33).alias("_part"),
                             F.col("_mid").bitwiseAND(F.lit((1 << 33) - 1)).alias("_local"))
    sizes = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: bounded by the partition count, safe to broadcast.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_off"))
    ranked = ordered.join(F.broadcast(offsets), "_part")
    return ranked.withColumn(rank_col, F.col("_off") + F.col("_local") + 1).drop("_mid", "_part", "_local", "_off")


def prefix_max_before(df: DataFrame, order: Sequence[Column | str], value: str, out: str,
                      partitions: int | None = None) -> DataFrame:
    """For each row, the maximum of ``value`` over all rows strictly before it in ``order``.

    Rows are range-partitioned on ``order`` (balanced by sampling), so each
    partition holds a contiguous slice of the order. Inside a partition a
    window over the slice gives the running maximum; the maxima of earlier
    partitions (one row per partition) supply the rest. The slice assignment
    is checkpointed so both passes agree.
    """
    from shopscore.session import checkpoint_root

    spark = df.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sliced = df.repartitionByRange(n, *order).withColumn("_slice", F.spark_partition_id())
    sliced = sliced.checkpoint(eager=True)
    inside = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = sliced.withColumn("_lb", F.max(value).over(inside))
    tops = sliced.groupBy("_slice").agg(F.max(value).alias("_top"))
    earlier = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tops.select("_slice", F.max("_top").over(earlier).alias("_ob"))
    # One row per slice: bounded by the partition count.
    joined = local.join(F.broadcast(offsets), "_slice", "left")
    return joined.withColumn(out, F.greatest("_lb", "_ob")).drop("_slice", "_lb", "_ob")
