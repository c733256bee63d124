"""Box summaries, least-squares fits and quantile scores as grouped aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscore.session import cut_lineage


def box_summary(df: DataFrame, by: Sequence[str], value: str, approx_accuracy: int | None = None,
                with_mean: bool = False, many_values: bool = False) -> DataFrame:
    """Five-number summary, count and outlier count of ``value`` per group.

    Quartiles are linearly interpolated percentiles (exact by default). The
    outlier count needs the fences, so the per-group summary is joined back
    to the rows and counted in a second aggregation; AQE broadcasts the
    summary when its measured size is small. Rows with a null value are left out.
    ``with_mean`` adds the mean after the count. ``many_values`` is for amounts
    and other values without a bound on their number per group: the rows are
    then written once and ranked by a distributed sort.
    """
    mean = ["mean"] if with_mean else []
    rows = df.where(F.col(value).isNotNull())
    if many_values:
        rows = cut_lineage(rows.select(*by, value))
        quartiles = exact_percentiles(rows, value, [0.25, 0.5, 0.75], by, "_quartiles").select(
            *[F.col(b).alias(f"_q{i}") for i, b in enumerate(by)], "_quartiles")
        qs = F.any_value("_quartiles")
    elif approx_accuracy:
        qs = F.percentile_approx(value, [0.25, 0.5, 0.75], approx_accuracy)
    else:
        qs = F.percentile(value, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    ranked = rows if not many_values else rows.join(
        quartiles, [F.col(b).eqNullSafe(F.col(f"_q{i}")) for i, b in enumerate(by)])
    summary = ranked.groupBy(*by).agg(
        F.count(value).alias("n"), F.avg(value).alias("mean"), F.min(value).cast("double").alias("min"),
        qs.alias("_q"), F.max(value).cast("double").alias("max"),
    ).select(*by, "n", *mean, "min", F.col("_q")[0].cast("double").alias("q1"),
             F.col("_q")[1].cast("double").alias("median"),
             F.col("_q")[2].cast("double").alias("q3"), "max")
    fences = summary.select(*[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)],
                            (F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).alias("_lo"),
                            (F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))).alias("_hi"))
    # Null-safe key equality: a null group is a group of its own.
    cond = [rows[b].eqNullSafe(fences[f"_k{i}"]) for i, b in enumerate(by)]
    outliers = (rows.join(fences, cond, "inner")
                .groupBy(*[F.col(f"_k{i}") for i in range(len(by))])
                .agg(F.count_if((F.col(value) < F.col("_lo")) | (F.col(value) > F.col("_hi"))).alias("outliers")))
    back = [summary[b].eqNullSafe(outliers[f"_k{i}"]) for i, b in enumerate(by)]
    out = summary.join(outliers, back, "left")
    return out.select(*[summary[b] for b in by], "n", *mean, "min", "q1", "median", "q3", "max",
                      F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"))


def least_squares(y: str | Column, x: str | Column) -> list[Column]:
    """Aggregates for ``y = intercept + slope * x`` and its r squared.

    Null when x has no spread (fewer than two distinct values).
    """
    yc = F.col(y) if isinstance(y, str) else y
    xc = F.col(x) if isinstance(x, str) else x
    return [F.regr_slope(yc, xc).alias("slope"), F.regr_intercept(yc, xc).alias("intercept"),
            F.regr_r2(yc, xc).alias("r2")]


def quintile_edges(df: DataFrame, value: str, name: str) -> Column:
    """Aggregate giving the 20/40/60/80 % linearly interpolated percentiles."""
    return F.percentile(value, F.array(*[F.lit(p) for p in (0.2, 0.4, 0.6, 0.8)])).alias(name)


def quintile_score(value: Column, edges: Column) -> Column:
    """1 + number of edges strictly below the value (pandas qcut labels 1..5)."""
    return (F.lit(1) + sum((value > edges[i]).cast("int") for i in range(4))).cast("int")


def exact_percentiles(df: DataFrame, value: str, probs: Sequence[float], by: Sequence[str] = (),
                      name: str = "quantiles") -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per group, exact and scale-safe.

    Spark's exact ``percentile`` keeps every distinct value of a group in one
    task's memory. Here equal values are counted first, so that a frequent one
    is a single row, and the counts are summed up along a distributed sort.
    Every value then covers a range of places in its group, and the two places
    around each percentile are picked by an aggregate. Returns ``by`` plus
    ``name`` (array of doubles in ``probs`` order) and ``_n`` (non-null count).
    """
    spark = df.sparkSession
    order = [*by, "_v"]
    counts = df.where(F.col(value).isNotNull()).groupBy(*by, F.col(value).cast("double").alias("_v")).agg(
        F.count(F.lit(1)).alias("_c"))
    # Both passes below must see the same slices, so they are written once.
    sliced = cut_lineage(counts.repartitionByRange(int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
                         .withColumn("_slice", F.spark_partition_id()))
    before = Window.orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sliced.groupBy("_slice").agg(F.sum("_c").alias("_s")).select(
        "_slice", F.coalesce(F.sum("_s").over(before), F.lit(0)).alias("_off"))
    inside = Window.partitionBy("_slice").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    # One row per slice: safe to broadcast.
    placed = sliced.withColumn("_end", F.sum("_c").over(inside)).join(F.broadcast(offsets), "_slice").withColumn(
        "_end", F.col("_end") + F.col("_off")).withColumn("_start", F.col("_end") - F.col("_c"))
    groups = placed.groupBy(*by).agg(F.min("_start").alias("_first"), F.sum("_c").alias("_n")).select(
        *[F.col(b).alias(f"_k{i}") for i, b in enumerate(by)], "_first", "_n")
    same = [F.col(b).eqNullSafe(F.col(f"_k{i}")) for i, b in enumerate(by)]
    placed = placed.join(groups, same) if by else placed.crossJoin(F.broadcast(groups))  # one row without groups

    def at(place: Column) -> Column:
        place = F.col("_first") + place
        return F.max(F.when((F.col("_start") <= place) & (place < F.col("_end")), F.col("_v")))

    picks, values = [], []
    for i, p in enumerate(probs):
        exact = F.lit(float(p)) * (F.col("_n") - 1)
        picks += [at(F.floor(exact)).alias(f"_lo{i}"), at(F.ceil(exact)).alias(f"_hi{i}")]
        values.append(F.col(f"_lo{i}") + (exact - F.floor(exact)) * (F.col(f"_hi{i}") - F.col(f"_lo{i}")))
    return placed.groupBy(*by, "_n").agg(*picks).select(*by, "_n", F.array(*values).alias(name))
