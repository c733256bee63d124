"""Order streams: daily and month-to-date revenue, trailing order velocity and threshold alerts.

Order lines arrive in ``ingested_at`` order. A line is late when its
order_date is more than ``late_days`` before the greatest order_date of the
lines that arrived before it; late lines are not counted, and per
transaction only the latest-arriving counted version counts.

Each micro-batch flags its late lines against the greatest order_date of
earlier batches plus a distributed prefix maximum inside the batch
(:func:`~shopscore.operators.ranking.prefix_max_before`) and appends the others
to its folder of a log. Then it writes by how much it changes each day's totals:
the new versions of its transactions count in, the versions that they replace
count out. Results are sums of these changes, a few rows per day and batch. A
replayed batch writes the same log and the same changes again. Velocity windows
and alerts are emitted once their days can no longer receive counted lines
(older than the running maximum minus ``late_days``) and at the end of input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscore.functions.text import text_number
from shopscore.operators.dedup import latest_version
from shopscore.operators.ranking import prefix_max_before
from shopscore.session import cut_lineage
from shopscore.sources.sinks import path_exists
from shopscore.streaming.common import job_folders, read_table_stream
from shopscore.sources.tables import SCHEMAS
from shopscore.streaming.sinks import append_batch

ORDER_COLUMNS = ["transaction_id", "order_date", "final_amount_inr", "delivery_days", "return_status",
                 "ingested_at"]
#: Totals kept per order date; all of them can be added up and taken back.
DAY_SUMS = {"revenue": "double", "lines": "long", "delivery_days": "double", "deliveries": "long", "returned": "long",
            "settled_lines": "long"}


def flag_late(rows: DataFrame, prior_max, late_days: int) -> DataFrame:
    """Add ``newest_before``, the max order_date of earlier arrivals, and ``late``: more than ``late_days`` before it."""
    flagged = prefix_max_before(rows, [F.col("ingested_at"), F.col("transaction_id")], "order_date", "newest_before")
    if prior_max is not None:
        flagged = flagged.withColumn("newest_before", F.greatest("newest_before", F.lit(prior_max).cast("date")))
    return flagged.withColumn("late", F.coalesce(F.datediff("newest_before", "order_date") > late_days, F.lit(False)))


def counted_from_log(log: DataFrame) -> DataFrame:
    """Latest-arriving counted version of each transaction."""
    return latest_version(log, ["transaction_id"], "ingested_at")


def settled_from_log(log: DataFrame, late_days: int) -> DataFrame:
    """Counted version of each transaction where days older than ``late_days`` lose no line either.

    Once the version counted so far lies on such a day, it stays, and all later versions are left out.
    """
    arrivals = Window.partitionBy("transaction_id").orderBy("ingested_at")
    closed = F.coalesce(F.datediff("newest_before", F.lag("order_date").over(arrivals)) > late_days, F.lit(False))
    rows = log.withColumn("_closed", closed).withColumn("_closed", F.max("_closed").over(arrivals))
    return counted_from_log(rows.where(~F.col("_closed")).drop("_closed"))


def day_totals(log: DataFrame, late_days: int) -> DataFrame:
    """Totals per order date of the lines in ``log``, by the counted and by the settled (``settled_lines``) versions."""
    def add(rows: DataFrame, **values: Column) -> DataFrame:
        return rows.select("order_date", *[values.get(c, F.lit(0)).cast(t).alias(c) for c, t in DAY_SUMS.items()])

    days = text_number("delivery_days")
    counted = add(counted_from_log(log), revenue=F.col("final_amount_inr"), lines=F.lit(1),
                  delivery_days=F.coalesce(days, F.lit(0)), deliveries=days.isNotNull().cast("int"),
                  returned=F.coalesce(F.col("return_status") == "Returned", F.lit(False)).cast("int"))
    settled = add(settled_from_log(log, late_days), settled_lines=F.lit(1))
    return _add_up(counted.unionByName(settled))


def _add_up(changes: DataFrame) -> DataFrame:
    return changes.groupBy("order_date").agg(*[F.sum(c).alias(c) for c in DAY_SUMS])


def daily_revenue(days: DataFrame) -> DataFrame:
    """Revenue and lines per order date with month-to-date revenue, from day totals."""
    # At most 31 days per month partition.
    w = Window.partitionBy(F.trunc("order_date", "month")).orderBy("order_date").rowsBetween(
        Window.unboundedPreceding, 0)
    return days.where("lines > 0").select("order_date", "revenue", "lines", F.sum("revenue").over(w).alias("month_to_date"))


def order_velocity(days: DataFrame, length: int = 7) -> DataFrame:
    """Lines in every window of ``length`` days that holds a settled line, and lines per day, from day totals."""
    starts = days.where("settled_lines > 0").select(
        F.explode(F.sequence(F.date_sub("order_date", length - 1), F.col("order_date"))).alias("window_start"),
        "settled_lines")
    win = starts.groupBy("window_start").agg(F.sum("settled_lines").alias("lines"))
    return win.select("window_start", F.date_add("window_start", length).alias("window_end"), "lines",
                      (F.col("lines") / float(length)).alias("orders_per_day"))


def order_alerts(days: DataFrame, late_days_alert: float = 5, return_pct_alert: float = 8) -> DataFrame:
    """One row per (order_date, alert) whose day breaches the delivery or return threshold, from day totals."""
    per = days.where("lines > 0").select(
        "order_date", F.try_divide("delivery_days", "deliveries").alias("_d"),
        (F.col("returned") / F.col("lines") * 100.0).alias("_r"))
    logistics = per.where(F.col("_d") > late_days_alert).select("order_date", F.lit("logistics").alias("alert"),
                                                               F.col("_d").alias("value"))
    quality = per.where(F.col("_r") > return_pct_alert).select("order_date", F.lit("quality").alias("alert"),
                                                               F.col("_r").alias("value"))
    return logistics.unionByName(quality)


#: Added to an output's folder for rows that later input may still change.
OPEN_SUFFIX = "_open"


class OrderStreamStore:
    """Folders of one order stream: counted-line log, changes per day and emitted outputs."""

    def __init__(self, root: str, late_days: int = 180, emit: bool = True):
        self.root = root.rstrip("/")
        self.late_days = late_days
        self.emit = emit
        self.log_dir = self.root + "/log"
        self.days_dir = self.root + "/days"
        self.windows_dir = self.root + "/emitted_windows"
        self.alerts_dir = self.root + "/emitted_alerts"

    def log(self, spark: SparkSession) -> DataFrame:
        """Lines that were not late when they arrived, with the batch that brought them."""
        rows = _read_if_exists(spark, self.log_dir)
        if rows is None:
            rows = spark.createDataFrame([], SCHEMAS["retail_txn"]).withColumn("newest_before", F.col("order_date")).withColumn(
                "batch_id", F.lit(0))
        return rows.select(*ORDER_COLUMNS, "newest_before", "batch_id")

    def days(self, spark: SparkSession) -> DataFrame:
        """Totals per order date: the sum of all batches' changes."""
        changes = _read_if_exists(spark, self.days_dir)
        return day_totals(self.log(spark), self.late_days) if changes is None else _add_up(changes)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Take in one micro-batch."""
        if batch.isEmpty():
            return
        spark = batch.sparkSession
        earlier = _read_if_exists(spark, self.days_dir)
        prior = None if earlier is None else earlier.where(F.col("batch_id") < batch_id).agg(F.max("newest")).first()[0]
        flagged = flag_late(batch.select(*ORDER_COLUMNS), prior, self.late_days)
        append_batch(flagged.where(~F.col("late")).drop("late"), batch_id, self.log_dir)
        own = self.log(spark).where(F.col("batch_id") == batch_id)
        newest = own.agg(F.max("order_date")).first()[0]
        newest = max((d for d in (prior, newest) if d is not None), default=None)
        append_batch(self._changes(spark, batch_id).withColumn("newest", F.lit(newest).cast("date")), batch_id, self.days_dir)
        # Days become final only when the running maximum moves.
        if self.emit and newest is not None and (prior is None or newest > prior):
            self._emit_final(spark, batch_id, newest - dt.timedelta(days=self.late_days))

    def _changes(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """What a batch adds to each day's totals; only its own transactions leave the scan of the log."""
        log = self.log(spark).where(F.col("batch_id") <= batch_id)
        own = log.where(F.col("batch_id") == batch_id).select("transaction_id").distinct()
        versions = cut_lineage(log.join(own, "transaction_id", "left_semi"))
        before = day_totals(versions.where(F.col("batch_id") < batch_id), self.late_days)
        return _add_up(day_totals(versions, self.late_days).unionByName(
            before.select("order_date", *[(-F.col(c)).alias(c) for c in DAY_SUMS])))

    def _emit_final(self, spark: SparkSession, tag: int | None, final_before) -> None:
        """Emit windows and alerts of days before ``final_before`` that no earlier batch has emitted.

        With ``final_before`` None, those that can still change go to a folder
        of their own, which every run replaces.
        """
        days = self.days(spark)
        windows, alerts = order_velocity(days), order_alerts(days)
        if final_before is not None:
            windows = windows.where(F.col("window_end") <= F.lit(final_before))
            alerts = alerts.where(F.col("order_date") < F.lit(final_before))
        for out, df, keys in ((self.windows_dir, windows, ["window_start"]),
                              (self.alerts_dir, alerts, ["order_date", "alert"])):
            done = _read_if_exists(spark, out)
            if done is not None:
                # A replayed batch writes its own folder again, so only earlier batches count as done.
                earlier = done if tag is None else done.where(F.col("batch_id") != tag)
                df = df.join(earlier.select(*keys), keys, "left_anti")
            if final_before is None:
                df.write.mode("overwrite").parquet(out + OPEN_SUFFIX)
            else:
                append_batch(df, tag, out)

    def finish(self, spark: SparkSession) -> None:
        """After the input ends: show the windows and alerts that later input may still change."""
        if not self.emit:
            return
        self._emit_final(spark, None, None)

    def emitted_windows(self, spark: SparkSession) -> DataFrame:
        return self._emitted(spark, self.windows_dir, ["window_start"], order_velocity)

    def emitted_alerts(self, spark: SparkSession) -> DataFrame:
        return self._emitted(spark, self.alerts_dir, ["order_date", "alert"], order_alerts)

    def _emitted(self, spark: SparkSession, out: str, keys: list[str], compute) -> DataFrame:
        """Final rows, and the open ones of the last run that have not become final since."""
        final, still_open = _read_if_exists(spark, out), _read_if_exists(spark, out + OPEN_SUFFIX)
        if final is None:
            return compute(self.days(spark)) if still_open is None else still_open
        final = final.drop("batch_id")
        return final if still_open is None else final.unionByName(
            still_open.join(final.select(*keys), keys, "left_anti"))


def _read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    return spark.read.parquet(path) if path_exists(spark, path) else None


def start_order_stream(orders: DataFrame, store: OrderStreamStore, checkpoint_dir: str,
                       available_now: bool = True) -> StreamingQuery:
    """Run the order stream into ``store`` (see the module notes)."""
    writer = (orders.writeStream.option("checkpointLocation", checkpoint_dir)
              .foreachBatch(store.process))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _run(spark: SparkSession, base_dir: str, name: str, emit: bool = True) -> OrderStreamStore:
    out, ckpt = job_folders(spark, name)
    store = OrderStreamStore(out, emit=emit)
    q = start_order_stream(read_table_stream(spark, base_dir, "retail_txn"), store, ckpt)
    q.awaitTermination()
    store.finish(spark)
    return store


def stream_daily_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``retail_txn`` under ``base_dir`` and return daily and month-to-date revenue."""
    store = _run(spark, base_dir, "daily_revenue", emit=False)
    return daily_revenue(store.days(spark))


def stream_order_velocity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``retail_txn`` under ``base_dir`` and return the emitted seven-day windows."""
    store = _run(spark, base_dir, "order_velocity")
    return store.emitted_windows(spark).select("window_start", "window_end", "lines", "orders_per_day")


def stream_alerts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``retail_txn`` under ``base_dir`` and return the alerts delivered to the alert sink."""
    store = _run(spark, base_dir, "alerts")
    return store.emitted_alerts(spark).select("order_date", "alert", "value")


# Reference SQL (DuckDB dialect): the late-line rule as a running maximum over arrival order,
# then the latest counted version per transaction.
COUNTED_CTE = """arrived AS (SELECT *, max(order_date) OVER (ORDER BY ingested_at, transaction_id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) before FROM retail_txn),
counted AS (SELECT * FROM arrived WHERE before IS NULL OR date_diff('day', order_date, before) <= 180
            QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1)"""

STREAM_DAILY_REVENUE_SQL = f"""WITH {COUNTED_CTE},
per AS (SELECT order_date, sum(final_amount_inr) revenue, count(*) lines FROM counted GROUP BY 1)
SELECT *, sum(revenue) OVER (PARTITION BY date_trunc('month', order_date) ORDER BY order_date) month_to_date FROM per"""

STREAM_ORDER_VELOCITY_SQL = f"""WITH {COUNTED_CTE},
steps AS (SELECT *, coalesce(date_diff('day', lag(order_date) OVER v, before) > 180, false) closed FROM arrived
          WHERE before IS NULL OR date_diff('day', order_date, before) <= 180
          WINDOW v AS (PARTITION BY transaction_id ORDER BY ingested_at)),
settled AS (SELECT * FROM (SELECT *, max(closed) OVER (PARTITION BY transaction_id ORDER BY ingested_at) gone FROM steps)
            WHERE NOT gone QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1),
per AS (SELECT order_date, count(*) n FROM settled GROUP BY 1),
w AS (SELECT CAST(order_date - INTERVAL (k) DAY AS DATE) window_start, n FROM per, range(0, 7) t(k))
SELECT window_start, CAST(window_start + INTERVAL 7 DAY AS DATE) window_end, CAST(sum(n) AS BIGINT) lines,
       sum(n) / 7 orders_per_day FROM w GROUP BY 1"""

STREAM_ALERTS_SQL = f"""WITH {COUNTED_CTE},
per AS (SELECT order_date,
               avg(CASE WHEN regexp_full_match(trim(delivery_days), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
                        THEN CAST(trim(delivery_days) AS DOUBLE) END) d,
               count(*) FILTER (WHERE return_status = 'Returned') / count(*) * 100 r FROM counted GROUP BY 1)
SELECT order_date, 'logistics' alert, d AS value FROM per WHERE d > 5
UNION ALL SELECT order_date, 'quality', r FROM per WHERE r > 8"""
