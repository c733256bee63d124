"""Live match streams: newest status per match, deduplicated polls, and the matches table.

Status and feed streams keep, per key, the maximum of a struct whose first
fields are the ordering (poll time, or fetch time then document position) in
Spark's state store, and upsert the changed keys into a keyed table with
each micro-batch. An older poll or document never wins: the state keeps the
maximum, and the sink compares the same ordering before replacing a row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopscore.plans.sports.feed import flatten_entries, match_entries
from shopscore.sources.sinks import merge_documents, path_exists, read_documents
from shopscore.streaming.common import job_folders, read_table_stream
from shopscore.streaming.sinks import append_batch, read_appended
from shopscore.sources.tables import SCHEMAS

STATUS_ORDER = ["ts", "snapshot_id"]
FEED_ORDER = ["fetched_at", "feed_id", "tm_pos", "sm_pos", "m_pos"]


def latest_status_updates(snapshots: DataFrame, watermark: str | None = None) -> DataFrame:
    """Per match, the poll with the greatest (ts, snapshot_id) seen so far (update-mode aggregate)."""
    if watermark:
        snapshots = snapshots.withWatermark("ts", watermark)
    agg = snapshots.groupBy("match_id").agg(F.max(F.struct(*STATUS_ORDER, "state", "status")).alias("v"))
    return agg.select("match_id", "v.ts", "v.state", "v.status", "v.snapshot_id")


def start_latest_status(snapshots: DataFrame, table_dir: str, checkpoint_dir: str,
                        available_now: bool = True, watermark: str | None = None) -> StreamingQuery:
    """Keep a keyed latest-status table up to date from a stream of polls."""
    updates = latest_status_updates(snapshots, watermark)
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, _: merge_documents(df, table_dir, "match_id", STATUS_ORDER)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def store_new_polls(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Append the batch's polls that no earlier batch has stored, however late they arrive.

    Repeats of a poll carry its time, so only stored polls from the batch's own
    span of time are compared. A replayed batch writes its folder again.
    """
    spark = batch.sparkSession
    polls = batch.dropDuplicates(["snapshot_id"])
    if path_exists(spark, table_dir):
        time = F.unix_micros("ts")
        first, last = batch.agg(F.min(time), F.max(time)).first()
        stored = spark.read.parquet(table_dir).where(
            (F.col("batch_id") != batch_id) & F.col("ts").between(
                F.timestamp_micros(F.lit(first).cast("long")), F.timestamp_micros(F.lit(last).cast("long"))))
        polls = polls.join(stored.select("snapshot_id"), "snapshot_id", "left_anti").select(*batch.columns)
    append_batch(polls, batch_id, table_dir)


def start_dedup_snapshots(snapshots: DataFrame, table_dir: str, checkpoint_dir: str,
                          available_now: bool = True) -> StreamingQuery:
    """Append each distinct poll once."""
    writer = (snapshots.writeStream.outputMode("append").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, bid: store_new_polls(df, bid, table_dir)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def feed_match_updates(feed: DataFrame) -> DataFrame:
    """Per match, the entry of the newest document seen so far (update-mode aggregate)."""
    rows = flatten_entries(match_entries(feed))
    agg = rows.groupBy("match_id").agg(
        F.max(F.struct(*FEED_ORDER, "state", "status", "start_time", "team1", "team2")).alias("v"))
    return agg.select("match_id", *[F.col(f"v.{c}").alias(c) for c in FEED_ORDER],
                      "v.state", "v.status", "v.start_time", "v.team1", "v.team2")


def start_match_feed(feed: DataFrame, table_dir: str, checkpoint_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Upsert feed documents arriving as files into the matches table by match_id, newest wins."""
    updates = feed_match_updates(feed)
    writer = (updates.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
              .foreachBatch(lambda df, _: merge_documents(df, table_dir, "match_id", FEED_ORDER)))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def updates_schema(spark: SparkSession, fn, table: str = "match_snapshots"):
    """Schema of a keyed stream table (the update frame built over an empty batch)."""
    return fn(spark.createDataFrame([], SCHEMAS[table])).schema


def _current_or_empty(spark: SparkSession, table_dir: str, schema) -> DataFrame:
    """The keyed table, or an empty frame when no micro-batch had rows yet."""
    current = read_documents(spark, table_dir)
    return current if current is not None else spark.createDataFrame([], schema)


STATUS_COLUMNS = ["match_id", "ts", "state", "status", "snapshot_id"]
MATCH_STREAM_COLUMNS = ["match_id", "state", "status", "start_time", "team1", "team2", "fetched_at"]


def stream_latest_status_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``match_snapshots`` under ``base_dir`` into a latest-status table and return it."""
    out, ckpt = job_folders(spark, "latest_status")
    q = start_latest_status(read_table_stream(spark, base_dir, "match_snapshots"),
                            out, ckpt)
    q.awaitTermination()
    return _current_or_empty(spark, out, updates_schema(spark, latest_status_updates)).select(*STATUS_COLUMNS)


def stream_dedup_snapshots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``match_snapshots`` under ``base_dir`` through deduplication and return the stored polls."""
    out, ckpt = job_folders(spark, "dedup_snapshots")
    q = start_dedup_snapshots(read_table_stream(spark, base_dir, "match_snapshots"),
                              out, ckpt)
    q.awaitTermination()
    if not path_exists(spark, out):
        return spark.createDataFrame([], SCHEMAS["match_snapshots"])
    return read_appended(spark, out, SCHEMAS["match_snapshots"]).select(*SCHEMAS["match_snapshots"].fieldNames())


def stream_match_feed_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream ``match_feed`` documents under ``base_dir`` into the matches table and return it."""
    out, ckpt = job_folders(spark, "match_feed")
    q = start_match_feed(read_table_stream(spark, base_dir, "match_feed"), out, ckpt)
    q.awaitTermination()
    return _current_or_empty(spark, out, updates_schema(spark, feed_match_updates, "match_feed")).select(
        *MATCH_STREAM_COLUMNS)


# Reference SQL (DuckDB dialect): what each stream's table holds once all input has arrived.
STREAM_LATEST_STATUS_SQL = """
SELECT match_id, ts, state, status, snapshot_id FROM match_snapshots
QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY ts DESC, snapshot_id DESC) = 1"""

STREAM_DEDUP_SNAPSHOTS_SQL = """
SELECT snapshot_id, match_id, ts, state, status FROM match_snapshots
QUALIFY row_number() OVER (PARTITION BY snapshot_id ORDER BY ts) = 1"""


def _feed_sql() -> str:
    from shopscore.plans.sports.feed import MATCHES_CTE

    return f"WITH {MATCHES_CTE}\nSELECT match_id, state, status, start_time, team1, team2, fetched_at FROM matches"


STREAM_MATCH_FEED_SQL = _feed_sql()
