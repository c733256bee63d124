"""Cases in which rows were once at risk: late polls, replays, new formats, unknown headers, null keys."""

import datetime as dt

from pyspark.sql import functions as F

from shopscore.operators.quality import dq_unique
from shopscore.plans.retail.operations import payment_mix
from shopscore.plans.sports.careers import career_stats_wide
from shopscore.sources.tables import SCHEMAS
from shopscore.streaming.matches import store_new_polls
from shopscore.streaming.orders import OrderStreamStore, settled_from_log


def _orders(spark, first_day, days):
    start = dt.date(2024, 1, 1) + dt.timedelta(days=first_day)
    rows = [(f"t{first_day + i}", start + dt.timedelta(days=i), dt.datetime(2025, 1, 1) + dt.timedelta(hours=first_day + i))
            for i in range(days)]
    names = ["transaction_id", "order_date", "ingested_at"]
    found = spark.createDataFrame(rows, "transaction_id string, order_date date, ingested_at timestamp")
    schema = SCHEMAS["retail_txn"]
    return found.select(*[F.col(f.name) if f.name in names else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in schema])


def test_replayed_batch_keeps_its_windows(spark, scratch):
    store = OrderStreamStore(scratch + "/s", late_days=5)
    store.process(_orders(spark, 0, 30), 0)
    before = store.emitted_windows(spark).count()
    store._emit_final(spark, 0, dt.date(2024, 1, 25))
    assert before > 0 and store.emitted_windows(spark).count() == before


def test_open_windows_are_renewed_by_the_next_run(spark, scratch):
    store = OrderStreamStore(scratch + "/s", late_days=5)
    for batch, first in enumerate((0, 20)):
        store.process(_orders(spark, first, 20), batch)
        store.finish(spark)
    lines = {r["window_start"]: r["lines"] for r in store.emitted_windows(spark).collect()}
    assert lines[dt.date(2024, 1, 18)] == 7 and sum(lines.values()) == 7 * 40


def test_late_first_poll_is_stored_once(spark, scratch):
    start = dt.datetime(2025, 1, 1, 12)
    polls = [(i, start - dt.timedelta(hours=5 * (i == 4))) for i in (1, 2, 3, 4, 5)]
    for batch, rows in enumerate((polls[:3], polls[2:], polls[3:])):
        store_new_polls(spark.createDataFrame(rows, "snapshot_id long, ts timestamp"), batch, scratch + "/p")
    assert sorted(r[0] for r in spark.read.parquet(scratch + "/p").select("snapshot_id").collect()) == [1, 2, 3, 4, 5]


def test_new_career_format_gets_a_column(spark):
    long = spark.createDataFrame([(1, "A", "batting", "Runs", f, 10.0) for f in ("Test", "Hundred")],
                                 "player_id long, player_name string, kind string, stat string, format string, value double")
    assert career_stats_wide(long).first()["Hundred"] == 10.0


def test_repeated_null_keys_are_reported_once(spark):
    assert dq_unique(spark.createDataFrame([(None,), (None,), (1,)], "k long"), ["k"], primary=True).count() == 2


def test_payment_mix_without_any_method(spark, sf0001):
    lines = spark.read.parquet(sf0001 + "/retail_txn.parquet").withColumn("payment_method", F.lit(None).cast("string"))
    assert payment_mix(lines).count() == 1


def test_days_older_than_the_bound_lose_no_line_to_a_new_version(spark, scratch):
    """The re-sent line moves to a new date only while its old day is still open."""
    day = dt.date(2024, 1, 1)
    rows = [("a", 0, 1), ("b", 0, 2), ("b", 3, 3), ("c", 9, 4), ("a", 9, 5)]
    batch = spark.createDataFrame(
        [(t, day + dt.timedelta(d), 1.0, "1", None, dt.datetime(2024, 2, at)) for t, d, at in rows],
        "transaction_id string, order_date date, final_amount_inr double, delivery_days string, return_status string, "
        "ingested_at timestamp")
    store = OrderStreamStore(scratch + "/s", late_days=5)
    store.process(batch.where("transaction_id != 'a' or day(ingested_at) = 1"), 0)
    store.process(batch.where("transaction_id = 'a' and day(ingested_at) = 5"), 1)
    settled = settled_from_log(store.log(spark), 5)
    assert {(r[0], (r[1] - day).days) for r in settled.collect()} == {("a", 0), ("b", 3), ("c", 9)}
