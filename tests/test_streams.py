"""Streams equal their batch answers when input arrives over several micro-batches and after a restart."""

import datetime as dt
import os

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from shopscore.operators.dedup import latest_per_key
from shopscore.plans.sports.feed import current_matches
from shopscore.sources.sinks import merge_documents, read_documents
from shopscore.sources.tables import SCHEMAS, read_table
from shopscore.streaming import matches, orders
from shopscore.streaming.common import read_landed_stream
from shopscore.streaming.sinks import read_appended


def _land(spark, df, folder, parts, order, ascending=True):
    """Write a table as ``parts`` files in arrival order (files are picked up in name order)."""
    os.makedirs(folder, exist_ok=True)
    pdf = df.toPandas().sort_values(order, kind="stable", ascending=ascending).reset_index(drop=True)
    chunks = np.array_split(np.arange(len(pdf)), parts)
    for i, idx in enumerate(chunks):
        part = spark.createDataFrame(pdf.iloc[idx], schema=df.schema) if len(idx) else spark.createDataFrame([], df.schema)
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"_tmp{i}"))
        src = [f for f in os.listdir(os.path.join(folder, f"_tmp{i}")) if f.endswith(".parquet")][0]
        os.rename(os.path.join(folder, f"_tmp{i}", src), os.path.join(folder, f"part-{i:03d}.parquet"))
    return folder


def _set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_latest_status_over_batches_and_restart(spark, sf001, scratch):
    snaps = read_table(spark, sf001, "match_snapshots")
    land = _land(spark, snaps.limit(600), os.path.join(scratch, "land"), 3, ["snapshot_id"])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    src = read_landed_stream(spark, land, "match_snapshots", max_files_per_trigger=1)
    matches.start_latest_status(src, out, ckpt).awaitTermination()
    # More polls land; the restarted query resumes from its checkpoint.
    rest = snaps.subtract(snaps.limit(600))
    _land(spark, rest, os.path.join(scratch, "more"), 1, ["snapshot_id"])
    os.rename(os.path.join(scratch, "more", "part-000.parquet"), os.path.join(land, "part-100.parquet"))
    src = read_landed_stream(spark, land, "match_snapshots", max_files_per_trigger=1)
    matches.start_latest_status(src, out, ckpt).awaitTermination()
    want = latest_per_key(snaps, ["match_id"], [F.col("ts").desc(), F.col("snapshot_id").desc()])
    cols = matches.STATUS_COLUMNS
    assert _set(read_documents(spark, out), cols) == _set(want, cols)


def test_dedup_snapshots_stores_each_poll_once(spark, sf001, scratch):
    snaps = read_table(spark, sf001, "match_snapshots")
    land = _land(spark, snaps, os.path.join(scratch, "land"), 4, ["ts"])
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    matches.start_dedup_snapshots(read_landed_stream(spark, land, "match_snapshots", max_files_per_trigger=1),
                                  out, ckpt).awaitTermination()
    stored = read_appended(spark, out, SCHEMAS["match_snapshots"])
    assert stored.count() == stored.select("snapshot_id").distinct().count() == snaps.select(
        "snapshot_id").distinct().count()


def test_match_feed_stream_equals_batch(spark, sf001, scratch):
    docs = read_table(spark, sf001, "match_feed")
    # Reverse arrival order: older documents arrive last and must not overwrite newer ones.
    land = _land(spark, docs, os.path.join(scratch, "land"), 3, ["fetched_at", "feed_id"], ascending=False)
    out, ckpt = os.path.join(scratch, "out"), os.path.join(scratch, "ckpt")
    matches.start_match_feed(read_landed_stream(spark, land, "match_feed", max_files_per_trigger=1),
                             out, ckpt).awaitTermination()
    cols = matches.MATCH_STREAM_COLUMNS
    assert _set(read_documents(spark, out), cols) == _set(current_matches(docs), cols)


def _batch_counted(pdf, late_days=180):
    """Brute force: walk rows in arrival order, flag late ones, keep the latest non-late version per id."""
    pdf = pdf.sort_values(["ingested_at", "transaction_id"], kind="stable")
    best = None
    kept = {}
    for row in pdf.itertuples(index=False):
        late = best is not None and (best - row.order_date).days > late_days
        if not late:
            prev = kept.get(row.transaction_id)
            if prev is None or row.ingested_at >= prev.ingested_at:
                kept[row.transaction_id] = row
        best = row.order_date if best is None else max(best, row.order_date)
    return pd.DataFrame(list(kept.values()))


def test_order_streams_equal_brute_force(spark, sf001, scratch):
    raw = read_table(spark, sf001, "retail_txn")
    land = _land(spark, raw, os.path.join(scratch, "land"), 4, ["ingested_at", "transaction_id"])
    store = orders.OrderStreamStore(os.path.join(scratch, "store"))
    q = orders.start_order_stream(read_landed_stream(spark, land, "retail_txn", max_files_per_trigger=1),
                                  store, os.path.join(scratch, "ckpt"))
    q.awaitTermination()
    store.finish(spark)
    counted = _batch_counted(raw.select(*orders.ORDER_COLUMNS).toPandas())
    want_daily = counted.groupby("order_date").agg(revenue=("final_amount_inr", "sum"),
                                                    lines=("transaction_id", "count"))
    got_daily = {r["order_date"]: (r["revenue"], r["lines"]) for r in
                 orders.daily_revenue(store.days(spark)).collect()}
    assert set(got_daily) == set(want_daily.index)
    for d, row in want_daily.iterrows():
        assert np.isclose(got_daily[d][0], row["revenue"]) and got_daily[d][1] == row["lines"]
    windows = store.emitted_windows(spark)
    assert windows.count() == windows.select("window_start").distinct().count()
    days = pd.to_datetime(counted["order_date"])
    starts = {(d - pd.Timedelta(days=k)).date() for d in days for k in range(7)}
    got_w = {r["window_start"]: r["lines"] for r in windows.collect()}
    assert set(got_w) == starts
    some = sorted(starts)[len(starts) // 2]
    assert got_w[some] == int(((days.dt.date >= some) & (days.dt.date < some + dt.timedelta(days=7))).sum())
    alerts = store.emitted_alerts(spark)
    assert alerts.count() == alerts.select("order_date", "alert").distinct().count()
    assert _set(alerts, ["order_date", "alert"]) == _set(orders.order_alerts(orders.day_totals(store.log(spark), 180)),
                                                         ["order_date", "alert"])


def test_changes_of_a_batch_stay_with_its_days(spark, scratch):
    day = dt.date(2024, 1, 1)

    def lines(*rows):
        return spark.createDataFrame(
            [(t, day + dt.timedelta(d), float(a), "1", None, dt.datetime(2024, 2, at)) for t, d, a, at in rows],
            "transaction_id string, order_date date, final_amount_inr double, delivery_days string, return_status string, "
            "ingested_at timestamp")

    store = orders.OrderStreamStore(os.path.join(scratch, "s"))
    store.process(lines(("a", 0, 10, 1), ("b", 1, 20, 1), ("c", 2, 5, 1)), 0)
    for _ in range(2):  # the second time it is a replay
        store.process(lines(("b", 3, 30, 2), ("d", 0, 1, 2), ("a", 0, 10, 1)), 1)
        changes = spark.read.parquet(store.days_dir).where("batch_id = 1 and (lines <> 0 or revenue <> 0)")
        assert {((r["order_date"] - day).days, r["revenue"], r["lines"]) for r in changes.collect()} == {
            (0, 1.0, 1), (1, -20.0, -1), (3, 30.0, 1)}
        assert {((r["order_date"] - day).days, r["revenue"]) for r in orders.daily_revenue(store.days(spark)).collect()} == {
            (0, 11.0), (2, 5.0), (3, 30.0)}


def test_keyed_table_keeps_other_keys_and_newer_rows(spark, scratch):
    table = os.path.join(scratch, "keyed")
    schema = "k int, at int, v string"
    merge_documents(spark.createDataFrame([(k, 1, "a") for k in range(40)], schema), table, "k", ["at"])
    files = {(r, f) for r, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}
    merge_documents(spark.createDataFrame([], schema), table, "k", ["at"])
    for _ in range(2):  # a replayed batch changes nothing
        merge_documents(spark.createDataFrame([(2, 2, "c"), (3, 0, "old"), (None, 9, "x")], schema), table, "k", ["at"])
    rows = {r["k"]: r["v"] for r in read_documents(spark, table).collect()}
    assert rows == {**dict.fromkeys(range(40), "a"), 2: "c"}
    left = {(r, f) for r, _, fs in os.walk(table) for f in fs if f.endswith(".parquet")}
    assert len({r for r, _ in files - left}) <= 2
