"""Table jobs: curation, incremental merge, CSV round trip, quality checks and versioned writes."""

import datetime as dt
import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopscore.plans.retail import curation
from shopscore.plans.retail.lines import current_lines
from shopscore.session import cut_lineage
from shopscore.sources.sinks import replace_table
from shopscore.sources.tables import RETAIL_TXN, read_table


def _rows(df, cols=None):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_curated_table_rules(spark, sf001):
    raw = read_table(spark, sf001, "retail_txn")
    cur = curation.curate_retail_txn(raw)
    assert cur.columns == curation.CURATED_COLUMNS
    assert cur.count() == cur.select("transaction_id").distinct().count()
    assert cur.where((F.col("quantity") <= 0) | F.col("quantity").isNull()).count() == 0
    quarantined = curation.quarantined_lines(raw)
    assert cur.count() + quarantined.count() == current_lines(raw).count()


def test_merge_equals_curating_everything(spark, sf001):
    raw = read_table(spark, sf001, "retail_txn")
    full = curation.curate_retail_txn(raw)
    for since in [None, dt.datetime(2022, 6, 1)]:
        merged = curation.merge_retail_increment(raw, since)
        assert _rows(merged) == _rows(full)


def _files(folder):
    return {os.path.join(r, f) for r, _, fs in os.walk(folder) for f in fs if f.endswith(".parquet")}


def test_increments_rewrite_only_the_years_they_touch(spark, sf001, scratch):
    raw = read_table(spark, sf001, "retail_txn")
    table = os.path.join(scratch, "sales")
    first = raw.where("ingested_at < '2025-03-01'")
    assert len(curation.run_increment(spark, first, table)) == 7
    assert _rows(curation.read_sales(spark, table)) == _rows(curation.curate_retail_txn(first))
    before = _files(table)
    late = raw.where("ingested_at < '2025-03-01' or (ingested_at < '2025-06-01' and order_year >= 2024)")
    assert curation.run_increment(spark, late, table) == [2024, 2025]
    assert all("order_year=2024" in f or "order_year=2025" in f for f in before - _files(table))
    assert _rows(curation.read_sales(spark, table)) == _rows(curation.curate_retail_txn(late))
    assert curation.run_increment(spark, late, table) == []


def test_a_year_that_loses_its_last_line_is_emptied(spark, sf0001, scratch):
    row = read_table(spark, sf0001, "retail_txn").where("quantity = '2' and order_year = 2023").limit(1)
    table = os.path.join(scratch, "sales")
    curation.run_increment(spark, row, table)
    moved = row.selectExpr("* except (order_year, ingested_at)", "2024 AS order_year",
                           "ingested_at + interval 1 day AS ingested_at").select(*row.columns)
    assert curation.run_increment(spark, moved, table) == [2023, 2024]
    assert [r["order_year"] for r in curation.read_sales(spark, table).collect()] == [2024]


def _plan(df, capsys):
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out


def test_a_merge_deals_lines_out_once(spark, sf0001, capsys):
    raw = read_table(spark, sf0001, "retail_txn")
    stored = cut_lineage(curation.curate_retail_txn(raw.where("order_year < 2023")))
    assert _plan(curation.merge_lines(stored, raw), capsys).count("Exchange ") == 1


@pytest.mark.parametrize("broadcast_ids", [0, 1000])
def test_only_lines_sent_again_change_in_a_stored_year(spark, sf0001, scratch, monkeypatch, broadcast_ids):
    monkeypatch.setattr(curation, "BROADCAST_IDS", broadcast_ids)
    first = cut_lineage(read_table(spark, sf0001, "retail_txn").where("order_year = 2023 and quantity = '2'"))
    table = os.path.join(scratch, "sales")
    curation.run_increment(spark, first, table)
    ids = [r[0] for r in first.select("transaction_id").distinct().orderBy("transaction_id").limit(2).collect()]
    later = first.where(F.col("transaction_id").isin(ids)).withColumn(
        "ingested_at", F.expr("ingested_at + interval 3 years")).withColumn(
        "quantity", F.when(F.col("transaction_id") == ids[0], "0").otherwise("7"))
    assert curation.run_increment(spark, later, table) == [2023]
    both = first.unionByName(later)
    sales = _rows(curation.read_sales(spark, table))
    assert sales == _rows(curation.curate_retail_txn(both))
    assert len(sales) == first.select("transaction_id").distinct().count() - 1


def test_curating_writes_both_tables(spark, sf0001):
    raw = read_table(spark, sf0001, "retail_txn")
    sales = curation.write_curated(raw, "sales_test")
    assert _rows(sales) == _rows(curation.curate_retail_txn(raw)) == _rows(spark.table("sales_test"))
    assert _rows(spark.table("sales_test_quarantine")) == _rows(curation.quarantined_lines(raw))


def test_csv_export_round_trip(spark, sf0001, scratch):
    raw = read_table(spark, sf0001, "retail_txn")
    target = os.path.join(scratch, "csv")
    back = curation.write_retail_csv(raw, target, 2020, 2024)
    want = curation.export_retail_csv(raw, 2020, 2024)
    assert back.columns == RETAIL_TXN.fieldNames()
    assert _rows(back) == _rows(want)
    first_line = open(os.path.join(target, [f for f in os.listdir(target) if f.endswith(".csv")][0])).readline()
    assert first_line.startswith("transaction_id,order_date")


def test_quality_checks_match_pandas(spark, sf001):
    raw = read_table(spark, sf001, "retail_txn")
    stock = read_table(spark, sf001, "stock_levels")
    got = curation.retail_quality_checks(raw, stock)
    pdf = raw.toPandas()
    known = set(stock.toPandas()["product_name"])

    def num(s):
        t = s.str.strip()
        ok = t.str.match(r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$", na=False).astype(bool)
        return pd.to_numeric(t.where(ok, None), errors="coerce")

    counts = got.groupBy("check_name").count().toPandas().set_index("check_name")["count"].to_dict()
    want = {
        "not_null": int(pdf[["quantity", "delivery_days", "customer_rating", "return_status"]].isna().sum().sum()),
        "bad_number": int(sum((pdf[c].notna() & num(pdf[c]).isna()).sum()
                              for c in ["quantity", "delivery_days", "customer_rating"])),
        "duplicate_key": int(pdf["transaction_id"].duplicated(keep=False).sum()),
        "rating_range": int(((pdf["product_rating"] < 1) | (pdf["product_rating"] > 5)).sum()
                            + ((num(pdf["customer_rating"]) < 1) | (num(pdf["customer_rating"]) > 5)).sum()),
        "year_mismatch": int((pdf["order_year"] != pd.to_datetime(pdf["order_date"]).dt.year).sum()),
        "unknown_product": int((~pdf["product_name"].isin(known)).sum()),
    }
    assert {k: counts.get(k, 0) for k in want} == want
    summary = {r["check_name"]: r["passed"] for r in curation.quality_summary(got).collect()}
    assert summary["duplicate_key"] is (want["duplicate_key"] == 0)


def test_repeat_report_matches_pandas(spark, sf001):
    raw = read_table(spark, sf001, "retail_txn")
    got = {r["load_date"]: (r["rows"], r["exact_repeats"], r["resent_ids"]) for r in
           curation.retail_repeat_report(raw).collect()}
    pdf = raw.toPandas()
    pdf["load_date"] = pd.to_datetime(pdf["ingested_at"], utc=True).dt.date
    first = pdf.groupby("transaction_id")["ingested_at"].transform("min")
    distinct = pdf.assign(_first=first).drop_duplicates(subset=[c for c in pdf.columns])
    want = {}
    for day, g in pdf.groupby("load_date"):
        d = distinct[distinct["load_date"] == day]
        want[day] = (len(g), len(g) - len(d), int((d["ingested_at"] > d["_first"]).sum()))
    assert got == want


def test_readers_of_a_replaced_table_finish_undisturbed(spark):
    old = replace_table(spark.range(3), "replaced_test")
    replace_table(spark.range(5), "replaced_test")
    assert (old.count(), spark.table("replaced_test").count()) == (3, 5)


def test_reading_pins_utc(spark, sf0001):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = curation.retail_repeat_report_job(spark, sf0001)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert df.count() > 0
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_dashboards_over_materialised_lines(spark, sf001):
    from shopscore.plans.retail import customers, executive, lines, trends

    raw = read_table(spark, sf001, "retail_txn")
    stored = lines.write_current_lines(raw, "lines_test")
    fresh = lines.current_lines(raw)
    from tests.compare import _close, _key

    for fn in (executive.exec_kpis, executive.state_revenue, trends.geo_rollup, customers.rfm_segments):
        a = sorted(map(tuple, fn(stored).collect()), key=_key)
        b = sorted(map(tuple, fn(fresh).collect()), key=_key)
        assert len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)), fn.__name__


def test_increment_filter_reaches_the_scan(spark, sf0001):
    raw = read_table(spark, sf0001, "retail_txn")
    new = raw.where(F.col("ingested_at") > F.lit("2025-01-01T00:00:00").cast("timestamp"))
    plan = new._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(ingested_at), GreaterThan(ingested_at" in plan


def test_dashboard_scan_reads_only_needed_columns(spark, sf0001):
    from shopscore.plans.retail import executive

    plan = executive.state_revenue_job(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    schemas = [line for line in plan.split("\n") if "ReadSchema" in line or "FileScan" in line]
    assert schemas and all("product_name" not in s and "delivery_days" not in s for s in schemas)


def _sorts_before_the_shuffle(df, capsys):
    return "Sort" in _plan(df, capsys).rsplit("Exchange ", 1)[1]


@pytest.mark.parametrize("rows", [curation.quarantined_lines, curation.export_retail_csv,
                                  curation.curate_retail_txn])
def test_no_input_split_is_sorted(spark, sf0001, capsys, rows):
    assert not _sorts_before_the_shuffle(rows(read_table(spark, sf0001, "retail_txn")), capsys)
