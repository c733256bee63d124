"""Distributed operators against brute-force answers on small, skewed inputs built here."""

import random

import numpy as np
from pyspark.sql import functions as F

from shopscore.operators.calendar import fill_spine, period_end, period_start
from shopscore.operators.dedup import first_n_per_key, latest_per_key
from shopscore.operators.ranking import global_rank, prefix_max_before, top_k
from shopscore.operators.stats import box_summary, exact_percentiles


def _skewed(spark, n=500, seed=7):
    rnd = random.Random(seed)
    # One key holds about a third of the rows; values repeat so ties occur.
    rows = [(0 if rnd.random() < 0.33 else rnd.randint(1, 40), i, float(rnd.randint(0, 60))) for i in range(n)]
    return rows, spark.createDataFrame(rows, "k int, id int, v double")


def test_global_rank_matches_sorted_order(spark):
    rows, df = _skewed(spark)
    got = {r["id"]: r["rank"] for r in global_rank(df, [F.col("v").desc(), F.col("id")], "rank").collect()}
    want = {rid: i + 1 for i, (_, rid, _) in enumerate(sorted(rows, key=lambda r: (-r[2], r[1])))}
    assert got == want


def test_exact_percentiles_equal_numpy_linear(spark):
    rows, df = _skewed(spark)
    probs = [0.0, 0.2, 0.25, 0.5, 0.8, 1.0]
    got = {r["k"]: r["q"] for r in exact_percentiles(df, "v", probs, by=["k"], name="q").collect()}
    for k in {r[0] for r in rows}:
        vals = np.array([r[2] for r in rows if r[0] == k])
        assert np.allclose(got[k], np.quantile(vals, probs, method="linear"))


def test_exact_percentiles_single_value_and_nulls(spark):
    df = spark.createDataFrame([(1, 5.0), (1, None), (2, None)], "k int, v double")
    got = {r["k"]: (r["_n"], r["q"]) for r in exact_percentiles(df, "v", [0.25, 0.5], by=["k"], name="q").collect()}
    assert got == {1: (1, [5.0, 5.0])}


def test_prefix_max_before_brute_force(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 1000)) for i in range(400)]
    df = spark.createDataFrame(rows, "pos int, v int")
    got = {r["pos"]: r["m"] for r in prefix_max_before(df, [F.col("pos")], "v", "m").collect()}
    best = None
    for pos, v in rows:
        assert got[pos] == best
        best = v if best is None else max(best, v)


def test_latest_and_first_n_per_key(spark):
    rows, df = _skewed(spark)
    got = {r["k"]: r["id"] for r in latest_per_key(df, ["k"], [F.col("v").desc(), F.col("id")]).collect()}
    for k in got:
        cand = sorted([r for r in rows if r[0] == k], key=lambda r: (-r[2], r[1]))
        assert got[k] == cand[0][1]
    firsts = first_n_per_key(df, ["k"], [F.col("id")], 3, "n").collect()
    assert all(r["n"] <= 3 for r in firsts)
    assert len(firsts) == sum(min(3, sum(1 for r in rows if r[0] == k)) for k in {r[0] for r in rows})


def test_top_k_ties_broken_by_key(spark):
    df = spark.createDataFrame([("b", 5.0), ("a", 5.0), ("c", 7.0), ("d", 1.0)], "name string, x double")
    got = [(r["rank"], r["name"]) for r in top_k(df, 3, [F.col("x").desc(), F.col("name")]).orderBy("rank").collect()]
    assert got == [(1, "c"), (2, "a"), (3, "b")]


def test_box_summary_with_null_group(spark):
    vals = [("a", float(v)) for v in [1, 2, 3, 4, 100]] + [(None, float(v)) for v in [1, 1, 1, 50]]
    df = spark.createDataFrame(vals, "g string, v double")
    got = {r["g"]: (r["n"], r["median"], r["outliers"]) for r in box_summary(df, ["g"], "v").collect()}
    assert got == {"a": (5, 3.0, 1), None: (4, 1.0, 1)}


def test_calendar_spine_and_week_end(spark):
    df = spark.createDataFrame([("2024-01-15", 1.0), ("2024-04-02", 2.0)], "d string, x double").select(
        F.to_date("d").alias("d"), "x")
    agg = df.groupBy(period_start(F.col("d"), "month").alias("p")).agg(F.sum("x").alias("x"))
    full = fill_spine(agg, "p", "month", {"x": F.lit(0.0)}).orderBy("p").collect()
    assert [r["x"] for r in full] == [1.0, 0.0, 0.0, 2.0]
    wk = spark.createDataFrame([("2024-03-05",)], "d string").select(
        period_end(period_start(F.to_date("d"), "week"), "week").alias("e")).first()["e"]
    assert str(wk) == "2024-03-10"


def test_no_python_udf_in_dashboard_plans(spark, sf001):
    from shopscore.plans.retail import customers

    plan = customers.rfm_segments_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
