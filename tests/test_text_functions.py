"""Column expressions for dirty text: numbers, return flags, names, capacities, cricket text."""

import pytest
from pyspark.sql import functions as F

from shopscore.functions import cricket, text


def _eval(spark, values, expr_fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(expr_fn(F.col("x"))).collect()]


def test_text_number(spark):
    vals = ["2", " 2 ", "2.0", "", "x", "two", "NA", "unknown", "-", "-1", "0", "4.5", None, "1e3", "2d"]
    assert _eval(spark, vals, text.text_number) == [2.0, 2.0, 2.0, None, None, None, None, None, None, -1.0, 0.0,
                                                     4.5, None, 1000.0, None]


def test_whole_number(spark):
    assert _eval(spark, ["2.0", " 3 ", "4.5", "x", "-1", None], text.whole_number) == [2, 3, None, None, -1, None]


def test_return_rules(spark):
    vals = ["Delivered", "Returned", "returned", " RETURNED ", "1", "1.0", "true", "yes", "y", "Returned to seller",
            "not returned", "Cancelled", "canceled", "CANCELLED", "Pending", None]
    lenient = _eval(spark, vals, text.is_returned_lenient)
    assert lenient == [False, True, True, True, True, True, True, True, True, True, True, False, False, False, False,
                       False]
    strict = _eval(spark, vals, text.order_result)
    assert strict == ["Successful", "Returned", "Returned", "Returned", "Returned", "Returned", "Successful",
                      "Returned", "Successful", "Successful", "Successful", "Cancelled", "Cancelled", "Cancelled",
                      "Successful", "Successful"]


def test_title_name_and_digits(spark):
    assert _eval(spark, ["  john   SMITH ", "ab cd", None], text.title_name) == ["John Smith", "Ab Cd", None]
    assert _eval(spark, ["35,000", "35000", "approx. 35000", "-", None], text.digits_number) == [
        35000, 35000, 35000, None, None]


def test_status_parsing(spark):
    vals = ["India won by 7 wkts", "England won by 1 run", "X won by an innings and 25 runs", "Match tied",
            "No result", None, "Y won by 35 runs"]
    assert _eval(spark, vals, cricket.winner_from_status) == ["India", "England", "X", None, None, None, "Y"]
    assert _eval(spark, vals, lambda c: cricket.winner_from_status(c, "N/A"))[3] == "N/A"
    assert _eval(spark, vals, cricket.margin_number) == [7, 1, None, None, None, None, 35]
    assert _eval(spark, vals, cricket.victory_type) == ["wickets", "N/A", "runs", "N/A", "N/A", "N/A", "runs"]


def test_series_names(spark):
    vals = ["India tour of Australia, 2024", "Tri-series in Nepal, 2024", "Women's T20 Final", "Ashes",
            "A Women tour of B, 2024", "Xyz Trophy"]
    assert _eval(spark, vals, cricket.host_country) == ["Australia", "Nepal", "al", "Unknown", "B", "Unknown"]
    assert _eval(spark, vals, cricket.series_match_type) == ["Internatonal", "Internatonal", "T20", "Internatonal",
                                                             "Internatonal", "Internatonal"]


def test_overs_and_epoch(spark):
    assert _eval(spark, ["5.3", "6.0", "4", "x", None, "5.7"], cricket.legal_balls) == [33, 36, 24, None, None, None]
    ts = _eval(spark, ["0", "1700000000000", "x", None], cricket.epoch_millis_ts)
    assert ts[2] is None and ts[3] is None and ts[1].year == 2023


@pytest.mark.parametrize("outdec,kind,bowler,fielder", [
    ("c A b B", "caught", "B", "A"),
    ("c & b B", "caught", "B", "B"),
    ("c (sub)A b B", "caught", "B", "A"),
    ("st A b B", "stumped", "B", "A"),
    ("run out (A)", "run out", None, "A"),
    ("run out (A/B)", "run out", None, "A"),
    ("b B", "bowled", "B", None),
    ("lbw b B", "lbw", "B", None),
    ("not out", None, None, None),
    ("", None, None, None),
    ("c Abu Bakr b Joe Root", "caught", "Joe Root", "Abu Bakr"),
])
def test_dismissals(spark, outdec, kind, bowler, fielder):
    df = spark.createDataFrame([(outdec,)], "x string")
    parts = cricket.dismissal_parts(F.col("x"))
    row = df.select(parts["dismissal"], parts["bowler_name"], parts["fielder_name"]).first()
    assert tuple(row) == (kind, bowler, fielder)


def test_clean_player_name(spark):
    assert _eval(spark, ["Joe Root (c)", " Ben Foakes (wk) ", "Plain"], cricket.clean_player_name) == [
        "Joe Root", "Ben Foakes", "Plain"]
