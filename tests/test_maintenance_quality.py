"""Generic table maintenance and data-quality checks on small tables built here."""

from pyspark.sql import functions as F

from shopscore.operators.quality import dq_check, dq_default, dq_foreign_key, dq_not_null, dq_unique
from shopscore.sources.maintenance import (delete_rows, describe_columns, insert_valid_rows, update_where,
                                           upsert_rows)


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_upsert_update_delete(spark):
    target = spark.createDataFrame([(1, "a", 20), (2, "b", 21), (3, "c", 30)], "id int, name string, age int")
    changes = spark.createDataFrame([(2, "B"), (4, "d"), (4, "D")], "id int, name string").withColumn(
        "seq", F.monotonically_increasing_id())
    out = upsert_rows(target, changes.drop("seq"), ["id"], order=[F.col("name").desc()])
    assert _rows(out) == [(1, "a", 20), (2, "B", 21), (3, "c", 30), (4, "d", None)]
    out = update_where(out, F.col("age") == 21, {"age": F.lit(0)})
    assert (2, "B", 0) in _rows(out)
    out = delete_rows(out, spark.createDataFrame([(1,), (9,)], "id int"), ["id"])
    assert [r[0] for r in _rows(out)] == [2, 3, 4]


def test_insert_valid_rows_and_describe(spark):
    target = spark.createDataFrame([(1, "a")], "id int, name string")
    rows = spark.createDataFrame([(None, "HEADER"), (2, "b")], "id int, name string")
    assert _rows(insert_valid_rows(target, rows, "id")) == [(1, "a"), (2, "b")]
    assert [tuple(r) for r in describe_columns(target).collect()] == [(1, "id", "int", True),
                                                                      (2, "name", "string", True)]


def test_quality_checks(spark):
    # Small made-up tables in the shape of the reference's constraint exercises.
    people = spark.createDataFrame([(1, "a", 25), (2, None, 17), (2, "c", None), (None, "d", 40)],
                                   "id int, name string, age int")
    assert [r["id"] for r in dq_not_null(people, ["name"]).collect()] == [2]
    assert sorted(r["name"] or "" for r in dq_unique(people, ["id"]).collect()) == ["", "c"]
    assert len(dq_unique(people, ["id"], primary=True).collect()) == 3
    assert [r["age"] for r in dq_check(people, F.col("age") > 18, "adult").collect()] == [17]
    parent = spark.createDataFrame([(123,), (456,)], "aadhar int")
    acc = spark.createDataFrame([("x", 789, 123), ("y", 987, 951), ("z", 1, None)], "name string, acc int, aadhar int")
    assert [r["name"] for r in dq_foreign_key(acc, parent, ["aadhar"]).collect()] == ["y"]
    assert [r["age"] for r in dq_default(people, {"age": 25}).collect()] == [25, 17, 25, 40]
