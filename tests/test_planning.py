"""Planning queries against their reference SQL, and the churn estimate against customers held out."""

import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from shopscore.plans.retail import planning
from tests.compare import assert_same, duck
from tests.conftest import data_root

QUERIES = {"reorder_list": planning.REORDER_LIST_SQL, "revenue_restatement": planning.REVENUE_RESTATEMENT_SQL,
           "price_elasticity": planning.PRICE_ELASTICITY_SQL}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_equals_reference_sql(spark, name, folder):
    base = os.path.join(data_root(), folder)
    assert_same(getattr(planning, f"{name}_job")(spark, base), duck(base), QUERIES[name])


def test_churn_estimate_beats_recency_on_customers_held_out(spark, sf001):
    lines = planning.read_lines(spark, sf001)
    cutoff = lines.select(F.date_sub(F.max("order_date"), 180)).first()[0]
    last = lines.where(F.col("order_date") <= F.lit(cutoff)).groupBy("customer_id").agg(F.max("order_date").alias("last"))
    found = planning.churn_prediction(lines).join(last, "customer_id").where("held_out").toPandas()

    def area(score):
        ranks, churned = pd.Series(score).rank(), found["churned"]
        n = churned.sum()
        return (ranks[churned].sum() - n * (n + 1) / 2) / (n * (len(found) - n))

    recency = -pd.to_datetime(found["last"]).astype("int64")
    assert area(found["churn_probability"]) > area(recency) + 0.01
    assert abs(found["churn_probability"].mean() - found["churned"].mean()) < 0.1


def test_churn_of_customers_who_all_did_the_same(spark, sf0001):
    lines = planning.read_lines(spark, sf0001).where("order_date < '2020-01-01' or order_date > '2025-01-01'").where(
        "customer_id = 1000003")
    assert [r["churn_probability"] for r in planning.churn_prediction(lines).collect()] == [0.0]
