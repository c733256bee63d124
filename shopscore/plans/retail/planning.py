"""Planning: what to reorder, how revenue was restated, how units respond to price, and who will stay away."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscore.functions.text import norm_status
from shopscore.operators.dedup import latest_version
from shopscore.plans.retail.lines import last_years, lines_job as _job, pct, quantity_num, read_lines, read_stock, retail_sql, sql_number
from shopscore.session import cut_lineage
from shopscore.sources.tables import read_table


def reorder_list(lines: DataFrame, stock: DataFrame, service_factor: float = 1.65) -> DataFrame:
    """Every stocked product with its reorder point, and the units it is short of it.

    Daily demand runs from a product's first sale to the last order day, days
    without sales included; sums of units and of their squares give its mean
    and spread without a row per day.
    """
    window = last_years(lines, 5)
    per_day = window.withColumn("units", quantity_num()).where("units > 0 and product_name is not null").groupBy(
        F.col("product_name").alias("_product"), "order_date").agg(F.sum("units").alias("units"))
    demand = per_day.groupBy("_product").agg(F.min("order_date").alias("first_sale"), F.sum("units").alias("units"),
                                             F.sum(F.col("units") * F.col("units")).alias("squares"))
    last_day = window.select(F.max("order_date")).scalar()
    days = F.datediff(last_day, F.col("first_sale")) + 1
    spread = F.sqrt(F.greatest(F.lit(0.0), F.try_divide(F.col("squares") - F.col("units") * F.col("units") / days, days - 1)))
    demand = demand.select("_product", (F.col("units") / days).alias("avg_daily"),
                           F.coalesce(spread, F.lit(0.0)).alias("std_daily"))

    def newest(c: str) -> Column:
        return F.max_by(c, F.when(F.col(c).isNotNull(), F.col("snapshot_date")))

    counted = stock.groupBy("product_name").agg(
        newest("brand").alias("brand"), newest("units_on_hand").cast("long").alias("stock"),
        newest("lead_time_days").cast("long").alias("lead_days"))
    point = F.col("avg_daily") * F.col("lead_days") + service_factor * F.col("std_daily") * F.sqrt("lead_days")
    return (counted.join(demand, F.col("product_name") == F.col("_product"), "left")
            .withColumn("avg_daily", F.coalesce("avg_daily", F.lit(0.0)))
            .withColumn("std_daily", F.coalesce("std_daily", F.lit(0.0)))
            .withColumn("reorder_point", point).withColumn("reorder", F.col("stock") <= F.col("reorder_point"))
            .select("product_name", "brand", "stock", "lead_days", "avg_daily", "std_daily", "reorder_point", "reorder",
                    F.when(F.col("reorder"), F.col("reorder_point") - F.col("stock")).alias("shortfall")))


def revenue_restatement(raw: DataFrame) -> DataFrame:
    """Lines, revenue and returns of every order month as known after each month of loads.

    A load month changes an order month by the transactions' newest versions
    less the versions they replace. Adding up these changes gives every state
    from one pass; amounts are added as decimals, so what is taken back leaves
    nothing behind.
    """
    load = F.trunc("ingested_at", "month")
    versions = latest_version(raw.withColumn("load_month", load), ["transaction_id", "load_month"], "ingested_at").select(
        "transaction_id", "load_month", F.struct(
            F.trunc("order_date", "month").alias("order_month"), F.col("final_amount_inr").cast("decimal(28,8)").alias("amount"),
            F.coalesce(norm_status("return_status").isin("returned", "1", "1.0", "yes"), F.lit(False)).alias("back")).alias("now"))
    before = F.lag("now").over(Window.partitionBy("transaction_id").orderBy("load_month"))
    changes = versions.withColumn("before", before).select("load_month", F.explode(F.array(
        F.struct(F.lit(1).alias("sign"), F.col("now").alias("line")),
        F.struct(F.lit(-1).alias("sign"), F.col("before").alias("line"))))
        .alias("c")).where("c.line is not null").groupBy(F.col("c.line.order_month").alias("order_month"), "load_month").agg(
        F.sum("c.sign").alias("lines"), F.sum(F.col("c.sign") * F.col("c.line.amount")).alias("revenue"),
        F.sum(F.when(F.col("c.line.back"), F.col("c.sign") * F.col("c.line.amount")).otherwise(0)).alias("returned"))
    changes = cut_lineage(changes)
    last = changes.select(F.max("load_month")).scalar()
    months = changes.groupBy("order_month").agg(F.min("load_month").alias("first")).select(
        "order_month", F.explode(F.sequence("first", last, F.expr("interval 1 month"))).alias("load_month"))
    # A few dozen load months per order month.
    so_far = Window.partitionBy("order_month").orderBy("load_month")
    state = months.join(changes, ["order_month", "load_month"], "left").select("order_month", "load_month", *[
        F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("lines", "revenue", "returned")])
    final = F.last("revenue").over(so_far.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return state.withColumn("final", final).select(
        "order_month", "load_month", F.col("lines").cast("long").alias("lines"), F.col("revenue").cast("double").alias("revenue"),
        F.col("returned").cast("double").alias("returned_revenue"),
        pct(F.col("revenue").cast("double"), F.nullif(F.col("final").cast("double"), F.lit(0.0))).alias("known_pct"))


def price_elasticity(lines: DataFrame) -> DataFrame:
    """Percent change of units for one percent of price, per subcategory, from products' months against their own mean."""
    sold = last_years(lines, 5).withColumn("units", quantity_num()).where(
        "subcategory is not null and product_name is not null and discounted_price_inr > 0 and units > 0")
    months = sold.groupBy("subcategory", "product_name", F.trunc("order_date", "month").alias("month")).agg(
        F.sum("units").alias("units"), F.sum(F.col("units") * F.col("discounted_price_inr")).alias("paid"))
    product = Window.partitionBy("subcategory", "product_name")

    def deviation(value: Column) -> Column:
        # Equal values may differ in their last bits; they don't deviate.
        low, high = F.min(value).over(product), F.max(value).over(product)
        return F.when(high - low > 1e-12 * high, F.ln(value) - F.avg(F.ln(value)).over(product)).otherwise(0.0)

    sums = months.select("subcategory", "product_name", deviation(F.col("paid") / F.col("units")).alias("x"),
                         deviation(F.col("units")).alias("y")).groupBy("subcategory", "product_name").agg(
        F.count(F.lit(1)).alias("months"), F.sum(F.col("x") * F.col("x")).alias("xx"),
        F.sum(F.col("x") * F.col("y")).alias("xy"), F.sum(F.col("y") * F.col("y")).alias("yy"))
    total = sums.groupBy("subcategory").agg(F.count(F.lit(1)).alias("products"), F.sum("months").alias("product_months"),
                                            *[F.sum(c).alias(c) for c in ("xx", "xy", "yy")])
    return total.select("subcategory", "products", "product_months", F.try_divide("xy", "xx").alias("elasticity"),
                        F.try_divide(F.col("xy") * F.col("xy"), F.col("xx") * F.col("yy")).alias("r2"))


#: What is known of a customer at the cutoff.
CHURN_FEATURES = ["recency", "orders", "tenure", "pace", "silence", "recent", "value", "prime", "spread"]


def churn_features(lines: DataFrame, cutoff: Column, away_days: int) -> DataFrame:
    """Purchase habits of every customer up to ``cutoff``, and whether no line follows it."""
    past = F.col("order_date") <= cutoff
    ago = F.datediff(cutoff, F.col("order_date"))
    per = lines.groupBy("customer_id").agg(
        F.min(F.when(past, ago)).alias("last"), F.max(F.when(past, ago)).alias("first"),
        F.count_if(past).alias("n"), F.count_if(past & (ago < 2 * away_days)).alias("recent_n"),
        F.avg(F.when(past, F.col("final_amount_inr"))).alias("mean_value"),
        F.avg(F.when(past, F.col("is_prime_member").cast("int"))).alias("prime_share"),
        F.stddev_pop(F.when(past, ago)).alias("deviation"), F.max("order_date").alias("newest")).where("n > 0")
    pace = (F.col("n") + 0.5) / (F.col("first") + 180.0)
    return per.select("customer_id", (F.col("newest") <= cutoff).alias("churned"),
                      F.log1p("last").alias("recency"), F.log1p("n").alias("orders"), F.log1p("first").alias("tenure"),
                      F.ln(pace).alias("pace"), F.log1p(F.col("last") * pace).alias("silence"),
                      F.log1p("recent_n").alias("recent"), F.log1p(F.greatest("mean_value", F.lit(0.0))).alias("value"),
                      F.coalesce("prime_share", F.lit(0.5)).alias("prime"), F.log1p("deviation").alias("spread"))


def churn_prediction(lines: DataFrame, away_days: int = 180, hold_out: int = 5) -> DataFrame:
    """How likely each customer is to buy nothing for ``away_days`` after the cutoff.

    A logistic regression learns from the customers whose id ``hold_out``
    doesn't divide. Where these all did the same, their share is the estimate.
    """
    cutoff = lines.select(F.date_sub(F.max("order_date"), away_days)).scalar()
    known = cut_lineage(churn_features(lines, cutoff, away_days).withColumn(
        "held_out", F.pmod("customer_id", F.lit(hold_out)) == 0).withColumn("label", F.col("churned").cast("double")))
    low, high, share = known.where(~F.col("held_out")).agg(F.min("label"), F.max("label"), F.avg("label")).first()
    if low == high:
        estimate = known.withColumn("churn_probability", F.lit(0.5 if share is None else share))
    else:
        vectors = VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw").transform(known)
        learn = vectors.where(~F.col("held_out"))
        scaled = StandardScaler(inputCol="raw", outputCol="features", withMean=True).fit(learn)
        model = LogisticRegression(maxIter=50, regParam=1e-3).fit(scaled.transform(learn))
        estimate = model.transform(scaled.transform(vectors)).withColumn(
            "churn_probability", vector_to_array("probability")[1])
    return estimate.select("customer_id", "churn_probability", "churned", "held_out")


def reorder_list_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``retail_txn`` and ``stock_levels`` and run :func:`reorder_list`."""
    return reorder_list(read_lines(spark, base_dir), read_stock(spark, base_dir))


def revenue_restatement_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``retail_txn`` and run :func:`revenue_restatement`."""
    return revenue_restatement(read_table(spark, base_dir, "retail_txn"))


price_elasticity_job = _job(price_elasticity)
churn_prediction_job = _job(churn_prediction)


# Reference SQL (DuckDB dialect) used by the tests as an independent statement of each query.
REORDER_LIST_SQL = retail_sql(f"""
, sold AS (SELECT product_name, order_date, sum({sql_number('quantity')}) u FROM win
           WHERE {sql_number('quantity')} > 0 GROUP BY 1, 2),
days AS (SELECT f.product_name, coalesce(u, 0) u
         FROM (SELECT product_name, unnest(generate_series(min(order_date), (SELECT max(order_date) FROM win),
                                                           INTERVAL 1 DAY)) d FROM sold GROUP BY 1) f
         LEFT JOIN sold s ON s.product_name = f.product_name AND s.order_date = f.d),
demand AS (SELECT product_name, avg(u) a, coalesce(stddev_samp(u), 0) s FROM days GROUP BY 1),
st AS (SELECT product_name, arg_max(brand, snapshot_date) brand,
              arg_max(units_on_hand, snapshot_date) FILTER (WHERE units_on_hand IS NOT NULL) stock,
              arg_max(lead_time_days, snapshot_date) FILTER (WHERE lead_time_days IS NOT NULL) lead_days
       FROM stock_levels GROUP BY 1),
r AS (SELECT st.product_name, brand, stock, lead_days, coalesce(a, 0) avg_daily, coalesce(s, 0) std_daily,
             coalesce(a, 0) * lead_days + 1.65 * coalesce(s, 0) * sqrt(lead_days) reorder_point
      FROM st LEFT JOIN demand USING (product_name))
SELECT *, stock <= reorder_point reorder, CASE WHEN stock <= reorder_point THEN reorder_point - stock END shortfall FROM r""", 5)

REVENUE_RESTATEMENT_SQL = """
WITH t AS (SELECT *, date_trunc('month', order_date) om, date_trunc('month', ingested_at) lm FROM retail_txn),
grid AS (SELECT om, unnest(generate_series(min(lm), (SELECT max(lm) FROM t), INTERVAL 1 MONTH)) m FROM t GROUP BY 1),
every_month AS (SELECT DISTINCT m FROM grid),
state AS (SELECT e.m, t.* FROM every_month e JOIN t ON t.lm <= e.m
          QUALIFY row_number() OVER (PARTITION BY e.m, transaction_id ORDER BY ingested_at DESC) = 1),
sums AS (SELECT om, m, count(*) lines, sum(CAST(final_amount_inr AS DECIMAL(28, 8))) revenue,
                sum(CAST(final_amount_inr AS DECIMAL(28, 8)))
                    FILTER (WHERE lower(trim(return_status)) IN ('returned', '1', '1.0', 'yes')) back
         FROM state GROUP BY 1, 2),
r AS (SELECT g.om, g.m, coalesce(lines, 0) lines, coalesce(revenue, 0) revenue, coalesce(back, 0) back
      FROM grid g LEFT JOIN sums s ON s.om = g.om AND s.m = g.m)
SELECT CAST(om AS DATE) order_month, CAST(m AS DATE) load_month, lines, CAST(revenue AS DOUBLE) revenue,
       CAST(back AS DOUBLE) returned_revenue,
       revenue / nullif(last_value(revenue) OVER (PARTITION BY om ORDER BY m ROWS BETWEEN UNBOUNDED PRECEDING
                                                  AND UNBOUNDED FOLLOWING), 0) * 100 known_pct FROM r"""

PRICE_ELASTICITY_SQL = retail_sql(f"""
, months AS (SELECT subcategory, product_name, date_trunc('month', order_date) m, sum(q) u, sum(q * discounted_price_inr) / sum(q) p
             FROM (SELECT *, {sql_number('quantity')} q FROM win)
             WHERE q > 0 AND discounted_price_inr > 0 AND subcategory IS NOT NULL AND product_name IS NOT NULL GROUP BY 1, 2, 3),
d AS (SELECT *, CASE WHEN max(p) OVER w - min(p) OVER w > 1e-12 * max(p) OVER w THEN ln(p) - avg(ln(p)) OVER w ELSE 0 END x,
             CASE WHEN max(u) OVER w > min(u) OVER w THEN ln(u) - avg(ln(u)) OVER w ELSE 0 END y
      FROM months WINDOW w AS (PARTITION BY subcategory, product_name))
SELECT subcategory, count(DISTINCT product_name) products, count(*) product_months,
       sum(x * y) / nullif(sum(x * x), 0) elasticity,
       sum(x * y) ^ 2 / nullif(sum(x * x) * sum(y * y), 0) r2 FROM d GROUP BY 1""", 5)
