"""Product pages: product classes, brands, velocity and stock, ratings, returns, launches, baskets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.functions.text import is_returned_lenient
from shopscore.operators.ranking import global_rank, top_k
from shopscore.operators.stats import box_summary, least_squares
from shopscore.plans.retail.lines import (MONTH_ABBR_FMT, days_num, last_years, lines_job as _job,
                                          month_name, pct, quantity_num, read_lines, read_stock, retail_sql, revenue,
                                          sql_number, with_totals)
from shopscore.session import cut_lineage

def product_matrix(lines: DataFrame, years_back: int = 5, star_rating: float = 4.0,
                   poor_rating: float = 3.5) -> DataFrame:
    """Per subcategory revenue, lines, units and rating, classed against the median subcategory revenue."""
    per = last_years(lines, years_back).groupBy("subcategory").agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("order_count"),
        F.sum(quantity_num()).alias("units"), F.avg("product_rating").alias("avg_rating"))
    med = per.agg(F.percentile("revenue", 0.5).alias("_med"))
    per = per.crossJoin(F.broadcast(med))  # one-row frame
    status = (F.when((F.col("revenue") > F.col("_med")) & (F.col("avg_rating") >= star_rating),
                     "Star (High Value & Quality)")
              .when(F.col("revenue") > F.col("_med"), "Cash Cow (High Value)")
              .when(F.col("avg_rating") < poor_rating, "Underperformer (Quality Issue)")
              .otherwise("Niche / Emerging"))
    return per.select("subcategory", "revenue", "order_count", "units", "avg_rating", status.alias("status"))


def top_brands(lines: DataFrame, k: int = 10, years_back: int = 5) -> DataFrame:
    """The k brands with the most six-year revenue."""
    per = last_years(lines, years_back).groupBy("brand").agg(revenue().alias("revenue"))
    return top_k(per, k, [F.col("revenue").desc(), F.col("brand").asc()]).select(
        F.col("rank").cast("int"), "brand", "revenue")


def _velocity(win: DataFrame) -> DataFrame:
    """Units per subcategory and units per day of the window's date span (1 when the span is 0).

    The span comes from the per-subcategory first and last dates (a one-row
    aggregate of the small per-subcategory frame).
    """
    per = win.groupBy("subcategory").agg(F.sum(quantity_num()).alias("units"), F.count(F.lit(1)).alias("orders"),
                                         F.min("order_date").alias("_lo"), F.max("order_date").alias("_hi"))
    span = per.agg(F.datediff(F.max("_hi"), F.min("_lo")).alias("_span"))
    per = per.crossJoin(F.broadcast(span))  # one-row frame
    span_days = F.when(F.col("_span") == 0, F.lit(1)).otherwise(F.col("_span"))
    return per.withColumn("daily_velocity", F.col("units") / span_days).drop("_lo", "_hi", "_span")


def sales_velocity(lines: DataFrame, k: int = 15, years_back: int = 5) -> DataFrame:
    """Units sold per day per subcategory over the data span, top k.

    ``orders`` counts distinct transaction ids; current lines hold one row per
    id, so a plain count gives the same number without a distinct aggregate.
    """
    per = _velocity(last_years(lines, years_back))
    return top_k(per, k, [F.col("daily_velocity").desc_nulls_last(), F.col("subcategory").asc()]).select(
        F.col("rank").cast("int"), "subcategory", "units", "orders", "daily_velocity")


def _stock_by_subcategory(stock: DataFrame) -> DataFrame:
    per_date = stock.groupBy("subcategory", "snapshot_date").agg(F.sum("units_on_hand").alias("_u"))
    return per_date.groupBy("subcategory").agg(
        F.avg("_u").alias("_avg_stock"), F.max_by("_u", "snapshot_date").alias("_current"))


def inventory_turnover(lines: DataFrame, stock: DataFrame, assumed_rate: float = 0.15,
                       years_back: int = 5) -> DataFrame:
    """Units sold over average stock per subcategory; assumes a share of units where no snapshots exist."""
    units = last_years(lines, years_back).groupBy("subcategory").agg(F.sum(quantity_num()).alias("units"))
    st = _stock_by_subcategory(stock).withColumn("_has", F.lit(True))
    j = units.join(st, "subcategory", "left")
    avg_inv = F.when(F.col("_has"), F.col("_avg_stock")).otherwise(F.col("units") * assumed_rate)
    j = j.select("subcategory", "units", avg_inv.cast("double").alias("avg_inventory"),
                 F.when(F.col("_has"), "snapshot").otherwise("assumed").alias("inventory_source"))
    return j.select("subcategory", "units", "avg_inventory",
                    F.when(F.col("avg_inventory") != 0, F.col("units") / F.col("avg_inventory")).alias("turnover_ratio"),
                    "inventory_source")


def stockout_risk(lines: DataFrame, stock: DataFrame, default_stock: float = 150.0, max_days: float = 30.0,
                  years_back: int = 5) -> DataFrame:
    """Subcategories whose current stock lasts fewer than ``max_days`` at the recent daily pace."""
    per = _velocity(last_years(lines, years_back))
    st = _stock_by_subcategory(stock).withColumn("_has", F.lit(True))
    j = per.join(st, "subcategory", "left")
    cur = F.when(F.col("_has"), F.col("_current")).otherwise(F.lit(default_stock)).cast("double")
    j = j.select("subcategory", "daily_velocity", cur.alias("current_stock"))
    days = F.when(F.col("daily_velocity") > 0, F.col("current_stock") / F.col("daily_velocity"))
    return j.withColumn("days_until_stockout", days).where(F.col("days_until_stockout") < max_days)


def seasonal_demand(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Units sold per calendar month, all years pooled."""
    return last_years(lines, years_back).groupBy(F.month("order_date").cast("int").alias("month")).agg(
        F.first(F.date_format("order_date", MONTH_ABBR_FMT)).alias("month_abbr"),
        F.sum(quantity_num()).alias("units"))


def festival_lift(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Mean units per line on festival-sale lines versus normal lines."""
    win = last_years(lines, years_back).where(F.col("is_festival_sale").isNotNull())
    return win.groupBy(F.when(F.col("is_festival_sale"), "Festival Sale").otherwise("Normal Day").alias("label")).agg(
        F.avg(quantity_num()).alias("mean_quantity"), F.count(F.lit(1)).alias("lines"))


def reorder_plan(lines: DataFrame, service_factor: float = 1.65, years_back: int = 5) -> DataFrame:
    """Safety stock and reorder point per subcategory from quantity spread and mean delivery time."""
    win = last_years(lines, years_back).select("subcategory", quantity_num().alias("q"), days_num().alias("d"))
    per = win.groupBy("subcategory").agg(
        F.avg("q").alias("avg_quantity"),
        F.when(F.count("q") < 2, F.lit(0.0)).otherwise(F.stddev_samp("q")).alias("std_quantity"),
        F.avg("d").alias("avg_lead_time"))
    safety = F.col("std_quantity") * service_factor * F.sqrt("avg_lead_time")
    return per.select("subcategory", "avg_quantity", "std_quantity", "avg_lead_time", safety.alias("safety_stock"),
                      (F.col("avg_quantity") * F.col("avg_lead_time") + safety).alias("reorder_point"))


def rating_distribution(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Lines per distinct product rating."""
    return last_years(lines, years_back).where(F.col("product_rating").isNotNull()).groupBy(
        "product_rating").agg(F.count(F.lit(1)).alias("lines"))


def rating_revenue_fit(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Mean rating and revenue per subcategory, with the least-squares line of revenue on rating."""
    per = last_years(lines, years_back).groupBy("subcategory").agg(
        F.avg("product_rating").alias("avg_rating"), revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"))
    fit = per.where(F.col("avg_rating").isNotNull()).agg(*least_squares("revenue", "avg_rating"))
    return per.crossJoin(F.broadcast(fit))  # one-row frame


def return_rate(lines: DataFrame, k: int = 10, years_back: int = 5) -> DataFrame:
    """Return rate (lenient rule) and mean rating per subcategory, top k by return rate."""
    win = last_years(lines, years_back).withColumn("_ret", is_returned_lenient("return_status"))
    per = win.groupBy("subcategory").agg(F.count(F.lit(1)).alias("lines"), F.count_if("_ret").alias("returns"),
                                         F.avg("product_rating").alias("avg_rating"))
    per = with_totals(per, F.sum("returns").alias("_r"), F.sum("lines").alias("_l"))
    per = per.withColumn("return_rate_pct", pct(F.col("returns"), F.col("lines"))).withColumn(
        "overall_return_rate_pct", pct(F.col("_r"), F.col("_l")))
    return top_k(per, k, [F.col("return_rate_pct").desc(), F.col("subcategory").asc()]).select(
        F.col("rank").cast("int"), "subcategory", "lines", "returns", "return_rate_pct", "avg_rating",
        "overall_return_rate_pct")


def hero_products(lines: DataFrame, min_lines: int = 5, k: int = 10, years_back: int = 5) -> DataFrame:
    """Best-rated products with more than ``min_lines`` lines."""
    per = last_years(lines, years_back).groupBy("product_name").agg(
        F.avg("product_rating").alias("avg_rating"), F.count(F.lit(1)).alias("lines"))
    per = per.where((F.col("lines") > min_lines) & F.col("avg_rating").isNotNull())
    return top_k(per, k, [F.col("avg_rating").desc(), F.col("lines").desc(), F.col("product_name").asc()]).select(
        F.col("rank").cast("int"), "product_name", "avg_rating", "lines")


def launch_scorecard(lines: DataFrame, days: int = 180, good_rating: float = 4.0, years_back: int = 5) -> DataFrame:
    """Products first sold within the last ``days`` days of the window: units, revenue, discount, rating."""
    per = last_years(lines, years_back).groupBy("product_name").agg(
        F.min("category").alias("category"), F.min("brand").alias("brand"),
        F.min("order_date").alias("launch_date"), F.max("order_date").alias("_last"),
        F.sum(quantity_num()).alias("units"), revenue().alias("revenue"),
        F.avg("discount_percent").alias("avg_discount"), F.avg("product_rating").alias("avg_rating"))
    max_date = per.agg(F.max("_last").alias("_max"))
    new = per.crossJoin(F.broadcast(max_date)).where(F.col("launch_date") >= F.date_sub("_max", days))
    new = new.withColumn("well_rated", F.col("avg_rating") >= good_rating)
    # New products are ranked with a distributed sort: their number grows with the catalogue.
    ranked = global_rank(new, [F.col("units").desc_nulls_last(), F.col("product_name").asc()], "units_rank")
    return ranked.select("product_name", "category", "brand", "launch_date", "units", "revenue",
                         "avg_discount", "avg_rating", "well_rated", F.col("units_rank").cast("int"))


def launch_analysis(lines: DataFrame, days: int = 180, good_rating: float = 4.0, years_back: int = 5) -> DataFrame:
    """How new products are taken up: discount effect on quantity, share of well-rated launches and price spread.

    One row for all products first sold within the last ``days`` days of the
    window, one per category and one per brand. Their lines are written once.
    """
    win = last_years(lines, years_back)
    sold = win.groupBy("product_name").agg(F.min("order_date").alias("_first"), F.max("order_date").alias("_last"))
    new = with_totals(sold, F.max("_last").alias("_newest")).where(
        F.col("product_name").isNotNull() & (F.col("_first") >= F.date_sub("_newest", days)))
    launched = cut_lineage(win.join(new, "product_name", "left_semi").select(
        "product_name", "category", "brand", "final_amount_inr", "discount_percent", "discounted_price_inr",
        "product_rating", quantity_num().alias("quantity")))
    levels = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("name")) for level, name in (
        ("all", F.lit("all")), ("category", F.col("category")), ("brand", F.col("brand")))])
    rows = launched.withColumn("_group", F.explode(levels)).select("_group.*", *launched.columns).where(
        F.col("name").isNotNull())
    by = ["level", "name"]
    rated = rows.groupBy(*by, "product_name").agg(F.avg("product_rating").alias("_rating")).groupBy(*by).agg(
        F.count(F.lit(1)).alias("products"),
        pct(F.count_if(F.col("_rating") >= good_rating), F.count(F.lit(1))).alias("well_rated_pct"))
    taken = rows.groupBy(*by).agg(revenue().alias("revenue"), F.avg("discount_percent").alias("avg_discount"),
                                  *least_squares("quantity", "discount_percent")[:2])
    prices = box_summary(rows, by, "discounted_price_inr", many_values=True)
    return taken.join(rated, by).join(prices, by, "left").select(
        *by, "products", "revenue", "avg_discount", "well_rated_pct", "slope", "intercept", "min", "q1", "median",
        "q3", "max", F.coalesce("outliers", F.lit(0)).alias("outliers"))


def discount_histogram(lines: DataFrame, bins: int = 20, years_back: int = 5) -> DataFrame:
    """Counts of discount percent in equal-width bins between its min and max (empty bins as 0)."""
    vals = last_years(lines, years_back).where(F.col("discount_percent").isNotNull()).select(
        F.col("discount_percent").alias("x"))
    rng = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi"))
    nb = F.when(F.col("hi") > F.col("lo"), F.lit(bins)).otherwise(F.lit(1))
    rng = rng.withColumn("nb", nb).withColumn("w", (F.col("hi") - F.col("lo")) / F.col("nb"))
    x = vals.crossJoin(F.broadcast(rng))  # one-row frame
    raw = F.floor((F.col("x") - F.col("lo")) / F.col("w")) + 1
    b = F.when(F.col("w") == 0, F.lit(1)).otherwise(raw)
    # Guard floating-point edges so each value lands where lo + (b-1)w <= x < lo + bw holds.
    b = F.when(b > 1, F.when(F.col("x") < F.col("lo") + (b - 1) * F.col("w"), b - 1).otherwise(b)).otherwise(b)
    b = F.when((b < F.col("nb")) & (F.col("x") >= F.col("lo") + b * F.col("w")), b + 1).otherwise(b)
    b = F.least(F.greatest(b, F.lit(1)), F.col("nb"))
    counts = x.groupBy(b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("lines"))
    spine = rng.select(F.explode(F.sequence(F.lit(1), F.col("nb"))).alias("bin"), "lo", "w")
    return spine.join(counts, "bin", "left").select(
        F.col("bin").cast("int"), (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("bin_start"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("bin_end"),
        F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"))


def brand_share(lines: DataFrame, years_back: int = 3) -> DataFrame:
    """Lines and revenue per brand with each brand's share of both."""
    per = last_years(lines, years_back).groupBy("brand").agg(F.count(F.lit(1)).alias("lines"),
                                                             revenue().alias("revenue"))
    per = with_totals(per, F.sum("lines").alias("_l"), F.sum("revenue").alias("_r"))
    return per.select("brand", "lines", "revenue", pct(F.col("lines"), F.col("_l")).alias("volume_share_pct"),
                      pct(F.col("revenue"), F.col("_r")).alias("value_share_pct"))


def brand_positioning(lines: DataFrame, subcategory: str | None = None, years_back: int = 3) -> DataFrame:
    """Volume-versus-price quadrant of each brand against the median brand."""
    win = last_years(lines, years_back)
    if subcategory is not None:
        win = win.where(F.col("subcategory") == subcategory)
    per = win.groupBy("brand").agg(F.count(F.lit(1)).alias("volume"),
                                   F.avg("final_amount_inr").alias("avg_price"), revenue().alias("revenue"))
    med = per.agg(F.percentile("volume", 0.5).alias("_mv"), F.percentile("avg_price", 0.5).alias("_mp"))
    per = per.crossJoin(F.broadcast(med))  # one-row frame
    hv, hp = F.col("volume") > F.col("_mv"), F.col("avg_price") > F.col("_mp")
    quad = (F.when(hv & hp, "Premium Leader").when(hv, "Volume Player").when(hp, "Premium Niche")
            .otherwise("Budget Niche"))
    return per.select("brand", "volume", "avg_price", "revenue", quad.alias("quadrant"))


def basket_pairs(lines: DataFrame, k: int = 10, years_back: int = 3) -> DataFrame:
    """Most frequent subcategory pairs in one customer's same-day basket, same-subcategory pairs included.

    Lines are first counted per (basket, subcategory), so the pair count of
    (A, B) is n_A x n_B and of (A, A) is n_A(n_A - 1)/2. A basket then holds
    one count per subcategory, and its pairs are formed inside its row, so a
    bulk buyer's basket of thousands of lines costs no more than a small one.
    """
    # Sort key putting null first, then subcategories in byte order.
    key = F.when(F.col("subcategory").isNull(), F.lit("0")).otherwise(F.concat(F.lit("1"), F.col("subcategory")))
    baskets = last_years(lines, years_back).groupBy("customer_id", "order_date", key.alias("k")).agg(
        F.count(F.lit(1)).alias("n")).groupBy("customer_id", "order_date").agg(
        F.collect_list(F.struct("k", "n")).alias("subs"))
    pairs = baskets.select("subs", F.explode("subs").alias("a")).select("a", F.explode("subs").alias("b")).where(
        F.col("a.k") <= F.col("b.k"))
    count = F.when(F.col("a.k") == F.col("b.k"), F.col("a.n") * (F.col("a.n") - 1) / 2).otherwise(
        F.col("a.n") * F.col("b.n"))
    counted = pairs.groupBy(F.col("a.k").alias("k"), F.col("b.k").alias("k2")).agg(
        F.sum(count).cast("bigint").alias("pair_count")).where(F.col("pair_count") > 0)

    def name(c: str) -> Column:
        return F.when(F.col(c) != "0", F.substring(c, 2, 1 << 30))

    return top_k(counted, k, [F.col("pair_count").desc(), F.col("k").asc(), F.col("k2").asc()]).select(
        F.col("rank").cast("int"), name("k").alias("subcategory_a"), name("k2").alias("subcategory_b"), "pair_count")


def upsell_spread(lines: DataFrame, k: int = 15, years_back: int = 3) -> DataFrame:
    """Subcategories with the widest spread of line values."""
    per = last_years(lines, years_back).groupBy("subcategory").agg(
        F.min("final_amount_inr").alias("min_value"), F.max("final_amount_inr").alias("max_value"),
        F.avg("final_amount_inr").alias("mean_value"))
    per = per.withColumn("price_gap", F.col("max_value") - F.col("min_value"))
    return top_k(per, k, [F.col("price_gap").desc(), F.col("subcategory").asc()]).select(
        F.col("rank").cast("int"), "subcategory", "min_value", "max_value", "mean_value", "price_gap")


def category_month_demand(lines: DataFrame, years_back: int = 3) -> DataFrame:
    """Units per calendar month and category, all years pooled."""
    return last_years(lines, years_back).groupBy(F.month("order_date").cast("int").alias("month"), "category").agg(
        F.first(month_name()).alias("month_name"),
        F.coalesce(F.sum(quantity_num()), F.lit(0.0)).alias("units")).select(
        "month", "month_name", "category", "units")


def _stock_job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_lines(spark, base_dir), read_stock(spark, base_dir))
    job.__name__ = job.__qualname__ = f"{fn.__name__}_job"
    job.__doc__ = f"Read ``retail_txn`` and ``stock_levels`` under ``base_dir`` and run :func:`{fn.__name__}`."
    return job


product_matrix_job = _job(product_matrix)
top_brands_job = _job(top_brands)
sales_velocity_job = _job(sales_velocity)
inventory_turnover_job = _stock_job(inventory_turnover)
stockout_risk_job = _stock_job(stockout_risk)
seasonal_demand_job = _job(seasonal_demand)
festival_lift_job = _job(festival_lift)
reorder_plan_job = _job(reorder_plan)
rating_distribution_job = _job(rating_distribution)
rating_revenue_fit_job = _job(rating_revenue_fit)
return_rate_job = _job(return_rate)
hero_products_job = _job(hero_products)
launch_scorecard_job = _job(launch_scorecard)
discount_histogram_job = _job(discount_histogram)
brand_share_job = _job(brand_share)
brand_positioning_job = _job(brand_positioning)
basket_pairs_job = _job(basket_pairs)
upsell_spread_job = _job(upsell_spread)
category_month_demand_job = _job(category_month_demand)
launch_analysis_job = _job(launch_analysis)


_Q = sql_number("quantity")
_D = sql_number("delivery_days")

PRODUCT_MATRIX_SQL = retail_sql(f"""
, per AS (SELECT subcategory, sum(final_amount_inr) revenue, count(*) order_count, sum({_Q}) units,
                 avg(product_rating) avg_rating FROM win GROUP BY 1),
med AS (SELECT quantile_cont(revenue, 0.5) m FROM per)
SELECT subcategory, revenue, order_count, units, avg_rating,
       CASE WHEN revenue > m AND avg_rating >= 4.0 THEN 'Star (High Value & Quality)'
            WHEN revenue > m THEN 'Cash Cow (High Value)'
            WHEN avg_rating < 3.5 THEN 'Underperformer (Quality Issue)' ELSE 'Niche / Emerging' END status
FROM per, med""", 5)

TOP_BRANDS_SQL = retail_sql("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, brand NULLS FIRST) AS INT) rank, brand, revenue
               FROM (SELECT brand, sum(final_amount_inr) revenue FROM win GROUP BY 1)) WHERE rank <= 10""", 5)

_VELOCITY = f"""
, span AS (SELECT CASE WHEN date_diff('day', min(order_date), max(order_date)) = 0 THEN 1
                       ELSE date_diff('day', min(order_date), max(order_date)) END d FROM win),
vel AS (SELECT subcategory, sum({_Q}) units, count(DISTINCT transaction_id) orders,
               sum({_Q}) / (SELECT d FROM span) daily_velocity FROM win GROUP BY 1)"""

SALES_VELOCITY_SQL = retail_sql(_VELOCITY + """
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY daily_velocity DESC NULLS LAST, subcategory NULLS FIRST) AS INT)
                      rank, subcategory, units, orders, daily_velocity FROM vel) WHERE rank <= 15""", 5)

_STOCK = """,
sd AS (SELECT subcategory, snapshot_date, sum(units_on_hand) u FROM stock_levels GROUP BY 1, 2),
st AS (SELECT subcategory, avg(u) avg_stock, arg_max(u, snapshot_date) cur FROM sd GROUP BY 1)"""

INVENTORY_TURNOVER_SQL = retail_sql(f"""
, units AS (SELECT subcategory, sum({_Q}) units FROM win GROUP BY 1)""" + _STOCK + """
SELECT units.subcategory, units,
       CAST(CASE WHEN st.subcategory IS NULL THEN 0.15 * units ELSE avg_stock END AS DOUBLE) avg_inventory,
       units / nullif(CASE WHEN st.subcategory IS NULL THEN 0.15 * units ELSE avg_stock END, 0) turnover_ratio,
       CASE WHEN st.subcategory IS NULL THEN 'assumed' ELSE 'snapshot' END inventory_source
FROM units LEFT JOIN st ON units.subcategory = st.subcategory""", 5)

STOCKOUT_RISK_SQL = retail_sql(_VELOCITY + _STOCK + """
SELECT * FROM (
  SELECT vel.subcategory, daily_velocity,
         CAST(CASE WHEN st.subcategory IS NULL THEN 150 ELSE cur END AS DOUBLE) current_stock,
         CASE WHEN daily_velocity > 0 THEN CAST(CASE WHEN st.subcategory IS NULL THEN 150 ELSE cur END AS DOUBLE)
                                           / daily_velocity END days_until_stockout
  FROM vel LEFT JOIN st ON vel.subcategory = st.subcategory) WHERE days_until_stockout < 30""", 5)

SEASONAL_DEMAND_SQL = retail_sql(f"""
SELECT CAST(month(order_date) AS INT) AS "month", strftime(any_value(order_date), '%b') month_abbr, sum({_Q}) units
FROM win GROUP BY 1""", 5)

FESTIVAL_LIFT_SQL = retail_sql(f"""
SELECT CASE WHEN is_festival_sale THEN 'Festival Sale' ELSE 'Normal Day' END label, avg({_Q}) mean_quantity,
       count(*) lines FROM win WHERE is_festival_sale IS NOT NULL GROUP BY 1""", 5)

REORDER_PLAN_SQL = retail_sql(f"""
, per AS (SELECT subcategory, avg({_Q}) avg_quantity,
                 CASE WHEN count({_Q}) < 2 THEN 0 ELSE stddev_samp({_Q}) END std_quantity, avg({_D}) avg_lead_time
          FROM win GROUP BY 1)
SELECT *, std_quantity * 1.65 * sqrt(avg_lead_time) safety_stock,
       avg_quantity * avg_lead_time + std_quantity * 1.65 * sqrt(avg_lead_time) reorder_point FROM per""", 5)

RATING_DISTRIBUTION_SQL = retail_sql("""
SELECT product_rating, count(*) lines FROM win WHERE product_rating IS NOT NULL GROUP BY 1""", 5)

RATING_REVENUE_FIT_SQL = retail_sql("""
, per AS (SELECT subcategory, avg(product_rating) avg_rating, sum(final_amount_inr) revenue, count(*) lines
          FROM win GROUP BY 1),
fit AS (SELECT regr_slope(revenue, avg_rating) slope, regr_intercept(revenue, avg_rating) intercept,
               regr_r2(revenue, avg_rating) r2 FROM per WHERE avg_rating IS NOT NULL)
SELECT per.*, slope, intercept, r2 FROM per, fit""", 5)

RETURN_RATE_SQL = retail_sql("""
, f AS (SELECT *, coalesce(lower(trim(return_status)) IN ('1', '1.0', 'true', 'yes', 'returned', 'y')
                           OR contains(lower(trim(return_status)), 'return'), false) r FROM win),
per AS (SELECT subcategory, count(*) lines, count(*) FILTER (WHERE r) returns,
               count(*) FILTER (WHERE r) / count(*) * 100 return_rate_pct, avg(product_rating) avg_rating FROM f GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY return_rate_pct DESC, subcategory NULLS FIRST) AS INT) rank,
                      per.*, (SELECT count(*) FILTER (WHERE r) / count(*) * 100 FROM f) overall_return_rate_pct
               FROM per) WHERE rank <= 10""", 5)

HERO_PRODUCTS_SQL = retail_sql("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC, lines DESC, product_name NULLS FIRST) AS INT)
                      rank, * FROM (SELECT product_name, avg(product_rating) avg_rating, count(*) lines FROM win
                                    GROUP BY 1) WHERE lines > 5 AND avg_rating IS NOT NULL) WHERE rank <= 10""", 5)

LAUNCH_SCORECARD_SQL = retail_sql(f"""
, per AS (SELECT product_name, min(category) category, min(brand) brand, min(order_date) launch_date,
                 sum({_Q}) units, sum(final_amount_inr) revenue, avg(discount_percent) avg_discount,
                 avg(product_rating) avg_rating FROM win GROUP BY 1),
new AS (SELECT * FROM per WHERE launch_date >= (SELECT max(order_date) FROM win) - INTERVAL 180 DAY)
SELECT product_name, category, brand, launch_date, units, revenue, avg_discount, avg_rating,
       avg_rating >= 4.0 well_rated,
       CAST(row_number() OVER (ORDER BY units DESC NULLS LAST, product_name NULLS FIRST) AS INT) units_rank
FROM new""", 5)

DISCOUNT_HISTOGRAM_SQL = retail_sql("""
, v AS (SELECT discount_percent x FROM win WHERE discount_percent IS NOT NULL),
r AS (SELECT min(x) lo, max(x) hi, CASE WHEN max(x) > min(x) THEN 20 ELSE 1 END nb FROM v),
w AS (SELECT lo, hi, nb, (hi - lo) / nb w FROM r),
b AS (SELECT CASE WHEN w = 0 THEN 1 ELSE least(nb, greatest(1, CAST(floor((x - lo) / w) AS INT) + 1)) END bin
      FROM v, w),
bins AS (SELECT unnest(range(1, nb + 1)) bin FROM w)
SELECT CAST(bins.bin AS INT) bin, lo + (bins.bin - 1) * w bin_start, lo + bins.bin * w bin_end,
       count(b.bin) lines
FROM bins CROSS JOIN w LEFT JOIN b ON b.bin = bins.bin GROUP BY bins.bin, lo, w""", 5)

BRAND_SHARE_SQL = retail_sql("""
SELECT brand, count(*) lines, sum(final_amount_inr) revenue, count(*) / sum(count(*)) OVER () * 100 volume_share_pct,
       sum(final_amount_inr) / sum(sum(final_amount_inr)) OVER () * 100 value_share_pct FROM win GROUP BY 1""", 3)

BRAND_POSITIONING_SQL = retail_sql("""
, per AS (SELECT brand, count(*) volume, avg(final_amount_inr) avg_price, sum(final_amount_inr) revenue
          FROM win GROUP BY 1),
med AS (SELECT quantile_cont(volume, 0.5) mv, quantile_cont(avg_price, 0.5) mp FROM per)
SELECT brand, volume, avg_price, revenue,
       CASE WHEN volume > mv AND avg_price > mp THEN 'Premium Leader' WHEN volume > mv THEN 'Volume Player'
            WHEN avg_price > mp THEN 'Premium Niche' ELSE 'Budget Niche' END quadrant FROM per, med""", 3)

BASKET_PAIRS_SQL = retail_sql("""
, baskets AS (SELECT customer_id, order_date, list_sort(list(subcategory), 'ASC', 'NULLS FIRST') s, count(*) n
              FROM win GROUP BY 1, 2 HAVING count(*) > 1),
pairs AS (SELECT s[i] a, s[j] b FROM baskets, range(1, n + 1) t1(i), range(1, n + 1) t2(j) WHERE i < j),
per AS (SELECT a subcategory_a, b subcategory_b, count(*) pair_count FROM pairs GROUP BY 1, 2)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY pair_count DESC, subcategory_a NULLS FIRST,
                                              subcategory_b NULLS FIRST) AS INT) rank, * FROM per) WHERE rank <= 10""", 3)

UPSELL_SPREAD_SQL = retail_sql("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY price_gap DESC, subcategory NULLS FIRST) AS INT) rank, * FROM (
  SELECT subcategory, min(final_amount_inr) min_value, max(final_amount_inr) max_value, avg(final_amount_inr) mean_value,
         max(final_amount_inr) - min(final_amount_inr) price_gap FROM win GROUP BY 1)) WHERE rank <= 15""", 3)

CATEGORY_MONTH_DEMAND_SQL = retail_sql(f"""
SELECT CAST(month(order_date) AS INT) AS "month", monthname(any_value(order_date)) month_name, category,
       coalesce(sum({_Q}), 0) units FROM win GROUP BY 1, 3""", 3)

LAUNCH_ANALYSIS_SQL = retail_sql(f"""
, l AS (SELECT *, {sql_number('quantity')} q FROM win WHERE product_name IN (
          SELECT product_name FROM win GROUP BY 1 HAVING min(order_date) >= (SELECT max(order_date) FROM win) - 180)),
g AS (SELECT 'all' AS level, 'all' AS name, * FROM l UNION ALL SELECT 'category', category, * FROM l WHERE category IS NOT NULL
      UNION ALL SELECT 'brand', brand, * FROM l WHERE brand IS NOT NULL),
p AS (SELECT level, name, count(*) products, count(*) FILTER (WHERE r >= 4) / count(*) * 100 well_rated_pct
      FROM (SELECT level, name, product_name, avg(product_rating) r FROM g GROUP BY ALL) GROUP BY ALL),
f AS (SELECT level, name, sum(final_amount_inr) revenue, avg(discount_percent) avg_discount,
             CASE WHEN count(DISTINCT discount_percent) FILTER (WHERE q IS NOT NULL) > 1 THEN regr_slope(q, discount_percent) END slope,
             CASE WHEN count(DISTINCT discount_percent) FILTER (WHERE q IS NOT NULL) > 1 THEN regr_intercept(q, discount_percent) END intercept,
             min(discounted_price_inr) AS min, quantile_cont(discounted_price_inr, 0.25) q1,
             median(discounted_price_inr) median, quantile_cont(discounted_price_inr, 0.75) q3,
             max(discounted_price_inr) AS max FROM g GROUP BY ALL)
SELECT level, name, products, revenue, avg_discount, well_rated_pct, slope, intercept, min, q1, median, q3, max,
       (SELECT count(*) FROM g WHERE g.level = f.level AND g.name = f.name
          AND (discounted_price_inr < q1 - 1.5 * (q3 - q1) OR discounted_price_inr > q3 + 1.5 * (q3 - q1))) outliers
FROM f JOIN p USING (level, name)""", 5)
