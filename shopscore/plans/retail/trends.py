"""Revenue over time and across places: growth series, rankings, heatmaps and rollups.

Series pages aggregate detail rows to one row per period first and only then
build the calendar spine and period-on-period growth, so the windows without
partitioning below only ever see aggregated frames (tens to hundreds of rows).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscore.operators.calendar import fill_spine, period_end, period_start
from shopscore.operators.ranking import top_k
from shopscore.plans.retail.lines import (last_years, latest_year, lines_job as _job, month_name, pct, recent_years,
                                          retail_sql, revenue, with_totals)

def _all():
    return Window.partitionBy()


def _growth(series: DataFrame, order_col: str, value: str = "revenue") -> DataFrame:
    """Add growth_pct versus the previous row; null for the first row and when the previous is 0."""
    prev = F.lag(value).over(Window.orderBy(order_col))
    return series.withColumn("growth_pct", F.when(prev != 0, (F.col(value) - prev) / prev * 100.0))


def _period_series(lines: DataFrame, freq: str) -> DataFrame:
    """Revenue per period start with empty periods filled as 0."""
    agg = lines.groupBy(period_start(F.col("order_date"), freq).alias("p")).agg(revenue().alias("revenue"))
    return fill_spine(agg, "p", freq, {"revenue": F.lit(0.0)})


def mom_growth(lines: DataFrame) -> DataFrame:
    """Month-on-month revenue growth over the latest order year, empty months included."""
    s = _period_series(latest_year(lines), "month")
    s = s.select(period_end(F.col("p"), "month").alias("month_end"), "revenue")
    return _growth(s, "month_end")


def wow_growth(lines: DataFrame, weeks: int = 8) -> DataFrame:
    """Week-on-week growth over the last ``weeks`` Monday-to-Sunday weeks of the latest year."""
    s = _period_series(latest_year(lines), "week")
    s = s.select(period_end(F.col("p"), "week").alias("week_end"), "revenue")
    kept = top_k(s, weeks, [F.col("week_end").desc()], "_r").drop("_r")
    return _growth(kept, "week_end")


def rising_subcategories(lines: DataFrame, k: int = 10) -> DataFrame:
    """Subcategories with the largest growth from the previous to the latest month of the latest year."""
    by_month = latest_year(lines).groupBy("subcategory", F.month("order_date").alias("_m")).agg(
        revenue().alias("_r"))
    last = by_month.agg(F.max("_m").alias("_last"))
    # one-row frame; the per-(subcategory, month) frame holds at most 12 rows per subcategory
    by_month = by_month.crossJoin(F.broadcast(last))
    per = by_month.groupBy("subcategory").agg(
        F.sum(F.when(F.col("_m") == F.col("_last"), F.col("_r"))).alias("this_month"),
        F.sum(F.when(F.col("_m") == F.col("_last") - 1, F.col("_r"))).alias("last_month"))
    per = per.where(F.col("this_month").isNotNull() & F.col("last_month").isNotNull())
    per = per.withColumn("growth_pct", F.try_divide(F.col("this_month") - F.col("last_month"),
                                                    F.col("last_month")) * 100.0)
    return top_k(per, k, [F.col("growth_pct").desc_nulls_last(), F.col("subcategory").asc()]).select(
        F.col("rank").cast("int"), "subcategory", "this_month", "last_month", "growth_pct")


def monthly_active_customers(lines: DataFrame) -> DataFrame:
    """Distinct buying customers per month of the latest year, empty months as 0."""
    agg = latest_year(lines).groupBy(period_start(F.col("order_date"), "month").alias("month_start")).agg(
        F.countDistinct("customer_id").alias("active_customers"))
    return fill_spine(agg, "month_start", "month", {"active_customers": F.lit(0).cast("bigint")})


def revenue_trend(lines: DataFrame, freq: str = "month", years_back: int = 5) -> DataFrame:
    """Revenue per month, quarter or year over the last six years, empty periods as 0, with growth."""
    if freq not in ("month", "quarter", "year"):
        raise ValueError(f"freq must be month, quarter or year, not {freq!r}")
    s = _period_series(last_years(lines, years_back), freq)
    s = s.select(period_end(F.col("p"), freq).alias("period_end"), "revenue")
    return _growth(s, "period_end")


def growth_forecast(lines: DataFrame, steps: int = 6, years_back: int = 5) -> DataFrame:
    """Compound the mean month-on-month growth from the last month's revenue over the next months."""
    s = _period_series(last_years(lines, years_back), "month")
    prev = F.lag("revenue").over(Window.orderBy("p"))
    s = s.withColumn("_g", F.when(prev != 0, (F.col("revenue") - prev) / prev))
    last = F.max_by("revenue", "p")
    one = s.agg(F.avg("_g").alias("g"), last.alias("L"), F.max("p").alias("lp"))
    out = one.select(F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "g", "L", "lp")
    return out.select(
        F.col("step").cast("int"), F.last_day(F.add_months("lp", F.col("step"))).alias("month_end"),
        (F.col("L") * F.pow(1 + F.col("g"), F.col("step"))).alias("forecast_revenue"))


def seasonal_mean(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Mean line value per calendar month (all years pooled), January first."""
    return last_years(lines, years_back).groupBy(F.month("order_date").cast("int").alias("month")).agg(
        F.first(month_name()).alias("month_name"), F.avg("final_amount_inr").alias("mean_order_value"))


def top15_subcategories(lines: DataFrame, k: int = 15, share_top: int = 10, years_back: int = 5) -> DataFrame:
    """Top subcategories by six-year revenue with each share and the top-ten share of all revenue."""
    per = last_years(lines, years_back).groupBy("subcategory").agg(revenue().alias("revenue"))
    order = [F.col("revenue").desc(), F.col("subcategory").asc()]
    top_sum = top_k(per, share_top, order).agg(F.sum("revenue").alias("_top"))
    per = with_totals(per, F.sum("revenue").alias("_total")).crossJoin(F.broadcast(top_sum))
    ranked = top_k(per, k, order)
    return ranked.select(F.col("rank").cast("int"), "subcategory", "revenue",
                         pct(F.col("revenue"), F.col("_total")).alias("share_pct"),
                         pct(F.col("_top"), F.col("_total")).alias("top10_share_pct"))


def top5_monthly_trend(lines: DataFrame, k: int = 5, years_back: int = 5) -> DataFrame:
    """Monthly revenue of the k largest subcategories over the last six years."""
    per = recent_years(lines.groupBy("order_year", F.date_format("order_date", "yyyy-MM").alias("year_month"),
                                     "subcategory").agg(revenue().alias("revenue")), years_back)
    per = per.where("subcategory is not null").groupBy("year_month", "subcategory").agg(F.sum("revenue").alias("revenue"))
    # Months times subcategories: few enough rows to rank in one window.
    total = F.sum("revenue").over(Window.partitionBy("subcategory"))
    ranked = per.withColumn("_total", total).withColumn("_k", F.dense_rank().over(
        Window.orderBy(F.col("_total").desc(), F.col("subcategory"))))
    return ranked.where(F.col("_k") <= k).select(
        "year_month", "subcategory", "revenue")


def geo_rollup(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Revenue by tier, state and city with subtotals (level 3 city ... level 0 grand total)."""
    win = last_years(lines, years_back).withColumn("customer_city", F.trim("customer_city"))
    r = win.rollup("customer_tier", "customer_state", "customer_city").agg(
        revenue().alias("revenue"), F.grouping_id().alias("_g"))
    level = (F.when(F.col("_g") == 0, 3).when(F.col("_g") == 1, 2).when(F.col("_g") == 3, 1).otherwise(0))
    return r.select(level.cast("int").alias("level"), "customer_tier", "customer_state", "customer_city", "revenue")


def top_cities(lines: DataFrame, k: int = 10, years_back: int = 5) -> DataFrame:
    """The k customer cities (trimmed) with the most six-year revenue."""
    per = last_years(lines, years_back).groupBy(F.trim("customer_city").alias("customer_city")).agg(
        revenue().alias("revenue"))
    return top_k(per, k, [F.col("revenue").desc(), F.col("customer_city").asc()]).select(
        F.col("rank").cast("int"), "customer_city", "revenue")


def low_value_cities(lines: DataFrame, min_lines: int = 5, k: int = 10, years_back: int = 5) -> DataFrame:
    """Cities with more than ``min_lines`` lines and the lowest mean line value."""
    per = last_years(lines, years_back).groupBy(F.trim("customer_city").alias("customer_city")).agg(
        F.avg("final_amount_inr").alias("avg_order_value"), F.count(F.lit(1)).alias("order_count"))
    per = per.where(F.col("order_count") > min_lines)
    return top_k(per, k, [F.col("avg_order_value").asc(), F.col("customer_city").asc()]).select(
        F.col("rank").cast("int"), "customer_city", "avg_order_value", "order_count")


# Spark's dayofweek numbers days 1 = Sunday ... 7 = Saturday; output columns run Monday first.
WEEKDAY_COLUMNS = [("mon", 2), ("tue", 3), ("wed", 4), ("thu", 5), ("fri", 6), ("sat", 7), ("sun", 1)]


def month_weekday_heatmap(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Revenue per calendar month and weekday (Monday first), all years pooled; null for no lines."""
    win = last_years(lines, years_back).withColumn("_dow", F.dayofweek("order_date"))
    cells = [F.sum(F.when(F.col("_dow") == d, F.col("final_amount_inr"))).alias(name)
             for name, d in WEEKDAY_COLUMNS]
    return win.groupBy(F.month("order_date").cast("int").alias("month")).agg(
        F.first(month_name()).alias("month_name"), *cells)


def _pooled_months(lines: DataFrame) -> DataFrame:
    per = lines.groupBy(F.month("order_date").cast("int").alias("month")).agg(
        F.first(month_name()).alias("month_name"), revenue().alias("revenue"))
    return per.withColumn("_avg", F.avg("revenue").over(_all()))


def peak_months(lines: DataFrame, factor: float = 1.1, years_back: int = 5) -> DataFrame:
    """Calendar months whose pooled revenue exceeds ``factor`` times the mean month."""
    per = _pooled_months(last_years(lines, years_back))
    return per.where(F.col("revenue") > factor * F.col("_avg")).select(
        "month", "month_name", "revenue", F.try_divide(F.col("revenue"), F.col("_avg")).alias("ratio"))


def promo_calendar(lines: DataFrame, peak: float = 1.2, slump: float = 0.8, years_back: int = 3) -> DataFrame:
    """Label each calendar month Peak, Slump or Stable by pooled revenue against the mean month."""
    per = _pooled_months(last_years(lines, years_back))
    label = (F.when(F.col("revenue") > peak * F.col("_avg"), "Peak (Overstock)")
             .when(F.col("revenue") < slump * F.col("_avg"), "Slump (Promote)").otherwise("Stable"))
    return per.select("month", "month_name", "revenue", label.alias("performance"))


def prime_lift(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Mean, total and count of line value for prime and non-prime lines, with the prime lift."""
    per = last_years(lines, years_back).where(F.col("is_prime_member").isNotNull()).groupBy(
        "is_prime_member").agg(F.avg("final_amount_inr").alias("mean_value"),
                               revenue().alias("total_value"), F.count(F.lit(1)).alias("line_count"))
    p = F.max(F.when(F.col("is_prime_member"), F.col("mean_value"))).over(_all())
    n = F.max(F.when(~F.col("is_prime_member"), F.col("mean_value"))).over(_all())
    return per.withColumn("aov_lift_pct", F.try_divide(p - n, n) * 100.0)


def approx_monthly_active_customers(lines: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct customers per month over all years, from mergeable HLL sketches.

    Sketches are built per task and merged, so a month's customers are never
    collected in one place; lgConfigK 14 gives about 0.8 % standard error, and
    small months stay exact because the sketch keeps distinct hashes until it fills.
    """
    agg = lines.groupBy(period_start(F.col("order_date"), "month").alias("month_start")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_customers"))
    return fill_spine(agg, "month_start", "month", {"approx_customers": F.lit(0).cast("bigint")})


mom_growth_job = _job(mom_growth)
wow_growth_job = _job(wow_growth)
rising_subcategories_job = _job(rising_subcategories)
monthly_active_customers_job = _job(monthly_active_customers)
revenue_trend_job = _job(revenue_trend)
growth_forecast_job = _job(growth_forecast)
seasonal_mean_job = _job(seasonal_mean)
top15_subcategories_job = _job(top15_subcategories)
top5_monthly_trend_job = _job(top5_monthly_trend)
geo_rollup_job = _job(geo_rollup)
top_cities_job = _job(top_cities)
low_value_cities_job = _job(low_value_cities)
month_weekday_heatmap_job = _job(month_weekday_heatmap)
peak_months_job = _job(peak_months)
promo_calendar_job = _job(promo_calendar)
prime_lift_job = _job(prime_lift)
approx_monthly_active_customers_job = _job(approx_monthly_active_customers)


def _series_sql(source: str, unit: str, step: str, end_expr: str) -> str:
    return f"""
, agg AS (SELECT CAST(date_trunc('{unit}', order_date) AS DATE) p, sum(final_amount_inr) r FROM {source} GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL {step})) AS DATE) p FROM agg),
s AS (SELECT sp.p, coalesce(agg.r, 0) revenue FROM sp LEFT JOIN agg USING (p))"""


MOM_GROWTH_SQL = retail_sql(_series_sql("ly", "month", "1 MONTH", "") + """
SELECT CAST(last_day(p) AS DATE) month_end, revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY p) <> 0
            THEN (revenue - lag(revenue) OVER (ORDER BY p)) / lag(revenue) OVER (ORDER BY p) * 100 END growth_pct
FROM s""")

WOW_GROWTH_SQL = retail_sql(_series_sql("ly", "week", "7 DAY", "") + """,
k AS (SELECT * FROM s ORDER BY p DESC LIMIT 8)
SELECT CAST(p + INTERVAL 6 DAY AS DATE) week_end, revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY p) <> 0
            THEN (revenue - lag(revenue) OVER (ORDER BY p)) / lag(revenue) OVER (ORDER BY p) * 100 END growth_pct
FROM k""")

RISING_SUBCATEGORIES_SQL = retail_sql("""
, per AS (SELECT subcategory,
               sum(final_amount_inr) FILTER (WHERE month(order_date) = (SELECT max(month(order_date)) FROM ly)) this_month,
               sum(final_amount_inr) FILTER (WHERE month(order_date) = (SELECT max(month(order_date)) FROM ly) - 1)
                 last_month
        FROM ly GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY growth_pct DESC NULLS LAST, subcategory NULLS FIRST) AS INT) rank,
                      subcategory, this_month, last_month, growth_pct
               FROM (SELECT *, (this_month - last_month) / last_month * 100 growth_pct FROM per
                     WHERE this_month IS NOT NULL AND last_month IS NOT NULL)) WHERE rank <= 10""")

MONTHLY_ACTIVE_CUSTOMERS_SQL = retail_sql("""
, agg AS (SELECT CAST(date_trunc('month', order_date) AS DATE) month_start, count(DISTINCT customer_id) c FROM ly GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH)) AS DATE) month_start FROM agg)
SELECT month_start, coalesce(c, 0) active_customers FROM sp LEFT JOIN agg USING (month_start)""")

REVENUE_TREND_SQL = retail_sql(_series_sql("win", "month", "1 MONTH", "") + """
SELECT CAST(last_day(p) AS DATE) period_end, revenue,
       CASE WHEN lag(revenue) OVER (ORDER BY p) <> 0
            THEN (revenue - lag(revenue) OVER (ORDER BY p)) / lag(revenue) OVER (ORDER BY p) * 100 END growth_pct
FROM s""", 5)

GROWTH_FORECAST_SQL = retail_sql(_series_sql("win", "month", "1 MONTH", "") + """,
g AS (SELECT avg(gr) g FROM (SELECT CASE WHEN lag(revenue) OVER (ORDER BY p) <> 0
            THEN (revenue - lag(revenue) OVER (ORDER BY p)) / lag(revenue) OVER (ORDER BY p) END gr FROM s)),
l AS (SELECT arg_max(revenue, p) r, max(p) p FROM s)
SELECT CAST(i AS INT) step, CAST(last_day(l.p + to_months(CAST(i AS INT))) AS DATE) month_end,
       l.r * pow(1 + g.g, i) forecast_revenue
FROM g, l, range(1, 7) t(i)""", 5)

SEASONAL_MEAN_SQL = retail_sql("""
SELECT CAST(month(order_date) AS INT) AS "month", monthname(any_value(order_date)) month_name,
       avg(final_amount_inr) mean_order_value FROM win GROUP BY 1""", 5)

TOP15_SUBCATEGORIES_SQL = retail_sql("""
, per AS (SELECT subcategory, sum(final_amount_inr) revenue FROM win GROUP BY 1),
r AS (SELECT row_number() OVER (ORDER BY revenue DESC, subcategory NULLS FIRST) rank, * FROM per)
SELECT CAST(rank AS INT) rank, subcategory, revenue, revenue / (SELECT sum(revenue) FROM per) * 100 share_pct,
       (SELECT sum(revenue) FROM r WHERE rank <= 10) / (SELECT sum(revenue) FROM per) * 100 top10_share_pct
FROM r WHERE rank <= 15""", 5)

TOP5_MONTHLY_TREND_SQL = retail_sql("""
, top AS (SELECT subcategory FROM (SELECT subcategory, sum(final_amount_inr) r FROM win
                                  WHERE subcategory IS NOT NULL GROUP BY 1) ORDER BY r DESC, subcategory LIMIT 5)
SELECT strftime(order_date, '%Y-%m') year_month, subcategory, sum(final_amount_inr) revenue
FROM win WHERE subcategory IN (SELECT subcategory FROM top) GROUP BY 1, 2""", 5)

GEO_ROLLUP_SQL = retail_sql("""
SELECT CAST(3 - grouping(customer_tier) - grouping(customer_state) - grouping(c) AS INT) level,
       customer_tier, customer_state, c customer_city, sum(final_amount_inr) revenue
FROM (SELECT *, trim(customer_city) c FROM win) GROUP BY ROLLUP (customer_tier, customer_state, c)""", 5)

TOP_CITIES_SQL = retail_sql("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, customer_city NULLS FIRST) AS INT) rank,
                      customer_city, revenue
               FROM (SELECT trim(customer_city) customer_city, sum(final_amount_inr) revenue FROM win GROUP BY 1))
WHERE rank <= 10""", 5)

LOW_VALUE_CITIES_SQL = retail_sql("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY avg_order_value, customer_city NULLS FIRST) AS INT) rank,
                      customer_city, avg_order_value, order_count
               FROM (SELECT trim(customer_city) customer_city, avg(final_amount_inr) avg_order_value, count(*) order_count
                     FROM win GROUP BY 1) WHERE order_count > 5)
WHERE rank <= 10""", 5)

MONTH_WEEKDAY_HEATMAP_SQL = retail_sql("""
SELECT CAST(month(order_date) AS INT) AS "month", monthname(any_value(order_date)) month_name,
       sum(final_amount_inr) FILTER (WHERE isodow(order_date) = 1) mon,
       sum(final_amount_inr) FILTER (WHERE isodow(order_date) = 2) tue,
       sum(final_amount_inr) FILTER (WHERE isodow(order_date) = 3) wed,
       sum(final_amount_inr) FILTER (WHERE isodow(order_date) = 4) thu,
       sum(final_amount_inr) FILTER (WHERE isodow(order_date) = 5) fri,
       sum(final_amount_inr) FILTER (WHERE isodow(order_date) = 6) sat,
       sum(final_amount_inr) FILTER (WHERE isodow(order_date) = 7) sun
FROM win GROUP BY 1""", 5)

PEAK_MONTHS_SQL = retail_sql("""
, per AS (SELECT CAST(month(order_date) AS INT) AS "month", monthname(any_value(order_date)) month_name,
                 sum(final_amount_inr) revenue FROM win GROUP BY 1)
SELECT month, month_name, revenue, revenue / (SELECT avg(revenue) FROM per) ratio
FROM per WHERE revenue > 1.1 * (SELECT avg(revenue) FROM per)""", 5)

PROMO_CALENDAR_SQL = retail_sql("""
, per AS (SELECT CAST(month(order_date) AS INT) AS "month", monthname(any_value(order_date)) month_name,
                 sum(final_amount_inr) revenue FROM win GROUP BY 1)
SELECT month, month_name, revenue,
       CASE WHEN revenue > 1.2 * (SELECT avg(revenue) FROM per) THEN 'Peak (Overstock)'
            WHEN revenue < 0.8 * (SELECT avg(revenue) FROM per) THEN 'Slump (Promote)' ELSE 'Stable' END performance
FROM per""", 3)

PRIME_LIFT_SQL = retail_sql("""
, per AS (SELECT is_prime_member, avg(final_amount_inr) mean_value, sum(final_amount_inr) total_value,
                 count(*) line_count FROM win WHERE is_prime_member IS NOT NULL GROUP BY 1)
SELECT *, ((SELECT mean_value FROM per WHERE is_prime_member) - (SELECT mean_value FROM per WHERE NOT is_prime_member))
          / (SELECT mean_value FROM per WHERE NOT is_prime_member) * 100 aov_lift_pct FROM per""", 5)
