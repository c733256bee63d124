"""Executive pages: headline KPIs, month-to-date pace, shares and simple projections.

Queries on "the latest order year" aggregate every current line by
``order_year`` (and the page's key) first, then keep the year they need from
that small aggregate, so the detail rows are read and shuffled once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscore.operators.ranking import top_k
from shopscore.plans.retail.lines import (lines_job as _job, last_years, latest_year, pct, recent_years, retail_sql,
                                          revenue, with_totals)


def _with_latest_year(per_year: DataFrame) -> DataFrame:
    """Tag a small per-year aggregate with the latest year present (window over a few rows)."""
    return per_year.withColumn("_y", F.max("order_year").over(Window.partitionBy()))


def exec_kpis(lines: DataFrame) -> DataFrame:
    """Revenue, active customers, average line value and growth for the latest year."""
    per_year = lines.groupBy("order_year").agg(
        revenue().alias("rev"), F.count(F.lit(1)).alias("n"),
        F.countDistinct("customer_id").alias("cust"))
    tagged = _with_latest_year(per_year)
    cur = F.col("order_year") == F.col("_y")
    prev = F.col("order_year") == F.col("_y") - 1
    one = tagged.agg(
        F.max("_y").alias("latest_year"),
        F.sum(F.when(cur, F.col("rev"))).alias("total_revenue"),
        F.sum(F.when(cur, F.col("cust"))).cast("bigint").alias("active_customers"),
        F.sum(F.when(cur, F.col("n"))).alias("_n"),
        F.coalesce(F.sum(F.when(prev, F.col("rev"))), F.lit(0.0)).alias("prev_revenue"))
    return one.select(
        F.col("latest_year").cast("int"), "total_revenue", "active_customers",
        (F.col("total_revenue") / F.col("_n")).alias("avg_order_value"), "prev_revenue",
        F.when(F.col("prev_revenue") > 0,
               (F.col("total_revenue") - F.col("prev_revenue")) / F.col("prev_revenue") * 100.0)
        .otherwise(F.lit(0.0)).alias("yoy_growth_pct"))


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Revenue per month of the latest order year (months without lines are absent)."""
    per = lines.groupBy("order_year", F.month("order_date").alias("month")).agg(revenue().alias("revenue"))
    # At most 12 rows per year remain, so the year window runs on a tiny frame.
    return _with_latest_year(per).where(F.col("order_year") == F.col("_y")).select(
        F.col("order_year").cast("int"), F.col("month").cast("int"), "revenue")


def top_categories(lines: DataFrame, k: int = 8) -> DataFrame:
    """The k categories with the most latest-year revenue."""
    per = latest_year(lines).groupBy("category").agg(revenue().alias("revenue"))
    return top_k(per, k, [F.col("revenue").desc(), F.col("category").asc()]).select(
        F.col("rank").cast("int"), "category", "revenue")


def category_scorecard(lines: DataFrame) -> DataFrame:
    """Revenue, unique customers and prime lines per subcategory, latest year."""
    return latest_year(lines).groupBy("subcategory").agg(
        revenue().alias("revenue"), F.countDistinct("customer_id").alias("unique_customers"),
        F.count_if(F.coalesce(F.col("is_prime_member"), F.lit(False))).alias("prime_orders"))


def mtd_pace(lines: DataFrame, target: float = 500_000_000.0) -> DataFrame:
    """Month-to-date revenue, run-rate and pace against a monthly target for the last month with orders."""
    months = recent_years(lines.groupBy("order_year", F.trunc("order_date", "month").alias("m")).agg(
        F.max("order_date").alias("d"), revenue().alias("mtd_revenue"),
        F.countDistinct("customer_id").alias("mtd_customers")))
    one = months.agg(F.max(F.struct("m", "d", "mtd_revenue", "mtd_customers")).alias("last")).where(
        F.col("last").isNotNull()).select("last.*")
    dom = F.dayofmonth("d")
    dim = F.dayofmonth(F.last_day("d"))
    out = one.select(
        F.trunc("d", "month").alias("month_start"), "mtd_revenue", "mtd_customers",
        dom.cast("int").alias("day_of_month"), dim.cast("int").alias("days_in_month"))
    out = out.withColumns({
        "projected_revenue": F.col("mtd_revenue") / F.col("day_of_month") * F.col("days_in_month"),
        "required_pace_pct": F.col("day_of_month") / F.col("days_in_month") * 100.0,
        "actual_pace_pct": F.col("mtd_revenue") / F.lit(float(target)) * 100.0,
    })
    return out.withColumn("status", F.when(F.col("actual_pace_pct") < F.col("required_pace_pct"),
                                           "Underperforming").otherwise("On Track"))


def cumulative_daily(lines: DataFrame) -> DataFrame:
    """Daily and running revenue through the last month with orders (days with lines only)."""
    daily = recent_years(lines.groupBy("order_year", "order_date").agg(revenue().alias("daily_revenue")))
    month = F.trunc("order_date", "month")
    daily = daily.withColumn("_last", F.max(month).over(Window.partitionBy())).where(month == F.col("_last"))
    # At most 31 rows remain: a window without partitioning is fine here.
    w = Window.orderBy("order_date").rowsBetween(Window.unboundedPreceding, 0)
    return daily.select("order_date", "daily_revenue", F.sum("daily_revenue").over(w).alias("cumulative_revenue"))


def market_share(lines: DataFrame) -> DataFrame:
    """Each subcategory's percent of latest-year revenue."""
    per = latest_year(lines).groupBy("subcategory").agg(revenue().alias("revenue"))
    per = with_totals(per, F.sum("revenue").alias("_total"))
    return per.select("subcategory", "revenue", pct(F.col("revenue"), F.col("_total")).alias("share_pct"))


def state_revenue(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Revenue, lines and distinct customers per customer state over the last six years."""
    return last_years(lines, years_back).groupBy("customer_state").agg(
        revenue().alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.countDistinct("customer_id").alias("customers"))


def health_indicators(lines: DataFrame) -> DataFrame:
    """Prime revenue share, repeat purchase rate and AOV growth for the latest year."""
    per_year = lines.groupBy("order_year").agg(
        revenue().alias("rev"),
        F.sum(F.when(F.col("is_prime_member"), F.col("final_amount_inr"))).alias("prime_rev"),
        F.count(F.lit(1)).alias("n"), F.countDistinct("customer_id").alias("cust"))
    tagged = _with_latest_year(per_year)
    cur = F.col("order_year") == F.col("_y")
    prev = F.col("order_year") == F.col("_y") - 1
    one = tagged.agg(
        F.sum(F.when(cur, F.col("rev"))).alias("rev"),
        F.coalesce(F.sum(F.when(cur, F.col("prime_rev"))), F.lit(0.0)).alias("prime_rev"),
        F.sum(F.when(cur, F.col("n"))).alias("n"), F.sum(F.when(cur, F.col("cust"))).alias("cust"),
        F.sum(F.when(prev, F.col("rev"))).alias("prev_rev"), F.sum(F.when(prev, F.col("n"))).alias("prev_n"))
    prev_aov = F.coalesce(F.col("prev_rev") / F.col("prev_n"), F.lit(0.0))
    out = one.select(
        pct(F.col("prime_rev"), F.col("rev")).alias("prime_revenue_share_pct"),
        pct(F.col("n") - F.col("cust"), F.col("n")).alias("repeat_purchase_rate_pct"),
        (F.col("rev") / F.col("n")).alias("aov"), prev_aov.alias("prev_aov"))
    return out.withColumn("aov_growth_pct", F.when(
        F.col("prev_aov") > 0, (F.col("aov") - F.col("prev_aov")) / F.col("prev_aov") * 100.0).otherwise(0.0))


def volume_value(lines: DataFrame) -> DataFrame:
    """Revenue, line count and revenue per line per subcategory, latest year."""
    per = latest_year(lines).groupBy("subcategory").agg(revenue().alias("revenue"),
                                                        F.count(F.lit(1)).alias("order_count"))
    return per.withColumn("avg_order_value", F.col("revenue") / F.col("order_count"))


def financial_summary(lines: DataFrame, cost_rate: float = 0.75, tax_rate: float = 0.18,
                      opex_rate: float = 0.05) -> DataFrame:
    """Estimated cost, profit, margin, tax and net profit of latest-year revenue at fixed rates."""
    r = latest_year(lines).agg(revenue().alias("gross_revenue"))
    g = F.col("gross_revenue")
    profit = g * (1 - cost_rate)
    return r.select(
        "gross_revenue", (g * cost_rate).alias("estimated_cost"), profit.alias("estimated_profit"),
        pct(profit, g).alias("margin_pct"), (g * tax_rate).alias("tax_provision"),
        (g * opex_rate).alias("operating_expense"), (profit - g * opex_rate).alias("net_profit"))


def margin_by_subcategory(lines: DataFrame, k: int = 12, profit_rate: float = 0.25) -> DataFrame:
    """The k subcategories with most latest-year revenue, with estimated profit and margin."""
    per = latest_year(lines).groupBy("subcategory").agg(
        revenue().alias("revenue"), F.sum(F.col("final_amount_inr") * profit_rate).alias("estimated_profit"))
    per = per.withColumn("margin_pct", pct(F.col("estimated_profit"), F.col("revenue")))
    return top_k(per, k, [F.col("revenue").desc(), F.col("subcategory").asc()]).select(
        F.col("rank").cast("int"), "subcategory", "revenue", "estimated_profit", "margin_pct")


def quarter_projection(lines: DataFrame, step_rate: float = 0.05, steps: int = 3) -> DataFrame:
    """Next months' revenue as the latest year's mean monthly revenue times (1 + rate x step)."""
    monthly = latest_year(lines).groupBy(F.month("order_date").alias("m")).agg(revenue().alias("r"))
    mean = monthly.agg(F.avg("r").alias("m"))
    return mean.select(F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"), "m").select(
        F.col("step").cast("int"), (F.col("m") * (1 + step_rate * F.col("step"))).alias("projected_revenue"))


exec_kpis_job = _job(exec_kpis)
monthly_revenue_job = _job(monthly_revenue)
top_categories_job = _job(top_categories)
category_scorecard_job = _job(category_scorecard)
mtd_pace_job = _job(mtd_pace)
cumulative_daily_job = _job(cumulative_daily)
market_share_job = _job(market_share)
state_revenue_job = _job(state_revenue)
health_indicators_job = _job(health_indicators)
volume_value_job = _job(volume_value)
financial_summary_job = _job(financial_summary)
margin_by_subcategory_job = _job(margin_by_subcategory)
quarter_projection_job = _job(quarter_projection)


EXEC_KPIS_SQL = retail_sql("""
SELECT CAST((SELECT max(order_year) FROM cur) AS INT) AS latest_year, c.rev AS total_revenue,
       c.cust AS active_customers, c.aov AS avg_order_value, p.prev AS prev_revenue,
       CASE WHEN p.prev > 0 THEN (c.rev - p.prev) / p.prev * 100 ELSE 0 END AS yoy_growth_pct
FROM (SELECT sum(final_amount_inr) rev, count(DISTINCT customer_id) cust, avg(final_amount_inr) aov FROM ly) c,
     (SELECT coalesce(sum(final_amount_inr), 0) prev FROM cur
      WHERE order_year = (SELECT max(order_year) FROM cur) - 1) p""")

MONTHLY_REVENUE_SQL = retail_sql("""
SELECT order_year, CAST(month(order_date) AS INT) AS month, sum(final_amount_inr) AS revenue FROM ly GROUP BY 1, 2""")

TOP_CATEGORIES_SQL = retail_sql("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, category NULLS FIRST) AS INT) AS rank,
                      category, revenue
               FROM (SELECT category, sum(final_amount_inr) revenue FROM ly GROUP BY 1)) WHERE rank <= 8""")

CATEGORY_SCORECARD_SQL = retail_sql("""
SELECT subcategory, sum(final_amount_inr) revenue, count(DISTINCT customer_id) unique_customers,
       count(*) FILTER (WHERE is_prime_member) prime_orders FROM ly GROUP BY 1""")

MTD_PACE_SQL = retail_sql("""
SELECT CAST(date_trunc('month', d) AS DATE) month_start, r mtd_revenue, c mtd_customers,
       CAST(day(d) AS INT) day_of_month, CAST(day(last_day(d)) AS INT) days_in_month,
       r / day(d) * day(last_day(d)) projected_revenue, day(d) / day(last_day(d)) * 100 required_pace_pct,
       r / 500000000.0 * 100 actual_pace_pct,
       CASE WHEN r / 500000000.0 * 100 < day(d) / day(last_day(d)) * 100 THEN 'Underperforming' ELSE 'On Track' END status
FROM (SELECT max(order_date) d FROM ly) x,
     (SELECT sum(final_amount_inr) r, count(DISTINCT customer_id) c FROM ly
      WHERE date_trunc('month', order_date) = (SELECT date_trunc('month', max(order_date)) FROM ly)) m""")

CUMULATIVE_DAILY_SQL = retail_sql("""
SELECT order_date, daily_revenue, sum(daily_revenue) OVER (ORDER BY order_date) cumulative_revenue
FROM (SELECT order_date, sum(final_amount_inr) daily_revenue FROM ly
      WHERE date_trunc('month', order_date) = (SELECT date_trunc('month', max(order_date)) FROM ly) GROUP BY 1)""")

MARKET_SHARE_SQL = retail_sql("""
SELECT subcategory, revenue, revenue / sum(revenue) OVER () * 100 share_pct
FROM (SELECT subcategory, sum(final_amount_inr) revenue FROM ly GROUP BY 1)""")

STATE_REVENUE_SQL = retail_sql("""
SELECT customer_state, sum(final_amount_inr) revenue, count(*) lines, count(DISTINCT customer_id) customers
FROM win GROUP BY 1""", 5)

HEALTH_INDICATORS_SQL = retail_sql("""
SELECT coalesce(sum(final_amount_inr) FILTER (WHERE is_prime_member), 0) / sum(final_amount_inr) * 100
         AS prime_revenue_share_pct,
       (count(*) - count(DISTINCT customer_id)) / count(*) * 100 AS repeat_purchase_rate_pct,
       avg(final_amount_inr) AS aov, p.prev_aov,
       CASE WHEN p.prev_aov > 0 THEN (avg(final_amount_inr) - p.prev_aov) / p.prev_aov * 100 ELSE 0 END aov_growth_pct
FROM ly, (SELECT coalesce(avg(final_amount_inr), 0) prev_aov FROM cur
          WHERE order_year = (SELECT max(order_year) FROM cur) - 1) p GROUP BY p.prev_aov""")

VOLUME_VALUE_SQL = retail_sql("""
SELECT subcategory, sum(final_amount_inr) revenue, count(*) order_count, sum(final_amount_inr) / count(*) avg_order_value
FROM ly GROUP BY 1""")

FINANCIAL_SUMMARY_SQL = retail_sql("""
SELECT r gross_revenue, 0.75 * r estimated_cost, 0.25 * r estimated_profit, 0.25 * r / r * 100 margin_pct,
       0.18 * r tax_provision, 0.05 * r operating_expense, 0.25 * r - 0.05 * r net_profit
FROM (SELECT sum(final_amount_inr) r FROM ly)""")

MARGIN_BY_SUBCATEGORY_SQL = retail_sql("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY revenue DESC, subcategory NULLS FIRST) AS INT) rank,
                      subcategory, revenue, estimated_profit, estimated_profit / revenue * 100 margin_pct
               FROM (SELECT subcategory, sum(final_amount_inr) revenue, sum(0.25 * final_amount_inr) estimated_profit
                     FROM ly GROUP BY 1)) WHERE rank <= 12""")

QUARTER_PROJECTION_SQL = retail_sql("""
SELECT CAST(s AS INT) step, m * (1 + 0.05 * s) projected_revenue
FROM (SELECT avg(r) m FROM (SELECT month(order_date), sum(final_amount_inr) r FROM ly GROUP BY 1)),
     range(1, 4) t(s)""")
