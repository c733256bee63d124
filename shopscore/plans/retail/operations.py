"""Operations pages: delivery, payments, returns and leakage, satisfaction, vendors and forecasts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopscore.functions.text import order_result
from shopscore.operators.calendar import fill_spine, period_start
from shopscore.operators.ranking import top_k
from shopscore.operators.stats import box_summary, least_squares
from shopscore.plans.retail.lines import (days_num, last_years, lines_job as _job, pct, rating_num, recent_years, retail_sql,
                                          revenue, sql_number, with_totals)

def _all():
    return Window.partitionBy()


def fulfillment_kpis(lines: DataFrame, on_time_days: float = 5, years_back: int = 2) -> DataFrame:
    """Mean delivery days, on-time rate against a benchmark and the fastest delivery type."""
    per = recent_years(lines.groupBy("order_year", "delivery_type").agg(
        F.sum(days_num()).alias("days"), F.count(days_num()).alias("known"),
        F.count_if(days_num() <= on_time_days).alias("on_time"), F.count(F.lit(1)).alias("n")), years_back)
    per = per.groupBy("delivery_type").agg(*[F.sum(c).alias(c) for c in ("days", "known", "on_time", "n")])
    fastest = F.min(F.when(F.col("known") > 0, F.struct(F.try_divide("days", "known"), "delivery_type")))
    return per.agg(F.try_divide(F.sum("days"), F.sum("known")).alias("avg_delivery_days"),
                   pct(F.sum("on_time"), F.sum("n")).alias("on_time_rate_pct"),
                   fastest["delivery_type"].alias("fastest_delivery_type"))


def delivery_by_state(lines: DataFrame, years_back: int = 2) -> DataFrame:
    """Mean delivery days and lines per customer state."""
    return last_years(lines, years_back).groupBy("customer_state").agg(
        F.avg(days_num()).alias("avg_delivery_days"), F.count(F.lit(1)).alias("lines"))


def delivery_type_box(lines: DataFrame, years_back: int = 2) -> DataFrame:
    """Five-number summary and outlier count of delivery days per delivery type."""
    win = last_years(lines, years_back).select("delivery_type", days_num().alias("d"))
    return box_summary(win, ["delivery_type"], "d")


def delay_bottlenecks(lines: DataFrame, late_days: float = 5, years_back: int = 2) -> DataFrame:
    """Lines delivered later than ``late_days`` per subcategory."""
    late = last_years(lines, years_back).where(days_num() > late_days)
    return late.groupBy("subcategory").agg(F.count(F.lit(1)).alias("delay_count"))


def payment_mix(lines: DataFrame, years_back: int = 2) -> DataFrame:
    """Lines, revenue and mean ticket per payment method, flagging the most used and highest value."""
    per = recent_years(lines.groupBy("order_year", "payment_method").agg(
        F.count(F.lit(1)).alias("lines"), revenue().alias("revenue")), years_back)
    per = per.groupBy("payment_method").agg(F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"))
    per = per.withColumn("avg_ticket", F.col("revenue") / F.col("lines"))

    def leads(measure: str) -> Column:
        """Whether a named method has the most of a measure, ties to the first name."""
        method = F.col("payment_method")
        best = F.min(F.when(method.isNotNull(), F.struct(-F.col(measure), method))).over(_all())
        return F.coalesce(method == best["payment_method"], F.lit(False))

    return per.select("*", leads("lines").alias("most_popular"), leads("avg_ticket").alias("highest_value"))


def payment_trend(lines: DataFrame, years_back: int = 2) -> DataFrame:
    """Lines per month and payment method."""
    return last_years(lines, years_back).groupBy(
        F.date_format("order_date", "yyyy-MM").alias("year_month"), "payment_method").agg(
        F.count(F.lit(1)).alias("lines"))


def revenue_leakage(lines: DataFrame, years_back: int = 2) -> DataFrame:
    """Revenue and charges lost to returns and cancellations, with return and cancellation rates."""
    win = last_years(lines, years_back).withColumn("_res", order_result("return_status"))
    lost = F.col("_res") != "Successful"
    one = win.agg(
        F.sum(F.when(lost, F.col("final_amount_inr"))).alias("_a"),
        F.sum(F.when(lost, F.coalesce(F.col("delivery_charges"), F.lit(0.0)))).alias("_c"),
        F.count_if(F.col("_res") == "Returned").alias("_r"), F.count_if(F.col("_res") == "Cancelled").alias("_x"),
        F.count(F.lit(1)).alias("_n"))
    return one.select((F.coalesce("_a", F.lit(0.0)) + F.coalesce("_c", F.lit(0.0))).alias("total_leakage"),
                      pct(F.col("_r"), F.col("_n")).alias("return_rate_pct"),
                      pct(F.col("_x"), F.col("_n")).alias("cancellation_rate_pct"))


def category_returns(lines: DataFrame, k: int = 10, high_risk_pct: float = 10, years_back: int = 2) -> DataFrame:
    """Return rate per subcategory under the strict rule, top k, flagged above a threshold."""
    win = last_years(lines, years_back).withColumn("_res", order_result("return_status"))
    per = win.groupBy("subcategory").agg(F.count(F.lit(1)).alias("lines"),
                                         F.count_if(F.col("_res") == "Returned").alias("returned"))
    per = per.withColumn("return_rate_pct", pct(F.col("returned"), F.col("lines")))
    per = per.withColumn("high_risk", F.col("return_rate_pct") > high_risk_pct)
    return top_k(per, k, [F.col("return_rate_pct").desc(), F.col("subcategory").asc()]).select(
        F.col("rank").cast("int"), "subcategory", "lines", "returned", "return_rate_pct", "high_risk")


def tier_rating_spread(lines: DataFrame, null_policy: str = "zero", years_back: int = 2) -> DataFrame:
    """Spread of customer ratings per customer tier, to compare service between membership levels.

    ``null_policy="zero"`` counts a missing rating as 0; ``"skip"`` leaves it out.
    """
    if null_policy not in ("zero", "skip"):
        raise ValueError("null_policy must be 'zero' or 'skip'")
    rating = F.coalesce(rating_num(), F.lit(0.0)) if null_policy == "zero" else rating_num()
    rated = last_years(lines, years_back).where(F.col("customer_tier").isNotNull()).withColumn("rating", rating)
    return box_summary(rated, ["customer_tier"], "rating", with_mean=True).withColumnRenamed("n", "lines")


def brand_price_spread(lines: DataFrame, years_back: int = 3) -> DataFrame:
    """Spread of line values of each brand inside every subcategory, to tell premium from economy brands."""
    branded = last_years(lines, years_back).where(F.col("subcategory").isNotNull() & F.col("brand").isNotNull())
    return box_summary(branded, ["subcategory", "brand"], "final_amount_inr", with_mean=True,
                       many_values=True).withColumnRenamed("n", "lines")


def csat_scorecard(lines: DataFrame, null_policy: str = "zero", years_back: int = 2) -> DataFrame:
    """Mean customer rating, promoter/passive/detractor shares and mean delivery days.

    ``null_policy="zero"`` scores missing ratings and days as 0 and keeps every
    line; ``"skip"`` leaves out lines whose value is missing, per measure.
    """
    if null_policy not in ("zero", "skip"):
        raise ValueError("null_policy must be 'zero' or 'skip'")
    win = last_years(lines, years_back)
    r, d = rating_num(), days_num()
    if null_policy == "zero":
        r, d = F.coalesce(r, F.lit(0.0)), F.coalesce(d, F.lit(0.0))
    win = win.select(r.alias("r"), d.alias("d"))
    rated = F.count("r")
    one = win.agg(F.avg("r").alias("avg_csat"),
                  pct(F.count_if(F.col("r") >= 4), rated).alias("promoter_pct"),
                  pct(F.count_if(F.col("r") == 3), rated).alias("passive_pct"),
                  pct(F.count_if(F.col("r") < 3), rated).alias("detractor_pct"),
                  F.avg("d").alias("avg_delivery_days"))
    return one


def complaints_by_subcategory(lines: DataFrame, k: int = 10, years_back: int = 2) -> DataFrame:
    """Subcategories with the most lines whose status is exactly "Returned" or "1"."""
    per = last_years(lines, years_back).where(F.col("return_status").isin("Returned", "1")).groupBy(
        "subcategory").agg(F.count(F.lit(1)).alias("complaints"))
    return top_k(per, k, [F.col("complaints").desc(), F.col("subcategory").asc()]).select(
        F.col("rank").cast("int"), "subcategory", "complaints")


def speed_satisfaction(lines: DataFrame, years_back: int = 2) -> DataFrame:
    """Mean customer rating per delivery-days value, with the least-squares line of rating on days."""
    win = last_years(lines, years_back).select(days_num().alias("delivery_days"), rating_num().alias("r"))
    win = win.where(F.col("delivery_days").isNotNull() & F.col("r").isNotNull())
    per = win.groupBy("delivery_days").agg(F.avg("r").alias("avg_rating"), F.count(F.lit(1)).alias("lines"))
    fit = win.agg(*least_squares("r", "delivery_days"))
    return per.crossJoin(F.broadcast(fit))  # one-row frame


def vendor_scorecard(lines: DataFrame, poor_rating: float = 3.5, years_back: int = 2) -> DataFrame:
    """Per brand lead time, rating, volume and logistics cost; slow and poorly rated brands are at risk."""
    win = last_years(lines, years_back)
    z = F.lit(0.0)
    per = win.groupBy("brand").agg(
        F.avg(F.coalesce(days_num(), z)).alias("avg_lead_time"),
        F.avg(F.coalesce(F.col("product_rating"), z)).alias("avg_quality_rating"),
        F.count(F.lit(1)).alias("order_volume"),
        F.sum(F.coalesce(F.col("delivery_charges"), z)).alias("total_logistics_cost"))
    per = with_totals(per, F.avg("avg_lead_time").alias("_mean_lead"))
    return per.withColumn("at_risk", (F.col("avg_lead_time") > F.col("_mean_lead")) &
                          (F.col("avg_quality_rating") < poor_rating)).drop("_mean_lead")


def top_vendor_quality(lines: DataFrame, k: int = 10, years_back: int = 2) -> DataFrame:
    """Product-rating spread for the k brands with the most lines."""
    win = last_years(lines, years_back)
    top = top_k(win.groupBy("brand").agg(F.count(F.lit(1)).alias("_n")), k,
                [F.col("_n").desc(), F.col("brand").asc()], "_k").select("brand")
    # At most k brands: a bounded broadcast for the semi join.
    rows = win.join(F.broadcast(top), "brand", "left_semi").select("brand", "product_rating")
    return box_summary(rows, ["brand"], "product_rating")


def _monthly_series(win: DataFrame) -> DataFrame:
    """Revenue per month from the first to the last month, empty months as 0, indexed from 0."""
    agg = win.groupBy(period_start(F.col("order_date"), "month").alias("m")).agg(revenue().alias("revenue"))
    s = fill_spine(agg, "m", "month", {"revenue": F.lit(0.0)})
    return s.withColumn("idx", F.months_between("m", F.min("m").over(_all())).cast("int"))


def linear_forecast(lines: DataFrame, steps: int = 3, years_back: int = 3) -> DataFrame:
    """Least-squares line through monthly revenue, predicting the next months (needs more than 3 months)."""
    s = _monthly_series(last_years(lines, years_back))
    fit = s.agg(*least_squares("revenue", "idx")[:2], F.count(F.lit(1)).alias("n"), F.max("m").alias("last_m"))
    fit = fit.where(F.col("n") > 3)
    out = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(steps))).alias("step"))
    idx = F.col("n") - 1 + F.col("step")
    return out.select(F.col("step").cast("int"), F.last_day(F.add_months("last_m", F.col("step"))).alias("month_end"),
                      idx.cast("int").alias("month_index"),
                      (F.col("intercept") + F.col("slope") * idx).alias("predicted_revenue"), "slope", "intercept")


def scenario_grid(lines: DataFrame, price_range=(-20, 20), boost_range=(0, 100), price_effect: float = 0.005,
                  boost_effect: float = 0.002, years_back: int = 3) -> DataFrame:
    """Last month's revenue simulated for every price change and marketing boost in a grid."""
    s = _monthly_series(last_years(lines, years_back))
    cur = s.agg(F.max_by("revenue", "m").alias("cur"))
    grid = cur.select("cur", F.explode(F.sequence(F.lit(price_range[0]), F.lit(price_range[1]))).alias("price_change_pct"))
    grid = grid.select("*", F.explode(F.sequence(F.lit(boost_range[0]), F.lit(boost_range[1]))).alias("marketing_boost_pct"))
    sim = (F.col("cur") * (1 - price_effect * F.col("price_change_pct"))
           * (1 + boost_effect * F.col("marketing_boost_pct")))
    return grid.select(F.col("price_change_pct").cast("int"), F.col("marketing_boost_pct").cast("int"),
                       sim.alias("simulated_revenue"),
                       F.when(F.col("cur") != 0, (sim / F.col("cur") - 1) * 100.0).alias("impact_pct"))


def command_center(lines: DataFrame, late_days: float = 5, return_alert_pct: float = 8, recent_days: int = 7,
                   years_back: int = 3) -> DataFrame:
    """Revenue, delivery, satisfaction and return tiles with alerts and the recent daily order pace."""
    z = F.lit(0.0)
    daily = recent_years(lines.groupBy("order_year", "order_date").agg(
        revenue().alias("revenue"), F.sum(F.coalesce(days_num(), z)).alias("days"),
        F.sum(F.coalesce(rating_num(), z)).alias("rating"), F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("return_status") == "Returned").alias("returned")), years_back)
    recent = F.col("order_date") > F.date_sub(F.col("last"), recent_days)
    n = F.sum("n")
    one = daily.withColumn("last", F.max("order_date").over(_all())).agg(
        F.sum("revenue").alias("total_revenue"), F.try_divide(F.sum("days"), n).alias("avg_delivery_days"),
        F.try_divide(F.sum("rating"), n).alias("avg_rating"), pct(F.sum("returned"), n).alias("return_rate_pct"),
        (F.coalesce(F.sum(F.when(recent, F.col("n"))), F.lit(0)) / float(recent_days)).alias("recent_daily_orders"))
    return one.select(
        "total_revenue", "avg_delivery_days", "avg_rating", "return_rate_pct",
        (F.col("avg_delivery_days") > late_days).alias("logistics_alert"),
        (F.col("return_rate_pct") > return_alert_pct).alias("quality_alert"), "recent_daily_orders")


def daily_pulse(lines: DataFrame, years_back: int = 3) -> DataFrame:
    """Revenue, mean delivery days (missing as 0) and lines per order date."""
    return last_years(lines, years_back).groupBy("order_date").agg(
        revenue().alias("revenue"), F.avg(F.coalesce(days_num(), F.lit(0.0))).alias("avg_delivery_days"),
        F.count(F.lit(1)).alias("lines"))


def approx_delivery_quartiles(lines: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate delivery-day quartiles per delivery type and state over all years.

    ``percentile_approx`` keeps a bounded sketch per group (rank error about
    1/accuracy of n), so groups of any size are summarised in fixed memory.
    """
    rows = lines.select("delivery_type", "customer_state", days_num().alias("d")).where(F.col("d").isNotNull())
    per = rows.groupBy("delivery_type", "customer_state").agg(
        F.count(F.lit(1)).alias("n"), F.percentile_approx("d", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return per.select("delivery_type", "customer_state", "n", F.col("_q")[0].cast("double").alias("q1"),
                      F.col("_q")[1].cast("double").alias("median"), F.col("_q")[2].cast("double").alias("q3"))


fulfillment_kpis_job = _job(fulfillment_kpis)
delivery_by_state_job = _job(delivery_by_state)
delivery_type_box_job = _job(delivery_type_box)
delay_bottlenecks_job = _job(delay_bottlenecks)
payment_mix_job = _job(payment_mix)
payment_trend_job = _job(payment_trend)
revenue_leakage_job = _job(revenue_leakage)
category_returns_job = _job(category_returns)
csat_scorecard_job = _job(csat_scorecard)
tier_rating_spread_job = _job(tier_rating_spread)
brand_price_spread_job = _job(brand_price_spread)
complaints_by_subcategory_job = _job(complaints_by_subcategory)
speed_satisfaction_job = _job(speed_satisfaction)
vendor_scorecard_job = _job(vendor_scorecard)
top_vendor_quality_job = _job(top_vendor_quality)
linear_forecast_job = _job(linear_forecast)
scenario_grid_job = _job(scenario_grid)
command_center_job = _job(command_center)
daily_pulse_job = _job(daily_pulse)
approx_delivery_quartiles_job = _job(approx_delivery_quartiles)


_D = sql_number("delivery_days")
_R = sql_number("customer_rating")
_STRICT = """CASE WHEN lower(trim(return_status)) IN ('returned', '1', '1.0', 'yes') THEN 'Returned'
                  WHEN lower(trim(return_status)) IN ('cancelled', 'canceled') THEN 'Cancelled' ELSE 'Successful' END"""

FULFILLMENT_KPIS_SQL = retail_sql(f"""
SELECT avg({_D}) avg_delivery_days, count(*) FILTER (WHERE {_D} <= 5) / count(*) * 100 on_time_rate_pct,
       (SELECT delivery_type FROM (SELECT delivery_type, avg({_D}) m FROM win GROUP BY 1) WHERE m IS NOT NULL
        ORDER BY m, delivery_type NULLS FIRST LIMIT 1) fastest_delivery_type FROM win""", 2)

DELIVERY_BY_STATE_SQL = retail_sql(f"""
SELECT customer_state, avg({_D}) avg_delivery_days, count(*) lines FROM win GROUP BY 1""", 2)

_BOX = """
SELECT {key}, count(v) n, CAST(min(v) AS DOUBLE) "min", quantile_cont(v, 0.25) q1, quantile_cont(v, 0.5) median,
       quantile_cont(v, 0.75) q3, CAST(max(v) AS DOUBLE) "max",
       count(*) FILTER (WHERE v < q1f OR v > q3f) outliers
FROM (SELECT *, quantile_cont(v, 0.25) OVER (PARTITION BY {key}) - 1.5 * (quantile_cont(v, 0.75) OVER (PARTITION BY {key})
                - quantile_cont(v, 0.25) OVER (PARTITION BY {key})) q1f,
             quantile_cont(v, 0.75) OVER (PARTITION BY {key}) + 1.5 * (quantile_cont(v, 0.75) OVER (PARTITION BY {key})
                - quantile_cont(v, 0.25) OVER (PARTITION BY {key})) q3f
      FROM ({rows}) WHERE v IS NOT NULL) GROUP BY 1"""

DELIVERY_TYPE_BOX_SQL = retail_sql(_BOX.format(key="delivery_type",
                                               rows=f"SELECT delivery_type, {_D} v FROM win"), 2)

DELAY_BOTTLENECKS_SQL = retail_sql(f"""
SELECT subcategory, count(*) delay_count FROM win WHERE {_D} > 5 GROUP BY 1""", 2)

PAYMENT_MIX_SQL = retail_sql("""
, per AS (SELECT payment_method, count(*) lines, sum(final_amount_inr) revenue,
                 sum(final_amount_inr) / count(*) avg_ticket FROM win GROUP BY 1)
SELECT per.*,
       coalesce(payment_method = (SELECT payment_method FROM per WHERE payment_method IS NOT NULL
                                  ORDER BY lines DESC, payment_method LIMIT 1), false) most_popular,
       coalesce(payment_method = (SELECT payment_method FROM per WHERE payment_method IS NOT NULL
                                  ORDER BY avg_ticket DESC, payment_method LIMIT 1), false) highest_value
FROM per""", 2)

PAYMENT_TREND_SQL = retail_sql("""
SELECT strftime(order_date, '%Y-%m') year_month, payment_method, count(*) lines FROM win GROUP BY 1, 2""", 2)

REVENUE_LEAKAGE_SQL = retail_sql(f"""
, f AS (SELECT *, {_STRICT} res FROM win)
SELECT coalesce(sum(final_amount_inr) FILTER (WHERE res <> 'Successful'), 0)
         + coalesce(sum(coalesce(delivery_charges, 0)) FILTER (WHERE res <> 'Successful'), 0) total_leakage,
       count(*) FILTER (WHERE res = 'Returned') / count(*) * 100 return_rate_pct,
       count(*) FILTER (WHERE res = 'Cancelled') / count(*) * 100 cancellation_rate_pct FROM f""", 2)

CATEGORY_RETURNS_SQL = retail_sql(f"""
, per AS (SELECT subcategory, count(*) lines, count(*) FILTER (WHERE {_STRICT} = 'Returned') returned FROM win GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY returned / lines DESC, subcategory NULLS FIRST) AS INT) rank,
                      subcategory, lines, returned, returned / lines * 100 return_rate_pct,
                      returned / lines * 100 > 10 high_risk FROM per) WHERE rank <= 10""", 2)

_SPREAD = """, q AS (SELECT {by}, count(*) AS lines, avg(v) mean, min(v) AS min, quantile_cont(v, 0.25) q1,
    median(v) median, quantile_cont(v, 0.75) q3, max(v) AS max FROM f GROUP BY ALL)
SELECT q.*, (SELECT count(*) FROM f WHERE {same} AND (v < q1 - 1.5 * (q3 - q1) OR v > q3 + 1.5 * (q3 - q1))) outliers FROM q"""

TIER_RATING_SPREAD_SQL = retail_sql(
    f", f AS (SELECT customer_tier, coalesce({_R}, 0) v FROM win WHERE customer_tier IS NOT NULL)"
    + _SPREAD.format(by="customer_tier", same="f.customer_tier = q.customer_tier"), 2)

BRAND_PRICE_SPREAD_SQL = retail_sql(
    ", f AS (SELECT subcategory, brand, final_amount_inr v FROM win WHERE subcategory IS NOT NULL AND brand IS NOT NULL)"
    + _SPREAD.format(by="subcategory, brand", same="f.subcategory = q.subcategory AND f.brand = q.brand"), 3)

CSAT_SCORECARD_SQL = retail_sql(f"""
, f AS (SELECT coalesce({_R}, 0) r, coalesce({_D}, 0) d FROM win)
SELECT avg(r) avg_csat, count(*) FILTER (WHERE r >= 4) / count(r) * 100 promoter_pct,
       count(*) FILTER (WHERE r = 3) / count(r) * 100 passive_pct,
       count(*) FILTER (WHERE r < 3) / count(r) * 100 detractor_pct, avg(d) avg_delivery_days FROM f""", 2)

COMPLAINTS_BY_SUBCATEGORY_SQL = retail_sql("""
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY complaints DESC, subcategory NULLS FIRST) AS INT) rank, * FROM (
  SELECT subcategory, count(*) complaints FROM win WHERE return_status IN ('Returned', '1') GROUP BY 1)) WHERE rank <= 10""",
                                           2)

SPEED_SATISFACTION_SQL = retail_sql(f"""
, f AS (SELECT {_D} delivery_days, {_R} r FROM win WHERE {_D} IS NOT NULL AND {_R} IS NOT NULL),
fit AS (SELECT regr_slope(r, delivery_days) slope, regr_intercept(r, delivery_days) intercept,
               regr_r2(r, delivery_days) r2 FROM f)
SELECT delivery_days, avg(r) avg_rating, count(*) lines, any_value(slope) slope, any_value(intercept) intercept,
       any_value(r2) r2 FROM f, fit GROUP BY 1""", 2)

VENDOR_SCORECARD_SQL = retail_sql(f"""
, per AS (SELECT brand, avg(coalesce({_D}, 0)) avg_lead_time, avg(coalesce(product_rating, 0)) avg_quality_rating,
                 count(*) order_volume, sum(coalesce(delivery_charges, 0)) total_logistics_cost FROM win GROUP BY 1)
SELECT *, avg_lead_time > (SELECT avg(avg_lead_time) FROM per) AND avg_quality_rating < 3.5 at_risk FROM per""", 2)

TOP_VENDOR_QUALITY_SQL = retail_sql(_BOX.format(
    key="brand", rows="""SELECT brand, product_rating v FROM win WHERE brand IN (
        SELECT brand FROM (SELECT brand, count(*) n FROM win GROUP BY 1) ORDER BY n DESC, brand NULLS FIRST LIMIT 10)"""), 2)

_MONTHLY = """
, agg AS (SELECT CAST(date_trunc('month', order_date) AS DATE) p, sum(final_amount_inr) r FROM win GROUP BY 1),
sp AS (SELECT CAST(unnest(generate_series(min(p), max(p), INTERVAL 1 MONTH)) AS DATE) p FROM agg),
s AS (SELECT sp.p, coalesce(agg.r, 0) revenue, row_number() OVER (ORDER BY sp.p) - 1 idx
      FROM sp LEFT JOIN agg USING (p))"""

LINEAR_FORECAST_SQL = retail_sql(_MONTHLY + """,
fit AS (SELECT regr_slope(revenue, idx) slope, regr_intercept(revenue, idx) intercept, count(*) n, max(p) lp FROM s)
SELECT CAST(i AS INT) step, CAST(last_day(lp + to_months(CAST(i AS INT))) AS DATE) month_end,
       CAST(n - 1 + i AS INT) month_index, intercept + slope * (n - 1 + i) predicted_revenue, slope, intercept
FROM fit, range(1, 4) t(i) WHERE n > 3""", 3)

SCENARIO_GRID_SQL = retail_sql(_MONTHLY + """,
c AS (SELECT arg_max(revenue, p) cur FROM s)
SELECT CAST(pc AS INT) price_change_pct, CAST(mb AS INT) marketing_boost_pct,
       cur * (1 - 0.005 * pc) * (1 + 0.002 * mb) simulated_revenue,
       CASE WHEN cur <> 0 THEN (cur * (1 - 0.005 * pc) * (1 + 0.002 * mb) / cur - 1) * 100 END impact_pct
FROM c, range(-20, 21) a(pc), range(0, 101) b(mb)""", 3)

COMMAND_CENTER_SQL = retail_sql(f"""
SELECT sum(final_amount_inr) total_revenue, avg(coalesce({_D}, 0)) avg_delivery_days, avg(coalesce({_R}, 0)) avg_rating,
       count(*) FILTER (WHERE return_status = 'Returned') / count(*) * 100 return_rate_pct,
       avg(coalesce({_D}, 0)) > 5 logistics_alert,
       count(*) FILTER (WHERE return_status = 'Returned') / count(*) * 100 > 8 quality_alert,
       (SELECT count(*) / 7 FROM win WHERE order_date > (SELECT max(order_date) FROM win) - INTERVAL 7 DAY)
         recent_daily_orders
FROM win""", 3)

DAILY_PULSE_SQL = retail_sql(f"""
SELECT order_date, sum(final_amount_inr) revenue, avg(coalesce({_D}, 0)) avg_delivery_days, count(*) lines
FROM win GROUP BY 1""", 3)
