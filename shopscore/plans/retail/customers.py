"""Customer pages: RFM scores, purchase journeys, membership, cohorts, churn and personas.

Per-customer windows only ever number a customer's first few lines: the
``row_number() <= n`` filter becomes a per-task limit before the shuffle, so a
bulk-buying account holding a large share of all lines ships at most n rows
per task. Customer-level ranks and quintiles use a distributed sort
(:func:`~shopscore.operators.ranking.global_rank`) instead of a window over
all customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopscore.operators.dedup import first_n_per_key
from shopscore.operators.ranking import global_rank, top_k
from shopscore.operators.stats import exact_percentiles, quintile_edges, quintile_score
from shopscore.plans.retail.lines import last_years, lines_job as _job, pct, recent_years, retail_sql, revenue, with_totals
from shopscore.session import checkpoint_root
from shopscore.sources.sinks import replacing_table

def _all():
    return Window.partitionBy()

# Segment rules, first match wins: (label, condition on r_score and f_score).
RFM_SEGMENTS = [
    ("Champions", lambda r, f: (r >= 4) & (f >= 4)),
    ("Loyal Customers", lambda r, f: (r >= 3) & (f >= 3)),
    ("New Customers", lambda r, f: (r >= 4) & (f < 3)),
    ("At Risk", lambda r, f: (r < 3) & (f >= 4)),
    ("Lost", lambda r, f: (r <= 2) & (f <= 2)),
]
RFM_DEFAULT_SEGMENT = "Potential Enthusiasts"


def _customer_rfm(win: DataFrame) -> DataFrame:
    """Per customer: last order date, lines and spend, plus recency against the window's last date.

    The snapshot date is the maximum of the customers' last dates: a one-row
    aggregate of the per-customer frame (broadcast), so the detail rows are
    not scanned a second time for it.
    """
    per = win.groupBy("customer_id").agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                                         revenue().alias("monetary"))
    return _with_recency(per)


def _with_recency(per: DataFrame) -> DataFrame:
    snap = per.agg(F.max("_last").alias("_snap"))
    return per.crossJoin(F.broadcast(snap)).select(
        "customer_id", F.datediff("_snap", "_last").cast("int").alias("recency"), "frequency", "monetary")


def rfm_segments(lines: DataFrame, years_back: int = 1) -> DataFrame:
    """Recency, frequency and monetary quintile scores and a segment label for every customer."""
    checkpoint_root(lines.sparkSession)
    # Three rankings read the per-customer frame: materialise it once.
    win = last_years(lines, years_back)
    per = win.groupBy("customer_id").agg(F.max("order_date").alias("_last"), F.count(F.lit(1)).alias("frequency"),
                                         revenue().alias("monetary")).checkpoint(eager=True)
    cust = _with_recency(per)
    probs = [0.2, 0.4, 0.6, 0.8]
    # Monetary values are continuous: exact percentiles from a distributed sort.
    edges_m = exact_percentiles(cust, "monetary", probs, name="em").select("em")
    # Recency is a whole number of days inside the window, so Spark's exact
    # percentile (a value -> count map per task) stays as small as the window.
    edges_r = cust.agg(quintile_edges(cust, "recency", "er"))
    ranked = global_rank(cust, [F.col("frequency"), F.col("customer_id")], "_frank")
    n = ranked.agg(F.count(F.lit(1)).alias("_cnt"))
    # Three one-row frames: broadcasting them is always safe.
    scored = ranked.crossJoin(F.broadcast(edges_m)).crossJoin(F.broadcast(edges_r)).crossJoin(F.broadcast(n))
    f_score = F.when(F.col("_cnt") <= 1, F.lit(1)).otherwise(
        F.greatest(F.lit(1), F.ceil(5 * (F.col("_frank") - 1) / (F.col("_cnt") - 1)))).cast("int")
    scored = scored.select(
        "customer_id", "recency", "frequency", "monetary",
        (6 - quintile_score(F.col("recency"), F.col("er"))).cast("int").alias("r_score"),
        f_score.alias("f_score"), quintile_score(F.col("monetary"), F.col("em")).alias("m_score"))
    r, f = F.col("r_score"), F.col("f_score")
    label = None
    for name, rule in RFM_SEGMENTS:
        label = F.when(rule(r, f), name) if label is None else label.when(rule(r, f), name)
    return scored.withColumn("segment", label.otherwise(RFM_DEFAULT_SEGMENT))


def rfm_segment_summary(lines: DataFrame, years_back: int = 1, samples: int = 5) -> DataFrame:
    """Customers per RFM segment, monetary five-number summary, outliers and sample ids."""
    seg = rfm_segments(lines, years_back).select("segment", "customer_id", "monetary")
    q = exact_percentiles(seg, "monetary", [0.0, 0.25, 0.5, 0.75, 1.0], by=["segment"], name="q")
    q = q.select("segment", F.col("_n").alias("customers"), *[F.col("q")[i].alias(c) for i, c in enumerate(
        ["monetary_min", "monetary_q1", "monetary_median", "monetary_q3", "monetary_max"])])
    iqr = F.col("monetary_q3") - F.col("monetary_q1")
    fences = q.select("segment", (F.col("monetary_q1") - 1.5 * iqr).alias("_lo"),
                      (F.col("monetary_q3") + 1.5 * iqr).alias("_hi"))
    outl = seg.join(fences, "segment").groupBy("segment").agg(
        F.count_if((F.col("monetary") < F.col("_lo")) | (F.col("monetary") > F.col("_hi"))).alias("outliers"))
    sample = (top_k(seg, samples, [F.col("customer_id").asc()], "_r", by=["segment"])
              .groupBy("segment").agg(F.sort_array(F.collect_list("customer_id")).alias("sample_customers")))
    return q.join(outl, "segment", "left").join(sample, "segment", "left").select(
        "segment", "customers", "monetary_min", "monetary_q1", "monetary_median", "monetary_q3",
        "monetary_max", F.coalesce("outliers", F.lit(0)).cast("bigint").alias("outliers"), "sample_customers")


def _purchases(lines: DataFrame, years_back: int, n: int) -> DataFrame:
    order = [F.col("order_date").asc(), F.col("transaction_id").asc()]
    return first_n_per_key(last_years(lines, years_back), ["customer_id"], order, n, "purchase_number")


def purchase_evolution(lines: DataFrame, max_purchase: int = 10, years_back: int = 1) -> DataFrame:
    """Mean line value and line count by purchase number for customers' first purchases."""
    p = _purchases(lines, years_back, max_purchase)
    return p.groupBy(F.col("purchase_number").cast("int").alias("purchase_number")).agg(
        F.avg("final_amount_inr").alias("mean_value"), F.count(F.lit(1)).alias("lines"))


def _first_two(lines: DataFrame, years_back: int) -> DataFrame:
    """Per customer with a second purchase: subcategory and date of purchases 1 and 2."""
    p = _purchases(lines, years_back, 2)
    return p.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("_c"),
        F.min_by("subcategory", "purchase_number").alias("from_subcategory"),
        F.max_by("subcategory", "purchase_number").alias("to_subcategory"),
        F.min("order_date").alias("d1"), F.max("order_date").alias("d2"))


def category_transitions(lines: DataFrame, k: int = 20, years_back: int = 1) -> DataFrame:
    """Most common first-to-second purchase subcategory moves."""
    pairs = _first_two(lines, years_back).where(F.col("_c") == 2)
    per = pairs.groupBy("from_subcategory", "to_subcategory").agg(F.count(F.lit(1)).alias("customers"))
    return top_k(per, k, [F.col("customers").desc(), F.col("from_subcategory").asc(),
                          F.col("to_subcategory").asc()]).select(
        F.col("rank").cast("int"), "from_subcategory", "to_subcategory", "customers")


def repeat_conversion(lines: DataFrame, years_back: int = 1) -> DataFrame:
    """Share of customers with a second purchase and mean days from first to second."""
    two = _first_two(lines, years_back)
    return two.agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.count_if(F.col("_c") == 2).alias("repeat_customers"),
        F.avg(F.when(F.col("_c") == 2, F.datediff("d2", "d1"))).cast("double").alias("avg_days_to_second"),
    ).select("total_customers", "repeat_customers",
             pct(F.col("repeat_customers"), F.col("total_customers")).alias("repeat_rate_pct"),
             "avg_days_to_second")


def prime_profile(lines: DataFrame, years_back: int = 1) -> DataFrame:
    """Prime versus non-prime: AOV lift, prime lines per customer and prime revenue share."""
    win = last_years(lines, years_back)
    prime = F.col("is_prime_member") == F.lit(True)
    non = F.col("is_prime_member") == F.lit(False)
    one = win.agg(
        F.avg(F.when(prime, F.col("final_amount_inr"))).alias("prime_aov"),
        F.avg(F.when(non, F.col("final_amount_inr"))).alias("non_prime_aov"),
        F.count_if(prime).alias("_pl"), F.countDistinct(F.when(prime, F.col("customer_id"))).alias("_pc"),
        F.sum(F.when(prime, F.col("final_amount_inr"))).alias("_pr"), revenue().alias("_r"))
    return one.select(
        "prime_aov", "non_prime_aov",
        pct(F.col("prime_aov") - F.col("non_prime_aov"), F.col("non_prime_aov")).alias("aov_lift_pct"),
        F.try_divide(F.col("_pl"), F.col("_pc")).cast("double").alias("prime_lines_per_customer"),
        pct(F.coalesce(F.col("_pr"), F.lit(0.0)), F.col("_r")).alias("prime_revenue_share_pct"))


def _member_type() -> F.Column:
    return F.when(F.col("is_prime_member"), "Prime").when(~F.col("is_prime_member"), "Non-Prime")


def category_affinity(lines: DataFrame, k: int = 10, years_back: int = 1) -> DataFrame:
    """Top subcategories by share of lines, for prime and for non-prime members."""
    win = last_years(lines, years_back).withColumn("member_type", _member_type()).where(
        F.col("member_type").isNotNull())
    per = win.groupBy("member_type", "subcategory").agg(F.count(F.lit(1)).alias("_n"))
    per = per.withColumn("share", F.col("_n") / F.sum("_n").over(Window.partitionBy("member_type")))
    return top_k(per, k, [F.col("share").desc(), F.col("subcategory").asc()], by=["member_type"]).select(
        "member_type", F.col("rank").cast("int"), "subcategory", "share")


def membership_retention(lines: DataFrame, years_back: int = 1) -> DataFrame:
    """Percent of customers with more than one line, per member type, and the prime/non-prime ratio."""
    win = last_years(lines, years_back).withColumn("member_type", _member_type()).where(
        F.col("member_type").isNotNull())
    per_cust = win.groupBy("member_type", "customer_id").agg(F.count(F.lit(1)).alias("_n"))
    per = per_cust.groupBy("member_type").agg(F.count(F.lit(1)).alias("customers"),
                                              F.count_if(F.col("_n") > 1).alias("retained"))
    per = per.withColumn("retention_pct", pct(F.col("retained"), F.col("customers")))
    p = F.max(F.when(F.col("member_type") == "Prime", F.col("retention_pct"))).over(_all())
    n = F.max(F.when(F.col("member_type") == "Non-Prime", F.col("retention_pct"))).over(_all())
    return per.withColumn("ratio", F.when(n != 0, p / n))


def cohort_retention(lines: DataFrame, years_back: int = 1) -> DataFrame:
    """Distinct active customers per acquisition month and months since first purchase."""
    active = last_years(lines, years_back).select(
        "customer_id", F.trunc("order_date", "month").alias("m")).distinct()
    # After the distinct a customer has at most one row per month, so this window is small per key.
    active = active.withColumn("join_month", F.min("m").over(Window.partitionBy("customer_id")))
    period = ((F.year("m") * 12 + F.month("m")) - (F.year("join_month") * 12 + F.month("join_month")))
    per = active.groupBy("join_month", period.cast("int").alias("period")).agg(F.count(F.lit(1)).alias("customers"))
    base = F.max(F.when(F.col("period") == 0, F.col("customers"))).over(Window.partitionBy("join_month"))
    return per.withColumn("retention_pct", pct(F.col("customers"), base))


def churn_risk(lines: DataFrame, gap_days: int = 60, vip: int = 10, years_back: int = 1) -> DataFrame:
    """Churn score from days since the last purchase, risk label, and VIP rank among at-risk customers."""
    cust = _customer_rfm(last_years(lines, years_back))
    score = F.least(F.greatest(F.col("recency") / float(gap_days), F.lit(0.0)), F.lit(1.5))
    cust = cust.withColumn("score", score.cast("double")).withColumn(
        "risk_category", F.when(F.col("score") > 1.2, "High Risk (Churned)")
        .when(F.col("score") > 0.8, "Medium Risk (Warning)").otherwise("Low Risk (Active)"))
    vips = top_k(cust.where(F.col("risk_category") != "Low Risk (Active)").select("customer_id", "monetary"),
                 vip, [F.col("monetary").desc(), F.col("customer_id").asc()], "vip_rank")
    # vips holds at most ``vip`` rows.
    return cust.join(F.broadcast(vips.select("customer_id", "vip_rank")), "customer_id", "left").select(
        "customer_id", "recency", "frequency", "monetary", "score", "risk_category",
        F.col("vip_rank").cast("int"))


def churn_recency(lines: DataFrame, high: int = 180, medium: int = 90, years_back: int = 3) -> DataFrame:
    """Days since each customer's last purchase, labelled high, medium or low risk."""
    per = last_years(lines, years_back).groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))
    latest = per.agg(F.max("last_order_date").alias("_latest"))
    per = per.crossJoin(F.broadcast(latest))  # one-row frame
    days = F.datediff(F.col("_latest"), F.col("last_order_date")).cast("int")
    return per.select("customer_id", "last_order_date", days.alias("days_since_last")).withColumn(
        "risk_level", F.when(F.col("days_since_last") > high, "High Risk (Churned)")
        .when(F.col("days_since_last") > medium, "Medium Risk (Inactive)").otherwise("Low Risk (Active)"))


# Persona of a shopper from the subcategory of the line (exact, case-sensitive match).
TECH_SUBCATEGORIES = ["Smartphones", "Laptops", "Gaming", "Audio"]
HOME_SUBCATEGORIES = ["Appliances", "Furniture", "Kitchen", "Home Decor"]
TECH_PERSONA = "Tech Enthusiast (Gen Z/Millennial)"
HOME_PERSONA = "Home Maker (Gen X/Boomer)"
GENERAL_PERSONA = "General Consumer"


def persona() -> F.Column:
    s = F.col("subcategory")
    return (F.when(s.isin(*TECH_SUBCATEGORIES), TECH_PERSONA)
            .when(s.isin(*HOME_SUBCATEGORIES), HOME_PERSONA).otherwise(GENERAL_PERSONA))


def persona_spend(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Mean and total line value and line count per shopper persona."""
    return last_years(lines, years_back).groupBy(persona().alias("persona")).agg(
        F.avg("final_amount_inr").alias("mean_value"), revenue().alias("total_value"),
        F.count(F.lit(1)).alias("lines"))


def persona_top_offer(lines: DataFrame, years_back: int = 5) -> DataFrame:
    """Lines per persona and state, with each persona's best-selling subcategory."""
    per = recent_years(lines.groupBy("order_year", persona().alias("persona"), "customer_state", "subcategory").agg(
        F.count(F.lit(1)).alias("n"), revenue().alias("r")), years_back)
    total = F.sum("r").over(Window.partitionBy("persona", "subcategory"))
    best = F.min(F.struct(-F.col("_total"), "subcategory")).over(Window.partitionBy("persona"))
    return per.withColumn("_total", total).withColumn("_best", best["subcategory"]).groupBy(
        "persona", "customer_state").agg(F.sum("n").alias("lines"), F.max("_best").alias("top_subcategory"))


def customer_profiles(lines: DataFrame) -> DataFrame:
    """One row per customer for campaign lists: spend, pace of orders, favourite subcategory, home and membership.

    Lines are first summed up per customer and subcategory, so a bulk account
    is spread over tasks; the order days kept per group are bounded by the calendar.
    """
    home = ["customer_state", "customer_city", "customer_tier", "is_prime_member"]
    newest = F.max(F.struct("order_date", "transaction_id", *home))
    per_sub = lines.withColumn("customer_city", F.trim("customer_city")).groupBy("customer_id", "subcategory").agg(
        F.count(F.lit(1)).alias("n"), revenue().alias("r"), F.collect_set("order_date").alias("days"),
        newest.alias("newest"))
    favourite = F.min(F.when(F.col("subcategory").isNotNull(), F.struct(-F.col("n"), "subcategory")))
    per = per_sub.groupBy("customer_id").agg(
        F.sum("n").alias("lines"), F.sum("r").alias("revenue"),
        F.array_distinct(F.flatten(F.collect_list("days"))).alias("days"), F.max("newest").alias("newest"),
        favourite["subcategory"].alias("top_subcategory"))
    per = per.withColumn("first_order", F.array_min("days")).withColumn("last_order", F.array_max("days")).withColumn(
        "order_days", F.size("days").cast("long"))
    per = with_totals(per, F.max("last_order").alias("_latest"))
    return per.select(
        "customer_id", "lines", "revenue", "first_order", "last_order", "order_days",
        F.try_divide(F.datediff("last_order", "first_order"), F.col("order_days") - 1).alias("avg_gap_days"),
        F.datediff("_latest", "last_order").alias("days_since_last"), "top_subcategory",
        *[F.col("newest")[c].alias(c) for c in home])


rfm_segments_job = _job(rfm_segments)
rfm_segment_summary_job = _job(rfm_segment_summary)
purchase_evolution_job = _job(purchase_evolution)
category_transitions_job = _job(category_transitions)
repeat_conversion_job = _job(repeat_conversion)
prime_profile_job = _job(prime_profile)
category_affinity_job = _job(category_affinity)
membership_retention_job = _job(membership_retention)
cohort_retention_job = _job(cohort_retention)
churn_risk_job = _job(churn_risk)
churn_recency_job = _job(churn_recency)
persona_spend_job = _job(persona_spend)
persona_top_offer_job = _job(persona_top_offer)
customer_profiles_job = replacing_table(_job(customer_profiles), "customer_profiles")


_RFM_CTES = """
, c AS (SELECT customer_id, CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM win)) AS INT) recency,
               count(*) frequency, sum(final_amount_inr) monetary FROM win GROUP BY 1),
e AS (SELECT quantile_cont(monetary, [0.2, 0.4, 0.6, 0.8]) em, quantile_cont(recency, [0.2, 0.4, 0.6, 0.8]) er,
             count(*) n FROM c),
s AS (SELECT c.*,
        CAST(6 - (1 + (recency > er[1])::INT + (recency > er[2])::INT + (recency > er[3])::INT
                    + (recency > er[4])::INT) AS INT) r_score,
        CAST(CASE WHEN n <= 1 THEN 1 ELSE greatest(1, ceil(5 * (row_number() OVER (ORDER BY frequency, customer_id) - 1)
                                                          / (n - 1))) END AS INT) f_score,
        CAST(1 + (monetary > em[1])::INT + (monetary > em[2])::INT + (monetary > em[3])::INT
               + (monetary > em[4])::INT AS INT) m_score
      FROM c, e),
seg AS (SELECT *, CASE WHEN r_score >= 4 AND f_score >= 4 THEN 'Champions'
                       WHEN r_score >= 3 AND f_score >= 3 THEN 'Loyal Customers'
                       WHEN r_score >= 4 AND f_score < 3 THEN 'New Customers'
                       WHEN r_score < 3 AND f_score >= 4 THEN 'At Risk'
                       WHEN r_score <= 2 AND f_score <= 2 THEN 'Lost'
                       ELSE 'Potential Enthusiasts' END segment FROM s)"""

RFM_SEGMENTS_SQL = retail_sql(_RFM_CTES + """
SELECT customer_id, recency, frequency, monetary, r_score, f_score, m_score, segment FROM seg""", 1)

RFM_SEGMENT_SUMMARY_SQL = retail_sql(_RFM_CTES + """,
q AS (SELECT segment, count(*) customers, min(monetary) mn, quantile_cont(monetary, 0.25) q1,
             quantile_cont(monetary, 0.5) med, quantile_cont(monetary, 0.75) q3, max(monetary) mx,
             list(customer_id ORDER BY customer_id)[1:5] sample_customers FROM seg GROUP BY 1)
SELECT q.segment, customers, mn monetary_min, q1 monetary_q1, med monetary_median, q3 monetary_q3, mx monetary_max,
       (SELECT count(*) FROM seg WHERE seg.segment = q.segment
          AND (monetary < q1 - 1.5 * (q3 - q1) OR monetary > q3 + 1.5 * (q3 - q1))) outliers, sample_customers
FROM q""", 1)

_PURCHASES = """
, p AS (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY order_date, transaction_id) pn FROM win)"""

PURCHASE_EVOLUTION_SQL = retail_sql(_PURCHASES + """
SELECT CAST(pn AS INT) purchase_number, avg(final_amount_inr) mean_value, count(*) lines FROM p WHERE pn <= 10
GROUP BY 1""", 1)

CATEGORY_TRANSITIONS_SQL = retail_sql(_PURCHASES + """,
t AS (SELECT a.subcategory from_subcategory, b.subcategory to_subcategory, count(*) customers
      FROM p a JOIN p b ON a.customer_id = b.customer_id AND a.pn = 1 AND b.pn = 2 GROUP BY 1, 2)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY customers DESC, from_subcategory NULLS FIRST,
                                              to_subcategory NULLS FIRST) AS INT) rank, * FROM t) WHERE rank <= 20""", 1)

REPEAT_CONVERSION_SQL = retail_sql(_PURCHASES + """
SELECT count(DISTINCT customer_id) total_customers, count(*) FILTER (WHERE pn = 2) repeat_customers,
       (count(*) FILTER (WHERE pn = 2)) / count(DISTINCT customer_id) * 100 repeat_rate_pct,
       (SELECT avg(date_diff('day', a.order_date, b.order_date)) FROM p a JOIN p b
          ON a.customer_id = b.customer_id AND a.pn = 1 AND b.pn = 2) avg_days_to_second
FROM p""", 1)

PRIME_PROFILE_SQL = retail_sql("""
SELECT avg(final_amount_inr) FILTER (WHERE is_prime_member) prime_aov,
       avg(final_amount_inr) FILTER (WHERE NOT is_prime_member) non_prime_aov,
       (avg(final_amount_inr) FILTER (WHERE is_prime_member) - avg(final_amount_inr) FILTER (WHERE NOT is_prime_member))
         / avg(final_amount_inr) FILTER (WHERE NOT is_prime_member) * 100 aov_lift_pct,
       count(*) FILTER (WHERE is_prime_member) / count(DISTINCT customer_id) FILTER (WHERE is_prime_member)
         prime_lines_per_customer,
       coalesce(sum(final_amount_inr) FILTER (WHERE is_prime_member), 0) / sum(final_amount_inr) * 100
         prime_revenue_share_pct
FROM win""", 1)

_MEMBER = """
, m AS (SELECT *, CASE WHEN is_prime_member THEN 'Prime' WHEN NOT is_prime_member THEN 'Non-Prime' END member_type
        FROM win WHERE is_prime_member IS NOT NULL)"""

CATEGORY_AFFINITY_SQL = retail_sql(_MEMBER + """,
per AS (SELECT member_type, subcategory, count(*) / sum(count(*)) OVER (PARTITION BY member_type) share
        FROM m GROUP BY 1, 2)
SELECT member_type, CAST(rank AS INT) rank, subcategory, share FROM (
  SELECT *, row_number() OVER (PARTITION BY member_type ORDER BY share DESC, subcategory NULLS FIRST) rank FROM per)
WHERE rank <= 10""", 1)

MEMBERSHIP_RETENTION_SQL = retail_sql(_MEMBER + """,
pc AS (SELECT member_type, customer_id, count(*) n FROM m GROUP BY 1, 2),
per AS (SELECT member_type, count(*) customers, count(*) FILTER (WHERE n > 1) retained,
               count(*) FILTER (WHERE n > 1) / count(*) * 100 retention_pct FROM pc GROUP BY 1)
SELECT *, (SELECT retention_pct FROM per WHERE member_type = 'Prime')
          / nullif((SELECT retention_pct FROM per WHERE member_type = 'Non-Prime'), 0) ratio FROM per""", 1)

COHORT_RETENTION_SQL = retail_sql("""
, a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', order_date) AS DATE) m FROM win),
j AS (SELECT *, min(m) OVER (PARTITION BY customer_id) join_month FROM a),
per AS (SELECT join_month, CAST((year(m) * 12 + month(m)) - (year(join_month) * 12 + month(join_month)) AS INT) period,
               count(*) customers FROM j GROUP BY 1, 2)
SELECT *, customers / max(CASE WHEN period = 0 THEN customers END) OVER (PARTITION BY join_month) * 100 retention_pct
FROM per""", 1)

CHURN_RISK_SQL = retail_sql("""
, c AS (SELECT customer_id, CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM win)) AS INT) recency,
               count(*) frequency, sum(final_amount_inr) monetary FROM win GROUP BY 1),
s AS (SELECT *, least(greatest(recency / 60, 0), 1.5) score FROM c),
l AS (SELECT *, CASE WHEN score > 1.2 THEN 'High Risk (Churned)' WHEN score > 0.8 THEN 'Medium Risk (Warning)'
                     ELSE 'Low Risk (Active)' END risk_category FROM s),
v AS (SELECT customer_id, row_number() OVER (ORDER BY monetary DESC, customer_id) vip_rank FROM l
      WHERE risk_category <> 'Low Risk (Active)')
SELECT l.customer_id, recency, frequency, monetary, score, risk_category,
       CAST(CASE WHEN vip_rank <= 10 THEN vip_rank END AS INT) vip_rank
FROM l LEFT JOIN v USING (customer_id)""", 1)

CHURN_RECENCY_SQL = retail_sql("""
SELECT customer_id, max(order_date) last_order_date,
       CAST(date_diff('day', max(order_date), (SELECT max(order_date) FROM win)) AS INT) days_since_last,
       CASE WHEN date_diff('day', max(order_date), (SELECT max(order_date) FROM win)) > 180 THEN 'High Risk (Churned)'
            WHEN date_diff('day', max(order_date), (SELECT max(order_date) FROM win)) > 90 THEN 'Medium Risk (Inactive)'
            ELSE 'Low Risk (Active)' END risk_level
FROM win GROUP BY 1""", 3)

_PERSONA = """
, pw AS (SELECT *, CASE WHEN subcategory IN ('Smartphones', 'Laptops', 'Gaming', 'Audio')
                        THEN 'Tech Enthusiast (Gen Z/Millennial)'
                        WHEN subcategory IN ('Appliances', 'Furniture', 'Kitchen', 'Home Decor')
                        THEN 'Home Maker (Gen X/Boomer)' ELSE 'General Consumer' END persona FROM win)"""

PERSONA_SPEND_SQL = retail_sql(_PERSONA + """
SELECT persona, avg(final_amount_inr) mean_value, sum(final_amount_inr) total_value, count(*) lines FROM pw GROUP BY 1""",
                               5)

PERSONA_TOP_OFFER_SQL = retail_sql(_PERSONA + """,
best AS (SELECT persona, subcategory top_subcategory FROM (
           SELECT persona, subcategory, row_number() OVER (PARTITION BY persona
                    ORDER BY sum(final_amount_inr) DESC, subcategory NULLS FIRST) k FROM pw GROUP BY 1, 2) WHERE k = 1)
SELECT persona, customer_state, count(*) lines, any_value(top_subcategory) top_subcategory
FROM pw LEFT JOIN best USING (persona) GROUP BY 1, 2""", 5)

CUSTOMER_PROFILES_SQL = retail_sql("""
, fav AS (SELECT customer_id, subcategory FROM cur WHERE subcategory IS NOT NULL GROUP BY 1, 2
          QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, subcategory) = 1),
home AS (SELECT * FROM cur QUALIFY row_number() OVER (
           PARTITION BY customer_id ORDER BY order_date DESC, transaction_id DESC) = 1),
per AS (SELECT customer_id, count(*) lines, sum(final_amount_inr) revenue, min(order_date) first_order,
               max(order_date) last_order, count(DISTINCT order_date) order_days FROM cur GROUP BY 1)
SELECT per.*, (last_order - first_order) / nullif(order_days - 1, 0) avg_gap_days,
       CAST((SELECT max(order_date) FROM cur) - last_order AS INT) days_since_last, fav.subcategory top_subcategory,
       customer_state, trim(customer_city) customer_city, customer_tier, is_prime_member
FROM per JOIN home USING (customer_id) LEFT JOIN fav USING (customer_id)""")
