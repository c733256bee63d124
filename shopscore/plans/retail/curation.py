"""Retail table jobs: curate landed order lines, merge increments, export CSV, quality checks.

The curated sales table holds each transaction's current version, typed and
cleaned, partitioned by ``order_year`` so dashboards over recent years read
only those partitions. Lines whose quantity is missing or not positive are
kept out of the table and written to a quarantine folder with a reason.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscore.functions.text import is_returned_lenient, order_result, text_number, whole_number
from shopscore.plans.retail.lines import (CURRENT_LINES_CTE, current_lines, current_lines_all_columns, pct, sql_number,
                                          write_current_lines)
from shopscore.session import checkpoint_root, cut_lineage
from shopscore.sources.sinks import (path_exists, read_csv, read_partitions, replace_partitions, replace_table,
                                     table_folder, write_csv)
from shopscore.sources.tables import RETAIL_TXN, read_table

#: So many transaction ids, some 100 MB in memory, are sent to every task of a join.
BROADCAST_IDS = 1_000_000

CURATED_COLUMNS = [
    "transaction_id", "order_date", "order_year", "customer_id", "customer_state", "customer_city",
    "customer_tier", "category", "subcategory", "brand", "product_name", "quantity", "final_amount_inr",
    "discounted_price_inr", "discount_percent", "is_prime_member", "is_festival_sale", "return_status",
    "is_returned", "order_result", "delivery_days", "delivery_type", "delivery_charges", "payment_method",
    "product_rating", "customer_rating", "ingested_at",
]


def clean_lines(lines: DataFrame) -> DataFrame:
    """Typed, cleaned columns of order lines (text numbers parsed, return flags derived)."""
    return lines.select(
        *[F.col(c) for c in CURATED_COLUMNS[:5]], F.trim("customer_city").alias("customer_city"),
        *[F.col(c) for c in CURATED_COLUMNS[6:11]], whole_number("quantity").alias("quantity"),
        *[F.col(c) for c in CURATED_COLUMNS[12:18]],
        is_returned_lenient("return_status").alias("is_returned"),
        order_result("return_status").alias("order_result"),
        whole_number("delivery_days").alias("delivery_days"), "delivery_type", "delivery_charges",
        "payment_method", "product_rating", text_number("customer_rating").alias("customer_rating"), "ingested_at")


def _quarantine_reason() -> Column:
    return F.when(F.col("quantity").isNull(), "quantity missing or not a whole number").when(
        F.col("quantity") <= 0, "quantity not positive")


def curate_retail_txn(raw: DataFrame) -> DataFrame:
    """Current version of every transaction, typed and cleaned; unusable lines left out."""
    cleaned = clean_lines(current_lines_all_columns(raw))
    return cleaned.where(_quarantine_reason().isNull())


def quarantined_lines(raw: DataFrame) -> DataFrame:
    """Current lines kept out of the curated table, with the reason."""
    cleaned = clean_lines(current_lines_all_columns(raw))
    return cleaned.withColumn("reason", _quarantine_reason()).where(F.col("reason").isNotNull())


def write_curated(raw: DataFrame, name: str = "curated_sales") -> DataFrame:
    """Replace the sales table (partitioned by order_year) and the table of quarantined lines, ``<name>_quarantine``.

    The cleaned current lines are checkpointed once, so both come from one
    deduplication. Returns the sales table.
    """
    cleaned = cut_lineage(clean_lines(current_lines_all_columns(raw)).withColumn("reason", _quarantine_reason()))
    replace_table(cleaned.where(F.col("reason").isNotNull()), f"{name}_quarantine")
    return replace_table(cleaned.where(F.col("reason").isNull()).drop("reason"), name, ["order_year"])


def merge_lines(existing: DataFrame | None, new_raw: DataFrame) -> DataFrame:
    """Upsert new landed lines into curated rows: per id the latest ingested_at wins.

    A new version of a transaction replaces the stored row even when the new
    version itself is quarantined (it then leaves the table), so the result
    equals curating every landed row at once.
    """
    fresh = clean_lines(new_raw)
    both = fresh if existing is None else existing.select(*CURATED_COLUMNS).unionByName(fresh)
    merged = current_lines_all_columns(both)
    return merged.where(_quarantine_reason().isNull())


def merge_retail_increment(raw: DataFrame, since=None) -> DataFrame:
    """The curated table after merging lines loaded after ``since`` into the table built up to ``since``.

    ``since`` defaults to 30 days before the latest load, so a run exercises
    both the stored table and the increment.
    """
    if since is None:
        since_col = raw.select(F.max("ingested_at") - F.expr("INTERVAL 30 DAYS")).scalar()
    else:
        since_col = F.lit(since).cast("timestamp")
    old = raw.where(F.col("ingested_at") <= since_col)
    new = raw.where(F.col("ingested_at") > since_col)
    return merge_lines(curate_retail_txn(old), new)


def sales_folders(table_dir: str) -> tuple[str, str]:
    """Folders of an incrementally merged sales table: its lines, and the load times merged so far."""
    return f"{table_dir.rstrip('/')}/lines", f"{table_dir.rstrip('/')}/merged_up_to"


def merged_up_to(spark: SparkSession, table_dir: str) -> int | None:
    """Load time, in microseconds since 1970, up to which lines are in the sales table."""
    marks = sales_folders(table_dir)[1]
    return spark.read.parquet(marks).agg(F.max("ingested_at")).first()[0] if path_exists(spark, marks) else None


def read_sales(spark: SparkSession, table_dir: str) -> DataFrame | None:
    """The merged sales table, or None before the first increment."""
    stored = read_partitions(spark, sales_folders(table_dir)[0])
    return None if stored is None else stored.select(*CURATED_COLUMNS)


def _few(ids: DataFrame) -> DataFrame:
    """Checkpointed ids, sent to every task if they are few: a join then leaves the sales table's rows where they are."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def run_increment(spark: SparkSession, raw: DataFrame, table_dir: str) -> list[int]:
    """Merge the landed lines loaded since the last run into the sales table and return the order years rewritten.

    Only rows with ``ingested_at`` above the mark are read (the filter reaches
    the Parquet scan). Years that neither get a line nor lose one keep their
    files; in the others, only stored lines that were sent again are compared
    with the new ones. The new mark is added after the lines are stored, so a
    run that was cut short merges the same lines again, which changes nothing.
    """
    folder, marks = sales_folders(table_dir)
    mark, stored = merged_up_to(spark, table_dir), read_sales(spark, table_dir)
    new = raw if mark is None else raw.where(F.col("ingested_at") > F.timestamp_micros(F.lit(mark)))
    loads = new.groupBy("order_year").agg(F.max(F.unix_micros("ingested_at"))).collect()
    newest = max((r[1] for r in loads if r[1] is not None), default=None)
    if newest is None:
        return []
    if stored is None:
        touched, kept, merged = sorted(r[0] for r in loads), None, merge_lines(None, new)
    else:
        sent = _few(cut_lineage(new.select(F.col("transaction_id").alias("_sent")).distinct()))
        again = F.col("transaction_id").eqNullSafe(F.col("_sent"))
        resent = cut_lineage(stored.join(sent, again, "left_semi"))
        years = current_lines(new.select("transaction_id", "order_year", "ingested_at")).select("order_year")
        touched = sorted(r[0] for r in years.union(resent.select("order_year")).distinct().collect())
        ids = _few(resent.select(F.col("transaction_id").alias("_sent")))
        kept = stored.where(F.col("order_year").isin(touched)).join(ids, again, "left_anti")
        merged = merge_lines(resent, new)
    replace_partitions(merged if kept is None else kept.unionByName(merged), folder, "order_year", touched)
    spark.range(1).select(F.lit(newest).alias("ingested_at")).write.mode("append").parquet(marks)
    return touched


def export_retail_csv(raw: DataFrame, first_year: int | None = None, last_year: int | None = None) -> DataFrame:
    """Current lines of the chosen order years, every landed column unchanged, in landed order of columns."""
    lines = current_lines_all_columns(raw)
    if first_year is not None:
        lines = lines.where(F.col("order_year") >= first_year)
    if last_year is not None:
        lines = lines.where(F.col("order_year") <= last_year)
    return lines.select(*RETAIL_TXN.fieldNames())


def write_retail_csv(raw: DataFrame, target_dir: str, first_year: int | None = None,
                     last_year: int | None = None) -> DataFrame:
    """Write the export as header-bearing CSV part files (replacing the folder) and read it back."""
    rows = export_retail_csv(raw, first_year, last_year)
    write_csv(rows, target_dir)
    return read_csv(raw.sparkSession, target_dir, RETAIL_TXN)


def retail_quality_checks(raw: DataFrame, stock: DataFrame) -> DataFrame:
    """One row per (line, check, column) violation over the landed rows as stored."""
    def txt(c: str) -> Column:
        return F.col(c).cast("string")

    counts = raw.groupBy("transaction_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).select(
        "transaction_id", F.lit(True).alias("_dup"))
    known = stock.select(F.col("product_name").alias("_p")).distinct().withColumn("_known", F.lit(True))
    j = raw.join(counts, "transaction_id", "left").join(known, raw["product_name"] == known["_p"], "left")
    cr = text_number("customer_rating")
    checks = []
    for c in ["quantity", "delivery_days", "customer_rating", "return_status"]:
        checks.append(("not_null", c, F.col(c).isNull(), F.lit(None).cast("string")))
    for c in ["quantity", "delivery_days", "customer_rating"]:
        checks.append(("bad_number", c, F.col(c).isNotNull() & text_number(c).isNull(), F.col(c)))
    checks += [
        ("duplicate_key", "transaction_id", F.coalesce(F.col("_dup"), F.lit(False)), F.col("transaction_id")),
        ("rating_range", "product_rating", (F.col("product_rating") < 1) | (F.col("product_rating") > 5),
         txt("product_rating")),
        ("rating_range", "customer_rating", (cr < 1) | (cr > 5), F.col("customer_rating")),
        ("year_mismatch", "order_year", F.col("order_year") != F.year("order_date"), txt("order_year")),
        ("unknown_product", "product_name", F.col("_known").isNull(), F.col("product_name")),
    ]
    found = j.select("transaction_id", "ingested_at", F.array(*[
        F.when(F.coalesce(cond, F.lit(False)), F.struct(F.lit(name).alias("check_name"), F.lit(col).alias("column"),
                                                          value.cast("string").alias("value")))
        for name, col, cond, value in checks]).alias("_v"))
    out = found.select("transaction_id", "ingested_at", F.explode("_v").alias("v")).where(F.col("v").isNotNull())
    return out.select("v.check_name", "v.column", "transaction_id", "ingested_at", "v.value")


def quality_summary(violations: DataFrame, check_names=("not_null", "bad_number", "duplicate_key", "rating_range",
                                                        "year_mismatch", "unknown_product")) -> DataFrame:
    """Violation count per check and whether the check passed (no violations)."""
    spark = violations.sparkSession
    names = spark.createDataFrame([(n,) for n in check_names], "check_name string")
    per = violations.groupBy("check_name").agg(F.count(F.lit(1)).alias("violations"))
    return names.join(per, "check_name", "left").select(
        "check_name", F.coalesce("violations", F.lit(0)).cast("bigint").alias("violations"),
        (F.coalesce("violations", F.lit(0)) == 0).alias("passed"))


def retail_repeat_report(raw: DataFrame) -> DataFrame:
    """Per load day: stored rows, exact repeats, re-sent transactions and their share.

    Rows that share transaction_id and ingested_at are copies, so those two columns are enough.
    """
    versions = raw.groupBy("transaction_id", "ingested_at").agg(F.count(F.lit(1)).alias("n"))
    first = F.min("ingested_at").over(Window.partitionBy("transaction_id"))
    per = versions.withColumn("_first", first).groupBy(F.to_date("ingested_at").alias("load_date")).agg(
        F.sum("n").alias("rows"), F.sum(F.col("n") - 1).alias("exact_repeats"),
        F.count_if(F.col("ingested_at") > F.col("_first")).alias("resent_ids"))
    return per.withColumn("duplicate_rate_pct", pct(F.col("exact_repeats") + F.col("resent_ids"), F.col("rows")))


def _raw_job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "retail_txn"))
    job.__name__ = job.__qualname__ = f"{fn.__name__}_job"
    job.__doc__ = f"Read ``retail_txn`` under ``base_dir`` and run :func:`{fn.__name__}`."
    return job


def curate_retail_txn_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the sales table and its quarantine with the landed lines and return the sales table."""
    return write_curated(read_table(spark, base_dir, "retail_txn"))


def merge_retail_increment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build a sales table from all but the last 30 days of loads, then merge the rest into it.

    Both steps run as they do after every load: from the table's mark on.
    """
    raw = read_table(spark, base_dir, "retail_txn")
    since = raw.select(F.max("ingested_at") - F.expr("INTERVAL 30 DAYS")).scalar()
    table_dir = table_folder(spark, f"merged_sales_{uuid.uuid4().hex}")
    run_increment(spark, raw.where(F.col("ingested_at") <= since), table_dir)
    run_increment(spark, raw, table_dir)
    stored = read_sales(spark, table_dir)
    return curate_retail_txn(raw) if stored is None else stored


retail_repeat_report_job = _raw_job(retail_repeat_report)


def export_retail_csv_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Export all current lines as CSV into the session's shared folder and return the rows read back."""
    target = checkpoint_root(spark).rstrip("/") + f"/exports/retail_csv_{dt.datetime.now():%Y%m%d%H%M%S%f}"
    return write_retail_csv(read_table(spark, base_dir, "retail_txn"), target)


def retail_quality_checks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``retail_txn`` and ``stock_levels`` and run :func:`retail_quality_checks`."""
    return retail_quality_checks(read_table(spark, base_dir, "retail_txn"),
                                 read_table(spark, base_dir, "stock_levels"))


def retail_quality_summary_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Violation count and pass flag per data-quality check over the landed order lines."""
    return quality_summary(retail_quality_checks(read_table(spark, base_dir, "retail_txn"),
                                                 read_table(spark, base_dir, "stock_levels")))


def retail_quarantine_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current order lines kept out of the curated table, with the reason."""
    return quarantined_lines(read_table(spark, base_dir, "retail_txn"))


# Reference SQL (DuckDB dialect) used by the tests as an independent statement of each query.
def _whole_sql(col: str) -> str:
    n = sql_number(col)
    return f"(CASE WHEN {n} = floor({n}) THEN CAST({n} AS BIGINT) END)"


_RS = "lower(trim(return_status))"
CLEAN_CTE = CURRENT_LINES_CTE + f""",
clean AS (SELECT transaction_id, order_date, order_year, customer_id, customer_state, trim(customer_city) customer_city,
                 customer_tier, category, subcategory, brand, product_name, {_whole_sql('quantity')} quantity,
                 final_amount_inr, discounted_price_inr, discount_percent, is_prime_member, is_festival_sale,
                 return_status,
                 coalesce({_RS} IN ('1', '1.0', 'true', 'yes', 'returned', 'y') OR contains({_RS}, 'return'), false)
                   is_returned,
                 CASE WHEN {_RS} IN ('returned', '1', '1.0', 'yes') THEN 'Returned'
                      WHEN {_RS} IN ('cancelled', 'canceled') THEN 'Cancelled' ELSE 'Successful' END order_result,
                 {_whole_sql('delivery_days')} delivery_days, delivery_type, delivery_charges, payment_method,
                 product_rating, {sql_number('customer_rating')} customer_rating, ingested_at FROM cur)"""

CURATE_RETAIL_TXN_SQL = f"WITH {CLEAN_CTE}\nSELECT * FROM clean WHERE quantity > 0"

RETAIL_QUARANTINE_SQL = f"""WITH {CLEAN_CTE}
SELECT *, CASE WHEN quantity IS NULL THEN 'quantity missing or not a whole number' ELSE 'quantity not positive' END
       reason FROM clean WHERE quantity IS NULL OR quantity <= 0"""

MERGE_RETAIL_INCREMENT_SQL = CURATE_RETAIL_TXN_SQL

RETAIL_REPEAT_REPORT_SQL = """WITH d AS (SELECT DISTINCT * FROM retail_txn),
f AS (SELECT transaction_id, min(ingested_at) first_at FROM retail_txn GROUP BY 1),
per AS (SELECT CAST(ingested_at AS DATE) load_date, count(*) n FROM retail_txn GROUP BY 1),
dd AS (SELECT CAST(ingested_at AS DATE) load_date, count(*) distinct_rows,
              count(*) FILTER (WHERE d.ingested_at > f.first_at) resent_ids FROM d JOIN f USING (transaction_id) GROUP BY 1)
SELECT load_date, n AS "rows", n - distinct_rows exact_repeats, resent_ids,
       (n - distinct_rows + resent_ids) / n * 100 duplicate_rate_pct FROM per JOIN dd USING (load_date)"""

_CHECKS_BODY = f"""checks AS (
  SELECT 'not_null' check_name, c "column", transaction_id, ingested_at, CAST(NULL AS VARCHAR) value
  FROM retail_txn, (VALUES ('quantity'), ('delivery_days'), ('customer_rating'), ('return_status')) t(c)
  WHERE CASE c WHEN 'quantity' THEN quantity WHEN 'delivery_days' THEN delivery_days
               WHEN 'customer_rating' THEN customer_rating ELSE return_status END IS NULL
  UNION ALL
  SELECT 'bad_number', c, transaction_id, ingested_at, v FROM (
    SELECT transaction_id, ingested_at, c, CASE c WHEN 'quantity' THEN quantity WHEN 'delivery_days' THEN delivery_days
                                                  ELSE customer_rating END v
    FROM retail_txn, (VALUES ('quantity'), ('delivery_days'), ('customer_rating')) t(c))
  WHERE v IS NOT NULL AND {sql_number('v')} IS NULL
  UNION ALL
  SELECT 'duplicate_key', 'transaction_id', transaction_id, ingested_at, transaction_id FROM retail_txn
  WHERE transaction_id IN (SELECT transaction_id FROM retail_txn GROUP BY 1 HAVING count(*) > 1)
  UNION ALL
  SELECT 'rating_range', 'product_rating', transaction_id, ingested_at, CAST(product_rating AS VARCHAR) FROM retail_txn
  WHERE product_rating < 1 OR product_rating > 5
  UNION ALL
  SELECT 'rating_range', 'customer_rating', transaction_id, ingested_at, customer_rating FROM retail_txn
  WHERE {sql_number('customer_rating')} < 1 OR {sql_number('customer_rating')} > 5
  UNION ALL
  SELECT 'year_mismatch', 'order_year', transaction_id, ingested_at, CAST(order_year AS VARCHAR) FROM retail_txn
  WHERE order_year <> year(order_date)
  UNION ALL
  SELECT 'unknown_product', 'product_name', transaction_id, ingested_at, product_name FROM retail_txn r
  WHERE NOT EXISTS (SELECT 1 FROM stock_levels s WHERE s.product_name = r.product_name))"""

RETAIL_QUALITY_CHECKS_SQL = f"WITH {_CHECKS_BODY}\nSELECT * FROM checks"

RETAIL_QUALITY_SUMMARY_SQL = f"""WITH {_CHECKS_BODY}
SELECT n.check_name, coalesce(count(c.check_name), 0) violations, count(c.check_name) = 0 passed
FROM (VALUES ('not_null'), ('bad_number'), ('duplicate_key'), ('rating_range'), ('year_mismatch'),
             ('unknown_product')) n(check_name) LEFT JOIN checks c USING (check_name) GROUP BY 1"""

EXPORT_RETAIL_CSV_SQL = f"WITH {CURRENT_LINES_CTE}\nSELECT * FROM cur"


def retail_current_lines_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the table of current order lines (partitioned by order_year) and return it."""
    return write_current_lines(read_table(spark, base_dir, "retail_txn"))


RETAIL_CURRENT_LINES_SQL = f"WITH {CURRENT_LINES_CTE}\nSELECT * FROM cur"
