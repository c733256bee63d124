"""Current order lines and the order-year windows every dashboard uses.

The landed table holds exact repeats and re-sent transactions. A line's
current version is the copy with the latest ``ingested_at`` per
``transaction_id``; every dashboard works on current lines. Dashboards take
the current lines as a DataFrame so a team can also pass a persisted copy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscore.functions.text import text_number
from shopscore.operators.dedup import latest_per_key, latest_version
from shopscore.sources.sinks import replace_table
from shopscore.sources.tables import read_table

MONTH_NAME_FMT = "MMMM"
MONTH_ABBR_FMT = "MMM"


def current_lines(raw: DataFrame) -> DataFrame:
    """One row per transaction_id: the copy with the latest ingested_at (for queries using few columns).

    Rows that share transaction_id and ingested_at are identical copies, so
    the newest version can be taken column by column with a hash aggregate;
    Catalyst keeps only the columns a dashboard reads, and no sort is needed.
    """
    return latest_version(raw, ["transaction_id"], "ingested_at")


def current_lines_all_columns(raw: DataFrame) -> DataFrame:
    """The same rows as :func:`current_lines`, for jobs that keep every column.

    With all columns kept, a per-column aggregate would carry one ordering
    value per column through the shuffle; a ``row_number() = 1`` window
    moves each row once. The rows are dealt out by transaction first. Spark
    would otherwise sort every input split to drop old versions before the
    shuffle, which takes a task as much memory as the split has rows and
    saves next to nothing, as a transaction lands only a few times.
    """
    return latest_per_key(raw.repartition("transaction_id"), ["transaction_id"], [F.col("ingested_at").desc()])


def read_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return current_lines(read_table(spark, base_dir, "retail_txn"))


def read_stock(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "stock_levels")


def max_year(lines: DataFrame) -> Column:
    """Scalar subquery: the latest order year among the given lines."""
    return lines.select(F.max("order_year")).scalar()


def last_years(lines: DataFrame, years_back: int) -> DataFrame:
    """Lines with ``order_year >= max(order_year) - years_back``."""
    return lines.where(F.col("order_year") >= lines.select(F.max("order_year") - years_back).scalar())


def recent_years(sums: DataFrame, years_back: int = 0) -> DataFrame:
    """The latest order years of lines already summed up by ``order_year`` and a few small dimensions.

    Summing up first lets a dashboard find its latest year without a second
    pass over the lines. So few rows remain that a window over all is fine.
    """
    newest = F.max("order_year").over(Window.partitionBy())
    return sums.withColumn("_newest", newest).where(F.col("order_year") >= F.col("_newest") - years_back).drop("_newest")


def latest_year(lines: DataFrame) -> DataFrame:
    """Lines of the latest order year only."""
    return last_years(lines, 0)


def revenue() -> Column:
    return F.sum("final_amount_inr")


def quantity_num() -> Column:
    return text_number("quantity")


def days_num() -> Column:
    return text_number("delivery_days")


def rating_num() -> Column:
    return text_number("customer_rating")


def month_name(date_col: str = "order_date") -> Column:
    return F.date_format(F.col(date_col), MONTH_NAME_FMT)


def with_totals(per: DataFrame, *totals: Column) -> DataFrame:
    """Attach grand totals of an aggregated frame to each of its rows.

    The totals are a one-row aggregate of the same frame, broadcast to the
    join, so no window has to gather all rows in one task.
    """
    return per.crossJoin(F.broadcast(per.agg(*totals)))


def pct(part: Column, whole: Column) -> Column:
    """part / whole x 100, null when whole is 0 or null."""
    return F.try_divide(part, whole) * 100.0


def lines_job(fn):
    """Wrap a dashboard ``fn(lines)`` as ``job(spark, base_dir)`` reading ``retail_txn``."""
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_lines(spark, base_dir))
    job.__name__ = f"{fn.__name__}_job"
    job.__qualname__ = job.__name__
    job.__doc__ = f"Read ``retail_txn`` under ``base_dir`` and run :func:`{fn.__name__}`."
    return job


# Reference SQL (DuckDB dialect) used by the tests as an independent statement of each query.
CURRENT_LINES_CTE = """cur AS (
  SELECT * FROM retail_txn
  QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY ingested_at DESC) = 1)"""


def retail_sql(body: str, years_back: int | None = None) -> str:
    """Reference SQL over current lines (``cur``), the latest year (``ly``) and the year window ``win``.

    A body starting with a comma adds its own common table expressions first.
    """
    ctes = [CURRENT_LINES_CTE]
    if years_back is not None:
        ctes.append(f"win AS (SELECT * FROM cur WHERE order_year >= (SELECT max(order_year) FROM cur) - {years_back})")
    ctes.append("ly AS (SELECT * FROM cur WHERE order_year = (SELECT max(order_year) FROM cur))")
    head = "WITH " + ",\n".join(ctes)
    return head + body if body.lstrip().startswith(",") else head + "\n" + body


def sql_number(col: str) -> str:
    """Reference SQL for the numeric value of trimmed text (null when not a number)."""
    return (f"(CASE WHEN regexp_full_match(trim({col}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN CAST(trim({col}) AS DOUBLE) END)")


def write_current_lines(raw: DataFrame, name: str = "current_lines") -> DataFrame:
    """Replace the table ``name`` with the current lines, partitioned by order_year, and return it.

    Dashboards accept any DataFrame of current lines; reading this table
    instead of the landed one skips the per-query deduplication, and the
    order-year windows become partition filters on the scan.
    """
    return replace_table(current_lines_all_columns(raw), name, ["order_year"])
