"""Calendar spines: every period between two dates, so empty periods show up as 0."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FREQ_UNITS = {"month": "month", "quarter": "quarter", "year": "year", "week": "week", "day": "day"}
_STEP = {"month": "1 month", "quarter": "3 months", "year": "1 year", "week": "7 days", "day": "1 day"}


def period_start(date_col: Column, freq: str) -> Column:
    """First day of the period holding ``date_col``; weeks start on Monday."""
    if freq == "day":
        return date_col.cast("date")
    return F.date_trunc(FREQ_UNITS[freq], date_col.cast("timestamp")).cast("date")


def period_end(start: Column, freq: str) -> Column:
    """Last day of the period starting at ``start``."""
    if freq == "day":
        return start
    if freq == "week":
        return F.date_add(start, 6)
    months = {"month": 1, "quarter": 3, "year": 12}[freq]
    return F.date_sub(F.add_months(start, months), 1)


def spine(bounds: DataFrame, lo: str, hi: str, freq: str, out: str = "period_start") -> DataFrame:
    """Explode a one-row frame of period starts ``lo``..``hi`` into one row per period.

    ``bounds`` holds a single row (an aggregate), so the spine has as many
    rows as periods in the span and is built inside one small task.
    """
    step = F.expr(f"interval {_STEP[freq]}")
    return bounds.select(F.explode(F.sequence(F.col(lo), F.col(hi), step)).alias(out))


def fill_spine(agg: DataFrame, key: str, freq: str, value_cols: dict[str, Column]) -> DataFrame:
    """Left-join an aggregate keyed by period start onto the full spine of its span.

    ``value_cols`` maps output names to the default used for empty periods.
    """
    bounds = agg.agg(F.min(key).alias("_lo"), F.max(key).alias("_hi"))
    full = spine(bounds, "_lo", "_hi", freq, key)
    joined = full.join(agg, key, "left")
    return joined.select(key, *[F.coalesce(F.col(c), d).alias(c) for c, d in value_cols.items()])
