"""Parsing of dirty text columns into typed values, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number with optional sign, fraction and exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# return_status values that the lenient rule reads as a return (compared lower-cased and trimmed).
LENIENT_RETURN_VALUES = ["1", "1.0", "true", "yes", "returned", "y"]
# return_status values that the strict rule reads as a return or a cancellation.
STRICT_RETURN_VALUES = ["returned", "1", "1.0", "yes"]
STRICT_CANCEL_VALUES = ["cancelled", "canceled"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_number(c) -> Column:
    """Numeric value of the trimmed text as double; null when it is not a number."""
    t = F.trim(_col(c))
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def whole_number(c) -> Column:
    """Trimmed text as bigint when it is a whole number ("2.0" -> 2), else null."""
    d = text_number(c)
    return F.when(d == F.floor(d), d.try_cast("bigint"))


def norm_status(c) -> Column:
    return F.lower(F.trim(_col(c)))


def is_returned_lenient(c) -> Column:
    """Lenient return flag: listed values or any text containing "return"; null is false."""
    s = norm_status(c)
    return F.coalesce(s.isin(*LENIENT_RETURN_VALUES) | s.contains("return"), F.lit(False))


def order_result(c) -> Column:
    """Strict outcome of a line: Returned, Cancelled or Successful."""
    s = norm_status(c)
    return (F.when(s.isin(*STRICT_RETURN_VALUES), "Returned")
            .when(s.isin(*STRICT_CANCEL_VALUES), "Cancelled")
            .otherwise("Successful"))


def title_name(c) -> Column:
    """Trimmed, inner spaces collapsed, each word capitalised and the rest lower case."""
    return F.initcap(F.lower(F.regexp_replace(F.trim(_col(c)), r"\s+", " ")))


def digits_number(c) -> Column:
    """All digits of the text joined as a bigint ("35,000" -> 35000); null without digits."""
    d = F.regexp_replace(_col(c), r"[^0-9]", "")
    return F.when(F.length(d) > 0, d.try_cast("bigint"))


def round_half_up(c, scale: int = 2) -> Column:
    """Round half away from zero (Spark's ``round``) of the value read as double."""
    return F.round(_col(c).cast("double"), scale)
