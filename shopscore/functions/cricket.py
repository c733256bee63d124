"""Column expressions for cricket text: results, margins, tosses, series names, dismissals, overs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label kept as spelled for series whose name names no format.
OTHER_MATCH_TYPE = "Internatonal"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_millis_ts(c) -> Column:
    """Timestamp of epoch milliseconds given as text; null when the text is not an integer."""
    t = F.trim(_col(c))
    return F.when(t.rlike(r"^-?[0-9]+$"), F.timestamp_millis(t.try_cast("bigint")))


def winner_from_status(c, default=None) -> Column:
    """Text before " won" when the status contains " won", else ``default``."""
    s = _col(c)
    win = F.substring_index(s, " won", 1)
    out = F.when(s.contains(" won"), win)
    return out if default is None else out.otherwise(F.lit(default))


def margin_number(c) -> Column:
    """The number after the first "by " followed by digits, as int; null when absent."""
    m = F.regexp_extract(_col(c), r"by ([0-9]+)", 1)
    return F.when(m != "", m.try_cast("int"))


def victory_type(c) -> Column:
    """runs / wickets / N/A from the lower-cased status ("runs" is tested first)."""
    s = F.lower(_col(c))
    return (F.when(s.contains("runs"), "runs").when(s.contains("wkts") | s.contains("wicket"), "wickets")
            .otherwise("N/A"))


def host_country(c) -> Column:
    """Host from a series name: after the last "tour of ", else after the last "in", up to a comma."""
    s = _col(c)
    after = (F.when(s.contains("tour of "), F.substring_index(s, "tour of ", -1))
             .when(s.contains("in"), F.substring_index(s, "in", -1)))
    host = F.trim(F.substring_index(after, ",", 1))
    return F.when(host.isNull() | (host == ""), F.lit("Unknown")).otherwise(host)


def series_match_type(c) -> Column:
    """T20, ODI or Test from a series name, else the generic label."""
    s = _col(c)
    return (F.when(s.contains("T20"), "T20").when(s.contains("ODI"), "ODI").when(s.contains("Test"), "Test")
            .otherwise(OTHER_MATCH_TYPE))


def clean_player_name(c) -> Column:
    """Name without a trailing " (c)" or " (wk)", trimmed."""
    return F.trim(F.regexp_replace(F.trim(_col(c)), r"\s*\((c|wk)\)$", ""))


def legal_balls(c) -> Column:
    """Balls bowled from overs text "o.b" (6 x o + b); null when the text has another form."""
    t = F.trim(_col(c))
    ok = t.rlike(r"^[0-9]+(\.[0-5])?$")
    whole = F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("int")
    part = F.coalesce(F.regexp_extract(t, r"\.([0-9])$", 1).try_cast("int"), F.lit(0))
    return F.when(ok, whole * 6 + part)


# Dismissal patterns on the trimmed outdec text, in the order they are tried.
CAUGHT_AND_BOWLED = r"^c\s*&\s*b\s+(.+)$"
CAUGHT_SUB = r"^c\s+\(sub\)\s*(.+?)\s+b\s+(.+)$"
CAUGHT = r"^c\s+(.+?)\s+b\s+(.+)$"
STUMPED = r"^st\s+(.+?)\s+b\s+(.+)$"
RUN_OUT = r"^run out\s*\(([^)]*)\)"
LBW = r"^lbw\s+b\s+(.+)$"
BOWLED = r"^b\s+(.+)$"


def not_out(c) -> Column:
    t = F.lower(F.trim(F.coalesce(_col(c), F.lit(""))))
    return (t == "not out") | (t == "")


def dismissal_parts(c) -> dict[str, Column]:
    """dismissal kind, bowler and fielder parsed from the dismissal text.

    Caught: fielder A (the bowler for "c & b", the name after "(sub)" for a
    substitute); stumped: fielder A; run out: first name in the parentheses.
    """
    t = F.trim(_col(c))
    kind = (F.when(not_out(c), F.lit(None).cast("string"))
            .when(t.rlike(CAUGHT_AND_BOWLED) | t.rlike(CAUGHT_SUB) | t.rlike(CAUGHT), "caught")
            .when(t.rlike(STUMPED), "stumped").when(t.rlike(RUN_OUT), "run out")
            .when(t.rlike(LBW), "lbw").when(t.rlike(BOWLED), "bowled"))
    bowler = (F.when(t.rlike(CAUGHT_AND_BOWLED), F.regexp_extract(t, CAUGHT_AND_BOWLED, 1))
              .when(t.rlike(CAUGHT_SUB), F.regexp_extract(t, CAUGHT_SUB, 2))
              .when(t.rlike(CAUGHT), F.regexp_extract(t, CAUGHT, 2))
              .when(t.rlike(STUMPED), F.regexp_extract(t, STUMPED, 2))
              .when(t.rlike(LBW), F.regexp_extract(t, LBW, 1))
              .when(t.rlike(BOWLED), F.regexp_extract(t, BOWLED, 1)))
    run_out_names = F.regexp_extract(t, RUN_OUT, 1)
    fielder = (F.when(t.rlike(CAUGHT_AND_BOWLED), F.regexp_extract(t, CAUGHT_AND_BOWLED, 1))
               .when(t.rlike(CAUGHT_SUB), F.regexp_extract(t, CAUGHT_SUB, 1))
               .when(t.rlike(CAUGHT), F.regexp_extract(t, CAUGHT, 1))
               .when(t.rlike(STUMPED), F.regexp_extract(t, STUMPED, 1))
               .when(t.rlike(RUN_OUT), F.trim(F.split(run_out_names, "/").getItem(0))))
    return {"dismissal": kind, "bowler_name": F.when(kind.isNotNull(), F.trim(bowler)),
            "fielder_name": F.when(kind.isNotNull(), F.trim(fielder)),
            "run_out_names": F.when(kind == "run out", F.transform(F.split(run_out_names, "/"), lambda x: F.trim(x)))}
