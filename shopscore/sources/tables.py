"""Declared schemas of the landed tables and a reader that applies them.

Reading with a declared schema (instead of inferring it) keeps every job's
input types fixed, lets Spark skip footer-driven inference on large folders,
and makes a changed upstream file fail loudly instead of silently changing
types downstream.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DT = T.TimestampType(), T.DateType()


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


RETAIL_TXN = _struct(
    ("transaction_id", S), ("order_date", DT), ("order_year", I), ("customer_id", L),
    ("customer_state", S), ("customer_city", S), ("customer_tier", S), ("category", S),
    ("subcategory", S), ("brand", S), ("product_name", S), ("quantity", S),
    ("final_amount_inr", D), ("discounted_price_inr", D), ("discount_percent", D),
    ("is_prime_member", B), ("is_festival_sale", B), ("return_status", S),
    ("delivery_days", S), ("delivery_type", S), ("delivery_charges", D),
    ("payment_method", S), ("product_rating", D), ("customer_rating", S), ("ingested_at", TS),
)

STOCK_LEVELS = _struct(
    ("product_name", S), ("brand", S), ("subcategory", S), ("snapshot_date", DT),
    ("units_on_hand", I), ("lead_time_days", I),
)

_TEAM = _struct(("teamId", L), ("teamName", S))
_VENUE = _struct(("id", L), ("ground", S), ("city", S), ("country", S))
_INNINGS_SCORE = _struct(("runs", I), ("wickets", I), ("overs", D))
_TEAM_SCORE = _struct(("inngs1", _INNINGS_SCORE), ("inngs2", _INNINGS_SCORE))
MATCH_INFO = _struct(
    ("matchId", L), ("seriesId", L), ("seriesName", S), ("matchDesc", S), ("matchFormat", S),
    ("startDate", S), ("endDate", S), ("state", S), ("status", S), ("tossStatus", S),
    ("team1", _TEAM), ("team2", _TEAM), ("venueInfo", _VENUE),
)
_MATCH = _struct(("matchInfo", MATCH_INFO),
                 ("matchScore", _struct(("team1Score", _TEAM_SCORE), ("team2Score", _TEAM_SCORE))))
_SERIES_MATCH = _struct(
    ("seriesAdWrapper", _struct(("seriesId", L), ("seriesName", S), ("matches", T.ArrayType(_MATCH)))),
    ("adDetail", _struct(("name", S), ("layout", S), ("position", I))),
)
MATCH_FEED = _struct(
    ("feed_id", L), ("fetched_at", TS),
    ("typeMatches", T.ArrayType(_struct(("matchType", S), ("seriesMatches", T.ArrayType(_SERIES_MATCH))))),
)

_BATSMAN = _struct(("id", L), ("name", S), ("runs", I), ("balls", I), ("fours", I), ("sixes", I),
                   ("strkrate", S), ("outdec", S))
_BOWLER = _struct(("id", L), ("name", S), ("overs", S), ("maidens", I), ("runs", I), ("wickets", I),
                  ("economy", S), ("balls", I))
SCORECARDS = _struct(
    ("match_id", L), ("fetched_at", TS), ("state", S),
    ("scorecard", T.ArrayType(_struct(
        ("inningsId", I), ("batTeamName", S), ("batTeamId", L), ("score", I), ("wickets", I),
        ("overs", D), ("batsman", T.ArrayType(_BATSMAN)), ("bowler", T.ArrayType(_BOWLER)),
        ("partnership", S)))),
)

MATCH_SNAPSHOTS = _struct(("snapshot_id", L), ("match_id", L), ("ts", TS), ("state", S), ("status", S))

PLAYER_STATS = _struct(
    ("player_id", L), ("player_name", S), ("kind", S), ("fetched_at", TS),
    ("headers", T.ArrayType(S)), ("values", T.ArrayType(_struct(("values", T.ArrayType(S))))),
)

SQUAD_ENTRIES = _struct(
    ("team_id", L), ("team_name", S), ("fetched_at", TS), ("seq", I), ("id", L), ("name", S),
    ("battingStyle", S), ("bowlingStyle", S),
)

PLAYER_EDITS = _struct(
    ("edit_id", L), ("player_id", L), ("op", S), ("full_name", S), ("playing_role", S),
    ("batting_style", S), ("bowling_style", S), ("edited_at", TS),
)

VENUES = _struct(("venue_id", L), ("ground", S), ("city", S), ("country", S), ("capacity", S))
CITY_LOOKUP = _struct(("city", S), ("country", S))

SCHEMAS: dict[str, T.StructType] = {
    "retail_txn": RETAIL_TXN,
    "stock_levels": STOCK_LEVELS,
    "match_feed": MATCH_FEED,
    "scorecards": SCORECARDS,
    "match_snapshots": MATCH_SNAPSHOTS,
    "player_stats": PLAYER_STATS,
    "squad_entries": SQUAD_ENTRIES,
    "player_edits": PLAYER_EDITS,
    "venues": VENUES,
    "city_lookup": CITY_LOOKUP,
}


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table: ``<base_dir>/<name>.parquet`` (file or folder)."""
    return os.path.join(base_dir, f"{name}.parquet")


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Dates derived from instants (load day, match year and quarter) are
    defined in UTC, so every reader pins the zone before building a plan.
    """
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a landed Parquet table with its declared schema (session pinned to UTC)."""
    use_utc(spark)
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))
