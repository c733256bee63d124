"""Player pages: team, role and playing styles with headline career figures per format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopscore.functions.text import text_number
from shopscore.operators.dedup import latest_per_key
from shopscore.plans.sports.squads import latest_rosters, section_role
from shopscore.sources.tables import read_table

BATTING_FIGURES = [("matches", "Matches"), ("runs", "Runs"), ("average", "Average"), ("strike_rate", "SR")]
BOWLING_FIGURES = [("wickets", "Wickets"), ("economy", "Eco")]


def _figure(document: str, label: str) -> Column:
    """Text at the format's place in the first row of a document that starts with ``label``."""
    row = F.get(F.filter(F.col(document)["values"], lambda r: F.get(r["values"], F.lit(0)) == label), F.lit(0))
    place = F.array_position(F.col(document)["headers"], F.col("format"))
    return F.when(place > 0, F.get(row["values"], (place - 1).cast("int")))


def _roster_rows(squads: DataFrame) -> DataFrame:
    """Each player's row in the newest current roster that names them; a roster bounds the window."""
    above = Window.partitionBy("team_id").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    header = F.when(F.col("id").isNull(), F.struct(section_role(F.col("name")).alias("role")))
    rows = latest_rosters(squads).withColumn("_header", header).withColumn(
        "playing_role", F.last("_header", ignorenulls=True).over(above)["role"]).where(F.col("id").isNotNull())
    return latest_per_key(rows, ["id"], [F.col("fetched_at").desc(), F.col("team_id"), F.col("seq")]).select(
        F.col("id").alias("player_id"), "team_name", "playing_role", F.col("battingStyle").alias("batting_style"),
        F.col("bowlingStyle").alias("bowling_style"))


def player_profiles(stats: DataFrame, squads: DataFrame) -> DataFrame:
    """One row per player and format, from the latest batting and bowling documents and the newest roster."""
    latest = latest_per_key(stats, ["player_id", "kind"], [F.col("fetched_at").desc()])

    def document(kind: str) -> Column:
        return F.first(F.when(F.col("kind") == kind, F.struct("headers", "values")), ignorenulls=True).alias(kind)

    players = latest.groupBy("player_id").agg(
        F.max_by("player_name", F.struct("fetched_at", F.col("kind") == "batting")).alias("player_name"),
        document("batting"), document("bowling"))
    no_headers = F.array().cast("array<string>")
    headers = F.concat(F.coalesce("batting.headers", no_headers), F.coalesce("bowling.headers", no_headers))
    rows = players.withColumn("format", F.explode(F.array_distinct(headers))).where(F.col("format") != "ROWHEADER")
    best = _figure("bowling", "BBI")
    return rows.join(_roster_rows(squads), "player_id", "left").select(
        "player_id", "format", "player_name", "team_name", "playing_role", "batting_style", "bowling_style",
        *[text_number(_figure("batting", label)).alias(name) for name, label in BATTING_FIGURES],
        *[text_number(_figure("bowling", label)).alias(name) for name, label in BOWLING_FIGURES],
        F.when(~F.trim(best).isin("-", ""), best).alias("best_bowling"))


def player_profiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``player_stats`` and ``squad_entries`` and run :func:`player_profiles`."""
    return player_profiles(read_table(spark, base_dir, "player_stats"), read_table(spark, base_dir, "squad_entries"))


# Reference SQL (DuckDB dialect) used by the tests as an independent statement of the query.
PLAYER_PROFILES_SQL = """WITH docs AS (SELECT * FROM player_stats QUALIFY row_number() OVER (
             PARTITION BY player_id, kind ORDER BY fetched_at DESC) = 1),
names AS (SELECT player_id, player_name FROM docs QUALIFY row_number() OVER (
             PARTITION BY player_id ORDER BY fetched_at DESC, kind) = 1),
cells AS (SELECT player_id, kind, h.f format, h.p p, v.r.values[1] label, v.r.values[h.p] txt, v.k k
          FROM docs, LATERAL (SELECT unnest(headers) f, generate_subscripts(headers, 1) p) h,
               LATERAL (SELECT unnest("values") r, generate_subscripts("values", 1) k) v WHERE h.f <> 'ROWHEADER'),
first AS (SELECT player_id, format, kind || label what, txt,
                 TRY_CAST(CASE WHEN regexp_full_match(trim(txt), '[-+]?[0-9.]+([eE][-+]?[0-9]+)?') THEN trim(txt) END AS DOUBLE) num
          FROM cells QUALIFY row_number() OVER (PARTITION BY player_id, kind, format, label ORDER BY p, k) = 1),
figures AS (SELECT player_id, format, max(num) FILTER (WHERE what = 'battingMatches') matches,
                   max(num) FILTER (WHERE what = 'battingRuns') runs, max(num) FILTER (WHERE what = 'battingAverage') average,
                   max(num) FILTER (WHERE what = 'battingSR') strike_rate,
                   max(num) FILTER (WHERE what = 'bowlingWickets') wickets,
                   max(num) FILTER (WHERE what = 'bowlingEco') economy,
                   max(txt) FILTER (WHERE what = 'bowlingBBI' AND trim(txt) NOT IN ('-', '')) best_bowling
            FROM first GROUP BY 1, 2),
roster AS (SELECT * FROM squad_entries WHERE (team_id, fetched_at) IN (
             SELECT team_id, max(fetched_at) FROM squad_entries GROUP BY 1)),
player AS (SELECT * FROM roster WHERE id IS NOT NULL QUALIFY row_number() OVER (
             PARTITION BY id ORDER BY fetched_at DESC, team_id, seq) = 1)
SELECT f.player_id, format, player_name, team_name,
       (SELECT CASE arg_max(upper(trim(h.name)), h.seq) WHEN 'BATSMEN' THEN 'Batsman' WHEN 'ALL ROUNDER' THEN 'Allrounder'
                    WHEN 'WICKET KEEPER' THEN 'WK-Batsman' WHEN 'BOWLER' THEN 'Bowler' END
        FROM roster h WHERE h.id IS NULL AND h.team_id = player.team_id AND h.seq < player.seq) playing_role,
       battingStyle batting_style, bowlingStyle bowling_style, matches, runs, average, strike_rate, wickets, economy,
       best_bowling
FROM figures f JOIN names USING (player_id) LEFT JOIN player ON player.id = f.player_id"""
