"""Scorecards: batting, bowling and partnership rows of final scorecards, and player statistics.

A match may be fetched several times (an in-progress card, then the final
one); the final scorecard of a match is its latest fetch. Batting and bowling
entries are exploded from the innings array; a partnership object's values
are either one record or a list of records and are parsed from JSON text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopscore.functions.cricket import clean_player_name, dismissal_parts, legal_balls, not_out
from shopscore.functions.text import text_number, title_name
from shopscore.operators.dedup import first_n_per_key, latest_per_key
from shopscore.operators.ranking import global_rank
from shopscore.plans.sports.feed import current_matches
from shopscore.sources.sinks import merging_table
from shopscore.sources.tables import read_table

PARTNERSHIP_RECORD = T.StructType([
    T.StructField("bat1Id", T.LongType()), T.StructField("bat1Name", T.StringType()),
    T.StructField("bat1Runs", T.IntegerType()), T.StructField("bat2Id", T.LongType()),
    T.StructField("bat2Name", T.StringType()), T.StructField("bat2Runs", T.IntegerType()),
    T.StructField("totalRuns", T.IntegerType()), T.StructField("totalBalls", T.IntegerType()),
])


def final_scorecards(scorecards: DataFrame) -> DataFrame:
    """The latest fetch of each match's scorecard."""
    return latest_per_key(scorecards, ["match_id"], [F.col("fetched_at").desc()])


def innings_rows(scorecards: DataFrame) -> DataFrame:
    """One row per innings of each final scorecard."""
    fin = final_scorecards(scorecards).select("match_id", F.explode("scorecard").alias("inn"))
    return fin.select("match_id", F.col("inn.inningsId").alias("innings_id"),
                      F.col("inn.batTeamName").alias("bat_team"), "inn")


def batting_entries(scorecards: DataFrame) -> DataFrame:
    """One row per batsman entry of every innings of the final scorecards."""
    b = innings_rows(scorecards).select("match_id", "innings_id", "bat_team", F.explode("inn.batsman").alias("b"))
    return b.select("match_id", "innings_id", "bat_team", F.col("b.id").alias("player_id"),
                    F.col("b.name").alias("raw_name"), clean_player_name(F.col("b.name")).alias("player_name"),
                    F.col("b.runs").alias("runs"), F.col("b.balls").alias("balls"), F.col("b.fours").alias("fours"),
                    F.col("b.sixes").alias("sixes"), F.col("b.strkrate").alias("strkrate"),
                    F.col("b.outdec").alias("outdec"))


def bowling_entries(scorecards: DataFrame) -> DataFrame:
    """One row per bowler entry of every innings of the final scorecards."""
    b = innings_rows(scorecards).select("match_id", "innings_id", F.explode("inn.bowler").alias("b"))
    return b.select("match_id", "innings_id", F.col("b.id").alias("player_id"),
                    F.col("b.name").alias("raw_name"), clean_player_name(F.col("b.name")).alias("player_name"),
                    F.col("b.overs").alias("overs_text"), F.col("b.maidens").alias("maidens"),
                    F.col("b.runs").alias("runs"), F.col("b.wickets").alias("wickets"),
                    F.col("b.economy").alias("economy_text"), F.col("b.balls").alias("balls"))


def partnership_records(scorecards: DataFrame) -> DataFrame:
    """Partnership records: each key's value is one object or a list of objects (JSON text)."""
    inn = innings_rows(scorecards).select(
        "match_id", "innings_id",
        F.from_json(F.col("inn.partnership"), T.MapType(T.StringType(), T.StringType())).alias("pm"))
    kv = inn.select("match_id", "innings_id", F.explode("pm").alias("pat_key", "raw"))
    raw = F.trim(F.col("raw"))
    as_list = F.when(raw.startswith("["), F.from_json(raw, T.ArrayType(PARTNERSHIP_RECORD)))
    as_one = F.when(raw.startswith("{"), F.array(F.from_json(raw, PARTNERSHIP_RECORD)))
    recs = kv.select("match_id", "innings_id", "pat_key",
                     F.posexplode(F.coalesce(as_list, as_one)).alias("pos", "r"))
    return recs.where(F.col("r").isNotNull()).select(
        "match_id", "innings_id", "pat_key", F.col("pos").cast("int"),
        F.col("r.bat1Id").alias("bat1_id"), F.col("r.bat1Name").alias("bat1_name"),
        F.col("r.bat1Runs").alias("bat1_runs"), F.col("r.bat2Id").alias("bat2_id"),
        F.col("r.bat2Name").alias("bat2_name"), F.col("r.bat2Runs").alias("bat2_runs"),
        F.col("r.totalRuns").alias("total_partnership_runs"), F.col("r.totalBalls").alias("total_balls"))


def scorecard_batting(scorecards: DataFrame) -> DataFrame:
    """The batting table: one row per batsman per innings with dismissal parts."""
    b = batting_entries(scorecards)
    d = dismissal_parts(F.col("outdec"))
    return b.select("match_id", "innings_id", "bat_team", "player_id", "player_name", "runs", "balls", "fours",
                    "sixes", text_number(F.col("strkrate")).alias("strike_rate"), "outdec",
                    not_out(F.col("outdec")).alias("not_out"), d["dismissal"].alias("dismissal"),
                    d["bowler_name"].alias("bowler_name"), d["fielder_name"].alias("fielder_name"))


def scorecard_bowling(scorecards: DataFrame) -> DataFrame:
    """The bowling table: one row per bowler per innings with overs as legal balls."""
    b = bowling_entries(scorecards)
    return b.select("match_id", "innings_id", "player_id", "player_name", "overs_text",
                    legal_balls(F.col("overs_text")).alias("legal_balls"), "maidens", "runs", "wickets",
                    text_number(F.col("economy_text")).alias("economy"))


def scorecard_partnerships(scorecards: DataFrame) -> DataFrame:
    """The partnerships table: one row per partnership record."""
    return partnership_records(scorecards)


def century_partnerships(scorecards: DataFrame, min_runs: int = 100) -> DataFrame:
    """Partnerships whose two batsmen's own runs add up to at least ``min_runs``."""
    p = partnership_records(scorecards).withColumn("combined_runs", F.col("bat1_runs") + F.col("bat2_runs"))
    return p.where(F.col("combined_runs") >= min_runs).select(
        "match_id", "innings_id", "pat_key", "pos", F.col("bat1_name").alias("player_1"),
        F.col("bat2_name").alias("player_2"), F.col("combined_runs").cast("int"))


def _match_info(feed: DataFrame) -> DataFrame:
    return current_matches(feed).select("match_id", "ground", "match_format", "start_time", "status")


def venue_economy(scorecards: DataFrame, feed: DataFrame, min_overs: float = 4.0,
                  overs_as_balls: bool = False) -> DataFrame:
    """Per ground and bowler: matches, wickets and economy over spells of at least ``min_overs``."""
    b = bowling_entries(scorecards)
    overs = (legal_balls(F.col("overs_text")) / 6.0) if overs_as_balls else text_number(F.col("overs_text"))
    b = b.withColumn("overs_num", overs).where(F.col("overs_num") >= min_overs)
    j = b.join(_match_info(feed).select("match_id", "ground"), "match_id")
    per = j.groupBy("ground", "player_id").agg(
        F.min("player_name").alias("bowler_name"), F.countDistinct("match_id").alias("matches"),
        F.sum("wickets").cast("bigint").alias("wickets"), F.sum("runs").alias("_r"), F.sum("overs_num").alias("_o"))
    return per.select("ground", "player_id", "bowler_name", "matches", "wickets",
                      F.when(F.col("_o") != 0, F.round(F.col("_r") / F.col("_o"), 2)).alias("economy"))


def close_match_performers(scorecards: DataFrame, feed: DataFrame, max_runs: int = 50,
                           max_wickets: int = 5) -> DataFrame:
    """Batting averages in matches won by fewer than ``max_runs`` runs or ``max_wickets`` wickets."""
    st = F.col("status")
    by_runs = F.regexp_extract(st, r"won by ([0-9]+) runs?\b", 1)
    by_wkts = F.regexp_extract(st, r"won by ([0-9]+) wkts?\b", 1)
    close = ((by_runs != "") & (by_runs.try_cast("int") < max_runs)) | \
            ((by_wkts != "") & (by_wkts.try_cast("int") < max_wickets))
    matches = _match_info(feed).where(F.coalesce(close, F.lit(False))).select("match_id")
    b = batting_entries(scorecards).join(matches, "match_id", "left_semi")
    per = b.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"), F.count(F.lit(1)).alias("innings"),
        F.sum("runs").cast("bigint").alias("runs"), F.count_if(~not_out(F.col("outdec"))).alias("dismissals"))
    return per.withColumn("average", F.when(F.col("dismissals") > 0, F.col("runs") / F.col("dismissals")))


def player_year_avg(scorecards: DataFrame, feed: DataFrame, match_format: str | None = None) -> DataFrame:
    """Mean runs per innings for each player and calendar year of the match start."""
    info = _match_info(feed)
    if match_format is not None:
        info = info.where(F.col("match_format") == match_format)
    b = batting_entries(scorecards).join(info.select("match_id", "start_time"), "match_id")
    return b.groupBy("player_id", F.year("start_time").cast("int").alias("year")).agg(
        F.min("player_name").alias("player_name"), F.count(F.lit(1)).alias("innings"),
        F.round(F.avg("runs"), 2).alias("avg_runs")).select("player_id", "player_name", "year", "innings", "avg_runs")


def limited_overs_economy(scorecards: DataFrame, feed: DataFrame, min_balls: int = 60,
                          formats=("ODI", "T20")) -> DataFrame:
    """Economy and wickets of bowlers in one-day and twenty-over matches, ranked by economy."""
    info = _match_info(feed).where(F.col("match_format").isin(*formats)).select("match_id")
    b = bowling_entries(scorecards).join(info, "match_id", "left_semi").withColumn(
        "lb", legal_balls(F.col("overs_text")))
    per = b.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"), F.countDistinct("match_id").alias("matches"),
        F.sum("lb").cast("bigint").alias("balls"), F.sum("runs").cast("bigint").alias("runs"),
        F.sum("wickets").cast("bigint").alias("wickets"))
    per = per.where(F.col("balls") >= min_balls).withColumn("economy", F.col("runs") / (F.col("balls") / 6.0))
    ranked = global_rank(per, [F.col("economy").asc(), F.col("wickets").desc(), F.col("player_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "player_id", "player_name", "matches", "balls", "runs",
                         "wickets", "economy")


def player_consistency(scorecards: DataFrame, min_balls: int = 10) -> DataFrame:
    """Batsmen ranked by the sample standard deviation of their scores (innings of min_balls or more)."""
    b = batting_entries(scorecards).where(F.col("balls") >= min_balls)
    per = b.groupBy("player_id").agg(F.min("player_name").alias("player_name"),
                                     F.count(F.lit(1)).alias("innings"), F.avg("runs").alias("avg_runs"),
                                     F.stddev_samp("runs").alias("std_runs"))
    per = per.where(F.col("innings") > 1)
    ranked = global_rank(per, [F.col("std_runs").asc(), F.col("player_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "player_id", "player_name", "innings", "avg_runs", "std_runs")


def innings_points(scorecards: DataFrame) -> DataFrame:
    """Fantasy points of every batting and bowling entry of the final scorecards."""
    bat = batting_entries(scorecards)
    out = F.lower(F.coalesce(F.col("outdec"), F.lit(""))) != "not out"
    avg = F.when(out, F.col("runs")).otherwise(F.col("runs") * 1.5)
    sr = F.coalesce(text_number(F.col("strkrate")), F.lit(0.0))
    bat_pts = bat.select("match_id", "innings_id", "player_id", F.lit("bat").alias("role"),
                         (0.01 * F.col("runs") + 0.5 * avg + 0.3 * sr).cast("double").alias("points"))
    bowl = bowling_entries(scorecards)
    bavg = F.when(F.col("wickets") == 0, F.lit(50.0)).otherwise(F.col("runs") / F.col("wickets"))
    econ = F.coalesce(text_number(F.col("economy_text")), F.lit(0.0))
    bowl_pts = bowl.select("match_id", "innings_id", "player_id", F.lit("bowl").alias("role"),
                           (2 * F.col("wickets") + 0.5 * (50 - bavg) + 2 * (6 - econ)).cast("double").alias("points"))
    return bat_pts.unionByName(bowl_pts)


def batting_summary(scorecards: DataFrame, min_balls: int = 10) -> DataFrame:
    """Career runs, balls, outs, average and strike rate per batsman (min_balls or more)."""
    b = batting_entries(scorecards)
    is_out = ~F.coalesce(F.lower(F.col("outdec")).contains("not out"), F.lit(False))
    per = b.groupBy("player_id").agg(F.min("player_name").alias("player_name"),
                                     F.sum("runs").cast("bigint").alias("runs"),
                                     F.sum("balls").cast("bigint").alias("balls"), F.count_if(is_out).alias("outs"))
    per = per.where(F.col("balls") >= min_balls)
    return per.select("player_id", "player_name", "runs", "balls", "outs",
                      F.when(F.col("outs") > 0, F.col("runs") / F.col("outs"))
                      .otherwise(F.col("runs").cast("double")).alias("batting_avg"),
                      (F.col("runs") / F.col("balls") * 100.0).alias("strike_rate"))


def bowling_score(scorecards: DataFrame) -> DataFrame:
    """Weighted bowling score per bowler from wickets, economy and average."""
    b = bowling_entries(scorecards)
    per = b.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"), F.sum("wickets").cast("bigint").alias("wickets"),
        F.sum("runs").cast("bigint").alias("runs"), F.sum("balls").cast("bigint").alias("balls"),
        F.avg(text_number(F.col("economy_text"))).alias("economy"))
    avg = F.when(F.col("wickets") > 0, F.col("runs") / F.col("wickets")).otherwise(F.col("runs") + 10.0)
    per = per.withColumn("bowling_avg", avg.cast("double"))
    return per.withColumn("score", 25 * F.col("wickets") + 10 * (3.5 - F.col("economy"))
                          + 0.5 * (35 - F.col("bowling_avg")))


def fielding_credits(scorecards: DataFrame) -> DataFrame:
    """One row per fielding credit (catch, stumping, run out) with the title-cased fielder name."""
    b = batting_entries(scorecards)
    d = dismissal_parts(F.col("outdec"))
    parts = b.select(d["dismissal"].alias("kind"), d["fielder_name"].alias("fielder"),
                     d["run_out_names"].alias("ro"))
    single = parts.where(F.col("kind").isin("caught", "stumped")).select(
        "kind", F.col("fielder").alias("name"))
    ro = parts.where(F.col("kind") == "run out").select("kind", F.explode("ro").alias("name"))
    credits = single.unionByName(ro)
    credits = credits.select("kind", title_name(clean_player_name(F.col("name"))).alias("fielder_name"))
    return credits.where(F.col("fielder_name").isNotNull() & (F.col("fielder_name") != ""))


def fielding_score(scorecards: DataFrame) -> DataFrame:
    """Catches, stumpings and run outs per fielder name with fielding points."""
    per = fielding_credits(scorecards).groupBy("fielder_name").agg(
        F.count_if(F.col("kind") == "caught").alias("catches"),
        F.count_if(F.col("kind") == "stumped").alias("stumpings"),
        F.count_if(F.col("kind") == "run out").alias("run_outs"))
    return per.withColumn("points", (10 * F.col("catches") + 15 * F.col("stumpings")
                                     + 20 * F.col("run_outs")).cast("bigint"))


def player_ranking(scorecards: DataFrame) -> DataFrame:
    """Players ranked by combined batting, bowling and fielding points (players keyed by name)."""
    def key(c):
        return title_name(clean_player_name(F.col(c)))
    bat = batting_entries(scorecards).groupBy(key("raw_name").alias("player_name")).agg(
        F.sum("runs").alias("_runs"), F.sum("balls").alias("_balls"),
        F.count_if((F.trim("outdec") != "") & ~F.lower("outdec").contains("not out")).alias("_outs"))
    batting = F.when(F.col("_balls") == 0, F.lit(0.0)).otherwise(
        0.01 * F.col("_runs") + 0.5 * F.col("_runs") / F.greatest(F.lit(1), F.col("_outs"))
        + 30 * F.col("_runs") / F.greatest(F.lit(1), F.col("_balls")))
    bat = bat.select("player_name", batting.alias("batting"))
    bowl = bowling_entries(scorecards).groupBy(key("raw_name").alias("player_name")).agg(
        F.count(F.lit(1)).alias("_inn"), F.sum("runs").alias("_r"), F.sum("wickets").alias("_w"),
        F.sum(F.coalesce(text_number(F.col("economy_text")), F.lit(0.0))).alias("_e"))
    bavg = F.when(F.col("_w") == 0, F.lit(50.0)).otherwise(F.col("_r") / F.col("_w"))
    bowling = F.when(F.col("_inn") == 0, F.lit(0.0)).otherwise(
        2 * F.col("_w") + 0.5 * (50 - bavg) + 2 * (6 - F.col("_e") / F.col("_inn")))
    bowl = bowl.select("player_name", bowling.alias("bowling"))
    field = fielding_score(scorecards).select(F.col("fielder_name").alias("player_name"),
                                              F.col("points").cast("double").alias("fielding"))
    allp = bat.join(bowl, "player_name", "full").join(field, "player_name", "full")
    parts = {name: F.coalesce(name, F.lit(0.0)) for name in ("batting", "bowling", "fielding")}
    allp = allp.select("player_name", *[F.round(part, 2).alias(name) for name, part in parts.items()],
                       F.round(sum(parts.values()), 2).alias("total"))
    ranked = global_rank(allp, [F.col("total").desc(), F.col("player_name").asc()])
    return ranked.select(F.col("rank").cast("int"), "player_name", "batting", "bowling", "fielding", "total")


def _dated_batting(scorecards: DataFrame, feed: DataFrame) -> DataFrame:
    info = _match_info(feed).select("match_id", "start_time")
    return batting_entries(scorecards).join(info, "match_id")


def player_form(scorecards: DataFrame, feed: DataFrame, last_n: int = 5, in_form: float = 40,
                steady: float = 20) -> DataFrame:
    """Mean and best runs over each batsman's last n innings, with a form label."""
    b = _dated_batting(scorecards, feed)
    order = [F.col("start_time").desc(), F.col("match_id").desc(), F.col("innings_id").desc()]
    recent = first_n_per_key(b, ["player_id"], order, last_n, "_k")
    per = recent.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"), F.count(F.lit(1)).cast("int").alias("recent_innings"),
        F.avg("runs").alias("recent_avg"), F.max("runs").cast("int").alias("recent_high"))
    return per.withColumn("form", F.when(F.col("recent_avg") >= in_form, "In Form")
                          .when(F.col("recent_avg") >= steady, "Steady").otherwise("Out of Form"))


def batting_partners(scorecards: DataFrame, min_partnerships: int = 2) -> DataFrame:
    """Batting pairs with at least ``min_partnerships`` partnerships: count, mean and best runs."""
    p = partnership_records(scorecards).where(F.col("bat1_id").isNotNull() & F.col("bat2_id").isNotNull())
    per = p.groupBy(F.least("bat1_id", "bat2_id").alias("player_a_id"),
                    F.greatest("bat1_id", "bat2_id").alias("player_b_id")).agg(
        F.count(F.lit(1)).alias("partnerships"), F.avg("total_partnership_runs").alias("avg_runs"),
        F.max("total_partnership_runs").cast("int").alias("best_runs"))
    return per.where(F.col("partnerships") >= min_partnerships)


def performance_trend(scorecards: DataFrame, feed: DataFrame) -> DataFrame:
    """Each batsman's innings in order, with runs change from the previous innings (a career fits one task)."""
    career = Window.partitionBy("player_id").orderBy("start_time", "match_id", "innings_id")
    previous = F.lag("runs").over(career)
    return _dated_batting(scorecards, feed).select(
        "player_id", F.row_number().over(career).alias("innings_no"), "match_id", "innings_id",
        F.to_date("start_time").alias("match_date"), "runs", "balls",
        text_number(F.col("strkrate")).alias("strike_rate"), previous.alias("prev_runs"),
        (F.col("runs") - previous).alias("runs_change"))


def quarterly_average(scorecards: DataFrame, feed: DataFrame) -> DataFrame:
    """Mean runs and strike rate per batsman and calendar quarter, with change from the previous quarter."""
    b = _dated_batting(scorecards, feed)
    per = b.groupBy("player_id", F.trunc(F.to_date("start_time"), "quarter").alias("quarter_start")).agg(
        F.count(F.lit(1)).alias("innings"), F.avg("runs").alias("avg_runs"),
        F.avg(text_number(F.col("strkrate"))).alias("avg_strike_rate"))
    # After aggregation a player has one row per quarter played, so this window is small per key.
    prev = F.lag("avg_runs").over(Window.partitionBy("player_id").orderBy("quarter_start"))
    return per.select("player_id", "quarter_start", "innings", "avg_runs", "avg_strike_rate",
                      prev.alias("prev_avg_runs")).withColumn("change", F.col("avg_runs") - F.col("prev_avg_runs"))


def _sc_job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "scorecards"))
    job.__name__ = job.__qualname__ = f"{fn.__name__}_job"
    job.__doc__ = f"Read ``scorecards`` under ``base_dir`` and run :func:`{fn.__name__}`."
    return job


def _sc_feed_job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "scorecards"), read_table(spark, base_dir, "match_feed"))
    job.__name__ = job.__qualname__ = f"{fn.__name__}_job"
    job.__doc__ = f"Read ``scorecards`` and ``match_feed`` under ``base_dir`` and run :func:`{fn.__name__}`."
    return job


def _read_scorecards(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "scorecards")


scorecard_batting_job = merging_table(_read_scorecards, scorecard_batting, "batting", "match_id")
scorecard_bowling_job = merging_table(_read_scorecards, scorecard_bowling, "bowling", "match_id")
scorecard_partnerships_job = merging_table(_read_scorecards, scorecard_partnerships, "partnerships", "match_id")
century_partnerships_job = _sc_job(century_partnerships)
player_consistency_job = _sc_job(player_consistency)
innings_points_job = _sc_job(innings_points)
batting_summary_job = _sc_job(batting_summary)
bowling_score_job = _sc_job(bowling_score)
fielding_score_job = _sc_job(fielding_score)
player_ranking_job = _sc_job(player_ranking)
batting_partners_job = _sc_job(batting_partners)
venue_economy_job = _sc_feed_job(venue_economy)
close_match_performers_job = _sc_feed_job(close_match_performers)
player_year_avg_job = _sc_feed_job(player_year_avg)
limited_overs_economy_job = _sc_feed_job(limited_overs_economy)
player_form_job = _sc_feed_job(player_form)
performance_trend_job = _sc_feed_job(performance_trend)
quarterly_average_job = _sc_feed_job(quarterly_average)


# Reference SQL (DuckDB dialect) used by the tests as an independent statement of each query.
def _num_sql(col: str) -> str:
    return (f"(CASE WHEN regexp_full_match(trim({col}), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
            f"THEN CAST(trim({col}) AS DOUBLE) END)")


def _clean_sql(col: str) -> str:
    return f"trim(regexp_replace(trim({col}), '\\s*\\((c|wk)\\)$', ''))"


_BALLS = ("(CASE WHEN regexp_full_match(trim(overs_text), '^[0-9]+(\\.[0-5])?$') THEN "
          "CAST(split_part(trim(overs_text), '.', 1) AS INT) * 6 + "
          "coalesce(CAST(nullif(split_part(trim(overs_text), '.', 2), '') AS INT), 0) END)")

CARD_CTES = f"""fin AS (SELECT * FROM scorecards QUALIFY row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC) = 1),
inn AS (SELECT match_id, i.inningsId innings_id, i.batTeamName bat_team, i FROM (SELECT match_id, unnest(scorecard) i FROM fin)),
bat AS (SELECT match_id, innings_id, bat_team, b.id player_id, b.name raw_name, {_clean_sql('b.name')} player_name,
               b.runs, b.balls, b.fours b_fours, b.sixes b_sixes, b.strkrate, b.outdec
        FROM (SELECT *, unnest(i.batsman) b FROM inn)),
bowl AS (SELECT match_id, innings_id, b.id player_id, b.name b_name, {_clean_sql('b.name')} player_name, b.overs overs_text,
                b.maidens, b.runs, b.wickets, b.economy economy_text, b.balls FROM (SELECT *, unnest(i.bowler) b FROM inn))"""

_NOT_OUT = "lower(trim(coalesce(outdec, ''))) IN ('not out', '')"

SCORECARD_BOWLING_SQL = f"""WITH {CARD_CTES}
SELECT match_id, innings_id, player_id, player_name, overs_text, {_BALLS} legal_balls, maidens, runs, wickets,
       {_num_sql('economy_text')} economy FROM bowl"""

BATTING_SUMMARY_SQL = f"""WITH {CARD_CTES},
per AS (SELECT player_id, min(player_name) player_name, sum(runs) runs, sum(balls) balls,
               count(*) FILTER (WHERE NOT coalesce(contains(lower(outdec), 'not out'), false)) outs
        FROM bat GROUP BY 1)
SELECT player_id, player_name, CAST(runs AS BIGINT) runs, CAST(balls AS BIGINT) balls, outs,
       CASE WHEN outs > 0 THEN runs / outs ELSE CAST(runs AS DOUBLE) END batting_avg, runs / balls * 100 strike_rate
FROM per WHERE balls >= 10"""

BOWLING_SCORE_SQL = f"""WITH {CARD_CTES},
per AS (SELECT player_id, min(player_name) player_name, CAST(sum(wickets) AS BIGINT) wickets,
               CAST(sum(runs) AS BIGINT) runs, CAST(sum(balls) AS BIGINT) balls, avg({_num_sql('economy_text')}) economy
        FROM bowl GROUP BY 1)
SELECT *, CASE WHEN wickets > 0 THEN runs / wickets ELSE runs + 10.0 END bowling_avg,
       25 * wickets + 10 * (3.5 - economy) + 0.5 * (35 - CASE WHEN wickets > 0 THEN runs / wickets ELSE runs + 10.0 END) score
FROM per"""

PLAYER_CONSISTENCY_SQL = f"""WITH {CARD_CTES},
per AS (SELECT player_id, min(player_name) player_name, count(*) innings, avg(runs) avg_runs, stddev_samp(runs) std_runs
        FROM bat WHERE balls >= 10 GROUP BY 1 HAVING count(*) > 1)
SELECT CAST(row_number() OVER (ORDER BY std_runs, player_id) AS INT) rank, * FROM per"""

INNINGS_POINTS_SQL = f"""WITH {CARD_CTES}
SELECT match_id, innings_id, player_id, 'bat' role,
       0.01 * runs + 0.5 * CASE WHEN lower(coalesce(outdec, '')) <> 'not out' THEN runs ELSE runs * 1.5 END
       + 0.3 * coalesce({_num_sql('strkrate')}, 0) points FROM bat
UNION ALL
SELECT match_id, innings_id, player_id, 'bowl',
       2 * wickets + 0.5 * (50 - CASE WHEN wickets = 0 THEN 50.0 ELSE runs / wickets END)
       + 2 * (6 - coalesce({_num_sql('economy_text')}, 0)) FROM bowl"""

_FEED_MATCHES = """,
mi AS (SELECT match_id, ground, match_format, start_time, status FROM matches)"""


def _with_matches(body: str) -> str:
    from shopscore.plans.sports.feed import MATCHES_CTE

    return f"WITH {CARD_CTES},\n{MATCHES_CTE}{_FEED_MATCHES}\n{body}"


VENUE_ECONOMY_SQL = _with_matches(f"""
, b AS (SELECT bowl.*, ground, {_num_sql('overs_text')} overs_num FROM bowl JOIN mi USING (match_id))
SELECT ground, player_id, min(player_name) bowler_name, count(DISTINCT match_id) matches,
       CAST(sum(wickets) AS BIGINT) wickets,
       CASE WHEN sum(overs_num) <> 0 THEN round(sum(runs) / sum(overs_num), 2) END economy
FROM b WHERE overs_num >= 4 GROUP BY 1, 2""")

PLAYER_YEAR_AVG_SQL = _with_matches("""
SELECT player_id, min(player_name) player_name, CAST(year(start_time) AS INT) AS "year", count(*) innings,
       round(avg(runs), 2) avg_runs FROM bat JOIN mi USING (match_id) GROUP BY player_id, year(start_time)""")

LIMITED_OVERS_ECONOMY_SQL = _with_matches(f"""
SELECT CAST(row_number() OVER (ORDER BY economy, wickets DESC, player_id) AS INT) rank, * FROM (
  SELECT player_id, min(player_name) player_name, count(DISTINCT match_id) matches, CAST(sum({_BALLS}) AS BIGINT) balls,
         CAST(sum(runs) AS BIGINT) runs, CAST(sum(wickets) AS BIGINT) wickets,
         sum(runs) / (sum({_BALLS}) / 6) economy
  FROM bowl WHERE match_id IN (SELECT match_id FROM mi WHERE match_format IN ('ODI', 'T20'))
  GROUP BY 1 HAVING sum({_BALLS}) >= 60)""")

PLAYER_FORM_SQL = _with_matches("""
SELECT player_id, min(player_name) player_name, CAST(count(*) AS INT) recent_innings, avg(runs) recent_avg,
       CAST(max(runs) AS INT) recent_high,
       CASE WHEN avg(runs) >= 40 THEN 'In Form' WHEN avg(runs) >= 20 THEN 'Steady' ELSE 'Out of Form' END form
FROM (SELECT bat.*, row_number() OVER (PARTITION BY player_id ORDER BY start_time DESC, match_id DESC,
                                       innings_id DESC) k FROM bat JOIN mi USING (match_id)) WHERE k <= 5
GROUP BY 1""")

QUARTERLY_AVERAGE_SQL = _with_matches(f"""
SELECT *, lag(avg_runs) OVER (PARTITION BY player_id ORDER BY quarter_start) prev_avg_runs,
       avg_runs - lag(avg_runs) OVER (PARTITION BY player_id ORDER BY quarter_start) change FROM (
  SELECT player_id, CAST(date_trunc('quarter', start_time) AS DATE) quarter_start, count(*) innings, avg(runs) avg_runs,
         avg({_num_sql('strkrate')}) avg_strike_rate FROM bat JOIN mi USING (match_id) GROUP BY 1, 2)""")

CLOSE_MATCH_PERFORMERS_SQL = _with_matches(f"""
, close AS (SELECT match_id FROM mi WHERE
    coalesce(CAST(nullif(regexp_extract(status, 'won by ([0-9]+) runs?\\b', 1), '') AS INT) < 50, false)
    OR coalesce(CAST(nullif(regexp_extract(status, 'won by ([0-9]+) wkts?\\b', 1), '') AS INT) < 5, false))
SELECT player_id, min(player_name) player_name, count(*) innings, CAST(sum(runs) AS BIGINT) runs,
       count(*) FILTER (WHERE NOT ({_NOT_OUT})) dismissals,
       CASE WHEN count(*) FILTER (WHERE NOT ({_NOT_OUT})) > 0
            THEN sum(runs) / count(*) FILTER (WHERE NOT ({_NOT_OUT})) END average
FROM bat WHERE match_id IN (SELECT match_id FROM close) GROUP BY 1""")

PARTNERSHIP_CTES = """,
kv AS (SELECT match_id, innings_id, k pat_key, json_extract(i.partnership, '$."' || k || '"') v
       FROM inn, LATERAL (SELECT unnest(json_keys(i.partnership)) k) t WHERE json_valid(i.partnership)),
recs AS (SELECT match_id, innings_id, pat_key, 0 pos, v r FROM kv WHERE json_type(v) = 'OBJECT'
         UNION ALL
         SELECT match_id, innings_id, pat_key, CAST(e.idx - 1 AS INT) pos, e.r FROM kv,
           LATERAL (SELECT unnest(CAST(v AS JSON[])) r, generate_subscripts(CAST(v AS JSON[]), 1) idx) e
         WHERE json_type(v) = 'ARRAY'),
parts AS (SELECT match_id, innings_id, pat_key, pos,
                 TRY_CAST(json_extract_string(r, '$.bat1Id') AS BIGINT) bat1_id, json_extract_string(r, '$.bat1Name') bat1_name,
                 TRY_CAST(json_extract_string(r, '$.bat1Runs') AS INT) bat1_runs,
                 TRY_CAST(json_extract_string(r, '$.bat2Id') AS BIGINT) bat2_id, json_extract_string(r, '$.bat2Name') bat2_name,
                 TRY_CAST(json_extract_string(r, '$.bat2Runs') AS INT) bat2_runs,
                 TRY_CAST(json_extract_string(r, '$.totalRuns') AS INT) total_partnership_runs,
                 TRY_CAST(json_extract_string(r, '$.totalBalls') AS INT) total_balls
          FROM recs WHERE json_type(r) = 'OBJECT')"""

SCORECARD_PARTNERSHIPS_SQL = f"WITH {CARD_CTES}{PARTNERSHIP_CTES}\nSELECT * FROM parts"

CENTURY_PARTNERSHIPS_SQL = f"""WITH {CARD_CTES}{PARTNERSHIP_CTES}
SELECT match_id, innings_id, pat_key, pos, bat1_name player_1, bat2_name player_2, bat1_runs + bat2_runs combined_runs
FROM parts WHERE bat1_runs + bat2_runs >= 100"""

BATTING_PARTNERS_SQL = f"""WITH {CARD_CTES}{PARTNERSHIP_CTES}
SELECT least(bat1_id, bat2_id) player_a_id, greatest(bat1_id, bat2_id) player_b_id, count(*) partnerships,
       avg(total_partnership_runs) avg_runs, max(total_partnership_runs) best_runs
FROM parts WHERE bat1_id IS NOT NULL AND bat2_id IS NOT NULL GROUP BY 1, 2 HAVING count(*) >= 2"""

_T = "trim(outdec)"
_DISMISSAL_CTE = f""",
d AS (SELECT bat.*,
  CASE WHEN {_NOT_OUT} THEN NULL
       WHEN regexp_full_match({_T}, '^c\\s*&\\s*b\\s+(.+)$') OR regexp_full_match({_T}, '^c\\s+\\(sub\\)\\s*(.+?)\\s+b\\s+(.+)$')
         OR regexp_full_match({_T}, '^c\\s+(.+?)\\s+b\\s+(.+)$') THEN 'caught'
       WHEN regexp_full_match({_T}, '^st\\s+(.+?)\\s+b\\s+(.+)$') THEN 'stumped'
       WHEN regexp_matches({_T}, '^run out\\s*\\(([^)]*)\\)') THEN 'run out'
       WHEN regexp_full_match({_T}, '^lbw\\s+b\\s+(.+)$') THEN 'lbw'
       WHEN regexp_full_match({_T}, '^b\\s+(.+)$') THEN 'bowled' END dismissal,
  CASE WHEN regexp_full_match({_T}, '^c\\s*&\\s*b\\s+(.+)$') THEN regexp_extract({_T}, '^c\\s*&\\s*b\\s+(.+)$', 1)
       WHEN regexp_full_match({_T}, '^c\\s+\\(sub\\)\\s*(.+?)\\s+b\\s+(.+)$')
         THEN regexp_extract({_T}, '^c\\s+\\(sub\\)\\s*(.+?)\\s+b\\s+(.+)$', 2)
       WHEN regexp_full_match({_T}, '^c\\s+(.+?)\\s+b\\s+(.+)$') THEN regexp_extract({_T}, '^c\\s+(.+?)\\s+b\\s+(.+)$', 2)
       WHEN regexp_full_match({_T}, '^st\\s+(.+?)\\s+b\\s+(.+)$') THEN regexp_extract({_T}, '^st\\s+(.+?)\\s+b\\s+(.+)$', 2)
       WHEN regexp_full_match({_T}, '^lbw\\s+b\\s+(.+)$') THEN regexp_extract({_T}, '^lbw\\s+b\\s+(.+)$', 1)
       WHEN regexp_full_match({_T}, '^b\\s+(.+)$') THEN regexp_extract({_T}, '^b\\s+(.+)$', 1) END raw_bowler,
  CASE WHEN regexp_full_match({_T}, '^c\\s*&\\s*b\\s+(.+)$') THEN regexp_extract({_T}, '^c\\s*&\\s*b\\s+(.+)$', 1)
       WHEN regexp_full_match({_T}, '^c\\s+\\(sub\\)\\s*(.+?)\\s+b\\s+(.+)$')
         THEN regexp_extract({_T}, '^c\\s+\\(sub\\)\\s*(.+?)\\s+b\\s+(.+)$', 1)
       WHEN regexp_full_match({_T}, '^c\\s+(.+?)\\s+b\\s+(.+)$') THEN regexp_extract({_T}, '^c\\s+(.+?)\\s+b\\s+(.+)$', 1)
       WHEN regexp_full_match({_T}, '^st\\s+(.+?)\\s+b\\s+(.+)$') THEN regexp_extract({_T}, '^st\\s+(.+?)\\s+b\\s+(.+)$', 1)
       WHEN regexp_matches({_T}, '^run out\\s*\\(([^)]*)\\)')
         THEN trim(split_part(regexp_extract({_T}, '^run out\\s*\\(([^)]*)\\)', 1), '/', 1)) END raw_fielder,
  CASE WHEN regexp_matches({_T}, '^run out\\s*\\(([^)]*)\\)')
       THEN list_transform(string_split(regexp_extract({_T}, '^run out\\s*\\(([^)]*)\\)', 1), '/'), lambda x: trim(x))
       END run_out_names
  FROM bat)"""

SCORECARD_BATTING_SQL = f"""WITH {CARD_CTES}{_DISMISSAL_CTE}
SELECT match_id, innings_id, bat_team, player_id, player_name, runs, balls, b_fours fours, b_sixes sixes,
       {_num_sql('strkrate')} strike_rate, outdec, {_NOT_OUT} not_out, dismissal,
       CASE WHEN dismissal IS NOT NULL THEN trim(raw_bowler) END bowler_name,
       CASE WHEN dismissal IS NOT NULL THEN trim(raw_fielder) END fielder_name FROM d"""

_TITLE = "list_aggr(list_transform(string_split(lower(trim(regexp_replace({c}, '\\s+', ' ', 'g'))), ' '), " \
         "lambda x: upper(x[1]) || x[2:]), 'string_agg', ' ')"


def _title_clean(col: str) -> str:
    return _TITLE.format(c=_clean_sql(col))


_CREDITS = f""",
credits AS (SELECT dismissal kind, {_title_clean('raw_fielder')} fielder_name FROM d
            WHERE dismissal IN ('caught', 'stumped')
            UNION ALL
            SELECT 'run out', {_title_clean('n')} FROM d, LATERAL (SELECT unnest(run_out_names) n) t
            WHERE dismissal = 'run out'),
fs AS (SELECT fielder_name, count(*) FILTER (WHERE kind = 'caught') catches,
              count(*) FILTER (WHERE kind = 'stumped') stumpings, count(*) FILTER (WHERE kind = 'run out') run_outs
       FROM credits WHERE fielder_name IS NOT NULL AND fielder_name <> '' GROUP BY 1)"""

FIELDING_SCORE_SQL = f"""WITH {CARD_CTES}{_DISMISSAL_CTE}{_CREDITS}
SELECT *, CAST(10 * catches + 15 * stumpings + 20 * run_outs AS BIGINT) points FROM fs"""

PLAYER_RANKING_SQL = f"""WITH {CARD_CTES}{_DISMISSAL_CTE}{_CREDITS},
bt AS (SELECT {_title_clean('raw_name')} player_name,
              CASE WHEN sum(balls) = 0 THEN 0.0 ELSE 0.01 * sum(runs) + 0.5 * sum(runs) / greatest(1,
                count(*) FILTER (WHERE trim(outdec) <> '' AND NOT contains(lower(outdec), 'not out')))
                + 30 * sum(runs) / greatest(1, sum(balls)) END batting FROM bat GROUP BY 1),
bw AS (SELECT {_title_clean('b_name')} player_name,
              2 * sum(wickets) + 0.5 * (50 - CASE WHEN sum(wickets) = 0 THEN 50.0 ELSE sum(runs) / sum(wickets) END)
              + 2 * (6 - sum(coalesce({_num_sql('economy_text')}, 0)) / count(*)) bowling
       FROM (SELECT bowl.*, b_name FROM bowl) GROUP BY 1),
fd AS (SELECT fielder_name player_name, CAST(10 * catches + 15 * stumpings + 20 * run_outs AS DOUBLE) fielding FROM fs),
a AS (SELECT player_name, coalesce(batting, 0) bat_points, coalesce(bowling, 0) bowl_points,
             coalesce(fielding, 0) field_points, round(bat_points + bowl_points + field_points, 2) total
      FROM bt FULL JOIN bw USING (player_name) FULL JOIN fd USING (player_name))
SELECT CAST(row_number() OVER (ORDER BY total DESC, player_name) AS INT) rank, player_name,
       round(bat_points, 2) batting, round(bowl_points, 2) bowling, round(field_points, 2) fielding, total FROM a"""

PERFORMANCE_TREND_SQL = _with_matches(f"""
SELECT player_id, CAST(row_number() OVER w AS INT) innings_no, match_id, innings_id,
       CAST(start_time AS DATE) match_date, runs, balls, {_num_sql('strkrate')} strike_rate,
       lag(runs) OVER w prev_runs, runs - lag(runs) OVER w runs_change
FROM bat JOIN mi USING (match_id) WINDOW w AS (PARTITION BY player_id ORDER BY start_time, match_id, innings_id)""")
