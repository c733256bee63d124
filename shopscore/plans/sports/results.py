"""Match results: both sides' scores as text, who batted first, and what batting first is worth per ground."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopscore.functions.cricket import epoch_millis_ts, winner_from_status
from shopscore.operators.dedup import latest_per_key
from shopscore.plans.sports.feed import MATCHES_CTE, WINNER_SQL, _epoch_sql, _feed_job, match_entries, newest_first

TOSS = r"(?is)^\s*(.*?)\s+opt to (bat|bowl)\s*$"


def _plain(name: Column) -> Column:
    return F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))


def _side(name: Column, team1: Column, team2: Column) -> Column:
    """1 or 2 for the only team of that name (case and outer white space aside), else null."""
    is1, is2 = (F.coalesce(_plain(team) == _plain(name), F.lit(False)) for team in (team1, team2))
    return F.when(is1 & ~is2, 1).when(is2 & ~is1, 2)


def _batting_side(toss: Column, team1: Column, team2: Column) -> Column:
    """The side that batted first, from a toss text such as "X opt to bowl"."""
    named = _side(F.when(toss.rlike(TOSS), F.regexp_extract(toss, TOSS, 1)), team1, team2)
    return F.when(F.lower(F.regexp_extract(toss, TOSS, 2)) == "bat", named).otherwise(3 - named)


def _score_text(innings: Column) -> Column:
    """Runs, wickets and overs as in "250/7 (50)"; missing parts are 0."""
    runs, wickets, overs = (F.coalesce(innings[part], F.lit(0)) for part in ("runs", "wickets", "overs"))
    overs_text = F.when(overs == F.floor(overs), F.floor(overs).cast("string")).otherwise(overs.cast("string"))
    return F.concat(runs.cast("string"), F.lit("/"), wickets.cast("string"), F.lit(" ("), overs_text, F.lit(")"))


def _current_entries(feed: DataFrame) -> DataFrame:
    """Each match's newest entry (``info``, ``score``) and the side that batted first (``first_side``)."""
    entries = match_entries(feed).withColumn("match_id", F.col("m.matchInfo.matchId"))
    newest = latest_per_key(entries, ["match_id"], newest_first()).select(
        "match_id", F.col("m.matchInfo").alias("info"), F.col("m.matchScore").alias("score"))
    return newest.withColumn("first_side", _batting_side(
        F.col("info.tossStatus"), F.col("info.team1.teamName"), F.col("info.team2.teamName")))


def match_results(feed: DataFrame) -> DataFrame:
    """Every match with both sides' score text, who batted first, the winner and the margin."""
    info, score = F.col("info"), F.col("score")
    team1, team2 = info["team1"]["teamName"], info["team2"]["teamName"]
    margin = F.regexp_extract(info["status"], r"(?s) won.*?([0-9]+)", 1)

    def second(side: str) -> Column:
        return F.when(score[side]["inngs2"].isNotNull(), _score_text(score[side]["inngs2"]))

    return _current_entries(feed).select(
        "match_id", F.to_date(epoch_millis_ts(info["startDate"])).alias("match_date"),
        info["matchFormat"].alias("match_format"), info["state"].alias("state"),
        team1.alias("team1"), _score_text(score["team1Score"]["inngs1"]).alias("team1_score"),
        second("team1Score").alias("team1_score2"),
        team2.alias("team2"), _score_text(score["team2Score"]["inngs1"]).alias("team2_score"),
        second("team2Score").alias("team2_score2"),
        F.when(F.col("first_side") == 1, team1).when(F.col("first_side") == 2, team2).alias("bat_first"),
        winner_from_status(info["status"]).alias("winner"), margin.try_cast("int").alias("margin"),
        info["status"].alias("status"))


def venue_match_results(feed: DataFrame) -> DataFrame:
    """Per ground: completed matches, wins batting first against wins chasing, and the mean first-innings score.

    Matches without a winner or without a known side batting first count as undecided.
    """
    info, score, side = F.col("info"), F.col("score"), F.col("first_side")
    played = _current_entries(feed).where((info["state"] == "Complete") & info["venueInfo"]["id"].isNotNull())
    won = _side(winner_from_status(info["status"]), info["team1"]["teamName"], info["team2"]["teamName"])
    first_runs = F.when(side == 1, score["team1Score"]["inngs1"]["runs"]).when(
        side == 2, score["team2Score"]["inngs1"]["runs"])
    per = played.groupBy(info["venueInfo"]["id"].alias("venue_id")).agg(
        F.min(info["venueInfo"]["ground"]).alias("ground"), F.count(F.lit(1)).alias("matches"),
        F.count_if(won == side).alias("won_batting_first"), F.count_if(won != side).alias("won_chasing"),
        F.avg(first_runs).alias("avg_first_innings"))
    return per.select("venue_id", "ground", "matches", "won_batting_first", "won_chasing",
                      (F.col("matches") - F.col("won_batting_first") - F.col("won_chasing")).alias("undecided"),
                      "avg_first_innings")


match_results_job = _feed_job(match_results)
venue_match_results_job = _feed_job(venue_match_results)


# Reference SQL (DuckDB dialect) used by the tests as an independent statement of each query.
_RESULTS_CTE = f"""{MATCHES_CTE},
newest AS (SELECT m.matchInfo i, m.matchScore s, m.matchInfo.status status FROM entries QUALIFY row_number() OVER (
       PARTITION BY m.matchInfo.matchId ORDER BY fetched_at DESC, feed_id DESC, tm_pos DESC, sm_pos DESC, m_pos DESC) = 1),
named AS (SELECT *, i.team1.teamName team1, i.team2.teamName team2, lower(trim(i.team1.teamName)) t1,
                 lower(trim(i.team2.teamName)) t2, lower(trim(i.tossStatus)) toss, lower(trim({WINNER_SQL})) w FROM newest),
sided AS (SELECT *, CASE WHEN t1 IS NOT DISTINCT FROM t2 THEN NULL
                         WHEN toss IN (t1 || ' opt to bat', t2 || ' opt to bowl') THEN 1
                         WHEN toss IN (t2 || ' opt to bat', t1 || ' opt to bowl') THEN 2 END side FROM named)"""


def _score_sql(innings: str) -> str:
    return (f"coalesce({innings}.runs, 0) || '/' || coalesce({innings}.wickets, 0) || ' (' || "
            f"regexp_replace(CAST(coalesce({innings}.overs, 0) AS VARCHAR), '\\.0$', '') || ')'")


MATCH_RESULTS_SQL = f"""WITH {_RESULTS_CTE}
SELECT i.matchId match_id, CAST({_epoch_sql('i.startDate')} AS DATE) match_date, i.matchFormat match_format, i.state state,
       team1, {_score_sql('s.team1Score.inngs1')} team1_score,
       CASE WHEN s.team1Score.inngs2 IS NOT NULL THEN {_score_sql('s.team1Score.inngs2')} END team1_score2,
       team2, {_score_sql('s.team2Score.inngs1')} team2_score,
       CASE WHEN s.team2Score.inngs2 IS NOT NULL THEN {_score_sql('s.team2Score.inngs2')} END team2_score2,
       CASE side WHEN 1 THEN team1 WHEN 2 THEN team2 END bat_first, {WINNER_SQL} winner,
       CAST(nullif(regexp_extract(status, ' won[^0-9]*([0-9]+)', 1), '') AS INT) margin, status FROM sided"""

VENUE_MATCH_RESULTS_SQL = f"""WITH {_RESULTS_CTE},
r AS (SELECT i.venueInfo.id venue_id, i.venueInfo.ground ground, side, CASE w WHEN t1 THEN 1 WHEN t2 THEN 2 END won,
             CASE side WHEN 1 THEN s.team1Score.inngs1.runs WHEN 2 THEN s.team2Score.inngs1.runs END runs
      FROM sided WHERE i.state = 'Complete' AND i.venueInfo.id IS NOT NULL)
SELECT venue_id, min(ground) ground, count(*) matches, count(*) FILTER (WHERE won = side) won_batting_first,
       count(*) FILTER (WHERE won <> side) won_chasing,
       count(*) FILTER (WHERE won IS NULL OR side IS NULL) undecided, avg(runs) avg_first_innings FROM r GROUP BY 1"""
