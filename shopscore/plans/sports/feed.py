"""Match feed: flatten nested "recent matches" documents into one current row per match.

Documents nest matches three levels deep; ``posexplode`` walks them (ads have
no ``seriesAdWrapper`` and contribute nothing) and keeps each entry's place
in its document. The same match appears in many documents; the current
version comes from the latest fetch, ties to the greatest feed_id and then
to the entry that comes last in the document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.functions.cricket import (epoch_millis_ts, host_country, margin_number, series_match_type,
                                         victory_type, winner_from_status)
from shopscore.functions.text import digits_number
from shopscore.operators.dedup import latest_per_key
from shopscore.operators.ranking import global_rank, top_k
from shopscore.sources.sinks import merging_table
from shopscore.sources.tables import read_table


def match_entries(feed: DataFrame) -> DataFrame:
    """Every match entry of every document, with its position (type, series, match) in the document."""
    tm = feed.select("feed_id", "fetched_at", F.posexplode("typeMatches").alias("tm_pos", "tm"))
    sm = tm.select("feed_id", "fetched_at", "tm_pos", F.col("tm.matchType").alias("match_type"),
                   F.posexplode("tm.seriesMatches").alias("sm_pos", "sm"))
    sm = sm.where(F.col("sm.seriesAdWrapper").isNotNull())
    m = sm.select("feed_id", "fetched_at", "tm_pos", "sm_pos", "match_type",
                  F.col("sm.seriesAdWrapper.seriesId").alias("wrapper_series_id"),
                  F.col("sm.seriesAdWrapper.seriesName").alias("wrapper_series_name"),
                  F.posexplode("sm.seriesAdWrapper.matches").alias("m_pos", "m"))
    return m.where(F.col("m.matchInfo.matchId").isNotNull())


def _team_total(score: Column, field: str) -> Column:
    a, b = score["inngs1"][field], score["inngs2"][field]
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(
        F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))).cast("bigint")


MATCH_COLUMNS = ["match_id", "match_type", "series_id", "series_name", "match_desc", "match_format",
                 "start_time", "end_time", "state", "status", "toss_status", "team1_id", "team1", "team2_id",
                 "team2", "venue_id", "ground", "city", "venue_country", "team1_runs", "team1_wickets",
                 "team2_runs", "team2_wickets", "fetched_at"]


def flatten_entries(entries: DataFrame) -> DataFrame:
    """Typed match columns from match entries (keeps feed_id and positions for ordering)."""
    i, s = F.col("m.matchInfo"), F.col("m.matchScore")
    return entries.select(
        i["matchId"].alias("match_id"), "match_type",
        F.coalesce(i["seriesId"], F.col("wrapper_series_id")).alias("series_id"),
        F.coalesce(i["seriesName"], F.col("wrapper_series_name")).alias("series_name"),
        i["matchDesc"].alias("match_desc"), i["matchFormat"].alias("match_format"),
        epoch_millis_ts(i["startDate"]).alias("start_time"), epoch_millis_ts(i["endDate"]).alias("end_time"),
        i["state"].alias("state"), i["status"].alias("status"), i["tossStatus"].alias("toss_status"),
        i["team1"]["teamId"].alias("team1_id"), i["team1"]["teamName"].alias("team1"),
        i["team2"]["teamId"].alias("team2_id"), i["team2"]["teamName"].alias("team2"),
        i["venueInfo"]["id"].alias("venue_id"), i["venueInfo"]["ground"].alias("ground"),
        i["venueInfo"]["city"].alias("city"), i["venueInfo"]["country"].alias("venue_country"),
        _team_total(s["team1Score"], "runs").alias("team1_runs"),
        _team_total(s["team1Score"], "wickets").alias("team1_wickets"),
        _team_total(s["team2Score"], "runs").alias("team2_runs"),
        _team_total(s["team2Score"], "wickets").alias("team2_wickets"),
        "fetched_at", "feed_id", "tm_pos", "sm_pos", "m_pos")


def newest_first() -> list[Column]:
    """Document order: latest fetch, then greatest feed_id, then last entry in the document."""
    return [F.col(c).desc() for c in ("fetched_at", "feed_id", "tm_pos", "sm_pos", "m_pos")]


def current_matches(feed: DataFrame) -> DataFrame:
    """One row per match from its newest document (the matches table)."""
    latest = latest_per_key(flatten_entries(match_entries(feed)), ["match_id"], newest_first())
    return latest.select(*MATCH_COLUMNS)


def flatten_match_feed(feed: DataFrame) -> DataFrame:
    """The matches table: typed columns of each match's current version."""
    return current_matches(feed)


def recent_matches(feed: DataFrame) -> DataFrame:
    """Every match, newest start first (nulls last, ties by match_id descending)."""
    m = current_matches(feed).select("match_id", "series_name", "match_desc", "match_format", "team1", "team2",
                                     "ground", "city", "start_time", "state", "status")
    ranked = global_rank(m, [F.col("start_time").desc_nulls_last(), F.col("match_id").desc()], "recency_rank")
    return ranked.select(F.col("recency_rank").cast("int"), "match_id", "series_name", "match_desc",
                         "match_format", "team1", "team2", "ground", "city", "start_time", "state", "status")


def team_wins(feed: DataFrame) -> DataFrame:
    """Wins per team named as winner in the status text; ties and no results count nothing."""
    w = current_matches(feed).select(winner_from_status(F.col("status")).alias("team"))
    return w.where(F.col("team").isNotNull()).groupBy("team").agg(F.count(F.lit(1)).alias("wins"))


def last_n_results(feed: DataFrame, n: int = 20) -> DataFrame:
    """The n most recent completed matches with winner, margin and victory type."""
    m = current_matches(feed).where(F.col("state") == "Complete")
    ranked = top_k(m, n, [F.col("start_time").desc_nulls_last(), F.col("match_id").desc()])
    return ranked.select(F.col("rank").cast("int"), "match_id", "team1", "team2", "status",
                         winner_from_status(F.col("status"), "N/A").alias("winner"),
                         margin_number(F.col("status")).alias("margin"),
                         victory_type(F.col("status")).alias("victory_type"), "ground", "city", "start_time")


def series_of_year(feed: DataFrame, year: int | None = None) -> DataFrame:
    """Series starting in ``year`` (default: the latest start year) with host country and match type."""
    per = current_matches(feed).groupBy("series_id").agg(
        F.min("series_name").alias("series_name"), F.to_date(F.min("start_time")).alias("start_date"))
    if year is None:
        target = per.select(F.max(F.year("start_date"))).scalar()
    else:
        target = F.lit(year)
    per = per.where(F.year("start_date") == target)
    return per.select("series_id", "series_name", "start_date", host_country(F.col("series_name")).alias("host_country"),
                      series_match_type(F.col("series_name")).alias("match_type"))


def toss_outcome(feed: DataFrame) -> DataFrame:
    """How often the toss winner wins, per decision to bat or bowl."""
    m = current_matches(feed)
    toss = F.col("toss_status")
    m = m.select(winner_from_status(F.col("status")).alias("winner"),
                 F.when(toss.contains(" opt to "), F.substring_index(toss, " opt to ", 1)).alias("toss_winner"),
                 F.regexp_extract(toss, r"opt to (\w+)", 1).alias("decision"))
    m = m.where(F.col("winner").isNotNull() & F.col("toss_winner").isNotNull() & (F.col("decision") != ""))
    per = m.groupBy("decision").agg(F.count(F.lit(1)).alias("matches"),
                                    F.count_if(F.col("winner") == F.col("toss_winner")).alias("toss_winner_won"))
    return per.withColumn("win_pct", F.col("toss_winner_won") / F.col("matches") * 100.0)


def head_to_head(feed: DataFrame) -> DataFrame:
    """Completed matches and wins of each side per unordered pair of teams."""
    m = current_matches(feed).where((F.col("state") == "Complete") & F.col("team1_id").isNotNull()
                                    & F.col("team2_id").isNotNull())
    a_first = F.col("team1_id") <= F.col("team2_id")
    m = m.select(F.when(a_first, F.col("team1_id")).otherwise(F.col("team2_id")).alias("team_a_id"),
                 F.when(a_first, F.col("team1")).otherwise(F.col("team2")).alias("team_a"),
                 F.when(a_first, F.col("team2_id")).otherwise(F.col("team1_id")).alias("team_b_id"),
                 F.when(a_first, F.col("team2")).otherwise(F.col("team1")).alias("team_b"),
                 winner_from_status(F.col("status")).alias("winner"))
    per = m.groupBy("team_a_id", "team_b_id").agg(
        F.min("team_a").alias("team_a"), F.min("team_b").alias("team_b"), F.count(F.lit(1)).alias("matches"),
        F.count_if(F.col("winner") == F.col("team_a")).alias("team_a_wins"),
        F.count_if(F.col("winner") == F.col("team_b")).alias("team_b_wins"))
    return per.select("team_a_id", "team_a", "team_b_id", "team_b", "matches", "team_a_wins", "team_b_wins",
                      (F.col("matches") - F.col("team_a_wins") - F.col("team_b_wins")).alias("undecided"))


def _with_country(matches: DataFrame, lookup: DataFrame) -> DataFrame:
    """venue country from the feed, else from the city lookup (exact city match)."""
    lk = lookup.select(F.col("city").alias("_lc"), F.col("country").alias("_lcountry"))
    j = matches.join(lk, matches["city"] == lk["_lc"], "left")
    return j.withColumn("country", F.coalesce(F.col("venue_country"), F.col("_lcountry"))).drop("_lc", "_lcountry")


def home_away_wins(feed: DataFrame, lookup: DataFrame) -> DataFrame:
    """Wins at home and away per team; home is the venue country a team plays in most."""
    m = _with_country(current_matches(feed), lookup)
    plays = (m.select(F.col("team1").alias("team"), "country")
             .unionByName(m.select(F.col("team2").alias("team"), "country"))
             .where(F.col("team").isNotNull() & F.col("country").isNotNull()))
    counts = plays.groupBy("team", "country").agg(F.count(F.lit(1)).alias("_n"))
    home = top_k(counts, 1, [F.col("_n").desc(), F.col("country").asc()], "_k", by=["team"]).select(
        "team", F.col("country").alias("home_country"))
    decided = m.where((F.col("state") == "Complete") & F.col("team1_runs").isNotNull()
                      & F.col("team2_runs").isNotNull() & (F.col("team1_runs") != F.col("team2_runs")))
    wins = decided.select(F.when(F.col("team1_runs") > F.col("team2_runs"), F.col("team1"))
                          .otherwise(F.col("team2")).alias("team"), "country")
    j = wins.join(home, "team", "left")
    at_home = F.coalesce(F.col("country") == F.col("home_country"), F.lit(False))
    return j.groupBy("team").agg(F.first("home_country").alias("home_country"),
                                 F.count_if(at_home).alias("home_wins"), F.count_if(~at_home).alias("away_wins"))


def venue_directory(venues: DataFrame, lookup: DataFrame, feed: DataFrame) -> DataFrame:
    """Every ground with country filled from the city lookup, parsed capacity and matches hosted."""
    lk = lookup.select(F.col("city").alias("_lc"), F.col("country").alias("_lcountry"))
    v = venues.join(lk, venues["city"] == lk["_lc"], "left")
    hosted = (match_entries(feed).select(F.col("m.matchInfo.venueInfo.id").alias("venue_id"),
                                         F.col("m.matchInfo.matchId").alias("match_id"))
              .where(F.col("venue_id").isNotNull()).distinct()
              .groupBy("venue_id").agg(F.count(F.lit(1)).alias("matches_hosted")))
    v = v.join(hosted, "venue_id", "left")
    return v.select("venue_id", "ground", "city", F.coalesce("country", "_lcountry").alias("country"),
                    (F.col("country").isNull() & F.col("_lcountry").isNotNull()).alias("country_filled"),
                    digits_number(F.col("capacity")).alias("capacity_num"),
                    F.coalesce("matches_hosted", F.lit(0)).cast("bigint").alias("matches_hosted"))


def venues_by_capacity(venues: DataFrame, lookup: DataFrame, k: int = 10) -> DataFrame:
    """The k largest grounds by parsed capacity, country filled from the city lookup."""
    lk = lookup.select(F.col("city").alias("_lc"), F.col("country").alias("_lcountry"))
    v = venues.join(lk, venues["city"] == lk["_lc"], "left").select(
        "venue_id", "ground", "city", F.coalesce("country", "_lcountry").alias("country"),
        digits_number(F.col("capacity")).alias("capacity"))
    v = v.where(F.col("capacity").isNotNull())
    return top_k(v, k, [F.col("capacity").desc(), F.col("venue_id").asc()]).select(
        F.col("rank").cast("int"), "venue_id", "ground", "city", "country", "capacity")


def _feed_job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "match_feed"))
    job.__name__ = job.__qualname__ = f"{fn.__name__}_job"
    job.__doc__ = f"Read ``match_feed`` under ``base_dir`` and run :func:`{fn.__name__}`."
    return job


def _read_feed(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "match_feed")


flatten_match_feed_job = merging_table(_read_feed, flatten_match_feed, "matches", "match_id")
recent_matches_job = _feed_job(recent_matches)
team_wins_job = _feed_job(team_wins)
last_n_results_job = _feed_job(last_n_results)
series_of_year_job = _feed_job(series_of_year)
toss_outcome_job = _feed_job(toss_outcome)
head_to_head_job = _feed_job(head_to_head)


def home_away_wins_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``match_feed`` and ``city_lookup`` and run :func:`home_away_wins`."""
    return home_away_wins(read_table(spark, base_dir, "match_feed"), read_table(spark, base_dir, "city_lookup"))


def venue_directory_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``venues``, ``city_lookup`` and ``match_feed`` and run :func:`venue_directory`."""
    return venue_directory(read_table(spark, base_dir, "venues"), read_table(spark, base_dir, "city_lookup"),
                           read_table(spark, base_dir, "match_feed"))


def venues_by_capacity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``venues`` and ``city_lookup`` and run :func:`venues_by_capacity`."""
    return venues_by_capacity(read_table(spark, base_dir, "venues"), read_table(spark, base_dir, "city_lookup"))


# Reference SQL (DuckDB dialect) used by the tests as an independent statement of each query.
def _team_total_sql(side: str, field: str) -> str:
    a, b = f"m.matchScore.{side}.inngs1.{field}", f"m.matchScore.{side}.inngs2.{field}"
    return f"CAST(CASE WHEN {a} IS NULL AND {b} IS NULL THEN NULL ELSE coalesce({a}, 0) + coalesce({b}, 0) END AS BIGINT)"


def _epoch_sql(col: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({col}), '^-?[0-9]+$') THEN epoch_ms(CAST(trim({col}) AS BIGINT)) END"


MATCHES_CTE = f"""tm AS (SELECT feed_id, fetched_at, t.tm, t.tm_pos FROM match_feed,
       LATERAL (SELECT unnest(typeMatches) tm, generate_subscripts(typeMatches, 1) tm_pos) t),
sm AS (SELECT feed_id, fetched_at, tm_pos, tm.matchType match_type, s.sm, s.sm_pos FROM tm,
       LATERAL (SELECT unnest(tm.seriesMatches) sm, generate_subscripts(tm.seriesMatches, 1) sm_pos) s),
entries AS (SELECT feed_id, fetched_at, tm_pos, sm_pos, match_type, sm.seriesAdWrapper w, x.m, x.m_pos FROM sm,
       LATERAL (SELECT unnest(sm.seriesAdWrapper.matches) m, generate_subscripts(sm.seriesAdWrapper.matches, 1) m_pos) x
       WHERE sm.seriesAdWrapper IS NOT NULL AND x.m.matchInfo.matchId IS NOT NULL),
flat AS (SELECT m.matchInfo.matchId match_id, match_type, coalesce(m.matchInfo.seriesId, w.seriesId) series_id,
       coalesce(m.matchInfo.seriesName, w.seriesName) series_name, m.matchInfo.matchDesc match_desc,
       m.matchInfo.matchFormat match_format, {_epoch_sql('m.matchInfo.startDate')} start_time,
       {_epoch_sql('m.matchInfo.endDate')} end_time, m.matchInfo.state state, m.matchInfo.status status,
       m.matchInfo.tossStatus toss_status, m.matchInfo.team1.teamId team1_id, m.matchInfo.team1.teamName team1,
       m.matchInfo.team2.teamId team2_id, m.matchInfo.team2.teamName team2, m.matchInfo.venueInfo.id venue_id,
       m.matchInfo.venueInfo.ground ground, m.matchInfo.venueInfo.city city, m.matchInfo.venueInfo.country venue_country,
       {_team_total_sql('team1Score', 'runs')} team1_runs, {_team_total_sql('team1Score', 'wickets')} team1_wickets,
       {_team_total_sql('team2Score', 'runs')} team2_runs, {_team_total_sql('team2Score', 'wickets')} team2_wickets,
       fetched_at, feed_id, tm_pos, sm_pos, m_pos FROM entries),
matches AS (SELECT * EXCLUDE (feed_id, tm_pos, sm_pos, m_pos) FROM flat QUALIFY row_number() OVER (
       PARTITION BY match_id ORDER BY fetched_at DESC, feed_id DESC, tm_pos DESC, sm_pos DESC, m_pos DESC) = 1)"""

WINNER_SQL = "CASE WHEN contains(status, ' won') THEN substr(status, 1, strpos(status, ' won') - 1) END"

FLATTEN_MATCH_FEED_SQL = f"WITH {MATCHES_CTE}\nSELECT * FROM matches"

RECENT_MATCHES_SQL = f"""WITH {MATCHES_CTE}
SELECT CAST(row_number() OVER (ORDER BY start_time DESC NULLS LAST, match_id DESC) AS INT) recency_rank, match_id,
       series_name, match_desc, match_format, team1, team2, ground, city, start_time, state, status FROM matches"""

TEAM_WINS_SQL = f"""WITH {MATCHES_CTE}
SELECT {WINNER_SQL} team, count(*) wins FROM matches WHERE {WINNER_SQL} IS NOT NULL GROUP BY 1"""

LAST_N_RESULTS_SQL = f"""WITH {MATCHES_CTE}
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY start_time DESC NULLS LAST, match_id DESC) AS INT) rank, match_id, team1,
         team2, status, coalesce({WINNER_SQL}, 'N/A') winner,
         CAST(nullif(regexp_extract(status, 'by ([0-9]+)', 1), '') AS INT) margin,
         CASE WHEN contains(lower(status), 'runs') THEN 'runs'
              WHEN contains(lower(status), 'wkts') OR contains(lower(status), 'wicket') THEN 'wickets'
              ELSE 'N/A' END victory_type, ground, city, start_time
  FROM matches WHERE state = 'Complete') WHERE rank <= 20"""

SERIES_OF_YEAR_SQL = f"""WITH {MATCHES_CTE},
per AS (SELECT series_id, min(series_name) series_name, CAST(min(start_time) AS DATE) start_date FROM matches
        GROUP BY 1),
h AS (SELECT *, trim(split_part(CASE WHEN contains(series_name, 'tour of ') THEN string_split(series_name, 'tour of ')[-1]
                                     WHEN contains(series_name, 'in') THEN string_split(series_name, 'in')[-1] END,
                              ',', 1)) host FROM per)
SELECT series_id, series_name, start_date, CASE WHEN host IS NULL OR host = '' THEN 'Unknown' ELSE host END host_country,
       CASE WHEN contains(series_name, 'T20') THEN 'T20' WHEN contains(series_name, 'ODI') THEN 'ODI'
            WHEN contains(series_name, 'Test') THEN 'Test' ELSE 'Internatonal' END match_type
FROM h WHERE year(start_date) = (SELECT max(year(start_date)) FROM per)"""

TOSS_OUTCOME_SQL = f"""WITH {MATCHES_CTE},
t AS (SELECT {WINNER_SQL} winner,
             CASE WHEN contains(toss_status, ' opt to ') THEN substr(toss_status, 1, strpos(toss_status, ' opt to ') - 1)
             END toss_winner, regexp_extract(toss_status, 'opt to (\\w+)', 1) decision FROM matches)
SELECT decision, count(*) matches, count(*) FILTER (WHERE winner = toss_winner) toss_winner_won,
       count(*) FILTER (WHERE winner = toss_winner) / count(*) * 100 win_pct
FROM t WHERE winner IS NOT NULL AND toss_winner IS NOT NULL AND decision <> '' GROUP BY 1"""

HEAD_TO_HEAD_SQL = f"""WITH {MATCHES_CTE},
p AS (SELECT least(team1_id, team2_id) team_a_id, greatest(team1_id, team2_id) team_b_id,
             CASE WHEN team1_id <= team2_id THEN team1 ELSE team2 END team_a,
             CASE WHEN team1_id <= team2_id THEN team2 ELSE team1 END team_b, {WINNER_SQL} winner
      FROM matches WHERE state = 'Complete' AND team1_id IS NOT NULL AND team2_id IS NOT NULL)
SELECT team_a_id, min(team_a) team_a, team_b_id, min(team_b) team_b, count(*) matches,
       count(*) FILTER (WHERE winner = team_a) team_a_wins, count(*) FILTER (WHERE winner = team_b) team_b_wins,
       count(*) - count(*) FILTER (WHERE winner = team_a) - count(*) FILTER (WHERE winner = team_b) undecided
FROM p GROUP BY team_a_id, team_b_id"""

HOME_AWAY_WINS_SQL = f"""WITH {MATCHES_CTE},
mc AS (SELECT matches.*, coalesce(venue_country, l.country) country FROM matches LEFT JOIN city_lookup l
       ON matches.city = l.city),
plays AS (SELECT team1 team, country FROM mc UNION ALL SELECT team2, country FROM mc),
home AS (SELECT team, country home_country FROM (
           SELECT team, country, row_number() OVER (PARTITION BY team ORDER BY count(*) DESC, country) k
           FROM plays WHERE team IS NOT NULL AND country IS NOT NULL GROUP BY 1, 2) WHERE k = 1),
wins AS (SELECT CASE WHEN team1_runs > team2_runs THEN team1 ELSE team2 END team, country FROM mc
         WHERE state = 'Complete' AND team1_runs IS NOT NULL AND team2_runs IS NOT NULL AND team1_runs <> team2_runs)
SELECT wins.team, any_value(home_country) home_country,
       count(*) FILTER (WHERE coalesce(country = home_country, false)) home_wins,
       count(*) FILTER (WHERE NOT coalesce(country = home_country, false)) away_wins
FROM wins LEFT JOIN home USING (team) GROUP BY 1"""

VENUE_DIRECTORY_SQL = f"""WITH {MATCHES_CTE},
hosted AS (SELECT m.matchInfo.venueInfo.id venue_id, count(DISTINCT m.matchInfo.matchId) n FROM entries
           WHERE m.matchInfo.venueInfo.id IS NOT NULL GROUP BY 1)
SELECT v.venue_id, ground, v.city, coalesce(v.country, l.country) country,
       v.country IS NULL AND l.country IS NOT NULL country_filled,
       CAST(nullif(regexp_replace(capacity, '[^0-9]', '', 'g'), '') AS BIGINT) capacity_num,
       coalesce(n, 0) matches_hosted
FROM venues v LEFT JOIN city_lookup l ON v.city = l.city LEFT JOIN hosted h ON v.venue_id = h.venue_id"""

VENUES_BY_CAPACITY_SQL = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY capacity DESC, venue_id) AS INT) rank, * FROM (
    SELECT v.venue_id, ground, v.city, coalesce(v.country, l.country) country,
           CAST(nullif(regexp_replace(capacity, '[^0-9]', '', 'g'), '') AS BIGINT) capacity
    FROM venues v LEFT JOIN city_lookup l ON v.city = l.city) WHERE capacity IS NOT NULL) WHERE rank <= 10"""
