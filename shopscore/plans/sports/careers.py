"""Career statistics: positional stat documents turned into typed long and wide tables.

A document has ``headers`` (first "ROWHEADER", then formats in any order) and
rows of values whose first element is the statistic. The value of (stat,
format) sits at the format's position in ``headers``. Only the latest
document per (player, kind) counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopscore.functions.text import text_number
from shopscore.operators.dedup import latest_per_key
from shopscore.operators.ranking import global_rank, top_k
from shopscore.sources.sinks import replace_table, replacing_table
from shopscore.sources.tables import read_table

INTERNATIONAL_FORMATS = ["Test", "ODI", "T20"]


def career_stats_long(stats: DataFrame) -> DataFrame:
    """One typed row per (player, kind, stat, format) from the latest document of each player and kind."""
    latest = latest_per_key(stats, ["player_id", "kind"], [F.col("fetched_at").desc()])
    rows = latest.select("player_id", "player_name", "kind", "headers", F.explode("values").alias("r"))
    cells = rows.select("player_id", "player_name", "kind", "headers",
                        F.col("r.values")[0].alias("stat"), F.posexplode("r.values").alias("i", "value_text"))
    cells = cells.where((F.col("i") > 0) & (F.col("i") < F.size("headers")))
    return cells.select("player_id", "player_name", "kind", "stat",
                        F.element_at("headers", F.col("i") + 1).alias("format"), "value_text",
                        text_number(F.col("value_text")).alias("value"))


def career_stats_wide(long: DataFrame, formats: list[str] | None = None) -> DataFrame:
    """One row per (player, kind, stat) with one value column per format.

    Without ``formats``, the usual formats come first and any others found in
    the data follow by name.
    """
    if formats is None:
        usual = INTERNATIONAL_FORMATS + ["League"]
        found = {r[0] for r in long.select("format").distinct().collect()} - {None, *usual}
        formats = usual + sorted(found)
    return long.groupBy("player_id", "player_name", "kind", "stat").pivot("format", formats).agg(F.max("value"))


def _stat(long_kind: DataFrame, stat: str, fmt: str) -> Column:
    return F.max(F.when((F.col("stat") == stat) & (F.col("format") == fmt), F.col("value")))


def format_profile(stats: DataFrame, min_matches: float = 20) -> DataFrame:
    """Matches and batting average per international format for players with enough matches."""
    long = career_stats_long(stats).where(F.col("kind") == "batting")
    z = F.lit(0.0)
    per = long.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"),
        *[F.coalesce(_stat(long, "Matches", f), z).alias(f"{f.lower()}_matches") for f in INTERNATIONAL_FORMATS],
        *[_stat(long, "Average", f).alias(f"{f.lower()}_avg") for f in INTERNATIONAL_FORMATS])
    per = per.withColumn("total_matches", F.col("test_matches") + F.col("odi_matches") + F.col("t20_matches"))
    return per.where(F.col("total_matches") >= min_matches)


def top_run_scorers(stats: DataFrame, fmt: str = "ODI", k: int = 10) -> DataFrame:
    """The k highest career run totals in a format, with matches, innings, average, strike rate and hundreds."""
    long = career_stats_long(stats).where((F.col("kind") == "batting") & (F.col("format") == fmt))

    def pick(stat: str) -> Column:
        return F.max(F.when(F.col("stat") == stat, F.col("value")))

    per = long.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"), pick("Matches").alias("matches"),
        pick("Innings").alias("innings"), pick("Runs").alias("runs"), pick("Average").alias("average"),
        pick("SR").alias("strike_rate"), pick("100s").alias("centuries"))
    per = per.where(F.col("runs").isNotNull())
    return top_k(per, k, [F.col("runs").desc(), F.col("player_id").asc()]).select(
        F.col("rank").cast("int"), "player_id", "player_name", "matches", "innings", "runs", "average",
        "strike_rate", "centuries")


# Output label per header format for the per-format record query.
FORMAT_LABELS = [("ODI", "ODI"), ("Test", "Test"), ("T20I", "T20")]


def highest_by_format(stats: DataFrame) -> DataFrame:
    """The largest career Runs value per international format (a career total, not an innings score)."""
    long = career_stats_long(stats).where((F.col("kind") == "batting") & (F.col("stat") == "Runs"))
    one = long.agg(*[F.max(F.when(F.col("format") == h, F.col("value"))).alias(label) for label, h in FORMAT_LABELS])
    stack = ", ".join(f"'{label}', `{label}`" for label, _ in FORMAT_LABELS)
    return one.select(F.expr(f"stack({len(FORMAT_LABELS)}, {stack}) as (format, max_career_runs)"))


def all_rounders(stats: DataFrame, min_runs: float = 1000, min_wickets: float = 50) -> DataFrame:
    """Players with more than ``min_runs`` career runs and ``min_wickets`` wickets summed over formats."""
    long = career_stats_long(stats)
    runs = F.sum(F.when((F.col("kind") == "batting") & (F.col("stat") == "Runs"), F.col("value")))
    wkts = F.sum(F.when((F.col("kind") == "bowling") & (F.col("stat") == "Wickets"), F.col("value")))
    per = long.groupBy("player_id").agg(F.min("player_name").alias("player_name"),
                                        F.coalesce(runs, F.lit(0.0)).alias("total_runs"),
                                        F.coalesce(wkts, F.lit(0.0)).alias("total_wickets"))
    per = per.where((F.col("total_runs") > min_runs) & (F.col("total_wickets") > min_wickets))
    ranked = global_rank(per, [F.col("total_runs").desc(), F.col("player_id").asc()])
    return ranked.select(F.col("rank").cast("int"), "player_id", "player_name", "total_runs", "total_wickets")


def cross_format_average(stats: DataFrame, min_formats: int = 2) -> DataFrame:
    """Combined batting average over Test, ODI and T20 for players of at least two of them."""
    long = career_stats_long(stats).where(F.col("kind") == "batting")
    z = F.lit(0.0)
    per = long.groupBy("player_id").agg(
        F.min("player_name").alias("player_name"),
        *[_stat(long, "Matches", f).alias(f"_m_{f}") for f in INTERNATIONAL_FORMATS],
        *[F.coalesce(_stat(long, "Runs", f), z).alias(f"{f.lower()}_runs") for f in INTERNATIONAL_FORMATS],
        *[F.coalesce(_stat(long, "Innings", f), z).alias(f"_i_{f}") for f in INTERNATIONAL_FORMATS])
    played = sum(F.coalesce((F.col(f"_m_{f}") > 0).cast("int"), F.lit(0)) for f in INTERNATIONAL_FORMATS)
    runs = sum(F.col(f"{f.lower()}_runs") for f in INTERNATIONAL_FORMATS)
    inns = sum(F.col(f"_i_{f}") for f in INTERNATIONAL_FORMATS)
    per = per.where(played >= min_formats)
    return per.select("player_id", "player_name", "test_runs", "odi_runs", "t20_runs",
                      F.when(inns != 0, F.round(runs / inns, 2)).alias("overall_average"))


def _stats_job(fn):
    def job(spark: SparkSession, base_dir: str) -> DataFrame:
        return fn(read_table(spark, base_dir, "player_stats"))
    job.__name__ = job.__qualname__ = f"{fn.__name__}_job"
    job.__doc__ = f"Read ``player_stats`` under ``base_dir`` and run :func:`{fn.__name__}`."
    return job


def career_stats_long_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Replace the career tables, long and with one column per format, and return the long one."""
    long = replace_table(career_stats_long(read_table(spark, base_dir, "player_stats")), "career_stats")
    replace_table(career_stats_wide(long), "career_stats_wide")
    return long
format_profile_job = _stats_job(format_profile)
top_run_scorers_job = _stats_job(top_run_scorers)
highest_by_format_job = _stats_job(highest_by_format)
all_rounders_job = _stats_job(all_rounders)
cross_format_average_job = _stats_job(cross_format_average)


def _career_stats_wide_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read ``player_stats`` and build the wide table (one value column per format)."""
    return career_stats_wide(career_stats_long(read_table(spark, base_dir, "player_stats")))


# Reference SQL (DuckDB dialect) used by the tests as an independent statement of each query.
_NUM = ("(CASE WHEN regexp_full_match(trim(value_text), '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
        "THEN CAST(trim(value_text) AS DOUBLE) END)")

LONG_CTE = f"""latest AS (SELECT * FROM player_stats
                QUALIFY row_number() OVER (PARTITION BY player_id, kind ORDER BY fetched_at DESC) = 1),
rws AS (SELECT player_id, player_name, kind, headers, unnest("values") r FROM latest),
cells AS (SELECT player_id, player_name, kind, headers, r."values"[1] stat, unnest(r."values") value_text,
                 generate_subscripts(r."values", 1) i FROM rws),
long AS (SELECT player_id, player_name, kind, stat, headers[i] format, value_text, {_NUM} value FROM cells
         WHERE i > 1 AND i <= len(headers))"""

CAREER_STATS_LONG_SQL = f"WITH {LONG_CTE}\nSELECT * FROM long"


def _pick_sql(stat: str, fmt: str) -> str:
    return f"max(value) FILTER (WHERE stat = '{stat}' AND format = '{fmt}')"


FORMAT_PROFILE_SQL = f"""WITH {LONG_CTE},
per AS (SELECT player_id, min(player_name) player_name,
               coalesce({_pick_sql('Matches', 'Test')}, 0) test_matches, coalesce({_pick_sql('Matches', 'ODI')}, 0) odi_matches,
               coalesce({_pick_sql('Matches', 'T20')}, 0) t20_matches, {_pick_sql('Average', 'Test')} test_avg,
               {_pick_sql('Average', 'ODI')} odi_avg, {_pick_sql('Average', 'T20')} t20_avg
        FROM long WHERE kind = 'batting' GROUP BY 1)
SELECT *, test_matches + odi_matches + t20_matches total_matches FROM per
WHERE test_matches + odi_matches + t20_matches >= 20"""

TOP_RUN_SCORERS_SQL = f"""WITH {LONG_CTE},
per AS (SELECT player_id, min(player_name) player_name, max(value) FILTER (WHERE stat = 'Matches') matches,
               max(value) FILTER (WHERE stat = 'Innings') innings, max(value) FILTER (WHERE stat = 'Runs') runs,
               max(value) FILTER (WHERE stat = 'Average') average, max(value) FILTER (WHERE stat = 'SR') strike_rate,
               max(value) FILTER (WHERE stat = '100s') AS centuries
        FROM long WHERE kind = 'batting' AND format = 'ODI' GROUP BY 1)
SELECT * FROM (SELECT CAST(row_number() OVER (ORDER BY runs DESC, player_id) AS INT) rank, * FROM per
               WHERE runs IS NOT NULL) WHERE rank <= 10"""

HIGHEST_BY_FORMAT_SQL = f"""WITH {LONG_CTE},
r AS (SELECT format, value FROM long WHERE kind = 'batting' AND stat = 'Runs')
SELECT f.label AS format, (SELECT max(value) FROM r WHERE r.format = f.h) max_career_runs
FROM (VALUES ('ODI', 'ODI', 1), ('Test', 'Test', 2), ('T20I', 'T20', 3)) f(label, h, o)"""

ALL_ROUNDERS_SQL = f"""WITH {LONG_CTE},
per AS (SELECT player_id, min(player_name) player_name,
               coalesce(sum(value) FILTER (WHERE kind = 'batting' AND stat = 'Runs'), 0) total_runs,
               coalesce(sum(value) FILTER (WHERE kind = 'bowling' AND stat = 'Wickets'), 0) total_wickets
        FROM long GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY total_runs DESC, player_id) AS INT) rank, * FROM per
WHERE total_runs > 1000 AND total_wickets > 50"""

CROSS_FORMAT_AVERAGE_SQL = f"""WITH {LONG_CTE},
per AS (SELECT player_id, min(player_name) player_name,
               {_pick_sql('Matches', 'Test')} mt, {_pick_sql('Matches', 'ODI')} mo, {_pick_sql('Matches', 'T20')} m2,
               coalesce({_pick_sql('Runs', 'Test')}, 0) test_runs, coalesce({_pick_sql('Runs', 'ODI')}, 0) odi_runs,
               coalesce({_pick_sql('Runs', 'T20')}, 0) t20_runs,
               coalesce({_pick_sql('Innings', 'Test')}, 0) + coalesce({_pick_sql('Innings', 'ODI')}, 0)
                 + coalesce({_pick_sql('Innings', 'T20')}, 0) inns
        FROM long WHERE kind = 'batting' GROUP BY 1)
SELECT player_id, player_name, test_runs, odi_runs, t20_runs,
       CASE WHEN inns <> 0 THEN round((test_runs + odi_runs + t20_runs) / inns, 2) END overall_average
FROM per WHERE coalesce(mt > 0, false)::INT + coalesce(mo > 0, false)::INT + coalesce(m2 > 0, false)::INT >= 2"""

CAREER_STATS_WIDE_SQL = f"""WITH {LONG_CTE}
SELECT player_id, player_name, kind, stat, max(value) FILTER (WHERE format = 'Test') AS "Test",
       max(value) FILTER (WHERE format = 'ODI') AS "ODI", max(value) FILTER (WHERE format = 'T20') AS "T20",
       max(value) FILTER (WHERE format = 'League') AS "League" FROM long GROUP BY 1, 2, 3, 4"""


career_stats_wide_job = replacing_table(_career_stats_wide_rows, "career_stats_wide")
