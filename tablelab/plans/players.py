"""Player career jobs over packed career lines (``player_series``).

A line packs 56 comma-separated values: 14 consecutive years, then 14 values each of
points, rebounds and assists per game. It is unpacked into one row per season; a season
with a missing, empty or non-numeric value is left out while the player's other seasons
stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.fields import DECIMAL_PATTERN, INTEGER_PATTERN, trim_ws
from tablelab.operators.ordering import with_rank
from tablelab.operators.skew import join_groups
from tablelab.session import checkpointed
from tablelab.sources.tables import load

SEASONS = 14
MEASURES = ["points", "rebounds", "assists"]


def unpack_series(
    df: DataFrame, line: str, length: int = SEASONS, measures: list[str] = MEASURES,
    period: str = "year",
) -> DataFrame:
    """One row per period of a packed line: the period as int, each measure as double.

    The line holds ``length`` periods, then ``length`` values of each measure. Periods
    whose values are missing or do not parse are dropped.
    """
    others = [c for c in df.columns if c != line]
    split = df.where(F.col(line).isNotNull()).select(
        *others, F.split(line, ",", -1).alias("__f")
    )
    seasons = split.select(
        *others, "__f", F.explode(F.sequence(F.lit(0), F.lit(length - 1))).alias("__i")
    )
    texts = [trim_ws(F.get("__f", F.col("__i")))] + [
        trim_ws(F.get("__f", F.col("__i") + length * (k + 1))) for k in range(len(measures))
    ]
    cols = [c.alias(f"__t{k}") for k, c in enumerate(texts)]
    t = seasons.select(*others, *cols)
    ok = F.col("__t0").rlike(INTEGER_PATTERN)
    for k in range(1, len(measures) + 1):
        ok = ok & F.col(f"__t{k}").rlike(DECIMAL_PATTERN)
    return t.where(F.coalesce(ok, F.lit(False))).select(
        *others,
        F.col("__t0").try_cast("int").alias(period),
        *[F.col(f"__t{k + 1}").try_cast("double").alias(m) for k, m in enumerate(measures)],
    ).where(F.col(period).isNotNull())


def player_career_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per player and usable season: year, points, rebounds and assists."""
    players = load(spark, data_dir, "player_series").select("player_id", "player_name", "line")
    return unpack_series(players, "line")


def player_period_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season rows and mean points, rebounds and assists per year."""
    return player_career_series(spark, data_dir).groupBy("year").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("points").alias("avg_points"),
        F.avg("rebounds").alias("avg_rebounds"),
        F.avg("assists").alias("avg_assists"),
    )


def score_seasons(seasons: DataFrame) -> DataFrame:
    """Each season against all seasons of its year, so that players of different eras compare.

    A score is the distance from the year's mean in standard deviations, 0 if all values of the
    year are equal. ``season_rank`` orders a year by the sum of the scores, and ``change`` is the
    difference to the player's year before, null without one.
    """
    years = seasons.groupBy("year").agg(
        *[
            f(m).alias(f"{m}_{n}")
            for m in MEASURES
            for n, f in (("mean", F.avg), ("spread", F.stddev_pop), ("least", F.min), ("most", F.max))
        ]
    )
    scores = [
        F.when(F.col(f"{m}_least") == F.col(f"{m}_most"), 0.0)
        .otherwise((F.col(m) - F.col(f"{m}_mean")) / F.col(f"{m}_spread"))
        .alias(f"{m}_score")
        for m in MEASURES
    ]
    scored = join_groups(seasons, years, ["year"]).select("player_id", "player_name", "year", *scores)
    total = sum((F.col(f"{m}_score") for m in MEASURES[1:]), F.col(f"{MEASURES[0]}_score"))
    ranked = with_rank(
        checkpointed(scored.withColumn("total_score", total)), "total_score", ["year"], "season_rank"
    )
    year_before = Window.partitionBy("player_id").orderBy("year").rangeBetween(-1, -1)
    return ranked.select(
        *scored.columns,
        "total_score",
        F.col("season_rank").cast("int").alias("season_rank"),
        (F.col("total_score") - F.max("total_score").over(year_before)).alias("change"),
    )


def player_season_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """All usable seasons scored and ranked within their year."""
    return score_seasons(player_career_series(spark, data_dir))


_TRIM = r"regexp_replace(f[{i}], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
_DEC = r"'^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$'"

# DuckDB statements for tests.
PLAYER_CAREER_SERIES_SQL = (
    "WITH s AS (SELECT player_id, player_name, string_split(line, ',') AS f FROM player_series "
    "WHERE line IS NOT NULL), x AS (SELECT player_id, player_name, "
    + _TRIM.format(i="i + 1") + " AS y, " + _TRIM.format(i="i + 15") + " AS p, "
    + _TRIM.format(i="i + 29") + " AS r, " + _TRIM.format(i="i + 43")
    + " AS a FROM s, range(0, 14) t(i)) "
    "SELECT player_id, player_name, TRY_CAST(y AS INTEGER) AS year, TRY_CAST(p AS DOUBLE) AS points, "
    "TRY_CAST(r AS DOUBLE) AS rebounds, TRY_CAST(a AS DOUBLE) AS assists FROM x "
    "WHERE regexp_matches(y, '^[+-]?[0-9]+$') AND regexp_matches(p, " + _DEC + ") AND "
    "regexp_matches(r, " + _DEC + ") AND regexp_matches(a, " + _DEC + ") "
    "AND TRY_CAST(y AS INTEGER) IS NOT NULL"
)

PLAYER_PERIOD_AVERAGES_SQL = f"""
SELECT year, count(*)::BIGINT AS players, avg(points) AS avg_points, avg(rebounds) AS avg_rebounds,
       avg(assists) AS avg_assists
FROM ({PLAYER_CAREER_SERIES_SQL}) GROUP BY year
"""

PLAYER_SEASON_SCORES_SQL = f"""
WITH s AS ({PLAYER_CAREER_SERIES_SQL}),
z AS (SELECT player_id, player_name, year,
  CASE WHEN min(points) OVER y = max(points) OVER y THEN 0
       ELSE (points - avg(points) OVER y) / stddev_pop(points) OVER y END AS points_score,
  CASE WHEN min(rebounds) OVER y = max(rebounds) OVER y THEN 0
       ELSE (rebounds - avg(rebounds) OVER y) / stddev_pop(rebounds) OVER y END AS rebounds_score,
  CASE WHEN min(assists) OVER y = max(assists) OVER y THEN 0
       ELSE (assists - avg(assists) OVER y) / stddev_pop(assists) OVER y END AS assists_score
  FROM s WINDOW y AS (PARTITION BY year)),
t AS (SELECT *, points_score + rebounds_score + assists_score AS total_score FROM z)
SELECT *, (rank() OVER (PARTITION BY year ORDER BY round(total_score, 9) DESC))::INTEGER AS season_rank,
       total_score - max(total_score) OVER (PARTITION BY player_id ORDER BY year
                                            RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS change
FROM t
"""
