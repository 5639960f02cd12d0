"""Jobs over the rating log (``ratings``): positions, slices, folds, holdouts and the
split files, plus per-movie, per-rater and per-value summaries.

The log is ordered by ``line_no`` (unique, with gaps). All positions are computed with
range positions (``operators.ordering``), so no step sorts the whole log in one task,
even though one rater may own a large share of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.operators.ordering import (
    first_rows_threshold,
    holdout_assign,
    holdout_tests,
    kfold_assign,
    plan_ranges,
    slice_rows,
    with_position,
)
from tablelab.session import checkpointed, run_dir
from tablelab.sources.sinks import write_splits as write_sorted_splits
from tablelab.sources.tables import load

ORDER = "line_no"
KEY = "user_id"
FOLDS = 5
HOLDOUT_CAP = 100_000
# Named per-user holdouts: (name, first position, last position).
HOLDOUTS = [("ua", 1, 10), ("ub", 11, 20)]
SLICE = 20_000
# Order of the lines in split files.
FILE_ORDER = [KEY, "movie_id", ORDER]
RATING_COLUMNS = ["line_no", "user_id", "movie_id", "rating", "rated_at"]


def _ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ratings").select(*RATING_COLUMNS)


def rating_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line's position in the whole log and within its rater, both 1-based."""
    df = load(spark, data_dir, "ratings").select(ORDER, KEY)
    ranges = plan_ranges(df, ORDER)
    pos = with_position(df, ORDER, name="position", ranges=ranges)
    return with_position(pos, ORDER, [KEY], name="user_position", ranges=ranges).select(
        ORDER, KEY, "position", "user_position"
    )


def rating_slices(spark: SparkSession, data_dir: str, size: int = SLICE) -> DataFrame:
    """The first and the last ``size`` lines of the log, each once, with positions."""
    return slice_rows(_ratings(spark, data_dir), ORDER, size, size)


def ratings_kfold(spark: SparkSession, data_dir: str, k: int = FOLDS) -> DataFrame:
    """Each line's contiguous test fold out of ``k``."""
    return kfold_assign(load(spark, data_dir, "ratings").select(ORDER), ORDER, k)


def ratings_holdout(
    spark: SparkSession, data_dir: str, start: int = 1, stop: int = 10, cap: int = HOLDOUT_CAP
) -> DataFrame:
    """Each rater's first ten lines are test, up to ``cap`` test lines in log order."""
    df = load(spark, data_dir, "ratings").select(ORDER, KEY)
    return holdout_assign(df, KEY, ORDER, start, stop, cap).select(
        ORDER, KEY, "user_position", "set_name"
    )


def ratings_holdout_suite(
    spark: SparkSession, data_dir: str, cap: int = HOLDOUT_CAP
) -> DataFrame:
    """Test rows of holdouts ``ua`` (positions 1-10) and ``ub`` (11-20), capped apart."""
    df = load(spark, data_dir, "ratings").select(ORDER, KEY)
    return holdout_tests(df, KEY, ORDER, HOLDOUTS, cap).select(
        "split_name", ORDER, KEY, "user_position"
    )


def _plan_splits(df: DataFrame, k: int, cap: int) -> tuple[DataFrame, list[Column]]:
    """The rows with their positions, and for each split its name and that of a row's set."""
    ranges = plan_ranges(df, ORDER)
    folded = kfold_assign(df, ORDER, k, ranges=ranges)
    # The positions feed the two cap jobs and the written splits; compute them once.
    positioned = checkpointed(with_position(folded, ORDER, [KEY], name="__upos", ranges=ranges))
    sets = [
        F.struct(
            F.lit(f"u{i}").alias("split_name"),
            F.when(F.col("test_fold") == i, "test").otherwise("base").alias("set_name"),
        )
        for i in range(1, k + 1)
    ]
    for name, start, stop in HOLDOUTS:
        eligible = F.col("__upos").between(start, stop)
        threshold = first_rows_threshold(positioned.where(eligible), ORDER, cap, ranges)
        test = eligible if threshold is None else eligible & (F.col(ORDER) <= F.lit(threshold))
        sets.append(
            F.struct(
                F.lit(name).alias("split_name"),
                F.when(test, "test").otherwise("base").alias("set_name"),
            )
        )
    return positioned, sets


def _copy_to_sets(positioned: DataFrame, sets: list[Column], columns: list[str]) -> DataFrame:
    return positioned.select(F.explode(F.array(*sets)).alias("s"), *columns).select(
        "s.split_name", "s.set_name", *columns
    )


def assign_splits(df: DataFrame, k: int = FOLDS, cap: int = HOLDOUT_CAP) -> DataFrame:
    """One row per (split, input row): the ``k`` folds ``u1..uk`` and the holdouts."""
    return _copy_to_sets(*_plan_splits(df, k, cap), df.columns)


def write_splits(splits: DataFrame, path: str, sorted_into: int = 0) -> None:
    """Write every split's base and test set as tab-separated text under
    ``path/split_name=<s>/set_name=<base|test>/``, each sorted by user then movie
    (numerically, ties in log order). Splits present in ``splits`` replace earlier
    outputs of the same split; others stay. ``sorted_into`` is the number of sets if the
    rows have that order already."""
    write_sorted_splits(splits, path, ["split_name", "set_name"], FILE_ORDER, sorted_into=sorted_into)


def read_splits(spark: SparkSession, path: str) -> DataFrame:
    """Read split files written by ``write_splits``."""
    schema = "user_id bigint, movie_id bigint, rating int, rated_at timestamp, line_no bigint, " \
             "split_name string, set_name string"
    return spark.read.schema(schema).option("sep", "\t").csv(path)


def ratings_split_files(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the five folds and two holdouts as sorted text files and return the same
    rows, one per split and input row."""
    out_dir = out_dir or run_dir(spark, "rating_splits")
    positioned, sets = _plan_splits(_ratings(spark, data_dir), FOLDS, HOLDOUT_CAP)
    # Rows are sorted before they are copied into the splits, so each is moved once.
    columns = ["user_id", "movie_id", "rating", "rated_at", "line_no"]
    ordered = _copy_to_sets(positioned.orderBy(*FILE_ORDER), sets, columns)
    write_splits(ordered, out_dir, sorted_into=2 * len(sets))
    # The positions are checkpointed, so this does not redo the numbering.
    return _copy_to_sets(positioned, sets, RATING_COLUMNS)


def latest_rating_per_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """The readable rating with the greatest line number per (rater, movie)."""
    rated = _ratings(spark, data_dir).where(F.col("rating").isNotNull())
    # Separate fields of fixed size are kept in a hash table; a struct would need sorting.
    return rated.groupBy(KEY, "movie_id").agg(
        F.max_by("rating", "line_no").alias("rating"),
        F.max_by("rated_at", "line_no").alias("rated_at"),
        F.max("line_no").alias("line_no"),
    )


def rating_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per rating value (null included) and their share of all lines."""
    counts = load(spark, data_dir, "ratings").groupBy("rating").agg(
        F.count(F.lit(1)).alias("lines")
    )
    # One row per distinct rating value: a handful of rows.
    total = F.sum("lines").over(Window.partitionBy())
    return counts.select("rating", "lines", (F.col("lines") / total).alias("share"))


def viewer_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rater: lines, readable ratings, mean rating, distinct movies, first and last time."""
    return _ratings(spark, data_dir).groupBy(KEY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("movie_id").alias("movies"),
        F.min("rated_at").alias("first_rated_at"),
        F.max("rated_at").alias("last_rated_at"),
    )


def viewer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For raters by the month of their first rating: how many still rate in each later month."""
    month = F.trunc("rated_at", "month")
    months = load(spark, data_dir, "ratings").groupBy(KEY).agg(F.collect_set(month).alias("months"))
    active = (
        months.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
        .groupBy("cohort_month", "month")
        .agg(F.count(F.lit(1)).alias("active"))
    )
    after = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    first = F.when(F.col("months_after") == 0, F.col("active"))
    viewers = F.max(first).over(Window.partitionBy("cohort_month"))
    return (
        active.withColumn("months_after", after.cast("int"))
        .withColumn("viewers", viewers)
        .select(
            "cohort_month", "months_after", "viewers", "active",
            (F.col("active") / F.col("viewers")).alias("retention"),
        )
    )


def approx_distinct_raters(
    spark: SparkSession, data_dir: str, rsd: float = 0.02
) -> DataFrame:
    """Per movie, a HyperLogLog++ estimate of its distinct raters (relative sd ``rsd``)."""
    return load(spark, data_dir, "ratings").groupBy("movie_id").agg(
        F.approx_count_distinct("user_id", rsd).cast("double").alias("approx_raters")
    )


QUANTILE_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]
ACTIVITY_PROBS = [0.5, 0.9, 0.99, 1.0]


def _quantile_rows(values: DataFrame, probs: list[float], name: str) -> DataFrame:
    return values.select(
        F.posexplode(F.lit(probs).cast("array<double>")).alias("__i", "probability"),
        name,
    ).select("probability", F.col(name)[F.col("__i")].alias(name))


def approx_rating_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of rating time (Greenwald-Khanna sketch, 0.1% rank error)."""
    df = load(spark, data_dir, "ratings")
    us = F.unix_micros("rated_at")
    q = df.agg(F.percentile_approx(us, QUANTILE_PROBS, 1000).alias("q"))
    return _quantile_rows(q, QUANTILE_PROBS, "q").select(
        "probability", F.timestamp_micros(F.col("q")).alias("rated_at")
    )


def approx_user_activity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quantiles of lines per rater; the 1.0 quantile is the exact maximum."""
    per_user = load(spark, data_dir, "ratings").groupBy(KEY).agg(
        F.count(F.lit(1)).alias("lines")
    )
    q = per_user.agg(
        F.percentile_approx("lines", ACTIVITY_PROBS[:-1], 1000).alias("q"),
        F.max("lines").alias("mx"),
    ).select(F.concat(F.col("q"), F.array(F.col("mx"))).alias("q"))
    return _quantile_rows(q, ACTIVITY_PROBS, "q").select(
        "probability", F.col("q").cast("bigint").alias("lines")
    )


# DuckDB statements for tests.
RATING_POSITIONS_SQL = """
SELECT line_no, user_id, row_number() OVER (ORDER BY line_no) AS position,
       row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS user_position
FROM ratings
"""

RATING_SLICES_SQL = """
WITH p AS (SELECT *, row_number() OVER (ORDER BY line_no) AS position, count(*) OVER () AS n
           FROM ratings)
SELECT line_no, user_id, movie_id, rating, rated_at, position FROM p
WHERE position <= 20000 OR position > n - 20000
"""

RATINGS_KFOLD_SQL = """
WITH p AS (SELECT line_no, row_number() OVER (ORDER BY line_no) AS pos, count(*) OVER () AS n
           FROM ratings)
SELECT line_no, (((pos - 1) * 5) // n + 1)::INTEGER AS test_fold FROM p
"""

_HOLDOUT_SQL = """
WITH p AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY line_no) AS user_position
           FROM ratings),
e AS (SELECT line_no, row_number() OVER (ORDER BY line_no) AS epos FROM p
      WHERE user_position BETWEEN {start} AND {stop})
SELECT p.*, CASE WHEN e.epos <= 100000 THEN 'test' ELSE 'base' END AS set_name
FROM p LEFT JOIN e USING (line_no)
"""

RATINGS_HOLDOUT_SQL = f"""
SELECT line_no, user_id, user_position, set_name
FROM ({_HOLDOUT_SQL.format(start=1, stop=10)})
"""

RATINGS_HOLDOUT_SUITE_SQL = f"""
SELECT 'ua' AS split_name, line_no, user_id, user_position
FROM ({_HOLDOUT_SQL.format(start=1, stop=10)}) WHERE set_name = 'test'
UNION ALL
SELECT 'ub', line_no, user_id, user_position
FROM ({_HOLDOUT_SQL.format(start=11, stop=20)}) WHERE set_name = 'test'
"""

RATINGS_SPLIT_FILES_SQL = f"""
WITH f AS ({RATINGS_KFOLD_SQL}), r AS (SELECT ratings.*, f.test_fold FROM ratings JOIN f USING (line_no)),
ua AS ({_HOLDOUT_SQL.format(start=1, stop=10)}),
ub AS ({_HOLDOUT_SQL.format(start=11, stop=20)})
SELECT 'u' || k AS split_name, CASE WHEN test_fold = k THEN 'test' ELSE 'base' END AS set_name,
       line_no, user_id, movie_id, rating, rated_at
FROM r, range(1, 6) t(k)
UNION ALL SELECT 'ua', set_name, line_no, user_id, movie_id, rating, rated_at FROM ua
UNION ALL SELECT 'ub', set_name, line_no, user_id, movie_id, rating, rated_at FROM ub
"""

LATEST_RATING_PER_PAIR_SQL = """
SELECT user_id, movie_id, arg_max(rating, line_no) AS rating, arg_max(rated_at, line_no) AS rated_at,
       max(line_no) AS line_no
FROM ratings WHERE rating IS NOT NULL GROUP BY 1, 2
"""

VIEWER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id, date_trunc('month', rated_at)::DATE AS month FROM ratings),
c AS (SELECT *, min(month) OVER (PARTITION BY user_id) AS cohort FROM m),
v AS (SELECT cohort, count(DISTINCT user_id) AS viewers FROM c GROUP BY cohort)
SELECT cohort AS cohort_month, date_diff('month', cohort, month)::INTEGER AS months_after,
       any_value(viewers)::BIGINT AS viewers, count(*)::BIGINT AS active,
       count(*) / any_value(viewers)::DOUBLE AS retention
FROM c JOIN v USING (cohort) GROUP BY cohort, month
"""

RATING_HISTOGRAM_SQL = """
SELECT rating, count(*)::BIGINT AS lines, count(*) / sum(count(*)) OVER () AS share
FROM ratings GROUP BY rating
"""

VIEWER_RATING_STATS_SQL = """
SELECT user_id, count(*)::BIGINT AS lines, count(rating)::BIGINT AS rated, avg(rating) AS mean_rating,
       count(DISTINCT movie_id)::BIGINT AS movies, min(rated_at) AS first_rated_at,
       max(rated_at) AS last_rated_at
FROM ratings GROUP BY user_id
"""
