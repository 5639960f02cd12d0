"""Film and rater jobs: per-movie statistics, genres decoded from flags with the genre
lookup list, release years, occupations and age bands, and the lookup lists themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablelab.functions.fields import INTEGER_PATTERN, trim_ws
from tablelab.operators.dictionaries import (
    build_positional_dictionary,
    invert_dictionary,
)
from tablelab.operators.summaries import value_counts
from tablelab.session import checkpointed
from tablelab.sources.tables import load


def _rated(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "ratings").where(F.col("rating").isNotNull())


def movie_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per rated movie: lines, readable ratings, mean rating, distinct raters and title."""
    stats = load(spark, data_dir, "ratings").groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("rating").alias("rated"),
        F.avg("rating").alias("mean_rating"),
        F.count_distinct("user_id").alias("raters"),
    )
    titles = load(spark, data_dir, "movies").select("movie_id", "title")
    return stats.join(titles, "movie_id", "left").select(
        "movie_id", "title", "lines", "rated", "mean_rating", "raters"
    )


def most_rated_movies(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` films with the most readable ratings, ties to the smaller id."""
    per_movie = _rated(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating")
    )
    top = checkpointed(per_movie.orderBy(F.desc("ratings"), F.asc("movie_id")).limit(k))
    movies = load(spark, data_dir, "movies").select("movie_id", "title")
    titles = movies.join(F.broadcast(top.select("movie_id")), "movie_id")
    w = Window.orderBy(F.desc("ratings"), F.asc("movie_id"))
    # At most k rows are broadcast, and reach the second join and the window.
    return top.join(F.broadcast(titles), "movie_id", "left").select(
        F.row_number().over(w).cast("int").alias("rank"),
        "movie_id", "title", "ratings", "mean_rating",
    )


# ---- lookup lists ---------------------------------------------------------------------


def code_list_lookups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name and code pairs of the genre list (``name|code``) and the occupation list
    (one name per line, coded by position among non-blank lines)."""
    lines = load(spark, data_dir, "code_lists").dropDuplicates(["list_name", "line_no"])
    nonblank = lines.where(trim_ws("line") != "")
    genre = nonblank.where(F.col("list_name") == "genre").select(
        "list_name",
        trim_ws(F.substring_index("line", "|", 1)).alias("name"),
        trim_ws(F.substring_index("line", "|", -1)).try_cast("int").alias("code"),
    )
    occ = nonblank.where(F.col("list_name") == "occupation")
    w = Window.partitionBy("list_name").orderBy("line_no")
    # A lookup list has tens of lines; it does not grow with the data.
    occ = occ.select(
        "list_name",
        trim_ws("line").alias("name"),
        (F.row_number().over(w) - 1).cast("int").alias("code"),
    )
    return genre.unionByName(occ)


def genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return code_list_lookups(spark, data_dir).where(F.col("list_name") == "genre").select(
        "code", F.col("name").alias("genre")
    )


def _movie_genre_codes(movies: DataFrame) -> DataFrame:
    """(movie_id, code) for every flag set to 1."""
    return movies.select("movie_id", F.posexplode("genre_flags").alias("code", "flag")).where(
        F.col("flag") == 1
    ).select("movie_id", F.col("code").cast("int").alias("code"))


def genre_movie_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per genre of the genre list; genres without films give 0."""
    flagged = _movie_genre_codes(load(spark, data_dir, "movies"))
    counts = flagged.groupBy("code").agg(F.count(F.lit(1)).alias("movies"))
    g = genres(spark, data_dir)
    return g.join(counts, "code", "left").select(
        "code", "genre", F.coalesce("movies", F.lit(0)).cast("bigint").alias("movies")
    )


def genre_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable ratings and mean rating per genre; a rating counts in each genre of its film.

    Ratings are first reduced to (movie, count, sum) so that the fan-out to genres works on
    one row per film rather than one per rating.
    """
    per_movie = _rated(spark, data_dir).groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    flagged = _movie_genre_codes(load(spark, data_dir, "movies"))
    joined = per_movie.join(flagged, "movie_id")
    per_genre = joined.groupBy("code").agg(
        F.sum("n").alias("ratings"), (F.sum("s") / F.sum("n")).alias("mean_rating")
    )
    return genres(spark, data_dir).join(per_genre, "code").select(
        "code", "genre", F.col("ratings").cast("bigint"), "mean_rating"
    )


def movie_release_year_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Films per release year, the integer after the last '-' of the release date."""
    tail = F.substring_index("release_date", "-", -1)
    dated = F.col("release_date").contains("-") & tail.rlike(INTEGER_PATTERN)
    year = F.when(dated, tail.try_cast("int"))
    return load(spark, data_dir, "movies").groupBy(year.alias("release_year")).agg(
        F.count(F.lit(1)).alias("movies")
    )


# ---- raters ---------------------------------------------------------------------------


def _norm_occupation(c="occupation"):
    return F.lower(trim_ws(c))


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters per occupation, ignoring case and surrounding spaces, most frequent first."""
    return value_counts(
        load(spark, data_dir, "viewers"), _norm_occupation(), name="occupation", sort=True
    )


def viewer_age_gender_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raters per ten-year age band and gender (trimmed, upper-cased)."""
    band = F.when(F.col("age") >= 1, (F.floor(F.col("age") / 10) * 10).cast("int"))
    gender = F.upper(trim_ws("gender"))
    return load(spark, data_dir, "viewers").groupBy(
        band.alias("age_band"), gender.alias("gender")
    ).agg(F.count(F.lit(1)).alias("viewers"))


def occupation_rating_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readable ratings, mean rating and distinct raters per rater occupation.

    Ratings are reduced per rater before the join, so the join works on one row per rater
    and a rater who owns a large share of the log costs one row.
    """
    per_user = _rated(spark, data_dir).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("s")
    )
    viewers = load(spark, data_dir, "viewers").select(
        "user_id", _norm_occupation().alias("occupation")
    )
    joined = per_user.join(viewers, "user_id")
    return joined.groupBy("occupation").agg(
        F.sum("n").cast("bigint").alias("ratings"),
        (F.sum("s") / F.sum("n")).alias("mean_rating"),
        F.count_distinct("user_id").alias("raters"),
    )


def _occupation_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = load(spark, data_dir, "code_lists").dropDuplicates(["list_name", "line_no"])
    return lines.where(F.col("list_name") == "occupation").select(
        "line_no", F.when(trim_ws("line") != "", trim_ws("line")).alias("value")
    )


def occupation_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value to code, the code being the 0-based line position; repeats keep the last."""
    return build_positional_dictionary(_occupation_lines(spark, data_dir), "value", "line_no")


def dictionary_inverse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Code back to value; the greatest value wins a shared code."""
    return invert_dictionary(occupation_dictionary(spark, data_dir)).select("code", "value")


def occupation_encode_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each rater's occupation, its dictionary code, and the code decoded back."""
    d = occupation_dictionary(spark, data_dir)
    lowered = d.groupBy(F.lower("value").alias("__k")).agg(F.max("code").alias("occupation_code"))
    inv = invert_dictionary(d).select(
        F.col("code").alias("__c"), F.col("value").alias("occupation_decoded")
    )
    viewers = load(spark, data_dir, "viewers").select("user_id", "occupation")
    # Both lookup tables are built from a lookup list of tens of lines.
    enc = viewers.join(
        F.broadcast(lowered), _norm_occupation() == F.col("__k"), "left"
    ).drop("__k")
    return enc.join(F.broadcast(inv), F.col("occupation_code") == F.col("__c"), "left").select(
        "user_id", "occupation", F.col("occupation_code").cast("int"), "occupation_decoded"
    )


# DuckDB statements for tests.
MOVIE_RATING_STATS_SQL = """
SELECT r.movie_id, m.title, count(*)::BIGINT AS lines, count(rating)::BIGINT AS rated,
       avg(rating) AS mean_rating, count(DISTINCT user_id)::BIGINT AS raters
FROM ratings r LEFT JOIN movies m USING (movie_id) GROUP BY r.movie_id, m.title
"""

MOST_RATED_MOVIES_SQL = """
WITH p AS (SELECT movie_id, count(*) AS ratings, avg(rating) AS mean_rating FROM ratings
           WHERE rating IS NOT NULL GROUP BY movie_id)
SELECT (row_number() OVER (ORDER BY ratings DESC, movie_id))::INTEGER AS rank, p.movie_id, m.title,
       ratings::BIGINT AS ratings, mean_rating
FROM p LEFT JOIN movies m USING (movie_id) ORDER BY ratings DESC, movie_id LIMIT 10
"""

_LOOKUPS_SQL = r"""
WITH l AS (SELECT DISTINCT ON (list_name, line_no) * FROM code_lists),
t AS (SELECT list_name, line_no, regexp_replace(line, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS tl
      FROM l)
"""

CODE_LIST_LOOKUPS_SQL = _LOOKUPS_SQL + r"""
SELECT list_name,
       regexp_replace(split_part(tl, '|', 1), '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS name,
       TRY_CAST(regexp_replace(string_split(tl, '|')[-1], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')
                AS INTEGER) AS code
FROM t WHERE list_name = 'genre' AND tl <> ''
UNION ALL
SELECT list_name, tl, (row_number() OVER (ORDER BY line_no) - 1)::INTEGER
FROM t WHERE list_name = 'occupation' AND tl <> ''
"""

GENRE_MOVIE_COUNTS_SQL = f"""
WITH g AS (SELECT code, name AS genre FROM ({CODE_LIST_LOOKUPS_SQL}) WHERE list_name = 'genre'),
f AS (SELECT movie_id, (i - 1)::INTEGER AS code FROM movies, range(1, len(genre_flags) + 1) t(i)
      WHERE genre_flags[i] = 1)
SELECT g.code, g.genre, count(f.movie_id)::BIGINT AS movies FROM g LEFT JOIN f USING (code)
GROUP BY g.code, g.genre
"""

GENRE_RATING_AVERAGES_SQL = f"""
WITH g AS (SELECT code, name AS genre FROM ({CODE_LIST_LOOKUPS_SQL}) WHERE list_name = 'genre'),
f AS (SELECT movie_id, (i - 1)::INTEGER AS code FROM movies, range(1, len(genre_flags) + 1) t(i)
      WHERE genre_flags[i] = 1)
SELECT g.code, g.genre, count(*)::BIGINT AS ratings, avg(r.rating) AS mean_rating
FROM ratings r JOIN f USING (movie_id) JOIN g USING (code) WHERE r.rating IS NOT NULL
GROUP BY g.code, g.genre
"""

MOVIE_RELEASE_YEAR_COUNTS_SQL = """
SELECT CASE WHEN contains(release_date, '-')
                 AND regexp_matches(string_split(release_date, '-')[-1], '^[+-]?[0-9]+$')
            THEN TRY_CAST(string_split(release_date, '-')[-1] AS INTEGER) END AS release_year,
       count(*)::BIGINT AS movies
FROM movies GROUP BY 1
"""

_TRIM = r"regexp_replace({c}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"

OCCUPATION_COUNTS_SQL = f"""
SELECT lower({_TRIM.format(c='occupation')}) AS occupation, count(*)::BIGINT AS count
FROM viewers GROUP BY 1
"""

VIEWER_AGE_GENDER_PROFILE_SQL = f"""
SELECT CASE WHEN age >= 1 THEN (floor(age / 10) * 10)::INTEGER END AS age_band,
       upper({_TRIM.format(c='gender')}) AS gender, count(*)::BIGINT AS viewers
FROM viewers GROUP BY 1, 2
"""

OCCUPATION_RATING_AVERAGES_SQL = f"""
SELECT lower({_TRIM.format(c='v.occupation')}) AS occupation, count(*)::BIGINT AS ratings,
       avg(r.rating) AS mean_rating, count(DISTINCT r.user_id)::BIGINT AS raters
FROM ratings r JOIN viewers v USING (user_id) WHERE r.rating IS NOT NULL GROUP BY 1
"""

OCCUPATION_DICTIONARY_SQL = f"""
WITH l AS (SELECT DISTINCT ON (list_name, line_no) * FROM code_lists WHERE list_name = 'occupation'),
p AS (SELECT {_TRIM.format(c='line')} AS value, row_number() OVER (ORDER BY line_no) - 1 AS code FROM l)
SELECT value, max(code)::INTEGER AS code FROM p WHERE value <> '' GROUP BY value
"""

DICTIONARY_INVERSE_SQL = f"""
SELECT code, max(value) AS value FROM ({OCCUPATION_DICTIONARY_SQL}) GROUP BY code
"""

OCCUPATION_ENCODE_DECODE_SQL = f"""
WITH d AS ({OCCUPATION_DICTIONARY_SQL}),
lo AS (SELECT lower(value) AS k, max(code) AS code FROM d GROUP BY 1),
inv AS (SELECT code, max(value) AS value FROM d GROUP BY code)
SELECT v.user_id, v.occupation, lo.code::INTEGER AS occupation_code, inv.value AS occupation_decoded
FROM viewers v LEFT JOIN lo ON lower({_TRIM.format(c='v.occupation')}) = lo.k
LEFT JOIN inv ON inv.code = lo.code
"""
