"""Character jobs over the show tables (``show_characters``, ``show_episodes``,
``show_places``), loaded as text the way a headed tab-separated file loads.

Place and episode references are text: ``origin`` and ``location`` hold a place id,
``unknown`` or nothing; ``episodes`` holds episode ids joined by commas, sometimes written
as ``[a, b]``. ``character_records`` parses them once and the other jobs reuse it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.fields import INTEGER_PATTERN, trim_ws
from tablelab.operators.dictionaries import index_strings
from tablelab.operators.summaries import profile_counts, value_counts
from tablelab.sources.tables import load_as_text


def _id(c):
    t = trim_ws(c)
    return F.when(t.rlike(INTEGER_PATTERN), t.try_cast("bigint"))


def episode_ids(c) -> F.Column:
    """The id list of an episodes text: brackets and spaces removed, split on commas,
    empty pieces dropped, each piece an integer; null stays null."""
    cleaned = F.regexp_replace(c, r"[\[\]\s]", "")
    pieces = F.filter(F.split(cleaned, ",", -1), lambda x: x != "")
    return F.when(
        F.col(c).isNotNull() if isinstance(c, str) else c.isNotNull(),
        F.transform(pieces, lambda x: x.try_cast("bigint")),
    )


def to_character_records(chars: DataFrame) -> DataFrame:
    return chars.select(
        F.col("id").try_cast("bigint").alias("id"),
        "name", "status", "species", "type", "gender",
        _id("origin").alias("origin"),
        _id("location").alias("location"),
        episode_ids("episodes").alias("episode_ids"),
        "note",
    )


def character_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed character rows with integer place ids and an episode id list."""
    return to_character_records(load_as_text(spark, data_dir, "show_characters"))


def species_ranking(spark: SparkSession, data_dir: str, show: bool = True) -> DataFrame:
    """Characters per species value as written, most frequent first.

    Loads all three tables as text and, with ``show``, prints the first rows of the
    episode and place tables, as a first look at a new dataset.
    """
    chars = load_as_text(spark, data_dir, "show_characters")
    episodes = load_as_text(spark, data_dir, "show_episodes")
    places = load_as_text(spark, data_dir, "show_places")
    if show:
        episodes.show(20, truncate=False)
        places.show(20, truncate=False)
    return value_counts(chars, "species", sort=True)


def season_cast_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per season: episodes, first and last air date, characters and how many are new.

    Episodes whose code has no season form a season of their own, taken as the latest.
    """
    code = F.regexp_extract("episode", r"^S([0-9]+)E[0-9]+\z", 1)
    episodes = load_as_text(spark, data_dir, "show_episodes").select(
        _id("id").alias("episode_id"),
        code.try_cast("int").alias("season"),
        F.try_to_timestamp("air_date", F.lit("MMMM d, yyyy")).cast("date").alias("aired"),
    )
    seasons = episodes.groupBy("season").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.min("aired").alias("first_air_date"),
        F.max("aired").alias("last_air_date"),
    )
    listed = load_as_text(spark, data_dir, "show_characters").select(
        "id", F.explode(F.array_distinct(episode_ids("episodes"))).alias("episode_id")
    )
    # The place of a season; one without a number comes last.
    place = F.coalesce(F.col("season").cast("bigint"), F.lit(1 << 62)).alias("place")
    seen = listed.join(episodes.select("episode_id", place), "episode_id").groupBy("id").agg(
        F.collect_set("place").alias("places")
    )
    cast = seen.select(F.explode("places").alias("place"), F.array_min("places").alias("debut")).groupBy("place").agg(
        F.count(F.lit(1)).alias("characters"), F.count_if(F.col("place") == F.col("debut")).alias("debuts")
    )
    return seasons.withColumn("place", place).join(cast, "place", "left").select(
        "season", "episodes", "first_air_date", "last_air_date",
        F.coalesce("characters", F.lit(0)).cast("bigint").alias("characters"),
        F.coalesce("debuts", F.lit(0)).cast("bigint").alias("debuts"),
    )


def character_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of status, gender and species in one pass."""
    return profile_counts(
        load_as_text(spark, data_dir, "show_characters"), ["status", "gender", "species"]
    )


def species_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Species codes by descending frequency (ties by value), from a string indexer."""
    chars = load_as_text(spark, data_dir, "show_characters").select("id", "species")
    return index_strings(chars, "species", "species_index").select(
        "id", "species", "species_index"
    )


def species_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Characters per dimension of their current location and per normalised species.

    Characters are first counted per (location, species), so the join with places works
    on one row per pair however many characters share a location.
    """
    recs = character_records(spark, data_dir)
    per_loc = recs.groupBy(
        "location", F.lower(trim_ws("species")).alias("species")
    ).agg(F.count(F.lit(1)).alias("n"))
    places = load_as_text(spark, data_dir, "show_places").select(
        _id("id").alias("location"), "dimension"
    ).where(F.col("location").isNotNull())
    joined = per_loc.join(places, "location", "left")
    return joined.groupBy("dimension", "species").agg(F.sum("n").cast("bigint").alias("characters"))


def character_reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """References to places or episodes that do not exist, one row per distinct bad id."""
    recs = character_records(spark, data_dir)
    place_refs = recs.select(
        "id",
        F.explode(
            F.array(
                F.struct(F.lit("origin").alias("column_name"), F.col("origin").alias("bad_id")),
                F.struct(F.lit("location").alias("column_name"), F.col("location").alias("bad_id")),
            )
        ).alias("r"),
    ).select("id", "r.*").where(F.col("bad_id").isNotNull())
    episode_refs = recs.select(
        "id", F.lit("episodes").alias("column_name"), F.explode("episode_ids").alias("bad_id")
    ).where(F.col("bad_id").isNotNull())
    places = load_as_text(spark, data_dir, "show_places").select(_id("id").alias("bad_id"))
    episodes = load_as_text(spark, data_dir, "show_episodes").select(_id("id").alias("bad_id"))
    bad_places = place_refs.join(places, "bad_id", "left_anti")
    bad_episodes = episode_refs.join(episodes, "bad_id", "left_anti")
    return bad_places.unionByName(bad_episodes).select("id", "column_name", "bad_id").distinct()


def episode_character_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct characters listing each episode; episodes listed by nobody give 0."""
    recs = character_records(spark, data_dir)
    listed = recs.select("id", F.explode("episode_ids").alias("episode_id")).where(
        F.col("episode_id").isNotNull()
    )
    per_episode = listed.groupBy("episode_id").agg(F.count_distinct("id").alias("characters"))
    episodes = load_as_text(spark, data_dir, "show_episodes").select(
        _id("id").alias("episode_id"), "name", "episode"
    )
    return episodes.join(per_episode, "episode_id", "left").select(
        F.col("episode_id").alias("id"), "name", "episode",
        F.coalesce("characters", F.lit(0)).cast("bigint").alias("characters"),
    )


# DuckDB statements for tests.
_TRIM = r"regexp_replace({c}, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')"
_ID = (
    "CASE WHEN regexp_matches(" + _TRIM + ", '^[+-]?[0-9]+$') THEN TRY_CAST(" + _TRIM
    + " AS BIGINT) END"
)

CHARACTER_RECORDS_SQL = f"""
SELECT TRY_CAST(id AS BIGINT) AS id, name, status, species, type, gender,
       {_ID.format(c='origin')} AS origin, {_ID.format(c='location')} AS location,
       CASE WHEN episodes IS NOT NULL THEN
         list_transform(list_filter(string_split(regexp_replace(episodes, '[\\[\\]\\s]', '', 'g'), ','),
                                    lambda x: x <> ''), lambda x: TRY_CAST(x AS BIGINT)) END AS episode_ids,
       note
FROM show_characters
"""

SPECIES_RANKING_SQL = "SELECT species, count(*)::BIGINT AS count FROM show_characters GROUP BY 1"

CHARACTER_PROFILE_COUNTS_SQL = """
SELECT column_name, value, count(*)::BIGINT AS count FROM (
  SELECT 'status' AS column_name, status AS value FROM show_characters UNION ALL
  SELECT 'gender', gender FROM show_characters UNION ALL
  SELECT 'species', species FROM show_characters) GROUP BY 1, 2
"""

SPECIES_INDEX_SQL = """
WITH c AS (SELECT species, count(*) AS n FROM show_characters WHERE species IS NOT NULL GROUP BY 1),
r AS (SELECT species, (row_number() OVER (ORDER BY n DESC, species) - 1)::DOUBLE AS code FROM c)
SELECT s.id, s.species, r.code AS species_index FROM show_characters s LEFT JOIN r USING (species)
"""

SPECIES_BY_DIMENSION_SQL = f"""
WITH r AS ({CHARACTER_RECORDS_SQL}),
p AS (SELECT {_ID.format(c='id')} AS pid, dimension FROM show_places)
SELECT p.dimension, lower({_TRIM.format(c='r.species')}) AS species, count(*)::BIGINT AS characters
FROM r LEFT JOIN p ON r.location = p.pid GROUP BY 1, 2
"""

CHARACTER_REFERENCE_CHECK_SQL = f"""
WITH r AS ({CHARACTER_RECORDS_SQL}),
p AS (SELECT {_ID.format(c='id')} AS pid FROM show_places),
e AS (SELECT {_ID.format(c='id')} AS eid FROM show_episodes),
refs AS (
  SELECT id, 'origin' AS column_name, origin AS bad_id FROM r WHERE origin IS NOT NULL
    AND origin NOT IN (SELECT pid FROM p WHERE pid IS NOT NULL)
  UNION ALL
  SELECT id, 'location', location FROM r WHERE location IS NOT NULL
    AND location NOT IN (SELECT pid FROM p WHERE pid IS NOT NULL)
  UNION ALL
  SELECT id, 'episodes', x FROM (SELECT id, unnest(episode_ids) AS x FROM r)
  WHERE x IS NOT NULL AND x NOT IN (SELECT eid FROM e WHERE eid IS NOT NULL)
)
SELECT DISTINCT id, column_name, bad_id FROM refs
"""

EPISODE_CHARACTER_COUNTS_SQL = f"""
WITH r AS ({CHARACTER_RECORDS_SQL}),
l AS (SELECT DISTINCT id, eid FROM (SELECT id, unnest(episode_ids) AS eid FROM r)),
c AS (SELECT eid, count(DISTINCT id) AS n FROM l WHERE eid IS NOT NULL GROUP BY eid)
SELECT {_ID.format(c='e.id')} AS id, e.name, e.episode, coalesce(c.n, 0)::BIGINT AS characters
FROM show_episodes e LEFT JOIN c ON c.eid = {_ID.format(c='e.id')}
"""
