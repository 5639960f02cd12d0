"""The season report on made-up episodes and characters."""

from datetime import date

from tablelab.plans.characters import season_cast_report
from tablelab.session import run_dir


def test_seasons_count_characters_once_and_debuts_in_the_first(spark):
    data = run_dir(spark, "show")
    episodes = [("1", "a", "March 3, 2019", "S01E01"), ("2", "b", "no date", "S01E02"),
                ("3", "c", "May 1, 2020", "S02E01"), ("4", "d", None, "special"), ("5", "e", "June 31, 2020", "S03E01")]
    characters = [("1", "1,2,2"), ("2", "[3, 1]"), ("3", "4"), ("4", "4,3,99"), ("5", None), ("6", "99")]
    spark.createDataFrame(episodes, "id string, name string, air_date string, episode string").write.parquet(
        f"{data}/show_episodes.parquet")
    spark.createDataFrame(characters, "id string, episodes string").write.parquet(f"{data}/show_characters.parquet")
    got = {r.season: tuple(r)[1:] for r in season_cast_report(spark, data).collect()}
    assert got == {
        1: (2, date(2019, 3, 3), date(2019, 3, 3), 2, 2),
        2: (1, date(2020, 5, 1), date(2020, 5, 1), 2, 1),
        3: (1, None, None, 0, 0),
        None: (1, None, None, 2, 1),
    }
