"""Film scores from the streamed log: any order of arrival, any batches, and restarts."""

import os
import random
from datetime import datetime

from tablelab.streaming.ratings import RATING_SCHEMA
from tablelab.streaming.scores import FILM_SCORES_SQL, film_scores_stream, rating_stream_film_scores

from .oracle import assert_same, duck


def test_stream_reaches_the_batch_result(spark, sf0001, tmp_path):
    work = str(tmp_path / "work")
    for _ in range(2):
        assert_same(rating_stream_film_scores(spark, sf0001, work), duck(sf0001), FILM_SCORES_SQL)


def test_order_of_arrival_and_restarts_do_not_matter(spark, tmp_path):
    """Made-up ratings in which raters often change their mind, some unreadable."""
    rng = random.Random(3)
    at = datetime(2024, 1, 1)
    rows = [
        (i, rng.randint(1, 6), rng.randint(1, 4), rng.choice([None, 1, 2, 3, 4, 5]), at) for i in range(200)
    ]
    newest = {}
    for line, user, film, rating, _ in rows:
        if rating is not None:
            newest[user, film] = (line, rating)
    want = {}
    for (_, film), (line, rating) in newest.items():
        raters, total, last = want.get(film, (0, 0, -1))
        want[film] = (raters + 1, total + rating, max(last, line))

    for run in range(2):
        rng.shuffle(rows)
        folder, work = str(tmp_path / f"log{run}"), str(tmp_path / f"work{run}")
        os.makedirs(folder)
        for start in range(0, 200, 50):
            part = spark.createDataFrame(rows[start : start + 50], RATING_SCHEMA).coalesce(1)
            part.write.mode("append").parquet(folder)
            stream = spark.readStream.schema(RATING_SCHEMA).parquet(folder)
            got = film_scores_stream(spark, stream, work)
        assert {r.movie_id: (r.raters, round(r.mean_rating * r.raters), r.last_line_no) for r in got.collect()} == want


def test_an_empty_stream_has_no_films(spark, tmp_path):
    folder = str(tmp_path / "log")
    spark.createDataFrame([], RATING_SCHEMA).write.parquet(folder)
    stream = spark.readStream.schema(RATING_SCHEMA).parquet(folder)
    assert film_scores_stream(spark, stream, str(tmp_path / "work")).count() == 0
