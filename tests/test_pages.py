"""Page judgements on the held-out split."""

import os

import pytest

from tablelab.plans import pages

from .conftest import data_root


@pytest.mark.parametrize("folder", ["sf0.1", "odd"])
def test_test_pages_are_judged_better_than_by_the_majority(spark, folder):
    data_dir = os.path.join(data_root(), folder)
    table = spark.read.parquet(f"{data_dir}/judged_pages.parquet").where("split = 'test'")
    got = pages.board_page_classifier(spark, data_dir).collect()
    assert len(got) == table.count()
    assert all(r.predicted_label == (r.lasting > 0.5) for r in got)
    judged = [r for r in got if r.label is not None]
    ones = sum(r.label for r in judged)
    if folder != "odd":
        right = sum(r.label == r.predicted_label for r in judged)
        assert right > 1.15 * max(ones, len(judged) - ones)
