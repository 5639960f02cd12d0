"""Exact shard sizes, gapless slots and uniform dealing."""

import random
from collections import Counter, defaultdict

import pytest
from tablelab.llm.shards import communication_matrix, draw_hypergeometric, shuffle_into_shards


@pytest.mark.parametrize("rows_per_block", [4_000_000, 7])
def test_every_row_gets_one_slot_of_a_shard_of_exact_size(spark, rows_per_block):
    table = spark.range(1000).selectExpr("id", "if(id % 3 = 0, null, 'x') as slot", "id as other")
    got = shuffle_into_shards(table, 24, ["id"], rows_per_block=rows_per_block)
    assert got.columns == ["id", "other", "shard", "slot"]
    slots = defaultdict(list)
    rows = got.collect()
    for r in rows:
        slots[r.shard].append(r.slot)
    assert sorted(r.id for r in rows) == list(range(1000))
    assert sorted(map(len, slots.values())) == [41] * 8 + [42] * 16
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    again = shuffle_into_shards(table.repartition(5), 24, ["id"], rows_per_block=rows_per_block)
    assert {tuple(r) for r in again.collect()} == {tuple(r) for r in rows}


def test_nulls_repeated_rows_and_an_empty_table(spark):
    table = spark.createDataFrame([(None,), (None,), (1,), (1,), (1,)], "id long")
    got = shuffle_into_shards(table, 2).collect()
    assert Counter(r.id for r in got) == {None: 2, 1: 3}
    assert sorted((r.shard, r.slot) for r in got) == [(0, 0), (0, 1), (0, 2), (1, 0), (1, 1)]
    assert shuffle_into_shards(table.limit(0), 3).count() == 0


def test_matrix_has_the_given_margins():
    blocks, shards = [0, 5, 1000, 7, 300], [328, 328, 328, 328]
    matrix = communication_matrix(blocks, shards, seed=3)
    assert [sum(row) for row in matrix] == blocks
    assert [sum(column) for column in zip(*matrix)] == shards


def test_draws_follow_the_hypergeometric_distribution():
    """Compared with drawing without replacement from a made-up urn."""
    rng, n = random.Random(5), 20_000
    urn = [1] * 6 + [0] * 9
    drawn = Counter(draw_hypergeometric(rng, 6, 15, 7) for _ in range(n))
    brute = Counter(sum(rng.sample(urn, 7)) for _ in range(n))
    for k in range(7):
        assert abs(drawn[k] - brute[k]) < 5 * (brute[k] + 10) ** 0.5 + 5
    big = draw_hypergeometric(rng, 10**10, 3 * 10**10, 4 * 10**6)
    assert abs(big - 4 * 10**6 / 3) < 10_000


def test_neighbours_in_the_input_are_scattered(spark):
    rows = shuffle_into_shards(spark.range(6000), 6).collect()
    order = [r.id for r in sorted(rows, key=lambda r: (r.shard, r.slot))]
    rising = sum(a < b for a, b in zip(order, order[1:]))
    assert abs(rising - 3000) < 150


def test_the_number_of_cores_does_not_matter(spark, monkeypatch):
    table = spark.range(500)
    rows = {tuple(r) for r in shuffle_into_shards(table, 7).collect()}
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 3)
    assert {tuple(r) for r in shuffle_into_shards(table, 7).collect()} == rows
