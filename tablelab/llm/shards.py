"""A uniform shuffle of a table into shards of exact size.

The rows are dealt from source blocks to shards by a communication matrix: entry (b, s) says
how many rows of block b go to shard s. Drawing the matrix from the multivariate
hypergeometric distribution and permuting the rows of each block makes every assignment of
rows to shards of the given sizes equally likely. After the exchange the rows of each shard
are permuted again, in cells that bound the work of a task.

Only row counts reach the driver: one number per block, and the matrix of blocks by shards.
All random keys are hashes of the row and a seed, so a task that runs again deals alike.
"""

from __future__ import annotations

import json
import math
import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Blocks at least, so that many tasks work on small tables too. The shuffle depends on it.
MIN_BLOCKS = 64
#: Rows that one task permutes; more rows give more blocks and cells.
ROWS_PER_BLOCK = 4_000_000


def draw_hypergeometric(rng: random.Random, marked: int, total: int, drawn: int) -> int:
    """How many of ``drawn`` rows, taken from ``total`` without replacement, are marked.

    Inverts the distribution outwards from its mode, so the work is a few standard
    deviations however many rows there are.
    """
    low, high = max(0, drawn - (total - marked)), min(marked, drawn)
    if low == high:
        return low
    mode = min(high, max(low, (drawn + 1) * (marked + 1) // (total + 2)))

    def log_choose(n: int, k: int) -> float:
        return math.lgamma(n + 1) - math.lgamma(k + 1) - math.lgamma(n - k + 1)

    at_mode = math.exp(
        log_choose(marked, mode)
        + log_choose(total - marked, drawn - mode)
        - log_choose(total, drawn)
    )
    left = rng.random() - at_mode
    below = above = mode
    p_below = p_above = at_mode
    while left > 0 and (below > low or above < high):
        if above < high:
            p_above *= (marked - above) * (drawn - above)
            above += 1
            p_above /= above * (total - marked - drawn + above)
            left -= p_above
            if left <= 0:
                return above
        if below > low:
            p_below *= below * (total - marked - drawn + below)
            below -= 1
            p_below /= (marked - below) * (drawn - below)
            left -= p_below
            if left <= 0:
                return below
    return mode


def communication_matrix(blocks: list[int], shards: list[int], seed: int) -> list[list[int]]:
    """Rows from each block to each shard: row sums are ``blocks``, column sums ``shards``."""
    rng = random.Random(seed)
    room, matrix = list(shards), []
    for rows in blocks:
        row, total = [], sum(room)
        for s, free in enumerate(room):
            taken = draw_hypergeometric(rng, free, total, rows)
            total, rows = total - free, rows - taken
            room[s] -= taken
            row.append(taken)
        matrix.append(row)
    return matrix


def shuffle_into_shards(
    table: DataFrame,
    shards: int,
    key: list[str] | None = None,
    seed: int = 1,
    rows_per_block: int = ROWS_PER_BLOCK,
) -> DataFrame:
    """``table`` with ``shard`` (from 0) and ``slot`` (gapless from 0 within its shard).

    Shard sizes differ by at most one row. ``key`` names columns that tell rows apart (all
    columns when not given); rows equal in them are interchangeable. Nulls are values like
    any other, columns already named ``shard`` or ``slot`` are replaced, and an empty table
    gives an empty result.
    """
    table = table.drop("shard", "slot")
    key = key or table.columns
    data = F.struct(*[F.col(c) for c in table.columns]).alias("data")
    n_blocks = max(MIN_BLOCKS, math.ceil(table.count() / rows_per_block))
    drawn = table.select(
        data,
        F.pmod(F.xxhash64(F.lit(seed), *key), F.lit(n_blocks)).cast("int").alias("block"),
        F.xxhash64(F.lit(seed + 1), *key).alias("first"),
        F.xxhash64(F.lit(seed + 2), *key).alias("second"),
    )
    counts = {r["block"]: r["count"] for r in drawn.groupBy("block").count().collect()}
    blocks = [counts.get(b, 0) for b in range(n_blocks)]
    rows = sum(blocks)
    sizes = [rows // shards + (s < rows % shards) for s in range(shards)]
    ends = []
    for row in communication_matrix(blocks, sizes, seed):
        total = 0
        ends.append([total := total + n for n in row])

    # The matrix is a constant of the plan: the ends of each block's shares, shard by shard.
    shares = F.from_json(F.lit(json.dumps(ends)), "array<array<bigint>>")
    cells = 1 << max(0, math.ceil(math.log2(max(1, rows / shards / rows_per_block))))
    dealt = drawn.withColumn(
        "rank", F.row_number().over(Window.partitionBy("block").orderBy("first", "second"))
    ).select(
        "data",
        "second",
        F.size(
            F.filter(F.element_at(shares, F.col("block") + 1), lambda end: end < F.col("rank"))
        ).alias("shard"),
        F.pmod("second", F.lit(cells)).cast("int").alias("cell"),
    )
    before = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy("shard", "cell")
        .count()
        .select("shard", "cell", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("start"))
    )
    within = Window.partitionBy("shard", "cell").orderBy("second")
    return dealt.join(starts, ["shard", "cell"]).select(
        "data.*", "shard", (F.col("start") + F.row_number().over(within) - 1).alias("slot")
    )
