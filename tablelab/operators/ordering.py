"""Row positions, slices and dataset splits over ordered tables.

A log whose line order has meaning is ordered by an explicit, unique numeric column
(such as ``line_no``). Numbering its rows with ``row_number()`` over an unpartitioned
window would pull the whole table into one task, so positions are computed in ranges:

1. approximate quantiles of the order column give range boundaries, so that each range
   holds at most about ``rows_per_bucket`` rows and there are at least two ranges per
   core (one aggregate pass, a bounded list);
2. each row gets its range with a binary search (``Bucketizer``);
3. rows are counted per range (and per key, for positions within a key) and the counts
   are prefix-summed into offsets: a literal list with one entry per range, or a table
   with one row per (key, range) joined back;
4. the position is the offset plus ``row_number()`` within (key, range).

No task ever holds more than one range, even when one key owns a third of the rows,
because the ranges split hot keys too.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tablelab.session import checkpointed

DEFAULT_ROWS_PER_BUCKET = 2_000_000
MIN_ROWS_PER_BUCKET = 10_000
_BUCKET = "__range_bucket"
_OFFSET = "__range_offset"


@dataclass(frozen=True)
class Ranges:
    """Range boundaries over an order column, and the row count they were taken from."""

    column: str
    splits: tuple[float, ...]
    rows: int


def plan_ranges(
    df: DataFrame,
    order_col: str,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    relative_error: float | None = None,
) -> Ranges:
    """Count the rows and pick range boundaries over ``order_col`` (two small actions)."""
    n = df.count()
    # Enough ranges to bound each task, and at least two per core once the log is not tiny.
    parallel = df.sparkSession.sparkContext.defaultParallelism * 2
    buckets = max(1, math.ceil(n / rows_per_bucket), min(parallel, n // MIN_ROWS_PER_BUCKET))
    inner: list[float] = []
    if buckets > 1:
        probs = [i / buckets for i in range(1, buckets)]
        err = relative_error if relative_error is not None else min(0.001, 0.25 / buckets)
        qs = df.approxQuantile(order_col, probs, err)
        inner = sorted({float(q) for q in qs if q is not None})
    splits = (-math.inf, *inner, math.inf)
    return Ranges(order_col, splits, n)


def _with_bucket(df: DataFrame, ranges: Ranges) -> DataFrame:
    if len(ranges.splits) == 2:
        return df.withColumn(_BUCKET, F.lit(0))
    src = "__range_key"
    b = Bucketizer(
        splits=list(ranges.splits), inputCol=src, outputCol=_BUCKET, handleInvalid="keep"
    )
    out = b.transform(df.withColumn(src, F.col(ranges.column).cast("double")))
    return out.withColumn(_BUCKET, F.col(_BUCKET).cast("int")).drop(src)


def with_position(
    df: DataFrame,
    order_by: str | Sequence[str],
    partition_by: Sequence[str] = (),
    name: str = "position",
    ranges: Ranges | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Add a gap-free 1-based ``name`` column: the row's rank by ``order_by``.

    With ``partition_by`` the rank restarts within each key; a key's rows need not be
    adjacent. The first ``order_by`` column must be numeric; together the columns must be
    unique within a key for the numbering to be deterministic.
    """
    order = [order_by] if isinstance(order_by, str) else list(order_by)
    keys = list(partition_by)
    if ranges is None:
        ranges = plan_ranges(df, order[0], rows_per_bucket)
    elif ranges.column != order[0]:
        raise ValueError(f"ranges were planned over {ranges.column}, not {order[0]}")
    bucketed = _with_bucket(df, ranges)
    if not keys:
        # One count per range (a bounded list): their prefix sums become a literal array,
        # so the numbering itself is one shuffle by range and a window.
        sizes = {
            r[_BUCKET]: r["__n"]
            for r in bucketed.groupBy(_BUCKET).agg(F.count(F.lit(1)).alias("__n")).collect()
        }
        starts, total = [], 0
        for b in range(len(ranges.splits) - 1):
            starts.append(total)
            total += sizes.get(b, 0)
        offset = F.element_at(F.array(*[F.lit(x) for x in starts]), F.col(_BUCKET) + 1)
        within = Window.partitionBy(_BUCKET).orderBy(*order)
        return bucketed.withColumn(
            name, (offset + F.row_number().over(within)).cast("bigint")
        ).drop(_BUCKET)
    counts = bucketed.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    prefix = Window.partitionBy(*keys).orderBy(_BUCKET).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *keys, _BUCKET, F.coalesce(F.sum("__n").over(prefix), F.lit(0)).alias(_OFFSET)
    )
    joined = bucketed.join(offsets, on=[*keys, _BUCKET], how="inner")
    within = Window.partitionBy(*keys, _BUCKET).orderBy(*order)
    return joined.withColumn(
        name, (F.col(_OFFSET) + F.row_number().over(within)).cast("bigint")
    ).drop(_BUCKET, _OFFSET)


def with_rank(df: DataFrame, value: str, partition_by: Sequence[str], name: str = "rank") -> DataFrame:
    """Add ``name``: one more than the number of rows of the same key with a greater ``value``.

    ``value`` must be numeric. A large key is ranked in ranges of values, as positions are.
    """
    keys = list(partition_by)
    bucketed = _with_bucket(df, plan_ranges(df, value))
    greater = Window.partitionBy(*keys).orderBy(F.desc(_BUCKET)).rowsBetween(Window.unboundedPreceding, -1)
    counts = bucketed.groupBy(*keys, _BUCKET).agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(*keys, _BUCKET, F.coalesce(F.sum("__n").over(greater), F.lit(0)).alias(_OFFSET))
    within = Window.partitionBy(*keys, _BUCKET).orderBy(F.desc(value))
    return (
        bucketed.join(offsets, on=[*keys, _BUCKET])
        .withColumn(name, F.col(_OFFSET) + F.rank().over(within))
        .drop(_BUCKET, _OFFSET)
    )


def slice_rows(
    df: DataFrame,
    order_by: str,
    head: int,
    tail: int,
    name: str = "position",
    ranges: Ranges | None = None,
) -> DataFrame:
    """Rows among the first ``head`` or the last ``tail`` by ``order_by``, with positions."""
    ranges = ranges or plan_ranges(df, order_by)
    n = ranges.rows
    positioned = with_position(df, order_by, name=name, ranges=ranges)
    return positioned.where((F.col(name) <= head) | (F.col(name) > n - tail))


def kfold_assign(
    df: DataFrame,
    order_by: str,
    k: int = 5,
    name: str = "test_fold",
    ranges: Ranges | None = None,
    keep_position: str | None = None,
) -> DataFrame:
    """Assign each row to one of ``k`` contiguous test folds by its position.

    ``test_fold = floor((pos - 1) * k / n) + 1``: fold sizes differ by at most one and
    every fold is a block of consecutive rows. A row's base sets are all other folds.
    """
    ranges = ranges or plan_ranges(df, order_by)
    n = max(ranges.rows, 1)
    pos = keep_position or "__pos"
    positioned = with_position(df, order_by, name=pos, ranges=ranges)
    out = positioned.withColumn(
        name, (F.floor((F.col(pos) - 1) * F.lit(k) / F.lit(n)) + 1).cast("int")
    )
    return out if keep_position else out.drop(pos)


def first_rows_threshold(
    df: DataFrame, order_by: str, count: int, ranges: Ranges | None = None
):
    """The ``order_by`` value of the ``count``-th row of ``df``, or None if it has fewer.

    Rows whose value is at most the threshold are exactly the first ``count`` rows, when
    ``order_by`` is unique. Computed with range positions, so no task sorts everything.
    """
    ranges = ranges or plan_ranges(df, order_by)
    pos = "__threshold_pos"
    row = (
        with_position(df.select(order_by), order_by, name=pos, ranges=ranges)
        .where(F.col(pos) == count)
        .select(order_by)
        .first()
    )
    return None if row is None else row[0]


def _capped(eligible: Column, order_by: str, threshold) -> Column:
    return eligible if threshold is None else eligible & (F.col(order_by) <= F.lit(threshold))


def holdout_assign(
    df: DataFrame,
    key: str,
    order_by: str,
    start: int,
    stop: int,
    max_test: int = 0,
    name: str = "set_name",
    key_position: str = "user_position",
    ranges: Ranges | None = None,
    positioned: bool = False,
) -> DataFrame:
    """Mark rows ``test`` or ``base`` for a per-key holdout.

    A row is eligible when its 1-based position within its key (by ``order_by``) lies in
    ``[start, stop]``. Eligible rows are taken in ``order_by`` order and the first
    ``max_test`` become ``test``; ``max_test <= 0`` means no cap. All other rows are
    ``base``. Pass ``positioned=True`` when ``key_position`` is already present.
    """
    ranges = ranges or plan_ranges(df, order_by)
    if not positioned:
        df = with_position(df, order_by, [key], name=key_position, ranges=ranges)
    eligible = F.col(key_position).between(start, stop)
    threshold = None
    if max_test > 0:
        # The positions feed two jobs (the cap and the result); compute them once.
        df = checkpointed(df)
        threshold = first_rows_threshold(df.where(eligible), order_by, max_test, ranges)
    test = _capped(eligible, order_by, threshold)
    return df.withColumn(name, F.when(test, "test").otherwise("base"))


def holdout_tests(
    df: DataFrame,
    key: str,
    order_by: str,
    holdouts: Sequence[tuple[str, int, int]],
    max_test: int = 0,
    key_position: str = "user_position",
    split_col: str = "split_name",
    ranges: Ranges | None = None,
    positioned: bool = False,
) -> DataFrame:
    """Test rows of several named per-key holdouts, computed from one position pass.

    ``holdouts`` lists ``(name, start, stop)``; each holdout's cap is counted separately.
    Returns one row per (holdout, test row) with the input columns and ``key_position``.
    """
    ranges = ranges or plan_ranges(df, order_by)
    pos = df if positioned else with_position(df, order_by, [key], name=key_position, ranges=ranges)
    if max_test > 0:
        # The positions feed one cap job per holdout and the result; compute them once.
        pos = checkpointed(pos)
    parts = []
    for split_name, start, stop in holdouts:
        eligible = F.col(key_position).between(start, stop)
        threshold = None
        if max_test > 0:
            threshold = first_rows_threshold(pos.where(eligible), order_by, max_test, ranges)
        parts.append(
            pos.where(_capped(eligible, order_by, threshold)).withColumn(
                split_col, F.lit(split_name)
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
