"""Removing passages that also stand in an earlier document.

Every run of ``window`` words is compared with those of all other documents, in steps that
each leave less to move:

1. Each window is represented by the smallest hash among its short word runs. Equal windows
   have equal representatives, and neighbouring windows mostly share one, so a document has
   few. Count-min counters of the representatives, counted in every partition and merged,
   overestimate how often a window occurs: what they call unique is unique.
2. A second pass cuts the documents into segments, neighbouring windows that share a
   representative, and leaves out those that are unique by the counters. A segment that
   stands as a whole in an earlier document is settled, however many copies there are.
3. Windows can be equal only within one representative. Where different segments share one,
   their windows are grouped exactly, by 128-bit hashes.

No window that occurs twice is lost on the way. The counters take a fixed room; a corpus
that fills them sends more segments to the second step, with the same result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tablelab.operators.skew import join_groups
from tablelab.llm.stored import collect_bits, has_bit, stored
from tablelab.llm.words import split_words, text_numbers, text_slices

#: Words in the runs whose smallest hash represents a window.
GRAM = 20
#: Rows of counters. A row has 2 ** COUNTER_BITS of them, each found by as many bits of a hash.
SKETCH_ROWS = 2
COUNTER_BITS = 28
_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def word_hashes(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Two independent 64-bit hashes of every word."""
    if not len(words):
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    encoded = words.dictionary_encode()
    digests = b"".join(map(xxhash.xxh3_128_digest, encoded.dictionary.cast(pa.binary()).to_pylist()))
    pairs = np.frombuffer(digests, np.uint64).reshape(-1, 2)[encoded.indices.to_numpy()]
    return pairs[:, 0].copy(), pairs[:, 1].copy()


def run_hashes(hashes: np.ndarray, width: int, multiplier: int) -> np.ndarray:
    """A hash of each run of ``width`` words, built from runs of powers of two."""
    whole, size, block, step = None, 0, hashes, 1
    count = max(0, len(hashes) - width + 1)
    while size < width:
        if width & step:
            part = block[size : size + count]
            power = np.uint64(pow(multiplier, step, 1 << 64))
            whole = part if whole is None else whole[:count] * power + part
            size += step
        power = np.uint64(pow(multiplier, step, 1 << 64))
        block = block[: max(0, len(block) - step)] * power + block[step:]
        step *= 2
    return whole


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values."""
    step = 1
    while 2 * step <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    rest = width - step
    return np.minimum(values[: len(values) - rest], values[rest:])


def window_hashes(words: pa.Array, starts: np.ndarray, window: int):
    """The representative and the 128-bit hash of each window, and where windows are whole.

    Position i is the window that begins at word i. The last array has the positions whose
    window lies in one text.
    """
    first, second = word_hashes(words)
    if len(words) < window:
        empty = np.empty(0, np.uint64)
        return empty, empty, empty, np.empty(0, np.int64)
    left = starts[1:][text_numbers(starts)] - np.arange(len(words))
    gram = min(GRAM, window)
    grams = run_hashes(first, gram, _MULTIPLIERS[0])
    return (
        sliding_minimum(grams, window - gram + 1),
        run_hashes(first, window, _MULTIPLIERS[0]),
        run_hashes(second, window, _MULTIPLIERS[1]),
        np.flatnonzero(left >= window),
    )


def _counter(low: np.ndarray, row: int) -> np.ndarray:
    return (low >> np.uint64(row * COUNTER_BITS)) & np.uint64((1 << COUNTER_BITS) - 1)


def _repeated_counters(texts: DataFrame, window: int, kind: str) -> list[np.ndarray]:
    """For each row of counters, a bit map of those that counted more than one segment."""
    lows = stored(_segments(texts, window, kind).select("low"))
    maps = []
    for row in range(SKETCH_ROWS):
        shifted = F.shiftrightunsigned("low", row * COUNTER_BITS)
        counter = shifted.bitwiseAND(F.lit((1 << COUNTER_BITS) - 1)).alias("counter")
        counted = lows.groupBy(counter).count().where("count > 1").select("counter")
        maps.append(collect_bits(counted, COUNTER_BITS))
    return maps


def _segments(
    texts: DataFrame, window: int, kind: str, repeated: list[np.ndarray] | None = None
) -> DataFrame:
    """One row per segment: its first window, number of windows, representative and hash.

    ``repeated`` has a bit map for each row of counters; segments with a representative that
    a map lacks are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, starts = split_words(part["text"])
            low, one, two, inside = window_hashes(words, starts, window)
            if not len(inside):
                continue
            opens = np.ones(len(inside), dtype=bool)
            opens[1:] = (np.diff(inside) > 1) | (np.diff(low[inside]) != 0)
            # A segment has no more windows than words in a window: its ends cover it.
            run = np.flatnonzero(opens)
            age = np.arange(len(inside)) - np.repeat(run, np.diff(np.append(run, len(inside))))
            at = np.flatnonzero(age % window == 0)
            count = np.diff(np.append(at, len(inside)))
            for row, counters in enumerate(repeated or ()):
                again = has_bit(counters, _counter(low[inside[at]], row))
                at, count = at[again], count[again]
            first, last = inside[at], inside[at + count - 1]
            text = np.searchsorted(starts, first, side="right") - 1
            hashes = [
                (h[first] * np.uint64(m) + h[last]) * np.uint64(m) + count.astype(np.uint64)
                for h, m in ((one, _MULTIPLIERS[1]), (two, _MULTIPLIERS[0]))
            ]
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"].take(pa.array(text)),
                    pa.array((first - starts[text]).astype(np.int32)),
                    pa.array(count.astype(np.int32)),
                    *(pa.array(h.view(np.int64)) for h in (low[first], *hashes)),
                ],
                ["id", "start", "windows", "low", "one", "two"],
            )

    return texts.mapInArrow(
        cut, f"id {kind}, start int, windows int, low bigint, one bigint, two bigint"
    )


def _windows(suspects: DataFrame, window: int, kind: str) -> DataFrame:
    """One row per window of the suspected segments of each text."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, starts = split_words(part["text"])
            _, one, two, inside = window_hashes(words, starts, window)
            at, text = _marked(part["spans"], starts)
            keep = np.isin(at, inside)
            at, text = at[keep], text[keep]
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"].take(pa.array(text)),
                    pa.array((at - starts[text]).astype(np.int32)),
                    pa.array(one[at].view(np.int64)),
                    pa.array(two[at].view(np.int64)),
                ],
                ["id", "start", "one", "two"],
            )

    return suspects.mapInArrow(cut, f"id {kind}, start int, one bigint, two bigint")


def _marked(spans: pa.Array, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The positions that ``spans`` cover, each once, and the text of each.

    A span is (first position << 32) + length, with positions counted from the text's start.
    """
    sizes = pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False)
    packed = spans.flatten().to_numpy()
    text = np.repeat(np.arange(len(sizes)), sizes)
    first = np.minimum(starts[text] + (packed >> 32), starts[text + 1])
    last = np.minimum(first + (packed & 0xFFFFFFFF), starts[text + 1])
    steps = np.zeros(int(starts[-1]) + 1, dtype=np.int64)
    np.add.at(steps, first, 1)
    np.add.at(steps, last, -1)
    at = np.flatnonzero(np.cumsum(steps)[:-1])
    return at, np.searchsorted(starts, at, side="right") - 1


def _spans(rows: DataFrame, length: str) -> DataFrame:
    packed = F.shiftleft(F.col("start").cast("bigint"), 32) + F.expr(length)
    return rows.groupBy("id").agg(F.collect_list(packed).alias("spans"))


def remove_repeated_passages(
    documents: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Every document without the passages that a document with a smaller id has too.

    A word goes if some ``window`` consecutive words that cover it also stand in a document
    with a smaller id; documents are compared as they came, not as they are left. Returns
    one row per input row: ``id_col``, ``n_words``, ``n_removed`` and ``kept_text``, the words
    that stay joined by single spaces.

    Null texts, and texts of fewer than ``window`` words, lose nothing. Rows with a null id
    neither lose words nor cause others to; rows that share an id must have the same text.
    An empty table gives an empty result, and other columns are ignored.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    named = texts.where("id is not null")
    suspects = _segments(named, window, kind, _repeated_counters(named, window, kind))

    def repeats(rows: DataFrame, how: str) -> DataFrame:
        """``rows`` joined to ``earliest``, the first of several documents with their hashes."""
        several = rows.groupBy("one", "two").agg(F.min("id").alias("earliest"), F.max("id").alias("latest"))
        several = several.where("earliest < latest").drop("latest")
        return join_groups(rows, several, ["one", "two"], how)

    again = F.coalesce(F.col("earliest") < F.col("id"), F.lit(False)).alias("again")
    segments = stored(
        repeats(stored(suspects), "left").select("id", "start", "windows", "low", "one", again)
    )
    first = segments.where("not again")
    contested = first.groupBy("low").agg(F.min("one").alias("a"), F.max("one").alias("b")).where("a < b")
    unsettled = _spans(join_groups(first, contested.select("low"), ["low"], "left_semi"), "windows")
    windows = repeats(_windows(texts.join(unsettled, "id"), window, kind), "inner")
    repeated = (
        windows.where("earliest < id")
        .select("id", "start", F.lit(1).alias("windows"))
        .union(segments.where("again").select("id", "start", "windows"))
    )

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, starts = split_words(part["text"])
            gone, text = _marked(part["spans"], starts)
            stays = np.ones(len(words), dtype=bool)
            stays[gone] = False
            before = np.concatenate(([0], np.cumsum(stays)))[starts].astype(np.int32)
            kept = pa.ListArray.from_arrays(pa.array(before), words.filter(pa.array(stays)))
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"],
                    pa.array(np.diff(starts)),
                    pa.array(np.bincount(text, minlength=part.num_rows)),
                    pc.binary_join(kept, " "),
                ],
                ["id", "n_words", "n_removed", "kept_text"],
            )

    return (
        texts.join(_spans(repeated, f"windows + {window - 1}"), "id", "left")
        .mapInArrow(remove, f"id {kind}, n_words bigint, n_removed bigint, kept_text string")
        .withColumnRenamed("id", id_col)
    )
