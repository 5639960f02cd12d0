"""Phrases whose words belong together, counted with weighted acyclic automata.

1. Every task reads its texts as n-grams: at each word, that word and those that follow it in
   the same piece. It sorts them and builds an automaton from them one after another: an
   n-gram adds arcs for those words only that it doesn't share with the one before, and has
   its count as weight. A phrase occurs as often as the weights under its path add up to, so
   the longest n-grams count all shorter phrases too.
2. The automata of all tasks are cut at the same prefixes, chosen so that each range has about
   equally many n-grams however common a word is. Ranges are united, equal paths adding their
   weights, and give the phrases that are frequent. Those on the edge of a range may go on in
   the next and are added up after that.
3. Cutting a phrase composes it of two shorter paths. As these occur at least as often, their
   counts are among the frequent phrases and are joined from there.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tablelab.llm.stored import stored
from tablelab.llm.words import text_slices
from tablelab.operators.skew import join_groups

#: Words that a task gathers before it builds an automaton.
BLOCK_WORDS = 1_000_000
#: N-grams of all automata that are united in one range, on average.
RANGE_SIZE = 1_500_000
#: Where ranges begin is chosen from texts of so many bytes, or this share of all if that is more,
#: and from one in so many of their n-grams.
SAMPLE_BYTES, SAMPLE_SHARE = 16 << 20, 0.001
PROBE_STEP = 1024
#: The group of texts whose group is null.
NO_GROUP = "und"
#: Bytes that end a word, and those that end a piece as well.
_BLANKS, _STOPS = b" \t", b".,;:!?\n\v\f\r"
_KINDS = np.zeros(256, np.uint8)
_KINDS[list(_BLANKS)], _KINDS[list(_STOPS)] = 1, 2
_COLUMNS = ["words", "shared", "labels", "repeated", "weights"]


def piece_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """All words of ``texts`` with A to Z in lower case, the text of each, and its piece."""
    texts = pc.ascii_lower(pc.fill_null(texts, ""))
    offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    kinds = _KINDS[data]
    inside = kinds == 0
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    begins = offsets[:-1][offsets[:-1] < len(data)]
    opens[begins] = inside[begins]
    at = np.flatnonzero(opens)
    before = np.concatenate(([0], np.cumsum(inside, dtype=np.int32))).astype(np.int32)
    ends = np.append(before[at], before[-1]).astype(np.int32)
    words = pa.Array.from_buffers(
        pa.binary(), len(at), [None, pa.py_buffer(ends), pa.py_buffer(data[inside])]
    )
    text = np.searchsorted(offsets, at, side="right") - 1
    return words, text, np.cumsum(kinds == 2, dtype=np.int32)[at] + text


def _ranked(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The distinct ``words`` in byte order, and for each word its position there, from 1."""
    encoded = words.dictionary_encode()
    order = pc.array_sort_indices(encoded.dictionary)
    rank = np.empty(len(order), np.int32)
    rank[order.to_numpy()] = np.arange(1, len(order) + 1)
    return encoded.dictionary.take(order), rank[encoded.indices.to_numpy(zero_copy_only=False)]


def _dense(keys: np.ndarray) -> np.ndarray:
    """The position of each key among the distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = np.cumsum(np.append(False, ordered[1:] != ordered[:-1]))
    return ranks


def add_up(grams: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows of ``grams`` in order, and the sum of weights of each.

    A row has word numbers from 1 and ends with zeros if it is short.
    """
    keys, width = np.zeros(len(grams), np.int64), int(grams.max(initial=0)).bit_length()
    used = 0
    for column in grams.T:
        if used + width > 63:
            keys = _dense(keys)
            used = len(keys).bit_length()
        keys = keys << width | column
        used += width
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return grams[order[starts]], np.add.reduceat(weights[order], starts)


def build_automaton(words: pa.Array, grams: np.ndarray, weights: np.ndarray) -> list:
    """The automaton of sorted ``grams``, as the values of its columns.

    Each n-gram shares some leading words with the one before and adds an arc for every other.
    Weights are listed for the n-grams that occur more than once.
    """
    same = np.logical_and.accumulate(grams[1:] == grams[:-1], axis=1).sum(axis=1)
    shared = np.append(0, same).astype(np.uint8)
    labels = grams[np.arange(grams.shape[1]) >= shared[:, None]]
    used = np.zeros(len(words) + 1, bool)
    used[labels] = True
    used[0] = False
    repeated = np.flatnonzero(weights > 1)
    return [
        b"\n".join(words.filter(pa.array(used[1:])).to_pylist()),
        shared.tobytes(),
        (np.cumsum(used, dtype=np.uint32) * used)[labels].tobytes(),
        repeated.astype(np.uint32).tobytes(),
        weights[repeated].tobytes(),
    ]


def read_automaton(row: dict, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams and weights of an automaton."""
    shared = np.frombuffer(row["shared"], np.uint8)
    labels = np.frombuffer(row["labels"], np.uint32)
    grams = np.empty((len(shared), length), np.int32)
    firsts = np.cumsum(length - shared.astype(np.int64)) - length
    for k in range(length):
        # A shared word is that of the last n-gram which brought a word of its own there.
        own = np.maximum.accumulate(np.where(shared <= k, np.arange(len(shared)), 0))
        grams[:, k] = labels[firsts[own] + k]
    weights = np.ones(len(shared), np.int64)
    weights[np.frombuffer(row["repeated"], np.uint32)] = np.frombuffer(row["weights"], np.int64)
    return grams, weights


def _sorted_grams(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
    """For each block of words and group: the group, all words, its sorted n-grams and their counts."""

    def blocks(parts: list) -> Iterator[tuple[str, pa.Array, np.ndarray, np.ndarray]]:
        names, words, pieces = zip(*parts)
        groups, group = _ranked(pa.concat_arrays(names))
        words, rank = _ranked(pa.concat_arrays(words))
        piece = np.concatenate(pieces)
        for start in range(0, len(rank), BLOCK_WORDS):
            here = slice(start, start + BLOCK_WORDS)
            grams = np.zeros((len(rank[here]), length), np.int32)
            for k in range(length):
                ahead = slice(start + k, start + k + BLOCK_WORDS)
                same = piece[ahead] == piece[here][: len(piece[ahead])]
                grams[: len(same), k] = np.where(same, rank[ahead], 0)
            for g in np.unique(group[here]):
                mine = grams[group[here] == g]
                yield (groups[g - 1].as_py().decode(), words, *add_up(mine, np.ones(len(mine), np.int64)))

    parts, size, pieces = [], 0, 0
    for part in text_slices(batches, "text"):
        words, text, piece = piece_words(part["text"])
        if not len(words):
            continue
        parts.append((part["group"].cast(pa.binary()).take(pa.array(text)), words, piece + pieces))
        pieces = parts[-1][2][-1] + 1
        size += len(words)
        if size >= BLOCK_WORDS:
            yield from blocks(parts)
            parts, size = [], 0
    if parts:
        yield from blocks(parts)


def _range_starts(texts: DataFrame, length: int) -> list[tuple]:
    """Where ranges begin, each as its group and words, so that they have about equally many n-grams.

    They are chosen from a sample of the texts. A poor choice makes ranges uneven, not wrong.
    """

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, words, grams, _ in _sorted_grams(batches, length):
            some = grams[zlib.crc32(grams[-1].tobytes()) % PROBE_STEP :: PROBE_STEP]
            paths = [[words[i - 1].as_py() for i in gram.tolist() if i] for gram in some]
            yield pa.RecordBatch.from_arrays(
                [pa.array([group] * len(paths), pa.string()), pa.array(paths, pa.list_(pa.string()))],
                ["group", "path"],
            )

    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    share = max(SAMPLE_BYTES / max(size, 1), SAMPLE_SHARE)
    sample = texts.sample(share, seed=1) if share < 1 else texts
    probes = stored(sample.mapInArrow(probe, "group string, path array<string>"))
    ranges = math.ceil(probes.count() * PROBE_STEP / min(share, 1) / RANGE_SIZE)
    if ranges < 2:
        return []
    starts = (
        probes.repartitionByRange(ranges, "group", "path")
        .groupBy(F.spark_partition_id())
        .agg(F.min(F.struct("group", "path")).alias("start"))
        .select("start.*")
        .collect()
    )
    return sorted((r[0].encode(), *(w.encode() for w in r[1])) for r in starts)[1:]


def _automata(texts: DataFrame, length: int, starts: list[tuple]) -> DataFrame:
    """The automata of all tasks, cut into the ranges that begin at ``starts``."""

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, words, grams, weights in _sorted_grams(batches, length):

            def path(at: int) -> tuple:
                return (group.encode(), *(words[i - 1].as_py() for i in grams[at].tolist() if i))

            first = bisect_right(starts, path(0))
            inner = starts[first : bisect_right(starts, path(len(grams) - 1))]
            cuts = [bisect_left(range(len(grams)), start, key=path) for start in inner]
            for k, (a, b) in enumerate(zip([0, *cuts], [*cuts, len(grams)]), first):
                if a < b:
                    values = [k, group, *build_automaton(words, grams[a:b], weights[a:b])]
                    types = [pa.int32(), pa.string(), *[pa.binary()] * len(_COLUMNS)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([v], t) for v, t in zip(values, types)], ["range", "group", *_COLUMNS]
                    )

    columns = ", ".join(f"{c} binary" for c in _COLUMNS)
    return texts.mapInArrow(build, f"range int, group string, {columns}")


def frequent_phrases(texts: DataFrame, length: int, min_count: int) -> DataFrame:
    """Phrases of up to ``length`` words that occur at least ``min_count`` times in their group.

    ``texts`` has the columns ``text`` and ``group``, the latter without nulls. Returns
    ``group``, ``phrase`` (joined by spaces), ``size`` in words and ``n``. The empty phrase,
    of size 0, has the number of all words of the group.
    """

    def unite(table: pa.Table) -> pa.Table:
        found = []
        for group in pc.unique(table["group"]).to_pylist():
            rows = table.filter(pc.equal(table["group"], group)).select(_COLUMNS).to_pylist()
            lists = [pa.array(row.pop("words").split(b"\n"), pa.binary()) for row in rows]
            words, ranks = _ranked(pa.concat_arrays(lists))
            ends = np.cumsum([len(row["shared"]) for row in rows])
            grams, weights = np.empty((ends[-1], length), np.int32), np.empty(ends[-1], np.int64)
            for row, known, end in zip(rows, lists, ends):
                rank, ranks = np.append(np.int32(0), ranks[: len(known)]), ranks[len(known) :]
                mine, times = read_automaton(row, length)
                grams[end - len(mine) : end], weights[end - len(mine) : end] = rank[mine], times
            grams, weights = add_up(grams, weights)
            words = words.to_pylist()
            found.append((group, "", 0, int(weights.sum())))
            differs = np.logical_or.accumulate(grams[1:] != grams[:-1], axis=1)
            for size in range(1, length + 1):
                starts = np.flatnonzero(np.append(True, differs[:, size - 1]))
                counts = np.add.reduceat(weights, starts)
                keep = counts >= min_count
                keep[[0, -1]] = True
                keep &= grams[starts, size - 1] > 0
                for gram, n in zip(grams[starts[keep], :size], counts[keep].tolist()):
                    phrase = b" ".join(words[i - 1] for i in gram.tolist())
                    found.append((group, phrase.decode(), size, n))
        types = [pa.string(), pa.string(), pa.int32(), pa.int64()]
        return pa.table(
            [pa.array(c, t) for c, t in zip(zip(*found), types)],
            names=["group", "phrase", "size", "n"],
        )

    automata = _automata(texts, length, _range_starts(texts, length))
    counted = automata.groupBy("range").applyInArrow(
        unite, "group string, phrase string, size int, n bigint"
    )
    return (
        counted.groupBy("group", "phrase", "size")
        .agg(F.sum("n").alias("n"))
        .where((F.col("n") >= min_count) | (F.col("size") == 0))
    )


def collocations(
    documents: DataFrame,
    max_words: int = 4,
    min_count: int = 30,
    absorbed: int = 80,
    top: int = 2000,
    text_col: str = "text",
    group_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each group whose words occur together rather than apart.

    Texts are lower-cased from A to Z and split into pieces at ``. , ; : ! ?`` and line ends,
    and pieces into words at spaces and tabs. Phrases have 2 to ``max_words`` words and occur at
    least ``min_count`` times within pieces. Cut into two parts that occur l and r times, a
    phrase that occurs a times scores 2,000,000 * a / (l + r), rounded down. Its weakest cut
    counts, the earliest one if several are. Phrases go that stand in a longer one which occurs
    at least ``absorbed`` percent as often.

    Returns ``group_col``, ``rank`` from 1, ``phrase``, ``a``, ``l``, ``r``, ``n`` (all words of
    the group) and ``score``, ordered by score, then a, then the phrase's bytes. Null texts have
    no words, null groups are the group ``und``, and repeated rows count each time. Groups
    without such phrases have no rows, an empty table gives an empty result, and other columns
    are ignored.
    """
    group = F.coalesce(F.col(group_col).cast("string"), F.lit(NO_GROUP))
    texts = documents.select(F.col(text_col).alias("text"), group.alias("group"))
    counts = stored(frequent_phrases(texts, max_words, min_count))
    known = counts.select("group", "phrase", "n")
    phrases = counts.where("size > 1").withColumn("words", F.split("phrase", " "))

    def part(start: str, length: str) -> Column:
        return F.array_join(F.slice("words", F.expr(start), F.expr(length)), " ")

    cuts = phrases.select("*", F.explode(F.expr("sequence(1, size - 1)")).alias("cut")).select(
        "group",
        "phrase",
        F.col("n").alias("a"),
        "cut",
        part("1", "cut").alias("left"),
        part("cut + 1", "size - cut").alias("right"),
    )
    cuts = join_groups(cuts, known.toDF("group", "left", "l"), ["group", "left"])
    cuts = join_groups(cuts, known.toDF("group", "right", "r"), ["group", "right"])
    # 2,000,000 * a may pass 64 bits.
    score = F.expr("(2000000 * cast(a as decimal(20, 0))) div cast(l + r as decimal(20, 0))")
    scored = (
        cuts.withColumn("score", score)
        .groupBy("group", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
    )
    longer = (
        phrases.where("size > 2")
        .select("*", F.explode(F.expr("sequence(2, size - 1)")).alias("length"))
        .select("*", F.explode(F.expr("sequence(1, size - length + 1)")).alias("start"))
        .groupBy("group", part("start", "length").alias("phrase"))
        .agg(F.max("n").alias("longer"))
    )
    order = Window.partitionBy("group").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = (
        scored.join(longer, ["group", "phrase"], "left")
        .where(f"longer is null or 100 * longer < {absorbed} * a")
        .select("group", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
        .withColumn("rank", F.row_number().over(order).cast("bigint"))
        .where(F.col("rank") <= top)
    )
    sizes = counts.where("size = 0").select("group", "n")
    return best.join(sizes, "group").select(
        F.col("group").alias(group_col), "rank", "phrase", "a", "l", "r", "n", "score"
    )
