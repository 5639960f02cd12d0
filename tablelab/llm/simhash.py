"""Near duplicates by SimHash, joined by walking a binary trie against itself.

The 64-bit fingerprints are the leaves of a binary trie. Two nodes are visited together
while the bits that differ above them are within the error budget, so whole subtrees that
are too far apart are never compared. The top of the trie deals the work to tasks: a task
gets one pair of nodes some levels down whose prefixes are close enough, and walks the two
subtrees with vectorised steps. Equal fingerprints are one leaf however many documents have
them, and a task returns a spanning forest of the links it finds, not all pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tablelab.llm.components import connected_components
from tablelab.llm.words import split_words, text_numbers, text_slices
from tablelab.session import checkpointed

SEED = 42
#: Fingerprints that a node of the trie has on average where its subtree goes to a task. Nodes
#: with twice as many are split further, by so many bits at a time, down to a depth at which
#: no node can have more than 65,536.
NODE_SIZE = 8192
_SPLIT_BITS, _MAX_DEPTH = 6, 48
#: Node pairs with no more leaf pairs than this are compared leaf by leaf.
_LEAF_PAIRS = 16
_LANES = np.uint64(0x0101010101010101)


def majority_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Per group of ``hashes``, a number whose bits are those set in over half of the group.

    ``starts`` has the start of each group and, last, the number of hashes. Each byte of a
    word counts one bit of up to 255 hashes at a time. An empty group gives zero.
    """
    counts = np.diff(starts)
    some = np.flatnonzero(counts)
    result = np.zeros(len(counts), dtype=np.uint64)
    if not len(some):
        return result
    firsts, sizes = starts[some], counts[some]
    blocks = -(-sizes // 255)
    first_block = np.cumsum(blocks) - blocks
    group = np.repeat(np.arange(len(some)), blocks)
    block_starts = firsts[group] + 255 * (np.arange(len(group)) - first_block[group])
    ones = np.empty((len(some), 8, 8), dtype=np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & _LANES
        sums = np.add.reduceat(lanes, block_starts).astype("<u8").view("u1").reshape(-1, 8)
        ones[:, :, bit] = np.add.reduceat(sums, first_block, axis=0, dtype=np.int64)
    over_half = (2 * ones > sizes[:, None, None]).reshape(-1, 64)
    result[some] = np.packbits(over_half, axis=1, bitorder="little").view("<u8")[:, 0]
    return result


def fingerprint_texts(texts: pa.Array, shingle: int) -> np.ndarray:
    """The fingerprint of each text's word shingles, after lower-casing A to Z.

    A text with fewer words than a shingle has one shingle of all its words; a text without
    words, or null, has fingerprint zero.
    """
    words, starts = split_words(pc.ascii_lower(texts))
    sizes = np.diff(starts)
    shingles = words
    for k in range(1, shingle):
        shingles = pc.binary_join_element_wise(shingles[: len(words) - k], words[k:], " ")
    left = starts[1:][text_numbers(starts)] - np.arange(len(words))
    inside = np.flatnonzero(left >= shingle)
    hashes = np.zeros(len(words), dtype=np.uint64)
    found = shingles.take(pa.array(inside)).cast(pa.binary()).to_pylist()
    hashes[inside] = np.fromiter(
        map(xxhash.xxh64_intdigest, found, repeat(SEED)), np.uint64, len(found)
    )
    short = np.flatnonzero((sizes > 0) & (sizes < shingle))
    for i in short:
        whole = " ".join(words[starts[i] : starts[i + 1]].to_pylist())
        hashes[starts[i]] = xxhash.xxh64_intdigest(whole.encode(), SEED)
    keep = left >= shingle
    keep[starts[short]] = True
    before = np.concatenate(([0], np.cumsum(keep)))
    return majority_bits(hashes[keep], before[starts])


def _forest(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest of ``n`` nodes that each can reach over the links ``a`` to ``b``."""
    root = np.arange(n)
    while True:
        low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
        apart = low != high
        if not apart.any():
            return root
        np.minimum.at(root, high[apart], low[apart])
        while (root != root[root]).any():
            root = root[root]


def close_leaves(
    prints: np.ndarray, left: tuple[int, int], right: tuple[int, int], depth: int, budget: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of fingerprints of two trie nodes that differ in at most ``budget`` bits.

    ``prints`` is sorted; ``left`` and ``right`` are the ranges of two nodes at ``depth``,
    equal for a node against itself.
    """
    a0, a1, b0, b1 = (np.array([x]) for x in (*left, *right))
    while len(a0):
        few = ((a1 - a0) * (b1 - b0) <= _LEAF_PAIRS) | (depth == 64)
        width = b1[few] - b0[few]
        pairs = (a1[few] - a0[few]) * width
        node = np.repeat(np.arange(len(pairs)), pairs)
        k = np.arange(len(node)) - np.repeat(np.cumsum(pairs) - pairs, pairs)
        i, j = a0[few][node] + k // width[node], b0[few][node] + k % width[node]
        near = (i != j) & (np.bitwise_count(prints[i] ^ prints[j]) <= budget)
        yield i[near], j[near]
        a0, a1, b0, b1 = (x[~few] for x in (a0, a1, b0, b1))
        if depth == 64 or not len(a0):
            return
        # Each node's children part where the next bit is set.
        bit = np.uint64(1 << (63 - depth))
        above = ~np.uint64((int(bit) << 1) - 1 & 0xFFFFFFFFFFFFFFFF)
        a_cut = np.searchsorted(prints, (prints[a0] & above) | bit)
        b_cut = np.searchsorted(prints, (prints[b0] & above) | bit)
        itself = a0 == b0
        a0, a1, b0, b1 = (
            np.concatenate(x)
            for x in (
                (a0, a_cut, a0, a_cut[~itself]),
                (a_cut, a1, a_cut, a1[~itself]),
                (b0, b_cut, b_cut, b0[~itself]),
                (b_cut, b1, b1, b_cut[~itself]),
            )
        )
        depth += 1
        full = (a1 > a0) & (b1 > b0)
        a0, a1, b0, b1 = (x[full] for x in (a0, a1, b0, b1))
        if depth < 64:
            shift = np.uint64(64 - depth)
            apart = np.bitwise_count((prints[a0] >> shift) ^ (prints[b0] >> shift))
            a0, a1, b0, b1 = (x[apart <= budget] for x in (a0, a1, b0, b1))


def _deal(rows: DataFrame, depth: int, bits: int, budget: int) -> DataFrame:
    """Node pairs ``bits`` below those of ``rows``, with every fingerprint that belongs to one.

    ``rows`` has ``print`` and the two nodes ``low`` and ``high`` at ``depth``, equal for a node
    against itself. Pairs that differ in more than ``budget`` bits are left out.
    """
    if not bits:
        return rows
    masks = [0] + [
        sum(1 << b for b in chosen)
        for n in range(1, min(budget, bits) + 1)
        for chosen in combinations(range(bits), n)
    ]
    left = budget - F.bit_count(F.col("low").bitwiseXOR(F.col("high")))
    near = F.filter(F.lit(masks).cast("array<bigint>"), lambda mask: F.bit_count(mask) <= left)
    above = F.shiftrightunsigned("print", 64 - depth) if depth else F.lit(0).cast("bigint")
    mate = above.bitwiseXOR(F.col("low")).bitwiseXOR(F.col("high"))
    child = F.shiftrightunsigned("print", 64 - depth - bits).bitwiseAND(F.lit((1 << bits) - 1))
    own = F.shiftleft(above, bits) + child
    other = F.shiftleft(mate, bits) + child.bitwiseXOR(F.col("mask"))
    return rows.select("print", "low", "high", F.explode(near).alias("mask")).select(
        "print", F.least(own, other).alias("low"), F.greatest(own, other).alias("high")
    )


def _node_pairs(prints: DataFrame, budget: int, node_size: int) -> DataFrame:
    """The fingerprints of all node pairs that are close enough: ``print``, ``low``, ``high``, ``depth``.

    Crowded pairs are split until none is left, so a task's share doesn't depend on how evenly
    fingerprints are spread.
    """
    depth = min(32, max(0, math.ceil(math.log2(max(1, prints.count() / node_size)))))
    zero = F.lit(0).cast("bigint")
    dealt = _deal(prints.select("print", zero.alias("low"), zero.alias("high")), 0, depth, budget)
    node = F.shiftrightunsigned("print", 64 - depth) if depth else zero
    largest = prints.groupBy(node.alias("node")).count().agg(F.max("count")).first()[0] or 0
    parts = []
    while largest > 2 * node_size and depth < _MAX_DEPTH:
        dealt = checkpointed(dealt)
        sizes = checkpointed(dealt.groupBy("low", "high").agg(F.count(F.lit(1)).alias("n")))
        crowded = sizes.where(F.col("n") > 2 * node_size).select("low", "high")
        parts.append(dealt.join(crowded, ["low", "high"], "left_anti").withColumn("depth", F.lit(depth)))
        dealt = _deal(dealt.join(crowded, ["low", "high"], "left_semi"), depth, _SPLIT_BITS, budget)
        depth += _SPLIT_BITS
        largest = sizes.agg(F.max("n")).first()[0] or 0
    parts.append(dealt.withColumn("depth", F.lit(depth)))
    return reduce(DataFrame.unionByName, parts)


def near_prints(prints: DataFrame, budget: int, node_size: int = NODE_SIZE) -> DataFrame:
    """Links that connect all fingerprints within ``budget`` bits of each other.

    ``prints`` has one column of distinct fingerprints. Returns ``print`` and ``near``.
    """

    def walk(table: pa.Table) -> pa.Table:
        prints = np.sort(table["print"].to_numpy().view(np.uint64))
        low, high, depth = (table[c][0].as_py() for c in ("low", "high", "depth"))
        cut = len(prints)
        if low != high:
            cut = int(np.searchsorted(prints, np.uint64(high << (64 - depth))))
        ranges = ((0, cut), (0, cut)) if low == high else ((0, cut), (cut, len(prints)))
        root = np.arange(len(prints))
        if min(end - start for start, end in ranges):
            for i, j in close_leaves(prints, *ranges, depth, budget):
                if not len(i):
                    continue
                here = np.flatnonzero(root != np.arange(len(root)))
                root = _forest(
                    len(prints), np.concatenate((i, here)), np.concatenate((j, root[here]))
                )
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.table(
            {"print": prints[linked].view(np.int64), "near": prints[root[linked]].view(np.int64)}
        )

    return (
        _node_pairs(prints.toDF("print"), budget, node_size)
        .groupBy("depth", "low", "high")
        .applyInArrow(walk, "print bigint, near bigint")
    )


def simhash_groups(
    documents: DataFrame,
    shingle: int,
    max_bits: int,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Groups of documents linked by fingerprints that differ in at most ``max_bits`` bits.

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 hexadecimal digits) and
    ``component_id``, the smallest id that can be reached over links. Null and empty texts
    have fingerprint zero and are linked like any others. Null ids are never a component's
    id unless it has no other. Repeated rows stay, an empty table gives an empty result, and
    other columns are ignored.
    """

    def fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            prints = fingerprint_texts(part["text"], shingle).view(np.int64)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(prints)], ["id", "print"])

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    prints = checkpointed(texts.mapInArrow(fingerprints, f"id {kind}, print bigint"))
    leaves = checkpointed(prints.groupBy("print").agg(F.min("id").alias("id")))
    roots = connected_components(near_prints(leaves.select("print"), max_bits))
    rooted = leaves.join(roots, leaves["print"] == roots["node"], "left").select(
        "print", "id", F.coalesce("root", "print").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("id").alias("component_id"))
    named = rooted.join(smallest, "root").select("print", "component_id")
    return prints.join(named, "print").select(
        F.col("id").alias(id_col),
        F.lpad(F.lower(F.hex("print")), 16, "0").alias("fingerprint"),
        "component_id",
    )
