"""Token ids of a corpus in compressed, randomly readable shards.

The documents of a shard are one run of ids, in ascending order of document id. Re-Pair
compresses it: pairs of neighbouring ids that occur often are replaced by new symbols, and
then pairs of those, until little is gained. A shard stores the rules, the number of ids that
each rule's symbol stands for, and the remaining symbols. The lengths tell where an id is
without expanding what stands before it, so single documents can be read.

The files are Parquet with one row per shard, so Spark writes them safely and any shared
storage will do.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tablelab.llm.words import text_slices
from tokenizers import Tokenizer

#: A shard is closed by the document that brings it to so many ids.
SHARD_IDS = 1 << 21
#: A pair must occur so often to become a rule; rounds end when they replace fewer ids.
RULE_USES, LEAST_GAIN = 8, 0.02
#: Pieces of text whose ids a worker remembers, and the longest of them in characters.
REMEMBERED, LONGEST = 600_000, 40
#: Bytes of text that are split at a time, and texts or pieces that the tokenizer gets at once. It
#: takes about a hundred times the room of a piece to encode it.
SPLIT_BYTES, ENCODED_AT_ONCE = 1 << 20, 2_000
_SLOTS = 20


class TextEncoder(dict):
    """A tokenizer that remembers the ids of frequent pieces of text.

    Byte-level BPE with the usual split pattern never joins a character and a space after it,
    so a text may be cut before each space. That does not hold for a space followed by more
    white space, or if a special token may lie in the text; such texts are encoded whole.
    """

    def __init__(self, tokenizer: str) -> None:
        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.whole = re.compile("|".join([r" \s", *map(re.escape, special)]))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = []
        for start in range(0, len(texts), ENCODED_AT_ONCE):
            some = texts[start : start + ENCODED_AT_ONCE]
            encoded = self.tokenizer.encode_batch_fast(some, add_special_tokens=False)
            found.extend(np.array(e.ids, dtype="<u4").tobytes() for e in encoded)
        return found

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian unsigned 32-bit integers."""
        if len(self) > REMEMBERED:
            self.clear()
        split = [None if self.whole.search(t) else t.split(" ") for t in texts]
        new = {p for parts in split if parts for p in parts[1:] if p not in self}
        found = dict(zip(new, self._ids([" " + p for p in new])))
        self.update((p, ids) for p, ids in found.items() if len(p) <= LONGEST)
        long = {p: ids for p, ids in found.items() if len(p) > LONGEST}
        known = {**self, **long} if long and len(long) > len(self) else self
        firsts = iter(self._ids([t if parts is None else parts[0] for t, parts in zip(texts, split)]))
        result = []
        for parts in split:
            rest = () if parts is None else (known.get(p) or long[p] for p in parts[1:])
            result.append(next(firsts) + b"".join(rest))
        return result


@lru_cache(maxsize=2)
def _opened(tokenizer: str) -> TextEncoder:
    # A task has one core; threads of the tokenizer's own would mostly wait for each other.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return TextEncoder(tokenizer)


def compress(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rules, as rows of two symbols, and the symbols that are left of ``ids``.

    Symbol ``ids.max() + 1 + k`` is rule k. Many pairs are replaced in one round; where two
    of them overlap, the more frequent one is.
    """
    symbols = ids.astype(np.uint64)
    base = int(ids.max()) + 1 if len(ids) else 0
    rules = np.empty((0, 2), dtype=np.uint64)
    while len(symbols) > 1:
        pairs = symbols[:-1] << np.uint64(32) | symbols[1:]
        distinct, counts = np.unique(pairs, return_counts=True)
        order = np.argsort(-counts, kind="stable")
        frequent = distinct[order][: int((counts >= RULE_USES).sum())]
        if not len(frequent):
            break

        # A small hash table finds each pair's rank; of two pairs in a slot the more frequent stays.
        def slot(p: np.ndarray) -> np.ndarray:
            return (p * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)

        ranks = np.full(1 << _SLOTS, len(frequent), dtype=np.int32)
        ranks[slot(frequent[::-1])] = np.arange(len(frequent))[::-1]
        rank = ranks[slot(pairs)]
        rank[np.append(frequent, 0)[rank] != pairs] = len(frequent)
        before = np.append(np.int32(len(frequent) + 1), rank[:-1])
        after = np.append(rank[1:], np.int32(len(frequent)))
        # In a run of one pair with itself, every other place is replaced.
        place = np.arange(len(rank), dtype=np.int32)
        into_run = place - np.maximum.accumulate(np.where(rank != before, place, 0))
        first_or_even = np.where(into_run == 0, rank < before, into_run % 2 == 0)
        chosen = np.flatnonzero((rank < len(frequent)) & first_or_even & (rank <= after))
        uses = np.bincount(rank[chosen], minlength=len(frequent))
        chosen = chosen[uses[rank[chosen]] >= RULE_USES]
        if len(chosen) <= LEAST_GAIN * len(symbols):
            break
        kept = np.flatnonzero(uses >= RULE_USES)
        number = np.zeros(len(frequent), dtype=np.uint64)
        number[kept] = base + len(rules) + np.arange(len(kept))
        symbols[chosen] = number[rank[chosen]]
        stays = np.ones(len(symbols), dtype=bool)
        stays[chosen + 1] = False
        symbols = symbols[stays]
        new = np.stack((frequent[kept] >> np.uint64(32), frequent[kept] & np.uint64(0xFFFFFFFF)), axis=1)
        rules = np.concatenate((rules, new))
    return rules, symbols


def expand(symbols: np.ndarray, rules: np.ndarray, base: int) -> np.ndarray:
    """``symbols`` with every rule replaced by its pair until only ids are left."""
    while len(rules) and (ruled := symbols >= base).any():
        at = np.cumsum(ruled) - ruled + np.arange(len(symbols))
        wider = np.empty(len(symbols) + int(ruled.sum()), dtype=symbols.dtype)
        wider[at] = symbols
        pairs = rules[symbols[ruled] - base]
        wider[at[ruled]], wider[at[ruled] + 1] = pairs[:, 0], pairs[:, 1]
        symbols = wider
    return symbols


def _pack(values: np.ndarray) -> bytes:
    """One byte that says how many bytes a value has, then the values, little-endian."""
    width = max(1, (int(values.max()).bit_length() + 7) // 8) if len(values) else 1
    return bytes([width]) + values.astype("<u8").view("u1").reshape(-1, 8)[:, :width].tobytes()


def _unpack(packed: bytes) -> np.ndarray:
    raw = np.frombuffer(packed, dtype="u1", offset=1).reshape(-1, packed[0])
    wide = np.zeros((len(raw), 4), dtype="u1")
    wide[:, : packed[0]] = raw
    return wide.view("<u4")[:, 0]


class Shard:
    """The stored form of a run of ids, readable from any position."""

    def __init__(self, base: int, rules: bytes, lengths: bytes, symbols: bytes) -> None:
        self.base, self.rules = base, _unpack(rules).reshape(-1, 2)
        self.symbols = _unpack(symbols)
        sizes = np.ones(len(self.symbols), dtype=np.int64)
        ruled = self.symbols >= base
        sizes[ruled] = _unpack(lengths)[self.symbols[ruled] - base]
        self.ends = np.cumsum(sizes)

    @staticmethod
    def stored(ids: np.ndarray) -> dict:
        rules, symbols = compress(ids)
        base = int(ids.max()) + 1 if len(ids) else 0
        lengths = np.ones(len(rules), dtype=np.uint64)
        for k, pair in enumerate(rules.tolist()):
            lengths[k] = sum(1 if s < base else int(lengths[s - base]) for s in pair)
        return {"base": base, "rules": _pack(rules.ravel()), "lengths": _pack(lengths), "symbols": _pack(symbols)}

    def ids(self, start: int, end: int) -> np.ndarray:
        """The ids from position ``start`` up to ``end``, expanding only what covers them."""
        first = int(np.searchsorted(self.ends, start, side="right"))
        last = int(np.searchsorted(self.ends, end, side="left")) + 1
        skipped = int(self.ends[first - 1]) if first else 0
        return expand(self.symbols[first:last], self.rules, self.base)[start - skipped : end - skipped]


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_col: str = "doc_id",
    text_col: str = "text",
    shard_ids: int = SHARD_IDS,
) -> None:
    """Encode every whole text, end it with ``end_id`` and write all ids to ``path``.

    ``tokenizer`` is the content of a tokenizer file with byte-level BPE. Documents are in
    ascending order of ``id_col``, null ids first. A null text counts as empty and has only
    the end id. Repeated rows are written as often as they occur, other columns are not
    written, and an empty table gives files without shards.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    kind = texts.schema["id"].dataType
    end = np.array([end_id], dtype="<u4").tobytes()

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _opened(tokenizer), TaskContext.get().partitionId()
        names, runs, held, before = [], [], 0, 0

        def close() -> pa.RecordBatch:
            stored = Shard.stored(np.frombuffer(b"".join(runs), dtype="<u4"))
            row = {"part": part, "before": before, "ids": names, "sizes": [len(r) // 4 for r in runs]}
            return pa.RecordBatch.from_pylist([row | stored], schema=layout)

        for batch in text_slices(batches, "text", SPLIT_BYTES):
            layout = pa.schema([
                ("part", pa.int32()), ("before", pa.int64()), ("ids", pa.list_(batch["id"].type)),
                ("sizes", pa.list_(pa.int32())), ("base", pa.int64()), ("rules", pa.binary()),
                ("lengths", pa.binary()), ("symbols", pa.binary()),
            ])
            for name, ids in zip(batch["id"].to_pylist(), encoder.encode(batch["text"].to_pylist())):
                names.append(name)
                runs.append(ids + end)
                held += len(runs[-1]) // 4
                if held >= shard_ids:
                    yield close()
                    names, runs, held, before = [], [], 0, before + held
        if runs:
            yield close()

    schema = (
        f"part int, before bigint, ids array<{kind.simpleString()}>, sizes array<int>, base bigint, "
        "rules binary, lengths binary, symbols binary"
    )
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(shards, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, wanted: list | None = None) -> DataFrame:
    """The documents of token files: ``id``, ``start``, ``n_tokens`` and ``token_ids``.

    ``start`` counts the ids of all documents before this one. ``token_ids`` are little-endian
    unsigned 32-bit integers. With ``wanted``, only documents with those ids are expanded.
    """
    files = spark.read.parquet(path)
    # One row per partition that wrote shards.
    parts = files.groupBy("part").agg(F.sum(F.aggregate("sizes", F.lit(0).cast("bigint"), lambda a, b: a + b)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("start"))
    if wanted is not None:
        files = files.where(F.arrays_overlap("ids", F.array(*map(F.lit, wanted))))
    kind = files.schema["ids"].dataType.elementType.simpleString()
    chosen = None if wanted is None else set(wanted)

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i] for name in batch.schema.names}
                shard = Shard(*(row[c].as_py() for c in ("base", "rules", "lengths", "symbols")))
                sizes = row["sizes"].values.to_numpy()
                names = row["ids"].values
                ends = np.cumsum(sizes, dtype=np.int64)
                first = row["start"].as_py() + row["before"].as_py()
                if chosen is None:
                    at = np.arange(len(sizes))
                    ids = shard.ids(0, int(ends[-1])).astype("<u4").tobytes()
                    runs = [ids[4 * (e - n) : 4 * e] for e, n in zip(ends.tolist(), sizes.tolist())]
                else:
                    at = np.array([k for k, name in enumerate(names.to_pylist()) if name in chosen])
                    runs = [shard.ids(int(ends[k] - sizes[k]), int(ends[k])).astype("<u4").tobytes() for k in at]
                yield pa.RecordBatch.from_arrays(
                    [names.take(pa.array(at)), pa.array(first + ends[at] - sizes[at]),
                     pa.array(sizes[at].astype(np.int64)), pa.array(runs, pa.binary())],
                    ["id", "start", "n_tokens", "token_ids"],
                )

    return files.join(F.broadcast(starts), "part").mapInArrow(
        documents, f"id {kind}, start bigint, n_tokens bigint, token_ids binary"
    )
