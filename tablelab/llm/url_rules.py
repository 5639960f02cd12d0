"""Allow and block rules for URLs, probed in a sorted array of digests.

A rule is a host and the start of a path. The rules become one file: their 64-bit xxhash
keys in ascending order, then the rules' verdicts and full strings. The file goes to every
executor once, where the workers map it into memory and share its pages, so a list of many
millions of rules costs each worker little. A URL is looked up by every combination of its
host's domains with the starts of its path, in one vectorised binary search per combination,
and a key that is found counts only if the stored string is equal.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tablelab.llm.recipes import lower_ascii
from tablelab.session import run_dir

#: After the first "://", the host ends at "/", "?" or "#" and the path at "?" or "#".
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def pack_rules(rules: Iterable[tuple[str, str, str]]) -> bytes:
    """The rule file for (host, path, verdict) triples; of repeated rules the last counts."""
    verdicts = {(host + path).encode(): verdict for host, path, verdict in rules}
    if wrong := set(verdicts.values()) - {"allow", "block"}:
        raise ValueError(f"a verdict is allow or block, not {sorted(wrong)}")
    order = sorted(verdicts, key=lambda rule: (xxhash.xxh64_intdigest(rule), rule))
    keys = np.array([xxhash.xxh64_intdigest(rule) for rule in order], dtype="<u8")
    ends = np.cumsum([0, *map(len, order)], dtype="<u8")
    blocks = np.array([verdicts[rule] == "block" for rule in order], dtype="u1")
    head = np.array([len(order)], dtype="<u8")
    return b"".join([head.tobytes(), keys.tobytes(), ends.tobytes(), blocks.tobytes(), *order])


class RuleFile:
    """A packed rule file, mapped into memory."""

    def __init__(self, path: str) -> None:
        raw = np.memmap(path, dtype="u1", mode="r")
        n = int(raw[:8].view("<u8")[0])
        self.keys = raw[8 : 8 + 8 * n].view("<u8")
        self.ends = raw[8 + 8 * n : 16 + 16 * n].view("<u8")
        self.blocks = raw[16 + 16 * n : 16 + 17 * n]
        self.text = raw[16 + 17 * n :]

    def rule(self, i: int) -> bytes:
        return self.text[int(self.ends[i]) : int(self.ends[i + 1])].tobytes()

    def find(self, wanted: list[bytes]) -> np.ndarray:
        """The position of each wanted rule, or -1."""
        keys = np.fromiter(map(xxhash.xxh64_intdigest, wanted), dtype="u8", count=len(wanted))
        at = np.searchsorted(self.keys, keys)
        found = np.full(len(wanted), -1)
        near = np.minimum(at, len(self.keys) - 1)
        for i in np.flatnonzero(self.keys[near] == keys) if len(self.keys) else ():
            k = int(at[i])
            while k < len(self.keys) and self.keys[k] == keys[i]:
                if self.rule(k) == wanted[i]:
                    found[i] = k
                    break
                k += 1
        return found


@lru_cache(maxsize=4)
def _opened(name: str) -> RuleFile:
    return RuleFile(SparkFiles.get(name))


def longest_rules(
    rules: RuleFile, path_sizes: list[int], hosts: list[str], paths: list[str]
) -> np.ndarray:
    """The position of the longest rule that fits each host and path, or -1."""
    best, length = np.full(len(hosts), -1), np.full(len(hosts), -1)
    path_bytes = [p.encode() for p in paths]
    left = [(i, h.encode()) for i, h in enumerate(hosts) if h]
    while left:
        for size in path_sizes:
            fits = [(i, host + path_bytes[i][:size]) for i, host in left if len(path_bytes[i]) >= size]
            found = rules.find([rule for _, rule in fits])
            for k in np.flatnonzero(found >= 0):
                i, rule = fits[k]
                if len(rule) > length[i]:
                    best[i], length[i] = found[k], len(rule)
        left = [(i, parent) for i, host in left if (parent := host.partition(b".")[2])]
    return best


def ship_rules(spark: SparkSession, rules: Iterable[tuple[str, str, str]]) -> str:
    """Write the rule file to the shared folder and have every executor fetch it; its name."""
    name = f"rules-{uuid.uuid4().hex}"
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(run_dir(spark, "url_rules"), name))
    out = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path)
    try:
        out.write(pack_rules(rules))
    finally:
        out.close()
    spark.sparkContext.addFile(path.toString())
    return name


def judge_urls(
    pages: DataFrame,
    rules: list[tuple[str, str, str]],
    id_col: str = "page_id",
    url_col: str = "url",
    otherwise: str = "allow",
) -> DataFrame:
    """The verdict on every URL: ``id_col``, ``host``, ``path``, ``rule`` and ``verdict``.

    ``rules`` are (host, path, verdict) triples. A rule fits its host and all subdomains of
    it where the URL's path starts with the rule's path; the longest rule wins, and a URL
    without a rule gets ``otherwise``. A null URL, or one without ``://``, has an empty host
    and path and no rule. Repeated rows are judged alike; other columns are ignored.
    """
    name = ship_rules(pages.sparkSession, rules)
    path_sizes = sorted({len(path.encode()) for _, path, _ in rules})

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        listed = _opened(name)
        for batch in batches:
            best = longest_rules(
                listed, path_sizes, batch["host"].to_pylist(), batch["path"].to_pylist()
            )
            said = [None if i < 0 else listed.rule(i).decode() for i in best]
            verdicts = [otherwise if i < 0 else ("allow", "block")[listed.blocks[i]] for i in best]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(said, pa.string()), pa.array(verdicts, pa.string())],
                [*batch.schema.names, "rule", "verdict"],
            )

    url = F.coalesce(F.col(url_col), F.lit(""))
    parts = pages.select(
        F.col(id_col),
        lower_ascii(F.regexp_extract(url, _PARTS, 1)).alias("host"),
        F.regexp_extract(url, _PARTS, 2).alias("path"),
    )
    kind = parts.schema[id_col].dataType.simpleString()
    return parts.mapInArrow(
        judge, f"`{id_col}` {kind}, host string, path string, rule string, verdict string"
    )
