"""Exact duplicates found by comparing recipes of content-defined chunks.

A text is cut where its content says so, so equal texts are cut alike. Every chunk is known
by a 64-bit hash, and each distinct chunk travels once to verify that its hash names one
text only. A document is then an ordered list of verified chunk identifiers, its recipe, and
only recipes are grouped and joined: long documents are not moved again.

A hash that turns out to name two different chunks is not an identifier. Documents with such
a chunk are compared by their whole text as well, so the groups are exact in every case.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tablelab.operators.skew import join_groups

#: A chunk has 512 to 8,192 characters and ends after a word of 12 or more characters. Cuts
#: depend on the words around them, so texts that differ at the start are soon cut alike.
CHUNK = r"(?s).{512,8191}?\s(?<=\S{12}\s)|.{1,8192}"


def lower_ascii(text: Column) -> Column:
    """``text`` with A to Z in lower case and every other character as it is.

    ``lower`` is several times faster than ``translate`` and gives the same result for texts of
    ASCII characters only.
    """
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def exact_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", chunk: str = CHUNK
) -> DataFrame:
    """Groups of documents whose texts are equal once A to Z are lower-cased.

    Returns one row per input row: ``id_col``, ``keep_id`` (the largest id of the group),
    ``group_size``, ``kept`` (true for one row of each group) and ``text_sha256`` of the
    lower-cased text. A null text counts as empty; empty texts form one group. Repeated rows
    with one id share ``kept``. A null id is kept only where its whole group has null ids.
    An empty table gives an empty result, and other columns are ignored.
    """
    texts = documents.select(
        F.col(id_col).alias("id"), lower_ascii(F.coalesce(F.col(text_col), F.lit(""))).alias("body")
    )
    chunks = F.regexp_extract_all("body", F.lit(chunk), F.lit(0))
    recipes = texts.select(
        "id",
        "body",
        F.sha2("body", 256).alias("text_sha256"),
        F.transform(chunks, lambda c: F.xxhash64(c)).alias("recipe"),
    )
    ambiguous = (
        texts.select(F.explode(chunks).alias("chunk"))
        .select(F.xxhash64("chunk").alias("hash"), "chunk")
        .distinct()
        .groupBy("hash")
        .count()
        .where("count > 1")
        .agg(F.collect_list("hash"))
    )
    # Among n chunks about n * n / 2 ** 65 hashes are ambiguous, so this list is tiny.
    keyed = recipes.select(
        "id",
        "text_sha256",
        "recipe",
        F.when(F.arrays_overlap("recipe", ambiguous.scalar()), F.col("body"))
        .otherwise("")
        .alias("whole"),
    )
    groups = keyed.groupBy("recipe", "whole").agg(
        F.max("id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
    )
    return join_groups(keyed, groups, ["recipe", "whole"]).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )
