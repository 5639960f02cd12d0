"""Scanning documents for license notices, with DataFrame functions only.

Texts and notices become hashes of five-word shingles. MinHash signatures of overlapping
windows of a document retrieve the notices it may contain, and the share of a notice's
shingles that stand around such a window decides.

A notice is cut into windows at every position, a document at every few. Where a document
has a notice, some window of it lies within the notice, and the two windows differ only by
edits. With a similarity of two thirds, which a copy that keeps four fifths of the shingles
has on average, six bands of one hash miss a window once in 700 times; notices that are too
short for that are looked up by each of their shingles, which misses none.

Many notices share most of their words. One that names the version of its license needs a
shingle with that version, and of notices that match the same words the fullest is reported.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tablelab.llm.license_templates import templates

SHINGLE = 5
SIMILARITY = 0.8
#: (shingles in a window, steps between windows, bands), and the least shingles of a notice
#: for the second kind.
SHORT, LONG = (1, 1, 1), (8, 4, 6)
LONG_NOTICE = 12
_FILTER_BITS = 22
_BUCKET_BITS = 14

#: Wordings by which texts state a common license.
NOTICES = [
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    (
        "Apache-2.0",
        "you may not use this file except in compliance with the License. You may obtain a copy "
        "of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    ("MIT", "Released under the MIT License."),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files, to deal in the Software without restriction",
    ),
    ("GPL-3.0", "This work is licensed under the GNU General Public License, version 3."),
    (
        "GPL-3.0-or-later",
        "you can redistribute it and/or modify it under the terms of the GNU General Public "
        "License as published by the Free Software Foundation, either version 3 of the License, "
        "or (at your option) any later version",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    (
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights"),
]
NOTICES += [notice for notice in templates() if notice not in NOTICES]


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _shingles(text: Column) -> Column:
    """The hashes of the runs of five words of ``text``.

    A word is a run of letters and digits; case does not count.
    """
    words = F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^a-z0-9\x80-\x{10FFFF}]+")

    def hashed(words: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(words) - (SHINGLE - 1))
        runs = F.transform(
            starts, lambda i: F.xxhash64(*[F.element_at(words, i + k) for k in range(SHINGLE)])
        )
        return F.when(F.size(words) >= SHINGLE, runs).otherwise(F.array().cast("array<bigint>"))

    return _let(F.transform(F.array_remove(words, ""), lambda w: F.xxhash64(w)), hashed)


def _band_keys(shingles: Column, size: int, step: int, bands: int) -> Column:
    """A key for each band of each window: its smallest hash, with the band and window size."""

    def keys(start: Column) -> Column:
        window = F.slice(shingles, start, size)
        return F.array(
            *[
                F.xxhash64(
                    F.array_min(F.transform(window, lambda s: F.xxhash64(s, F.lit(band)))),
                    F.lit(band),
                    F.lit(size),
                )
                for band in range(bands)
            ]
        )

    starts = F.sequence(F.lit(1), F.size(shingles) - (size - 1), F.lit(step))
    return F.when(F.size(shingles) >= size, F.flatten(F.transform(starts, keys))).otherwise(
        F.array().cast("array<bigint>")
    )


def needed_places(license: str, notice: str) -> list[list[int]]:
    """Groups of numbers of shingles of ``notice``; without one of each group it does not match.

    One group holds the version in the license's name. Another holds the name in the header of
    a GNU license, since texts of one GNU license mention others.
    """
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", notice.lower())
    starts, groups = range(len(words) - SHINGLE + 1), []
    version = re.search(r"-(\d+)\.(\d+)", license)
    major, minor = version.groups() if version else ("", "")
    for wanted in ([major, minor], [f"v{major}", minor], [major], [f"v{major}"]):
        size = len(wanted)
        at = [i for i in range(len(words)) if version and words[i : i + size] == wanted]
        if at:
            groups.append([k for k in starts if any(k <= i and i + size <= k + SHINGLE for i in at)])
            break
    groups.append([k for k in starts if words[k + 1 : k + SHINGLE] == "general public license as".split()])
    return [group for group in groups if group]


def _prepared(spark: SparkSession, notices: list[tuple[str, str]]) -> list[dict]:
    """The notices with their shingles and band keys; those without a shingle are left out."""
    rows = [
        {"license": name, "notice": text, "places": needed_places(name, text)} for name, text in notices
    ]
    kind = "array<struct<license:string,notice:string,places:array<array<int>>>>"
    table = spark.range(1).select(F.inline(F.from_json(F.lit(json.dumps(rows)), kind)))
    table = table.withColumn("shingles", _shingles(F.col("notice")))
    (short, _, short_bands), (long, _, long_bands) = SHORT, LONG
    keys = F.when(
        F.size("shingles") < LONG_NOTICE, _band_keys(F.col("shingles"), short, 1, short_bands)
    ).otherwise(_band_keys(F.col("shingles"), long, 1, long_bands))
    found = table.where(F.size("shingles") > 0).select(
        "license",
        "notice",
        F.array_distinct("shingles").alias("shingles"),
        F.array_distinct(keys).alias("keys"),
        F.transform("places", lambda g: F.transform(g, lambda i: F.get("shingles", i))).alias("needed"),
    )
    return [r.asDict() for r in found.collect()]


def license_notices(
    documents: DataFrame,
    notices: list[tuple[str, str]] = NOTICES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """The notices that each document contains: one row per document and notice.

    ``notices`` are (license, wording) pairs. A notice is left out if all words that it matches
    also belong to a match with more words, or with as many and a higher similarity. Returns
    ``id_col``, ``license``, ``notice`` and ``similarity``, the share of the notice's shingles
    in the document, 0.8 or more. A wording of fewer than five words matches nothing, as do
    null and shorter texts. A repeated row repeats its result, an empty table gives an empty
    one, and other columns are ignored.
    """
    prepared = _prepared(documents.sparkSession, notices)
    low = (1 << _FILTER_BITS) - 1
    marked = [0] * (1 << (_FILTER_BITS - 6))
    for key in {key for notice in prepared for key in notice["keys"] + notice["shingles"]}:
        marked[(key & low) >> 6] |= 1 << (key & 63)
    buckets = [set() for _ in range(1 << _BUCKET_BITS)]
    for number, notice in enumerate(prepared):
        for key in notice.pop("keys"):
            buckets[key & ((1 << _BUCKET_BITS) - 1)].add(number)
    # Constants of the plan: a bit map of all band keys and shingles, the numbers of the notices
    # by the low bits of their keys, and the notices.
    numbers = F.from_json(F.lit(json.dumps([sorted(b) for b in buckets])), "array<array<int>>")
    bits = F.from_json(F.lit(json.dumps([b - (b >> 63 << 64) for b in marked])), "array<bigint>")
    known = F.from_json(
        F.lit(json.dumps(prepared)),
        "array<struct<license:string,notice:string,shingles:array<bigint>,needed:array<array<bigint>>>>",
    )

    def is_marked(key: Column) -> Column:
        place = F.shiftright(key.bitwiseAND(F.lit(low)), 6).cast("int") + 1
        shift = key.bitwiseAND(F.lit(63)).cast("int")
        return F.call_function("getbit", F.element_at(bits, place), shift) == 1

    def match(notice: Column, shingles: Column) -> Column:
        def matched(there: Column) -> Column:
            similarity = F.size(there) / F.size(notice["shingles"])
            return F.struct(
                notice["license"].alias("license"),
                notice["notice"].alias("notice"),
                similarity.alias("similarity"),
                there.alias("there"),
                F.struct(F.size(there), similarity).alias("rank"),
                F.forall(notice["needed"], lambda group: F.arrays_overlap(group, there)).alias("complete"),
            )

        return _let(F.array_intersect(notice["shingles"], shingles), matched)

    def matches(shingles: Column) -> Column:
        def best(found: Column) -> Column:
            def beaten(one: Column) -> Column:
                return F.exists(
                    found,
                    lambda o: (o["rank"] > one["rank"]) & (F.size(F.array_except(one["there"], o["there"])) == 0),
                )

            return F.transform(
                F.filter(found, lambda m: ~beaten(m)),
                lambda m: F.struct(*[m[c].alias(c) for c in ("license", "notice", "similarity")]),
            )

        def matched(keys: Column) -> Column:
            bucket = F.lit((1 << _BUCKET_BITS) - 1)
            near = F.flatten(F.transform(keys, lambda k: F.get(numbers, k.bitwiseAND(bucket).cast("int"))))

            def compared(here: Column) -> Column:
                return F.transform(
                    F.array_distinct(near), lambda i: _let(F.get(known, i), lambda notice: match(notice, here))
                )

            return F.filter(
                _let(F.filter(shingles, is_marked), compared),
                lambda m: (m["similarity"] >= SIMILARITY) & m["complete"],
            )

        keys = F.concat(*[F.filter(_band_keys(shingles, *kind), is_marked) for kind in (SHORT, LONG)])
        return _let(_let(keys, lambda k: F.when(F.size(k) > 0, matched(k))), best)

    return (
        documents.select(
            F.col(id_col).alias("id"), F.inline_outer(_let(_shingles(F.col(text_col)), matches))
        )
        .where(F.col("similarity") >= SIMILARITY)
        .withColumnRenamed("id", id_col)
    )
