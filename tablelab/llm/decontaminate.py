"""Finding benchmark questions in documents, re-parameterised ones included.

A text becomes a template: numbers, names and units are replaced by typed placeholders, so a
question that was copied with other values keeps its template. A capitalised word at the
start of a sentence may be a name or not, so its windows are read both ways. Windows of five
template words are joined by hash. A document leaks a question if it has at least four fifths
of the question's windows in places where the placeholders agree: along one alignment, a value
of the question stands for the document value that it meets most often. Windows that break
this are left out, unless all their values are unchanged. Different values of the question may
stand for the same value in the document.

A bit map of fixed size lets tasks drop nearly all document windows before the join. A
question is first looked up by its rarest windows only. A document that has none of them
lacks too many windows to match, so nothing is lost, and phrases that many questions share
do not pair every document with every question.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from tablelab.llm.passages import run_hashes
from tablelab.operators.skew import join_groups
from tablelab.llm.words import split_words, text_numbers, text_slices
from tablelab.session import checkpointed

WINDOW = 5
SIMILARITY = 0.8
#: Words that are a unit when they follow a number.
UNITS = """
% percent percentage points degrees °c °f mm cm m km meter meters metre metres kilometer
kilometers kilometre kilometres inch inches foot feet yard yards mile miles mg g kg gram grams
kilogram kilograms ounce ounces pound pounds ton tons tonne tonnes ml l liter liters litre litres
gallon gallons second seconds minute minutes hour hours day days week weeks month months year years
cent cents dollar dollars euro euros $ € £ ¥ mph km/h m/s hz khz mhz ghz w kw v j cal kcal
""".split()
#: Words that are not names when they begin a sentence.
NOT_NAMES = """
the this that these those there here i you he she it we they his her its our their your
who whom whose what which when where why how if
""".split()
_AROUND = ".,;:!?\"'()[]{}<>«»“”‘’¿¡…"
_NUMBER = r"^[-+$€£¥]?\d[\d.,/:]*(%|st|nd|rd|th)?$"
_NUMBER_CODE, _NAME_CODE, _UNIT_CODE = (np.uint64(xxhash.xxh64_intdigest(x)) for x in ("\0number", "\0name", "\0unit"))
_MULTIPLIER = 0x9E3779B97F4A7C15
_FILTER_BITS = 24


def template_words(
    words: pa.Array, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each word its template code, whether it is a placeholder, whether it may be a name
    although it is none by its code, and its own value.

    A number has digits and number signs only. A name is a capitalised word; one that begins a
    sentence only may be a name. Words in capitals throughout are not names. Otherwise case
    does not count, nor does punctuation around a word.
    """
    encoded = words.dictionary_encode()
    unique, index = encoded.dictionary, encoded.indices.to_numpy()

    def of_words(flags: pa.Array) -> np.ndarray:
        return flags.to_numpy(zero_copy_only=False)[index]

    bare = pc.utf8_lower(pc.utf8_trim(unique, _AROUND))
    digests = map(xxhash.xxh64_intdigest, bare.cast(pa.binary()).to_pylist())
    value = np.fromiter(digests, np.uint64, len(unique))[index]
    number = of_words(pc.match_substring_regex(bare, _NUMBER))
    unit = of_words(pc.is_in(bare, pa.array(UNITS)))
    capital = of_words(pc.match_substring_regex(unique, r"^[\"'(\[«“‘¿¡]*\p{Lu}\p{Ll}"))
    ends = of_words(pc.match_substring_regex(unique, r"[.!?:…][\"')\]»”’]*$"))
    begins = np.ones(len(words), dtype=bool)
    begins[1:] = ends[:-1]
    begins[starts[:-1][np.diff(starts) > 0]] = True
    after_number = np.zeros(len(words), dtype=bool)
    after_number[1:] = number[:-1]
    after_number[starts[:-1][np.diff(starts) > 0]] = False
    unit &= after_number
    name = capital & ~begins & ~number
    maybe = capital & begins & ~number & ~unit & ~of_words(pc.is_in(bare, pa.array(NOT_NAMES)))
    code = np.select([number, unit, name], [_NUMBER_CODE, _UNIT_CODE, _NAME_CODE], value)
    return code, number | unit | name, maybe, value


def _template_windows(texts: DataFrame, wanted: np.ndarray | None = None) -> DataFrame:
    """One row per template window: its position, hash and the values of its placeholders.

    A window has one row for each way to read the words in it that may be names; ``open`` has
    a bit for each of them that is not read as a name. ``wanted`` is a packed bit map of hashes; windows outside it are left out.
    """
    spots = np.arange(WINDOW)
    powers = [np.uint64(pow(_MULTIPLIER, WINDOW - 1 - k, 1 << 64)) for k in spots.tolist()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            words, starts = split_words(part["text"])
            if len(words) < WINDOW:
                continue
            code, placeholder, maybe, value = template_words(words, starts)
            text = text_numbers(starts)
            hashes = run_hashes(code, WINDOW, _MULTIPLIER)
            count = len(hashes)
            whole = (starts[1:][text] - np.arange(len(words)))[:count] >= WINDOW
            open_spots = sum(maybe[k : k + count].astype(np.uint8) << k for k in spots.tolist())
            as_name = _NAME_CODE - code
            readings = []
            # Each bit of a reading is a word that is taken for a name.
            for reading in range(1 << WINDOW):
                at = np.flatnonzero(whole & (open_spots & reading == reading))
                read = hashes[at]
                for k in spots.tolist():
                    if reading >> k & 1:
                        read += as_name[at + k] * powers[k]
                if wanted is not None:
                    bit = read >> np.uint64(64 - _FILTER_BITS)
                    keep = (wanted[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype("u1")) & 1 == 1
                    at, read = at[keep], read[keep]
                near = at[:, None] + spots
                filled = placeholder[near] | (reading >> spots & 1 == 1)
                readings.append((at, read, filled, open_spots[at] & ~np.uint8(reading)))
            at, read, filled, unread = map(np.concatenate, zip(*readings))
            near = at[:, None] + spots
            ends = np.concatenate(([0], np.cumsum(filled.sum(axis=1)))).astype(np.int32)
            slots = pa.ListArray.from_arrays(pa.array(ends), pa.array(value[near][filled].view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [
                    part["id"].take(pa.array(text[at])),
                    pa.array((at - starts[text[at]]).astype(np.int32)),
                    pa.array(read.view(np.int64)),
                    slots,
                    pa.array(unread.astype(np.int32)),
                ],
                ["id", "at", "hash", "slots", "open"],
            )

    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(cut, f"id {kind}, at int, hash bigint, slots array<bigint>, open int")


def _bit_map(hashes: DataFrame) -> np.ndarray:
    """A bit for the leading bits of each hash; at most one row per bit is collected."""
    bits = hashes.select(F.shiftrightunsigned("hash", 64 - _FILTER_BITS).alias("bit")).distinct()
    marked = np.zeros(1 << _FILTER_BITS, dtype=bool)
    marked[bits.toArrow()["bit"].to_numpy()] = True
    return np.packbits(marked, bitorder="little")


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` refers to it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _prevailing(slots: Column) -> Column:
    """For each question value in ``slots`` its pair with the document value it meets most often.

    Of equally frequent pairs a changed one is taken: unchanged windows count in any case.
    """

    def rank(pair: Column) -> Column:
        count = F.size(F.filter(slots, lambda s: s == pair))
        return F.struct(count, pair["values"] != pair["slots"], pair["slots"])

    def best(ranked: Column) -> Column:
        def beaten(pair: Column) -> Column:
            return F.exists(
                ranked,
                lambda r: (r["pair"]["values"] == pair["pair"]["values"]) & (r["rank"] > pair["rank"]),
            )

        return F.filter(ranked, lambda r: ~beaten(r))["pair"]

    def chosen(pairs: Column) -> Column:
        ranked = F.transform(pairs, lambda p: F.struct(p.alias("pair"), rank(p).alias("rank")))
        one_each = F.size(pairs) == F.size(F.array_distinct(pairs["values"]))
        return F.when(one_each, pairs).otherwise(_let(ranked, best))

    return _let(F.array_distinct(slots), chosen)


def _agreeing_places(windows: Column) -> Column:
    """The places of one alignment where the values agree, and whether they are unchanged.

    ``windows`` has for each place its pairs of question and document values.
    """

    def places(prevailing: Column) -> Column:
        agreeing = F.filter(
            windows,
            lambda w: F.forall(w["slots"], lambda s: s["values"] == s["slots"])
            | F.forall(w["slots"], lambda s: F.array_contains(prevailing, s)),
        )
        return F.transform(
            agreeing,
            lambda w: F.struct(
                w["place"].alias("place"),
                F.forall(w["slots"], lambda s: s["values"] == s["slots"]).alias("same"),
            ),
        )

    return _let(_let(F.flatten(windows["slots"]), _prevailing), places)


def benchmark_leaks(
    documents: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_id_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The questions that documents leak, one row per document and question.

    Returns ``id_col``, ``item_id_col``, ``similarity`` (the share of the question's windows
    that the document has, 0.8 or more) and ``same_values`` (false if a placeholder was given
    another value). A question of fewer than five words has no window and matches nothing,
    as do null texts. Rows that share an id are taken together: a question id leaks if one of
    its texts does, and a repeated document is reported once. Null ids are not reported.
    """
    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    questions = (
        benchmark.select(F.col(item_id_col).alias("item"), F.col(item_text_col).alias("text"))
        .where("item is not null and text is not null")
        .distinct()
        .select(F.struct("item", F.sha2("text", 256).alias("digest")).alias("id"), "text")
    )
    windows = _template_windows(questions).withColumnsRenamed(
        {"id": "question", "at": "place", "slots": "values", "open": "asked_open"}
    )
    of_question = Window.partitionBy("question")
    shared = windows.groupBy("hash").agg(F.count(F.lit(1)).alias("uses"))
    windows = checkpointed(
        join_groups(windows, shared, ["hash"])
        .withColumn("size", F.max("place").over(of_question) + 1)
        .withColumn("uses", F.sum("uses").over(Window.partitionBy("question", "place")))
        .withColumn("rarity", F.dense_rank().over(of_question.orderBy("uses", "place")))
    )
    wanted = _bit_map(windows)
    found = checkpointed(_template_windows(texts.where("id is not null"), wanted))

    # One window more than a match may lack.
    rare = windows.where(F.col("rarity") <= F.floor(F.col("size") * (1 - SIMILARITY) + 1e-9) + 1)
    pairs = found.select("id", "hash").join(rare.select("question", "hash"), "hash")
    pairs = pairs.select("id", "question").distinct()
    # Where both words may be names, only the reading as names counts.
    matched = (
        found.join(pairs, "id")
        .join(windows, ["question", "hash"])
        .where(F.col("open").bitwiseAND(F.col("asked_open")) == 0)
    )
    aligned = (
        matched.groupBy("id", "question", "size", (F.col("at") - F.col("place")).alias("shift"))
        .agg(F.collect_set(F.struct("place", F.arrays_zip("values", "slots").alias("slots"))).alias("windows"))
        .withColumn("places", _agreeing_places(F.col("windows")))
    )
    places = F.flatten(F.collect_list("places"))
    return (
        aligned.groupBy("id", "question", "size")
        .agg(
            F.array_distinct(places["place"]).alias("places"),
            F.array_distinct(F.filter(places, lambda p: p["same"])["place"]).alias("same"),
        )
        .select(
            "id",
            "question",
            (F.size("places") / F.col("size")).alias("similarity"),
            (F.size("same") == F.size("places")).alias("same_values"),
        )
        .where(F.col("similarity") >= SIMILARITY)
        .groupBy(F.col("id").alias(id_col), F.col("question.item").alias(item_id_col))
        .agg(F.max("similarity").alias("similarity"), F.some("same_values").alias("same_values"))
    )
