"""Language identification by sparse multinomial logistic regression.

A text is its character n-grams (1 to 3 characters, lower-cased, hashed into buckets),
weighted by TF-IDF and scaled to unit length. Document frequencies are counted over all
labelled texts. The weights are learned by the follow-the-regularised-leader rule with
elastic-net penalties, which leaves most of them at exactly zero, from a bounded sample of
each language. A temperature fitted on part of that sample, which the weights have not seen,
turns the model's outputs into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Longest n-gram, and the number of hash bits of its bucket.
ORDER = 3
BITS = 18
#: About so many texts of each language are used to fit the weights and the temperature.
TEXTS_PER_LANGUAGE = 600
#: The answer for texts without letters, and for all texts if nothing was labelled.
UNDETERMINED = "und"
#: Characters that are hashed at a time.
_PIECE = 1 << 20


def ngram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of the text's n-grams in ascending order, and how often each occurs."""
    text = text.lower()
    found = []
    for start in range(0, max(1, len(text)), _PIECE):
        piece = text[start : start + _PIECE + ORDER - 1]
        codes = np.frombuffer(piece.encode("utf-32-le", "replace"), dtype="<u4")
        grams, buckets = codes, []
        for n in range(1, ORDER + 1):
            if n > 1:
                grams = grams[:-1] * np.uint32(0x01000193) + codes[n - 1 :]
            mixed = (grams ^ (grams >> np.uint32(15))) * np.uint32(0x9E3779B1) + np.uint32(n)
            buckets.append(mixed[:_PIECE] >> np.uint32(32 - BITS))
        found.append(np.unique(np.concatenate(buckets), return_counts=True))
    if len(found) == 1:
        return found[0]
    total = np.zeros(1 << BITS, dtype=np.int64)
    for buckets, counts in found:
        total[buckets] += counts
    return np.flatnonzero(total), total[total > 0]


def fit_weights(
    examples: list[tuple[np.ndarray, np.ndarray, int]],
    classes: int,
    passes: int = 3,
    rate: float = 1.0,
    l1: float = 0.02,
    l2: float = 0.001,
) -> np.ndarray:
    """Weights by bucket and class, from (buckets, values, class) examples.

    Each weight has its own learning rate, which falls with the gradients it has seen. The
    L1 penalty keeps a weight at zero until its gradients agree, the L2 penalty keeps it small.
    """
    pull = np.zeros((1 << BITS, classes))
    seen = np.zeros((1 << BITS, classes))

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        strong = np.sign(z) * np.maximum(np.abs(z) - l1, 0)
        return -strong / ((1 + np.sqrt(n)) / rate + l2)

    for _ in range(passes):
        for buckets, values, truth in examples:
            z, n = pull[buckets], seen[buckets]
            w = weights(z, n)
            wrong = softmax(values @ w)
            wrong[truth] -= 1
            gradient = values[:, None] * wrong
            grown = n + gradient**2
            pull[buckets] = z + gradient - (np.sqrt(grown) - np.sqrt(n)) / rate * w
            seen[buckets] = grown
    return weights(pull, seen).astype(np.float32)


def softmax(outputs: np.ndarray) -> np.ndarray:
    powers = np.exp(outputs - outputs.max(axis=-1, keepdims=True))
    return powers / powers.sum(axis=-1, keepdims=True)


def fit_temperature(outputs: np.ndarray, truths: np.ndarray) -> float:
    """The divisor of ``outputs`` under which the true classes are most likely."""
    if not len(truths):
        return 1.0
    rows = np.arange(len(truths))
    grid = np.geomspace(0.02, 20, 200)
    losses = [-np.log(softmax(outputs / t)[rows, truths] + 1e-12).mean() for t in grid]
    return float(grid[int(np.argmin(losses))])


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def values(self, buckets: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weighted = counts * self.idf[buckets]
        return weighted / max(1e-12, float(np.sqrt(weighted @ weighted)))

    def identify(self, text: str | None) -> tuple[str, float]:
        """The most probable language of a whole text, and its probability."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        buckets, counts = ngram_counts(text)
        outputs = self.values(buckets, counts) @ self.weights[buckets]
        chances = softmax(outputs / self.temperature)
        best = int(np.argmax(chances))
        return self.languages[best], float(chances[best])


def _document_frequencies(texts: DataFrame) -> np.ndarray:
    """In how many texts each bucket occurs; at most one row per bucket is collected."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << BITS, dtype=np.int64)
        for batch in batches:
            for text in batch["text"]:
                total[ngram_counts(text.as_py())[0]] += 1
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    counted = texts.select("text").mapInArrow(count, "bucket bigint, n bigint")
    rows = counted.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    frequencies = np.zeros(1 << BITS)
    frequencies[rows["bucket"].to_numpy()] = rows["n"].to_numpy()
    return frequencies


def fit_language_model(
    documents: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    texts_per_language: int = TEXTS_PER_LANGUAGE,
) -> LanguageModel:
    """Learn to tell the languages of ``lang_col`` apart.

    Rows with a null text or language are ignored. Without labelled rows the model answers
    that every language is undetermined.
    """
    texts = documents.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).where(
        "text is not null and lang is not null"
    )
    sizes = {r["lang"]: r["count"] for r in texts.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], np.zeros(1 << BITS), np.zeros((1 << BITS, 0)))
    idf = np.log((1 + sum(sizes.values())) / (1 + _document_frequencies(texts))) + 1

    # A hash of the text decides, so equal texts are in or out together.
    share = F.lit(None).cast("double")
    for lang, size in sizes.items():
        share = F.when(F.col("lang") == lang, texts_per_language / size).otherwise(share)
    chance = F.pmod(F.xxhash64("text", F.lit(17)), F.lit(1 << 30)) / (1 << 30)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"]):
                buckets, counts = ngram_counts(text.as_py())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()], pa.string()), *(
                        pa.array([x.astype(np.int32)], pa.list_(pa.int32())) for x in (buckets, counts)
                    )],
                    ["lang", "buckets", "counts"],
                )

    sample = (
        texts.where(chance < share)
        .mapInArrow(read, "lang string, buckets array<int>, counts array<int>")
        .toArrow()
    )
    model = LanguageModel(languages, idf, np.zeros((1 << BITS, len(languages))))
    examples = []
    for lang, buckets, counts in zip(*(sample[c] for c in sample.column_names)):
        ids = buckets.values.to_numpy()
        examples.append((ids, model.values(ids, counts.values.to_numpy()), languages.index(lang.as_py())))
    order = np.random.default_rng(3).permutation(len(examples))
    checked, learned = np.split(order, [len(order) // 5])
    weights = fit_weights([examples[i] for i in learned], len(languages))
    outputs = np.array([examples[i][1] @ weights[examples[i][0]] for i in checked])
    truths = np.array([examples[i][2] for i in checked], dtype=int)
    return LanguageModel(languages, idf, weights, fit_temperature(outputs, truths))


def identify_languages(
    documents: DataFrame, model: LanguageModel, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The language of every whole text: ``id_col``, ``lang_pred`` and ``score`` (0 to 1).

    A text that is null or has no letters gets ``und`` and score 0. Only the text decides, so
    repeated rows are judged alike. Other columns are ignored.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            said = [model.identify(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["id"], pa.array([s[0] for s in said], pa.string()),
                 pa.array([s[1] for s in said], pa.float64())],
                ["id", "lang_pred", "score"],
            )

    texts = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(identify, f"id {kind}, lang_pred string, score double").withColumnRenamed(
        "id", id_col
    )
