"""The corpus pipeline: from raw documents to the piece ids of those worth learning from.

Each stage takes ``(spark, docs, data_dir)`` and works on all that the stage before it kept.
All but the last return the columns of ``documents``.

``docs`` is a saved table, whose rows are read in the same order each time. A stage judges
these rows, not ids, so null and repeated ids are no different from others. Of equal or similar
documents, the one that stays is chosen by ``doc_id``, and by row where that is equal; a null
comes before all ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tablelab.llm.decontaminate import benchmark_leaks
from tablelab.llm.language import UNDETERMINED, identify_languages
from tablelab.llm.pieces import encode_pieces
from tablelab.llm.queries import learned_language_model, piece_model
from tablelab.llm.recipes import exact_groups
from tablelab.llm.simhash import simhash_groups
from tablelab.llm.stored import stored
from tablelab.sources.tables import load

#: Name of the row key within a stage.
ROW = "__row"
#: A language counts as known if it is more likely than all others together.
MIN_SCORE = 0.5


def _with_rows(docs: DataFrame) -> DataFrame:
    return docs.withColumn(ROW, F.struct("doc_id", F.monotonically_increasing_id().alias("row")))


def _without(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    return rows.join(dropped, ROW, "left_anti").drop(ROW)


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in one of the corpus's languages, whatever it is.

    Texts without letters go, and those that the model can't assign to a language. A corpus
    without any ``lang`` has nothing to learn from, so all its texts with letters stay.
    """
    model = learned_language_model(docs)
    if not model.languages:
        return docs.where(F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)))
    rows = _with_rows(docs)
    said = identify_languages(rows, model, id_col=ROW)
    return _without(rows, said.where((F.col("lang_pred") == UNDETERMINED) | (F.col("score") < MIN_SCORE)))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of equal texts: that with the largest id."""
    rows = _with_rows(docs)
    return _without(rows, exact_groups(rows, id_col=ROW).where("not kept"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates: that with the smallest id."""
    rows = _with_rows(docs)
    groups = simhash_groups(rows, shingle=3, max_bits=2, id_col=ROW)
    return _without(rows, groups.where(F.col(ROW) != F.col("component_id")))


def drop_leaked_benchmarks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that contain no benchmark question."""
    rows = _with_rows(docs)
    return _without(rows, benchmark_leaks(rows, load(spark, data_dir, "benchmark"), id_col=ROW))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with their piece ids."""
    return encode_pieces(docs, piece_model())


STAGES = [
    ("language", identify_language),
    ("exact duplicates", drop_exact_duplicates),
    ("near duplicates", drop_near_duplicates),
    ("benchmark leaks", drop_leaked_benchmarks),
    ("pieces", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to ``documents``, each written to the shared folder and read again."""
    docs = load(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
