"""The corpus operators applied to the project's tables.

Each function takes ``(spark, data_dir)`` and covers its whole table with production
parameters.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tablelab.llm.centroids import centroid_clusters
from tablelab.llm.decontaminate import benchmark_leaks
from tablelab.llm.language import LanguageModel, fit_language_model, identify_languages
from tablelab.llm.licenses import license_notices
from tablelab.llm.passages import remove_repeated_passages
from tablelab.llm.phrases import collocations
from tablelab.llm.pieces import decode_pieces, encode_pieces
from tablelab.llm.recipes import exact_groups
from tablelab.llm.shards import shuffle_into_shards
from tablelab.llm.simhash import simhash_groups
from tablelab.llm.site_style import main_texts
from tablelab.llm.token_files import read_token_files, write_token_files
from tablelab.llm.url_rules import judge_urls
from tablelab.session import run_dir
from tablelab.sources.tables import load

#: (host, start of path, verdict)
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]
SHARDS = 24
PIECE_MODEL = "piece_bpe_32k.model"
BPE_TOKENIZER = "byte_bpe_50k.json"
#: Ends each document in the token files.
END_ID = 2
#: One document in five is not learned from.
HELD_OUT = "crc32(cast(doc_id as string)) % 5 = 0"


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts among all documents, and the document that stays of each."""
    return exact_groups(load(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents shuffled uniformly into 24 shards whose row counts differ by one at most."""
    text = F.coalesce("text", F.lit(""))
    documents = load(spark, data_dir, "documents").select(
        "doc_id",
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text).alias("text_crc32"),
    )
    return shuffle_into_shards(documents, SHARDS, key=["doc_id"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The verdict of the URL rules on every page."""
    return judge_urls(load(spark, data_dir, "pages"), URL_RULES)


def simhash_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose 3-word SimHash fingerprints differ in two bits or fewer."""
    return simhash_groups(load(spark, data_dir, "documents"), shingle=3, max_bits=2)


def learned_language_model(documents: DataFrame) -> LanguageModel:
    """A language model of the documents that are not held out: four in five, by id."""
    return fit_language_model(documents.where(f"not ({HELD_OUT})"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, and whether it was held out of learning."""
    documents = load(spark, data_dir, "documents")
    said = identify_languages(documents, learned_language_model(documents))
    return said.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "lang_pred", "score")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, the words lost to 50-word windows of earlier documents, and a digest of the rest."""
    kept = remove_repeated_passages(load(spark, data_dir, "documents"), window=50)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def leaked_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The benchmark questions that each document contains, with the same or other values."""
    return benchmark_leaks(load(spark, data_dir, "documents"), load(spark, data_dir, "benchmark"))


def piece_model(tokenizer_dir: str | None = None) -> bytes:
    """The SentencePiece model in ``tokenizer_dir``, or in TOKENIZER_DIR if not given."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], PIECE_MODEL).read_bytes()


def piece_round_trip(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    model = piece_model(tokenizer_dir)
    encoded = encode_pieces(load(spark, data_dir, "documents").select("doc_id", "text"), model)
    return decode_pieces(encoded, model).select(
        "doc_id",
        F.size("piece_ids").alias("n_pieces"),
        "piece_ids",
        F.col("text").eqNullSafe(F.col("decoded")).alias("restored"),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """All documents written to compressed token files and read back from them.

    Per document: where its ids start in the corpus, how many there are with the end id, and
    their checksum. ``tokenizer_dir`` is taken from TOKENIZER_DIR if not given.
    """
    tokenizer = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], BPE_TOKENIZER).read_text("utf-8")
    path = run_dir(spark, "token_files")
    write_token_files(load(spark, data_dir, "documents"), path, tokenizer, END_ID)
    return read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", F.crc32("token_ids").alias("ids_crc32")
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The license notices in all documents."""
    return license_notices(load(spark, data_dir, "documents"))


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight clusters of the embeddings after ten rounds, on components in steps of 1/1024."""
    finite = ~F.exists("embedding", lambda x: F.isnan(x) | (F.abs(x) == float("inf")))
    table = load(spark, data_dir, "embeddings").where(F.coalesce(finite, F.lit(True)))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024))
    vectors, clusters = centroid_clusters(
        table.select("vec_id", steps.alias("embedding")), dims=64, clusters=8, rounds=10, seed=3
    )
    written = F.array_join(F.col("centroid").cast("array<string>"), ",")
    digests = clusters.withColumn("centroid_sha256", F.sha2(written, 256)).drop("centroid")
    return vectors.join(F.broadcast(digests), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language among all documents."""
    return collocations(load(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    return main_texts(load(spark, data_dir, "pages")).withColumn(
        "n_chars", F.char_length("text").cast("bigint")
    )
