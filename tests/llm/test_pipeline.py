"""Every stage of the corpus pipeline on made-up documents with one fault each."""

import random

import corpus_pipeline
import pytest
from pyspark.sql import functions as F
from tablelab.llm.stored import stored
from tablelab.session import run_dir

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def made_up_documents():
    """Texts by id, and the ids that should be left at the end."""
    rng = random.Random(9)
    words = ["".join(rng.choices("abcdefghiklmnoprstu", k=rng.randrange(2, 9))) for _ in range(900)]
    texts = {i: " ".join(rng.choices(words, k=rng.randrange(150, 400))) for i in range(1, 41)}
    question = " ".join(rng.choices(words, k=25))
    clean = set(texts)
    texts |= {100: None, 101: "", 102: "123 456 !!"}
    texts |= {200: texts[1].upper(), 201: texts[1]}  # of equal texts the largest id stays
    texts |= {300: texts[2] + " " + words[0]}  # of near copies the smallest id stays
    texts |= {400: texts[3] + " " + question + " " + texts[4]}
    return texts, question, clean - {1} | {201}


@pytest.fixture(scope="module")
def data_dir(spark):
    texts, question, _ = made_up_documents()
    path = run_dir(spark, "made_up")
    rows = [(i, t, "aa", None, len(t or "")) for i, t in texts.items()]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_drops_its_own_kind(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    columns, left = docs.columns, {r.doc_id for r in docs.collect()}
    for (name, stage), gone in zip(
        corpus_pipeline.STAGES, [{100, 101, 102}, {1, 200}, {300}, {400}, set()], strict=True
    ):
        docs = stored(stage(spark, docs, data_dir))
        left -= gone
        assert sorted(r.doc_id for r in docs.select("doc_id").collect()) == sorted(left), name
        assert docs.columns == columns + ["piece_ids"] * (name == "pieces")
    assert left == made_up_documents()[2]


def test_an_empty_table_goes_through(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, data_dir)
    assert docs.count() == 0


def test_unlabelled_documents_stay(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, docs, data_dir)
    assert docs.count() - kept.count() == 3
    assert kept.where("text is null or text in ('', '123 456 !!')").count() == 0


def test_null_and_repeated_ids_are_judged_row_by_row(spark, data_dir):
    """Each made-up text comes with a null id and with an id that all texts share."""
    texts, question, _ = made_up_documents()
    bad = f"{texts[5]} {question} {texts[6]}"
    rows = [(i, t, "aa", None, 1) for t in (texts[7], texts[8], texts[8], bad, None, "12") for i in (None, 1)]
    docs = stored(spark.createDataFrame(rows, SCHEMA))
    for (_, stage), left in zip(corpus_pipeline.STAGES[:4], (8, 3, 3, 2), strict=True):
        docs = stored(stage(spark, docs, data_dir))
        assert docs.count() == left
    assert {r.text for r in docs.collect()} == {texts[7], texts[8]}
