"""Telling lasting web pages from short-lived ones (``judged_pages``)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.text import terms
from tablelab.session import checkpointed
from tablelab.sources.tables import load

#: Terms with a weight of their own: the most frequent ones of those on two pages or more.
TERM_FEATURES = 1 << 18
NUMBERS = ["category_score", "links", "images", "text_ratio", "terms_in_text"]


def page_features(pages: DataFrame) -> DataFrame:
    """Pages with their terms and numbers; what is missing or unreadable counts as absent.

    The terms are those of title and body, and the page's subject as a term of its own.
    """
    text = F.from_json("content", "title string, body string")
    words = terms(F.concat_ws(" ", text["title"], text["body"]))
    subject = F.when(F.col("category") != "?", F.concat(F.lit("subject:"), F.lower("category")))
    found = pages.withColumn("words", F.coalesce(words, F.array().cast("array<string>")))
    return found.withColumn("terms_in_text", F.log1p(F.size("words"))).select(
        "page_id", "split", F.col("label").cast("double").alias("label"),
        F.array_compact(F.array_append("words", subject)).alias("words"),
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in NUMBERS],
    )


def board_page_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logistic regression on the judged train pages; judges every test page.

    Returns ``page_id``, the judged ``label`` (null where nobody judged), ``predicted_label``
    and ``lasting``, the probability that the page is lasting.
    """
    pages = checkpointed(page_features(load(spark, data_dir, "judged_pages")))
    stages = [
        CountVectorizer(inputCol="words", outputCol="counts", vocabSize=TERM_FEATURES, minDF=2),
        IDF(inputCol="counts", outputCol="weights"),
        VectorAssembler(inputCols=NUMBERS, outputCol="numbers"),
        StandardScaler(inputCol="numbers", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=["weights", "scaled"], outputCol="features"),
        LogisticRegression(regParam=0.05, elasticNetParam=0.0, maxIter=50),
    ]
    model = Pipeline(stages=stages).fit(pages.where("split = 'train' and label is not null"))
    return model.transform(pages.where("split = 'test'")).select(
        "page_id",
        F.col("label").cast("int").alias("label"),
        F.col("prediction").cast("int").alias("predicted_label"),
        vector_to_array("probability")[1].alias("lasting"),
    )
