"""Census jobs over raw census lines (``census_lines``: ``file_name``, ``line``).

A line holds 15 fields separated by a comma and a space. It is split with JVM split
semantics (trailing empty fields dropped, an empty line is one field), and only lines
with exactly 15 fields are kept; ragged lines are dropped without notice, and
``census_ragged_rows`` reports how many there were. Fields keep their case and spaces.
"""

from __future__ import annotations

from functools import reduce
from multiprocessing.pool import ThreadPool

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier, RandomForestClassifier
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.fields import INTEGER_PATTERN, split_fields
from tablelab.models.clustering import assign, fit_kmeans
from tablelab.models.trees import fit_tree, score
from tablelab.operators.dictionaries import encode_columns, sorted_dictionary
from tablelab.operators.metrics import (
    CLASS_METRICS_SQL,
    SUMMARY_METRICS_SQL,
    class_metrics,
    confusion_matrix,
    metric_rows,
    summary_metrics,
)
from tablelab.operators.summaries import profile_counts
from tablelab.session import checkpointed, run_dir
from tablelab.sources.tables import load

SEP = ", "
FIELD_COUNT = 15
TRAIN_FILE = "census/income.train"
TEST_FILE = "census/income.test"

# Names of the 15 fields, in file order, and which of them are integers.
FIELD_NAMES = [
    "age", "work_class", "weight", "education", "education_years", "marital_status",
    "occupation", "relationship", "group_name", "sex", "capital_gain", "capital_loss",
    "hours_per_week", "home_region", "income_label",
]
INTEGER_FIELDS = {
    "age": "int", "weight": "bigint", "education_years": "int", "capital_gain": "bigint",
    "capital_loss": "bigint", "hours_per_week": "int",
}
# The category fields that get code dictionaries, in feature order.
CATEGORY_FIELDS = [
    "work_class", "education", "marital_status", "occupation", "relationship",
    "group_name", "sex", "home_region",
]
# The numeric fields of a feature vector, in feature order.
NUMERIC_FIELDS = [
    "age", "weight", "education_years", "capital_gain", "capital_loss", "hours_per_week",
]
POSITIVE_LABEL = ">50K"


def with_fields(lines: DataFrame) -> DataFrame:
    """Add ``fields`` (the split line) and ``field_count``.

    The fields are exploded from an array of one, as Spark would otherwise split the line
    again for every condition on a field.
    """
    return lines.withColumn("fields", F.explode(F.array(split_fields("line", SEP)))).withColumn(
        "field_count", F.size("fields").cast("int")
    )


def kept_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with exactly 15 fields, with their ``fields`` array."""
    return with_fields(load(spark, data_dir, "census_lines")).where(
        F.col("field_count") == FIELD_COUNT
    )


def _int_field(f, type_name: str):
    return F.when(f.rlike(INTEGER_PATTERN), f.try_cast(type_name))


def to_records(kept: DataFrame) -> DataFrame:
    """Named, typed records: '?' becomes null, integers that do not parse become null,
    and one trailing dot is dropped from the income label."""
    cols = [F.col("file_name").alias("source_file")]
    for i, name in enumerate(FIELD_NAMES):
        f = F.col("fields")[i]
        if name in INTEGER_FIELDS:
            cols.append(_int_field(f, INTEGER_FIELDS[name]).alias(name))
        elif name == "income_label":
            cols.append(
                F.when(f != "?", F.regexp_replace(f, r"\.\z", "")).alias(name)
            )
        else:
            cols.append(F.when(f != "?", f).alias(name))
    return kept.select(*cols)


def census_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed record per well-formed line, repeats included."""
    return to_records(kept_lines(spark, data_dir))


def census_frequency_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Marital status, education, and marital status of doctorate holders, counted in
    one scan over well-formed lines."""
    kept = kept_lines(spark, data_dir)
    f = F.col("fields")
    pairs = F.array(
        F.struct(F.lit("marital_status").alias("table_name"), f[5].alias("value")),
        F.struct(F.lit("education").alias("table_name"), f[3].alias("value")),
        F.when(
            f[3] == "Doctorate",
            F.struct(F.lit("doctorate_marital_status").alias("table_name"), f[5].alias("value")),
        ),
    )
    return (
        kept.select(F.explode(F.filter(pairs, lambda x: x.isNotNull())).alias("p"))
        .groupBy("p.table_name", "p.value")
        .agg(F.count(F.lit(1)).alias("count"))
    )


def census_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines per file and field count, and whether the parser keeps that count."""
    lines = with_fields(load(spark, data_dir, "census_lines"))
    return lines.groupBy("file_name", "field_count").agg(
        F.count(F.lit(1)).alias("lines")
    ).withColumn("kept", F.col("field_count") == FIELD_COUNT)


def census_profile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """A frequency table for every category field of the records, in one pass."""
    cols = CATEGORY_FIELDS + ["income_label"]
    return profile_counts(census_records(spark, data_dir), cols)


# The statement appended to every record: total capital movement and age times hours.
CAPITAL_AND_HOURS_STATEMENT = (
    "SELECT *, capital_gain + capital_loss AS capital_total, "
    "age * hours_per_week AS age_hours FROM __THIS__"
)


def census_sql_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records with SQL-computed columns added by a SQL transformer stage."""
    stage = SQLTransformer(statement=CAPITAL_AND_HOURS_STATEMENT)
    return stage.transform(census_records(spark, data_dir))


def census_population_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated population and share of high incomes by education, marital status and sex.

    A record stands for as many people as its weight. There is a row for every combination of
    values of each subset of the three fields; ``by_<field>`` tells whether a field is in the
    subset, so that a null in it means unknown, not all.
    """
    fields = ["education", "marital_status", "sex"]
    sums = ["records", "population", "high_income", "known_income"]
    weight, label = F.coalesce("weight", F.lit(0)), F.col("income_label")
    # Subtotals are taken of the few combinations, not of the records.
    combinations = census_records(spark, data_dir).groupBy(*fields).agg(
        F.count(F.lit(1)).alias("records"),
        F.sum(weight).alias("population"),
        F.sum(F.when(label == POSITIVE_LABEL, weight).otherwise(0)).alias("high_income"),
        F.sum(F.when(label.isNotNull(), weight).otherwise(0)).alias("known_income"),
    )
    subsets = combinations.cube(*fields).agg(
        *[(F.grouping(f) == 0).alias(f"by_{f}") for f in fields], *[F.sum(s).alias(s) for s in sums]
    )
    share = F.when(F.col("known_income") != 0, F.col("high_income") / F.col("known_income"))
    return subsets.select(
        *[f"by_{f}" for f in fields], *fields, "records", "population", share.alias("high_income_share")
    )


def _category_values(kept: DataFrame) -> DataFrame:
    f = F.col("fields")
    idx = {name: i for i, name in enumerate(FIELD_NAMES)}
    pairs = F.array(
        *[F.struct(F.lit(n).alias("field_name"), f[idx[n]].alias("value")) for n in CATEGORY_FIELDS]
    )
    return kept.select(F.explode(pairs).alias("p")).select("p.*")


def dictionaries_of(kept: DataFrame) -> DataFrame:
    """Per category field, the distinct raw values ('?' included) coded in code-point order."""
    return sorted_dictionary(_category_values(kept), "field_name", "value")


def census_dictionaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code dictionary for each category field of the well-formed lines."""
    return dictionaries_of(kept_lines(spark, data_dir))


def feature_vectors(kept: DataFrame) -> DataFrame:
    """Labelled feature vectors: six integers, then the codes of eight category fields."""
    idx = {name: i for i, name in enumerate(FIELD_NAMES)}
    f = F.col("fields")
    raw = kept.select(
        F.col("file_name").alias("source_file"),
        *[_int_field(f[idx[n]], "bigint").alias(n) for n in NUMERIC_FIELDS],
        *[f[idx[n]].alias(n) for n in CATEGORY_FIELDS],
        F.regexp_replace(f[14], r"\.\z", "").alias("__label_text"),
    ).where(F.greatest(*[F.col(n).isNull() for n in NUMERIC_FIELDS]) == F.lit(False))
    encoded = encode_columns(
        raw, dictionaries_of(kept), {n: n for n in CATEGORY_FIELDS}
    )
    return encoded.select(
        "source_file",
        F.when(F.col("__label_text") == POSITIVE_LABEL, 1.0).otherwise(0.0).alias("label"),
        F.array(
            *[F.col(n).cast("double") for n in NUMERIC_FIELDS],
            *[F.col(f"{n}_code").cast("double") for n in CATEGORY_FIELDS],
        ).alias("features"),
    )


def census_feature_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """One labelled numeric feature vector per well-formed record with integer numbers."""
    return feature_vectors(kept_lines(spark, data_dir))


def _fit_and_score(vectors: DataFrame, estimator) -> DataFrame:
    # Saved once, so that the steps of the fit do not parse and encode the lines again.
    data = checkpointed(vectors).withColumn("vec", array_to_vector("features"))
    train = data.where(F.col("source_file") == TRAIN_FILE)
    test = data.where(F.col("source_file") == TEST_FILE)
    model = Pipeline(stages=[estimator]).fit(train)
    return model.transform(test).select("label", "features", "prediction")


def _tree() -> DecisionTreeClassifier:
    return DecisionTreeClassifier(
        featuresCol="vec", labelCol="label", maxDepth=8, maxBins=64, seed=11
    )


def census_tree_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """A decision tree fitted on the train file, scoring every test record."""
    return _fit_and_score(census_feature_vectors(spark, data_dir), _tree())


def _evaluate(spark: SparkSession, scored: DataFrame, name: str,
              predictions_to: str | None) -> DataFrame:
    path = predictions_to or run_dir(spark, "predictions", name)
    scored.select("label", "prediction").write.mode("errorifexists").parquet(path)
    written = spark.read.parquet(path)
    return metric_rows(summary_metrics(written))


def census_tree_evaluation(
    spark: SparkSession, data_dir: str, predictions_to: str | None = None
) -> DataFrame:
    """Encode records, fit a tree on the train file, write the test predictions, and
    report accuracy and weighted precision, recall, F-measure and false-positive rate."""
    scored = census_tree_predictions(spark, data_dir)
    return _evaluate(spark, scored, "census_tree", predictions_to)


def census_tree_tuning(
    spark: SparkSession, data_dir: str, folds: int = 5, predictions_to: str | None = None
) -> DataFrame:
    """Choose a tree's impurity measure and depth on the train file, then test the choice once.

    Train records are dealt into folds by their content, so that repeated records can't be both
    learned from and predicted. Every candidate predicts each fold after learning the others.
    The best one, or of equally good ones the shallowest, learns all train records and scores
    the test file. All predictions are written below ``predictions_to`` with their labels, and
    the accuracies are computed from there.
    """
    predictions_to = predictions_to or run_dir(spark, "predictions", "census_tree_tuning")
    vectors = census_feature_vectors(spark, data_dir)
    fold = F.pmod(F.xxhash64("label", "features"), F.lit(folds)).cast("int")
    data = checkpointed(
        vectors.select("source_file", "label", array_to_vector("features").alias("features"), fold.alias("fold"))
    )
    train = data.where(F.col("source_file") == TRAIN_FILE)

    def accuracy(scored: DataFrame, *path: str) -> float | None:
        written = "/".join([predictions_to, *path])
        scored.write.parquet(written)
        return spark.read.parquet(written).agg(F.avg((F.col("label") == F.col("prediction")).cast("int"))).first()[0]

    def left_out(impurity: str, depth: int, fold: int) -> DataFrame:
        tree = fit_tree(train.where(F.col("fold") != fold), impurity=impurity, maxDepth=depth, maxBins=64)
        return score(tree, train.where(F.col("fold") == fold))

    def validate(candidate: tuple[int, str]) -> float | None:
        depth, impurity = candidate
        parts = [left_out(impurity, depth, fold) for fold in range(folds)]
        return accuracy(reduce(DataFrame.union, parts), "validation", f"impurity={impurity}", f"max_depth={depth}")

    candidates = [(depth, impurity) for depth in (2, 5, 10) for impurity in ("entropy", "gini")]
    # Most of a fit is waiting for small jobs, so candidates are validated side by side.
    with ThreadPool(len(candidates)) as pool:
        found = pool.map(validate, candidates)
    best = max(range(len(found)), key=lambda i: (found[i] or 0.0, -i))
    depth, impurity = candidates[best]
    tree = fit_tree(train, impurity=impurity, maxDepth=depth, maxBins=64)
    tested = accuracy(score(tree, data.where(F.col("source_file") == TEST_FILE)), "test")
    rows = [
        (impurity, depth, found[i], i == best, tested if i == best else None)
        for i, (depth, impurity) in enumerate(candidates)
    ]
    return spark.createDataFrame(
        rows, "impurity string, max_depth int, validation_accuracy double, chosen boolean, test_accuracy double"
    )


def census_income_forest(
    spark: SparkSession, data_dir: str, predictions_to: str | None = None
) -> DataFrame:
    """A random forest on the train file, evaluated on the written test predictions."""
    forest = RandomForestClassifier(
        featuresCol="vec", labelCol="label", numTrees=40, maxDepth=8, maxBins=64, seed=13
    )
    scored = _fit_and_score(census_feature_vectors(spark, data_dir), forest)
    return _evaluate(spark, scored, "census_forest", predictions_to)


def rule_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """(label, prediction) pairs of a fixed rule: predict '>50K' from 13+ years of school."""
    rec = census_records(spark, data_dir).where(
        F.col("education_years").isNotNull() & F.col("income_label").isNotNull()
    )
    return rec.select(
        F.when(F.col("income_label") == POSITIVE_LABEL, 1.0).otherwise(0.0).alias("label"),
        F.when(F.col("education_years") >= 13, 1.0).otherwise(0.0).alias("prediction"),
    )


def tree_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return confusion_matrix(rule_pairs(spark, data_dir))


def tree_class_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return class_metrics(rule_pairs(spark, data_dir))


def tree_summary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return summary_metrics(rule_pairs(spark, data_dir))


def census_anomaly_scores(
    spark: SparkSession, data_dir: str, k: int = 10, top: int = 100
) -> DataFrame:
    """The ``top`` records farthest from their nearest k-means centre, over the six
    standardised numbers of the feature vectors."""
    kept = kept_lines(spark, data_dir)
    idx = {name: i for i, name in enumerate(FIELD_NAMES)}
    f = F.col("fields")
    nums = kept.select(
        F.col("file_name").alias("source_file"),
        "line",
        *[_int_field(f[idx[n]], "bigint").cast("double").alias(n) for n in NUMERIC_FIELDS],
    ).where(F.greatest(*[F.col(n).isNull() for n in NUMERIC_FIELDS]) == F.lit(False))
    stats = nums.agg(
        *[F.avg(n).alias(f"m_{n}") for n in NUMERIC_FIELDS],
        *[F.stddev_samp(n).alias(f"s_{n}") for n in NUMERIC_FIELDS],
    ).first()
    std = []
    for n in NUMERIC_FIELDS:
        m, s = stats[f"m_{n}"], stats[f"s_{n}"]
        if m is None or s is None or s == 0:
            std.append(F.lit(0.0))
        else:
            std.append((F.col(n) - F.lit(m)) / F.lit(s))
    # Saved once, so that the steps of the fit do not parse the lines again.
    points = checkpointed(nums.select("source_file", "line", F.array(*std).alias("z")))
    fit = fit_kmeans(points, "z", k)
    if not fit.centers:
        return spark.createDataFrame([], "rank int, source_file string, line string, score double")
    scored = assign(points, "z", fit.centers, "cluster", "score")
    best = scored.orderBy(F.desc("score"), F.asc("line")).limit(top)
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("score"), F.asc("line"))
    # At most ``top`` rows reach this window.
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), "source_file", "line", "score"
    )


# DuckDB statements for tests.
CENSUS_FIELDS_SQL = r"""
SELECT file_name, line,
       CASE WHEN line = '' THEN ['']
            WHEN regexp_replace(line, '(, )+$', '') = '' THEN []::VARCHAR[]
            ELSE string_split(regexp_replace(line, '(, )+$', ''), ', ') END AS f
FROM census_lines
"""

CENSUS_RECORDS_SQL = rf"""
WITH s AS ({CENSUS_FIELDS_SQL}), k AS (SELECT * FROM s WHERE len(f) = 15)
SELECT file_name AS source_file,
  CASE WHEN regexp_matches(f[1], '^[+-]?[0-9]+$') THEN TRY_CAST(f[1] AS INTEGER) END AS age,
  nullif(f[2], '?') AS work_class,
  CASE WHEN regexp_matches(f[3], '^[+-]?[0-9]+$') THEN TRY_CAST(f[3] AS BIGINT) END AS weight,
  nullif(f[4], '?') AS education,
  CASE WHEN regexp_matches(f[5], '^[+-]?[0-9]+$') THEN TRY_CAST(f[5] AS INTEGER) END AS education_years,
  nullif(f[6], '?') AS marital_status, nullif(f[7], '?') AS occupation,
  nullif(f[8], '?') AS relationship, nullif(f[9], '?') AS group_name, nullif(f[10], '?') AS sex,
  CASE WHEN regexp_matches(f[11], '^[+-]?[0-9]+$') THEN TRY_CAST(f[11] AS BIGINT) END AS capital_gain,
  CASE WHEN regexp_matches(f[12], '^[+-]?[0-9]+$') THEN TRY_CAST(f[12] AS BIGINT) END AS capital_loss,
  CASE WHEN regexp_matches(f[13], '^[+-]?[0-9]+$') THEN TRY_CAST(f[13] AS INTEGER) END AS hours_per_week,
  nullif(f[14], '?') AS home_region,
  CASE WHEN f[15] <> '?' THEN regexp_replace(f[15], '\.$', '') END AS income_label
FROM k
"""

CENSUS_POPULATION_REPORT_SQL = f"""
WITH r AS ({CENSUS_RECORDS_SQL}), w AS (SELECT * REPLACE (coalesce(weight, 0) AS weight) FROM r)
SELECT grouping(education) = 0 AS by_education, grouping(marital_status) = 0 AS by_marital_status,
       grouping(sex) = 0 AS by_sex, education, marital_status, sex, count(*)::BIGINT AS records,
       sum(weight)::BIGINT AS population,
       coalesce(sum(weight) FILTER (income_label = '>50K'), 0)::DOUBLE
         / nullif(sum(weight) FILTER (income_label IS NOT NULL), 0) AS high_income_share
FROM w GROUP BY CUBE (education, marital_status, sex)
"""

CENSUS_FREQUENCY_TABLES_SQL = f"""
WITH s AS ({CENSUS_FIELDS_SQL}), k AS (SELECT * FROM s WHERE len(f) = 15)
SELECT 'marital_status' AS table_name, f[6] AS value, count(*)::BIGINT AS count FROM k GROUP BY 2
UNION ALL
SELECT 'education', f[4], count(*) FROM k GROUP BY 2
UNION ALL
SELECT 'doctorate_marital_status', f[6], count(*) FROM k WHERE f[4] = 'Doctorate' GROUP BY 2
"""

CENSUS_RAGGED_ROWS_SQL = f"""
WITH s AS ({CENSUS_FIELDS_SQL})
SELECT file_name, field_count, count(*)::BIGINT AS lines, field_count = 15 AS kept
FROM (SELECT file_name, len(f)::INTEGER AS field_count FROM s) GROUP BY 1, 2
"""

CENSUS_PROFILE_COUNTS_SQL = f"""
WITH r AS ({CENSUS_RECORDS_SQL})
SELECT column_name, value, count(*)::BIGINT AS count FROM (
  SELECT 'work_class' AS column_name, work_class AS value FROM r
  UNION ALL SELECT 'education' AS column_name, education AS value FROM r
  UNION ALL SELECT 'marital_status' AS column_name, marital_status AS value FROM r
  UNION ALL SELECT 'occupation' AS column_name, occupation AS value FROM r
  UNION ALL SELECT 'relationship' AS column_name, relationship AS value FROM r
  UNION ALL SELECT 'group_name' AS column_name, group_name AS value FROM r
  UNION ALL SELECT 'sex' AS column_name, sex AS value FROM r
  UNION ALL SELECT 'home_region' AS column_name, home_region AS value FROM r
  UNION ALL SELECT 'income_label' AS column_name, income_label AS value FROM r
) GROUP BY 1, 2
"""

CENSUS_SQL_COLUMNS_SQL = f"""
WITH r AS ({CENSUS_RECORDS_SQL})
SELECT *, capital_gain + capital_loss AS capital_total, age * hours_per_week AS age_hours FROM r
"""

CENSUS_DICTIONARIES_SQL = f"""
WITH s AS ({CENSUS_FIELDS_SQL}), k AS (SELECT * FROM s WHERE len(f) = 15),
v AS (
  SELECT DISTINCT * FROM (
    SELECT 'work_class' AS field_name, f[2] AS value FROM k UNION ALL
    SELECT 'education', f[4] FROM k UNION ALL SELECT 'marital_status', f[6] FROM k UNION ALL
    SELECT 'occupation', f[7] FROM k UNION ALL SELECT 'relationship', f[8] FROM k UNION ALL
    SELECT 'group_name', f[9] FROM k UNION ALL SELECT 'sex', f[10] FROM k UNION ALL
    SELECT 'home_region', f[14] FROM k)
)
SELECT field_name, value,
       (row_number() OVER (PARTITION BY field_name ORDER BY value) - 1)::INTEGER AS code
FROM v
"""

RULE_PAIRS_SQL = f"""
SELECT CASE WHEN income_label = '>50K' THEN 1.0 ELSE 0.0 END::DOUBLE AS label,
       CASE WHEN education_years >= 13 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction
FROM ({CENSUS_RECORDS_SQL}) WHERE education_years IS NOT NULL AND income_label IS NOT NULL
"""

TREE_CONFUSION_MATRIX_SQL = f"""
SELECT label, prediction, count(*)::BIGINT AS count FROM ({RULE_PAIRS_SQL}) GROUP BY 1, 2
"""

TREE_CLASS_METRICS_SQL = CLASS_METRICS_SQL.replace(
    "WITH cm AS", f"WITH pairs AS ({RULE_PAIRS_SQL}), cm AS", 1
)

TREE_SUMMARY_METRICS_SQL = SUMMARY_METRICS_SQL.replace(
    "WITH cls AS", f"WITH pairs AS ({RULE_PAIRS_SQL}), cls AS", 1
)
