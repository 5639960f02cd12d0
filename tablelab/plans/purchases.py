"""Purchase jobs over raw purchase lines (``purchase_log``: ``file_name``, ``line``).

A line is ``user,product,price``. It is split on every comma with trailing empty fields
dropped; it is valid when it then has at least three fields and the third, trimmed of
white space, is a decimal number. Later fields are ignored. User and product names are
compared exactly as written. Invalid lines are never silently lost: ``parse_purchases``
keeps them with a reason, and the jobs write them to a quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelab.functions.fields import count_fields, field, is_decimal, parse_decimal, split_fields
from tablelab.operators.summaries import purchase_summary, report_lines, top_values
from tablelab.session import checkpointed, run_dir
from tablelab.sources.tables import load

INVALID_TOO_FEW = "fewer than three fields"
INVALID_PRICE = "price is not a decimal number"


def rejection(line: str = "line") -> Column:
    """Why a raw line is not a purchase; null if it is one."""
    enough = F.coalesce(count_fields(line, ",") >= 3, F.lit(False))
    return F.when(~enough, F.lit(INVALID_TOO_FEW)).when(
        ~is_decimal(field(split_fields(line, ","), 2)), F.lit(INVALID_PRICE)
    )


def parse_purchases(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``user``, ``product``, ``price``, ``valid`` and ``reason`` to raw lines."""
    fields = split_fields(line, ",")
    reason = rejection(line)
    return lines.select(
        "*",
        field(fields, 0).alias("user"),
        field(fields, 1).alias("product"),
        F.when(reason.isNull(), parse_decimal(field(fields, 2))).alias("price"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def valid_purchases(parsed: DataFrame) -> DataFrame:
    return parsed.where("valid").select("file_name", "user", "product", "price")


def invalid_purchases(parsed: DataFrame) -> DataFrame:
    """Quarantine rows: the file, the line as read and why it was set aside."""
    return parsed.where(~F.col("valid")).select("file_name", "line", "reason")


def quarantine(df: DataFrame, path: str) -> None:
    df.write.mode("errorifexists").parquet(path)


def _parsed_log(spark: SparkSession, data_dir: str, quarantine_to: str | None) -> DataFrame:
    parsed = parse_purchases(load(spark, data_dir, "purchase_log"))
    if quarantine_to is not None:
        quarantine(invalid_purchases(parsed), quarantine_to)
    return parsed


def purchase_records(
    spark: SparkSession, data_dir: str, quarantine_to: str | None = None
) -> DataFrame:
    """Typed purchases from raw lines, one row per valid line, repeats included.

    Invalid lines go to ``quarantine_to`` (default: a fresh folder under the checkpoint
    root) with the file name, the text and the reason.
    """
    quarantine_to = quarantine_to or run_dir(spark, "quarantine", "purchase_log")
    return valid_purchases(_parsed_log(spark, data_dir, quarantine_to))


def purchase_report(
    spark: SparkSession, data_dir: str, quarantine_to: str | None = None
) -> DataFrame:
    """Purchases, distinct buyers, revenue and the most purchased product with its count."""
    quarantine_to = quarantine_to or run_dir(spark, "quarantine", "purchase_log")
    valid = valid_purchases(_parsed_log(spark, data_dir, quarantine_to))
    return purchase_summary(valid, "user", "product", "price")


def purchase_report_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The purchase report as lines to print."""
    return report_lines(purchase_report(spark, data_dir))


def top_products(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` products on most valid lines; ties to the smaller product."""
    valid = valid_purchases(parse_purchases(load(spark, data_dir, "purchase_log")))
    return top_values(valid, "product", k, count_name="purchases").select(
        F.col("rank").cast("int"), "product", F.col("purchases").cast("bigint")
    )


def purchase_user_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per buyer: valid lines, distinct products and money spent."""
    valid = valid_purchases(parse_purchases(load(spark, data_dir, "purchase_log")))
    return valid.groupBy("user").agg(
        F.count(F.lit(1)).alias("purchases"),
        F.count_distinct("product").alias("products"),
        F.sum("price").alias("spent"),
    )


def purchase_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every purchase line that does not parse: file name, the line as read, and why."""
    return invalid_purchases(parse_purchases(load(spark, data_dir, "purchase_log")))


def purchase_product_rules(
    spark: SparkSession, data_dir: str, min_percent: int = 1
) -> DataFrame:
    """Products bought by the same users, with support, confidence and lift in both directions.

    Two products form a pair if at least ``min_percent`` percent of all users bought both.
    Products that fewer users bought can't be in one and go before users' products are paired.
    What is left per user is at most 100 / ``min_percent`` times the products that users buy on
    average, so that a user who buys everything costs no more pairs than that allows.
    """
    valid = valid_purchases(parse_purchases(load(spark, data_dir, "purchase_log")))
    bought = checkpointed(valid.select("user", "product").distinct())
    users = bought.select(F.count_distinct("user").alias("n"))
    often = F.col("users") * 100 >= F.col("n") * min_percent
    products = checkpointed(
        bought.groupBy("product").agg(F.count(F.lit(1)).alias("users")).crossJoin(users).where(often)
    )
    baskets = (
        bought.join(products.select("product"), "product")
        .groupBy("user")
        .agg(F.array_sort(F.collect_list("product")).alias("basket"))
    )
    first = baskets.select("basket", F.posexplode("basket").alias("at", "a"))
    pairs = (
        first.select("a", F.explode(F.expr("slice(basket, at + 2, size(basket))")).alias("b"))
        .groupBy("a", "b")
        .agg(F.count(F.lit(1)).alias("users_both"))
    )
    rules = pairs.select(
        F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"),
        "users_both",
    ).select(F.col("p.a").alias("product"), F.col("p.b").alias("other_product"), "users_both")
    other = products.select(F.col("product").alias("other_product"), F.col("users").alias("other_users"))
    both = F.col("users_both")
    return (
        rules.join(products, "product")
        .join(other, "other_product")
        .where(both * 100 >= F.col("n") * min_percent)
        .select(
            "product",
            "other_product",
            "users_both",
            (both / F.col("n")).alias("support"),
            (both / F.col("users")).alias("confidence"),
            (both / F.col("users") / (F.col("other_users") / F.col("n"))).alias("lift"),
        )
    )


def approx_top_products(
    spark: SparkSession, data_dir: str, share: float = 0.01, slack: float = 0.001
) -> DataFrame:
    """Products on at least ``share`` of the valid lines, found with bounded memory.

    A frequent-items pass (a Misra-Gries style summary, at most about ``1 / (share -
    slack)`` counters per task) names every product that could reach ``share - slack`` of
    the lines. A second pass counts only those candidates, exactly, together with the
    number of valid lines; products at or above ``share`` are reported.
    """
    valid = valid_purchases(parse_purchases(load(spark, data_dir, "purchase_log")))
    found = valid.select("product").stat.freqItems(["product"], support=share - slack).first()
    candidates = [c for c in (found[0] if found else []) if c is not None]
    # All other products are one group, so there is a row more than there are candidates.
    candidate = F.when(F.col("product").isin(candidates), F.col("product"))
    counts = {r["c"]: r["count"] for r in valid.groupBy(candidate.alias("c")).count().collect()}
    m = sum(counts.values())
    rows = [(c, n) for c, n in counts.items() if c is not None and n >= share * m]
    return spark.createDataFrame(rows, "product string, approx_purchases bigint")


# DuckDB statements stating the same results over the raw table, for tests.
PURCHASE_LINES_SQL = r"""
WITH s AS (
  SELECT file_name, line,
         CASE WHEN line = '' THEN ['']
              WHEN regexp_replace(line, '(,)+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(line, '(,)+$', ''), ',') END AS f
  FROM purchase_log
), p AS (
  SELECT file_name, line, f[1] AS "user", f[2] AS product,
         regexp_replace(f[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g') AS price_text,
         len(f) AS n
  FROM s
)
SELECT file_name, "user", product, CAST(price_text AS DOUBLE) AS price
FROM p
WHERE n >= 3 AND regexp_matches(price_text, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$')
"""

PURCHASE_RECORDS_SQL = PURCHASE_LINES_SQL

PURCHASE_QUARANTINE_SQL = r"""
WITH s AS (
  SELECT file_name, line,
         CASE WHEN line = '' THEN 1
              WHEN regexp_replace(line, '(,)+$', '') = '' THEN 0
              ELSE len(string_split(regexp_replace(line, '(,)+$', ''), ',')) END AS n,
         regexp_replace(string_split(line, ',')[3], '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g')
           AS price_text
  FROM purchase_log
)
SELECT file_name, line,
       CASE WHEN n < 3 THEN 'fewer than three fields' ELSE 'price is not a decimal number' END AS reason
FROM s
WHERE n < 3 OR NOT coalesce(regexp_matches(price_text, '^[+-]?[0-9]+(\.[0-9]*)?([eE][+-]?[0-9]+)?$'), false)
"""

PURCHASE_REPORT_SQL = f"""
WITH v AS ({PURCHASE_LINES_SQL}),
pp AS (SELECT product, count(*) AS n FROM v GROUP BY product),
top AS (SELECT product, n FROM pp ORDER BY n DESC, product LIMIT 1)
SELECT (SELECT count(*) FROM v)::BIGINT AS purchases,
       (SELECT count(DISTINCT "user") FROM v)::BIGINT AS users,
       coalesce((SELECT sum(price) FROM v), 0.0)::DOUBLE AS revenue,
       (SELECT product FROM top) AS top_product,
       coalesce((SELECT n FROM top), 0)::BIGINT AS top_count
"""

TOP_PRODUCTS_SQL = f"""
WITH v AS ({PURCHASE_LINES_SQL})
SELECT (row_number() OVER (ORDER BY count(*) DESC, product))::INTEGER AS rank,
       product, count(*)::BIGINT AS purchases
FROM v GROUP BY product ORDER BY purchases DESC, product LIMIT 3
"""

PURCHASE_USER_SUMMARY_SQL = f"""
WITH v AS ({PURCHASE_LINES_SQL})
SELECT "user", count(*)::BIGINT AS purchases, count(DISTINCT product)::BIGINT AS products,
       sum(price)::DOUBLE AS spent
FROM v GROUP BY "user"
"""

PURCHASE_PRODUCT_RULES_SQL = f"""
WITH bought AS (SELECT DISTINCT "user", product FROM ({PURCHASE_RECORDS_SQL})),
     n AS (SELECT count(DISTINCT "user") AS n FROM bought),
     p AS (SELECT product, count(*) AS users FROM bought GROUP BY product),
     both_ AS (SELECT a.product, b.product AS other_product, count(*) AS users_both
               FROM bought a JOIN bought b ON a."user" = b."user" AND a.product <> b.product GROUP BY 1, 2)
SELECT product, other_product, users_both::BIGINT AS users_both, users_both / n AS support,
       users_both / p.users AS confidence, users_both / p.users / (q.users / n) AS lift
FROM both_ JOIN p USING (product) JOIN p q ON q.product = other_product, n WHERE 100 * users_both >= n
"""
