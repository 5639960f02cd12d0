from pyspark.sql import Row

from tablelab.operators.summaries import purchase_summary
from tablelab.plans import purchases as P

from .oracle import assert_same, duck


def _lines(spark, lines):
    return spark.createDataFrame([Row(file_name="f", line=x) for x in lines], "file_name string, line string")


def test_purchase_summary_small(spark):
    df = P.valid_purchases(P.parse_purchases(_lines(spark, [
        "u1,pen,1.50", "u2,pen,1.50", "u1,lamp,20.00", "u3,mug,4.25,ignored",
        "u5,pen", "u5,pen,", "u5,pen,x", "", ",,,", "u6,Mug, 2e1 ", "u7,mug,+3.",
    ])))
    r = purchase_summary(df).collect()[0]
    assert (r.purchases, r.users, r.top_product, r.top_count) == (6, 5, "mug", 2)
    assert abs(r.revenue - (1.5 + 1.5 + 20 + 4.25 + 20 + 3)) < 1e-9


def test_purchase_summary_tie_and_empty(spark):
    df = P.valid_purchases(P.parse_purchases(_lines(spark, ["u1,pen,1", "u2,lamp,2"])))
    assert purchase_summary(df).collect()[0].top_product == "lamp"
    empty = P.valid_purchases(P.parse_purchases(_lines(spark, ["bad"])))
    r = purchase_summary(empty).collect()[0]
    assert (r.purchases, r.users, r.revenue, r.top_product, r.top_count) == (0, 0, 0.0, None, 0)


def test_invalid_lines_have_reasons(spark):
    parsed = P.parse_purchases(_lines(spark, ["u,Mug,", "u,Mug,n/a", "u,Mug,9,99"]))
    bad = {r.line: r.reason for r in P.invalid_purchases(parsed).collect()}
    assert bad == {"u,Mug,": P.INVALID_TOO_FEW, "u,Mug,n/a": P.INVALID_PRICE}


def test_purchase_jobs_match_sql(spark, sf001, scratch_dir):
    con = duck(sf001)
    assert_same(P.purchase_report(spark, sf001, scratch_dir + "/q1"), con, P.PURCHASE_REPORT_SQL)
    assert_same(P.purchase_records(spark, sf001, scratch_dir + "/q2"), con, P.PURCHASE_RECORDS_SQL)
    assert_same(P.top_products(spark, sf001), con, P.TOP_PRODUCTS_SQL)
    assert_same(P.purchase_user_summary(spark, sf001), con, P.PURCHASE_USER_SUMMARY_SQL)


def test_report_lines(spark):
    from tablelab.operators.summaries import report_lines

    df = P.valid_purchases(P.parse_purchases(_lines(spark, ["u1,pen,1.50", "u2,pen,1.50", "u1,lamp,20.00"])))
    lines = [r.line for r in report_lines(purchase_summary(df)).collect()]
    assert lines == ["3 lines bought", "2 buyers", "23.00 spent", "bought most often: pen, on 2 lines"]
