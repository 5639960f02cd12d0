"""JVM-style field splitting and strict number parsing."""

from pyspark.sql import functions as F

from tablelab.functions.fields import count_fields, parse_decimal, parse_int, split_fields


def test_split_and_count_follow_jvm_rules(spark):
    cases = {
        "": ([""], 1),
        "a,b,c": (["a", "b", "c"], 3),
        "a,b,": (["a", "b"], 2),
        "a,,b,,": (["a", "", "b"], 3),
        ",,,": ([], 0),
        ",a": (["", "a"], 2),
        "a,\r": (["a", "\r"], 2),
        "a,\n": (["a", "\n"], 2),
    }
    df = spark.createDataFrame([(k,) for k in cases] + [(None,)], "line string")
    got = {r.line: (r.f, r.n) for r in df.select(
        "line", split_fields("line", ",").alias("f"), count_fields("line", ",").alias("n")).collect()}
    for line, (fields, n) in cases.items():
        assert got[line][1] == n, line
        assert got[line][0] == fields, line
    assert got[None] == (None, None)
    census = spark.createDataFrame([("a, b, ",), ("a,b",), (", ",)], "line string")
    counts = [r.n for r in census.select(count_fields("line", ", ").alias("n")).collect()]
    assert counts == [2, 1, 0]


def test_number_parsing(spark):
    texts = ["1.50", " 2e1 ", "+3.", "-4", "n/a", "1,5", ".5", "", None, "7 8", "0x10"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = {r.t: (r.d, r.i) for r in df.select(
        "t", parse_decimal("t").alias("d"), parse_int(F.col("t")).alias("i")).collect()}
    assert got["1.50"] == (1.5, None)
    assert got[" 2e1 "] == (20.0, None)
    assert got["+3."] == (3.0, None)
    assert got["-4"] == (-4.0, -4)
    for bad in ["n/a", "1,5", ".5", "", "7 8", "0x10"]:
        assert got[bad] == (None, None), bad
