"""Table operators on small made-up inputs."""

from pyspark.sql import Row
from tablelab.operators.dictionaries import build_positional_dictionary, invert_dictionary
from tablelab.operators.records import filter_arity, period_averages, project_fields, sql_transform
from tablelab.operators.summaries import profile_counts, top_values, value_counts
from tablelab.plans.faces import to_grid
from tablelab.plans.players import unpack_series


def test_sql_transform_appends_columns(spark):
    df = spark.createDataFrame([("pen", 3, 1.5), ("lamp", 1, 20.0)], "product string, n int, price double")
    out = sql_transform(df, "SELECT *, n * price AS total, price - 1 AS reduced FROM __THIS__ WHERE n > 0")
    assert sorted((r.product, r.total, r.reduced) for r in out.collect()) == [
        ("lamp", 20.0, 19.0), ("pen", 4.5, 0.5)]


def test_positional_dictionary_and_inverse(spark):
    df = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "pos int, value string")
    d = {r.value: r.code for r in build_positional_dictionary(df, "value", "pos").collect()}
    assert d == {"a": 2, "b": 1}
    inv = {r.code: r.value for r in invert_dictionary(
        spark.createDataFrame(list(d.items()), "value string, code int")).collect()}
    assert inv == {1: "b", 2: "a"}


def test_counts_and_top(spark):
    df = spark.createDataFrame([("x", "m"), ("y", "m"), ("x", None), ("z", "f")], "a string, b string")
    assert [tuple(r) for r in value_counts(df, "a", sort=True).collect()] == [("x", 2), ("y", 1), ("z", 1)]
    prof = {(r.column_name, r.value): r["count"] for r in profile_counts(df, ["a", "b"]).collect()}
    assert prof[("b", None)] == 1 and prof[("a", "x")] == 2 and sum(prof.values()) == 8
    assert [(r["rank"], r.a) for r in top_values(df, "a", 2).collect()] == [(1, "x"), (2, "y")]


def test_fields_arity_series_and_grid(spark):
    df = spark.createDataFrame([(["1", "pen", "2.5", "x"],), (["2", "mug"],)], "f array<string>")
    kept = filter_arity(df, "f", 4)
    rows = project_fields(kept, "f", [(0, "id", "int"), (2, "price", "double")]).collect()
    assert [(r.id, r.price) for r in rows] == [(1, 2.5)]
    packed = spark.createDataFrame([Row(p=1, line="2001,2002,10.5,12.0,4.0,5.5,2.0,3.5")])
    got = sorted(tuple(r) for r in unpack_series(packed, "line", length=2).collect())
    assert got == [(1, 2001, 10.5, 4.0, 2.0), (1, 2002, 12.0, 5.5, 3.5)]
    avg = period_averages(unpack_series(packed, "line", length=2), None, "year", ["points"]).collect()
    assert sorted((r.year, r.rows, r.avg_points) for r in avg) == [(2001, 1, 10.5), (2002, 1, 12.0)]
    cells = spark.createDataFrame([(i, 0, float(i + 1)) for i in range(6)],
                                  "pixel_index int, component int, loading double")
    grid = sorted((r.y, r.x, r.value) for r in to_grid(cells, 3).collect())
    assert grid == [(0, 0, 1.0), (0, 1, 2.0), (0, 2, 3.0), (1, 0, 4.0), (1, 1, 5.0), (1, 2, 6.0)]


def test_index_strings_and_tree(spark):
    from tablelab.models.trees import assemble, fit_tree, score
    from tablelab.operators.dictionaries import index_strings

    kinds = ["tin", "oak", "oak", None, "fir", "oak", "tin", "elm"]
    df = spark.createDataFrame([(k,) for k in kinds], "kind string")
    # Most frequent first, equal counts by name.
    got = {r.kind: r.code for r in index_strings(df, "kind", "code").collect()}
    assert got == {"oak": 0.0, "tin": 1.0, "elm": 2.0, "fir": 3.0, None: None}
    rows = spark.createDataFrame([(float(s), 1.0 if 15 <= s < 35 else 0.0) for s in range(1, 51)],
                                 "size double, cls double")
    data = assemble(rows, "cls", ["size"])
    pairs = score(fit_tree(data, maxDepth=3), data).collect()
    assert all(r.prediction == r.label for r in pairs)


def test_principal_components_of_points(spark):
    import numpy as np

    from tablelab.models.components import principal_components

    df = spark.createDataFrame([([1.0, 1.0],), ([2.0, 2.0],), ([3.0, 3.0],)], "p array<double>")
    mean, pc = principal_components(df, "p", 1)
    assert np.allclose(mean, [2.0, 2.0])
    assert np.allclose(pc[:, 0], [0.70710678, 0.70710678], atol=1e-6)
