"""Text readers on small files written by the test (all names and values are made up)."""

import os
import tempfile

from tablelab.operators.ordering import with_position
from tablelab.sources.text import (
    read_corpus,
    read_delimited,
    read_headed_table,
    read_lines,
    read_lookup,
    read_matrix,
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as fh:
        fh.write(text)


def test_lines_keep_order_and_delimited_records(spark):
    root = tempfile.mkdtemp(prefix="lines-")
    _write(f"{root}/a.csv", "u1,pen,1.50\nu2,pen,1.50\nu1,lamp,20.00\n")
    _write(f"{root}/b.csv", "u3,mug,4.25,extra\nu5,pen,\n\n")
    lines = read_lines(spark, [f"{root}/a.csv", f"{root}/b.csv"], ordered=True)
    rows = lines.orderBy("line_order").collect()
    assert [r.line for r in rows] == [
        "u1,pen,1.50", "u2,pen,1.50", "u1,lamp,20.00", "u3,mug,4.25,extra", "u5,pen,", ""]
    recs = {r.line: r.fields for r in read_delimited(spark, f"{root}/b.csv", ",").collect()}
    assert recs["u3,mug,4.25,extra"] == ["u3", "mug", "4.25", "extra"]
    assert recs["u5,pen,"] == ["u5", "pen"]
    typed = read_delimited(spark, [f"{root}/a.csv", f"{root}/b.csv"], ",", "user string, product string, price double")
    assert sorted(map(tuple, typed.collect()), key=str) == [
        ("", None, None), ("u1", "lamp", 20.0), ("u1", "pen", 1.5), ("u2", "pen", 1.5),
        ("u3", "mug", 4.25), ("u5", "pen", None)]
    assert [r.line for r in read_delimited(spark, f"{root}/b.csv", ",", arity=2).collect()] == ["u5,pen,"]


def test_headed_table_is_all_text(spark):
    root = tempfile.mkdtemp(prefix="tsv-")
    _write(f"{root}/c.tsv", "id\tname\tspecies\n1\tAna\tHuman\n2\tBo\t\n3\tCy\t Human\n")
    df = read_headed_table(spark, f"{root}/c.tsv")
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["string"] * 3
    assert [r.species for r in df.orderBy("id").collect()] == ["Human", None, " Human"]
    typed = read_headed_table(spark, f"{root}/c.tsv", schema="id int, name string, species string")
    assert sorted(r.id for r in typed.collect()) == [1, 2, 3]


def test_corpus_paths(spark):
    root = tempfile.mkdtemp(prefix="corpus a+b é-")
    _write(f"{root}/boards-train/sci.space/101", "From: a@b.example\n\nhello\n")
    _write(f"{root}/boards-test/sci.space/101", "From: c@d.example\n\nbye\n")
    rows = read_corpus(spark, root).collect()
    assert {(r.split, r.label) for r in rows} == {("boards-train", "sci.space"), ("boards-test", "sci.space")}
    got = {r.path: r.body for r in rows}
    assert got == {"boards-train/sci.space/101": "From: a@b.example\n\nhello\n",
                   "boards-test/sci.space/101": "From: c@d.example\n\nbye\n"}


def test_positions_survive_repartitioning(spark):
    df = spark.createDataFrame([(i * 7 % 1000 + 1000 * (i % 3), i % 5) for i in range(900)],
                               "line_no long, user_id long").dropDuplicates(["line_no"])
    a = {r.line_no: r.position for r in with_position(df, "line_no").collect()}
    b = {r.line_no: r.position for r in with_position(df.repartition(13), "line_no").collect()}
    assert a == b and sorted(a.values()) == list(range(1, len(a) + 1))


def test_lookups_and_matrix(spark):
    root = tempfile.mkdtemp(prefix="lookup-")
    # Made-up lookup lists in the two layouts, with a blank line and padding.
    _write(f"{root}/genre.txt", "unknown|0\nAction|1\n Drama |2\n\n")
    _write(f"{root}/occ.txt", "admin\n\nartist \ndoctor\n")
    genre = sorted((r.code, r.name) for r in read_lookup(spark, f"{root}/genre.txt", "|").collect())
    assert genre == [(0, "unknown"), (1, "Action"), (2, "Drama")]
    occ = sorted((r.code, r.name) for r in read_lookup(spark, f"{root}/occ.txt").collect())
    assert occ == [(0, "admin"), (1, "artist"), (2, "doctor")]
    _write(f"{root}/m/part-1.csv", "1,2\n3,4\n")
    _write(f"{root}/m/part-2.csv", "5,6\n")
    cells = sorted((r.row_idx, r.col_idx, r.value) for r in read_matrix(
        spark, [f"{root}/m/part-1.csv", f"{root}/m/part-2.csv"]).collect())
    assert cells == [(0, 0, 1.0), (0, 1, 2.0), (1, 0, 3.0), (1, 1, 4.0), (2, 0, 5.0), (2, 1, 6.0)]
