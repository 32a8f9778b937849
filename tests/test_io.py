import bz2
import os

import pytest
from chatlens.sources import lines as ln
from chatlens.sources.sinks import materialize


def test_read_lines_plain_and_bz2(spark, scratch):
    # Made-up export files for the test: a blank first line, a record, a comment.
    text = " \n5b288de8-2d3f-418b-ba2f-deba23d57198\t2016-05-03 14:22:10+00\tClaims\tAna\t[User (B)]# hi\n-- note --\n"
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/a.tsv", "w") as f:
        f.write(text)
    with bz2.open(f"{scratch}/in/b.tsv.bz2", "wt") as f:
        f.write(text)
    lines = ln.read_lines(spark, f"{scratch}/in")
    got = sorted((os.path.basename(r.path), r.line_no, r.line) for r in lines.collect())
    assert [g[1:] for g in got if g[0] == "a.tsv"] == [(1, " "), (2, text.split("\n")[1]), (3, "-- note --")]
    assert [g[1:] for g in got if g[0] == "b.tsv.bz2"] == [g[1:] for g in got if g[0] == "a.tsv"]
    accepted, quarantine = ln.load_transcripts(lines)
    assert accepted.count() == 2 and sorted(r.reason for r in quarantine.collect()) == ["field_count"] * 2


def test_corpus_helpers(spark):
    df = spark.createDataFrame([("a", "x"), ("", "y"), ("b", ""), ("c", " ")], "k string, v string")
    got = sorted(tuple(r) for r in ln.drop_empty(ln.to_corpus(df, "k", "v")).collect())
    assert got == [("a", "x"), ("c", " ")]


def test_materialize_modes(spark, scratch):
    path = f"{scratch}/t"
    one = spark.createDataFrame([(1,)], "x int")
    two = spark.createDataFrame([(2,)], "x int")
    assert [r.x for r in materialize(one, path, "do").collect()] == [1]
    assert [r.x for r in materialize(two, path, "do").collect()] == [1]
    assert sorted(r.x for r in materialize(two, path, "append").collect()) == [1, 2]
    assert [r.x for r in materialize(two, path, "redo").collect()] == [2]
    with pytest.raises(Exception):
        materialize(one, path, "error")
    spark.createDataFrame([(3,)], "x int").write.parquet(f"{scratch}/foreign")
    with pytest.raises(ValueError):
        materialize(one, f"{scratch}/foreign", "redo")
