"""Differences between sources, against SQL that works them out from all counts."""

import random

import duckdb
import pytest

from chatlens.llm import source_divergence as module
from chatlens.llm.source_divergence import SOURCE_DIVERGENCE_SQL, source_divergence, source_divergence_job
from tests.helpers import bag


def by_sql(documents, sql=SOURCE_DIVERGENCE_SQL):
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS SELECT * FROM '{documents}'")
        return db.sql(sql).fetchall()


def test_job_equals_sql(spark, tables):
    got, want = source_divergence_job(spark, tables).collect(), by_sql(f"{tables}/documents.parquet")
    assert len(want) > 50 and bag(got) == bag(want)


@pytest.mark.parametrize("at_once", [1 << 21, 40])  # with 40 pairs at once, most paths are cut into parts
def test_odd_rows(spark, scratch, monkeypatch, at_once):
    monkeypatch.setattr(module, "_PAIRS", at_once)
    rng = random.Random(5)
    vocabulary = ["Über", "uber", "ÉTÉ", "été", "x", "don't", "a-b", "日本 語", "e1f", *(f"word{chr(97 + k % 26)}{chr(97 + k // 26)}" for k in range(60))]
    rows = [(rng.choice(["en", "de", None]), rng.choice(["a", "b", "c", "d", "E", None, ""]),
             " ".join(rng.choices(vocabulary, range(len(vocabulary), 0, -1), k=rng.randrange(60))), 1) for _ in range(300)]
    rows += [("en", "silent", None, 1), ("en", "silent", "123 !", 1), ("fr", "one", "rare words", 1), ("fr", "two", "", 1), ("it", "only", "x", 1)] * 2
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term int")
    docs.repartition(3).write.parquet(f"{scratch}/docs")
    want = by_sql(f"{scratch}/docs/*.parquet")
    assert bag(source_divergence(docs).collect()) == bag(want)
    assert {r[4] for r in want if r[0] == "fr"} == {0}


def test_no_documents(spark):
    assert source_divergence(spark.createDataFrame([], "lang string, source string, text string")).count() == 0
