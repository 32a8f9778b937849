"""Classes of similar documents, against brute force."""

import itertools
import random

import numpy as np
import pytest

from chatlens.llm import jaccard_join as module
from chatlens.llm.jaccard_join import choose_prefix, jaccard_classes_job, jaccard_join
from tests.llm.test_duplicates import brute_components, words


def classes(result):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in result.where("doc_id is not null").collect()}


@pytest.mark.parametrize("bits", [27, 8])  # with 2**8 counters every shingle seems to be frequent
def test_matches_brute_force(spark, monkeypatch, bits):
    monkeypatch.setattr(module, "MOST_BITS", bits)
    monkeypatch.setattr(module, "LEAST_BITS", min(bits, 16))
    rng, texts = random.Random(bits), []
    for group in range(6):
        base = words(group, 30 * (group + 1))
        for edits in [0, 0, 1, 1, 2, 3, 5, 8]:
            copy = list(base)
            for k in rng.sample(range(len(base)), edits):
                copy[k] = f"edit{rng.randrange(10**9)}"
            texts.append(" ".join(copy))
    boilerplate = words(50, 60)
    texts += [" ".join(boilerplate[:50 + k % 10] + words(60 + k, 6 + k)) for k in range(20)]
    texts += [None, "", " \n\t", "one two", "One  TWO", "one two three", "ünï cödé 🙂 x y", "ünï cödé 🙂 x y", " ".join(["la"] * 90), " ".join(["la"] * 70)]
    rows = spark.createDataFrame([(i, t, i, "x") for i, t in enumerate(texts)] + [(2, texts[2], 0, "x"), (None, texts[3], 0, None)],
                                 "doc_id long, text string, component_id int, tokens string")
    want = brute_components(rows.where("doc_id is not null").collect(), 5, 80)
    got = jaccard_join(rows)
    assert classes(got) == want and got.count() == len(texts) + 2
    assert [r.component_id for r in got.where("doc_id is null").collect()] == [None]


def test_group_whose_members_differ_from_each_other(spark):
    base = words(7, 300)
    rng, texts = random.Random(8), [" ".join(base)]
    for edits in [2, 5, 7, 9, 12] * 12:
        copy = list(base)
        for k in rng.sample(range(300), edits):
            copy[k] = f"edit{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(reversed(texts))), "doc_id long, text string")
    assert classes(jaccard_join(rows)) == brute_components(rows.collect(), 5, 80)


def test_frequent_shingles_lengthen_the_prefix():
    shingles = np.arange(100, dtype=np.uint64)
    assert choose_prefix(shingles, np.ones(100, np.uint8), 80)[0] == 1
    level = np.full(100, 9, np.uint8)
    matches, tokens = choose_prefix(shingles, level, 80)
    assert matches > 1 and len(tokens) == 20 + matches


def test_job_links_the_documents_that_brute_force_links(spark, tables):
    sets = {}
    for r in spark.read.parquet(f"{tables}/documents.parquet").collect():
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    least = {i: i for i in sets}
    for a, b in itertools.combinations(sorted(sets), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
            old, new = sorted([least[a], least[b]])[::-1]
            least = {i: new if x == old else x for i, x in least.items()}
    assert classes(jaccard_classes_job(spark, tables)) == {i: (len(sets[i]), least[i]) for i in sets}


def test_no_documents(spark):
    assert jaccard_join(spark.createDataFrame([], "doc_id long, text string")).count() == 0
