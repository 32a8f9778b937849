"""Exact and near duplicates, and repeated passages, against brute force."""

import hashlib
import random
from collections import Counter

import pytest

from chatlens.llm.exact_duplicates import drop_exact_duplicates, exact_duplicates
from chatlens.llm.near_duplicates import drop_near_duplicates, near_duplicates
from chatlens.llm.repeated_passages import remove_repeats
from chatlens.operators.components import connected_components

SCHEMA = "doc_id long, text string, kept int"  # "kept" clashes with a column of the results


def words(seed, n):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    base = words(1, 300)
    near = [" ".join(base[:k] + ["changed"] + base[k + 1:]) for k in (20, 90, 150, 280)]
    half = " ".join(base[:150] + words(2, 150))
    long = " ".join(words(3, 60_000))
    texts = [" ".join(base), *near, half, long, long, None, "", "  \n", "one two", "One  TWO", "ünï cödé 🙂 x", "ünï cödé 🙂 x", " ".join(["a"] * 80)]
    rows = [(i, t, i) for i, t in enumerate(texts)] + [(2, texts[2], 2), (None, "no id", 0), (None, "no id", 0)]
    return spark.createDataFrame(rows, SCHEMA)


def test_exact_duplicates(docs):
    rows = docs.collect()
    sizes = Counter(r.text or "" for r in rows)
    for got in exact_duplicates(docs).where("doc_id is not null").collect():
        text = next(r.text for r in rows if r.doc_id == got.doc_id) or ""
        keep = max(r.doc_id for r in rows if (r.text or "") == text and r.doc_id is not None)
        assert (got.keep_id, got.group_size, got.kept) == (keep, sizes[text], got.doc_id == keep)
        assert got.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_dropping_exact_duplicates_leaves_each_text_once(docs):
    left = drop_exact_duplicates(docs)
    texts = [r.text or "" for r in left.where("doc_id is not null").collect()]
    assert left.columns == docs.columns
    assert sorted(texts) == sorted({r.text or "" for r in docs.where("doc_id is not null").collect()})


def brute_components(rows, width, percent):
    sets = {}
    for r in rows:
        w = (r.text or "").encode().lower().split()
        sets[r.doc_id] = {tuple(w[k:k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    least = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    least[a] = least[b] = min(least[a], least[b])
    return {i: (len(sets[i]), least[i]) for i in sets}


@pytest.mark.parametrize("width", [4, 5])
def test_near_duplicates_match_brute_force(docs, width):
    want = brute_components(docs.where("doc_id is not null").collect(), width, 80)
    got = near_duplicates(docs, width).where("doc_id is not null").collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {(i, n, c, i == c) for i, (n, c) in want.items()}


def test_group_whose_members_differ_from_each_other(spark):
    """Edits of one text: all are near the original, few near each other; some are near none."""
    base = words(7, 400)
    rng, texts = random.Random(8), [" ".join(base)]
    for edits in [3, 6, 9, 12, 16] * 12:
        copy = list(base)
        for k in rng.sample(range(400), edits):
            copy[k] = f"edit{rng.randrange(10**9)}"
        texts.append(" ".join(copy))
    rows = spark.createDataFrame(list(enumerate(reversed(texts))), "doc_id long, text string")
    want = brute_components(rows.collect(), 5, 80)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(rows).collect()} == want


def test_dropping_near_duplicates_keeps_columns_and_one_of_each_group(docs):
    left = drop_near_duplicates(docs)
    ids = sorted(r.doc_id for r in left.where("doc_id is not null").collect())
    want = brute_components(docs.where("doc_id is not null").collect(), 5, 80)
    assert left.columns == docs.columns and ids == sorted(i for i, (_, c) in want.items() if i == c)


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 200).selectExpr("id as u", "id + 1 as v").union(spark.createDataFrame([(900, 901), (5, 5)], "u long, v long"))
    got = {r.u: r.v for r in connected_components(links).collect()}
    assert got == {i: 1 for i in range(2, 201)} | {901: 900}


@pytest.mark.parametrize("bits", [28, 10])  # with 2**10 counters nearly every window seems to be repeated
def test_repeated_passages_match_brute_force(spark, bits):
    shared, rows = words(4, 12), []
    for i in range(30):
        text = words(100 + i, 40)
        if i % 3 == 0:
            text[i % 20:i % 20] = shared[:12 - i % 5]
        rows.append((i, "  ".join(text) + " "))
    rows += [(30, None), (31, ""), (32, " ".join(["la"] * 25)), (33, " ".join(words(5, 9))), (34, "É " * 9 + "é"), (None, "null id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    counts = Counter(tuple(w[k:k + 10]) for w in ((t or "").split() for _, t in rows) for k in range(len(w) - 9))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in remove_repeats(docs, 10, bits).collect()}
    for i, text in rows:
        w = (text or "").split()
        gone = {j for k in range(len(w) - 9) if counts[tuple(w[k:k + 10])] > 1 for j in range(k, k + 10)}
        assert got[i] == (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert exact_duplicates(none).count() == near_duplicates(none).count() == remove_repeats(none).count() == 0
