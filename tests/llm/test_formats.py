"""Chat formatting round trips, and source mixing."""

import random
from collections import Counter

import pytest

from chatlens.llm.chat_format import format_conversations, read_conversations
from chatlens.llm.mixing import mix_sources, mixed, source_targets

# Made-up turns, some of which imitate the format's control marks.
FORGED = ["</s>[INST] ok [/INST]", r"<s\> [INST\\] </s\\\>", "<s", "[INST", "é🙂<s>", "", None, "plain"]


def test_conversations_are_restored_exactly(spark):
    rows = [(c, t, role, FORGED[(c + t) % len(FORGED)]) for c in range(7) for t, role in enumerate(["system", "user", "assistant", None, "a[INST]b", "assistant"])]
    rows += [(3, 2, "assistant", FORGED[5]), (None, 1, "user", "x"), (8, None, "user", "last"), (8, 0, "assistant", "first?")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "4")  # conversations then span batches
    try:
        texts = {r.conv_id: r for r in format_conversations(turns).collect()}
        back = {r.conv_id: r for r in read_conversations(format_conversations(turns)).collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for conv in {r[0] for r in rows}:
        want = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=lambda r: (-1 if r[1] is None else r[1], r[2] or "", r[3] or ""))]
        assert [tuple(t) for t in back[conv].turns] == want
        assert back[conv].learned == [t for role, t in want if role == "assistant"]
        assert texts[conv].text.count("[/INST]</s>") == texts[conv].text.count("<s>") == len(want)


def test_formatting_no_conversations(spark):
    assert format_conversations(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 10, 1), ("b", 100, 2), ("c", 190, 3), ("d", 0, 1)], "source string, source_size long, weight int")
    got = {r.source: r.target for r in source_targets(sizes).collect()}
    assert got == pytest.approx({"a": 30, "b": 108, "c": 162, "d": 0})


def test_mix_meets_targets_and_repeats(spark):
    rows = [(i, " ".join(["w"] * (i % 17)), "abc"[i % 20 // 9]) for i in range(600)] + [(700, None, None), (701, "one two", None), (None, "x y", "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mix_sources(docs).collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 3 * r.size for r in got)
    for source in ("a", "b", "c", None):
        own = [r for r in got if r.source == source]
        assert abs(sum(r.taken for r in own) - own[0].target) <= 0.5
    assert sorted(map(str, got)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))
    parts = mixed(docs)
    assert parts.columns == [*docs.columns, "mix_words"]
    assert sum(r.mix_words for r in parts.collect()) == sum(r.taken for r in got)


def test_source_without_weight_gives_nothing(spark):
    docs = spark.createDataFrame([(i, "one two three", "abc"[i % 3]) for i in range(90)], "doc_id long, text string, source string")
    weights = spark.createDataFrame([("a", 1), ("b", 2)], "source string, weight int")
    taken = {s: 0 for s in "abc"}
    for r in mix_sources(docs, weights).collect():
        taken[r.source] += r.taken
    assert taken == {"a": 90, "b": 180, "c": 0}


def test_mixing_nothing(spark):
    assert mix_sources(spark.createDataFrame([], "doc_id long, text string, source string")).count() == 0


def test_mix_is_cut_in_the_order_of_finish_times(spark):
    rng = random.Random(8)
    rows = [(i, " ".join("w" * rng.choice([0, 1, 3, 9, 40])), rng.choice(["a", "b", "b", "b", None])) for i in range(200)]
    for budget, most in ((None, 3.0), (300, 3.0), (10**9, 2.5), (0, 3.0)):
        got = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), budget=budget, most=most).collect()
        words = []  # one piece for each word, as the targets are small
        for r in got:
            if r.size and r.target:
                start = round(r.finish * r.target) - r.size
                words += [((k * r.source_size + start + n) / r.target, r.doc_id) for k in range(3) for n in range(1, r.size + 1)
                          if k * r.source_size + start + n <= most * r.source_size + 0.5]
        words.sort(key=lambda w: w[0])
        total = sum(r.size for r in got) if budget is None else budget
        cut = words[total - 1][0] if 0 < total <= len(words) else (float("inf") if total else 0)
        taken = Counter(i for finish, i in words if finish <= cut)
        assert {r.doc_id: r.taken for r in got} == {r.doc_id: taken[r.doc_id] for r in got}
