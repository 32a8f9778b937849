"""Customers, summaries and rising words of conversations."""

import re
from collections import defaultdict

import duckdb
import pytest

from chatlens.operators.customers import link_customers
from chatlens.operators.summaries import summarize_conversations
from chatlens.operators.turns import split_turns
from chatlens.plans import conversations as jobs
from chatlens.plans.chat import deduped_of
from tests.helpers import bag

CHATS = "id string, chat string"


def test_brackets_inside_a_turn_are_kept_on_request(spark):
    chat = "x [User (B)]# see [link] and [Agent] [ok [Agent (C)]#  a [User (D) no mark [User (E)]# [b]  "  # made-up chat
    df = spark.createDataFrame([("1", chat)], CHATS)
    assert [r.chat for r in split_turns(df).orderBy("turn_id").collect()][:2] == ["see", "a"]
    whole = [(r.turn_id, r.agent_or_user, r.name, r.chat) for r in split_turns(df, keep_brackets=True).orderBy("turn_id").collect()]
    assert whole[0] == (1, "User", "B", "see [link] and [Agent] [ok") and whole[-1] == (4, "User", "E", "[b]")
    assert whole[1] == (2, "Agent", "C", "a") and whole[2][2].startswith("D) no mark")


def test_customers_are_linked_through_chains(spark):
    # Made-up contacts.
    said = {"a": "PL-2016-0001", "b": "PL-2016-0001 and Me.X@mail.org.", "c": "(me.x@MAIL.org)", "d": "no@one@twice PL-2016-00011 xPL-2016-0001 @x y@",
            "e": "", "f": "__jö@b.de--", "g": "_jö@b.de?", "h": None}
    rows = spark.createDataFrame([(i, None if t is None else f"[User (U)]# {t} [Agent (A)]# PL-9999-0000") for i, t in said.items()], CHATS)
    got = {r.id: (r.customer_id, r.n_conversations) for r in link_customers(rows, split_turns(rows)).collect()}
    assert got == {**{i: ("a", 3) for i in "abc"}, **{i: (i, 1) for i in "deh"}, "f": ("f", 2), "g": ("f", 2)}


def test_customers_of_the_table_share_contacts(spark, tables):
    got = {r.id: r for r in jobs.link_customers_job(spark, tables).collect()}
    assert len(got) == deduped_of(spark, tables).count()
    members = defaultdict(set)
    for r in got.values():
        members[r.customer_id].add(r.id)
    assert all(min(m) == c and {got[i].n_conversations for i in m} == {len(m)} for c, m in members.items())
    quoted = defaultdict(set)
    for t in split_turns(deduped_of(spark, tables)).where("agent_or_user = 'User'").collect():
        for number in re.findall(r"(?<![^\W_])PL-[0-9]{4}-[0-9]{4}(?![^\W_])", t.chat):
            quoted[number].add(got[t.trans_id].customer_id)
    assert quoted and all(len(c) == 1 for c in quoted.values())


def test_summary_scores_hold_at_once(spark, tables):
    stopwords = spark.createDataFrame([("That",)], "word string")
    turns = split_turns(deduped_of(spark, tables).select("id", "chat"), keep_brackets=True).cache()
    got = defaultdict(dict)
    for r in summarize_conversations(turns, stopwords, k=10**6).collect():
        got[r.id][r.turn_id] = r
    said = defaultdict(dict)
    for t in turns.collect():
        said[t.trans_id][t.turn_id] = {w for w in re.findall(r"[^\W\d_]{4,}", t.chat.lower()) if w != "that"} if t.chat.isascii() else None
    checked = 0
    for i, own in said.items():
        assert sorted(got[i]) == sorted(own)
        ranked = sorted(got[i].values(), key=lambda r: r.rank)
        assert [r.rank for r in ranked] == list(range(1, len(own) + 1)) and ranked == sorted(ranked, key=lambda r: (-r.score, r.turn_id))
        if None in own.values() or len(own) > 30:
            continue
        weight = {(a, b): len(own[a] & own[b]) / len(own[a] | own[b]) for a in own for b in own if a != b and own[a] & own[b]}
        total = {a: sum(w for (x, _), w in weight.items() if x == a) for a in own}
        for a in own:
            assert got[i][a].score == pytest.approx(0.15 + 0.85 * sum(got[i][b].score * w / total[b] for (x, b), w in weight.items() if x == a), abs=1e-5)
        checked += 1
    assert checked > 20


def test_rising_terms_equal_sql(spark, data_root):
    folder = f"{data_root}/sf0.01"
    with duckdb.connect() as db:
        for name in ("transcripts", "stopword_lines"):
            db.sql(f"CREATE VIEW {name} AS SELECT * FROM '{folder}/{name}.parquet'")
        db.sql("SET TimeZone = 'UTC'")
        want = db.sql(jobs.RISING_TERMS_SQL).fetchall()
    got = jobs.rising_terms_job(spark, folder).collect()
    assert len(want) > 100 and bag(got) == bag(want)


def test_details_that_customers_repeat(spark, tables):
    from chatlens.operators.customers import quoted_contacts, repeated_details
    from chatlens.operators.turns import split_turns
    from chatlens.plans.common import table
    # Made-up chats for the test.
    made_up = [("a", "[User (X)]# PL-1111-2222 and x@example.com [User (X)]# PL-1111-2222 [Agent (Y)]# number? [Agent (Y)]# hello? "
                     "[User (X)]# PL-1111-2222, PL-1111-2222 [Agent (Y)]# mail? [User (X)]# X@example.com"),
               ("b", "[Agent (Y)]# PL-1111-2222? [User (X)]# yes, PL-1111-2222"), ("c", None), ("d", "")]
    chats = spark.createDataFrame(made_up, "id string, chat string")
    assert sorted(map(tuple, repeated_details(split_turns(chats)).collect())) == [
        ("a", "PL-1111-2222", 1, 5, 2), ("a", "x@example.com", 1, 7, 3)]
    turns = split_turns(table(spark, tables, "transcripts").dropDuplicates(["id"])).cache()
    expected, seen = [], {}
    for r in turns.withColumn("details", quoted_contacts(turns["chat"])).orderBy("trans_id", "turn_id").collect():
        state = seen.setdefault(r.trans_id, {"answers": []})
        if r.agent_or_user == "Agent":
            state["answers"].append(r.turn_id)
            continue
        for detail in set(r.details):
            first = state.setdefault(detail, r.turn_id)
            between = sum(first < a for a in state["answers"])
            if between:
                expected.append((r.trans_id, detail, first, r.turn_id, between))
    assert sorted(map(tuple, repeated_details(turns).collect())) == sorted(expected)
    turns.unpersist()
