import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chatlens.functions.text import decode_field
from chatlens.operators.turns import (annotatable_turns, annotation_requests, split_turns,
                                      turns_tsv_lines)

# Made-up chats for the test, one per rule of the turn pattern.
CASES = [
    ("[Agent (Ana)]# Hello. [User (Bo)]# Hi",
     [("Agent", "Ana", "Hello.", 1, 0), ("User", "Bo", "Hi", 2, 1)]),
    ("intro [User(Bo)]#a [User(Bo)]#b", [("User", "Bo", "a", 1, 0), ("User", "Bo", "b", 2, 1)]),
    ("[Agent ( Ana ) ]# ok", [("Agent", "Ana ", "ok", 1, 0)]),
    ("[Agent (Ana (L2))]# ok", [("Agent", "Ana (L2)", "ok", 1, 0)]),
    ("[Agent ()]# [User (Bo)]# x", [("Agent", "", "", 1, 0), ("User", "Bo", "x", 2, 1)]),
    ("[User (Bo)]# see [link] now", [("User", "Bo", "see", 1, 0)]),
    ("[Agent (A)] x [User (B)]# hi", [("Agent", "A)] x [User (B", "hi", 1, 0), ("User", "B", "hi", 2, 1)]),
    ("[User (B)]# first\nsecond line ", [("User", "B", "first\nsecond line", 1, 0)]),
    ("[agent (A)]# x", []),
    ("[Bot (A)]# x", []),
    ("", []),
    (None, []),
]


def test_split_turns_rules(spark):
    df = spark.createDataFrame([(str(i), c) for i, (c, _) in enumerate(CASES)], "id string, chat string")
    got = {}
    for r in split_turns(df).collect():
        got.setdefault(r.trans_id, []).append((r.agent_or_user, r.name, r.chat, r.turn_id, r.reply_to))
    for i, (_, want) in enumerate(CASES):
        assert sorted(got.get(str(i), []), key=lambda t: t[3]) == want, CASES[i][0]


def test_repeated_rows_give_repeated_turns(spark):
    df = spark.createDataFrame([("a", "[User (B)]# x"), ("a", "[User (B)]# x")], "id string, chat string")
    assert split_turns(df).count() == 2


def test_annotatable_turns_filter_and_doc_id(spark):
    df = spark.createDataFrame(
        [("t", '[Agent (A)]# <p align="center">Chat Origin: web</p> hi [User (B)]# [User (B)]# ok')],
        "id string, chat string")
    got = sorted(annotatable_turns(split_turns(df)).collect())
    assert [(r.doc_id, r.chat) for r in got] == [("t_2", ""), ("t_3", "ok")]


def test_annotation_requests_survive_a_parse(spark):
    text = "line one\nZürich   \"quoted\" \\ tab\tend \U0001F600"
    df = spark.createDataFrame([("d_1", text)], "doc_id string, chat string")
    obj = json.loads(annotation_requests(df).first().json)
    assert list(obj) == ["id", "chat"] and obj == {"id": "d_1", "chat": text}


def test_tsv_lines_decode_back_to_the_turns(spark):
    # Made-up turn text with every character the escaping must handle.
    chat = "a\\b\tc\nd\re \\n literal"
    df = spark.createDataFrame([("x", f"[User (N\\a)]# {chat}"), ("y", "[Agent ()]#")], "id string, chat string")
    turns = split_turns(df)
    lines = turns_tsv_lines(turns)
    fields = lines.select(F.split("line", "\t", -1).alias("f"))
    decoded = fields.select(*[decode_field(F.get("f", i)).alias(f"c{i}") for i in range(6)])
    want = sorted(tuple(str(v) for v in r) for r in turns.collect())
    assert sorted(tuple(r) for r in decoded.collect()) == want


texts = st.text(alphabet=st.characters(blacklist_characters="[]#()", blacklist_categories=("Cs",)),
                max_size=20).map(lambda s: s.strip(" \t\n\x0b\f\r"))
names = st.text(alphabet=st.characters(blacklist_characters="[]#()", blacklist_categories=("Cs",)),
                max_size=8).map(lambda s: s.lstrip(" \t\n\x0b\f\r"))


@settings(max_examples=25, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["Agent", "User"]), names, texts), min_size=1, max_size=6))
def test_render_then_split_is_identity(spark, turns):
    chat = " ".join(f"[{r} ({n})]# {t}" for r, n, t in turns)
    df = spark.createDataFrame([("c", chat)], "id string, chat string")
    got = [(r.agent_or_user, r.name, r.chat) for r in split_turns(df).orderBy("turn_id").collect()]
    assert got == [tuple(t) for t in turns]


def test_speaker_role_and_utf8_cleaning(spark):
    from chatlens.functions.text import clean_utf8, speaker_role
    df = spark.createDataFrame([("AGENT", "ok�"), ("bot", "fine"), (None, None)], "r string, t string")
    got = [tuple(r) for r in df.select(speaker_role("r"), clean_utf8("t")).collect()]
    assert got == [("Agent", "ok\ufffd"), ("User", "fine"), (None, None)]
    # Deliberately malformed: stray bytes around valid characters, among them U+FFFD and the control character 1.
    bad = spark.sql("SELECT CAST(X'FF6FE2826BEFBFBD0161C3' AS STRING) AS t")
    assert bad.select(clean_utf8("t")).first()[0] == "ok\ufffd\x01a"


def test_apply_table_function(spark):
    from chatlens.operators.tables import apply_table_function
    df = spark.createDataFrame([("a", "x y"), ("b", "")], "id string, text string")
    out = apply_table_function(df, lambda r: ({"id": r["id"], "word": w} for w in r["text"].split()),
                               "id string, word string")
    assert sorted(tuple(r) for r in out.collect()) == [("a", "x"), ("a", "y")]
