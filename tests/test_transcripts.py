import datetime

from chatlens.operators import transcripts as tr
from chatlens.operators.turns import split_turns

SCHEMA = "id string, date timestamp, department string, agent string, chat string"
D1 = datetime.datetime(2016, 1, 1, 10, 0)
D2 = datetime.datetime(2016, 1, 2, 10, 0)
U = "0a0b0c0d-1111-2222-3333-444455556666"


# All chats, names and ids below are made up for the test.


def test_dedupe_keeps_the_current_row(spark):
    rows = [
        (U, D1, "Claims", "Ana", "[Agent (Ana)]# old"),
        (U.upper(), D2, "Claims", "Bo", "[Agent (Bo)]# new"),
        (U, D2, "Claims", "Al", "[Agent (Bo)]# ne"),
        (U, None, "Claims", "Zed", "[Agent (Zed)]# a much longer chat than any other"),
        ("b", None, None, "x", None),
        ("b", None, None, "y", ""),
        ("c", D1, "D", "b", "same"),
        ("c", D1, "D", "a", "same"),
        ("c", D1, "D", None, "same"),
    ]
    got = {r.id: r for r in tr.dedupe_transcripts(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[U].agent == "Bo" and got[U].chat == "[Agent (Bo)]# new"
    assert got["b"].agent == "y"
    assert got["c"].agent is None
    assert len(got) == 3


def test_conflicts_count_versions_with_nulls_equal(spark):
    rows = [(U, None, None, "a", "x"), (U, None, None, "a", "x"), (U.upper(), None, None, "a", "x"), ("z", D1, "d", "a", "x")]
    got = [tuple(r) for r in tr.transcript_conflicts(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert got == [(U, 3, 2)]


def test_validation_counts_every_problem(spark):
    rows = [(U, D1, "C", "A", "[User (B)]# hi"), (U, D1, "C", "A", "[User (B)]# hi"),
            ("BAD", None, None, None, None), (U, D1, "C", "A", " \n\t"), (U, D1, "C", "A", "no markers")]
    got = dict((r.problem, r.n_rows) for r in tr.validate_transcripts(spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == {"bad_id": 1, "null_date": 1, "null_department": 1, "null_agent": 1, "null_chat": 1,
                   "blank_chat": 1, "no_turns": 1, "repeated_row": 1}


def test_conversation_reports(spark):
    chat = "[Agent (Ana)]# Hi there [User (Bo)]# help me [Agent (Cy )]# ok [User (Bo)]# thanks [User (Bo)]# bye"
    df = spark.createDataFrame([(U, D1, "C", "Ana", chat), ("e", D1, "C", "Ana", "none")], SCHEMA)
    m = tr.conversation_metrics(df).collect()
    assert [tuple(r) for r in m] == [(U, 5, 2, 3, 7, "Agent", "User")]
    u = tr.unanswered_conversations(df).collect()
    assert [tuple(r) for r in u] == [(U, "Ana", 5, 2)]
    h = tr.agent_handoffs(df).collect()
    assert [tuple(r) for r in h] == [(U, 2, ["Ana", "Cy"])]
    q = sorted(tuple(r) for r in tr.qa_pairs(df).collect())
    assert q == [(f"{U}_2", U, 2, "help me", "ok")]
    w = {r.agent: tuple(r) for r in tr.agent_workload(df).collect()}
    assert w["ana"] == ("ana", 2, 2, 3, 2.5)


def test_chat_origin_and_name_variants(spark):
    rows = [(U, D1, "C", "Zoë Ann", '[Agent (A)]# <p align="center">Chat Origin: Mobile App </p> x'),
            ("b", D1, "C", " zoë ann", "[User (B)]# no banner"),
            ("c", D1, "C", "Other", None)]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r.channel: r.n for r in tr.chat_origin_counts(df).collect()}
    assert got == {"Mobile App": 1, None: 2}
    v = [tuple(r) for r in tr.agent_name_variants(df).collect()]
    assert v == [("zoë ann", [" zoë ann", "Zoë Ann"], 2)]


def test_turn_counts_add_up_repeated_ids(spark):
    df = spark.createDataFrame([("a", None, None, None, "[User (B)]# x [Agent (C)]# y"),
                                ("a", None, None, None, "[User (B)]# x"), ("b", None, None, None, "none")], SCHEMA)
    assert [tuple(r) for r in tr.turn_counts(df).collect()] == [("a", 3)]
    assert split_turns(df).count() == 3


def test_turn_count_quantiles_are_values_near_the_rank(spark):
    rows = [(f"{i:08d}-0000-0000-0000-000000000000", D1, "Claims " if i % 2 else "CLAIMS", "A",
             " ".join(["[User (B)]# x"] * (i % 20 + 1))) for i in range(400)]
    rows.append(("ffffffff-0000-0000-0000-000000000000", D1, None, "A", "[User (B)]# x"))
    rows.append(("eeeeeeee-0000-0000-0000-000000000000", D1, "Claims", "A", "no turns"))
    got = tr.approx_turn_count_quantiles(tr.dedupe_transcripts(spark.createDataFrame(rows, SCHEMA))).collect()
    assert [r.department for r in got] == ["claims"]
    values = sorted(i % 20 + 1 for i in range(400))
    for q, v in ((0.5, got[0].p50), (0.9, got[0].p90), (0.99, got[0].p99)):
        lo, hi = values[max(0, int((q - 0.01) * 400) - 1)], values[min(399, int((q + 0.01) * 400))]
        assert lo <= v <= hi


def test_distinct_estimates_stay_within_five_percent(spark, tables):
    from pyspark.sql import functions as F

    from chatlens.plans import chat
    t = chat.transcripts_table(spark, tables)
    exact = {r.department: r.n for r in tr._user_names(t).groupBy("department")
             .agg(F.countDistinct("name").alias("n")).collect()}
    approx = {r.department: r.approx_customers for r in chat.approx_distinct_customers_job(spark, tables).collect()}
    assert set(exact) == set(approx) and all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
    words = chat._turn_words_by_department(spark, tables)
    exact = {r.department: r.n for r in words.groupBy("department").agg(F.countDistinct("term").alias("n")).collect()}
    approx = {r.department: r.approx_terms for r in chat.approx_distinct_terms_job(spark, tables).collect()}
    assert set(exact) == set(approx) and all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)
