import datetime

from pyspark.sql import functions as F

from chatlens.functions.text import decode_field, encode_field
from chatlens.sources import lines as ln

TAB = "\t"
READER_CASES = {
    "a": (None, None, None, None),
    "a\tb": (None, None, ("a", "b"), ("a", "b")),
    "a\tb\t": (None, None, ("a", "b"), ("a", "b")),
    "a\tb\tc": (None, ("a", "b", "c"), ("a", "b"), None),
    "\tb\tc": (None, ("", "b", "c"), None, None),
    "a\t\tc": (None, ("a", "", "c"), None, None),
    "a\tb\tc\td\t": (None, None, ("a", "b"), None),
    "a\tb\tc\td\te\tf": (("a", "e"), None, ("a", "b"), None),
}


def _lines(spark, values):
    return spark.createDataFrame([("f", i + 1, v) for i, v in enumerate(values)],
                                 "path string, line_no bigint, line string")


def test_line_readers(spark):
    values = list(READER_CASES)
    df = _lines(spark, values)
    tc = {r.line_no: (r.id, r.text) for r in ln.transcript_corpus(df).collect()}
    fq = {r.line_no: (r.id, r.question, r.answer) for r in ln.faq_corpus(df).collect()}
    ad = {r.line_no: (r.id, r.text) for r in ln.adhoc_corpus(df).collect()}
    st = {r.line_no: (r.id, r.text) for r in ln.adhoc_corpus(df, strict=True).collect()}
    for i, v in enumerate(values, 1):
        want = READER_CASES[v]
        assert (tc.get(i), fq.get(i), ad.get(i), st.get(i)) == want, repr(v)


def test_faq_text_joins_question_and_answer(spark):
    r = ln.faq_corpus(_lines(spark, ["q1\tWhy?\tBecause."])).first()
    assert r.text == "Why? >>> Because."


def test_drop_blank_lines_keeps_other_whitespace(spark):
    df = _lines(spark, ["", "   ", "\t", " x ", " "])
    assert sorted(r.line for r in ln.drop_blank_lines(df).collect()) == ["\t", " x ", " "]


def test_stopword_set_is_verbatim(spark):
    df = spark.createDataFrame([(1, "okay"), (2, "okay "), (3, "Customer"), (4, "customer"), (5, ""), (6, "")],
                               "line_no bigint, word string")
    assert sorted(r.word for r in ln.stopword_set(df).collect()) == ["", "Customer", "customer", "okay", "okay "]


def test_escapes_decode_in_one_pass(spark):
    cases = {"a\\\\nb": "a\\nb", "\\\\\\n": "\\\n", "x\\ty": "x\ty", "\\N": None, "\\Nx": "\\Nx", "end\\": "end\\"}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", decode_field("s").alias("d")).collect())
    assert got == cases
    back = df.select(decode_field(encode_field(decode_field("s"))).alias("d"), decode_field("s").alias("w"))
    assert all(r.d == r.w for r in back.collect())


def test_load_transcripts_accepts_and_quarantines(spark):
    uid = "5B288DE8-2D3F-418B-BA2F-DEBA23D57198"
    good = [
        f"{uid}\t2016-05-03 14:22:10+00\tClaims\tAna\t[Agent (Ana)]# hi\\nthere",
        f"{uid.lower()}\t2016-05-03T14:22:10Z\t\\N\t\\N\t\\N",
        f"{uid.lower()}\t2016-05-03 14:22:10.5+05:30\tClaims\t Ana \tx",
        f"{uid.lower()}\t\\N\tClaims\tAna\tx\t\t",
    ]
    bad = [
        ("-- export checkpoint --", "field_count"),
        (f"{uid}\t2016-05-03 14:22:10\tC\tA\t", "field_count"),
        (f"{uid}\t2016-02-30 10:00:00\tC\tA\tx", "bad_date"),
        (f"{uid}\tunknown\tC\tA\tx", "bad_date"),
        (f"{uid}\t31/12/2016 09:15\tC\tA\tx", "bad_date"),
        (f"{uid}\t\tC\tA\tx", "bad_date"),
        ("not-a-uuid\t2016-05-03 14:22:10\tC\tA\tx", "bad_id"),
        (f"{uid}\t2016-05-03 14:22:10\tC\tA\tx\textra", "field_count"),
    ]
    df = _lines(spark, [""] + good + [b for b, _ in bad] + ["  "])
    accepted, quarantine = ln.load_transcripts(df)
    acc = accepted.collect()
    assert len(acc) == 4 and all(r.id == uid.lower() for r in acc)
    by_chat = {r.chat: r for r in acc}
    assert by_chat["[Agent (Ana)]# hi\nthere"].date == datetime.datetime(2016, 5, 3, 14, 22, 10)
    assert by_chat[None].department is None and by_chat[None].date == datetime.datetime(2016, 5, 3, 14, 22, 10)
    assert by_chat["x"].agent in (" Ana ", "Ana")
    q = {r.line_no: r.reason for r in quarantine.collect()}
    assert q == {len(good) + 2 + i: reason for i, (_, reason) in enumerate(bad)}


def test_import_sentences_parses_and_validates(spark):
    ok = "d_1\t1\tHi, \\\"you\\\"\t{Hi,\",\",you}\t{hi,\",\",you}\t{UH,\",\",PRP}\t{O,O,O}\t{0,2,5}\t\\N\t\\N"
    quoted = 'd_1\t2\tA b\t{"a \\"q\\" {x}",NULL}\t{a,b}\t{NN,NN}\t{O,O}\t{0,2}\t{root,dep}\t{0,1}'
    lines = [ok, ok, quoted,
             "d_2\tx\tt\t{a}\t{a}\t{NN}\t{O}\t{0}\t\\N\t\\N",
             "d_3\t1\tt\t{a,b}\t{a}\t{NN}\t{O}\t{0}\t\\N\t\\N",
             "d_4\t1\tt\t{a}\t{a}\t{NN}\t{O}\t{0}\t{root}\t\\N",
             "d_5\t1\tt\t{a}\t{a}\t{NN}\t{O}\t{0}",
             "d_6\t1\tt\t{a}\t{a}\t{NN}\t{O}\t{zero}\t\\N\t\\N"]
    accepted, quarantine = ln.import_sentences(_lines(spark, lines))
    acc = sorted(accepted.collect(), key=lambda r: r.sentence_index)
    assert len(acc) == 2
    assert acc[0].tokens == ["Hi", ",", "you"] and acc[0].doc_offsets == [0, 2, 5] and acc[0].dep_types is None
    assert acc[0].sentence_text == 'Hi, \\"you\\"'
    assert acc[1].tokens == ['a "q" {x}', None] and acc[1].dep_tokens == [0, 1]
    q = {r.line_no: r.reason for r in quarantine.collect()}
    assert q == {4: "bad_index", 5: "array_length", 6: "dependency_length", 7: "field_count", 8: "bad_array"}


def test_brace_arrays_with_empty_and_very_long_elements(spark):
    long = "x" * 100_000
    rows = [("{,a}",), ("{}",), ("{a,}",), ('{"q\\"1, 2",NULL}',), ('{"' + long + '"}',), ("a",)]
    got = [r[0] for r in spark.createDataFrame(rows, "c string").select(ln.parse_brace_array(F.col("c"))).collect()]
    assert got == [["", "a"], [], ["a", ""], ['q"1, 2', None], [long], None]
