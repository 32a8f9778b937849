"""The whole pipeline on a small folder of tables, made up for the test."""

import random

import corpus_pipeline


def test_stages_drop_what_they_should_and_keep_the_rest(spark, scratch):
    rng = random.Random(9)

    def text(n=80):
        return " ".join("".join(rng.choices("abcdefghijkl", k=6)) for _ in range(n))
    clean = {i: text() for i in range(200)}
    item = text(14)
    base = text(100).split()
    planted = {300: clean[0], 301: clean[0], 310: " ".join(base), 311: " ".join([*base[:50], "other", *base[51:]]),
               320: clean[5] + " " + item, 330: text(60) + " zonkerish zonkerish", 340: None, 341: ""}
    toxic = {i: text(40) + " zonkerish " + text(20) + " zonkerish" for i in range(400, 480)}
    shared = {k: text() for k in ("a", "b", "c")}
    docs = [(i, t, "en", f"s{i % 3}", 7) for i, t in (clean | planted | toxic).items()]
    # Two texts under one id, twice the same row, and texts without an id.
    docs += [(500, shared["a"], "en", "s0", 1), (500, shared["b"], "en", "s0", 1), (500, shared["b"], "en", "s0", 1), (None, shared["c"], "en", "s1", 1),
             (None, text(10) + " " + item, "en", "s1", 1)]
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, item), (2, None)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    labels = [(i, 1, int(i >= 400)) for i in [*range(150), *range(400, 470)]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")

    left = spark.read.parquet(f"{scratch}/documents.parquet")
    columns = left.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        left = stage(spark, left, scratch)
        assert left.columns == columns, name
    rows = left.collect()
    ids = {r.doc_id for r in rows}
    assert sorted(r.text for r in rows if r.doc_id in (500, None)) == sorted(shared.values())
    assert sorted(ids & {*toxic, 0, 300, 311, 320, 330}) == []
    assert {301, 310} <= ids
    assert set(range(1, 200)) <= ids and len(ids & {340, 341}) == 1
    mix = corpus_pipeline.run(spark, scratch)
    assert mix.columns == [*columns, "mix_words"] and {r.doc_id for r in mix.collect()} <= ids
    assert set(shared.values()) <= {r.text for r in mix.collect()}
