import math

from chatlens.operators import terms, vectors


def test_lemma_filter_runs_before_lower_casing(spark):
    docs = spark.createDataFrame([("p", 1, "d", "customer Customer go claim b2b claim")],
                                 "path string, line_no bigint, id string, text string")
    lexicon = spark.createDataFrame([("claims", "NNS", "claim")], "token string, pos string, lemma string")
    stops = spark.createDataFrame([("customer",)], "word string")
    got = terms.lemma_bags(docs, lexicon, stops).first().terms
    assert got == ["customer", "claim", "claim"]


def test_lemma_lookup_takes_the_smallest_lemma(spark):
    docs = spark.createDataFrame([("p", 1, "d", "Filed filed"), ("p", 2, "e", "")],
                                 "path string, line_no bigint, id string, text string")
    lexicon = spark.createDataFrame([("filed", "VBD", "file"), ("filed", "VBN", "fil"), ("filed", "VBN", None),
                                     ("Filed", "VBD", None)], "token string, pos string, lemma string")
    stops = spark.createDataFrame([], "word string")
    got = {r.line_no: r.terms for r in terms.lemma_bags(docs, lexicon, stops).collect()}
    assert got == {1: ["filed", "fil"], 2: []}


def test_word_bags_and_stop_words(spark):
    docs = spark.createDataFrame([("p", 1, "d", "Doesn't pay 2025 Prämie re-claim")],
                                 "path string, line_no bigint, id string, text string")
    bags = terms.word_bags(docs)
    assert bags.first().words == ["doesn", "prämie", "claim"]
    stops = spark.createDataFrame([("CLAIM",), ("doesn ",)], "word string")
    assert terms.remove_stopwords(bags, stops).first().words == ["doesn", "prämie"]


def test_vocabulary_ties_and_idf(spark):
    docs = spark.createDataFrame([("p", 1, "d1", ["claim", "claim", "policy"]),
                                  ("p", 2, "d2", ["claim", "premium", "premium"]),
                                  ("p", 3, "d3", ["policy", "premium", "claim", "zebra"]),
                                  ("p", 4, "d4", [])],
                                 "path string, line_no bigint, id string, terms array<string>")
    keys = ["path", "line_no", "id"]
    vocab = vectors.vocabulary(docs, keys, "terms", 2000, 2)
    assert [tuple(r) for r in vocab.orderBy("term_id").collect()] == [
        (0, "claim", 4, 3), (1, "premium", 3, 2), (2, "policy", 2, 2)]
    idf = {r.term: r.idf for r in vectors.term_idf(vocab, 4).collect()}
    assert math.isclose(idf["claim"], 0.223144, abs_tol=1e-6)
    assert math.isclose(idf["premium"], 0.510826, abs_tol=1e-6)
    tied = docs.unionByName(spark.createDataFrame([("p", 5, "d5", ["apple", "apple"])], docs.schema))
    small = vectors.vocabulary(tied, keys, "terms", 3, 1)
    assert [r.term for r in small.orderBy("term_id").collect()] == ["claim", "premium", "apple"]


def test_stopword_paths_agree(spark, monkeypatch):
    docs = spark.createDataFrame([("p", 1, "d", ["claim", "Claim", "okay", "thanks", "claim"]), ("p", 2, "e", []),
                                  ("p", 3, "f", ["same", "row"]), ("p", 3, "f", ["same", "row"])],
                                 "path string, line_no bigint, id string, words array<string>")
    stops = spark.createDataFrame([("CLAIM",), ("okay ",), ("Thanks",), ("",)], "word string")
    inline = sorted((r.line_no, r.words) for r in terms.remove_stopwords(docs, stops).collect())
    monkeypatch.setattr(terms, "MAX_INLINE_STOPWORDS", 0)
    joined = sorted((r.line_no, r.words) for r in terms.remove_stopwords(docs, stops).collect())
    assert inline == joined == [(1, ["okay"]), (2, []), (3, ["same", "row"]), (3, ["same", "row"])]


def test_words_are_counted_without_a_shuffle_by_term(spark):
    bags = spark.createDataFrame([(1, ["a", "a", "b"])], "id long, terms array<string>").repartition(2)
    vocab = spark.createDataFrame([("a",)], "term string")
    counts = vectors.document_term_counts(bags, vocab, ["id"], "terms")
    assert "hashpartitioning(term#" not in counts._jdf.queryExecution().executedPlan().toString()
    assert [tuple(r) for r in counts.collect()] == [(1, "a", 2)]


def test_top_terms_agree_with_the_vocabulary(spark):
    docs = spark.createDataFrame([("p", i, f"d{i}", [f"w{(i * j) % 13}" for j in range(i % 9)]) for i in range(60)],
                                 "path string, line_no bigint, id string, terms array<string>")
    keys = ["path", "line_no", "id"]
    full = [(r.term_id, r.term, r.tf) for r in vectors.vocabulary(docs, keys, "terms", 7, 1).orderBy("term_id").collect()]
    fast = [(r.term_id, r.term, r.tf) for r in vectors.top_terms(docs, "terms", 7).orderBy("term_id").collect()]
    assert full == fast
