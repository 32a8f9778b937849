"""Physical-plan properties that keep the jobs scalable."""

import contextlib
import io
from chatlens.operators.terms import word_bags
from chatlens.operators.turns import split_turns
from chatlens.operators.vectors import term_stats, vocabulary

PYTHON_NODES = ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


def _docs(spark, n=50):
    # Made-up documents for the test.
    return spark.createDataFrame([("p", i, f"d{i}", f"claim policy premium {i} words here") for i in range(n)],
                                 "path string, line_no bigint, id string, text string")


def test_turns_words_and_vocabulary_stay_in_the_jvm(spark):
    t = spark.createDataFrame([("a", "[User (B)]# hi [Agent (C)]# ok")], "id string, chat string")
    bags = word_bags(_docs(spark))
    for df in (split_turns(t), bags, term_stats(bags, ["path", "line_no", "id"], "words")):
        plan = _plan(df)
        assert not any(node in plan for node in PYTHON_NODES), plan


def test_turn_splitting_does_not_shuffle(spark):
    t = spark.createDataFrame([("a", "[User (B)]# hi [Agent (C)]# ok")], "id string, chat string")
    assert "Exchange" not in _plan(split_turns(t))


def test_vocabulary_is_independent_of_partitioning(spark):
    bags = word_bags(_docs(spark, 200))
    keys = ["path", "line_no", "id"]
    one = [tuple(r) for r in vocabulary(bags.coalesce(1), keys, "words", 5).orderBy("term_id").collect()]
    many = [tuple(r) for r in vocabulary(bags.repartition(7), keys, "words", 5).orderBy("term_id").collect()]
    assert one == many
