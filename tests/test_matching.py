import math
import random
import re
from chatlens.operators import departments as dep


def test_departments_are_learned_from_words(spark):
    # Made-up conversations for the test: each department has words of its own.
    rows = [(f"{d}{i}", None, [f" {d.upper()}", d][i % 2] if i else " ", "x", f"[User (A)]# {d}{i % 7} {d}{i % 5}") for d in ("claims", "sales") for i in range(60)]
    rows += [("silent", None, None, "x", None)]
    words = dep.spoken_words(spark.createDataFrame(rows, "id string, date timestamp, department string, agent string, chat string"))
    labelled = words.where("department is not null")
    model = dep.fit_departments(labelled)
    got = {r.id: r for r in dep.predict_departments(model, words.where("department is null")).collect()}
    assert {k: r.department for k, r in got.items()} == {"claims0": "claims", "sales0": "sales"}
    assert all(0.5 <= r.probability <= 1 for r in got.values())
    assert dep.held_out_accuracy(labelled).first().accuracy > 0.95
