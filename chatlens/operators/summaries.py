"""Which turns sum up a conversation, and which words suddenly come up."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatlens.functions.text import long_words
from chatlens.operators.terms import remove_stopwords

#: The share of a turn's score that it gets from the turns linked to it.
DAMPING = 0.85


def turn_scores(words: list[list[str]]) -> np.ndarray:
    """Scores of turns with these distinct words; all of them hold at once, as the solution of a linear system.

    Two turns are linked by the share of their words that both have, and a
    turn passes its score on in proportion to its links' weights.
    """
    n, ids = len(words), {}
    uses = np.zeros((n, len({w for turn in words for w in turn})))
    for at, turn in enumerate(words):
        uses[at, [ids.setdefault(w, len(ids)) for w in turn]] = 1
    sizes, common = uses.sum(axis=1), uses @ uses.T
    weight = common / np.maximum(sizes[:, None] + sizes - common, 1)
    np.fill_diagonal(weight, 0)
    total = weight.sum(axis=0)
    return np.linalg.solve(np.eye(n) - DAMPING * weight / np.where(total > 0, total, 1), np.full(n, 1 - DAMPING))


def summarize_conversations(turns: DataFrame, stopwords: DataFrame, k: int = 3) -> DataFrame:
    """``(id, rank, turn_id, agent_or_user, chat, score)``: the turns that say most of what a conversation's others say.

    Only word lists are brought together per conversation; a task solves one
    conversation at a time, whose links are a matrix of its turns.
    """
    keys = ["trans_id", "turn_id"]
    words = remove_stopwords(turns.select(*keys, F.coalesce(long_words("chat", 4), F.array().cast("array<string>")).alias("words")), stopwords, keys)
    per = words.groupBy("trans_id").agg(F.sort_array(F.collect_list(F.struct("turn_id", F.array_distinct("words").alias("words")))).alias("t"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for conversation, said in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                scores = np.round(turn_scores([t["words"] for t in said]), 6)
                best = sorted(range(len(said)), key=lambda i: (-scores[i], said[i]["turn_id"]))[:k]
                rows += [(conversation, r, said[i]["turn_id"], float(scores[i])) for r, i in enumerate(best, 1)]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), (pa.string(), pa.int32(), pa.int32(), pa.float64()))],
                                                 names=["trans_id", "rank", "turn_id", "score"])
    best = per.mapInArrow(run, "trans_id string, rank int, turn_id int, score double")
    return best.join(turns.select(*keys, "agent_or_user", "chat"), keys).select(
        F.col("trans_id").alias("id"), "rank", "turn_id", "agent_or_user", "chat", "score")


def rising_terms(words: DataFrame, k: int = 10, weeks: int = 4) -> DataFrame:
    """``(week, rank, term, n, n_before, score)``: the words whose use rose most in each week.

    ``words`` has one row per conversation with its ``week`` (a Monday) and
    distinct ``words``.  The score is a log-likelihood ratio: how unlikely the
    counts with and without the word, now and in the weeks before, would be if
    its use hadn't changed.  Counts are sent ahead to the weeks that compare
    themselves with them, so no week is joined with another.
    """
    def compared(counts: DataFrame, keys: list[str], now: str, before: str) -> DataFrame:
        later = F.explode(F.transform(F.sequence(F.lit(0), F.lit(weeks)), lambda i: F.struct(F.date_add("week", i * 7).alias("week"), i.alias("ago"))))
        ahead = counts.select(later.alias("_w"), *keys, "n").select("_w.*", *keys, "n")
        return ahead.groupBy("week", *keys).agg(F.sum(F.expr("if(ago = 0, n, 0)")).alias(now), F.sum(F.expr("if(ago > 0, n, 0)")).alias(before))
    terms = compared(words.select("week", F.explode("words").alias("term")).groupBy("week", "term").agg(F.count("*").alias("n")), ["term"], "n", "n_before")
    totals = compared(words.groupBy("week").agg(F.count("*").alias("n")), [], "all_now", "all_before").where("all_now > 0 and all_before > 0")
    both = terms.where("n > 0").join(F.broadcast(totals), "week").where("n * all_before > n_before * all_now")

    def part(count: str, row: str, column: str) -> str:
        return f"if({count} = 0, 0d, {count} * ln({count} * (all_now + all_before) / (cast({row} as double) * {column})))"
    used, unused = "(n + n_before)", "(all_now + all_before - n - n_before)"
    score = " + ".join([part("n", used, "all_now"), part("n_before", used, "all_before"), part("(all_now - n)", unused, "all_now"),
                        part("(all_before - n_before)", unused, "all_before")])
    ranked = both.withColumn("score", F.round(F.expr(f"2 * ({score})"), 6)).withColumn(
        "rank", F.row_number().over(Window.partitionBy("week").orderBy(F.desc("score"), "term")))
    return ranked.where(F.col("rank") <= k).select("week", "rank", "term", "n", "n_before", "score")
