"""Term extraction: word lists for topic models and lemma lists for LSA.

Document rows carry their own key columns (``path, line_no, id`` for export
lines); the operators keep whatever keys they are given.  Looking words up in
the lexicon and the stop-word list are joins, so Spark broadcasts those
tables when its size statistics say they are small and shuffles otherwise;
the lists are never collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.functions.text import letter_words, long_words

DOC_KEYS = ["path", "line_no", "id"]


def word_bags(corpus: DataFrame, keys=DOC_KEYS, text_col: str = "text", min_length: int = 4) -> DataFrame:
    """Lower-cased runs of at least ``min_length`` letters, in order, repeats kept."""
    return corpus.select(*keys, long_words(text_col, min_length).alias("words"))


def _regroup(exploded: DataFrame, keys, value: str, out: str) -> DataFrame:
    """Collect ``value`` back into per-document arrays in ``_pos`` order; NULLs drop out."""
    entries = F.collect_list(F.when(F.col(value).isNotNull(), F.struct("_pos", F.col(value).alias("v"))))
    return (exploded.groupBy(*keys).agg(F.array_sort(entries).alias("_e"))
            .select(*keys, F.transform("_e", lambda e: e["v"]).alias(out)))


#: Stop-word lists up to this size are applied in each task from a hash set;
#: longer lists are joined instead.
MAX_INLINE_STOPWORDS = 100000


def remove_stopwords(bags: DataFrame, stopwords: DataFrame, keys=DOC_KEYS, col: str = "words",
                     case_sensitive: bool = False) -> DataFrame:
    """Remove words equal to a stop word (ignoring case unless ``case_sensitive``).

    Order and repeats of the other words are kept, and every document row
    stays, with an empty list if nothing survives.  A list of checked size is
    applied with ``StopWordsRemover`` (narrow, no shuffle); a larger one by a
    join on the exploded words, put together again row by row.
    """
    words = stopwords.select(F.col("word") if case_sensitive else F.lower("word").alias("word")).distinct()
    listed = words.limit(MAX_INLINE_STOPWORDS + 1).collect()
    if len(listed) <= MAX_INLINE_STOPWORDS:
        from pyspark.ml.feature import StopWordsRemover
        remover = StopWordsRemover(inputCol=col, outputCol="_kept", stopWords=[r["word"] for r in listed],
                                   caseSensitive=case_sensitive, locale="en_US")
        return remover.transform(bags.select(*keys, col)).select(*keys, F.col("_kept").alias(col))
    return _remove_by_join(bags, stopwords, keys, col, case_sensitive)


def _remove_by_join(bags: DataFrame, stopwords: DataFrame, keys, col: str, case_sensitive: bool) -> DataFrame:
    stops = stopwords.select(F.col("word") if case_sensitive else F.lower("word").alias("word"))
    stops = stops.distinct().withColumn("_stop", F.lit(True))
    row = ["_row", *keys]
    e = bags.withColumn("_row", F.monotonically_increasing_id()).select(*row, F.posexplode_outer(col).alias("_pos", "_w"))
    probe = F.col("_w") if case_sensitive else F.lower("_w")
    j = e.join(stops, probe == stops["word"], "left")
    kept = j.select(*row, "_pos", F.when(F.col("_stop").isNull(), F.col("_w")).alias("_w"))
    return _regroup(kept, row, "_w", col).drop("_row")


def lexicon_lemmas(lexicon: DataFrame) -> DataFrame:
    """``(token, lemma)``: the smallest non-NULL lemma of each exact token (NULL if none)."""
    return lexicon.groupBy("token").agg(F.min("lemma").alias("lemma"))


def lemma_tokens(corpus: DataFrame, lexicon: DataFrame, keys=DOC_KEYS, text_col: str = "text") -> DataFrame:
    """One row per word occurrence: ``keys, _pos, word, lemma``.

    Words are maximal runs of Unicode letters.  A word's lemma is the
    smallest non-NULL lexicon lemma of the exact (case-sensitive) token, or the
    word itself.  Documents without words keep one row with NULL word.
    """
    e = corpus.select(*keys, F.posexplode_outer(letter_words(text_col)).alias("_pos", "word"))
    lex = lexicon_lemmas(lexicon).withColumnRenamed("lemma", "_lex")
    j = e.join(lex, e["word"] == lex["token"], "left")
    return j.select(*keys, "_pos", "word", F.coalesce("_lex", "word").alias("lemma"))


def lemma_bags(corpus: DataFrame, lexicon: DataFrame, stopwords: DataFrame, keys=DOC_KEYS,
               text_col: str = "text") -> DataFrame:
    """Content lemmas per document, for latent semantic analysis.

    A lemma is kept if it has more than two code points, is all letters and is
    not (case-sensitively) a stop word; kept lemmas are then lower-cased.
    Order and repeats are kept; a document without terms has an empty list.
    """
    t = lemma_tokens(corpus, lexicon, keys, text_col)
    stops = stopwords.select(F.col("word").alias("_sw")).distinct().withColumn("_stop", F.lit(True))
    j = t.join(stops, t["lemma"] == stops["_sw"], "left")
    keep = ((F.length("lemma") > 2) & F.col("lemma").rlike(r"^\p{L}+\z") & F.col("_stop").isNull())
    kept = j.select(*keys, "_pos", F.when(keep, F.lower("lemma")).alias("_t"))
    return _regroup(kept, keys, "_t", "terms")
