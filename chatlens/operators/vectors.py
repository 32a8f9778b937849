"""Vocabulary, term counts, inverse document frequency and TF-IDF.

Vocabularies are chosen by total count with the term as tie-break, so they
are the same however the data is partitioned.  Count vectors come from
``CountVectorizerModel.from_vocabulary`` and TF-IDF from an element-wise
product with the IDF vector: both are narrow JVM transformations.
"""

from __future__ import annotations

import math

from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

VOCAB_SCHEMA = T.StructType([
    T.StructField("term_id", T.IntegerType()), T.StructField("term", T.StringType()),
    T.StructField("tf", T.LongType()), T.StructField("df", T.LongType())])


def term_stats(bags: DataFrame, keys, col: str) -> DataFrame:
    """``(term, tf, df)``: total count and number of documents containing each term."""
    per_doc = (bags.select(*keys, F.explode(col).alias("term"))
               .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("_n")))
    return per_doc.groupBy("term").agg(F.sum("_n").cast("long").alias("tf"),
                                       F.count(F.lit(1)).alias("df"))


def vocabulary(bags: DataFrame, keys, col: str, size: int, min_df: int = 1) -> DataFrame:
    """The ``size`` most frequent terms found in at least ``min_df`` documents.

    Ordered by total count descending, then term; ``term_id`` numbers them
    from 0.  The top-k runs as a distributed ``TakeOrderedAndProject`` and only
    ``size`` rows reach the driver, where the ids are assigned.
    """
    stats = term_stats(bags, keys, col).where(F.col("df") >= min_df)
    top = stats.orderBy(F.desc("tf"), F.asc("term")).limit(size).collect()
    spark = bags.sparkSession
    rows = [(i, r["term"], int(r["tf"]), int(r["df"])) for i, r in enumerate(top)]
    return spark.createDataFrame(rows, VOCAB_SCHEMA)


def top_terms(bags: DataFrame, col: str, size: int) -> DataFrame:
    """The ``size`` terms with the highest total count (ties by term), with ids.

    One aggregation, for when document frequencies are not needed (the same
    choice as :func:`vocabulary` with ``min_df=1``; ``df`` is left NULL).
    """
    counts = bags.select(F.explode(col).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("tf"))
    top = counts.orderBy(F.desc("tf"), F.asc("term")).limit(size).collect()
    rows = [(i, r["term"], int(r["tf"]), None) for i, r in enumerate(top)]
    return bags.sparkSession.createDataFrame(rows, VOCAB_SCHEMA)


def vocab_terms(vocab: DataFrame) -> list[str]:
    return [r["term"] for r in vocab.orderBy("term_id").collect()]


def document_term_counts(bags: DataFrame, vocab: DataFrame, keys, col: str) -> DataFrame:
    """``(keys, term, n)`` for vocabulary terms occurring in each document.

    A vocabulary is cut to a fixed number of terms when it is chosen, so it is
    sent to every task and words aren't shuffled before they are counted.
    """
    e = bags.select(*keys, F.explode(col).alias("term"))
    return (e.join(F.broadcast(vocab.select("term")), "term", "left_semi")
            .groupBy(*keys, "term").agg(F.count(F.lit(1)).alias("n")))


def term_idf(vocab: DataFrame, n_docs: int) -> DataFrame:
    """``ln((N + 1) / (df + 1))`` per vocabulary term, N counting empty documents."""
    return vocab.select("term_id", "term", F.ln((F.lit(n_docs) + 1) / (F.col("df") + 1)).alias("idf"))


def document_tfidf(counts: DataFrame, idf: DataFrame, keys) -> DataFrame:
    """Count times idf, with no length normalisation; zero weights are kept."""
    return (counts.join(idf.select("term", "idf"), "term")
            .select(*keys, "term", (F.col("n") * F.col("idf")).alias("tfidf")))


def count_vectors(bags: DataFrame, terms: list[str], col: str, out: str = "tf") -> DataFrame:
    """Sparse count vectors over a fixed vocabulary; unknown terms are ignored."""
    model = CountVectorizerModel.from_vocabulary(terms, inputCol=col, outputCol=out)
    return model.transform(bags)


def idf_values(vocab_rows: list, n_docs: int) -> list[float]:
    return [math.log((n_docs + 1) / (int(r["df"]) + 1)) for r in vocab_rows]


def tfidf_vectors(bags: DataFrame, vocab: DataFrame, n_docs: int, col: str,
                  out: str = "tfidf") -> tuple[DataFrame, list[str], list[float]]:
    """TF-IDF vectors over ``vocab``; also returns the terms and idf values in id order."""
    rows = vocab.orderBy("term_id").collect()
    terms = [r["term"] for r in rows]
    idf = idf_values(rows, n_docs)
    tf = count_vectors(bags, terms, col, "_tf")
    scaled = ElementwiseProduct(scalingVec=Vectors.dense(idf), inputCol="_tf", outputCol=out)
    return scaled.transform(tf).drop("_tf"), terms, idf


