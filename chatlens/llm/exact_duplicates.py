"""Exact duplicates by content-defined chunk recipes.

A text is cut where its content says so, so equal stretches of different
documents give equal chunks.  Each chunk gets a 64-bit identifier, which is
verified: a dictionary of all distinct chunks shows whether two different
ones share it.  A document's recipe is its ordered list of identifiers, and
two texts are equal exactly if their recipes are.  Only digests and recipes,
a hundredth of the text, are shuffled; long documents stay where they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.tables import row_by_row, stored, without

#: A chunk ends after a blank that follows one of a few letters, 1,024 to 4,096 characters from its start.
CHUNK = r"(?s).{1024,4095}?(?<=[\p{L}&&[a-dk-mx-zA-F]]\s)|.{1,4096}"


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are identical; a null text counts as empty.

    Returns per row of ``docs``: ``doc_id``, ``keep_id`` (the group's greatest
    ``doc_id``, which stays), ``group_size`` (rows, this one included),
    ``kept`` and ``text_sha256``.  Rows that repeat the kept ``doc_id`` are
    all marked as kept.  In a group without any ``doc_id`` all rows are.
    """
    text = F.coalesce("text", F.lit(""))
    cut = docs.select("doc_id", F.sha2(text, 256).alias("text_sha256"),
                      F.transform(F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0)),
                                  lambda c: F.struct(F.xxhash64(c).alias("id"), F.unhex(F.sha2(c, 256)).alias("digest"))
                                  ).alias("chunks"))
    cut = stored(cut, "chunk_recipes")
    # Two different chunks under one identifier: then the digests themselves serve as identifiers.
    dictionary = cut.select(F.explode("chunks").alias("c")).groupBy("c.id").agg(
        F.min("c.digest").alias("a"), F.max("c.digest").alias("b"))
    unique = dictionary.where("a <> b").isEmpty()
    recipes = cut.select("doc_id", "text_sha256", F.col("chunks.id" if unique else "chunks.digest").alias("recipe"))
    groups = recipes.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    # Most texts occur once; only the others are looked up.
    return (recipes.join(groups.where("group_size > 1"), "recipe", "left")
            .select("doc_id", F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
                    F.coalesce("group_size", F.lit(1).cast("long")).alias("group_size"), "text_sha256")
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("keep_id")))
            .select("doc_id", "keep_id", "group_size", "kept", "text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each group of identical texts, with all its columns."""
    return row_by_row(docs, lambda rows: without(rows, exact_duplicates(rows).where("not kept")))


def exact_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return exact_duplicates(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
