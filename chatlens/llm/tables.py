"""Intermediate tables, and selecting documents by decisions made on them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.session import scratch_path
from chatlens.sources.sinks import materialize


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared checkpoint folder and read it back."""
    return materialize(df, scratch_path(df.sparkSession, name))


def without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` isn't in ``ids``; rows with a null one stay."""
    return docs.join(stored(ids.select("doc_id").distinct(), "dropped_ids"), "doc_id", "left_anti").select(*docs.columns)


def row_by_row(docs: DataFrame, choose: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``choose(docs)``, with every row judged on its own although decisions are made by ``doc_id``.

    While ``choose`` runs, rows without ``doc_id`` or with one that others
    have too carry an id that no other row has; afterwards they have their own again.
    """
    given = "given_id"
    while given in docs.columns:
        given += "_"
    repeated = stored(docs.groupBy("doc_id").agg(F.count("*").alias("n")).where("n > 1 or doc_id is null")
                      .select(F.col("doc_id").alias(given)), "repeated_ids")
    if repeated.isEmpty():
        return choose(docs)
    same = F.col("doc_id").eqNullSafe(F.col(given))
    above = F.lit(max(0, docs.agg(F.max("doc_id")).first()[0] or 0))
    renamed = stored(docs.join(repeated, same, "left_semi").withColumn(given, F.col("doc_id"))
                     .withColumn("doc_id", above + 1 + F.monotonically_increasing_id()), "renamed")
    chosen = choose(docs.join(repeated, same, "left_anti").withColumn(given, F.col("doc_id")).unionByName(renamed))
    return chosen.withColumn("doc_id", F.col(given)).drop(given)
