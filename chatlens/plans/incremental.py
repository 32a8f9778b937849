"""Resumable jobs: extending the turns table and appending transcript exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators.transcripts import TRANSCRIPT_COLUMNS
from chatlens.operators.turns import split_turns
from chatlens.schemas import TRANSCRIPTS, TURNS
from chatlens.sources.batches import append_batch, null_safe_anti_join, read_batched
from chatlens.sources.lines import load_transcripts


def incremental_turns(spark: SparkSession, transcripts: DataFrame, turns_root: str) -> DataFrame:
    """Add the turns that the turns table lacks: of new transcripts, and of new exports of known ones.

    Turns are counted per id on both sides, which moves no text; only ids whose
    counts differ are compared row by row, and their missing rows are written
    as one new batch.  A run that stopped before listing its batch left
    nothing visible, so the next run adds those rows again; a run after
    everything is done adds nothing.
    """
    present = read_batched(spark, turns_root, TURNS)
    due = split_turns(transcripts.select("id", "chat")).groupBy("trans_id").agg(F.count("*").alias("due"))
    have = present.groupBy(F.col("trans_id").alias("have_id")).agg(F.count("*").alias("have"))
    open_ids = (due.join(have, due["trans_id"].eqNullSafe(have["have_id"]), "left")
                .where("have is null or due > have").select(F.col("trans_id").alias("open_id")))
    todo = transcripts.join(open_ids, transcripts["id"].eqNullSafe(open_ids["open_id"]), "left_semi")
    old = present.join(open_ids, present["trans_id"].eqNullSafe(open_ids["open_id"]), "left_semi")
    new = split_turns(todo.select("id", "chat"))
    append_batch(spark, turns_root, new.exceptAll(old.select(*new.columns)))
    return read_batched(spark, turns_root, TURNS)


def append_transcript_export(spark: SparkSession, table_root: str, export_lines: DataFrame) -> DataFrame:
    """Append the distinct accepted rows of an export that the table does not hold yet.

    Lines are parsed and validated as by :func:`load_transcripts`; a row is
    new unless an existing row equals it in all five columns (NULL equal to
    NULL).  Re-running after a stop at any point appends nothing twice.
    """
    existing = read_batched(spark, table_root, TRANSCRIPTS)
    accepted = load_transcripts(export_lines)[0].distinct()
    append_batch(spark, table_root, null_safe_anti_join(accepted, existing, TRANSCRIPT_COLUMNS))
    return read_batched(spark, table_root, TRANSCRIPTS)
