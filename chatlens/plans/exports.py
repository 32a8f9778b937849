"""Loading export files from storage, and rebuilding every relation from a fresh export."""

from __future__ import annotations

import re
import uuid
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.text import clean_utf8
from chatlens.operators.annotate import annotate_turns
from chatlens.operators.transcripts import derive_agents
from chatlens.operators.turns import annotatable_turns, split_turns
from chatlens.plans.common import small_splits, store
from chatlens.session import scratch_path
from chatlens.sources.archives import unpack_archives
from chatlens.sources.lines import parse_transcript_lines, read_lines
from chatlens.sources.sinks import beside, finished, materialize


def export_lines(spark: SparkSession, location: str) -> DataFrame:
    """Lines ``(path, line_no, line)`` of the ``*.tsv`` files below a folder, plain or in ``*.tar.gz`` archives.

    ``path`` is relative to ``location``; a packed file has the path that
    unpacking its archive in place would give it.  Files with the same path
    and the same lines are copies, of which one is read, the plain one first.
    If their lines differ all are read, and ``path`` names the archive, too.
    Malformed UTF-8 bytes are dropped.
    """
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", location).rstrip("/") + "/"

    def inside(column: str) -> Column:
        at = F.instr(column, F.lit(root))
        return F.when(at > 0, F.substring(F.col(column), at + F.lit(len(root)), F.length(column))).otherwise(F.col(column))
    plain = read_lines(spark, location, "*.tsv").select(
        F.lit("").alias("packed"), inside("path").alias("path"), "line_no", clean_utf8("line").alias("line"))
    member = F.regexp_replace("path", r"^(\./+)+", "")
    packed = unpack_archives(spark, location).select(
        F.concat_ws("/", inside("archive"), member).alias("packed"),
        F.concat(F.regexp_replace(inside("archive"), r"[^/]*\z", ""), member).alias("path"), "line_no", "line")
    lines = store(spark, plain.unionByName(packed), "export_lines")
    files = lines.groupBy("path", "packed").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("line_no", "line")).alias("digest"))
    chosen = (files.groupBy("path", "n", "digest").agg(F.min("packed").alias("packed"))
              .select("path", "packed", (F.count("*").over(Window.partitionBy("path")) > 1).alias("differ")))
    name = F.when(F.col("differ") & (F.col("packed") != ""), F.col("packed")).otherwise(F.col("path"))
    return lines.join(chosen, ["path", "packed"]).select(name.alias("path"), "line_no", "line")


def load_transcripts_into(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Write the ``transcripts`` and ``quarantine`` tables of export lines below ``out``."""
    parsed = materialize(parse_transcript_lines(lines), f"{out}/_parsed", "error", spark)
    materialize(parsed.where("reason is not null").select("path", "line_no", "reason"), f"{out}/quarantine", "error", spark)
    accepted = parsed.where("reason is null").select("id", "date", "department", "agent", "chat")
    return materialize(accepted, f"{out}/transcripts", "error", spark)


def load_export_files(spark: SparkSession, location: str, out: str | None = None) -> DataFrame:
    """Load transcript export files and archives from storage into a transcripts table."""
    return load_transcripts_into(spark, export_lines(spark, location), out or scratch_path(spark, "load_export_files"))


# --- relations that are replaced together ------------------------------------------------

def relation(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A relation (``transcripts``, ``agents``, ``turns`` or ``sentences``) as the latest complete build left it."""
    build = spark.read.parquet(f"{root}/builds").agg(F.max("build")).first()[0]
    return spark.read.parquet(f"{root}/{build}/{name}")


def build_relations(spark: SparkSession, root: str, transcripts: DataFrame, lexicon: DataFrame, gazetteer: DataFrame,
                    build: str | None = None) -> None:
    """Derive all relations from ``transcripts`` into a folder of their own, then make them the current ones.

    Readers see the former relations until every new one is complete.  Earlier
    builds stay on storage for whoever keeps it to remove.
    """
    build = build or new_build()
    base = f"{root}/{build}"
    with small_splits(spark):
        transcripts = materialize(transcripts, f"{base}/transcripts", "do", spark)
        materialize(derive_agents(transcripts), f"{base}/agents", "error", spark)
        turns = materialize(split_turns(transcripts), f"{base}/turns", "error", spark)
        materialize(annotate_turns(annotatable_turns(turns), lexicon, gazetteer), f"{base}/sentences", "error", spark)
    spark.createDataFrame([(build,)], "build string").write.mode("append").parquet(f"{root}/builds")


def new_build() -> str:
    """A name that sorts after those given before."""
    return f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def reload_relations(spark: SparkSession, root: str, lines: DataFrame, lexicon: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Replace all relations below ``root`` by those of a fresh export; returns the new turns."""
    build = new_build()
    with small_splits(spark):
        transcripts = load_transcripts_into(spark, lines, f"{root}/{build}")
    build_relations(spark, root, transcripts, lexicon, gazetteer, build)
    return relation(spark, root, "turns")


def resume_relations(spark: SparkSession, root: str, transcripts: DataFrame, lexicon: DataFrame, gazetteer: DataFrame) -> DataFrame:
    """Finish a stopped build of the relations below ``root``, and tell what was done with each.

    A relation is kept if its write has ended and what it derives from wasn't
    written again since.  The others are built beside what the stopped run
    left, and :func:`chatlens.sources.sinks.finished` says where each one is.
    Returns ``relation, action`` (``kept`` or ``built``) ``, n_rows``.
    """
    derived = {"transcripts": (None, lambda _: transcripts), "agents": ("transcripts", derive_agents), "turns": ("transcripts", split_turns),
               "sentences": ("turns", lambda turns: annotate_turns(annotatable_turns(turns), lexicon, gazetteer))}
    tables, written, rows = {}, {None: ""}, []
    for name, (source, derive) in derived.items():
        path = f"{root}/{name}"
        done = finished(spark, path)
        # What stands after the name tells the order of writes; a first write has nothing there.
        if done and done.removeprefix(path) >= written[source]:
            action, tables[name] = "kept", spark.read.parquet(done)
        else:
            done = beside(path)
            with small_splits(spark):
                action, tables[name] = "built", materialize(derive(tables.get(source)), done, "error", spark)
        written[name] = done.removeprefix(path)
        rows.append((name, action, tables[name].count()))
    return spark.createDataFrame(rows, "relation string, action string, n_rows bigint")
