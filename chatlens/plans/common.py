"""Helpers shared by the job plans."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from chatlens.session import scratch_path
from chatlens.sources.sinks import materialize

#: Tables of raw text whose rows carry the expensive per-row work (regular
#: expressions over whole chats and documents).
TEXT_TABLES = {"transcripts", "transcript_lines", "faq_lines", "adhoc_lines", "sentence_lines"}


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan over the cluster when it arrives in fewer splits than cores.

    Large inputs already arrive in many splits and are left alone; a small
    file holding a single row group would otherwise put all of its
    CPU-heavy text work on one task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


#: Splits for each core that heavy work on stored texts is cut into.
SPLITS_A_CORE = 8


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Have tables read in many splits for each core while the block runs.

    By default Spark makes about as many splits as there are cores, often one
    or two more.  Then most cores wait while the last splits are worked on, and
    a stored table passes its few files on to the next step.  A number of
    splits that the session sets itself stays as it is.
    """
    name = "spark.sql.files.minPartitionNum"
    if spark.conf.get(name, None) is not None:
        yield
        return
    spark.conf.set(name, str(SPLITS_A_CORE * spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.unset(name)


def table(spark: SparkSession, tables_dir: str, name: str, heavy: bool = True) -> DataFrame:
    """The input table ``name`` of a tables folder.

    ``heavy`` marks reads that feed per-row text work; only those are spread.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return spread(df) if heavy and name in TEXT_TABLES else df


def store(spark: SparkSession, df: DataFrame, name: str, out: str | None = None) -> DataFrame:
    """Write ``df`` as the relation ``name`` (under the checkpoint folder unless ``out``)."""
    return materialize(df, out or scratch_path(spark, name), "error", spark)
