"""Sinks: materialising relations and writing text exports.

Writers never remove data they did not create: new outputs fail if the
target exists, and replacing a table is allowed only for a table this
session itself materialised.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

#: Tables written by ``materialize`` in this process, which "redo" may replace.
_MADE: set[str] = set()


def finished(spark: SparkSession, path: str) -> str | None:
    """Where the latest complete write of the table ``path`` lies: there, or beside it if that write was stopped.

    Spark marks a folder as complete when its write has ended.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    storage = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    if not storage.exists(folder.getParent()):
        return None
    names = [s.getPath().getName() for s in storage.listStatus(folder.getParent())]
    own = sorted(n for n in names if n == folder.getName() or n.startswith(folder.getName() + "~"))
    base = path.rstrip("/").removesuffix(folder.getName())
    done = [n for n in own if storage.exists(spark._jvm.org.apache.hadoop.fs.Path(f"{base}{n}/_SUCCESS"))]
    return base + done[-1] if done else None


def beside(path: str) -> str:
    """A name for another write of the table ``path``, which sorts after those given before."""
    return f"{path.rstrip('/')}~{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}"


def materialize(df: DataFrame, path: str, mode: str = "error", spark: SparkSession | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Store ``df`` as a Parquet table and return the stored table.

    ``mode``: ``"error"`` writes a new table, ``"do"`` builds it only if it is
    missing or its write was stopped (then beside what that left), ``"append"`` adds rows, ``"redo"`` replaces a table that this
    session materialised earlier.  Reading the written table back cuts the
    lineage, so later steps start from durable files.
    """
    if mode == "redo" and path not in _MADE:
        raise ValueError(f"refusing to replace {path}: it was not materialised by this session")
    if mode == "do":
        session = spark or df.sparkSession
        if done := finished(session, path):
            return session.read.parquet(done)
        folder = session._jvm.org.apache.hadoop.fs.Path(path)
        if folder.getFileSystem(session._jsc.hadoopConfiguration()).exists(folder):
            path = beside(path)
    spark_mode = {"error": "errorifexists", "do": "errorifexists", "append": "append", "redo": "overwrite"}[mode]
    writer = df.write.mode(spark_mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    _MADE.add(path)
    return (spark or df.sparkSession).read.parquet(path)


def write_lines(df: DataFrame, path: str, col: str = "line", compression: str | None = None) -> None:
    """Write one string column as plain text lines (TSV or JSON lines) to a new folder."""
    w = df.select(col).write.mode("errorifexists")
    if compression:
        w = w.option("compression", compression)
    w.text(path)


def write_headerless_csv(df: DataFrame, path: str) -> None:
    """Comma CSV without a header to a new folder; values are not trimmed, quotes are doubled."""
    (df.write.mode("errorifexists").option("header", "false").option("escape", '"')
       .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
       .csv(path))
