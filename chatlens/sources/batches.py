"""Tables that grow by committed batches, so interrupted jobs can be resumed.

A batched table is a folder holding ``data/<batch>/`` Parquet folders and a
``manifest`` table that lists the batches whose write completed.  A job
writes its batch first and lists it afterwards, so a job stopped at any point
leaves either a fully listed batch or an unlisted one that readers ignore.
Re-running the job then redoes exactly the unlisted work.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.session import read_parquet_or_none

MANIFEST = T.StructType([T.StructField("batch", T.StringType()), T.StructField("rows", T.LongType())])


def listed_batches(spark: SparkSession, root: str) -> list[str]:
    """Names of the completed batches (one per job run, so the list stays short)."""
    manifest = read_parquet_or_none(spark, f"{root}/manifest", MANIFEST)
    if manifest is None:
        return []
    return sorted(r["batch"] for r in manifest.select("batch").distinct().collect())


def read_batched(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """The table as its completed batches give it."""
    batches = listed_batches(spark, root)
    if not batches:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{root}/data/{b}" for b in batches])


def append_batch(spark: SparkSession, root: str, df: DataFrame) -> str | None:
    """Write ``df`` as a new batch and list it; an empty batch is written but not listed."""
    name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    path = f"{root}/data/{name}"
    df.write.mode("errorifexists").parquet(path)
    rows = spark.read.parquet(path).count()
    if rows == 0:
        return None
    spark.createDataFrame([(name, rows)], MANIFEST).write.mode("append").parquet(f"{root}/manifest")
    return name


def null_safe_anti_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    """Rows of ``left`` equal to no row of ``right`` in ``cols``, NULL equal to NULL."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols]).distinct()
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(r[f"_r_{c}"])
        cond = term if cond is None else cond & term
    return left.join(r, cond, "left_anti")
