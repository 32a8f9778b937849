"""Keeping relations in an external SQL database over JDBC.

Reads are split into parallel range queries on a numeric or date column, so
a large table is not pulled through one connection; writes go out from every
partition in batches.  The JDBC driver of the target database must be on
Spark's classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, url: str, table: str, partition_column: str | None = None,
               num_partitions: int | None = None, properties: dict | None = None) -> DataFrame:
    """A database table as a DataFrame, read in ``num_partitions`` ranges of ``partition_column``.

    The range bounds come from a ``min``/``max`` query pushed to the database.
    """
    props = dict(properties or {})
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**props)
    if partition_column and num_partitions and num_partitions > 1:
        bounds = (spark.read.format("jdbc").option("url", url).options(**props)
                  .option("query", f"SELECT MIN({partition_column}) AS lo, MAX({partition_column}) AS hi "
                                   f"FROM {table}").load().first())
        if bounds is not None and bounds["lo"] is not None:
            reader = (reader.option("partitionColumn", partition_column)
                      .option("lowerBound", str(bounds["lo"])).option("upperBound", str(bounds["hi"]))
                      .option("numPartitions", str(num_partitions)))
    return reader.load()


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 10000,
                properties: dict | None = None) -> None:
    """Write a DataFrame to a database table; array columns are stored as JSON text."""
    out = df.select(*[F.to_json(F.col(f.name)).alias(f.name) if f.dataType.typeName() == "array"
                      else F.col(f.name) for f in df.schema.fields])
    (out.write.format("jdbc").option("url", url).option("dbtable", table)
        .option("batchsize", str(batch_size)).options(**dict(properties or {})).mode(mode).save())
