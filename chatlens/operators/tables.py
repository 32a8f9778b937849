"""User table functions: map each row, or each group of rows in order, to rows of a declared schema."""

from __future__ import annotations

from collections.abc import Callable, Iterable

import pandas as pd
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import udtf
from pyspark.sql.types import StructType
from pyspark.sql.udtf import AnalyzeArgument, AnalyzeResult, OrderingColumn, PartitioningColumn


def apply_table_function(df: DataFrame, fn: Callable[[dict], Iterable[dict]], schema: StructType | str,
                         columns: list[str] | None = None) -> DataFrame:
    """Apply ``fn`` to every row (as a dict) and collect the rows it yields.

    Runs in Arrow batches with ``mapInPandas``; select only the columns the
    function needs (``columns``) so the rest never leave the JVM.
    """
    src = df.select(*columns) if columns else df
    out_schema = schema if isinstance(schema, StructType) else None
    names = [f.name for f in out_schema.fields] if out_schema is not None else None

    def run(batches):
        for pdf in batches:
            rows = [out for rec in pdf.to_dict("records") for out in fn(rec)]
            yield pd.DataFrame(rows, columns=names) if names else pd.DataFrame(rows)

    return src.mapInPandas(run, schema)


def register_group_function(spark: SparkSession, name: str, start: Callable[[], Callable[[Row | None], Iterable[tuple]]], schema: str,
                            partition_by: list[str], order_by: list[str]) -> None:
    """Make a function over whole groups of a table available in SQL: ``SELECT * FROM name(TABLE(turns))``.

    ``start()`` is called for each group of rows with equal ``partition_by``
    columns and returns a function with the group's state.  That function gets
    the group's rows one after another, sorted by ``order_by``, then ``None``,
    and returns rows of ``schema`` each time.  Spark shuffles and sorts the
    rows, on disk if need be, so a group needn't fit into memory.
    """
    columns = StructType.fromDDL(schema)

    class GroupFunction:
        def __init__(self):
            self.step = start()

        @staticmethod
        def analyze(rows: AnalyzeArgument) -> AnalyzeResult:
            return AnalyzeResult(schema=columns, partitionBy=[PartitioningColumn(c) for c in partition_by],
                                 orderBy=[OrderingColumn(c) for c in order_by])

        def eval(self, row: Row):
            yield from self.step(row)

        def terminate(self):
            yield from self.step(None)

    spark.udtf.register(name, udtf(GroupFunction))
