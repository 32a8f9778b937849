"""Unpacking compressed tar archives of exports into lines.

Spark's text reader opens an archive in whatever store it lies and undoes the
compression; its lines, put together again, are the bytes of the tar stream.
They are read as they arrive, so an archive may have any size and a task holds
no more than a portion of it.  A ``tar.gz`` can't be split: archives are spread
over tasks, but one archive is one task's work.
"""

from __future__ import annotations

import itertools
import tarfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINES_SCHEMA = "archive string, path string, line_no bigint, line string"
_PORTION = 8 << 20
_BYTE_ORDER_MARK = b"\xef\xbb\xbf"


class _Stream:
    """A file to read from, made of the lines that it once was."""

    def __init__(self, lines: Iterator[bytes]):
        self.lines, self.ahead = lines, bytearray()

    def read(self, size: int) -> bytes:
        while len(self.ahead) < size and (line := next(self.lines, None)) is not None:
            self.ahead += line + b"\n"
        taken = bytes(self.ahead[:size])
        del self.ahead[:size]
        return taken


def _archived_lines(stream: _Stream) -> Iterator[tuple[str, int, str]]:
    with tarfile.open(fileobj=stream, mode="r|") as tar:
        for member in tar:
            if member.isfile():
                for number, raw in enumerate(tar.extractfile(member), 1):
                    # Spark's text reader skips a mark at the start of a plain file, too.
                    raw = raw.removeprefix(_BYTE_ORDER_MARK) if number == 1 else raw
                    yield member.name, number, raw.removesuffix(b"\n").decode("utf-8", errors="ignore")


def _unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def portion(archive: str, rows: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([archive] * len(rows)), *map(pa.array, zip(*rows))], names=["archive", "path", "line_no", "line"])
    pieces = ((archive, line) for batch in batches for archive, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()))
    for archive, lines in itertools.groupby(pieces, key=lambda piece: piece[0]):
        rows, size = [], 0
        for row in _archived_lines(_Stream(line for _, line in lines)):
            rows.append(row)
            size += len(row[2]) + 64
            if size > _PORTION:
                yield portion(archive, rows)
                rows, size = [], 0
        if rows:
            yield portion(archive, rows)


def unpack_archives(spark: SparkSession, location: str, glob: str = "*.tar.gz") -> DataFrame:
    """Lines of every file inside the gzip-compressed tar archives at ``location``: ``(archive, path, line_no, line)``.

    Only a newline ends a line, and malformed UTF-8 bytes are dropped.  An
    archive that is cut off raises an error.
    """
    reader = spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    name = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
    return reader.text(location).select(name.alias("archive"), F.col("value").cast("binary").alias("line")).mapInArrow(_unpack, LINES_SCHEMA)
