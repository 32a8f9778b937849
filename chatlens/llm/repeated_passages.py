"""Remove passages that occur more than once, with a count-min sketch as a prefilter.

A window is a run of consecutive words.  Counting every window of a corpus
exactly would shuffle several times its size, so a sketch first tells which
windows may be repeated.  Each window is represented in it by its anchor, the
least hash among the short word runs inside it: equal windows have equal
anchors, and neighbouring windows mostly share one, so a tenth of the
positions is counted.  Partitions send their own sketches, which are added
up; counts are never too low, so no repeated window is lost.  Only windows
whose anchor seems to be repeated are grouped exactly, and those that turn
out to be unique are reported back to their documents.

The merged sketch has a fixed size.  A corpus far larger than the sketch is
meant for fills it; then more windows are grouped exactly, with equal results.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.tables import stored
from chatlens.llm.words import Words, mix, sequence_hashes, slices

#: The sketch has 2**28 counters in two rows, enough for some 100 million anchors (a billion words); what tasks
#: receive is one bit of each, 32 MB.
SKETCH_BITS = 28
STRIPE_BITS = 22
ANCHOR_WORDS = 8
_SPARE = 1 << 21


class Windows:
    """The windows of a text column and their anchors."""

    def __init__(self, column: pa.Array, length: int):
        self.words, self.length = Words(column), length
        self.hashes = self.words.hashes()
        self.short = min(ANCHOR_WORDS, length)
        grams = sequence_hashes(self.hashes, self.short)
        count = max(0, len(self.words) - length + 1)
        ends = np.repeat(self.words.first[1:], np.diff(self.words.first))
        self.start = np.flatnonzero(np.arange(count) + length <= ends[:count])
        self.anchor = _sliding(grams, length - self.short + 1, np.minimum)
        self.grams = grams

    def anchors(self) -> np.ndarray:
        """The anchor of each window, once per place where it stands."""
        span = self.length - self.short + 1
        least = np.zeros(len(self.grams) + span - 1, np.uint64)
        least[self.start + span - 1] = self.anchor[self.start]
        return self.grams[self.grams == _sliding(least, span, np.maximum)] if len(self.start) else self.grams[:0]

    def documents(self, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.words.first, starts, "right") - 1


def _sliding(values: np.ndarray, span: int, best: np.ufunc) -> np.ndarray:
    """``best`` of each run of ``span`` values, by doubling."""
    if len(values) < span:
        return values[:0]
    out, width = values, 1
    while width * 2 <= span:
        out, width = best(out[:-width], out[width:]), width * 2
    return best(out[:len(values) - span + 1], out[span - width:]) if width < span else out


def _cells(anchors: np.ndarray, bits: int) -> np.ndarray:
    """Two counters per anchor, one in each half of the sketch."""
    low = anchors >> np.uint64(65 - bits)
    high = mix(anchors) >> np.uint64(65 - bits)
    return np.stack([low, high + np.uint64(1 << (bits - 1))])


def repeated_anchors(docs: DataFrame, length: int, bits: int = SKETCH_BITS) -> bytes:
    """One bit per counter of the merged sketch: whether it counts more than one anchor."""
    stripe = min(STRIPE_BITS, bits)

    def parts(cells: np.ndarray) -> pa.RecordBatch:
        cells, counts = np.unique(cells, return_counts=True)
        names, at = np.unique(cells >> np.uint64(stripe), return_index=True)
        inside = (cells & np.uint64((1 << stripe) - 1)).astype(np.uint32)
        # A counter's lowest bit says that it counts two or more.
        packed = (inside << np.uint32(1)) | (counts > 1).astype(np.uint32)
        pieces = [x.tobytes() for x in np.split(packed, at[1:])]
        return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array(pieces, pa.binary())], names=["stripe", "cells"])

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for part in slices(batches):
            waiting.append(_cells(Windows(part.column(0), length).anchors(), bits).ravel())
            size += len(waiting[-1])
            if size > _SPARE:
                yield parts(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield parts(np.concatenate(waiting))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done():
            return pa.RecordBatch.from_arrays([pa.array([name], pa.int32()), pa.array([np.packbits(count > 1).tobytes()], pa.binary())],
                                              names=["stripe", "repeated"])
        name = None
        for batch in batches:
            for row, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if row != name:
                    if name is not None:
                        yield done()
                    name, count = row, np.zeros(1 << stripe, np.uint8)
                packed = np.frombuffer(cells.as_buffer(), np.uint32)
                at = packed >> np.uint32(1)
                count[at] = np.minimum(count[at] + 1 + (packed & np.uint32(1)).astype(np.uint8), 2)
        if name is not None:
            yield done()

    merged = (docs.select("text").mapInArrow(sketch, "stripe int, cells binary").repartition("stripe").sortWithinPartitions("stripe")
              .mapInArrow(merge, "stripe int, repeated binary"))
    out = bytearray(1 << (bits - 3))
    for row in merged.toLocalIterator():
        out[row.stripe << (stripe - 3):(row.stripe + 1) << (stripe - 3)] = row.repeated
    return bytes(out)


def remove_repeats(docs: DataFrame, length: int = 50, bits: int = SKETCH_BITS) -> DataFrame:
    """Remove every word that lies in a window occurring more than once in ``docs``.

    Words stand between ASCII white space and are compared unchanged.  A
    window of ``length`` words is repeated if its word sequence also starts
    anywhere else, in the same document too; all its occurrences go.  Returns
    per row of ``docs``: ``doc_id``, ``n_words``, ``n_removed`` and ``text``,
    the remaining words joined by single blanks.  Null, empty and short texts
    have no windows.  Repeated rows are copies of each other.  Where a
    ``doc_id`` has several texts, a place is kept if it is unique in one.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketch = docs.sparkSession.sparkContext.broadcast(repeated_anchors(docs, length, bits))

    def suspects(windows: Windows) -> np.ndarray:
        repeated = np.frombuffer(sketch.value, np.uint8)
        starts = windows.start
        for row in range(2):
            cells = _cells(windows.anchor[starts], bits)[row].astype(np.int64)
            starts = starts[(repeated[cells >> 3] >> (7 - (cells & 7)).astype(np.uint8)) & 1 == 1]
        return starts

    def candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            windows = Windows(part.column(1), length)
            starts = suspects(windows)
            row = windows.documents(starts)
            first = sequence_hashes(windows.hashes, length)[starts]
            second = sequence_hashes(mix(windows.hashes), length)[starts]
            yield pa.RecordBatch.from_arrays(
                [pa.array(first.view(np.int64)), pa.array((second >> np.uint64(32)).astype(np.uint32).view(np.int32)),
                 part.column(0).take(pa.array(row)), pa.array((starts - windows.words.first[row]).astype(np.int32))],
                names=["a", "b", "doc_id", "at"])

    def strip(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            windows = Windows(part.column(1), length)
            words, unique = windows.words, part.column(2)
            counts = unique.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
            unique = np.repeat(words.first[:-1], counts) + unique.flatten().to_numpy(zero_copy_only=False)
            starts = np.setdiff1d(suspects(windows), unique, assume_unique=True)
            cover = np.zeros(len(words) + length + 1, np.int32)
            cover[starts] += 1
            cover[starts + length] -= 1
            keep = np.cumsum(cover)[:len(words)] == 0
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(np.diff(words.first)), pa.array(np.diff(np.concatenate([[0], np.cumsum(~keep)])[words.first])),
                 joined(words, keep)], names=["doc_id", "n_words", "n_removed", "text"])

    unique = (docs.mapInArrow(candidates, "a long, b int, doc_id long, at int").groupBy("a", "b")
              .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id"), F.min("at").alias("at")).where("n = 1"))
    unique = stored(unique.groupBy("doc_id").agg(F.collect_list("at").alias("at")), "unique_windows")
    return (docs.join(unique.withColumnRenamed("doc_id", "id"), F.col("doc_id").eqNullSafe(F.col("id")), "left")
            .select("doc_id", "text", "at").mapInArrow(strip, "doc_id long, n_words long, n_removed long, text string"))


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each row's kept words, joined by single blanks."""
    kept = np.flatnonzero(keep)
    row = np.searchsorted(words.first, kept, "right") - 1
    last = np.ones(len(kept), bool)
    last[:-1] = row[1:] != row[:-1]
    # After each kept word but a row's last, one separator stays and becomes the blank.
    edge = np.zeros(len(words.bytes) + 2, np.int8)
    edge[words.start[kept]] += 1
    edge[words.end[kept] + ~last] -= 1
    mask = np.cumsum(edge, dtype=np.int8)[:len(words.bytes)].astype(bool)
    text = words.bytes.copy()
    text[words.end[kept][~last]] = 32
    offsets = np.concatenate([[0], np.cumsum(mask)])[words.offsets].astype(np.int32)
    return pa.StringArray.from_buffers(len(words.offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(text[mask]))


def remove_repeats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without their repeated passages of 35 words, with a digest of the rest."""
    stripped = remove_repeats(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"), length=35)
    return stripped.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
