"""Near-duplicate documents by min-max hashing.

A document is the set of its word shingles.  Each of a fixed number of
permutations of the 64-bit space gives two signature values, the least and
the greatest permuted shingle, so a signature of 240 values costs 120 hash
evaluations per shingle.  Two documents agree on a value with a chance equal
to their Jaccard similarity.  Documents that agree on a whole band of values
are candidates, and every candidate link is confirmed on the full sets.

With bands of 6 values, 40 of them, a pair at similarity 0.8 is missed with a
chance of 5e-6, one at 0.85 with 6e-9.

Groups of copies are not expanded into pairs.  Documents with equal sets are
represented by one of them.  Within a bucket everybody is compared with one
hub, the document with the fewest shingles of its own.  Only outliers, which
the hub does not join to its component, are compared further, and only where
the sizes known by then (shared with the hub, found nowhere else) leave room
for a link.  These bounds are exact, so no confirmed link is lost.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.tables import row_by_row, stored, without
from chatlens.llm.words import Words, mix, random_values, sequence_hashes, slices
from chatlens.operators.components import connected_components

BANDS, BAND_VALUES = 40, 6
_SIGNATURE = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()),
                        ("set_b", pa.int64()), ("bands", pa.list_(pa.int64()))])


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Each text's sorted distinct shingle hashes; a text of fewer words is one shingle, a blank one has none."""
    words = Words(column, fold=True)
    hashes = words.hashes()
    shingles = sequence_hashes(hashes, width)
    for lo, hi in zip(words.first[:-1], words.first[1:]):
        if hi - lo >= width:
            yield np.unique(shingles[lo:hi - width + 1])
        else:
            yield sequence_hashes(hashes[lo:hi], int(hi - lo)) if hi > lo else shingles[:0]


class MinMax:
    """Band keys from the least and greatest shingle under random permutations."""

    def __init__(self, bands: int, values: int):
        if values % 2:
            raise ValueError("a band holds pairs of a minimum and a maximum")
        count = bands * values // 2
        self.factor = (random_values(count, 1) >> np.uint64(32)).astype(np.uint32)[:, None] | np.uint32(1)
        self.shift = (random_values(count, 2) >> np.uint64(32)).astype(np.uint32)[:, None]
        self.weights = random_values(values, 3) | np.uint64(1)
        self.shape = (bands, values)
        self.names = random_values(bands, 4)

    def keys(self, shingles: np.ndarray) -> np.ndarray:
        low = np.full(len(self.factor), 0xFFFFFFFF, np.uint32)
        high = np.zeros(len(self.factor), np.uint32)
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        for at in range(0, len(short), 1024):
            permuted = short[at:at + 1024] * self.factor + self.shift
            np.minimum(low, permuted.min(axis=1), out=low)
            np.maximum(high, permuted.max(axis=1), out=high)
        values = np.stack([low, high], axis=1).astype(np.uint64).reshape(self.shape)
        return mix((values * self.weights).sum(axis=1, dtype=np.uint64) + self.names).view(np.int64)


def signatures(docs: DataFrame, width: int = 5, bands: int = BANDS, values: int = BAND_VALUES) -> DataFrame:
    """Per document its number of shingles, a 128-bit digest of the set, and one key per band (none if blank)."""
    def run(batches):
        family = MinMax(bands, values)
        for part in slices(batches):
            sizes, digests, keys = [], [], []
            for found in shingle_sets(part.column(1), width):
                sizes.append(len(found))
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                keys.append(family.keys(found) if len(found) else np.zeros(0, np.int64))
            digest = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            ends = np.cumsum([0] + [len(k) for k in keys]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(sizes, pa.int64()), pa.array(digest[:, 0]), pa.array(digest[:, 1]),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(keys)))], schema=_SIGNATURE)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>")


def similarities(pairs: DataFrame, docs: DataFrame, width: int) -> DataFrame:
    """For pairs ``(u, v)`` of documents, the sizes of their full shingle sets' intersection and union."""
    def run(batches):
        for batch in batches:
            for part in slices(iter([batch]), "text_u"):
                sizes = [(len(np.intersect1d(a, b, assume_unique=True)), len(a) + len(b)) for a, b in
                         zip(shingle_sets(part.column(2), width), shingle_sets(part.column(3), width))]
                both, total = np.array(sizes, np.int64).reshape(-1, 2).T
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(both), pa.array(total - both)],
                                                 names=["u", "v", "common", "either"])
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    sides = (pairs.join(texts.select(F.col("id").alias("u"), F.col("text").alias("text_u")), "u")
             .join(texts.select(F.col("id").alias("v"), F.col("text").alias("text_v")), "v")
             .select("u", "v", "text_u", "text_v"))
    return sides.mapInArrow(run, "u long, v long, common long, either long")


def own_shingles(docs: DataFrame, width: int) -> DataFrame:
    """``(doc_id, own)``: how many of a document's shingles occur in no other of ``docs`` (no row for none)."""
    def run(batches):
        for part in slices(batches):
            sets = list(shingle_sets(part.column(1), width))
            ids = np.repeat(np.arange(len(sets)), [len(x) for x in sets])
            yield pa.RecordBatch.from_arrays([part.column(0).take(pa.array(ids)), pa.array(np.concatenate(sets).view(np.int64))],
                                             names=["doc_id", "shingle"])
    return (docs.select("doc_id", "text").mapInArrow(run, "doc_id long, shingle long")
            .groupBy("shingle").agg(F.min("doc_id").alias("doc_id"), F.max("doc_id").alias("last")).where("doc_id = last")
            .groupBy("doc_id").agg(F.count("*").alias("own")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS,
                    values: int = BAND_VALUES) -> DataFrame:
    """Group documents whose word shingle sets are similar.

    Texts are compared by their distinct runs of ``width`` words (A-Z in lower
    case, split at ASCII white space); a shorter text is one run.  Documents
    are linked when the sets' intersection is at least ``percent`` per cent of
    their union.  Returns per row of ``docs``: ``doc_id``, ``n_shingles``,
    ``component_id`` (least ``doc_id`` reachable over links, itself included)
    and ``kept`` (it is that document).  Null and blank texts have no shingles
    and are linked with nothing; a null ``doc_id`` is never linked and kept.
    Rows that repeat a ``doc_id`` share its component.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    similar = F.expr(f"100 * common >= {percent} * either")
    signed = stored(signatures(docs, width, bands, values), "signatures")
    sets = (signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b")
            .agg(F.min("doc_id").alias("doc_id")))

    members = stored(_buckets(signed.join(sets.select("doc_id").distinct(), "doc_id", "left_semi")), "buckets")
    own = own_shingles(docs.join(members.select("doc_id").distinct(), "doc_id", "left_semi"), width)
    members = (members.join(own, "doc_id", "left").fillna(0, ["own"])
               .where(f"100 * (n_shingles - own) >= {percent} * n_shingles"))
    members = stored(members, "members")
    hubs = members.groupBy("bucket").agg(F.min(F.struct("own", "doc_id")).alias("hub"), F.count("*").alias("n"))
    members = stored(members.join(hubs.where("n > 1").select("bucket", F.col("hub.doc_id").alias("hub")), "bucket"), "hubs")

    to_hub = members.where("doc_id <> hub").select(F.col("doc_id").alias("u"), F.col("hub").alias("v")).distinct()
    to_hub = stored(similarities(to_hub, docs, width), "similarities")
    links = to_hub.where(similar).select("u", "v")
    groups = connected_components(links)
    others = stored(similarities(_outlier_pairs(members, to_hub, groups, percent), docs, width), "similarities")
    others = others.where(similar).select("u", "v")
    if not others.isEmpty():
        groups = connected_components(groups.union(others))

    named = (sets.join(groups.select(F.col("u").alias("doc_id"), F.col("v").alias("least")), "doc_id", "left")
             .select("set_a", "set_b", F.coalesce("least", "doc_id").alias("component_id")))
    return (signed.join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("component_id")).alias("component_id"))
            .withColumn("component_id", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _buckets(signed: DataFrame) -> DataFrame:
    """``(bucket, doc_id, n_shingles)`` for buckets that hold more than one document."""
    banded = signed.select("doc_id", "n_shingles", F.explode("bands").alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a <> b")
    return banded.join(shared.select("bucket"), "bucket", "left_semi")


def _outlier_pairs(members: DataFrame, to_hub: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Untested pairs of one bucket that may still be similar and would join two components.

    Two documents share at most what both share with the hub, plus what
    neither shares with it but at least one other document has.
    """
    group = groups.select(F.col("u").alias("doc_id"), F.col("v").alias("group"))
    known = (members.where("doc_id <> hub").groupBy("doc_id", "hub", "n_shingles", "own").agg(F.collect_set("bucket").alias("buckets"))
             .join(to_hub.select(F.col("u").alias("doc_id"), F.col("v").alias("hub"), "common"), ["doc_id", "hub"])
             .withColumn("rest", F.expr("n_shingles - common - own"))
             .join(group, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
             .join(group.select(F.col("doc_id").alias("hub"), F.col("group").alias("hub_group")), "hub", "left")
             .withColumn("outlier", F.expr("group <> coalesce(hub_group, hub)")))
    known = stored(known, "outliers")
    room = "least(a.common, b.common) + least(a.rest, b.rest)"
    return (known.where("outlier").alias("a").join(known.alias("b"), "hub")
            .where("a.group <> b.group and (a.doc_id > b.doc_id or not b.outlier)")
            .where(f"100 * ({room}) >= {percent} * (a.n_shingles + b.n_shingles - ({room}))")
            .where("arrays_overlap(a.buckets, b.buckets)")
            .select(F.col("a.doc_id").alias("u"), F.col("b.doc_id").alias("v")).distinct())


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """One document of each group of near-duplicates, with all its columns."""
    return row_by_row(docs, lambda rows: without(rows, near_duplicates(rows, **options).where("not kept")))


def near_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents, by runs of four words."""
    return near_duplicates(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"), width=4)
