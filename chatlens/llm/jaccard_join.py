"""Join documents by the Jaccard similarity of their word runs, with prefixes that adapt to what they would cost.

All shingles of the corpus are put into one order, the rarest first.  If two
documents are similar enough, the first ``n - needed + m`` shingles of each
(``needed`` being the least overlap that any partner of a document must have)
share at least ``m``.  With ``m = 1`` this is the usual prefix filter.  A
document whose prefix holds frequent shingles would meet many candidates; it
gets a longer prefix and in turn asks for more shared shingles.  Each document
picks the ``m`` with the least estimated work, and a pair has to share the
smaller of its two numbers before its full sets are compared.

How frequent a shingle is comes from a count-min sketch of the whole corpus.
It never counts too low, so a shingle that it saw once is certainly unique and
isn't sent anywhere.  A sketch too small for its corpus only makes the order
less good and prefixes dearer; results are the same.

Groups of copies aren't expanded into pairs.  Documents with equal sets are
represented by one of them, and within a posting list everybody is compared
with one hub first.  Only documents which that leaves in another component
are paired further, and only if what they share with the hub, and what they
have that isn't in it nor theirs alone, leaves room for a link.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.llm.near_duplicates import own_shingles, shingle_sets, similarities
from chatlens.llm.tables import stored
from chatlens.llm.words import slices
from chatlens.operators.components import connected_components

#: The sketch has a half-byte counter per word of the corpus, but at most 2**27 of them: 64 MB for each task.
LEAST_BITS, MOST_BITS = 16, 27
STRIPE_BITS = 22
#: The largest number of shared shingles that a prefix may ask for.
MOST_MATCHES = 8
#: Reading a posting costs as much as verifying this many shingles.
POSTING_COST = 16
_BUFFERED = 1 << 22
_PREFIX = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_a", pa.int64()), ("set_b", pa.int64()),
                     ("matches", pa.int32()), ("tokens", pa.list_(pa.int64()))])


def sketch_bits(docs: DataFrame) -> int:
    """Counters for about as many words as the texts hold, as a power of two."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return min(MOST_BITS, max(LEAST_BITS, math.ceil(math.log2(size / 6 + 1))))


def frequency_levels(docs: DataFrame, width: int, bits: int) -> bytes:
    """How many documents each shingle occurs in at most, as half bytes: 0, or 1 + the binary logarithm rounded up."""
    stripe = min(STRIPE_BITS, bits)

    def packed(cells: np.ndarray) -> pa.RecordBatch:
        """Per stripe, its cells with their counts in the lowest ten bits."""
        cells, counts = np.unique(cells, return_counts=True)
        names, at = np.unique(cells >> np.uint64(stripe), return_index=True)
        inside = (cells & np.uint64((1 << stripe) - 1)).astype(np.uint32)
        inside = (inside << np.uint32(10)) | np.minimum(counts, 1023).astype(np.uint32)
        return pa.RecordBatch.from_arrays([pa.array(names.astype(np.int32)), pa.array([x.tobytes() for x in np.split(inside, at[1:])], pa.binary())],
                                          names=["stripe", "cells"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for part in slices(batches):
            for found in shingle_sets(part.column(0), width):
                waiting.append(found >> np.uint64(64 - bits))
                size += len(found)
            if size > _BUFFERED:
                yield packed(np.concatenate(waiting))
                waiting, size = [], 0
        if size:
            yield packed(np.concatenate(waiting))

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def done() -> pa.RecordBatch:
            level = np.zeros(len(total), np.uint8)
            level[total > 0] = np.minimum(15, 1 + np.ceil(np.log2(total[total > 0])))
            return pa.RecordBatch.from_arrays([pa.array([name], pa.int32()), pa.array([(level[::2] | level[1::2] << 4).tobytes()], pa.binary())],
                                              names=["stripe", "levels"])
        name, total = None, np.zeros(0)
        for batch in batches:
            for row, cells in zip(batch.column(0).to_pylist(), batch.column(1)):
                if row != name:
                    if name is not None:
                        yield done()
                    name, total = row, np.zeros(1 << stripe, np.uint32)
                cells = np.frombuffer(cells.as_buffer(), np.uint32)
                total[cells >> np.uint32(10)] += cells & np.uint32(1023)
        if name is not None:
            yield done()

    merged = (docs.select("text").mapInArrow(count, "stripe int, cells binary").repartition("stripe").sortWithinPartitions("stripe")
              .mapInArrow(merge, "stripe int, levels binary"))
    out = bytearray(1 << (bits - 1))
    for row in merged.toLocalIterator():
        out[row.stripe << (stripe - 1):(row.stripe + 1) << (stripe - 1)] = row.levels
    return bytes(out)


def choose_prefix(shingles: np.ndarray, level: np.ndarray, percent: int) -> tuple[int, np.ndarray]:
    """How many shared shingles a document asks for, and those of its prefix that other documents may have."""
    n = len(shingles)
    needed = -(-percent * n // 100)
    order = np.lexsort((shingles, level))[:n - needed + min(MOST_MATCHES, needed)]
    others = (1 << (level[order].astype(np.int64) - 1)) - 1
    postings = np.cumsum(others)[n - needed:]
    # At most postings / m documents share m shingles with this one, and each of them is then verified.
    asked = np.arange(1, len(postings) + 1)
    matches = int(np.argmin(postings * (POSTING_COST + n / asked))) + 1
    chosen = order[:n - needed + matches]
    return matches, shingles[chosen[level[chosen] > 1]]


def prefixes(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document its number of shingles, a digest of their set, how many shared ones it asks for, and its prefix."""
    bits = sketch_bits(docs)
    sketch = docs.sparkSession.sparkContext.broadcast(frequency_levels(docs, width, bits))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = np.frombuffer(sketch.value, np.uint8)
        for part in slices(batches):
            rows = []
            for found in shingle_sets(part.column(1), width):
                a, b = np.frombuffer(hashlib.blake2b(found.tobytes(), digest_size=16).digest(), np.int64)
                cell = (found >> np.uint64(64 - bits)).astype(np.int64)
                level = levels[cell >> 1] >> ((cell & 1) * 4).astype(np.uint8) & 15
                matches, tokens = choose_prefix(found, level, percent) if len(found) else (0, found)
                rows.append((len(found), a, b, matches, tokens.view(np.int64)))
            n, a, b, matches, tokens = zip(*rows)
            ends = np.cumsum([0, *map(len, tokens)]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column(0), *(pa.array(x, pa.int64()) for x in (n, a, b)), pa.array(matches, pa.int32()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(tokens)))], schema=_PREFIX)
    return docs.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_a long, set_b long, matches int, tokens array<long>")


def jaccard_join(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Classes of documents that are linked by similar sets of word runs.

    Texts are compared by their distinct runs of ``width`` words (A-Z in lower
    case, split at ASCII white space); a shorter text is one run.  Documents
    are linked when the sets' intersection is at least ``percent`` per cent of
    their union.  Returns per row of ``docs``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the least ``doc_id`` reachable over links, itself
    included.  Null and blank texts have no shingles and are linked with
    nothing, nor is a null ``doc_id``.  Rows that repeat a ``doc_id`` with
    different texts are documents of their own that share its links.
    ``doc_id`` has to be a whole number; other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(prefixes(docs, width, percent), "prefixes")
    sets = signed.where("n_shingles > 0 and doc_id is not null").groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc_id"))
    chosen = stored(signed.join(sets, ["set_a", "set_b", "doc_id"], "left_semi").where("size(tokens) > 0")
                    .dropDuplicates(["set_a", "set_b", "doc_id"]).drop("set_a", "set_b"), "representatives")

    postings = chosen.select("doc_id", F.explode("tokens").alias("token"))
    shared = postings.groupBy("token").agg(F.count("*").alias("n")).where("n > 1").select("token")
    postings = stored(postings.join(shared, "token", "left_semi"), "postings")
    own = own_shingles(docs.join(postings.select("doc_id").distinct(), "doc_id", "left_semi"), width)
    chosen = stored(chosen.join(postings.select("doc_id").distinct(), "doc_id", "left_semi").join(own, "doc_id", "left").fillna(0, ["own"])
                    .where(f"100 * (n_shingles - own) >= {percent} * n_shingles"), "sharers")
    postings = postings.join(chosen.select("doc_id", "n_shingles", "own", "matches"), "doc_id")
    hubs = postings.groupBy("token").agg(F.min(F.struct("own", "doc_id"))["doc_id"].alias("hub"))
    postings = stored(postings.join(hubs, "token").where("doc_id <> hub"), "hubs")

    room = "least(a.n_shingles - a.own, b.n_shingles - b.own)"
    met = (postings.select("doc_id", "hub").distinct().join(chosen.alias("a"), "doc_id").join(chosen.withColumnRenamed("doc_id", "hub").alias("b"), "hub")
           .select(F.col("doc_id").alias("u"), F.col("hub").alias("v"), "a.n_shingles", "a.own",
                   # The most that documents without a link can share.
                   F.expr(f"({percent} * (a.n_shingles + b.n_shingles) - 1) div {100 + percent}").alias("at_most"),
                   F.expr(f"100 * {room} >= {percent} * (a.n_shingles + b.n_shingles - {room}) and "
                          "size(array_intersect(a.tokens, b.tokens)) >= least(a.matches, b.matches)").alias("worth")))
    met = stored(met, "met")
    compared = stored(similarities(met.where("worth").select("u", "v"), docs, width), "similarities")
    similar = f"100 * common >= {percent} * either"
    groups = connected_components(compared.where(similar).select("u", "v"))
    met = (met.join(compared, ["u", "v"], "left")
           .select(F.col("u").alias("doc_id"), F.col("v").alias("hub"), F.coalesce("common", "at_most").alias("with_hub"),
                   F.expr("n_shingles - own - coalesce(common, 0)").alias("beside")))
    pairs = stored(_apart(met.join(chosen, "doc_id"), groups, percent), "candidates")
    others = stored(similarities(pairs, docs, width), "similarities").where(similar).select("u", "v")
    if not others.isEmpty():
        groups = connected_components(groups.union(others))

    named = (sets.join(groups.select(F.col("u").alias("doc_id"), F.col("v").alias("least")), "doc_id", "left")
             .select("set_a", "set_b", F.coalesce("least", "doc_id").alias("least")))
    return (signed.join(named, ["set_a", "set_b"], "left")
            .select("doc_id", "n_shingles", F.expr("if(doc_id is null, null, coalesce(if(n_shingles > 0, least, null), doc_id))").alias("component_id")))


def _apart(met: DataFrame, groups: DataFrame, percent: int) -> DataFrame:
    """Pairs that share enough of their prefixes and are still in different components.

    Documents that share a shingle have met the same hub, and at least one of
    such a pair isn't in the hub's component.  Two documents share at most
    what both share with the hub (``with_hub``) and what both have beside it
    (``beside``).  Sizes are part of the join key: partners stand in the same
    or the next class.
    """
    group = groups.select(F.col("u").alias("doc_id"), F.col("v").alias("group"))
    known = (met.join(group, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
             .join(group.select(F.col("doc_id").alias("hub"), F.col("group").alias("hub_group")), "hub", "left")
             .withColumn("outlier", F.expr("group <> coalesce(hub_group, hub)"))
             .withColumn("class", F.floor(F.log("n_shingles") / (1.001 * math.log(100 / min(percent, 99))))))
    known = stored(known, "components_met")
    outliers = known.where("outlier").withColumn("class", F.explode(F.expr("sequence(class - 1, class + 1)")))
    room = "least(least(a.with_hub, b.with_hub) + least(a.beside, b.beside), a.n_shingles - a.own, b.n_shingles - b.own)"
    return (outliers.alias("a").join(known.alias("b"), ["hub", "class"])
            .where("a.group <> b.group and (a.doc_id > b.doc_id or not b.outlier)")
            .where(f"100 * {room} >= {percent} * (a.n_shingles + b.n_shingles - {room})")
            .where("size(array_intersect(a.tokens, b.tokens)) >= least(a.matches, b.matches)")
            .select(F.greatest("a.doc_id", "b.doc_id").alias("u"), F.least("a.doc_id", "b.doc_id").alias("v")).distinct())


def jaccard_classes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classes of similar documents, by runs of five words."""
    return jaccard_join(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
