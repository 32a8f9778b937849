"""How much the sources of a corpus differ in their use of words, per language.

Every source has a probability for every kept term of its language, also for
terms that it never uses.  Two sources differ by the sum of the absolute
differences over all terms.  Most counts are zero, so that sum is taken as if
all were, and then corrected: once for each source's own terms, and once more
for terms that both sources use.

The corrections for pairs come from a frequent-pattern tree.  A term is a row
of the sources that use it, in a fixed order, with their probabilities.  Rows
that start alike share a path, and a node carries the number of terms below
it, so each pair of a node and an ancestor is worked out once, whatever the
number of terms that share it.  Rows are sorted across the cluster; each batch
builds its part of the tree, and a path cut by a batch's end counts in parts.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.llm.tables import stored
from chatlens.llm.words import Words, mix, slices

#: Everything in ASCII but letters stands between words.
APART = bytes(b for b in range(128) if chr(b) not in string.ascii_letters)
#: Terms reported for each source.
REPORTED_TERMS = 50
SCALE = 1_000_000_000
PRIOR = 5
#: Node-ancestor pairs that are worked out at once.
_PAIRS = 1 << 21

#: Every pair and every term worked out directly from all counts, zeros included.
SOURCE_DIVERGENCE_SQL = r"""
WITH docs AS (SELECT row_number() OVER () AS row, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text FROM documents),
    words AS (SELECT row, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM docs),
    kept AS (SELECT lang, term, count(*) AS n FROM words GROUP BY ALL HAVING count(DISTINCT row) >= 30),
    sizes AS (SELECT lang, count(*) AS v, sum(n) AS total FROM kept GROUP BY lang),
    counts AS (SELECT lang, source, term, count(*) AS n FROM words SEMI JOIN kept USING (lang, term) GROUP BY ALL),
    totals AS (SELECT lang, source, sum(n) AS total FROM counts GROUP BY ALL),
    groups AS (SELECT DISTINCT lang, source FROM docs),
    shares AS (SELECT g.lang, g.source, k.term, coalesce(c.n, 0) AS n,
            1 + 1000000000::hugeint * (coalesce(c.n, 0) + 5) // (coalesce(t.total, 0) + 5 * s.v) AS p,
            1 + 1000000000::hugeint * (k.n + 5) // (s.total + 5 * s.v) AS q
        FROM groups g JOIN kept k USING (lang) JOIN sizes s USING (lang)
        LEFT JOIN totals t USING (lang, source) LEFT JOIN counts c USING (lang, source, term)),
    found AS (
        SELECT g.lang, g.source, 'pair' AS part, h.source AS item, coalesce(sum(abs(a.p - b.p)), 0) AS value
        FROM groups g JOIN groups h ON g.lang = h.lang AND g.source <> h.source
        LEFT JOIN shares a ON a.lang = g.lang AND a.source = g.source
        LEFT JOIN shares b ON b.lang = h.lang AND b.source = h.source AND b.term = a.term GROUP BY ALL
        UNION ALL SELECT lang, source, 'term', term, p - q FROM shares WHERE n > 0 AND p > q),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item) AS rank FROM found)
SELECT lang, source, part, item, value::bigint AS value, rank::int AS rank FROM ranked WHERE part = 'pair' OR rank <= 50
"""


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)``: how often, and in how many documents, each source uses each term."""
    lower = np.arange(256, dtype=np.uint8)
    lower[65:91] += 32

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            names: dict[tuple, int] = {}
            group = np.array([names.setdefault(x, len(names)) for x in zip(part.column(0).to_pylist(), part.column(1).to_pylist())], np.uint64)
            words = Words(part.column(2), APART, fold=True)
            if not len(words):
                continue
            row = np.repeat(np.arange(len(group)), np.diff(words.first))
            key = mix(words.hashes() + group[row])
            order = np.argsort(key, kind="stable")
            key, row = key[order], row[order]
            first = np.concatenate([[True], key[1:] != key[:-1]])
            at = np.flatnonzero(first)
            documents = np.add.reduceat(first | np.concatenate([[True], row[1:] != row[:-1]]), at, dtype=np.int64)
            start, size = words.start[order[at]], (words.end - words.start)[order[at]]
            ends = np.cumsum(size)
            text = lower[words.bytes[np.repeat(start - ends + size, size) + np.arange(ends[-1])]]
            terms = pa.StringArray.from_buffers(len(at), pa.py_buffer(np.concatenate([[0], ends]).astype(np.int32)), pa.py_buffer(text))
            rows = pa.array(row[at])
            yield pa.RecordBatch.from_arrays([part.column(0).take(rows), part.column(1).take(rows), terms,
                                              pa.array(np.diff(np.append(at, len(key)))), pa.array(documents)],
                                             names=["lang", "source", "term", "n", "docs"])
    return (docs.select("lang", "source", "text").mapInArrow(run, "lang string, source string, term string, n long, docs long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def pair_corrections(rows: DataFrame) -> DataFrame:
    """``(lang, a, b, value)``: what terms used by both sources ``a < b`` add, beyond each source's own correction.

    ``rows`` has ``lang``, the ordered ``items`` (``place``, ``p``, ``zero``:
    the source, and its probability of the term and of an unused one) and
    ``n``, the number of terms with these items.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lo = 0
            lengths = batch.column(1).value_lengths().to_numpy()
            while lo < batch.num_rows:
                widest = np.maximum.accumulate(lengths[lo:]).astype(np.int64)
                hi = lo + max(1, int(np.searchsorted(widest ** 2 * np.arange(1, len(widest) + 1), _PAIRS)))
                yield corrected(batch.slice(lo, hi - lo), lengths[lo:hi])
                lo = hi

    def corrected(batch: pa.RecordBatch, lengths: np.ndarray) -> pa.RecordBatch:
        langs = batch.column(0).dictionary_encode()
        lang, times = langs.indices.to_numpy(), batch.column(2).to_numpy()
        items, n, width = batch.column(1).flatten(), len(lengths), int(lengths.max())
        inside = np.arange(width) < lengths[:, None]
        place, p, zero = (np.full((n, width), -1, np.int64) for _ in range(3))
        for matrix, k in ((place, 0), (p, 1), (zero, 2)):
            matrix[inside] = items.field(k).to_numpy()
        # A node starts where a row differs from the one before it, here or further up the path.
        starts = np.ones((n, width), bool)
        starts[1:] = np.logical_or.accumulate((place[1:] != place[:-1]) | (p[1:] != p[:-1]) | (lang[1:] != lang[:-1])[:, None], axis=1)
        keys, values = [], []
        for depth in range(1, width):
            at = np.flatnonzero(starts[:, depth])
            terms = np.add.reduceat(times, at)
            used = inside[at, depth]
            at, terms = at[used], terms[used]
            own, none = p[at, depth][:, None], zero[at, depth][:, None]
            above, absent = p[at, :depth], zero[at, :depth]
            values.append((terms[:, None] * (abs(own - above) - abs(own - absent) - abs(none - above) + abs(none - absent))).ravel())
            keys.append(np.stack([np.repeat(lang[at], depth), place[at, :depth].ravel(), np.repeat(place[at, depth], depth)]))
        if not keys:
            return pa.RecordBatch.from_arrays([pa.array([], x) for x in (pa.string(), pa.int32(), pa.int32(), pa.int64())], names=["lang", "a", "b", "value"])
        key, value = np.concatenate(keys, axis=1), np.concatenate(values)
        key, which = np.unique(key, axis=1, return_inverse=True)
        total = np.zeros(key.shape[1], np.int64)
        np.add.at(total, which.ravel(), value)
        return pa.RecordBatch.from_arrays([langs.dictionary.take(pa.array(key[0])), pa.array(key[1].astype(np.int32)), pa.array(key[2].astype(np.int32)),
                                           pa.array(total)], names=["lang", "a", "b", "value"])
    return (rows.select("lang", "items", "n").mapInArrow(run, "lang string, a int, b int, value long")
            .groupBy("lang", "a", "b").agg(F.sum("value").alias("value")))


def _share(count: str, total: str) -> str:
    return f"1 + (cast({SCALE} as decimal(19, 0)) * ({count} + {PRIOR})) div ({total} + {PRIOR} * v)"


def source_divergence(docs: DataFrame, least_docs: int = 30) -> DataFrame:
    """Compare each source's words with those of the other sources, and with its whole language.

    Terms are runs of letters, A-Z in lower case; everything beyond ASCII
    counts as a letter.  A language keeps the terms found in at least
    ``least_docs`` of its documents.  A term's probability is in billionths,
    with five more occurrences assumed of every term.  Returns ``lang``,
    ``source``, ``part``, ``item``, ``value`` and ``rank``: in part ``pair`` the
    summed difference to each other source, and in part ``term`` the 50 terms
    that the source prefers most, by how far it exceeds its language.

    Null texts, languages and sources count as empty ones.  A source whose
    documents have no kept term is compared like any other; in a language
    without kept terms all differences are 0.
    """
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = stored(term_counts(docs), "term_counts")
    kept = (counts.groupBy("lang", "term").agg(F.sum("n").alias("all"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs"))
    counts = stored(counts.drop("docs").join(kept, ["lang", "term"]), "kept_counts")
    langs = (counts.select("lang", "term", "all").distinct().groupBy("lang").agg(F.count("*").alias("v"), F.sum("all").alias("lang_total")))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    # Sources with few words come first in the tree: their counts vary least, so that many terms share a path.
    sources = stored(docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").fillna(0, ["total"])
                     .join(langs, "lang", "left").fillna(0, ["v"])
                     .withColumn("zero", F.expr(f"if(v = 0, 0L, {_share('0', 'total')})"))
                     .withColumn("place", F.row_number().over(Window.partitionBy("lang").orderBy("total", "source"))), "sources")
    used = stored(counts.join(sources, ["lang", "source"])
                  .select("lang", "source", "term", "place", "zero", F.expr(_share("n", "total")).alias("p"),
                          F.expr(_share("all", "lang_total")).alias("q")), "shares")

    paths = (used.groupBy("lang", "term").agg(F.sort_array(F.collect_list(F.struct("place", "p", "zero"))).alias("items"))
             .groupBy("lang", "items").agg(F.count("*").alias("n")))
    both = pair_corrections(paths.repartitionByRange("lang", "items").sortWithinPartitions("lang", "items"))
    other = sources.select("lang", F.col("source").alias("item"), F.col("zero").alias("other_zero"), F.col("place").alias("other_place"))
    alone = (used.groupBy("lang", "source", "zero", "p").agg(F.count("*").alias("n")).join(other, "lang").where("source <> item")
             .groupBy("lang", "source", "item").agg(F.expr("sum(n * (abs(p - other_zero) - abs(zero - other_zero)))").alias("value")))
    pairs = (sources.join(other, "lang").where("source <> item")
             .join(both.select("lang", F.col("a").alias("least"), F.col("b").alias("greatest"), F.col("value").alias("both")),
                   (F.col("least") == F.least("place", "other_place")) & (F.col("greatest") == F.greatest("place", "other_place"))
                   & (sources["lang"] == both["lang"]), "left")
             .select(sources["lang"], "source", "item", F.expr("v * abs(zero - other_zero) + coalesce(both, 0)").alias("value")))
    pairs = (pairs.unionByName(alone).unionByName(alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value"))
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")).withColumn("part", F.lit("pair")))

    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = used.where("p > q").select("lang", "source", F.col("term").alias("item"), F.expr("p - q").alias("value"), F.lit("term").alias("part"))
    return (pairs.withColumn("rank", F.row_number().over(best))
            .unionByName(terms.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= REPORTED_TERMS))
            .select("lang", "source", "part", "item", "value", "rank"))


def source_divergence_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all documents' sources."""
    return source_divergence(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet"))
