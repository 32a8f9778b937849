"""Find benchmark passages in documents by a prefix-filtered join on word shingles.

Every benchmark item is a set of windows of consecutive words.  To contain a
window, a document must contain all of its shingles, so it is enough to look
for one of them: the rarest.  Documents are scanned once for benchmark
shingles, which also counts them; then each window's rarest shingle (its
necessary prefix) is joined to the occurrences found, occurrences too close
to either end of the document are dropped, and the remaining places are
verified shingle by shingle over the whole window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chatlens.llm.tables import row_by_row, stored, without

#: What stands between words: every ASCII character but letters and digits.
APART = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SHINGLE = 3
#: Up to this many distinct benchmark shingles (16 MB) are sent to every task; more are joined by a shuffle.
BROADCAST_SHINGLES = 2_000_000


def words_of(text: Column) -> Column:
    """Words with A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), APART), "")


def shingles_of(words: Column, length: int) -> Column:
    """A 64-bit hash for each run of ``length`` words."""
    starts = F.sequence(F.lit(0), F.size(words) - length)
    grams = F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(length)]))
    return F.when(F.size(words) >= length, grams).otherwise(F.array().cast("array<bigint>"))


def benchmark_windows(benchmark: DataFrame, length: int) -> DataFrame:
    """The distinct windows of all items: ``window`` (its id), ``words`` (its length), ``shingles``, ``items``.

    An item of fewer than ``length`` words is one window; one without words has none.
    Items with a null id have windows, too, but aren't named in ``items``.
    """
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), words_of(F.col("text")).alias("w"))
    last = F.greatest(F.size("w") - length, F.lit(0))
    windows = (items.where(F.size("w") > 0)
               .select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda i: F.slice("w", i + 1, length))).alias("w")))
    return (windows.groupBy("w").agg(F.collect_set("item_id").alias("items"))
            .select(F.xxhash64("w").alias("window"), F.size("w").alias("words"), "items",
                    F.when(F.size("w") >= SHINGLE, shingles_of(F.col("w"), SHINGLE))
                    .when(F.size("w") == 2, shingles_of(F.col("w"), 2)).otherwise(shingles_of(F.col("w"), 1)).alias("shingles")))


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """Find the document words that lie in an occurrence of a benchmark window.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (words in
    occurrences), ``n_items`` and ``items`` (ids, as sorted strings, of the
    items with occurring windows) and ``contaminated``.  Items with a null id
    count in ``n_hit`` and ``contaminated`` only.  Null and empty texts and
    items have no words.  Rows equal in ``doc_id`` and text give one row.
    """
    windows = stored(benchmark_windows(benchmark, length), "windows")
    sizes = [r[0] for r in windows.select(F.least("words", F.lit(SHINGLE))).distinct().collect()]  # of 1, 2 and 3
    wanted = windows.select(F.explode("shingles").alias("shingle")).distinct().withColumn("known", F.lit(True))
    if wanted.count() <= BROADCAST_SHINGLES:
        wanted = F.broadcast(wanted)

    # Each document's first row holds its number of words; the others are benchmark shingles at word positions.
    cut = docs.select(F.struct("doc_id", F.xxhash64("text").alias("text")).alias("doc"), words_of(F.col("text")).alias("w"))
    first = F.array(F.struct(F.lit(0).alias("size"), F.lit(0).alias("at"), F.size("w").cast("long").alias("shingle")))
    grams = [F.transform(shingles_of(F.col("w"), n), lambda g, i: F.struct(F.lit(n).alias("size"), i.alias("at"), g.alias("shingle")))
             for n in sizes]
    found = (cut.select("doc", F.explode(F.concat(first, *grams)).alias("s")).select("doc", "s.*")
             .join(wanted, "shingle", "left").where("known or size = 0"))
    found = stored(found.select("doc", "size", "at", "shingle").distinct(), "benchmark_shingles")
    totals = found.where("size = 0").select("doc", F.col("shingle").alias("n_words"))
    found = found.where("size > 0")

    counts = found.groupBy("shingle").agg(F.count("*").alias("n"))
    rarest = (windows.select("window", F.posexplode("shingles").alias("offset", "shingle")).join(counts, "shingle", "left")
              .groupBy("window").agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "offset", "shingle")).alias("r")))
    prefix = rarest.where("r.n > 0").join(windows, "window").select("words", "shingles", "items", "r.offset", "r.shingle")
    places = (found.select("doc", "at", "shingle").join(prefix, "shingle").join(totals, "doc")
              .withColumn("start", F.col("at") - F.col("offset")).where("start >= 0 and start + words <= n_words"))

    # From a place on, the window's shingles must stand at consecutive positions.
    ahead = W.partitionBy("doc", "size").orderBy("at").rangeBetween(0, length - 1)
    runs = found.select("doc", F.col("at").alias("start"), "size", F.collect_list(F.struct("at", "shingle")).over(ahead).alias("run"))
    whole = F.transform("shingles", lambda g, k: F.struct((F.col("start") + k).alias("at"), g.alias("shingle")))
    hits = (places.join(runs, ["doc", "start"]).where("size = least(words, %d)" % SHINGLE)
            .where(F.slice("run", 1, F.size("shingles")) == whole))
    spans = hits.groupBy("doc").agg(F.array_sort(F.collect_set(F.struct("start", (F.col("start") + F.col("words")).alias("end")))).alias("spans"),
                                    F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
    covered = F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), lambda done, s: F.struct(
        (done["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], done["end"]))).alias("n"),
        F.greatest(s["end"], done["end"]).alias("end")), lambda done: done["n"].cast("long"))
    return (totals.join(spans, "doc", "left")
            .select("doc.doc_id", "n_words", F.coalesce(covered, F.lit(0).cast("long")).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", F.col("n_hit") > 0))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, length: int = 10) -> DataFrame:
    """The documents without any benchmark passage, with all their columns."""
    return row_by_row(docs, lambda rows: without(rows, benchmark_hits(rows, benchmark, length).where("contaminated")))


def benchmark_hits_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words in all documents, by windows of ten words, with a digest of the items found."""
    tables_dir = tables_dir.rstrip("/")
    hits = benchmark_hits(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    return hits.withColumn("items_sha256", F.sha2(F.concat_ws(",", "items"), 256))
