"""Mix sources to target weights by weighted fair queueing.

Each source's documents are put in a fixed random order and delivered in
small pieces.  A piece's virtual finish time is its source's cumulative size
so far, divided by the source's target, so at any moment all sources have
delivered the same share of their targets.  The mix is what comes first in
the order of finish times over all sources, cut where the total budget is
used up.  A source whose target exceeds its size starts again from its first
document.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from chatlens.llm.tables import row_by_row, stored

#: Stretches of each source's random order that are summed on their own, so that no task holds a whole source.
STRETCHES = 1024
#: A source delivers its target in at least this many pieces if it has the words; it misses the target by one at most.
PIECES = 4096
#: Ranges of finish times that are summed at once when looking for the cut.
RANGES = 4096
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, budget: float | None = None, most: float = 3.0) -> DataFrame:
    """Share a budget among sources by weight, none above ``most`` times its size.

    ``sizes`` has ``source, source_size, weight``; the budget is the sum of
    all sizes unless given.  What a capped source can't take is shared among
    the others by weight.  Sources are taken in the order in which they reach
    their caps; there is one row per source, so the window is small.
    """
    reached = F.coalesce(F.try_divide("cap", "weight"), F.lit(0.0))
    by_cap = W.orderBy(reached, "source")
    everyone = W.partitionBy()
    total = F.lit(float(budget)) if budget is not None else F.sum("source_size").over(everyone).cast("double")
    left = (sizes.withColumn("cap", F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(most))).otherwise(0.0)).withColumn("total", total)
            .withColumn("full", F.coalesce(F.sum("cap").over(by_cap.rowsBetween(W.unboundedPreceding, -1)), F.lit(0.0)))
            .withColumn("open", F.sum("weight").over(by_cap.rowsBetween(W.currentRow, W.unboundedFollowing)))
            .withColumn("level", F.try_divide(F.col("total") - F.col("full"), "open"))
            .withColumn("capped", F.coalesce(F.col("cap") <= F.col("level") * F.col("weight"), F.lit(True)))
            .withColumn("shared", F.min(F.when(~F.col("capped"), F.struct(reached, "source", "level")))
                        .over(everyone)["level"]))
    return left.select("source", "source_size",
                       F.when(F.col("capped"), F.col("cap")).otherwise(F.col("shared") * F.col("weight")).alias("target"))


def pieces_of(most: float) -> Column:
    """Every piece of a document in each of its copies: ``served`` (its words so far), ``words``, ``end``, ``finish``."""
    step = F.greatest(F.lit(1), F.ceil(F.col("target") / PIECES))

    def piece(copy: Column, n: Column) -> Column:
        upto = F.least(n * step, F.col("size"))
        end = copy * F.col("source_size") + F.col("start") + upto
        return F.struct((copy * F.col("size") + upto).alias("served"), (upto - (n - 1) * step).alias("words"), end.alias("end"),
                        (end / F.col("target")).alias("finish"))
    numbers = F.sequence(F.lit(1).cast("long"), F.ceil(F.col("size") / step))
    copies = F.sequence(F.lit(0).cast("long"), F.lit(math.ceil(most) - 1).cast("long"))
    every = F.flatten(F.transform(copies, lambda copy: F.transform(numbers, lambda n: piece(copy, n))))
    within = F.filter(every, lambda p: p["end"] <= F.round(F.col("source_size") * F.lit(float(most))))
    return F.when((F.col("size") > 0) & (F.col("target") > 0), within)


def cut_time(pieces: DataFrame, budget: float) -> float:
    """The finish time at which the pieces, in order of ``finish``, use up the budget; infinite if they never do.

    The order is cut without sorting: sums over ranges of finish times tell in
    which range the budget ends, and that range is divided again until it holds
    a single finish time.
    """
    # Nearly all of the budget is served by time 1; what comes after time 2 is one range of its own.
    low, high, served = 0.0, 2.0, 0
    while True:
        number = F.least(F.floor((F.col("finish") - low) / ((high - low) / RANGES)), F.lit(RANGES))
        ranges = pieces.groupBy(number.alias("range")).agg(F.sum("words").alias("words"), F.min("finish").alias("low"), F.max("finish").alias("high"))
        upto = ranges.withColumn("upto", F.sum("words").over(W.orderBy("range")) + served)
        found = upto.where(F.col("upto") >= F.lit(float(budget))).orderBy("range").first()
        if found is None:
            return math.inf
        if found.low == found.high:
            return found.high
        low, high, served = found.low, found.high, found.upto - found.words
        pieces = pieces.where(F.col("finish").between(low, high))


def mix_sources(docs: DataFrame, weights: DataFrame | None = None, budget: float | None = None, most: float = 3.0,
                seed: int = 17) -> DataFrame:
    """Decide how many words of each document enter the mix.

    ``weights`` has ``source, weight``; without it sources weigh 1, 2, 3,
    repeating, in order of their names, null last.  A source missing from it
    weighs nothing.  Returns per row of ``docs``: ``doc_id``, ``source``,
    ``size`` (words; a null text has none), ``source_size``, ``target``
    (words due from its source), ``taken`` (words the mix takes, repeats
    counted: whole copies, and a part of the document at the cut) and
    ``finish`` (virtual finish time of its first copy; null without a target).
    Rows equal in ``doc_id``, source and size are interchangeable.
    """
    sized = docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", F.length("text")).alias("place"))
    sized = stored(sized.withColumn("stretch", F.pmod(F.shiftrightunsigned("place", 1), F.lit(STRETCHES))), "sizes")
    stretches = sized.groupBy("source", "stretch").agg(F.sum("size").alias("stretch_size"))
    sizes = stretches.groupBy("source").agg(F.sum("stretch_size").alias("source_size"))
    if weights is None:
        rank = F.row_number().over(W.orderBy(F.col("source").asc_nulls_last()))
        sizes = sizes.withColumn("weight", (rank - 1) % 3 + 1)
    else:
        sizes = sizes.join(weights.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s")), "left").drop("s").fillna(0, ["weight"])
    before = F.sum("stretch_size").over(W.partitionBy("source").orderBy("stretch")) - F.col("stretch_size")
    starts = stretches.select(F.col("source").alias("s"), F.col("stretch").alias("t"), before.alias("before"))
    targets = source_targets(sizes, budget, most).withColumnRenamed("source", "s")
    starts = starts.join(targets.withColumnRenamed("s", "name"), F.col("s").eqNullSafe(F.col("name"))).drop("name")
    order = W.partitionBy("source", "stretch").orderBy("place", "doc_id", "size").rowsBetween(W.unboundedPreceding, 0)
    placed = (sized.withColumn("within", F.sum("size").over(order))
              .join(starts, F.col("source").eqNullSafe(F.col("s")) & (F.col("stretch") == F.col("t")))
              .select("doc_id", "source", "size", "source_size", "target", (F.col("before") + F.col("within") - F.col("size")).alias("start")))
    placed = stored(placed, "queues")
    if budget is None:
        budget = placed.agg(F.sum("size")).first()[0] or 0
    pieces = pieces_of(most)
    cut = cut_time(placed.select(F.explode(pieces).alias("p")).select("p.words", "p.finish"), budget) if budget > 0 else 0.0
    last = F.array_max(F.filter(pieces, lambda p: p["finish"] <= F.lit(cut)))["served"]
    return (placed.withColumn("taken", F.coalesce(last, F.lit(0)).cast("long"))
            .withColumn("finish", F.try_divide(F.col("start") + F.col("size"), F.col("target")))
            .select("doc_id", "source", "size", "source_size", "target", "taken", "finish"))


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The mix itself: the columns of ``docs`` for each copy taken, in order of virtual finish time.

    ``mix_words`` is how many of the text's words the copy contributes, from
    its start: all, except where the budget ends inside the document.
    Documents without words are left out.
    """
    return row_by_row(docs, lambda rows: _copies(rows, **options))


def _copies(docs: DataFrame, **options) -> DataFrame:
    copies = (mix_sources(docs, **options).where("taken > 0")
              .select("doc_id", "size", "taken", F.explode(F.sequence(F.lit(0).cast("long"), F.expr("(taken - 1) div size"))).alias("copy"),
                      F.col("finish").alias("first_finish"), (F.col("source_size") / F.col("target")).alias("round"))
              .select("doc_id", F.least("size", F.expr("taken - copy * size")).alias("mix_words"),
                      F.expr("first_finish + copy * round").alias("mix_finish")))
    return (docs.drop("mix_words", "mix_finish").join(stored(copies, "mix"), "doc_id").orderBy("mix_finish", "doc_id")
            .select(*docs.columns, "mix_words"))


def mix_sources_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents, sources weighing 1, 2, 3, repeating, with a budget of all their words."""
    return mix_sources(spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")).orderBy("finish")
