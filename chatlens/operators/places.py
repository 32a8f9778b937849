"""Where companies are based, as notes that name them suggest.

Notes say many things about a company and a place: that it has its office
there, or only that it once sent a van.  Which wordings mean the former is
learned from companies whose place is known: for the words between the two
names it is counted how often the place was the right one.  Wordings are taken
at three levels, from the word next to the second name to everything between
both, and each level corrects the estimate of the one before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.annotate import entity_mentions

#: How many sightings of a wording weigh as much as the more general estimate.
TRUST = 2.0


def named_places(companies: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(company, places)`` per company name, with its known places, and all names as a gazetteer; blank ones are ignored."""
    trimmed = companies.select(*(F.nullif(F.lower(F.trim(c)), F.lit("")).alias(c) for c in ("company", "place")))
    known = trimmed.where("company is not null").groupBy("company").agg(F.collect_set("place").alias("places"))
    names = (trimmed.select(F.col("company").alias("phrase"), F.lit("COMPANY").alias("tag"))
             .union(trimmed.select("place", F.lit("PLACE"))).where("phrase is not null").distinct())
    return known, names


def company_mentions(notes: DataFrame, names: DataFrame) -> DataFrame:
    """``(company, place, note_id, wordings)`` for each company and place named in the same note.

    ``wordings`` has three levels for each time that both stand in one
    sentence, and is empty if they never do.
    """
    found = (entity_mentions(notes, names, "note_id", "note").groupBy("note_id")
             .agg(F.sort_array(F.collect_list(F.struct("offset", F.lower("mention").alias("name"), "tag", F.length("mention").alias("size")))).alias("m")))
    found = found.where("exists(m, x -> x.tag = 'COMPANY') and exists(m, x -> x.tag = 'PLACE')").join(notes, "note_id")
    # Between two names, others are written as their kind.
    between = """lower(array_join(transform(sequence(i + 1, j), k -> concat(
        substring(note, m[k-1].offset + m[k-1].size + 1, m[k].offset - m[k-1].offset - m[k-1].size), if(k < j, m[k].tag, ''))), ''))"""
    pairs = f"""flatten(transform(sequence(0, size(m) - 2), i -> transform(
        filter(sequence(i + 1, size(m) - 1), j -> m[j].tag <> m[i].tag),
        j -> struct(if(m[i].tag = 'COMPANY', m[i].name, m[j].name) as company, if(m[i].tag = 'COMPANY', m[j].name, m[i].name) as place,
                    m[i].tag as first, {between} as words))))"""
    each = found.select("note_id", F.explode(F.expr(pairs)).alias("p")).select("note_id", "p.*")
    levels = F.array(F.concat_ws("|", F.lit("1"), "first", F.regexp_extract("words", r"(\S*)\s*\z", 1)),
                     F.concat_ws("|", F.lit("2"), "first", F.regexp_extract("words", r"(\S*\s+\S*)\s*\z", 1)),
                     F.concat_ws("|", F.lit("3"), "first", "words"))
    return each.groupBy("company", "place", "note_id").agg(
        F.collect_list(F.when(~F.col("words").rlike(r"[.!?]\s"), levels)).alias("wordings"))


def place_chances(learned: DataFrame, asked: DataFrame, known: DataFrame) -> DataFrame:
    """``(company, place, n_notes, probability)`` for the mentions ``asked``, by what the mentions ``learned`` from show.

    Every mention in one sentence is evidence of its own; a company is based
    in one place at most.  Without any known place all chances are even.
    """
    told = (learned.join(known, "company").select(F.explode("wordings").alias("levels"), F.array_contains("places", F.col("place")).cast("int").alias("right"))
            .select("right", F.explode("levels").alias("wording")))
    seen = told.groupBy("wording").agg(F.sum("right").alias("right"), F.count("*").alias("n"))
    overall = told.agg(((F.coalesce(F.sum("right"), F.lit(0)) + 1) / (F.count("*") + 2)).alias("share"))
    said = asked.select("company", "place", "note_id", F.posexplode("wordings").alias("at", "levels"))
    said = (said.select("company", "place", "note_id", "at", F.posexplode("levels").alias("level", "wording")).join(seen, "wording", "left")
            .groupBy("company", "place", "note_id", "at")
            .agg(F.sort_array(F.collect_list(F.struct("level", F.coalesce("right", F.lit(0)).alias("right"), F.coalesce("n", F.lit(0)).alias("n")))).alias("levels"))
            .withColumn("prior", overall.scalar())
            .withColumn("share", F.expr(f"aggregate(levels, prior, (share, l) -> (l.right + {TRUST}d * share) / (l.n + {TRUST}d))")))
    gain = F.ln(F.col("share") / (1 - F.col("share"))) - F.ln(F.col("prior") / (1 - F.col("prior")))
    # Rounded evidence sums up alike in whatever order it arrives.
    evidence = said.groupBy("company", "place").agg(F.sum(gain.cast("decimal(20,9)")).cast("double").alias("gain"))
    named = (asked.groupBy("company", "place").agg(F.count("*").alias("n_notes")).join(evidence, ["company", "place"], "left")
             .withColumn("prior", overall.scalar())
             .withColumn("odds", F.exp(F.least(F.lit(50.0), F.greatest(F.lit(-50.0), F.coalesce("gain", F.lit(0.0)))) + F.ln(F.col("prior") / (1 - F.col("prior"))))))
    total = named.groupBy("company").agg(F.sum(F.col("odds").cast("decimal(38,12)")).cast("double").alias("all_odds"))
    return named.join(total, "company").select("company", "place", "n_notes", F.least(F.lit(1.0), F.col("odds") / (1 + F.col("all_odds"))).alias("probability"))
