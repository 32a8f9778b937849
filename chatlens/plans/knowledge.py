"""Knowledge-base jobs: entities named together, stated facts, quoted policy numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.operators import knowledge as kb
from chatlens.operators.places import company_mentions, named_places, place_chances
from chatlens.operators.turns import split_turns
from chatlens.plans.chat import deduped_of
from chatlens.plans.common import store, table
from chatlens.plans.corpus import imported_sentences
from chatlens.session import scratch_path


def entity_graph_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which products, places and companies conversations mention together, and how strongly they belong together."""
    return kb.entity_graph(split_turns(deduped_of(spark, tables_dir)), table(spark, tables_dir, "gazetteer"))


def extract_facts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Subject-verb-object facts of the imported parsed sentences."""
    return kb.extract_facts(imported_sentences(spark, tables_dir))


def policy_number_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Conversations that quote each policy number."""
    return kb.quoted_values(split_turns(deduped_of(spark, tables_dir))).withColumnRenamed("value", "policy_number")


def company_places_of(companies: DataFrame, notes: DataFrame, out: str) -> DataFrame:
    """Chances of the places of companies without a known one; stores below ``out`` how well held-out companies are placed."""
    spark = companies.sparkSession
    known, names = named_places(companies)
    known = store(spark, known, "known", f"{out}/known_places")
    mentions = store(spark, company_mentions(notes.where("note is not null"), names), "mentions", f"{out}/mentions")
    placed, others = known.where("size(places) > 0"), known.where("size(places) = 0").select("company")
    fifth = F.expr("pmod(xxhash64(company), 5) = 0")
    guessed = place_chances(mentions.where(~fifth), mentions.where(fifth).join(placed.select("company"), "company", "left_semi"), placed)
    first = guessed.groupBy("company").agg(F.max_by("place", F.struct("probability", "place")).alias("place"), F.max("n_notes").alias("n_notes"))
    right = F.sum(F.expr("int(array_contains(places, place))"))
    store(spark, first.join(placed, "company").agg(F.count("*").alias("n_companies"), F.coalesce(right, F.lit(0)).alias("n_correct")), "accuracy", f"{out}/accuracy")
    return place_chances(mentions, mentions.join(others, "company", "left_semi"), placed)


def company_places_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Where companies without a known place are based, from field notes."""
    return company_places_of(table(spark, tables_dir, "companies"), table(spark, tables_dir, "field_notes"), out or scratch_path(spark, "company_places"))
