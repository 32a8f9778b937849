"""Which conversations belong to the same customer, by what customers quote about themselves."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.operators.components import connected_components
from chatlens.operators.tables import register_group_function

POLICY_NUMBER = r"(?<![\p{L}\p{N}])PL-[0-9]{4}-[0-9]{4}(?![\p{L}\p{N}])"
#: What an e-mail address may consist of; it is one if it has a single @ inside.
_ADDRESS_RUN = r"[\p{L}\p{Nd}._+@-]+"
_ADDRESS = r"^[^@]+@[^@]+\z"


def quoted_contacts(text):
    """The policy numbers and lower-cased e-mail addresses in a text, as an array."""
    runs = F.transform(F.regexp_extract_all(text, F.lit(_ADDRESS_RUN), 0), lambda r: F.lower(F.regexp_replace(r, r"^[._+-]+|[._+-]+\z", "")))
    return F.concat(F.regexp_extract_all(text, F.lit(POLICY_NUMBER), 0), F.filter(runs, lambda r: r.rlike(_ADDRESS)))


def link_customers(conversations: DataFrame, turns: DataFrame) -> DataFrame:
    """``(id, customer_id, n_conversations)`` for each row of ``conversations``.

    Conversations whose users quote the same policy number or e-mail address
    belong to one customer, as do those linked through others.  The customer
    is named by the least id.  Everybody who quotes a contact is linked with
    the least id that does, so a contact quoted everywhere gives one link per
    conversation and not all pairs.
    """
    quoted = (turns.where("agent_or_user = 'User'").select(F.col("trans_id").alias("id"), F.explode(quoted_contacts(F.col("chat"))).alias("contact")).distinct())
    first = quoted.groupBy("contact").agg(F.min("id").alias("first"))
    groups = connected_components(quoted.join(first, "contact").select(F.col("id").alias("u"), F.col("first").alias("v")))
    named = (conversations.select("id").join(groups.select(F.col("u").alias("id"), F.col("v").alias("customer_id")), "id", "left")
             .withColumn("customer_id", F.coalesce("customer_id", "id")))
    sizes = named.groupBy("customer_id").agg(F.count("*").alias("n_conversations"))
    return named.join(sizes, "customer_id").select("id", "customer_id", "n_conversations")


def _notice_repeats():
    """Follows one conversation: what the customer gave, in which turn and after how many agent turns."""
    given, answers = {}, 0

    def step(turn):
        nonlocal answers
        if turn is None:
            return
        if turn["agent_or_user"] == "Agent":
            answers += 1
            return
        for detail in sorted(set(turn["details"])):
            first, before = given.setdefault(detail, (turn["turn_id"], answers))
            if answers > before:
                yield turn["trans_id"], detail, first, turn["turn_id"], answers - before
    return step


def repeated_details(turns: DataFrame) -> DataFrame:
    """Policy numbers and e-mail addresses that customers had to give again after an agent had written.

    One row per repetition: ``(id, detail, first_turn, turn_id, n_answers)``,
    with the agent turns since the customer first gave the detail.  The
    function that follows a conversation is also registered for SQL, as
    ``repeated_details``.
    """
    spark = turns.sparkSession
    register_group_function(spark, "repeated_details", _notice_repeats,
                            "id string, detail string, first_turn int, turn_id int, n_answers int", ["trans_id"], ["turn_id"])
    told = turns.select("trans_id", F.col("turn_id").cast("int").alias("turn_id"), "agent_or_user", quoted_contacts(F.col("chat")).alias("details"))
    told = told.where("agent_or_user = 'Agent' OR agent_or_user = 'User' AND size(details) > 0")
    return spark.sql("SELECT * FROM repeated_details(TABLE({told}))", told=told)
