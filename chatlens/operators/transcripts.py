"""Operators over the transcripts relation: agents, deduplication, profiling, reports.

Per-conversation measures are computed from the matched turn arrays of each
row (see :func:`chatlens.operators.turns.turn_arrays`), so they need no
explode and no shuffle; only grouping by conversation id, agent or
department shuffles, and those aggregations combine map-side first, which
keeps a hot agent or department from landing whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chatlens.functions.text import count_ws_runs, is_blank, is_uuid, norm_key, utc_day
from chatlens.operators.turns import turn_arrays, turn_count

TRANSCRIPT_COLUMNS = ["id", "date", "department", "agent", "chat"]


def derive_agents(transcripts: DataFrame) -> DataFrame:
    """Every distinct agent value, compared exactly; NULL gives one row."""
    return transcripts.select(F.col("agent").alias("name")).distinct()


def count_agents(transcripts: DataFrame) -> DataFrame:
    """Number of distinct non-NULL agent values."""
    return transcripts.agg(F.countDistinct("agent").alias("n"))


def preview_transcripts(transcripts: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by id, date, agent, department and chat (NULLs first)."""
    order = [F.col(c).asc_nulls_first() for c in ("id", "date", "agent", "department", "chat")]
    return transcripts.orderBy(*order).limit(n).select("agent", "department", "chat")


def turn_counts(transcripts: DataFrame) -> DataFrame:
    """Turns per transcript id; rows sharing an id add up; ids without turns are absent."""
    per_row = transcripts.select(F.col("id").alias("trans_id"), turn_count().alias("_n"))
    return (per_row.where(F.col("_n") > 0).groupBy("trans_id")
            .agg(F.sum("_n").cast("long").alias("n_turns")))


def longest_conversations(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` conversations with most turns, ties by id."""
    return counts.orderBy(F.desc("n_turns"), F.asc("trans_id")).limit(k)


def dedupe_transcripts(transcripts: DataFrame) -> DataFrame:
    """One current row per lower-cased id.

    The kept row has the latest date (NULL oldest), then the longer chat
    (NULL shortest), then the smallest chat, agent and department with NULLs
    first.  The choice is a ``min`` over an ordering struct, so it is a single
    aggregation with map-side partial results rather than a sorted window.
    """
    far = F.lit(9223372036854775807)
    key = F.struct(
        F.coalesce(-F.unix_micros("date"), far).alias("k_date"),
        F.coalesce(-F.length("chat"), F.lit(1)).alias("k_len"),
        F.col("chat").isNotNull().alias("k_chat_nn"), F.col("chat").alias("k_chat"),
        F.col("agent").isNotNull().alias("k_agent_nn"), F.col("agent").alias("k_agent"),
        F.col("department").isNotNull().alias("k_dept_nn"), F.col("department").alias("k_dept"),
        F.col("date").alias("k_ts"),
    )
    best = (transcripts.groupBy(F.lower("id").alias("id"))
            .agg(F.min(key).alias("_k")))
    return best.select(
        "id", F.col("_k.k_ts").alias("date"), F.col("_k.k_dept").alias("department"),
        F.col("_k.k_agent").alias("agent"), F.col("_k.k_chat").alias("chat"))


def transcript_conflicts(transcripts: DataFrame) -> DataFrame:
    """Lower-cased ids loaded more than once, with their number of distinct versions."""
    versions = transcripts.groupBy(*TRANSCRIPT_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    return (versions.groupBy(F.lower("id").alias("id"))
            .agg(F.sum("_c").cast("long").alias("n_rows"), F.count(F.lit(1)).alias("n_versions"))
            .where(F.col("n_rows") > 1))


VALIDATION_PROBLEMS = ["bad_id", "null_date", "null_department", "null_agent", "null_chat",
                       "blank_chat", "no_turns", "repeated_row"]


def validate_transcripts(transcripts: DataFrame) -> DataFrame:
    """Rows per data problem; all problems are listed, zero counts included.

    Identical rows are grouped first, so each problem is evaluated once per
    distinct row and weighted by its number of copies.
    """
    copies = transcripts.groupBy(*TRANSCRIPT_COLUMNS).agg(F.count(F.lit(1)).alias("_c"))
    chat = F.col("chat")
    blank = chat.isNotNull() & is_blank(chat)
    flags = {
        "bad_id": ~is_uuid("id"),
        "null_date": F.col("date").isNull(),
        "null_department": F.col("department").isNull(),
        "null_agent": F.col("agent").isNull(),
        "null_chat": chat.isNull(),
        "blank_chat": blank,
        "no_turns": chat.isNotNull() & ~blank & (turn_count() == 0),
    }
    aggs = [F.sum(F.when(cond, F.col("_c")).otherwise(0)).alias(name) for name, cond in flags.items()]
    aggs.append(F.sum(F.col("_c") - 1).alias("repeated_row"))
    totals = copies.agg(*aggs)
    stack = ", ".join(f"'{p}', coalesce(cast({p} as bigint), 0L)" for p in VALIDATION_PROBLEMS)
    return totals.selectExpr(f"stack({len(VALIDATION_PROBLEMS)}, {stack}) as (problem, n_rows)")


def conversation_metrics(deduped: DataFrame) -> DataFrame:
    """Turns by side, words, and first and last speaker of each conversation with turns."""
    a = turn_arrays(deduped)
    roles = F.col("_roles")
    return a.where(F.size(roles) > 0).select(
        "id",
        F.size(roles).cast("long").alias("n_turns"),
        F.size(F.filter(roles, lambda r: r == "Agent")).cast("long").alias("n_agent_turns"),
        F.size(F.filter(roles, lambda r: r == "User")).cast("long").alias("n_user_turns"),
        F.aggregate(F.transform("_texts", lambda t: count_ws_runs(t)), F.lit(0).cast("long"),
                    lambda acc, n: acc + n).alias("n_words"),
        F.get(roles, 0).alias("first_role"),
        F.try_element_at(roles, F.lit(-1)).alias("last_role"),
    )


def agent_workload(deduped: DataFrame) -> DataFrame:
    """Per agent key: conversations, Agent and User turns written, mean turns per conversation."""
    a = turn_arrays(deduped.where(F.col("agent").isNotNull()))
    roles = F.coalesce(F.col("_roles"), F.array().cast("array<string>"))
    per_row = a.select(
        norm_key("agent").alias("agent"),
        F.size(roles).alias("_n"),
        F.size(F.filter(roles, lambda r: r == "Agent")).alias("_na"),
        F.size(F.filter(roles, lambda r: r == "User")).alias("_nu"))
    return per_row.groupBy("agent").agg(
        F.count(F.lit(1)).alias("n_conversations"),
        F.sum("_na").cast("long").alias("n_agent_turns"),
        F.sum("_nu").cast("long").alias("n_user_turns"),
        F.avg("_n").cast("double").alias("avg_turns"))


def daily_conversations(deduped: DataFrame) -> DataFrame:
    """Conversations per UTC day and department key (NULL department is its own group)."""
    return (deduped.where(F.col("date").isNotNull())
            .groupBy(utc_day("date").alias("day"), norm_key("department").alias("department"))
            .agg(F.count(F.lit(1)).alias("n")))


def agent_handoffs(deduped: DataFrame) -> DataFrame:
    """Conversations in which two or more distinct (trimmed, non-empty) agent names speak."""
    a = turn_arrays(deduped)
    names = F.zip_with("_roles", "_names", lambda r, n: F.when(r == "Agent", F.trim(n)))
    distinct = F.array_sort(F.array_distinct(F.filter(names, lambda n: n.isNotNull() & (n != ""))))
    out = a.select("id", distinct.alias("names"))
    return (out.select("id", F.size("names").cast("int").alias("n_names"), "names")
            .where(F.col("n_names") >= 2))


def unanswered_conversations(deduped: DataFrame) -> DataFrame:
    """Conversations whose last turn is the customer's, with the trailing run of User turns."""
    a = turn_arrays(deduped)
    roles = F.col("_roles")
    last_agent_from_end = F.array_position(F.reverse(roles), "Agent")
    trailing = F.when(last_agent_from_end == 0, F.size(roles)).otherwise(last_agent_from_end - 1)
    return a.where(F.try_element_at(roles, F.lit(-1)) == "User").select(
        "id", "agent", F.size(roles).cast("long").alias("n_turns"),
        trailing.cast("long").alias("trailing_user_turns"))


def qa_pairs(deduped: DataFrame) -> DataFrame:
    """Each User turn directly followed by an Agent turn, as a question and its answer.

    Each turn is zipped with the next one before exploding, so a row carries
    only its own pair rather than the whole conversation.
    """
    a = turn_arrays(deduped).select("id", "_roles", "_texts")
    pairs = a.select("id", F.arrays_zip(
        F.col("_roles").alias("role"), F.col("_texts").alias("text"),
        F.slice("_roles", F.lit(2), F.size("_roles")).alias("next_role"),
        F.slice("_texts", F.lit(2), F.size("_texts")).alias("next_text")).alias("_z"))
    e = pairs.select("id", F.posexplode("_z").alias("_pos", "_p"))
    q, ans = F.col("_p.text"), F.col("_p.next_text")
    turn_id = (F.col("_pos") + 1).cast("int")
    keep = (F.col("_p.role") == "User") & (F.col("_p.next_role") == "Agent") & (q != "") & (ans != "")
    return e.where(keep).select(F.concat("id", F.lit("_"), turn_id.cast("string")).alias("pair_id"), "id",
                                turn_id.alias("turn_id"), q.alias("question"), ans.alias("answer"))


def role_turn_stats(turns: DataFrame) -> DataFrame:
    """Per role: turns, mean words per turn, longest text in code points, empty turns."""
    return turns.groupBy(F.col("agent_or_user").alias("role")).agg(
        F.count(F.lit(1)).alias("n_turns"),
        F.avg(count_ws_runs("chat")).cast("double").alias("avg_words"),
        F.max(F.length("chat")).cast("int").alias("max_chars"),
        F.sum(F.when(F.col("chat") == "", 1).otherwise(0)).cast("long").alias("empty_turns"))


def chat_origin_channel(chat="chat"):
    """The channel named in a chat-origin banner, or NULL when there is none."""
    c = F.col(chat)
    marker = "Chat Origin: "
    pos = F.locate(marker, c)
    rest = F.substring(c, pos + len(marker), F.length(c))
    return F.when(pos > 0, F.trim(F.substring_index(rest, "<", 1)))


def chat_origin_counts(deduped: DataFrame) -> DataFrame:
    """Conversations per chat-origin channel (NULL for chats without a banner)."""
    return deduped.groupBy(chat_origin_channel().alias("channel")).agg(F.count(F.lit(1)).alias("n"))


def _user_names(transcripts: DataFrame) -> DataFrame:
    a = turn_arrays(transcripts.where(F.col("department").isNotNull())
                    .select(norm_key("department").alias("department"), "chat"))
    names = F.zip_with("_roles", "_names", lambda r, n: F.when(r == "User", F.trim(n)))
    return (a.select("department", F.explode(names).alias("name"))
            .where(F.col("name").isNotNull() & (F.col("name") != "")))


def approx_distinct_customers(transcripts: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct customer (User turn) names per department key."""
    return (_user_names(transcripts).groupBy("department")
            .agg(F.approx_count_distinct("name", rsd).cast("double").alias("approx_customers")))


def approx_turn_count_quantiles(deduped: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th percentile of turns per conversation, per department.

    Conversations without turns do not count.  The turn count and the
    department come from the same deduplicated row, so no join is needed.
    """
    a = turn_arrays(deduped.where(F.col("department").isNotNull())
                    .select(norm_key("department").alias("department"), "chat"))
    counts = a.select("department", F.size("_roles").alias("n_turns")).where(F.col("n_turns") > 0)
    q = F.percentile_approx("n_turns", [0.5, 0.9, 0.99], accuracy)
    return (counts.groupBy("department").agg(q.alias("_q"))
            .select("department", *[F.get("_q", i).cast("double").alias(n)
                                    for i, n in enumerate(["p50", "p90", "p99"])]))


def agent_name_variants(transcripts: DataFrame) -> DataFrame:
    """Agent keys (NFC, trimmed, lower-cased) spelled in more than one way.

    Spellings are counted first, so the Unicode normalisation - the one step
    Spark SQL has no function for - runs once per distinct spelling.
    """
    spellings = (transcripts.where(F.col("agent").isNotNull())
                 .groupBy("agent").agg(F.count(F.lit(1)).alias("_c")))
    keyed = spellings.withColumn("key", F.lower(F.trim(nfc(F.col("agent")))))
    return (keyed.groupBy("key")
            .agg(F.array_sort(F.collect_list("agent")).alias("variants"),
                 F.sum("_c").cast("long").alias("n_rows"))
            .where(F.size("variants") > 1))


@F.pandas_udf(T.StringType())
def nfc(s):
    """Unicode NFC normalisation, vectorised over Arrow batches."""
    import unicodedata
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))
