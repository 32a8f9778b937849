"""Jobs over the transcripts relation: turns, agents, deduplication and chat reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import long_words, norm_key
from chatlens.operators import departments as dep
from chatlens.operators import transcripts as tr
from chatlens.operators.faqs import match_faqs
from chatlens.operators.turns import (annotatable_turns, annotation_requests, split_turns,
                                      turns_tsv_lines)
from chatlens.plans.common import store, table
from chatlens.session import scratch_path
from chatlens.sources.lines import faq_corpus, stopword_set
from chatlens.sources.sinks import write_lines


def transcripts_table(spark: SparkSession, tables_dir: str, heavy: bool = True) -> DataFrame:
    return table(spark, tables_dir, "transcripts", heavy).select(*tr.TRANSCRIPT_COLUMNS)


def turns_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split_turns(transcripts_table(spark, tables_dir))


def deduped_of(spark: SparkSession, tables_dir: str, heavy: bool = True) -> DataFrame:
    return tr.dedupe_transcripts(transcripts_table(spark, tables_dir, heavy))


def split_turns_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Split every transcript into speaker turns and store the turns table."""
    return store(spark, turns_of(spark, tables_dir), "turns", out)


def derive_agents_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store the agents relation: every distinct agent value."""
    return store(spark, tr.derive_agents(transcripts_table(spark, tables_dir, heavy=False)), "agents", out)


def count_agents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.count_agents(transcripts_table(spark, tables_dir, heavy=False))


def preview_transcripts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.preview_transcripts(transcripts_table(spark, tables_dir, heavy=False))


def turn_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.turn_counts(transcripts_table(spark, tables_dir))


def longest_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten conversations with the most turns."""
    return tr.longest_conversations(tr.turn_counts(transcripts_table(spark, tables_dir)))


def annotatable_turns_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return annotatable_turns(turns_of(spark, tables_dir))


def annotation_requests_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the annotatable turns as JSON lines requests and return the written lines."""
    path = out or scratch_path(spark, "annotation_requests")
    write_lines(annotation_requests(annotatable_turns(turns_of(spark, tables_dir))), path, "json")
    return spark.read.text(path).select(F.col("value").alias("json"))


def export_turns_tsv_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the turns as headerless TSV and return the written lines."""
    path = out or scratch_path(spark, "turns_tsv")
    write_lines(turns_tsv_lines(turns_of(spark, tables_dir)), path)
    return spark.read.text(path).select(F.col("value").alias("line"))


def dedupe_transcripts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Store one current row per conversation id."""
    return store(spark, deduped_of(spark, tables_dir, heavy=False), "transcripts_dedup", out)


def transcript_conflicts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.transcript_conflicts(transcripts_table(spark, tables_dir, heavy=False))


def validate_transcripts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.validate_transcripts(transcripts_table(spark, tables_dir))


def conversation_metrics_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.conversation_metrics(deduped_of(spark, tables_dir))


def agent_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.agent_workload(deduped_of(spark, tables_dir))


def daily_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.daily_conversations(deduped_of(spark, tables_dir, heavy=False))


def agent_handoffs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.agent_handoffs(deduped_of(spark, tables_dir))


def unanswered_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.unanswered_conversations(deduped_of(spark, tables_dir))


def qa_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.qa_pairs(deduped_of(spark, tables_dir))


def agent_name_variants_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.agent_name_variants(transcripts_table(spark, tables_dir, heavy=False))


def role_turn_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.role_turn_stats(turns_of(spark, tables_dir))


def chat_origin_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.chat_origin_counts(deduped_of(spark, tables_dir, heavy=False))


def approx_distinct_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.approx_distinct_customers(transcripts_table(spark, tables_dir))


def approx_turn_count_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tr.approx_turn_count_quantiles(deduped_of(spark, tables_dir))


def _turn_words_by_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    from chatlens.operators.turns import turn_arrays
    t = transcripts_table(spark, tables_dir).where(F.col("department").isNotNull())
    a = turn_arrays(t.select(norm_key("department").alias("department"), "chat"))
    words = a.select("department", F.explode("_texts").alias("_t")).select(
        "department", F.explode(long_words("_t")).alias("term"))
    stops = stopword_set(table(spark, tables_dir, "stopword_lines")).select(
        F.lower("word").alias("term")).distinct()
    return words.join(stops, "term", "left_anti")


def department_top_terms_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ten most frequent content words of each department's conversations."""
    from pyspark.sql import Window
    counts = _turn_words_by_department(spark, tables_dir).groupBy("department", "term").agg(
        F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("department").orderBy(F.desc("n"), F.asc("term"))
    ranked = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("department", "rank", "term", "n")


def approx_distinct_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """HyperLogLog estimate of the distinct content words of each department."""
    return (_turn_words_by_department(spark, tables_dir).groupBy("department")
            .agg(F.approx_count_distinct("term", 0.01).cast("double").alias("approx_terms")))


def match_faqs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three FAQ entries closest to each customer message of the current conversations."""
    messages = split_turns(deduped_of(spark, tables_dir)).where("agent_or_user = 'User'")
    messages = store(spark, messages.select(F.col("trans_id").alias("id"), "turn_id", "chat"), "messages")
    return match_faqs(messages, faq_corpus(table(spark, tables_dir, "faq_lines")), stopword_set(table(spark, tables_dir, "stopword_lines")))


def predict_departments_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Departments for conversations without one; stores the model and its accuracy on conversations held out."""
    base = out or scratch_path(spark, "departments")
    words = store(spark, dep.spoken_words(deduped_of(spark, tables_dir)), "spoken_words")
    labelled, open_rows = words.where("department is not null"), words.where("department is null")
    if labelled.isEmpty():
        return open_rows.select("id", "department", F.lit(None).cast("double").alias("probability")).limit(0)
    store(spark, dep.held_out_accuracy(labelled), "accuracy", f"{base}/accuracy")
    model = dep.fit_departments(labelled)
    model.save(f"{base}/model")
    return dep.predict_departments(model, open_rows)


# --- reference SQL (DuckDB, over the tables registered as views) ----------------------
# Turns are derived by trying an anchored pattern at every "[" of the chat, which
# needs no look-ahead, so the SQL shares no parsing logic with split_turns.

_WS = r"[ \t\n\x0B\f\r]"
_UWS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"
_UNWS = "[^" + _UWS[1:]
_ANCHORED_TURN = (r"^\[(Agent|User)" + _WS + r"*\(" + _WS + r"*(.*?)\)" + _WS + r"*\]#" + _WS
                  + r"*(.*?)" + _WS + r"*(?:\[|\z)")


def _turns_sql(source: str, numbered: bool = False) -> str:
    """Turns of ``source``; ``rid`` identifies the source row and ``src_department`` rides along."""
    src = source if numbered else f"(SELECT row_number() OVER () AS rid, * FROM {source})"
    return f"""
    WITH src AS MATERIALIZED (SELECT * FROM {src}),
    starts AS (
      SELECT rid, id, department, chat, p
      FROM (SELECT rid, id, department, chat, unnest(range(1, length(chat) + 1)) AS p
            FROM src WHERE chat IS NOT NULL)
      WHERE substr(chat, p, 1) = '['),
    m AS (
      SELECT rid, id, department, p,
             regexp_extract(substr(chat, p), '{_ANCHORED_TURN}', ['role', 'name', 'text'], 's') AS g
      FROM starts WHERE regexp_matches(substr(chat, p), '{_ANCHORED_TURN}', 's'))
    SELECT rid, department AS src_department, id AS trans_id, g.role AS agent_or_user, g.name AS name,
           g.text AS chat,
           CAST(row_number() OVER (PARTITION BY rid ORDER BY p) AS INTEGER) AS turn_id,
           CAST(row_number() OVER (PARTITION BY rid ORDER BY p) - 1 AS INTEGER) AS reply_to
    FROM m"""


TURNS_SQL = _turns_sql("transcripts")

DEDUPED_SQL = """
    SELECT lower(id) AS id, date, department, agent, chat FROM (
      SELECT *, row_number() OVER (PARTITION BY lower(id) ORDER BY date DESC NULLS LAST,
             length(chat) DESC NULLS LAST, chat ASC NULLS FIRST, agent ASC NULLS FIRST,
             department ASC NULLS FIRST) AS rn FROM transcripts) WHERE rn = 1"""

DEDUPED_TURNS_SQL = _turns_sql(f"({DEDUPED_SQL})")

SPLIT_TURNS_SQL = f"SELECT trans_id, agent_or_user, name, chat, turn_id, reply_to FROM ({TURNS_SQL})"

TURN_COUNTS_SQL = f"SELECT trans_id, count(*) AS n_turns FROM ({TURNS_SQL}) GROUP BY trans_id"

LONGEST_CONVERSATIONS_SQL = f"""
    SELECT trans_id, n_turns FROM ({TURN_COUNTS_SQL}) ORDER BY n_turns DESC, trans_id LIMIT 10"""

DERIVE_AGENTS_SQL = "SELECT DISTINCT agent AS name FROM transcripts"

COUNT_AGENTS_SQL = "SELECT count(DISTINCT agent) AS n FROM transcripts"

PREVIEW_TRANSCRIPTS_SQL = """
    SELECT agent, department, chat FROM transcripts
    ORDER BY id NULLS FIRST, date NULLS FIRST, agent NULLS FIRST, department NULLS FIRST, chat NULLS FIRST
    LIMIT 5"""

ANNOTATABLE_TURNS_SQL = f"""
    SELECT trans_id || '_' || CAST(turn_id AS VARCHAR) AS doc_id, chat FROM ({TURNS_SQL})
    WHERE chat IS NOT NULL AND NOT contains(chat, '<p align="center">Chat Origin:')"""


def _enc(c: str) -> str:
    return (f"coalesce(replace(replace(replace(replace(CAST({c} AS VARCHAR), '\\', '\\\\'), chr(9), '\\t'),"
            f" chr(10), '\\n'), chr(13), '\\r'), '\\N')")


EXPORT_TURNS_TSV_SQL = f"""
    SELECT concat_ws(chr(9), {_enc('trans_id')}, {_enc('agent_or_user')}, {_enc('name')}, {_enc('chat')},
                     {_enc('turn_id')}, {_enc('reply_to')}) AS line FROM ({TURNS_SQL})"""

DEDUPE_TRANSCRIPTS_SQL = DEDUPED_SQL

TRANSCRIPT_CONFLICTS_SQL = """
    WITH v AS (SELECT lower(id) AS k, id, date, department, agent, chat, count(*) AS c
               FROM transcripts GROUP BY ALL)
    SELECT k AS id, sum(c) AS n_rows, count(*) AS n_versions FROM v GROUP BY k HAVING sum(c) > 1"""

VALIDATE_TRANSCRIPTS_SQL = f"""
    WITH t AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM transcripts),
    n AS (SELECT rid, count(*) AS k FROM ({_turns_sql('t', numbered=True)}) GROUP BY rid),
    f AS (SELECT t.*, coalesce(n.k, 0) AS k,
                 chat IS NOT NULL AND regexp_full_match(chat, '{_UWS}*', 's') AS blank
          FROM t LEFT JOIN n USING (rid)),
    totals AS (SELECT
      sum(CASE WHEN NOT regexp_full_match(id, '[0-9a-f]{{8}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{4}}-[0-9a-f]{{12}}')
               THEN 1 ELSE 0 END) AS bad_id,
      sum(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS null_date,
      sum(CASE WHEN department IS NULL THEN 1 ELSE 0 END) AS null_department,
      sum(CASE WHEN agent IS NULL THEN 1 ELSE 0 END) AS null_agent,
      sum(CASE WHEN chat IS NULL THEN 1 ELSE 0 END) AS null_chat,
      sum(CASE WHEN blank THEN 1 ELSE 0 END) AS blank_chat,
      sum(CASE WHEN chat IS NOT NULL AND NOT blank AND k = 0 THEN 1 ELSE 0 END) AS no_turns,
      count(*) - (SELECT count(*) FROM (SELECT DISTINCT id, date, department, agent, chat FROM transcripts))
        AS repeated_row
      FROM f)
    SELECT problem, CAST(n AS BIGINT) AS n_rows FROM totals
    UNPIVOT (n FOR problem IN (bad_id, null_date, null_department, null_agent, null_chat, blank_chat,
                               no_turns, repeated_row))"""

CONVERSATION_METRICS_SQL = f"""
    SELECT trans_id AS id, count(*) AS n_turns,
           count(*) FILTER (WHERE agent_or_user = 'Agent') AS n_agent_turns,
           count(*) FILTER (WHERE agent_or_user = 'User') AS n_user_turns,
           sum(len(regexp_extract_all(chat, '{_UNWS}+'))) AS n_words,
           arg_min(agent_or_user, turn_id) AS first_role, arg_max(agent_or_user, turn_id) AS last_role
    FROM ({DEDUPED_TURNS_SQL}) GROUP BY trans_id"""

AGENT_WORKLOAD_SQL = f"""
    WITH c AS (SELECT trans_id, count(*) AS n, count(*) FILTER (WHERE agent_or_user = 'Agent') AS na,
                      count(*) FILTER (WHERE agent_or_user = 'User') AS nu
               FROM ({DEDUPED_TURNS_SQL}) GROUP BY trans_id)
    SELECT lower(trim(d.agent)) AS agent, count(*) AS n_conversations,
           CAST(coalesce(sum(na), 0) AS BIGINT) AS n_agent_turns,
           CAST(coalesce(sum(nu), 0) AS BIGINT) AS n_user_turns, avg(coalesce(n, 0)) AS avg_turns
    FROM ({DEDUPED_SQL}) d LEFT JOIN c ON c.trans_id = d.id
    WHERE d.agent IS NOT NULL GROUP BY 1"""

DAILY_CONVERSATIONS_SQL = f"""
    SELECT CAST(timezone('UTC', date) AS DATE) AS day, lower(trim(department)) AS department, count(*) AS n
    FROM ({DEDUPED_SQL}) WHERE date IS NOT NULL GROUP BY 1, 2"""

AGENT_HANDOFFS_SQL = f"""
    SELECT trans_id AS id, CAST(count(DISTINCT trim(name)) AS INTEGER) AS n_names,
           list_sort(list(DISTINCT trim(name))) AS names
    FROM ({DEDUPED_TURNS_SQL}) WHERE agent_or_user = 'Agent' AND trim(name) <> ''
    GROUP BY trans_id HAVING count(DISTINCT trim(name)) >= 2"""

UNANSWERED_CONVERSATIONS_SQL = f"""
    WITH t AS (SELECT trans_id, count(*) AS n_turns, arg_max(agent_or_user, turn_id) AS last_role,
                      max(turn_id) FILTER (WHERE agent_or_user = 'Agent') AS last_agent
               FROM ({DEDUPED_TURNS_SQL}) GROUP BY trans_id)
    SELECT t.trans_id AS id, d.agent, t.n_turns,
           CAST(t.n_turns - coalesce(t.last_agent, 0) AS BIGINT) AS trailing_user_turns
    FROM t JOIN ({DEDUPED_SQL}) d ON d.id = t.trans_id WHERE t.last_role = 'User'"""

QA_PAIRS_SQL = f"""
    WITH t AS ({DEDUPED_TURNS_SQL})
    SELECT q.trans_id || '_' || CAST(q.turn_id AS VARCHAR) AS pair_id, q.trans_id AS id, q.turn_id,
           q.chat AS question, a.chat AS answer
    FROM t q JOIN t a ON a.rid = q.rid AND a.turn_id = q.turn_id + 1
    WHERE q.agent_or_user = 'User' AND a.agent_or_user = 'Agent' AND q.chat <> '' AND a.chat <> ''"""

ROLE_TURN_STATS_SQL = f"""
    SELECT agent_or_user AS role, count(*) AS n_turns,
           avg(len(regexp_extract_all(chat, '{_UNWS}+'))) AS avg_words,
           CAST(max(length(chat)) AS INTEGER) AS max_chars,
           count(*) FILTER (WHERE chat = '') AS empty_turns
    FROM ({TURNS_SQL}) GROUP BY 1"""

CHAT_ORIGIN_COUNTS_SQL = f"""
    SELECT CASE WHEN position('Chat Origin: ' IN chat) > 0
                THEN trim(split_part(substr(chat, position('Chat Origin: ' IN chat) + 13), '<', 1)) END
           AS channel, count(*) AS n
    FROM ({DEDUPED_SQL}) GROUP BY 1"""

DEPARTMENT_TOP_TERMS_SQL = f"""
    WITH t AS (SELECT lower(trim(src_department)) AS department, chat
               FROM ({TURNS_SQL}) WHERE src_department IS NOT NULL),
    w AS (SELECT department, unnest(regexp_extract_all(lower(chat), '\\p{{L}}{{4,}}')) AS term FROM t),
    c AS (SELECT department, term, count(*) AS n FROM w
          WHERE term NOT IN (SELECT lower(word) FROM stopword_lines) GROUP BY 1, 2),
    r AS (SELECT *, row_number() OVER (PARTITION BY department ORDER BY n DESC, term) AS rank FROM c)
    SELECT department, CAST(rank AS INTEGER) AS rank, term, n FROM r WHERE rank <= 10"""
