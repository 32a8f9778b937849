"""Jobs over the current conversations: customers, summaries and what is suddenly written about."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatlens.functions.text import long_words
from chatlens.operators.customers import link_customers, repeated_details
from chatlens.operators.summaries import rising_terms, summarize_conversations
from chatlens.operators.terms import remove_stopwords
from chatlens.operators.turns import split_turns
from chatlens.plans.chat import DEDUPED_SQL, _turns_sql, deduped_of
from chatlens.plans.common import store, table
from chatlens.sources.lines import stopword_set


def link_customers_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer of each current conversation, and how many conversations they had."""
    current = store(spark, deduped_of(spark, tables_dir).select("id", "chat"), "current_chats")
    return link_customers(current, split_turns(current))


def repeated_details_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Policy numbers and e-mail addresses that customers had to give more than once."""
    return repeated_details(split_turns(deduped_of(spark, tables_dir).select("id", "chat")))


def summarize_conversations_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three turns that sum up each current conversation, bracketed text included."""
    turns = store(spark, split_turns(deduped_of(spark, tables_dir).select("id", "chat"), keep_brackets=True), "whole_turns")
    return summarize_conversations(turns, stopword_set(table(spark, tables_dir, "stopword_lines")))


def rising_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words whose use by customers rose most in each week."""
    current = deduped_of(spark, tables_dir).where("date is not null").select(
        F.struct("id", F.to_date(F.date_trunc("week", "date")).alias("week")).alias("key"), "chat")
    said = split_turns(current, "key").where("agent_or_user = 'User'").select("trans_id.id", "trans_id.week", long_words("chat", 4).alias("words"))
    said = remove_stopwords(said, stopword_set(table(spark, tables_dir, "stopword_lines")), ["id", "week"])
    per = said.groupBy("id", "week").agg(F.array_distinct(F.flatten(F.collect_list(F.array_distinct("words")))).alias("words"))
    return rising_terms(store(spark, per, "weekly_words"))


# --- reference SQL (DuckDB, over the tables registered as views) ----------------------

RISING_TERMS_SQL = f"""
    WITH latest AS MATERIALIZED (SELECT row_number() OVER () AS rid, * FROM ({DEDUPED_SQL}) WHERE date IS NOT NULL),
    said AS (SELECT t.rid, CAST(date_trunc('week', latest.date) AS DATE) AS week, t.chat
             FROM ({_turns_sql('latest', numbered=True)}) t JOIN latest USING (rid) WHERE t.agent_or_user = 'User'),
    totals AS (SELECT week, count(DISTINCT rid) AS n FROM said GROUP BY week),
    words AS (SELECT DISTINCT rid, week, unnest(regexp_extract_all(lower(chat), '\\p{{L}}{{4,}}')) AS term FROM said),
    counts AS (SELECT week, term, count(*) AS n FROM words WHERE term NOT IN (SELECT lower(word) FROM stopword_lines) GROUP BY ALL),
    before AS (SELECT a.week, sum(b.n) AS n FROM totals a JOIN totals b ON b.week BETWEEN a.week - 28 AND a.week - 7 GROUP BY a.week),
    pairs AS (SELECT c.week, c.term, c.n, coalesce((SELECT sum(b.n) FROM counts b WHERE b.term = c.term AND b.week BETWEEN c.week - 28 AND c.week - 7), 0) AS m,
                     t.n AS nn, before.n AS mm FROM counts c JOIN totals t USING (week) JOIN before USING (week)),
    cells AS (SELECT week, term, n, m, unnest([[n, n + m, nn], [m, n + m, mm], [nn - n, nn + mm - n - m, nn], [mm - m, nn + mm - n - m, mm]]) AS c, nn + mm AS total
              FROM pairs WHERE n / nn > m / mm),
    scored AS (SELECT week, term, n, m, round(2 * sum(CASE WHEN c[1] = 0 THEN 0 ELSE c[1] * ln(c[1] * total / (c[2] * c[3])) END), 6) AS score
               FROM cells GROUP BY ALL),
    ranked AS (SELECT *, row_number() OVER (PARTITION BY week ORDER BY score DESC, term) AS rank FROM scored)
    SELECT week, CAST(rank AS INTEGER) AS rank, term, CAST(n AS BIGINT) AS n, CAST(m AS BIGINT) AS n_before, score FROM ranked WHERE rank <= 10"""
