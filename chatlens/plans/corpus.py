"""Jobs over the raw export lines: loading, corpora, stop words and imported sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatlens.functions.text import UNICODE_WS, strip_tags
from chatlens.plans.common import table
from chatlens.session import scratch_path
from chatlens.sources import lines as ln
from chatlens.sources.sinks import materialize


def drop_blank_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.drop_blank_lines(table(spark, tables_dir, "transcript_lines"))


def load_transcripts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Load export lines into the transcripts table; rejected lines go to ``quarantine``."""
    base = out or scratch_path(spark, "load_transcripts")
    parsed = ln.parse_transcript_lines(table(spark, tables_dir, "transcript_lines"))
    stored = materialize(parsed.select("path", "line_no", "id", "date", "department", "agent",
                                       "chat", "reason"), f"{base}/_parsed", "error", spark)
    materialize(stored.where(F.col("reason").isNotNull()).select("path", "line_no", "reason"),
                f"{base}/quarantine", "error", spark)
    return materialize(stored.where(F.col("reason").isNull()).select(
        "id", "date", "department", "agent", "chat"), f"{base}/transcripts", "error", spark)


def transcript_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.transcript_corpus(table(spark, tables_dir, "transcript_lines"))


def faq_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.faq_corpus(table(spark, tables_dir, "faq_lines"))


def adhoc_corpus_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.adhoc_corpus(table(spark, tables_dir, "adhoc_lines"))


def adhoc_corpus_strict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.adhoc_corpus(table(spark, tables_dir, "adhoc_lines"), strict=True)


def stopword_set_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.stopword_set(table(spark, tables_dir, "stopword_lines"))


def strip_markup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ad hoc documents with every XML/HTML tag replaced by a space."""
    docs = ln.adhoc_corpus(table(spark, tables_dir, "adhoc_lines"))
    return docs.withColumn("text", strip_tags("text"))


def faq_duplicates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """FAQ questions (normalised) that occur in more than one row, with their distinct ids."""
    faqs = ln.faq_corpus(table(spark, tables_dir, "faq_lines"))
    ws = UNICODE_WS
    key = F.regexp_replace(F.regexp_replace(F.lower("question"), f"^{ws}+|{ws}+\\z", ""), f"{ws}+", " ")
    k = faqs.select(key.alias("question"), "id").where(F.col("question") != "")
    per_id = k.groupBy("question", "id").agg(F.count(F.lit(1)).alias("_c"))
    return (per_id.groupBy("question")
            .agg(F.sum("_c").cast("long").alias("n_rows"), F.array_sort(F.collect_list("id")).alias("ids"))
            .where(F.col("n_rows") > 1))


def import_sentences_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Import annotated sentence lines into the sentences table; rejects go to ``quarantine``."""
    base = out or scratch_path(spark, "import_sentences")
    parsed = ln.parse_sentence_lines(table(spark, tables_dir, "sentence_lines"))
    stored = materialize(parsed.drop(*[c for c in parsed.columns if c.startswith("_")]),
                         f"{base}/_parsed", "error", spark)
    accepted, quarantine = ln.split_parsed_sentences(stored)
    materialize(quarantine, f"{base}/quarantine", "error", spark)
    return materialize(accepted, f"{base}/sentences", "error", spark)


def imported_sentences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ln.import_sentences(table(spark, tables_dir, "sentence_lines"))[0]


def entity_mentions_of(sentences: DataFrame) -> DataFrame:
    """Counts of maximal same-tag (not ``O``) token runs per tag and mention text.

    Runs are found gaps-and-islands style: within a sentence and tag, a run's
    positions minus their row numbers are constant.
    """
    s = sentences.withColumn("_sid", F.monotonically_increasing_id())
    e = s.select("_sid", "doc_id", F.posexplode(F.arrays_zip("tokens", "ner_tags")).alias("_pos", "_z"))
    e = e.select("_sid", "doc_id", "_pos", F.col("_z.tokens").alias("token"),
                 F.col("_z.ner_tags").alias("tag")).where(F.col("tag").isNotNull() & (F.col("tag") != "O"))
    w = Window.partitionBy("_sid", "tag").orderBy("_pos")
    e = e.withColumn("_grp", F.col("_pos") - F.row_number().over(w))
    runs = e.groupBy("_sid", "doc_id", "tag", "_grp").agg(
        F.array_sort(F.collect_list(F.struct("_pos", "token"))).alias("_t"))
    mentions = runs.select("doc_id", "tag", F.array_join(F.transform("_t", lambda x: x["token"]), " ")
                           .alias("mention"))
    per_doc = mentions.groupBy("tag", "mention", "doc_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_doc.groupBy("tag", "mention").agg(F.sum("_c").cast("long").alias("n_mentions"),
                                                 F.count(F.lit(1)).alias("n_docs"))


def imported_entity_mentions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return entity_mentions_of(imported_sentences(spark, tables_dir))


def lemma_frequencies_of(sentences: DataFrame) -> DataFrame:
    """Occurrences and documents of each (lemma, part of speech) pair."""
    e = sentences.select("doc_id", F.explode(F.arrays_zip("lemmas", "pos_tags")).alias("_z"))
    e = e.select("doc_id", F.col("_z.lemmas").alias("lemma"), F.col("_z.pos_tags").alias("pos"))
    e = e.where(F.col("lemma").isNotNull() & F.col("pos").isNotNull())
    per_doc = e.groupBy("lemma", "pos", "doc_id").agg(F.count(F.lit(1)).alias("_c"))
    return per_doc.groupBy("lemma", "pos").agg(F.sum("_c").cast("long").alias("n"),
                                               F.count(F.lit(1)).alias("n_docs"))


def imported_lemma_frequencies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lemma_frequencies_of(imported_sentences(spark, tables_dir))


# --- reference SQL (DuckDB, over the tables registered as views) ----------------------

def _fields_sql(table_name: str) -> str:
    return (f"SELECT path, line_no, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f "
            f"FROM {table_name}")


DROP_BLANK_LINES_SQL = "SELECT path, line_no, line FROM transcript_lines WHERE NOT regexp_full_match(line, ' *')"

TRANSCRIPT_CORPUS_SQL = f"""
    SELECT path, line_no, f[1] AS id, f[5] AS text FROM ({_fields_sql('transcript_lines')})
    WHERE len(f) >= 5 AND f[1] <> '' AND f[5] <> ''"""

FAQ_CORPUS_SQL = f"""
    SELECT path, line_no, f[1] AS id, f[2] AS question, f[3] AS answer, f[2] || ' >>> ' || f[3] AS text
    FROM ({_fields_sql('faq_lines')}) WHERE len(f) = 3 AND f[3] <> ''"""

ADHOC_CORPUS_SQL = f"""
    SELECT path, line_no, f[1] AS id, f[2] AS text FROM ({_fields_sql('adhoc_lines')})
    WHERE len(f) >= 2 AND f[1] <> '' AND f[2] <> ''"""

ADHOC_CORPUS_STRICT_SQL = f"""
    SELECT path, line_no, f[1] AS id, f[2] AS text FROM ({_fields_sql('adhoc_lines')})
    WHERE len(f) = 2 AND f[1] <> '' AND f[2] <> ''"""

STOPWORD_SET_SQL = "SELECT DISTINCT word FROM stopword_lines"

STRIP_MARKUP_SQL = f"""
    SELECT path, line_no, id, regexp_replace(text, '<[\\p{{L}}/!?][^>]*>', ' ', 'g') AS text
    FROM ({ADHOC_CORPUS_SQL})"""

_UWS = r"[\t\n\x0B\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{1C}-\x{1F}]"

FAQ_DUPLICATES_SQL = f"""
    WITH k AS (SELECT regexp_replace(regexp_replace(lower(question), '^{_UWS}+|{_UWS}+$', '', 'g'),
                                     '{_UWS}+', ' ', 'g') AS question, id
               FROM ({FAQ_CORPUS_SQL}))
    SELECT question, count(*) AS n_rows, list_sort(list(DISTINCT id)) AS ids FROM k
    WHERE question <> '' GROUP BY question HAVING count(*) > 1"""


def load_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transcript export lines that cannot be loaded, with path, line_no and reason."""
    return ln.load_transcripts(table(spark, tables_dir, "transcript_lines"))[1]


def import_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Annotated-sentence lines that cannot be imported, with path, line_no and reason."""
    return ln.import_sentences(table(spark, tables_dir, "sentence_lines"))[1]


def _decode_sql(f: str) -> str:
    """One-pass decoding of an export field: split on escaped backslashes, decode the pieces."""
    return (f"CASE WHEN {f} = '\\N' THEN NULL ELSE array_to_string(list_transform(string_split({f}, '\\\\'), "
            f"lambda p: replace(replace(replace(p, '\\t', chr(9)), '\\n', chr(10)), '\\r', chr(13))), '\\') END")


_DATE_FORM = r"[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|\+[0-9]{2}(:[0-9]{2})?)?"
_UUID_FORM = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"

PARSED_TRANSCRIPT_LINES_SQL = f"""
    WITH f AS ({_fields_sql('transcript_lines')} WHERE NOT regexp_full_match(line, ' *')),
    d AS (SELECT path, line_no, len(f) AS n, lower({_decode_sql('f[1]')}) AS id, {_decode_sql('f[2]')} AS raw_date,
                 {_decode_sql('f[3]')} AS department, {_decode_sql('f[4]')} AS agent, {_decode_sql('f[5]')} AS chat
          FROM f),
    t AS (SELECT *, CASE WHEN regexp_full_match(raw_date, '{_DATE_FORM}')
                         THEN TRY_CAST(CASE WHEN regexp_matches(raw_date, '(Z|\\+[0-9]{{2}}(:[0-9]{{2}})?)$')
                                            THEN raw_date ELSE raw_date || '+00:00' END AS TIMESTAMPTZ) END AS date
          FROM d)
    SELECT path, line_no, id, date, department, agent, chat,
           CASE WHEN n <> 5 THEN 'field_count'
                WHEN id IS NULL OR NOT regexp_full_match(id, '{_UUID_FORM}') THEN 'bad_id'
                WHEN raw_date IS NOT NULL AND date IS NULL THEN 'bad_date' END AS reason
    FROM t"""

LOAD_TRANSCRIPTS_SQL = f"""
    SELECT id, date, department, agent, chat FROM ({PARSED_TRANSCRIPT_LINES_SQL}) WHERE reason IS NULL"""

LOAD_QUARANTINE_SQL = f"""
    SELECT path, line_no, reason FROM ({PARSED_TRANSCRIPT_LINES_SQL}) WHERE reason IS NOT NULL"""
