"""Latent semantic analysis jobs over ad hoc documents, transcripts and FAQs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from chatlens.functions.text import decode_escapes, strip_tags
from chatlens.operators import lsa
from chatlens.operators.neighbours import similar_documents
from chatlens.operators.terms import DOC_KEYS, lemma_bags
from chatlens.operators.vectors import (document_term_counts, document_tfidf, term_idf,
                                        tfidf_vectors, vocabulary)
from chatlens.plans.common import store, table
from chatlens.session import scratch_path
from chatlens.sources import lines as ln
from chatlens.sources.sinks import write_lines

#: LSA sizes: vocabulary cap, minimum document frequency, rank, concepts and terms reported.
VOCAB_SIZE, MIN_DF, RANK, CONCEPTS, TERMS = 2000, 2, 100, 10, 10


def adhoc_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = ln.adhoc_corpus(table(spark, tables_dir, "adhoc_lines"))
    return docs.withColumn("text", strip_tags("text"))


def transcript_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = ln.transcript_corpus(table(spark, tables_dir, "transcript_lines"))
    return docs.withColumn("text", strip_tags(decode_escapes("text")))


def faq_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = ln.faq_corpus(table(spark, tables_dir, "faq_lines"))
    return docs.select("path", "line_no", "id", strip_tags("text").alias("text"))


def bags_of(spark: SparkSession, tables_dir: str, docs: DataFrame) -> DataFrame:
    return lemma_bags(docs, table(spark, tables_dir, "lexicon"),
                      ln.stopword_set(table(spark, tables_dir, "stopword_lines")))


@dataclass
class LsaRun:
    bags: DataFrame
    vocab: DataFrame
    n_docs: int
    model: lsa.LsaModel


def lsa_run(spark: SparkSession, tables_dir: str, docs: DataFrame, k: int = RANK) -> LsaRun:
    """Bags, vocabulary and SVD for one corpus.

    The bags feed three passes (vocabulary, Gramian, projections), so they are
    written once under the checkpoint folder and read back: the lineage is
    cut, the data survives executor loss, and the read splits it by size.
    """
    bags = store(spark, bags_of(spark, tables_dir, docs), "lsa_bags")
    n_docs = bags.count()
    vocab = vocabulary(bags, DOC_KEYS, "terms", VOCAB_SIZE, MIN_DF)
    vectors, terms, idf = tfidf_vectors(bags, vocab, n_docs, "terms")
    model = lsa.lsa_fit(vectors, "tfidf", terms, idf, n_docs, k)
    return LsaRun(bags, vocab, n_docs, model)


def lemma_bags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bags_of(spark, tables_dir, adhoc_documents(spark, tables_dir))


def lsa_vocabulary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bags = lemma_bags_job(spark, tables_dir)
    return vocabulary(bags, DOC_KEYS, "terms", VOCAB_SIZE, MIN_DF)


def document_term_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bags = lemma_bags_job(spark, tables_dir)
    vocab = vocabulary(bags, DOC_KEYS, "terms", VOCAB_SIZE, MIN_DF)
    return document_term_counts(bags, vocab, DOC_KEYS, "terms").select(*DOC_KEYS, "term", "n")


def term_idf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bags = lemma_bags_job(spark, tables_dir)
    vocab = vocabulary(bags, DOC_KEYS, "terms", VOCAB_SIZE, MIN_DF)
    return term_idf(vocab, bags.count())


def document_tfidf_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    bags = store(spark, lemma_bags_job(spark, tables_dir), "lsa_bags")
    vocab = vocabulary(bags, DOC_KEYS, "terms", VOCAB_SIZE, MIN_DF)
    counts = document_term_counts(bags, vocab, DOC_KEYS, "terms")
    return document_tfidf(counts, term_idf(vocab, bags.count()), DOC_KEYS)


def concepts_job(spark: SparkSession, tables_dir: str, docs: DataFrame, name: str,
                 out: str | None = None) -> DataFrame:
    """Top terms of the leading concepts; also writes the one-line-per-concept report."""
    run = lsa_run(spark, tables_dir, docs)
    weights = lsa.concept_term_weights(spark, run.model, CONCEPTS)
    top = lsa.top_concept_terms(weights, TERMS)
    write_lines(lsa.concept_report(top).orderBy("concept"), out or scratch_path(spark, name))
    return top


def lsa_concept_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ad hoc concept report as rows: ``(concept, line)`` with ``term(weight), ...``."""
    run = lsa_run(spark, tables_dir, adhoc_documents(spark, tables_dir))
    top = lsa.top_concept_terms(lsa.concept_term_weights(spark, run.model, CONCEPTS), TERMS)
    return lsa.concept_report(top)


def lsa_adhoc_concepts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return concepts_job(spark, tables_dir, adhoc_documents(spark, tables_dir), "lsa_adhoc_report", out)


def lsa_transcript_concepts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return concepts_job(spark, tables_dir, transcript_documents(spark, tables_dir),
                        "lsa_transcript_report", out)


def lsa_faq_concepts_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    return concepts_job(spark, tables_dir, faq_documents(spark, tables_dir), "lsa_faq_report", out)


def lsa_singular_values_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = lsa_run(spark, tables_dir, adhoc_documents(spark, tables_dir))
    return lsa.singular_values(spark, run.model)


def document_concepts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = lsa_run(spark, tables_dir, adhoc_documents(spark, tables_dir))
    return lsa.document_concepts(run.bags, run.model, DOC_KEYS)


def related_terms_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = lsa_run(spark, tables_dir, adhoc_documents(spark, tables_dir))
    return lsa.related_terms(spark, run.model)


def similar_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = lsa_run(spark, tables_dir, adhoc_documents(spark, tables_dir))
    return similar_documents(lsa.document_vectors(run.bags, run.model, ("path", "line_no")))


# --- reference SQL (DuckDB, over the tables registered as views) ----------------------

def lemma_bags_sql(docs_sql: str) -> str:
    """Lemma lists of ``(path, line_no, id, text)`` documents, by the rules of :func:`lemma_bags`."""
    return f"""
    WITH d AS ({docs_sql}),
    w AS (SELECT path, line_no, id, unnest(ws) AS word, unnest(generate_series(1, len(ws))) AS pos
          FROM (SELECT *, regexp_extract_all(text, '\\p{{L}}+') AS ws FROM d)),
    lex AS (SELECT token, min(lemma) AS lemma FROM lexicon GROUP BY token),
    l AS (SELECT w.*, coalesce(lex.lemma, w.word) AS lemma FROM w LEFT JOIN lex ON lex.token = w.word),
    k AS (SELECT path, line_no, list(lower(lemma) ORDER BY pos) AS terms FROM l
          WHERE length(lemma) > 2 AND regexp_full_match(lemma, '\\p{{L}}+')
            AND lemma NOT IN (SELECT word FROM stopword_lines)
          GROUP BY path, line_no)
    SELECT d.path, d.line_no, d.id, coalesce(k.terms, CAST([] AS VARCHAR[])) AS terms
    FROM d LEFT JOIN k USING (path, line_no)"""


def _adhoc_docs_sql() -> str:
    from chatlens.plans.corpus import STRIP_MARKUP_SQL
    return STRIP_MARKUP_SQL


LEMMA_BAGS_SQL = lemma_bags_sql(_adhoc_docs_sql())


def vocabulary_sql(bags_sql: str, col: str, size: int, min_df: int) -> str:
    return f"""
    WITH b AS ({bags_sql}),
    t AS (SELECT path, line_no, unnest({col}) AS term FROM b),
    s AS (SELECT term, count(*) AS tf, count(DISTINCT (path, line_no)) AS df FROM t GROUP BY term)
    SELECT CAST(row_number() OVER (ORDER BY tf DESC, term) - 1 AS INTEGER) AS term_id, term, tf, df
    FROM s WHERE df >= {min_df} ORDER BY tf DESC, term LIMIT {size}"""


LSA_VOCABULARY_SQL = vocabulary_sql(LEMMA_BAGS_SQL, "terms", VOCAB_SIZE, MIN_DF)

DOCUMENT_TERM_COUNTS_SQL = f"""
    WITH b AS ({LEMMA_BAGS_SQL}), v AS ({LSA_VOCABULARY_SQL}),
    t AS (SELECT path, line_no, id, unnest(terms) AS term FROM b)
    SELECT path, line_no, id, term, count(*) AS n FROM t WHERE term IN (SELECT term FROM v)
    GROUP BY path, line_no, id, term"""

TERM_IDF_SQL = f"""
    WITH v AS ({LSA_VOCABULARY_SQL}), n AS (SELECT count(*) AS n FROM ({LEMMA_BAGS_SQL}))
    SELECT term_id, term, ln((n.n + 1.0) / (df + 1.0)) AS idf FROM v, n"""

DOCUMENT_TFIDF_SQL = f"""
    SELECT c.path, c.line_no, c.id, c.term, c.n * i.idf AS tfidf
    FROM ({DOCUMENT_TERM_COUNTS_SQL}) c JOIN ({TERM_IDF_SQL}) i USING (term)"""
