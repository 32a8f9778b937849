"""Run a job from the command line, e.g. with ``spark-submit``.

    python -m chatlens.cli list
    python -m chatlens.cli run longest_conversations --tables /data/support --out /data/out/longest
    python -m chatlens.cli load /data/exports --out /data/out/loaded

``run`` reads the input tables from ``--tables`` and writes the job's result
as Parquet to ``--out``, which must not exist yet (or prints the first rows
when ``--out`` is absent).  ``load`` reads transcript export files and archives
and writes the ``transcripts`` and ``quarantine`` tables below ``--out``.
"""

from __future__ import annotations

import argparse
import sys

from chatlens.plans import annotation, chat, conversations, corpus, knowledge, lsa, parsing, streams, topics
from chatlens.plans.exports import load_export_files
from chatlens.session import build_session

JOBS = {
    "split_turns": chat.split_turns_job,
    "derive_agents": chat.derive_agents_job,
    "count_agents": chat.count_agents_job,
    "preview_transcripts": chat.preview_transcripts_job,
    "turn_counts": chat.turn_counts_job,
    "longest_conversations": chat.longest_conversations_job,
    "annotatable_turns": chat.annotatable_turns_job,
    "annotation_requests": chat.annotation_requests_job,
    "export_turns_tsv": chat.export_turns_tsv_job,
    "dedupe_transcripts": chat.dedupe_transcripts_job,
    "transcript_conflicts": chat.transcript_conflicts_job,
    "validate_transcripts": chat.validate_transcripts_job,
    "conversation_metrics": chat.conversation_metrics_job,
    "agent_workload": chat.agent_workload_job,
    "daily_conversations": chat.daily_conversations_job,
    "agent_handoffs": chat.agent_handoffs_job,
    "unanswered_conversations": chat.unanswered_conversations_job,
    "qa_pairs": chat.qa_pairs_job,
    "agent_name_variants": chat.agent_name_variants_job,
    "role_turn_stats": chat.role_turn_stats_job,
    "chat_origin_counts": chat.chat_origin_counts_job,
    "approx_distinct_customers": chat.approx_distinct_customers_job,
    "approx_turn_count_quantiles": chat.approx_turn_count_quantiles_job,
    "department_top_terms": chat.department_top_terms_job,
    "approx_distinct_terms": chat.approx_distinct_terms_job,
    "load_transcripts": corpus.load_transcripts_job,
    "load_quarantine": corpus.load_quarantine_job,
    "import_sentences": corpus.import_sentences_job,
    "parse_sentences": parsing.parse_sentences_job,
    "chat_facts": parsing.chat_facts_job,
    "company_places": knowledge.company_places_job,
    "link_customers": conversations.link_customers_job,
    "repeated_details": conversations.repeated_details_job,
    "summarize_conversations": conversations.summarize_conversations_job,
    "rising_terms": conversations.rising_terms_job,
    "lda_topic_count": topics.lda_topic_count_job,
    "import_quarantine": corpus.import_quarantine_job,
    "faq_duplicates": corpus.faq_duplicates_job,
    "imported_entity_mentions": corpus.imported_entity_mentions_job,
    "imported_lemma_frequencies": corpus.imported_lemma_frequencies_job,
    "lsa_adhoc_concepts": lsa.lsa_adhoc_concepts_job,
    "lsa_transcript_concepts": lsa.lsa_transcript_concepts_job,
    "lsa_faq_concepts": lsa.lsa_faq_concepts_job,
    "lsa_singular_values": lsa.lsa_singular_values_job,
    "document_concepts": lsa.document_concepts_job,
    "related_terms": lsa.related_terms_job,
    "similar_documents": lsa.similar_documents_job,
    "lda_topics": topics.lda_topics_job,
    "lda_document_mixtures": topics.lda_document_mixtures_job,
    "lda_transcript_topics": topics.lda_transcript_topics_job,
    "department_topic_shares": topics.department_topic_shares_job,
    "annotate_turns": annotation.annotate_turns_job,
    "entity_mentions": annotation.entity_mentions_job,
    "annotate_with_model": annotation.annotate_with_model_job,
    "annotation_quality": annotation.annotation_quality_job,
    "match_faqs": chat.match_faqs_job,
    "predict_departments": chat.predict_departments_job,
    "entity_graph": knowledge.entity_graph_job,
    "extract_facts": knowledge.extract_facts_job,
    "policy_number_mentions": knowledge.policy_number_mentions_job,
    "stream_turns": streams.stream_turns_job,
    "stream_daily_volume": streams.stream_daily_volume_job,
    "stream_agent_activity": streams.stream_agent_activity_job,
    "stream_dedupe_transcripts": streams.stream_dedupe_transcripts_job,
}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="chatlens")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job", choices=sorted(JOBS))
    run.add_argument("--tables", required=True, help="folder holding the input <table>.parquet files")
    run.add_argument("--out", help="where to write the result as Parquet")
    run.add_argument("--master", help="Spark master, when not set by spark-submit")
    load = sub.add_parser("load", help="load transcript export files and archives")
    load.add_argument("location", help="folder holding *.tsv files and *.tar.gz archives")
    load.add_argument("--out", required=True, help="new folder for the transcripts and quarantine tables")
    load.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    spark = build_session(args.master)
    if args.command == "load":
        load_export_files(spark, args.location, args.out)
        return 0
    result = JOBS[args.job](spark, args.tables)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(20, truncate=80)
    return 0


if __name__ == "__main__":
    sys.exit(main())
