"""Structured Streaming versions of the chat jobs.

Every job reads transcripts from a folder of Parquet files as they arrive,
keeps its progress in a checkpoint folder, and writes output so that a stop
and restart at any point neither loses nor repeats a row: stateless jobs use
the file sink's own exactly-once log; jobs whose result depends on earlier
rows write each micro-batch idempotently under its batch id.
"""
