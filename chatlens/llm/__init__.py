"""Operators that prepare a text corpus for training language models.

Each module holds one operator over DataFrames and the job that applies it to
a folder of tables.  Throughout, ``doc_id`` identifies a document: rows that
repeat an id share one decision.
"""
