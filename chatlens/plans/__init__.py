"""Whole jobs: read a folder of tables, run operators, store and return the result.

Each job takes a SparkSession and the folder holding the input tables as
``<name>.parquet``.  Jobs whose purpose is to store a relation write it under
the session's checkpoint folder (or a given path) and return the stored
table, so its lineage is cut and executor loss afterwards costs nothing.
"""
