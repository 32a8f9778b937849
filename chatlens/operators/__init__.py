"""Relational operators over chat and corpus DataFrames."""
