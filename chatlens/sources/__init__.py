"""Readers of raw export lines and archives, the JDBC connector, and sinks."""
