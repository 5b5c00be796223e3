"""Readers of the raw topics and tables, and the table and topic sinks."""
