"""Readers and writers for input tables, raw CSV files, topics and persisted job outputs."""
