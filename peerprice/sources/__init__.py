"""Readers and writers for listing files, delivery inboxes, Parquet tables, and CSV and text output."""
