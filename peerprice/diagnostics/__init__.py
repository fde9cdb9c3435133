"""Diagnostics for data quality issues and missing matches."""
