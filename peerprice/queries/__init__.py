"""Predefined queries. Each takes a SparkSession and a data directory, and returns a DataFrame.

A data directory contains the Parquet tables `listings`, `listing_changes`, `fare_tiers`, `workbooks` and
`csv_exports`. Queries use the default `Settings`. Those that run a job write its output to a new temporary
directory; to keep the output, call the job directly from `peerprice.plans` or `peerprice.streaming`.
"""
