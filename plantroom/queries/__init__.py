"""Predefined queries over a directory of raw Parquet tables (see ``sources.raw_tables``).

Each takes a SparkSession and that directory, and returns a DataFrame. Queries that run a job keep its tables in
a temporary directory until the application exits; call the job directly to write to a persistent target.
"""
