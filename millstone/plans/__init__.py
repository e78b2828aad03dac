"""Runnable jobs: each takes a SparkSession and a data folder holding the
sales model as ``<name>.parquet`` tables, and returns a DataFrame."""
