"""Readers and writers: Parquet tables, CSV files and saved Spark ML models."""
