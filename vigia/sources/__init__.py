"""Readers: Parquet tables, landing files (CSV, JSON, XML), workbooks and databases."""
