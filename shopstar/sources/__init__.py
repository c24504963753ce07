"""Readers for raw exports: Parquet tables, CSV, JSON, HTML pages, workbooks and pickles."""
