"""Readers for Parquet and CSV catalogues, and writers for job outputs."""
