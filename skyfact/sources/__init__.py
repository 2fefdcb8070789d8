"""Readers and writers: Parquet tables, delivery CSV, staged CSV, JDBC."""
