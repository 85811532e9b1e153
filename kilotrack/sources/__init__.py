"""Readers and writers: Parquet tables, raw payloads, JSON snapshots, CSV and JDBC."""
