"""Destinations for normalized tables: Parquet folders and JDBC databases."""

from docnorm.sinks.sinks import FolderSink, JdbcSink, SinkError, check_flat, write_tables

__all__ = ["FolderSink", "JdbcSink", "SinkError", "check_flat", "write_tables"]
