"""Sinks: the date-partitioned snapshot table, as Parquet or over JDBC."""
