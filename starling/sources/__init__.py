"""Readers and writers: raw input tables, partitioned Parquet, CSV dialects, JSON staging, tables, JDBC.

Every function takes its paths as arguments; any Hadoop-compatible URI works.
"""
