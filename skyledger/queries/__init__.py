"""Predefined queries over a snapshot: functions that take ``(spark, data_dir)`` and return a DataFrame.

A snapshot is a read-only directory of Parquet tables (see ``skyledger.sources.snapshot``). Queries that need to
write data use a new warehouse under the session's shared directory.

The ``.sql`` files next to the queries are reference implementations in plain DuckDB SQL; the tests compare the results.
"""
