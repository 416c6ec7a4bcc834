"""Jobs and table-level queries.

``jobs`` holds the end-to-end jobs that read files and publish keyed
tables. The ``*_queries`` modules expose each report as a function of a
session and a folder of input tables (one Parquet table per name), with,
where the result can be stated in SQL, the DuckDB SQL that computes the
same rows for testing.
"""
