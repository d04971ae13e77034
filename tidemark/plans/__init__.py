"""Ready-to-run queries: each function takes (spark, tables_dir), reads the raw
Parquet tables it needs from ``tables_dir`` and returns the result DataFrame.

Modules keep next to each query the SQL that states its result over the same
tables (DuckDB dialect, tables registered as views under their names); tests
compare the two.
"""
