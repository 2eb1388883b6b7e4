"""Ready-to-run queries and jobs over a folder of project tables.

Each query is a function ``(spark, tables_dir) -> DataFrame`` that reads the
tables it needs from ``tables_dir`` and returns its result lazily. Where a
result can be stated in SQL, the module keeps that SQL beside the query as a
constant (DuckDB dialect, tables registered as views under their names); the
tests compare the two.
"""
