"""Job and report entry points that take `(spark, data_dir)` and read the tables in `sheetmill.sources.tables`.

HTTP requests are replayed from recorded downloads, and jobs that write output use a temporary warehouse. Each
`*_sql` module provides DuckDB SQL equivalents of the matching query module to verify its results independently.
"""
