"""Typed readers for the input tables: Parquet directories, file streams, databases and query files."""
