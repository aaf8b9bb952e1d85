"""I/O for CSV feeds, Parquet inputs, stored tables and their catalog entries."""
