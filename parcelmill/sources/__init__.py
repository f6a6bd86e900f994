"""I/O for CSV exports, Parquet directories, catalog tables and shared scratch space."""
