"""I/O for CSV files, numbered lines, Parquet tables, upserts and the shared working directory."""
