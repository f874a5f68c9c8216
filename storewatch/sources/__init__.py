"""Table reads and writes: Parquet folders, JDBC tables and report specs."""
