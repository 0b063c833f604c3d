"""Writers: the Parquet lake, the partitioned tables, topics and dead letters."""
