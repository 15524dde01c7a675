"""Daily ingestion of landing CSV files into validated, partitioned Parquet."""
