"""Storage I/O: raw Parquet, landing CSV, curated tables and the shared working directory."""
