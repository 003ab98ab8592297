"""Output storage: Parquet tables in a shared directory, or a database."""
