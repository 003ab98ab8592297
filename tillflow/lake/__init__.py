"""Maintenance jobs for the Parquet data lake and the tables rebuilt from it."""
