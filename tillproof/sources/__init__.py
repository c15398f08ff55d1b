"""Data sources: Parquet tables, landing files and the POS database."""
