"""Data sources: Parquet feeds, landed API pages and the live API."""
