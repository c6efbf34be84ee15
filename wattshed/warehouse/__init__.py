"""Warehouse table definitions and their Parquet and relational database storage backends."""
