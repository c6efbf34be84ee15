"""Warehouse load jobs, and queries that run them and return the stored results."""
