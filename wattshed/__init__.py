"""Warehouse loads and analytics for electric-vehicle charging networks, on Apache Spark."""

__version__ = "0.1.0"
