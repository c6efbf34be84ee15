"""Open a warehouse from a JDBC URL or folder path."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

from wattshed.warehouse.base import Warehouse
from wattshed.warehouse.jdbc import JdbcWarehouse
from wattshed.warehouse.parquet import ParquetWarehouse

Destination = Warehouse | str | None

# Read database credentials from environment variables to keep them out of process listings.
_CREDENTIAL_ENV_VARS = {"user": "WATTSHED_DB_USER", "password": "WATTSHED_DB_PASSWORD"}


def open_warehouse(spark: SparkSession, destination: Destination) -> Warehouse:
    """Open the warehouse at a JDBC URL or folder path. If `destination` is None, create one in scratch space."""
    if not isinstance(destination, str):
        return destination or ParquetWarehouse(spark)
    if not destination.startswith("jdbc:"):
        return ParquetWarehouse(spark, destination)
    credentials = {
        name: os.environ[env_var]
        for name, env_var in _CREDENTIAL_ENV_VARS.items()
        if env_var in os.environ
    }
    return JdbcWarehouse(spark, destination, credentials)
