"""Partial pooling: shrink estimates for small groups towards their parent group."""

from __future__ import annotations

from pyspark.sql import Column


def smoothed_mean(
    total: Column,
    count: Column | float,
    prior: Column | float,
    prior_count: Column | float,
) -> Column:
    """Return the group mean smoothed with `prior_count` pseudo-observations of the value `prior`."""
    return (total + prior * prior_count) / (count + prior_count)
