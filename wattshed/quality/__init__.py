"""Data quality checks for records that the loads would drop, duplicate or store incorrectly."""
