"""Estimation, forecasting and anomaly scoring.

Models are fitted with aggregations. Their parameters are stored as tables and joined to the rows being
scored, so they scale to per-user, per-location or per-socket parameters.
"""
