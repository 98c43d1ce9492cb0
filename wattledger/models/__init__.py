"""Forecast models fitted using only aggregations and joins, so they scale like the reports and are deterministic."""
