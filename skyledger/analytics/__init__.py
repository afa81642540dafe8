"""Analyses of stored measurements and forecasts."""
