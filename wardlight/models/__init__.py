"""Forecasts, risk scores and other models fitted to encounter data."""
