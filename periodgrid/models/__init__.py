"""Forecasting, estimation and statistical screening."""
