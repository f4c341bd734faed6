"""Actual, budget and prior-year reporting for a network of imaging clinics, on Apache Spark."""

__version__ = "0.1.0"
