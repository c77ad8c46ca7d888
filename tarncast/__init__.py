"""Probabilistic algal-bloom forecasting and forecast verification for reservoir sites on Apache Spark."""

__version__ = "0.1.0"
