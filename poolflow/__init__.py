"""Spark pipelines for liquidity pool analytics, from raw swap logs to ranked growth forecasts."""

__version__ = "0.3.0"
