"""Forecasting pool activity with Spark ML."""
