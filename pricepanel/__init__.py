"""Forecast and value property prices from half-yearly quotations, on Spark."""

__version__ = "0.1.0"
