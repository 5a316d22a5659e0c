"""Measure and predict the effect of promotional offers on loyalty member spend, using Spark."""

__version__ = "0.1.0"
