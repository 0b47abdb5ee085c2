"""Toxic-comment classification on Spark: datasets, features, training, scoring and monitoring."""

__version__ = "0.1.0"
