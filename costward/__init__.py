"""Cost and utilisation analytics for healthcare providers, built on Apache Spark."""

__version__ = "0.1.0"
