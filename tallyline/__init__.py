"""Bank statements to credit features and lending decisions, on Spark."""

__version__ = "0.1.0"
