"""Poll aggregation on Spark: clean published election polls, estimate vote shares, publish reports."""

__version__ = "0.1.0"
