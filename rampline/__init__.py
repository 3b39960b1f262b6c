"""Load-test analytics on Spark: requirement checks and regression detection for test runs."""

__version__ = "0.1.0"
