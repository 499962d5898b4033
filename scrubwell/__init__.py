"""Turn raw, messy report tables into analysis-ready ones with Spark."""

__version__ = "0.1.0"
