"""Procurement analytics on Spark: from raw order feeds to marts, quality checks and churn models."""

__version__ = "0.1.0"
