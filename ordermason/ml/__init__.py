"""Churn models and contractor segments, fitted with Spark ML on the churn features."""
