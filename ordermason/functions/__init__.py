"""Column-level helpers that use only built-in Spark expressions, with no Python UDFs."""
