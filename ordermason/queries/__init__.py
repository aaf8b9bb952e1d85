"""Predefined queries. Each takes a SparkSession and an input directory and returns a DataFrame.

Queries that wrap a job run it in a scratch warehouse and return its output, so published tables
are never affected. Each module has a companion ``<module>_sql`` with reference implementations in
plain DuckDB SQL, and the tests compare their results.
"""

from datetime import date

# The last day of the reporting period. Every query that depends on a date takes it as an argument.
REPORT_DATE = date(2024, 6, 30)
