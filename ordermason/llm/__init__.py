"""Operators that turn raw web text into training data for language models.

Nothing else in the library depends on this package. The package's ``README.md`` describes the
operators, and ``queries`` applies each one to a directory of tables.
"""
