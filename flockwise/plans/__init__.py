"""Predefined queries over a folder of flight tables. Each takes ``(spark, folder)`` and returns a DataFrame.

Where a query can be expressed in SQL, a sibling ``*_sql`` module provides a DuckDB reference implementation.
The tests compare the two results.

Queries that persist tables or state accept a ``store`` directory, which defaults to a new directory under
``spark.checkpoint.dir``.
"""

TOPICS = (
    "preparation",
    "scaling",
    "seeding",
    "assignment",
    "fitting",
    "selection",
    "reporting",
    "upkeep",
    "exports",
    "words",
)
