"""Spark SQL expression builders and a small NumPy kernel that runs on executors.

Expressions are built as SQL strings for ``selectExpr``, ``where`` and ``F.expr``. Most are repeated per feature,
and each ``Column`` operator makes several JVM calls, which would add seconds per query before any data is read.
"""
