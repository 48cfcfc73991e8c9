"""Operators that turn a table of documents into training data for language models.

Documents are rows with an integer ``doc_id`` and a ``text``. The rest of Flockwise does not depend on this package.
"""
