"""Tokenization and word counts for the text tables, without case, punctuation or Unicode normalization."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.operators import words
from flockwise.session import ensure_parallelism
from flockwise.sources.tables import read_table


def tokenize(spark: SparkSession, folder: str) -> DataFrame:
    """Return each line's tokens and their positions, using the same tokenization as the word count."""
    return words.tokenize(
        read_table(spark, folder, "text_lines").select("line_id", "line")
    )


def word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Count the occurrences of each token in ``text_lines``."""
    return words.count_words(read_table(spark, folder, "text_lines"))


def document_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Split the documents into lines as a text file reader would, then count the occurrences of each token."""
    documents = ensure_parallelism(
        read_table(spark, folder, "documents").select("text")
    )
    return words.count_words(words.explode_lines(documents, "text"))


def approx_frequent_words(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate counts of the words that make up at least 0.1% of the text, using bounded memory."""
    return words.frequent_words(
        read_table(spark, folder, "text_lines"), min_share=0.001
    )
