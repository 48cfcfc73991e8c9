"""The word count job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from flockwise.jobs.output import OutputFolder
from flockwise.operators.words import count_words
from flockwise.sources.text_files import format_pair, read_lines, read_pairs


def count_file_words(
    spark: SparkSession, input_path: str, output_path: str
) -> DataFrame:
    """Count the words in UTF-8 text files.

    Writes one ``(word,n)`` line per word to ``counts``, then reads it back and returns the ``(word, n)`` rows.
    """
    output = OutputFolder(spark, output_path, input_path)
    counts = count_words(read_lines(spark, input_path))
    pairs = read_pairs(
        spark,
        output.write_text("counts", counts.select(format_pair(col("word"), col("n")))),
    )
    return pairs.select(
        col("key").alias("word"), col("value").cast("bigint").alias("n")
    )
