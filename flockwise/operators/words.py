"""Tokenization and word counts for DataFrames with a ``line`` column."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, lit, spark_partition_id

from flockwise.functions.words import split_lines, split_tokens

_TOKENS = split_tokens("line")

# Merge sketches in two stages so that no single task receives one from every partition of a large scan.
_SKETCH_GROUPS = 256


def explode_lines(df: DataFrame, column: str) -> DataFrame:
    """Explode a text column into one row per ``line``, preserving the other columns."""
    return df.withColumn("line", explode(expr(split_lines(column)))).drop(column)


def tokenize(lines: DataFrame) -> DataFrame:
    """Return one row per ``token`` with its ``pos`` in the line, preserving the other columns."""
    return lines.selectExpr("*", f"posexplode({_TOKENS}) AS (pos, token)").drop("line")


def count_words(lines: DataFrame, *group_cols: str) -> DataFrame:
    """Return ``(word, n)`` counts for each distinct token, optionally grouped by ``group_cols``.

    Map-side partial aggregation avoids skew: even the most frequent word shuffles one row per task and group.
    """
    words = lines.selectExpr(*group_cols, f"explode({_TOKENS}) AS word")
    return words.groupBy(*group_cols, "word").agg(count("*").alias("n"))


def frequent_words(lines: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return ``(word, n_estimate, total_words)`` for frequent non-empty words, using fixed-size sketches.

    Includes every word with a relative frequency of at least ``min_share`` and none below ``min_share / 2``. The
    error of an m-item sketch is at most 3.5 / m of the total; m is chosen to keep it under ``min_share / 4``.
    """
    sketch_size = math.ceil(16 / min_share)
    words = lines.selectExpr(f"explode({_TOKENS}) AS word").filter("word != ''")
    sketches = words.groupBy(
        (spark_partition_id() % _SKETCH_GROUPS).alias("sketch_group")
    ).agg(
        expr(f"approx_top_k_accumulate(word, {sketch_size})").alias("sketch"),
        count("*").alias("total_words"),
    )
    # Group by a constant: a global aggregate also runs on empty partitions, where approx_top_k_combine fails.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
        F.sum("total_words").alias("total_words"),
    )
    estimates = merged.selectExpr(
        "total_words", f"inline(approx_top_k_estimate(sketch, {sketch_size}))"
    )
    frequent = estimates.filter(col("count") >= col("total_words") * (0.75 * min_share))
    return frequent.select(
        col("item").alias("word"), col("count").alias("n_estimate"), "total_words"
    )
