"""Running word counts over text files arriving in a directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from flockwise.operators.words import count_words
from flockwise.sources.keyed_table import KeyedTable
from flockwise.streaming.base import StreamJob


class WordCounts(StreamJob):
    """Maintain each word's total count and file count from ``stream_lines`` input.

    A file never spans micro-batches, so both counts are additive. There is no need to track which files contain
    a word, and the vocabulary does not have to fit in a state store.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        schema = "word string, n bigint, n_files bigint"
        self._counts = KeyedTable(
            spark, f"{folder}/counts", schema, ["word"], additive=True
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.select("file_name", "line").writeStream.foreachBatch(self.add)

    def add(self, lines: DataFrame, batch_id: int) -> None:
        """Upsert the word counts for a batch of complete files, unless the batch is already committed."""
        self._counts.upsert(
            count_words(lines, "file_name").withColumn("n_files", lit(1)), batch_id
        )

    def read(self) -> DataFrame:
        """Return ``(word, n, n_files)`` across all files processed so far."""
        return self._counts.read()
