"""Streaming ingestion of CSV files from a directory into typed rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from flockwise.flights import DELIVERY_COLUMNS, FEATURES
from flockwise.incremental.csv_loads import (
    QUARANTINE_SCHEMA,
    validate_lines,
    loaded_schema,
)
from flockwise.streaming.base import StreamJob


class CsvIngest(StreamJob):
    """Parse and validate CSV lines from ``stream_lines`` against a declared list of columns.

    Valid and quarantined lines go to two partitions of one file sink, so each file is parsed once and both
    outputs are committed atomically.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = DELIVERY_COLUMNS,
        features: Sequence[str] = FEATURES,
    ) -> None:
        super().__init__(spark, folder)
        self._columns, self._features = columns, features

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        lines = (
            validate_lines(stream, self._columns, self._features)
            .filter("is_data")
            .drop("is_data")
        )
        df = lines.withColumn(
            "status", when(col("reason").isNull(), "loaded").otherwise("quarantined")
        )
        return (
            df.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", f"{self.folder}/rows")
        )

    def read(self) -> DataFrame:
        """Return ``file_name`` and the parsed fields of every valid line, with features cast to double."""
        return self._rows("loaded", loaded_schema(self._columns, self._features))

    def quarantined(self) -> DataFrame:
        """Return ``(file_name, line, reason)`` for data lines that failed validation."""
        return self._rows("quarantined", QUARANTINE_SCHEMA)

    def _rows(self, status: str, schema: str) -> DataFrame:
        df = self.spark.read.schema(f"{schema}, status string").parquet(
            f"{self.folder}/rows"
        )
        return df.filter(col("status") == status).drop("status")
