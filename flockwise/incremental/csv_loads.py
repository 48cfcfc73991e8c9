"""Load incoming CSV files into a typed table, with an audit that accounts for every data line."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count_if, lit, when

from flockwise.flights import DELIVERY_COLUMNS, FEATURES
from flockwise.operators.features import cast_features
from flockwise.session import cached, local_table
from flockwise.sources.csv_files import split_cells
from flockwise.sources.keyed_table import KeyedTable
from flockwise.sources.storage import StoragePath
from flockwise.sources.text_files import read_lines

RAGGED = "wrong number of cells"
QUARANTINE_SCHEMA = "file_name string, line string, reason string"

_AUDIT = "file_name string, n_rows bigint, n_ragged bigint, n_invalid bigint, n_loaded bigint"


def validate_lines(
    lines_df: DataFrame, columns: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Parse and validate CSV lines into ``file_name``, ``is_data``, the given columns, ``reason`` and ``line``.

    ``reason`` and ``line`` hold the error and raw text of rejected data lines, and are null for all other lines.
    """
    typed_df = cast_features(split_cells(lines_df, columns), features)
    reason = when(col("is_ragged"), RAGGED).otherwise(
        concat("first_bad", lit(" is not a number"))
    )
    validated_df = typed_df.withColumn("reason", when(col("is_data"), reason))
    line = when(col("reason").isNotNull(), col("line"))
    return validated_df.select(
        "file_name", "is_data", *columns, "reason", line.alias("line")
    )


def loaded_schema(columns: Sequence[str], features: Sequence[str]) -> str:
    """Return the DDL schema for loaded rows: ``file_name``, features as doubles and other columns as strings."""
    fields = [
        f"`{name}` {'double' if name in features else 'string'}" for name in columns
    ]
    return ", ".join(["file_name string", *fields])


class CsvLoads:
    """CSV loader that stores valid rows, quarantined lines and one audit row per file in a directory.

    Rows are appended under a ``load_id`` partition and become visible once the audit table records that load as
    the file's latest. Reloading a file therefore replaces its rows, and a load that fails partway has no effect.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        columns: Sequence[str] = DELIVERY_COLUMNS,
        features: Sequence[str] = FEATURES,
    ) -> None:
        self._spark = spark
        self._folder = folder
        self._columns = columns
        self._features = features
        self._audit = KeyedTable(
            spark, f"{folder}/audit", f"{_AUDIT}, load_id string", ["file_name"]
        )

    def load(self, path: str) -> None:
        """Load a CSV file or all files under a directory. The first line of each file is its header."""
        if StoragePath(self._spark, path).overlaps(
            StoragePath(self._spark, self._folder)
        ):
            raise ValueError(
                f"the table folder {self._folder} overlaps the input {path}"
            )
        load_id = uuid.uuid4().hex
        is_data = col("is_data")
        reason = col("reason")
        with cached(
            validate_lines(read_lines(self._spark, path), self._columns, self._features)
        ) as lines_df:
            valid_df = lines_df.filter(is_data & reason.isNull()).select(
                "file_name", *self._columns
            )
            valid_df.write.parquet(f"{self._folder}/loaded/load_id={load_id}")
            rejected_df = lines_df.filter(reason.isNotNull()).select(
                "file_name", "line", "reason"
            )
            rejected_df.write.parquet(f"{self._folder}/quarantine/load_id={load_id}")
            counts_df = lines_df.groupBy("file_name").agg(
                count_if(is_data).alias("n_rows"),
                count_if(reason == RAGGED).alias("n_ragged"),
                count_if(reason != RAGGED).alias("n_invalid"),
                count_if(is_data & reason.isNull()).alias("n_loaded"),
            )
            self._audit.upsert(counts_df.withColumn("load_id", lit(load_id)))

    def audit(self) -> DataFrame:
        """Return per-file counts of total, ragged (wrong field count), invalid and loaded data lines."""
        return self._audit.read().drop("load_id")

    def loaded(self) -> DataFrame:
        """Return the valid rows from each file's latest load."""
        return self._latest("loaded", loaded_schema(self._columns, self._features))

    def quarantined(self) -> DataFrame:
        """Return ``(file_name, line, reason)`` for the rejected lines from each file's latest load."""
        return self._latest("quarantine", QUARANTINE_SCHEMA)

    def _latest(self, table: str, schema: str) -> DataFrame:
        path = f"{self._folder}/{table}"
        if not StoragePath(self._spark, path).exists():
            return local_table(self._spark, [], schema)
        df = self._spark.read.schema(f"{schema}, load_id string").parquet(path)
        return df.join(self._audit.read(), ["file_name", "load_id"], "left_semi").drop(
            "load_id"
        )
