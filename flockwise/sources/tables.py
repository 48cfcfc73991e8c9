"""Parquet readers and writers. Each table in a data directory is stored as ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from flockwise.flights import FEATURES
from flockwise.sources.arrivals import file_stream_reader


def _features(data_type: str) -> str:
    return ", ".join(f"{name} {data_type}" for name in FEATURES)


SCHEMAS = {
    "flights": (
        "flight_id bigint, loaded_at timestamp_ntz, scheduled_at timestamp_ntz, "
        f"carrier string, tailnum string, origin string, dest string, {_features('string')}"
    ),
    "flight_points": (
        "point_id bigint, loaded_at timestamp_ntz, scheduled_at timestamp_ntz, "
        f"carrier string, origin string, {_features('double')}"
    ),
    "csv_lines": "line_id bigint, file_name string, line_no bigint, line string",
    "vector_lines": "line_id bigint, line string",
    "text_lines": "line_id bigint, file_name string, line string",
    "k_lines": "line_id bigint, line string",
    "center_lines": "line_id bigint, line string",
    "start_centers": "cluster_id bigint, center array<double>",
    "sweep_centers": "config_id bigint, cluster_id bigint, center array<double>",
    "scaler_stats": "feature string, mean_value double, std_value double, min_value double, max_value double",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a data directory, using an explicit schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def stream_table(
    spark: SparkSession, path: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files arriving under ``path``, oldest first, using the schema of table ``name``."""
    return file_stream_reader(spark, SCHEMAS[name], files_per_batch).parquet(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as Parquet and return a DataFrame that reads the written table."""
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
