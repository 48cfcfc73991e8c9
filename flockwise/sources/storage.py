"""Small-file I/O and directory listing on any file system accessible to the Spark session.

All operations use the Hadoop FileSystem API, so paths and credentials resolve the same way as in Spark's own
readers. This module never deletes files.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession

_MAX_CONCURRENT_FILES = 64
_MAX_FIRST_LINE_BYTES = 1 << 20


def read_first_lines(spark: SparkSession, uris: Sequence[str]) -> dict[str, str]:
    """Map each file's path to its first non-blank line, omitting blank files. Reading stops at that line."""
    hadoop = spark._jvm.org.apache.hadoop
    hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
    codec_factory = hadoop.io.compress.CompressionCodecFactory(hadoop_conf)
    new_uri = spark._jvm.java.net.URI
    new_path = hadoop.fs.Path
    new_reader = hadoop.util.LineReader
    new_text = hadoop.io.Text

    def read_first_line(uri: str) -> tuple[str, str]:
        path = new_path(new_uri(uri))
        stream = path.getFileSystem(hadoop_conf).open(path)
        codec = codec_factory.getCodec(path)
        reader = new_reader(codec.createInputStream(stream) if codec else stream)
        text = new_text()
        line = ""
        try:
            while not line.strip() and reader.readLine(
                text, _MAX_FIRST_LINE_BYTES, _MAX_FIRST_LINE_BYTES
            ):
                line = text.toString()
        finally:
            reader.close()
        return path.toString(), line

    with ThreadPoolExecutor(_MAX_CONCURRENT_FILES) as pool:
        return {
            path: line for path, line in pool.map(read_first_line, uris) if line.strip()
        }


class StoragePath:
    """A file or directory path on the local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        unqualified = self._new_path(path)
        self._fs = unqualified.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._path = self._fs.makeQualified(unqualified)

    def __str__(self) -> str:
        return self._path.toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._fs.exists(self._path)

    def overlaps(self, other: StoragePath) -> bool:
        """Return whether the paths are equal or one is an ancestor of the other."""
        prefix = str(self).rstrip("/") + "/"
        other_prefix = str(other).rstrip("/") + "/"
        return prefix.startswith(other_prefix) or other_prefix.startswith(prefix)

    def encoded(self) -> str:
        """Return the URI authority and path, percent-encoded as in the file URIs that Spark reports."""
        uri = self._path.toUri()
        return (uri.getRawAuthority() or "") + uri.getRawPath()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        return (
            sorted(
                entry.getPath().getName() for entry in self._fs.listStatus(self._path)
            )
            if self.exists()
            else []
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file in this directory."""
        stream = self._fs.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a small file in this directory by writing a temporary file and renaming it once complete."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        target_path = self._new_path(self._path, name)
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"could not create {name} in {self}; is another job writing there?"
            )
