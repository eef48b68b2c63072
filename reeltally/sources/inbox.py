"""List all files in an inbox folder, including hidden and empty ones, and read their lines."""

import re
from collections.abc import Iterator
from fnmatch import fnmatchcase
from itertools import batched
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, timestamp_millis

from reeltally.sources.files import Folder
from reeltally.sources.task_files import SharedFolder, register_pickle_by_value

register_pickle_by_value(__name__)

BLOCK_BYTES = 32 << 20

_LISTING_SCHEMA = "file_uri string, uploaded_ms long, name string, size long"
_LINES_PER_CHUNK = 20_000


class Inbox:
    """The files in a folder, optionally filtered by a file name glob such as ``in/*.csv``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._pattern = spark, "*"
        if not Folder(spark, path).is_folder():
            path, _, self._pattern = path.rpartition("/")
        self._folder = SharedFolder(Folder(spark, path or ".").qualified())

    def uri(self, name: str) -> str:
        """Return a file's URI, percent-encoded the same way as in Spark."""
        escaped = re.sub(
            r'[\x00-\x20"#%<>?\[\\\]^`{|}\x7f]', lambda match: quote(match[0]), name
        )
        return f"{self._folder.uri}/{escaped}"

    def listing(self) -> DataFrame:
        """Return one row per file with ``file_uri``, ``uploaded_at``, ``name`` and ``size``."""
        files = [
            (
                self.uri(file.base_name),
                file.mtime_ns // 10**6,
                file.base_name,
                file.size,
            )
            for file in self._folder.files()
            if file.base_name == self._pattern
            or fnmatchcase(file.base_name, self._pattern)
        ]
        return self._spark.createDataFrame(files, _LISTING_SCHEMA).select(
            "file_uri",
            timestamp_millis("uploaded_ms").alias("uploaded_at"),
            "name",
            "size",
        )

    def lines(self, listing: DataFrame) -> DataFrame:
        """Return one row per line with ``file_uri``, ``block``, ``place`` and ``value``.

        ``place`` is the 1-based line number within the block. Only the listed files are opened,
        and large files are split across tasks.
        """
        folder, block_size = self._folder, BLOCK_BYTES

        def read_blocks(
            record_batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            lines = (
                (file_uri, start, pos, line)
                for record_batch in record_batches
                for file_uri, name, start in zip(
                    *record_batch.to_pydict().values(), strict=True
                )
                for pos, line in enumerate(
                    folder.lines(name, start, start + block_size), start=1
                )
            )
            for rows in batched(lines, _LINES_PER_CHUNK):
                columns = list(zip(*rows, strict=True))
                yield pa.record_batch(columns, ["file_uri", "block", "place", "value"])

        block_offsets = explode(sequence(lit(0), "size", lit(block_size))).alias(
            "block"
        )
        num_partitions = (listing.agg(F.sum("size")).first()[0] or 0) // block_size
        return (
            listing.select("file_uri", "name", block_offsets)
            .repartition(
                max(num_partitions, self._spark.sparkContext.defaultParallelism)
            )
            .mapInArrow(
                read_blocks, "file_uri string, block long, place long, value binary"
            )
            .withColumn("value", col("value").cast("string"))
        )
