"""Write-once archive of lookup attempts, with one JSON Lines file per batch.

Lookups consume API quota, so responses are persisted before any further processing. File names
are derived from batch IDs and files are written atomically, so readers can check for and open a
batch's file directly without listing the archive.
"""

from collections.abc import Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col

from reeltally.sources.attempt_lines import serialize_attempt
from reeltally.sources.files import Folder
from reeltally.sources.task_files import SharedFolder, register_pickle_by_value

register_pickle_by_value(__name__)

_MAX_NAME_LENGTH = 200
_LINES_PER_CHUNK = 1000


class BatchArchive:
    """Archive of batches under ``root``, with reads falling back to a read-only ``base``."""

    def __init__(
        self, spark: SparkSession, root: str, base: "BatchArchive | None" = None
    ):
        self.folder = Folder(spark, root)
        self._folders = [
            SharedFolder(self.folder.qualified()),
            *(base._folders if base else []),
        ]

    def uri(self, batch_id: str) -> str:
        """Return the URI of a batch's file, whether or not it exists yet."""
        return self.folder.uri(_file_name(batch_id))

    def has(self, batch_id: str) -> bool:
        return _find_batch_folder(self._folders, batch_id) is not None

    def is_saved(self, batch_id_column: str) -> Column:
        """Return a boolean column indicating whether each batch ID exists in the archive."""
        folders = self._folders

        @arrow_udf("boolean")
        def is_saved(batch_ids: pa.Array) -> pa.Array:
            return pa.array(
                [
                    _find_batch_folder(folders, batch_id) is not None
                    for batch_id in batch_ids.to_pylist()
                ]
            )

        return is_saved(batch_id_column)

    def save(self, attempts_df: DataFrame) -> None:
        """Write one file of attempts per ``staged_batch_id``, skipping already archived batches."""
        folders = self._folders

        def write_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (row for chunk in chunks for row in chunk.to_pylist())
            for batch_id, batch in groupby(rows, itemgetter("staged_batch_id")):
                if _find_batch_folder(folders, batch_id) is None:
                    folders[0].create(
                        _file_name(batch_id), (row["line"] + b"\n" for row in batch)
                    )
            yield from ()

        (
            attempts_df.select(
                "staged_batch_id", serialize_attempt().cast("binary").alias("line")
            )
            .repartition("staged_batch_id")
            .sortWithinPartitions("staged_batch_id", "line")
            .mapInArrow(write_partition, "nothing boolean")
            .collect()
        )

    def lines(self, batches_df: DataFrame) -> DataFrame:
        """Read the given batches as (``staged_batch_id``, ``line``) rows, skipping missing ones."""
        folders = self._folders

        def iter_archived_lines(chunks: Iterator[pa.RecordBatch]) -> Iterator[dict]:
            for chunk in chunks:
                for batch_id in chunk["staged_batch_id"].to_pylist():
                    if folder := _find_batch_folder(folders, batch_id):
                        for line in folder.lines(_file_name(batch_id)):
                            yield {"staged_batch_id": batch_id, "line": line}

        def read_partition(
            chunks: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in batched(iter_archived_lines(chunks), _LINES_PER_CHUNK):
                yield pa.RecordBatch.from_pylist(list(rows))

        return (
            batches_df.select("staged_batch_id")
            .mapInArrow(read_partition, "staged_batch_id string, line binary")
            .withColumn("line", col("line").cast("string"))
        )


def _file_name(batch_id: str) -> str:
    name = quote(batch_id, safe="")
    if len(name) > _MAX_NAME_LENGTH:
        name = f"sha256={sha256(batch_id.encode()).hexdigest()}"
    return f"{name}.ndjson"


def _find_batch_folder(
    folders: list[SharedFolder], batch_id: str
) -> SharedFolder | None:
    return next(
        (folder for folder in folders if folder.has(_file_name(batch_id))), None
    )
