"""Change data feed that streams the rows added to and removed from a table by each commit.

The stream reads the commit log, so it never sees uncommitted writes and keeps no per-row
state.
"""

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader

from reeltally.sources.tables import Table
from reeltally.sources.task_files import SharedFolder, register_pickle_by_value
from reeltally.sources.warehouse import COMMITS, Warehouse

register_pickle_by_value(__name__)

# 1 for a row added by a commit; -1 for a deleted row or the old version of a rewritten row.
WEIGHT = "_weight"


def read_committed_changes(
    reader: DataStreamReader, warehouse: Warehouse, table: Table
) -> DataFrame:
    """Stream the table's changed rows with a ``WEIGHT``. Commits never span micro-batches."""
    root = SharedFolder(warehouse.folder.qualified())
    table_name = table.name
    schema = table.schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def list_changed_files(
        chunks: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for sequence in (
            seq for chunk in chunks for seq in chunk["sequence"].to_pylist()
        ):
            old_folders, new_folders = (
                _get_folders_at_commit(root, table_name, seq)
                for seq in (sequence - 1, sequence)
            )
            for folder in sorted(old_folders ^ new_folders):
                file_names = (file.base_name for file in root.files(folder))
                paths = [
                    f"{folder}/{name}"
                    for name in file_names
                    if name.endswith(".parquet")
                ]
                if paths:
                    weights = [1 if folder in new_folders else -1] * len(paths)
                    yield pa.record_batch({"file": paths, "weight": weights})

    def read_changed_rows(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for change in (row for chunk in chunks for row in chunk.to_pylist()):
            with root.open(change["file"]) as stream:
                parquet_file = pq.ParquetFile(stream, coerce_int96_timestamp_unit="us")
                for batch in parquet_file.iter_batches(
                    4096, columns=arrow_schema.names
                ):
                    weights = pa.repeat(change["weight"], len(batch))
                    yield batch.cast(arrow_schema).append_column(WEIGHT, weights)

    return (
        reader.schema("sequence long")
        .json(warehouse.folder.uri(COMMITS), multiLine=True, pathGlobFilter="*.json")
        .mapInArrow(list_changed_files, "file string, weight long")
        .repartition("file")
        .mapInArrow(read_changed_rows, schema.add(WEIGHT, "long"))
    )


def _get_folders_at_commit(
    root: SharedFolder, table_name: str, sequence: int
) -> set[str]:
    if sequence == 0:
        return set()
    with root.open(f"{COMMITS}/{sequence:010d}.json") as commit:
        return {
            f"{table_name}/{folder}"
            for folder in json.load(commit)["tables"].get(table_name, [])
        }
