"""Shared streaming utilities: file sources and a ``foreachBatch`` warehouse sink.

Spark replays the last micro-batch after a restart. Every job in this package writes idempotently,
which gives exactly-once semantics. None of them uses a watermark, because records may arrive
arbitrarily late and must still be processed.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery

from reeltally.session import configure, materialize, temporary_scratch
from reeltally.sources.commit_feed import WEIGHT, read_committed_changes
from reeltally.sources.tables import Table
from reeltally.sources.warehouse import COMMITS, Warehouse


def stream_table(
    warehouse: Warehouse, table: Table, files_per_trigger: int | None = None
) -> DataFrame:
    """Read a table as a streaming DataFrame.

    The source is usually ``<table>.parquet``, a directory that another system adds files to. Tables
    published by the batch jobs are read as a change feed of commits, with a ``change_weight`` of 1
    for added rows and -1 for removed rows.
    """
    reader = warehouse.spark.readStream.schema(table.ddl)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    is_plain_parquet = warehouse.folder.exists(
        f"{table.name}.parquet"
    ) and not warehouse.folders(table)
    if warehouse.folder.exists(COMMITS) and not is_plain_parquet:
        return read_committed_changes(reader, warehouse, table)
    # The braces make the path a glob, so it can be a file, a directory or not exist yet.
    return reader.parquet(warehouse.folder.uri(f"{{{table.name}.parquet}}"))


def change_weight(stream: DataFrame) -> Column:
    """Return each row's aggregation weight: -1 for a retraction, otherwise 1."""
    return col(WEIGHT) if WEIGHT in stream.columns else lit(1).alias(WEIGHT)


def stream_text_files(spark: SparkSession, path: str, table: Table) -> DataFrame:
    """Stream whole text files from a directory as ``revenue_files`` or ``attempt_files`` rows.

    Each file must have a previously unused name and fit in a single task's memory.
    """
    files = configure(spark).readStream.text(path, wholetext=True)
    with_metadata = files.select(
        "_metadata.file_path", "_metadata.file_modification_time", "value"
    )
    return with_metadata.toDF(*table.columns)


def start(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[DataFrame], object],
    every: str | None = None,
    condense: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> StreamingQuery:
    """Start a query that reduces each micro-batch with ``condense``, then calls ``write_batch``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
    available data and stops. Checkpoints are stored in the warehouse under ``name``. Writes are
    serialized across queries that share a ``Warehouse`` instance.
    """

    @temporary_scratch()
    def process_batch(batch: DataFrame, _: int) -> None:
        reduced_batch = materialize(
            condense(_get_net_upserts(batch)), name, warehouse.spark
        )
        with warehouse.turn:
            write_batch(reduced_batch)

    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", warehouse.folder.uri(f"_streams/{name}"))
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .foreachBatch(process_batch)
        .start()
    )


def _get_net_upserts(batch: DataFrame) -> DataFrame:
    """Return a micro-batch's inserted and updated rows. Rows rewritten unchanged net to zero."""
    if WEIGHT not in batch.columns:
        return batch
    net_changes = batch.groupBy(batch.drop(WEIGHT).columns).agg(
        F.sum(WEIGHT).alias(WEIGHT)
    )
    return net_changes.filter(col(WEIGHT) > 0).drop(WEIGHT)
