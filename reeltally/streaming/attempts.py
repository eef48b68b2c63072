"""Streaming jobs that maintain the attempt log and the latest movie metadata."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull
from pyspark.sql.streaming import StreamingQuery

from reeltally.operators import marts
from reeltally.operators.batches import get_unlogged_attempts
from reeltally.operators.keyed import last_per_key
from reeltally.plans.attempt_files import parse_attempt_files
from reeltally.sources import attempt_lines, tables
from reeltally.sources.warehouse import Warehouse
from reeltally.streaming.runner import start

# The silver_movies schema, plus the columns needed to order rows by recency.
LATEST_METADATA = tables.Table(
    "latest_movie_metadata",
    f"{tables.SILVER_MOVIES.ddl}, requested_at timestamp, loaded_at timestamp, attempt_id string",
    key=("source_movie_id",),
)


def start_attempt_log(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append new attempts from each incoming batch file to the attempt log.

    Attempts are deduplicated by ID, preferring the row already logged, then the earliest file,
    then the earliest line. Corrupt files are skipped and recorded in ``unreadable_attempt_files``.
    """

    def write_batch(lines: DataFrame) -> None:
        attempts = attempt_lines.filter_readable_lines(lines).withColumnsRenamed(
            {"saved_at": "loaded_at", "file_uri": "source_uri"}
        )
        new_attempts = get_unlogged_attempts(
            attempts,
            warehouse.read(tables.ATTEMPT_LOG),
            ["loaded_at", "source_uri", "line_number"],
        )
        corrupt_lines = lines.filter(isnotnull("fault"))
        unreadable_files = attempt_lines.validate_files(corrupt_lines, lines).filter(
            "NOT readable"
        )
        warehouse.publish(
            "log_attempts",
            warehouse.appending(tables.ATTEMPT_LOG, new_attempts),
            warehouse.upserting(tables.UNREADABLE_ATTEMPT_FILES, unreadable_files),
        )

    return start(
        parse_attempt_files(files), warehouse, "attempt_log", write_batch, every
    )


def start_latest_metadata(
    warehouse: Warehouse, log: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Upsert metadata from each movie's latest successful attempt, regardless of arrival order."""

    def get_latest_records(df: DataFrame) -> DataFrame:
        return last_per_key(df, LATEST_METADATA.key, marts.RECENCY_ORDER)

    def write_batch(updates: DataFrame) -> None:
        existing = warehouse.read(LATEST_METADATA).join(
            updates, "source_movie_id", "left_semi"
        )
        latest = get_latest_records(existing.unionByName(updates))
        warehouse.publish(
            "update_metadata", warehouse.upserting(LATEST_METADATA, latest)
        )

    return start(
        marts.filter_successful_attempts(log),
        warehouse,
        "latest_metadata",
        write_batch,
        every,
        condense=lambda attempts: marts.parse_movie_metadata(
            get_latest_records(attempts)
        ),
    )
