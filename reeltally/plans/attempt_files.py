"""Jobs that process externally saved batch files stored in ``attempt_files``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from reeltally.operators import batches
from reeltally.operators.keyed import stack
from reeltally.session import materialize, temporary_scratch
from reeltally.sources import attempt_lines, tables
from reeltally.sources.warehouse import Warehouse, Write

LOADED_ATTEMPT_FILES = tables.Table(
    "staging.attempt_files",
    f"file_uri string NOT NULL, {tables.ATTEMPT.ddl}, loaded_at timestamp, source_uri string",
)


def parse_attempt_files(files: DataFrame) -> DataFrame:
    """Parse each non-blank line into typed columns, recording any parse error in ``fault``."""
    return attempt_lines.parse_lines(attempt_lines.split_lines(files))


@temporary_scratch()
def load_attempt_files(warehouse: Warehouse) -> None:
    """Overwrite the staging table with lines from readable files and report unreadable files."""
    files = warehouse.read(tables.ATTEMPT_FILES)
    parsed = materialize(parse_attempt_files(files), "file-lines")
    null_load_metadata = {"loaded_at": lit(None), "source_uri": lit(None)}
    warehouse.publish(
        "load_attempt_files",
        Write(
            LOADED_ATTEMPT_FILES,
            attempt_lines.filter_readable_lines(parsed).withColumns(null_load_metadata),
        ),
        Write(
            tables.UNREADABLE_ATTEMPT_FILES,
            attempt_lines.validate_files(files, parsed).filter("NOT readable"),
        ),
    )


def record_file_usage(warehouse: Warehouse) -> None:
    """Mark unloaded batches with a readable file as ready and record their request usage."""
    files = warehouse.read(tables.ATTEMPT_FILES)
    usage = (
        stack(files.select("file_uri"), parse_attempt_files(files))
        .groupBy("file_uri")
        .agg(*batches.usage_measures(), count("fault").alias("faults"))
        .filter("faults = 0")
    )
    ledger = batches.mark_ready(
        warehouse.read(tables.FETCH_BATCHES), usage, on="file_uri"
    )
    warehouse.publish("record_usage", Write(tables.FETCH_BATCHES, ledger))
