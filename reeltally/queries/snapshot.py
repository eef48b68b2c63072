"""Helpers for opening a data directory, plus default query parameters."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from reeltally.operators.lookup import RecordedResponses
from reeltally.session import create_scratch_folder
from reeltally.settings import get_session_credential
from reeltally.sources.tables import LOOKUP_RESPONSES, Table
from reeltally.sources.warehouse import Warehouse

# As-of timestamp, run ID and dummy credential for the sample data. For other data, pass ``now``
# and ``run_id``, and set the credential in the session config.
AS_OF = datetime(2024, 1, 30, 12, tzinfo=UTC)
RUN_ID = "run_1"
SAMPLE_CREDENTIAL = "demo-key-0000"


def open_tables(spark: SparkSession, data_dir: str) -> Warehouse:
    """Open an existing data directory as a warehouse for reading."""
    return Warehouse.existing(spark, str(data_dir))


def read_tables(spark: SparkSession, data_dir: str, *tables: Table) -> list[DataFrame]:
    """Read the given tables from a data directory, all at the same commit."""
    warehouse = open_tables(spark, data_dir)
    return [warehouse.read(table) for table in tables]


def create_working_copy(
    spark: SparkSession, data_dir: str, only: Sequence[Table] | None = None
) -> Warehouse:
    """Create a zero-copy clone of the warehouse, optionally limited to the tables in ``only``."""
    root = create_scratch_folder(spark, "warehouse").root
    return Warehouse(spark, root, base=open_tables(spark, data_dir), inherit=only)


def credential(spark: SparkSession) -> str:
    """Return the credential to redact from stored text."""
    return get_session_credential(spark, SAMPLE_CREDENTIAL)


def load_recorded_service(warehouse: Warehouse) -> RecordedResponses:
    """Return a metadata service that replays the responses recorded in ``lookup_responses``."""
    return RecordedResponses(
        warehouse.read(LOOKUP_RESPONSES), credential(warehouse.spark)
    )
