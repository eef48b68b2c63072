"""Table definitions: schemas, keys, partitioning and clustering."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from reeltally.functions.periods import DateRange, period_start
from reeltally.settings import validate_run_id


@dataclass(frozen=True)
class Partitioning:
    """Daily or monthly partitioning on the ``source`` column, in ``column=<date>`` folders."""

    column: str
    source: str
    grain: str

    def value(self) -> Column:
        """Return the expression for a row's partition value."""
        return period_start(self.source, self.grain)

    def overlaps(self, date_range: DateRange) -> Column:
        """Return a partition filter for the range. Filtering on ``source`` prunes no partitions."""
        if date_range.start and self.grain == "month":
            date_range = DateRange(date_range.start.replace(day=1), date_range.end)
        return date_range.contains(col(self.column))


@dataclass(frozen=True)
class Table:
    """A table definition. ``NOT NULL`` constraints are enforced on every write."""

    name: str
    ddl: str
    key: tuple[str, ...] = ()
    partitioning: Partitioning | None = None
    cluster_by: tuple[str, ...] = ()

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


BY_REVENUE_MONTH = Partitioning("revenue_month", "revenue_date", "month")
BY_LOAD_DAY = Partitioning("load_day", "loaded_at", "day")

RAW_REVENUE_FIELDS = (
    "id",
    "revenue_date",
    "title",
    "revenue",
    "theaters",
    "distributor",
)
RAW_REVENUE_DDL = ", ".join(f"{name} string" for name in RAW_REVENUE_FIELDS)

ATTEMPT = Table(
    "attempt",
    """attempt_id string NOT NULL, batch_id string NOT NULL, run_id string NOT NULL,
    source_movie_id bigint NOT NULL, requested_title string, requested_year bigint,
    requested_at timestamp, http_status bigint, error_message string, payload string,
    outcome string, is_final boolean""",
)

# Landing and staging tables.

REVENUE_FILES = Table(
    "revenue_files",
    "file_uri string NOT NULL, uploaded_at timestamp NOT NULL, file_text string NOT NULL",
    key=("file_uri",),
)
REVENUE_DELIVERIES = Table(
    "revenue_deliveries",
    "run_id string NOT NULL, source_file string NOT NULL, delivered_at timestamp NOT NULL",
    key=("run_id",),
)
REVENUE_STAGING = Table("revenue_staging", f"run_id string NOT NULL, {RAW_REVENUE_DDL}")
LOOKUP_RESPONSES = Table(
    "lookup_responses",
    """title string NOT NULL, requested_year bigint NOT NULL, http_status bigint,
    response_text string""",
)
ATTEMPT_FILES = Table(
    "attempt_files",
    "file_uri string NOT NULL, saved_at timestamp NOT NULL, file_text string NOT NULL",
    key=("file_uri",),
)
STAGED_ATTEMPTS = Table(
    "staged_attempts", f"staged_batch_id string NOT NULL, {ATTEMPT.ddl}"
)

# Bronze (raw) layer.

BRONZE_REVENUE = Table(
    "bronze_revenue",
    """id string NOT NULL, source_movie_id bigint, revenue_date date NOT NULL,
    title string NOT NULL, revenue decimal(38,9) NOT NULL, theaters bigint, distributor string,
    loaded_at timestamp NOT NULL, updated_at timestamp NOT NULL, run_id string,
    source_file string""",
    key=("id",),
    partitioning=BY_REVENUE_MONTH,
    cluster_by=("id",),
)
ATTEMPT_LOG = Table(
    "attempt_log",
    f"{ATTEMPT.ddl}, loaded_at timestamp NOT NULL, source_uri string",
    key=("attempt_id",),
    partitioning=BY_LOAD_DAY,
    cluster_by=("source_movie_id", "attempt_id"),
)

# Job state: lookup queue, batch ledger and run audit log.

MOVIE_CONTROL = Table(
    "movie_control",
    """source_movie_id bigint NOT NULL, source_title string NOT NULL,
    first_revenue_date date NOT NULL, first_distributor string,
    estimated_release_year bigint NOT NULL, last_requested_year bigint, matched_imdb_id string,
    status string, attempt_count bigint NOT NULL, last_attempt_at timestamp,
    last_success_at timestamp, http_status bigint, last_error string, next_retry_at timestamp,
    last_attempt_id string, active_batch_id string, claimed_at timestamp""",
    key=("source_movie_id",),
    cluster_by=("status",),
)
FETCH_BATCHES = Table(
    "fetch_batches",
    """batch_id string NOT NULL, run_id string NOT NULL, file_uri string, file_name string,
    status string NOT NULL, requests_used bigint NOT NULL, reserved_requests bigint NOT NULL,
    stop_requested boolean NOT NULL, created_at timestamp NOT NULL, loaded_at timestamp,
    load_job_id string, last_error string, error_stage string""",
    key=("batch_id",),
)
INGEST_RUNS = Table(
    "ingest_runs",
    """run_id string NOT NULL, source_table string, status string NOT NULL,
    started_at timestamp NOT NULL, finished_at timestamp, last_error string""",
    key=("run_id",),
)

# Per-title summaries as of the last registration, and the deltas from subsequent merges.

TITLE_SUMMARIES = Table(
    "title_summaries",
    """source_movie_id bigint NOT NULL, source_title string NOT NULL,
    first_revenue_date date NOT NULL, first_distributor string, first_id string NOT NULL,
    row_count bigint NOT NULL, months array<date> NOT NULL""",
    key=("source_title",),
)
UNREGISTERED_MOVES = Table(
    "unregistered_moves",
    """title string NOT NULL, revenue_date date NOT NULL, id string NOT NULL, distributor string,
    weight bigint NOT NULL""",
)

# Audit and data quality tables.

DELIVERY_LOG = Table(
    "delivery_log",
    """delivery_id string NOT NULL, delivered_at timestamp NOT NULL, run_id string NOT NULL,
    source_file string NOT NULL, row_count bigint, invalid_rows bigint, error string""",
    key=("delivery_id", "delivered_at"),
)
REVENUE_QUARANTINE = Table(
    "revenue_quarantine",
    f"run_id string NOT NULL, source_file string, {RAW_REVENUE_DDL}, reason string NOT NULL",
)
KEY_COLLISIONS = Table(
    "key_collisions",
    "movie_key bigint NOT NULL, identity_count bigint, first_title string, last_title string",
    key=("movie_key",),
)
MOVIE_REGISTRATIONS = Table(
    "movie_registrations",
    "source_movie_id bigint NOT NULL, registered_by string NOT NULL",
    key=("source_movie_id",),
)
BATCH_MEMBERS = Table(
    "batch_members",
    "batch_id string NOT NULL, run_id string NOT NULL, source_movie_id bigint NOT NULL",
    key=("batch_id", "source_movie_id"),
)
MOVIE_KEY_MAP = Table(
    "movie_key_map",
    "old_movie_id bigint NOT NULL, current_movie_id bigint NOT NULL",
    key=("old_movie_id",),
)
UNREADABLE_ATTEMPT_FILES = Table(
    "unreadable_attempt_files",
    """file_uri string NOT NULL, line_count bigint, malformed_lines bigint,
    incomplete_lines bigint, first_bad_line bigint""",
    key=("file_uri",),
)
BATCH_PROBLEMS = Table(
    "batch_problems",
    "batch_id string NOT NULL, problem string NOT NULL, detail string, found_at timestamp",
    key=("batch_id",),
)

# Silver (cleaned) layer and star schema.

SILVER_REVENUE = Table(
    "silver_revenue",
    """revenue_id string, source_movie_id bigint, revenue_date date NOT NULL, source_title string,
    revenue decimal(38,9), theaters bigint, distributor string""",
    key=("revenue_id",),
    partitioning=BY_REVENUE_MONTH,
    cluster_by=("source_movie_id",),
)
SILVER_MOVIES = Table(
    "silver_movies",
    """source_movie_id bigint, source_title string, imdb_id string, omdb_title string,
    release_year bigint, genres string, director string, country string,
    imdb_rating decimal(38,9), imdb_votes bigint, omdb_fetched_at timestamp""",
    key=("source_movie_id",),
)
SOURCE_TITLES = Table(
    "source_titles",
    "movie_key bigint, source_title string, row_count bigint",
    key=("movie_key",),
)
DIM_MOVIE = Table(
    "dim_movie",
    """movie_key bigint, source_title string, movie_title string, imdb_id string,
    release_year bigint, genres string, director string, country string,
    imdb_rating decimal(38,9), imdb_votes bigint""",
    key=("movie_key",),
)
DIM_DISTRIBUTOR = Table(
    "dim_distributor",
    "distributor_key bigint, distributor_name string",
    key=("distributor_key",),
)
FACT_DAILY_REVENUE = Table(
    "fact_daily_revenue",
    """revenue_id string, movie_key bigint, distributor_key bigint, revenue_date date NOT NULL,
    revenue decimal(38,9), theaters bigint""",
    key=("revenue_id",),
    partitioning=BY_REVENUE_MONTH,
    cluster_by=("movie_key", "distributor_key"),
)

STAGING_PREFIX = "staging.revenue_"


def staged_records(run_id: str) -> Table:
    """Return the staging table for a run's CSV records, stored as strings."""
    return Table(
        STAGING_PREFIX + validate_run_id(run_id),
        f"file_uri string NOT NULL, {RAW_REVENUE_DDL}",
    )


def staged_files(run_id: str) -> Table:
    """Return the staging table that lists a run's input files and whether each was readable."""
    return Table(
        "staging.files_" + validate_run_id(run_id),
        "file_uri string NOT NULL, uploaded_at timestamp NOT NULL, readable boolean NOT NULL",
    )
