"""Build the silver tables and the star schema, and expose the reports based on them."""

from pyspark.sql import DataFrame

from reeltally.functions.periods import DateRange
from reeltally.operators import marts, quality
from reeltally.sources.tables import (
    ATTEMPT_LOG,
    BRONZE_REVENUE,
    DIM_DISTRIBUTOR,
    DIM_MOVIE,
    FACT_DAILY_REVENUE,
    SILVER_MOVIES,
    SILVER_REVENUE,
    SOURCE_TITLES,
    Table,
)
from reeltally.sources.warehouse import Warehouse, Write, empty

# Maps each mart table to its transformation and source table.
MART_DEFINITIONS = {
    SILVER_REVENUE: (marts.clean_revenue, BRONZE_REVENUE),
    SILVER_MOVIES: (marts.current_metadata, ATTEMPT_LOG),
    FACT_DAILY_REVENUE: (marts.revenue_fact, SILVER_REVENUE),
    DIM_DISTRIBUTOR: (marts.distributor_dimension, SILVER_REVENUE),
    SOURCE_TITLES: (marts.source_titles, SILVER_REVENUE),
    DIM_MOVIE: (marts.movie_dimension, SILVER_MOVIES),
}

REPORTS = (
    "report_movie_revenue",
    "report_data_quality_daily",
    "report_data_quality_summary",
)


class Marts:
    """The mart tables and reports of a warehouse, as lazy DataFrames.

    ``marts[table]`` reads a table if it has been built and otherwise derives it from the raw
    tables. ``dates`` filters revenue and prunes month partitions, which a filter on the result
    cannot do. Dimensions and titles are not filtered by date.
    """

    def __init__(self, warehouse: Warehouse, dates: DateRange | None = None):
        self.warehouse = warehouse
        self.dates = dates
        self.all_dates = Marts(warehouse) if dates else self
        self._opened: dict[Table, DataFrame] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        if self.dates and not table.partitioning:
            return self.all_dates[table]
        if table not in self._opened:
            is_stored = table not in MART_DEFINITIONS or self.warehouse.has(table)
            df = (
                self.warehouse.read(table, self.dates)
                if is_stored
                else self.derive(table)
            )
            self._opened[table] = df
        return self._opened[table]

    def derive(self, table: Table) -> DataFrame:
        """Compute a mart table from its source, ignoring any stored version of the mart."""
        transform, source = MART_DEFINITIONS[table]
        return transform(self[source])

    def matched_movies(self) -> DataFrame:
        """Return the ``source_movie_id`` of movies with metadata. May contain duplicates."""
        if self.warehouse.has(SILVER_MOVIES):
            return self[SILVER_MOVIES].select("source_movie_id")
        return marts.filter_successful_attempts(self[ATTEMPT_LOG]).select(
            "source_movie_id"
        )

    def report_movie_revenue(self) -> DataFrame:
        """Return every revenue record joined to its movie and distributor."""
        return marts.build_revenue_report(
            self[FACT_DAILY_REVENUE],
            self[DIM_MOVIE],
            self[DIM_DISTRIBUTOR],
            self[SOURCE_TITLES],
        )

    def report_data_quality_daily(self) -> DataFrame:
        """Return data quality metrics for each revenue date."""
        return quality.daily_quality(self[SILVER_REVENUE], self.matched_movies())

    def report_data_quality_summary(self) -> DataFrame:
        """Return a single-row reconciliation of the warehouse layers."""
        layers = (
            BRONZE_REVENUE,
            SILVER_REVENUE,
            FACT_DAILY_REVENUE,
            DIM_MOVIE,
            DIM_DISTRIBUTOR,
        )
        return quality.reconcile_layers(*(self[table] for table in layers))

    def register_views(self, *reports: str) -> None:
        """Register the named reports as temporary views, defaulting to all reports."""
        for name in reports or REPORTS:
            getattr(self, name)().createOrReplaceTempView(name)


def build_mart_write(warehouse: Warehouse, table: Table) -> Write:
    """Build a write that fully refreshes one mart table from its source table.

    Silver revenue is already laid out by month and movie, so the fact table needs no shuffle.
    """
    df = Marts(warehouse).derive(table)
    if table == FACT_DAILY_REVENUE and warehouse.folders(SILVER_REVENUE):
        return Write(table, empty(warehouse.spark, table), carried=df)
    return Write(table, df)


def build_marts(warehouse: Warehouse) -> Marts:
    """Rebuild all mart tables in one commit and register the reports as views.

    The star schema is built from the newly written silver tables, so the raw tables are read once.
    """
    silver_tables = [
        table
        for table, (_, source) in MART_DEFINITIONS.items()
        if source not in MART_DEFINITIONS
    ]
    star_tables = [table for table in MART_DEFINITIONS if table not in silver_tables]
    draft = warehouse
    for layer in (silver_tables, star_tables):
        draft = draft.draft(*[build_mart_write(draft, table) for table in layer])
    warehouse.commit("build_marts", draft)
    built_marts = Marts(warehouse)
    built_marts.register_views()
    return built_marts
