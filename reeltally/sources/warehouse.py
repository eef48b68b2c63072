"""A Parquet warehouse with atomic multi-table commits.

Overwriting a Parquet folder in place exposes partial data to readers and loses the table if the
job fails. Instead, a job writes to new folders and then commits a small manifest that lists the
current folders of every table::

    _commits/0000000007.json
    bronze_revenue/version=5f0c.../revenue_month=2024-01-01/part-....parquet

Nothing is overwritten or deleted, so a DataFrame always reflects the snapshot it was read from.
Only one job may write at a time.
"""

import copy
import json
import threading
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, spark_partition_id, to_date

from reeltally.functions.periods import DateRange
from reeltally.operators.keyed import upsert
from reeltally.session import configure, materialize
from reeltally.sources.files import Folder
from reeltally.sources.tables import Table

COMMITS = "_commits"

# A patch triggers compaction if it would produce over roughly this many times a rewrite's files.
_MOST_SCATTER = 8

# Old versions stay on disk, so file size matters more than the speed of Spark's default, Snappy.
_CODEC = "zstd"


@dataclass(frozen=True)
class Write:
    """A pending table write: the new ``rows``, plus any existing folders to ``keep``.

    Set ``few`` when the rows are few enough to sort and write in a single task. ``carried`` holds
    additional, already clustered rows of a partitioned table, which are written without a shuffle.
    """

    table: Table
    rows: DataFrame
    keep: Sequence[str] = ()
    few: bool = False
    carried: DataFrame | None = None


class Warehouse:
    """The tables under ``root``, as of the latest commit when this instance was created.

    A table that was never published here falls back to ``<root>/<name>.parquet``, then to the
    ``base`` warehouse, and is otherwise empty. The base is read-only, and ``inherit`` can restrict
    which tables are read from it.

    Commits record ``author``, usually a run ID. Threads sharing an instance must hold the ``turn``
    lock from their first read until they commit.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        base: "Warehouse | None" = None,
        inherit: Sequence[Table] | None = None,
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, root)
        self.base = base
        self.inherit = inherit
        self.author: str | None = None
        self.turn = threading.RLock()
        commits = [
            name for name in self.folder.children(COMMITS) if name.endswith(".json")
        ]
        manifest = (
            json.loads(self.folder.read_text(f"{COMMITS}/{commits[-1]}"))
            if commits
            else {}
        )
        self._sequence: int = manifest.get("sequence", 0)
        self._folders: dict[str, list[str]] = manifest.get("tables", {})
        self._set_aside: dict[str, list[str]] = {}
        self._authors: dict[str, str | None] = manifest.get("authors", {})

    @classmethod
    def existing(cls, spark: SparkSession, root: str) -> "Warehouse":
        """Open a warehouse that must exist, so a mistyped path is not read as empty tables."""
        warehouse = cls(spark, root)
        if not warehouse.folder.exists():
            raise FileNotFoundError(root)
        return warehouse

    @contextmanager
    def focused(self, table: Table, condition: Column) -> Iterator[None]:
        """Temporarily restrict the table to the rows matching ``condition``.

        The excluded rows are written once and retained by every commit, so a loop that repeatedly
        updates a small subset rewrites only that subset.
        """
        df = self.read(table)
        is_match = condition.eqNullSafe(True)
        excluded_folders = self._store(Write(table, df.filter(~is_match)))
        self._folders = self.draft(Write(table, df.filter(is_match)))._folders
        self._set_aside[table.name] = excluded_folders
        try:
            yield
        finally:
            self._folders[table.name] = self._set_aside.pop(table.name) + self.folders(
                table
            )

    def has(self, table: Table) -> bool:
        """Return whether the table exists, even if it is empty."""
        return (
            table.name in self._folders
            or self.folder.exists(f"{table.name}.parquet")
            or (self._inherits(table) and self.base.has(table))
        )

    def read(self, table: Table, date_range: DateRange | None = None) -> DataFrame:
        """Read a table with its declared schema. ``date_range`` filters a partitioned table."""
        if date_range and not table.partitioning:
            raise ValueError(f"{table.name} is not stored by date")
        if table.name in self._folders:
            df = self._scan(table, self._folders[table.name], date_range)
        elif self.folder.exists(unversioned_path := f"{table.name}.parquet"):
            df = self.spark.read.schema(table.ddl).parquet(
                self.folder.uri(unversioned_path)
            )
        elif self._inherits(table):
            return self.base.read(table, date_range)
        else:
            df = empty(self.spark, table)
        return (
            df.filter(date_range.contains(to_date(table.partitioning.source)))
            if date_range
            else df
        )

    def read_around(self, table: Table, affected_rows: DataFrame) -> DataFrame:
        """Read the partitions covering ``affected_rows``, or the whole table if unpublished."""
        return self._split(table, affected_rows)[0]

    def folders(self, table: Table) -> list[str]:
        """Return the table's published data folders, relative to ``<root>/<name>``."""
        return list(self._folders.get(table.name, ()))

    def appending(self, table: Table, df: DataFrame, few: bool = False) -> Write:
        """Build a write that appends rows without rewriting published files."""
        if table.name in self._folders:
            return Write(table, df, keep=self.folders(table), few=few)
        return Write(table, self.read(table).unionByName(df.select(table.columns)))

    def upserting(self, table: Table, df: DataFrame) -> Write:
        """Build a write that upserts rows on the table's key."""
        return Write(
            table, upsert(self.read(table), df.select(table.columns), table.key)
        )

    def editing(
        self,
        table: Table,
        affected_rows: DataFrame,
        transform: Callable[[DataFrame], DataFrame],
    ) -> Write:
        """Build a write that applies ``transform`` to the affected partitions only.

        ``affected_rows`` must include the partitioning source column. A partition is dropped if
        the transform returns no rows for it. If the table is not yet published, all of it is
        transformed and written.
        """
        df, unaffected_folders = self._split(table, affected_rows)
        return Write(table, transform(df), keep=unaffected_folders)

    def patching(
        self,
        table: Table,
        affected_rows: DataFrame,
        split: Callable[[DataFrame], tuple[DataFrame, DataFrame]],
        transform: Callable[[DataFrame], DataFrame],
    ) -> Write:
        """Build a write like ``editing``, optimized for changing few rows per partition.

        ``split`` separates the rows to transform from the rest, which are copied without a
        shuffle. Transformed rows are written to separate sorted files. Partitions that are
        fragmented, whether initially or after repeated patches, are compacted instead.
        """
        df, unaffected_folders = self._split(table, affected_rows)
        rows_to_update, unchanged_rows = split(df)
        updated_rows = transform(materialize(rows_to_update, "patched-rows"))
        if _needs_repartition(df, table):
            return Write(
                table, unchanged_rows.unionByName(updated_rows), keep=unaffected_folders
            )
        return Write(
            table, updated_rows, keep=unaffected_folders, carried=unchanged_rows
        )

    def publish(self, step: str, *writes: Write) -> None:
        """Execute the writes and commit them atomically."""
        self.commit(step, self.draft(*writes))

    def draft(self, *writes: Write) -> "Warehouse":
        """Execute the writes in parallel. Until committed, only the returned draft sees them."""
        draft = copy.copy(self)
        draft._folders = dict(self._folders)
        with ThreadPoolExecutor() as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(self._store), write)
                for write in writes
            ]
        for write, future in zip(writes, futures, strict=True):
            draft._folders[write.table.name] = [*write.keep, *future.result()]
        return draft

    def commit(self, step: str, draft: "Warehouse") -> None:
        """Commit a draft as the current snapshot.

        Raises ``FileExistsError`` if another commit was made after the draft's base snapshot.
        """
        sequence = draft._sequence + 1
        authors = self._authors | {step: self.author}
        tables = {
            name: self._set_aside.get(name, []) + folders
            for name, folders in draft._folders.items()
        }
        manifest = {
            "sequence": sequence,
            "step": step,
            "authors": authors,
            "tables": tables,
        }
        self.folder.create_text(
            f"{COMMITS}/{sequence:010d}.json", json.dumps(manifest, indent=1)
        )
        self._sequence, self._folders, self._authors = sequence, draft._folders, authors

    def last_author(self, step: str) -> str | None:
        """Return the author of a step's last commit, so a restarted run can skip finished steps."""
        return self._authors.get(step)

    def unused_folders(self) -> list[str]:
        """List the table version folders that the current snapshot does not reference.

        They are safe to delete once no job is writing and no reader is using an older commit.
        """
        unused = []
        for name, folders in sorted(self._folders.items()):
            referenced = {folder.partition("/")[0] for folder in folders}
            versions = [
                child for child in self.folder.children(name) if child not in referenced
            ]
            unused += [self.folder.uri(f"{name}/{version}") for version in versions]
        return unused

    def _inherits(self, table: Table) -> bool:
        return self.base is not None and (self.inherit is None or table in self.inherit)

    def _split(
        self, table: Table, affected_rows: DataFrame
    ) -> tuple[DataFrame, list[str]]:
        """Return the rows of the affected partitions and the folders of the unaffected ones."""
        if table.name not in self._folders:
            return self.read(table), []
        partitioning = table.partitioning
        # Safe to collect: there is at most one value per day or month.
        partition_values = (
            affected_rows.select(partitioning.value()).distinct().collect()
        )
        suffixes = tuple(
            f"/{partitioning.column}={value}" for (value,) in partition_values
        )
        affected = [
            folder for folder in self.folders(table) if folder.endswith(suffixes)
        ]
        unaffected = [
            folder for folder in self.folders(table) if not folder.endswith(suffixes)
        ]
        return self._scan(table, affected), unaffected

    def _scan(
        self, table: Table, folders: Sequence[str], date_range: DateRange | None = None
    ) -> DataFrame:
        if not folders:
            return empty(self.spark, table)
        base_path = self.folder.uri(table.name)
        paths = [f"{base_path}/{folder}" for folder in folders]
        if date_range is None:
            return self.spark.read.schema(table.ddl).parquet(*paths)
        partitioning = table.partitioning
        return (
            self.spark.read.schema(
                f"{table.ddl}, version string, {partitioning.column} date"
            )
            .option("basePath", base_path)
            .parquet(*paths)
            .filter(partitioning.overlaps(date_range))
            .drop("version", partitioning.column)
        )

    def _store(self, write: Write) -> list[str]:
        table = write.table
        partitioning = write.table.partitioning
        version = f"version={uuid.uuid4().hex}"
        target = f"{table.name}/{version}"
        df = _conform_to_schema(write.rows, table)
        if partitioning is None:
            if table.cluster_by:
                df = df.sortWithinPartitions(*table.cluster_by)
            df.write.parquet(self.folder.uri(target), compression=_CODEC)
            return [version]

        df = df.withColumn(partitioning.column, partitioning.value())
        # Range partitioning gives a partition's files disjoint key ranges, so a key lookup reads
        # one file. Including the table key lets a skewed cluster key be split across ranges.
        sort_columns = dict.fromkeys(
            [partitioning.column, *table.cluster_by, *table.key]
        )
        df = (
            df.coalesce(1)
            if write.few
            else _cluster_within_partitions(df, table).repartitionByRange(*sort_columns)
        )
        if write.carried is not None:
            unchanged_rows = _conform_to_schema(write.carried, table).withColumn(
                partitioning.column, partitioning.value()
            )
            df = df.unionByName(unchanged_rows)
        df = df.sortWithinPartitions(*sort_columns)
        df.write.partitionBy(partitioning.column).parquet(
            self.folder.uri(target), compression=_CODEC
        )
        entries = self.folder.children(target)
        return [
            f"{version}/{name}"
            for name in entries
            if name.startswith(f"{partitioning.column}=")
        ]


def empty(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema, which the optimizer can prune."""
    columns = (
        f"CAST(NULL AS {c.dataType.simpleString()}) AS {c.name}" for c in table.schema
    )
    return spark.sql(f"SELECT {', '.join(columns)} WHERE false")


def _cluster_within_partitions(df: DataFrame, table: Table) -> DataFrame:
    """Sort each partition by the first clustering column to improve shuffle compression."""
    if table.cluster_by in ((), table.key):
        return df
    # Spark eliminates a sort that is followed by another; observe() in between prevents that.
    return df.sortWithinPartitions(table.cluster_by[0]).observe("bunched", count("*"))


def _needs_repartition(df: DataFrame, table: Table) -> bool:
    """Return whether writing without a shuffle would produce too many files."""
    files = df.select(spark_partition_id(), table.partitioning.value()).distinct()
    count_exprs = ("count(*)", "count(DISTINCT task) + count(DISTINCT folder)")
    file_count, baseline_count = (
        files.toDF("task", "folder").selectExpr(*count_exprs).first()
    )
    return file_count > _MOST_SCATTER * baseline_count


def _conform_to_schema(df: DataFrame, table: Table) -> DataFrame:
    """Select and cast the declared columns. A null in a ``NOT NULL`` column fails the write."""
    columns = []
    for field in table.schema:
        expr = f"CAST({field.name} AS {field.dataType.simpleString()})"
        if not field.nullable:
            expr = f"coalesce({expr}, raise_error('{table.name}.{field.name} must not be null'))"
        columns.append(f"{expr} AS {field.name}")
    return df.selectExpr(*columns)
