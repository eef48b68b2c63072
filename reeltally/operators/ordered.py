"""Window functions that scale to groups of any size, up to the whole table.

A standard window processes each group in a single task. Here the rows are range-partitioned by
the sort order into slices. Windows run within each slice, and a small table of per-slice
aggregates supplies the values needed across slice boundaries.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    lag,
    last,
    lead,
    lit,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from reeltally.functions.measures import MONEY, exact_add
from reeltally.session import checkpoint

# Up to this rank limit, Spark prunes each task's rows before the window shuffle.
_WINDOW_GROUP_LIMIT_THRESHOLD = 1000


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    totals: Mapping[str, Column],
    group: Sequence[str] = (),
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each entry in ``totals``.

    ``order_by`` must be unique within a group. The running total of ``lit(1)`` is the row number.
    """
    slices = _Slices.cut(df, group, order_by)
    preceding_slices = slices.across.rowsBetween(Window.unboundedPreceding, -1)
    running_window = slices.within.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_offsets = slices.with_edges(
        {
            name: F.sum(F.sum(value)).over(preceding_slices)
            for name, value in totals.items()
        }
    )
    return with_offsets.withColumns(
        {
            name: _add_partial_sums(
                col(f"_edge.{name}"), F.sum(value).over(running_window), with_offsets
            )
            for name, value in totals.items()
        }
    ).drop("_slice", "_edge")


def forward_fill(
    df: DataFrame, order_by: Sequence[Column | str], values: Mapping[str, Column]
) -> DataFrame:
    """Add the last non-null value of each of ``values``, up to and including the current row."""
    slices = _Slices.cut(df, (), order_by)
    preceding_slices = slices.across.rowsBetween(Window.unboundedPreceding, -1)
    running_window = slices.within.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )

    def last_non_null(value: Column) -> Column:
        return max_by(value, when(value.isNotNull(), struct(*order_by)))

    with_boundaries = slices.with_edges(
        {
            name: last(last_non_null(value), ignorenulls=True).over(preceding_slices)
            for name, value in values.items()
        }
    )
    return with_boundaries.withColumns(
        {
            name: coalesce(
                last(value, ignorenulls=True).over(running_window), f"_edge.{name}"
            )
            for name, value in values.items()
        }
    ).drop("_slice", "_edge")


def top_per_group(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_col``."""
    if n < 1:
        raise ValueError(f"A ranking needs at least one place, not {n}")
    if n > _WINDOW_GROUP_LIMIT_THRESHOLD:
        ranked = running_totals(df, order_by, {rank_col: lit(1)}, group)
    else:
        window = Window.partitionBy(*group).orderBy(*order_by)
        ranked = df.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) <= n).withColumn(
        rank_col, col(rank_col).cast("bigint")
    )


def build_change_history(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    tracked_cols: Sequence[str],
    derive: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Collapse each key's consecutive rows with equal ``tracked_cols`` into SCD Type 2 versions.

    The first ``order_by`` column is the timestamp. Each numbered version is valid from its first
    row's timestamp until the next version starts, and the last is open-ended. If the tracked
    columns are expensive to compute, pass a row-wise transform as ``derive``: it runs once, after
    repartitioning.
    """
    slices = _Slices.cut(df, key, order_by, derive)
    state = struct(*tracked_cols)
    sort_key = struct(*order_by)
    time_col = order_by[0]

    previous_state = coalesce(lag(state).over(slices.within), "_edge.state")
    version_starts = (
        slices.with_edges({"state": lag(max_by(state, sort_key)).over(slices.across)})
        .withColumn("_changed", ~state.eqNullSafe(previous_state))
        .filter("_changed")
        .drop("_edge", "_changed")
    )

    preceding_slices = slices.across.rowsBetween(Window.unboundedPreceding, -1)
    versions = replace(slices, rows=checkpoint(version_starts)).with_edges(
        {
            "versions": F.sum(count("*")).over(preceding_slices),
            "next_start": lead(F.min(time_col)).over(slices.across),
        }
    )
    version_number = coalesce("_edge.versions", lit(0)) + row_number().over(
        slices.within
    )
    return versions.select(
        *key,
        version_number.alias("version_number"),
        col(time_col).alias("valid_from"),
        coalesce(lead(time_col).over(slices.within), "_edge.next_start").alias(
            "valid_to"
        ),
        *tracked_cols,
    )


@dataclass(frozen=True)
class _Slices:
    rows: DataFrame
    group: Sequence[str]
    within: WindowSpec
    across: WindowSpec

    @classmethod
    def cut(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order_by: Sequence[Column | str],
        derive: Callable[[DataFrame], DataFrame] | None = None,
    ) -> "_Slices":
        """Range-partition ``df`` and store the partition id in ``_slice``.

        Range boundaries are sampled, so the result is checkpointed to keep them stable.
        """
        partitioned = df.repartitionByRange(*group, *order_by)
        if derive:
            partitioned = derive(partitioned)
        return cls(
            checkpoint(partitioned.withColumn("_slice", spark_partition_id())),
            group,
            within=Window.partitionBy(*group, "_slice").orderBy(*order_by),
            across=Window.partitionBy(*group).orderBy("_slice"),
        )

    def with_edges(self, exprs: Mapping[str, Column]) -> DataFrame:
        """Add an ``_edge`` struct of ``exprs``, each a window over a group's per-slice aggregates.

        The struct is null for a group contained in one slice. Only a slice's first and last
        groups can span other slices, so the broadcast has at most two rows per slice.
        """
        slice_key = [*self.group, "_slice"]
        boundaries = (
            self.rows.groupBy(*slice_key)
            .agg(
                struct(*(expr.alias(name) for name, expr in exprs.items())).alias(
                    "_edge"
                ),
                count("_slice").over(Window.partitionBy(*self.group)).alias("_pieces"),
            )
            .filter("_pieces > 1")
            .drop("_pieces")
        )
        return self.rows.join(broadcast(boundaries), slice_key, "left")


def _add_partial_sums(offset: Column, local_sum: Column, df: DataFrame) -> Column:
    """Add two partial sums, preserving the decimal scale of monetary amounts."""
    parts = coalesce(offset, lit(0)), coalesce(local_sum, lit(0))
    return (
        exact_add(*parts)
        if df.select(offset).dtypes[0][1] == MONEY
        else parts[0] + parts[1]
    )
