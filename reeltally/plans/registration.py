"""Movie registration: assign movie keys to revenue rows and enqueue new movies for lookup.

Only the first registration scans the full revenue table. It stores a summary per title, which
later registrations update incrementally from merge deltas. They read a month partition only to
update its keys, or to recompute a title's earliest record after that record has changed.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import batched

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import bit_or, col, get, lit

from reeltally.operators import identities, revenue_merge, title_summaries
from reeltally.operators.deliveries import check_deliveries
from reeltally.operators.keyed import join_sparse, join_skewed, split_by_keys, stack
from reeltally.plans.ingest import Deliveries, Merge
from reeltally.session import materialize, temporary_scratch
from reeltally.sources import tables
from reeltally.sources.warehouse import Warehouse, Write, empty

logger = logging.getLogger(__name__)


@temporary_scratch()
def register_movies(warehouse: Warehouse, from_scratch: bool = False) -> bool:
    """Atomically assign movie keys to all revenue rows and enqueue new movies.

    If two identities share a key, skip both steps, report the keys in ``key_collisions`` and
    return False. Use ``from_scratch`` after manually editing the revenue table or the queue.
    """
    backlog = _Backlog.of(warehouse, from_scratch)
    if not _find_key_collisions(warehouse, backlog.current).isEmpty():
        warehouse.publish(
            "refuse_keys",
            _build_collision_report_write(warehouse, backlog.current, refused=True),
        )
        return False
    warehouse.publish(
        "register",
        *backlog.settling(),
        _build_enqueue_write(warehouse, backlog.current),
        _build_collision_report_write(warehouse, backlog.current, refused=False),
    )
    return True


@temporary_scratch()
def merge_and_register_each(warehouse: Warehouse, deliveries: Deliveries) -> None:
    """Merge deliveries in order, registering movies after each accepted one.

    A title can therefore get several successive keys; ``movie_registrations`` records which
    delivery introduced each. Dozens of deliveries are batched into one pass and one commit.
    """
    pending = deliveries.unmerged(warehouse)
    verdicts = materialize(
        check_deliveries(pending.manifest, pending.records), "verdicts"
    )
    validated = replace(pending, manifest=verdicts)
    ordered = verdicts.orderBy(*revenue_merge.DELIVERY_ORDER).select(
        "delivery_id", "error"
    )
    for group in batched(ordered.toLocalIterator(), identities.MAX_TRACKED_DELIVERIES):
        _merge_and_register(warehouse, validated, group)


def compute_current_identities(warehouse: Warehouse) -> DataFrame:
    """Compute and materialize the identity and key of every title in the revenue table."""
    revenue = warehouse.read(tables.BRONZE_REVENUE)
    return materialize(identities.build_movie_identities(revenue), "identities")


def build_rekey_write(warehouse: Warehouse, current_identities: DataFrame) -> Write:
    """Build a write that assigns current movie keys in the revenue partitions with stale keys."""
    stale_months = identities.find_stale_key_months(
        warehouse.read(tables.BRONZE_REVENUE), current_identities
    )
    return warehouse.patching(
        tables.BRONZE_REVENUE,
        stale_months,
        lambda existing: identities.split_by_stale_keys(existing, current_identities),
        lambda existing: identities.assign_movie_keys(existing, current_identities),
    )


@dataclass(frozen=True)
class _Backlog:
    """Pending work for a registration.

    ``current`` summarizes the titles that may have changed and ``settled`` all others. ``dates``
    identifies the month partitions that may contain missing or stale keys.
    """

    warehouse: Warehouse
    current: DataFrame
    settled: DataFrame
    dates: DataFrame

    @classmethod
    def of(cls, warehouse: Warehouse, from_scratch: bool = False) -> "_Backlog":
        empty_df = empty(warehouse.spark, tables.TITLE_SUMMARIES)
        if from_scratch or not warehouse.has(tables.TITLE_SUMMARIES):
            revenue = warehouse.read(tables.BRONZE_REVENUE)
            summaries = materialize(title_summaries.summarize_titles(revenue), "titles")
            return cls(
                warehouse,
                summaries,
                empty_df,
                identities.find_stale_key_months(revenue, summaries),
            )

        existing = warehouse.read(tables.TITLE_SUMMARIES)
        backlog = cls(
            warehouse, empty_df, existing, title_summaries.get_title_months(empty_df)
        )
        deltas = title_summaries.compute_net_deltas(
            warehouse.read(tables.UNREGISTERED_MOVES)
        )
        if deltas.isEmpty():
            return backlog
        deltas = materialize(deltas, "moves")
        backlog = backlog.including(deltas)
        return backlog.after(deltas, backlog.contenders(deltas))

    def including(self, records: DataFrame) -> "_Backlog":
        """Return a copy with the titles in ``records`` moved from ``settled`` to ``current``."""
        titles = materialize(
            records.selectExpr("title AS source_title").distinct(), "titles"
        )
        added = split_by_keys(self.settled, titles, "source_title")[0].join(
            titles, "source_title"
        )
        return replace(
            self,
            current=materialize(stack(self.current, added), "titles"),
            settled=join_sparse(self.settled, titles, "source_title", "left_anti"),
        )

    def contenders(self, changes: DataFrame) -> DataFrame:
        """Return each current title's earliest record, or all its records if that one changed."""
        changed_ids = changes.selectExpr("id AS first_id")
        invalidated = materialize(
            self.current.join(changed_ids, "first_id", "left_semi"), "titles"
        )
        months = title_summaries.get_title_months(invalidated)
        revenue = self.warehouse.read_around(tables.BRONZE_REVENUE, months)
        titles = invalidated.selectExpr("source_title AS title", "row_count")
        records, _ = split_by_keys(
            revenue.select(*identities.RECORD_COLUMNS), titles, "title"
        )
        return stack(
            title_summaries.get_earliest_records(
                self.current.join(invalidated, "first_id", "left_anti")
            ),
            join_skewed(records, titles, ["title"], ["id"], "left_semi", counts=titles),
        )

    def after(self, deltas: DataFrame, candidates: DataFrame) -> "_Backlog":
        """Return a copy with the net deltas applied to the ``current`` title summaries."""
        summaries = title_summaries.apply_deltas(self.current, candidates, deltas)
        summaries = materialize(summaries, "titles")
        rekeyed = summaries.join(
            self.current, ["source_title", "source_movie_id"], "left_anti"
        )
        added_dates = deltas.filter("weight > 0").select("revenue_date")
        dates = stack(
            self.dates, added_dates, title_summaries.get_title_months(rekeyed)
        )
        return replace(self, current=summaries, dates=dates)

    def settling(self, changes: DataFrame | None = None) -> list[Write]:
        """Build the key and summary writes, applying any merge ``changes`` in the same pass."""

        def split_affected_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
            stale, unaffected = identities.split_by_stale_keys(df, self.current)
            if changes is None:
                return stale, unaffected
            replaced, unaffected = split_by_keys(unaffected, changes, "id")
            return stack(stale, replaced), unaffected

        def merge_and_rekey(df: DataFrame) -> DataFrame:
            merged = df if changes is None else revenue_merge.apply_changes(df, changes)
            return identities.assign_movie_keys(merged, self.current)

        changed_dates = (
            [] if changes is None else [revenue_merge.get_affected_dates(changes)]
        )
        affected_dates = stack(self.dates, *changed_dates)
        empty_deltas = empty(self.warehouse.spark, tables.UNREGISTERED_MOVES)
        return [
            self.warehouse.patching(
                tables.BRONZE_REVENUE,
                affected_dates,
                split_affected_rows,
                merge_and_rekey,
            ),
            Write(tables.TITLE_SUMMARIES, stack(self.settled, self.current)),
            Write(tables.UNREGISTERED_MOVES, empty_deltas),
        ]


def _merge_and_register(
    warehouse: Warehouse, validated: Deliveries, group: Sequence[Row]
) -> None:
    """Merge and register consecutive deliveries, given as ``(delivery_id, error)`` rows."""
    accepted_ids = [
        delivery.delivery_id for delivery in group if delivery.error is None
    ]
    verdicts = validated.manifest.filter(
        col("delivery_id").isin([row.delivery_id for row in group])
    )
    log_write = warehouse.upserting(tables.DELIVERY_LOG, verdicts)
    if not accepted_ids:
        warehouse.publish("merge", log_write)
        return

    records = validated.records.filter(col("delivery_id").isin(accepted_ids))
    merge = Merge.of_verdicts(warehouse, verdicts, records)
    affected_titles = merge.changes.selectExpr(
        "explode(array(old.title, new.title)) AS title"
    )
    backlog = _Backlog.of(warehouse).including(affected_titles)
    candidates = materialize(backlog.contenders(merge.changes), "contenders")
    history = identities.build_identity_history(candidates, merge.changes, accepted_ids)
    history = materialize(history, "history")

    queue, _ = _split_queue_by_candidate_keys(warehouse, history)
    # Bit n of each mask represents the registration after the n-th accepted delivery.
    (collision_mask,) = (
        identities.find_colliding_identities(history, queue).agg(bit_or("held")).first()
    )
    registered_mask = (2 ** len(accepted_ids) - 1) & ~(collision_mask or 0)
    last_registered_index = registered_mask.bit_length() - 1
    report_write = _build_collision_report_write(
        warehouse, history, bool(collision_mask)
    )
    if not registered_mask:
        warehouse.publish("merge", *merge.writes(), report_write)
    elif last_registered_index == len(accepted_ids) - 1:
        deltas = materialize(
            title_summaries.extract_title_deltas(merge.changes), "moves"
        )
        warehouse.publish(
            "merge",
            *backlog.after(deltas, candidates).settling(merge.changes),
            *_build_registration_writes(
                warehouse, history, registered_mask, accepted_ids
            ),
            log_write,
            report_write,
        )
    else:
        # Rows keep the last successful registration's keys, so merge later deliveries separately.
        split_index = [delivery.delivery_id for delivery in group].index(
            accepted_ids[last_registered_index]
        ) + 1
        _merge_and_register(warehouse, validated, group[:split_index])
        _merge_and_register(warehouse, validated, group[split_index:])


def _build_registration_writes(
    warehouse: Warehouse,
    history: DataFrame,
    registered_mask: int,
    delivery_ids: list[str],
) -> list[Write]:
    """Build writes that enqueue every identity active at any delivery in ``registered_mask``."""
    queue, _ = _split_queue_by_candidate_keys(warehouse, history)
    active = history.withColumn("held", col("held").bitwiseAND(registered_mask)).filter(
        "held != 0"
    )
    new_movies = active.join(queue, "source_movie_id", "left_anti").withColumn(
        "registered_by",
        get(lit(delivery_ids), identities.first_delivery_index(col("held"))),
    )
    return [
        _build_enqueue_write(warehouse, active),
        warehouse.appending(tables.MOVIE_REGISTRATIONS, new_movies),
    ]


def _split_queue_by_candidate_keys(
    warehouse: Warehouse, movies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the queue into rows that may match a key in ``movies`` and all other rows."""
    return split_by_keys(
        warehouse.read(tables.MOVIE_CONTROL), movies, "source_movie_id"
    )


def _build_enqueue_write(warehouse: Warehouse, movies: DataFrame) -> Write:
    """Build a write that enqueues movie identities, append-only unless an existing row changes."""
    existing, unaffected = _split_queue_by_candidate_keys(warehouse, movies)
    queued = identities.enqueue_movies(existing, movies)
    if warehouse.folders(tables.MOVIE_CONTROL) and existing.subtract(queued).isEmpty():
        added = queued.join(existing, "source_movie_id", "left_anti")
        return warehouse.appending(tables.MOVIE_CONTROL, added)
    return Write(tables.MOVIE_CONTROL, stack(unaffected, queued))


def _find_key_collisions(warehouse: Warehouse, movies: DataFrame) -> DataFrame:
    combined = identities.union_identities(
        movies, _split_queue_by_candidate_keys(warehouse, movies)[0]
    )
    return identities.key_collisions(combined)


def _build_collision_report_write(
    warehouse: Warehouse, movies: DataFrame, refused: bool
) -> Write:
    report_table = tables.KEY_COLLISIONS
    if not refused:
        return Write(report_table, empty(warehouse.spark, report_table))
    logger.warning(
        "A registration of movies was refused; see the table %s", report_table.name
    )
    return Write(report_table, _find_key_collisions(warehouse, movies))
