"""Tests for merging deliveries and registering movies."""

import random

import pytest

from reeltally.operators import identities, title_summaries
from reeltally.operators.marts import clean_revenue
from reeltally.plans import daily, ingest, maintenance, registration
from reeltally.plans.ingest import Deliveries
from reeltally.plans.marts import build_mart_write
from reeltally.queries.ingest import ingest_revenue_files
from reeltally.sources import tables
from reeltally.sources.tables import BRONZE_REVENUE, MOVIE_CONTROL, SILVER_REVENUE
from tests.make import (
    make_delivery,
    make_movie_key,
    make_logged_attempt,
    movie,
    record,
    revenue,
)
from tests.step_by_step import ReferencePipeline
from tests.support import (
    assert_same_rows,
    index_by_key,
    column,
    reopen_warehouse,
    collect_rows,
    write_tables,
)


def make_delivery_tables(*records):
    """Build delivery and staging tables with one delivery per run ID, in first-seen order."""
    run_ids = dict.fromkeys(row["run_id"] for row in records)
    return {
        tables.REVENUE_DELIVERIES: [
            make_delivery(run_id, minute) for minute, run_id in enumerate(run_ids)
        ],
        tables.REVENUE_STAGING: records,
    }


def assert_registration_matches_reference(warehouse):
    registration.merge_and_register_each(warehouse, Deliveries.waiting_in(warehouse))
    expected = ReferencePipeline(warehouse.base.folder.root).merge_deliveries(
        register_each=True
    )
    assert_same_rows(warehouse.read(BRONZE_REVENUE), expected.revenue.values())
    assert_same_rows(warehouse.read(MOVIE_CONTROL), expected.queue.values())
    registrations_df = warehouse.read(tables.MOVIE_REGISTRATIONS)
    assert (
        index_by_key(registrations_df, "source_movie_id", "registered_by")
        == expected.registered_by
    )
    return expected


def test_file_ingestion_matches_sequential_reference(spark, data_dir):
    expected = ReferencePipeline(data_dir).ingest_files("run_1")
    assert_same_rows(ingest_revenue_files(spark, data_dir), expected.revenue.values())


def test_each_rejected_file_is_logged_with_its_reason(warehouse_of, odd_dir):
    warehouse = warehouse_of(odd_dir)
    daily.ingest_files(warehouse, "run_1")
    assert index_by_key(
        warehouse.read(tables.DELIVERY_LOG), "source_file", "error"
    ) == {
        **dict.fromkeys(["a.csv", "b.csv", "c.csv"]),
        **dict.fromkeys(["empty.csv", "header.csv"], "Source is empty"),
        **dict.fromkeys(["cut.csv", "short.csv"], "Unreadable file"),
        "invalid.csv": "Invalid source values",
        "twice.csv": "Duplicate revenue IDs",
    }


def test_restart_skips_merged_deliveries_and_retries_repaired_delivery(warehouse_of):
    inputs = make_delivery_tables(
        record("there", "1", "2020-01-01", "Title", "200"),
        record("back", "1", "2020-01-01", "Title", "100"),
    )
    inputs[tables.REVENUE_DELIVERIES].append(make_delivery("unstaged", -5))
    warehouse = warehouse_of(inputs)
    ingest.merge_deliveries(warehouse, Deliveries.waiting_in(warehouse))

    repaired_records = [record("unstaged", "1", "2020-02-01", "Title", "300")]
    write_tables(warehouse.base.folder.root, {tables.REVENUE_STAGING: repaired_records})
    warehouse = reopen_warehouse(warehouse)
    ingest.merge_deliveries(warehouse, Deliveries.waiting_in(warehouse))

    assert index_by_key(warehouse.read(BRONZE_REVENUE), "run_id", "revenue") == {
        "unstaged": 300
    }
    assert [folder[-10:] for folder in warehouse.folders(BRONZE_REVENUE)] == [
        "2020-02-01"
    ]
    assert column(warehouse.read(tables.DELIVERY_LOG), "error") == [None] * 3


def test_quarantine_stores_raw_records_once_with_rejection_reason(warehouse_of):
    warehouse = warehouse_of(
        make_delivery_tables(
            record("mixed", "1", "2020-01-01", "Good"),
            record("mixed", "1", "2020", "Bad", " 1,000"),
            record("mixed", "2", "2020-01-01", "Twin"),
            record("mixed", "2", "2020-01-01", "Other twin"),
        )
    )
    for _ in range(2):
        ingest.merge_with_quarantine(warehouse, Deliveries.waiting_in(warehouse))

    quarantine_df = warehouse.read(tables.REVENUE_QUARANTINE)
    assert column(warehouse.read(BRONZE_REVENUE), "title") == ["Good"]
    assert index_by_key(quarantine_df, "title", "revenue")["Bad"] == " 1,000"
    assert index_by_key(quarantine_df, "title", "reason") == {
        "Bad": "bad_date,bad_revenue",
        "Twin": "repeated_id",
        "Other twin": "repeated_id",
    }


def test_repeated_registration_does_not_rewrite_data(warehouse_of, odd_dir):
    warehouse = warehouse_of(odd_dir)
    assert registration.register_movies(warehouse)
    folders = warehouse.folders(BRONZE_REVENUE)
    queue = collect_rows(warehouse.read(MOVIE_CONTROL))
    assert registration.register_movies(warehouse)
    assert warehouse.folders(BRONZE_REVENUE) == folders
    assert_same_rows(warehouse.read(MOVIE_CONTROL), queue)


def test_key_collision_aborts_entire_registration(warehouse_of):
    warehouse = warehouse_of(
        {
            BRONZE_REVENUE: [
                revenue(1, "2020-01-01", "One"),
                revenue(2, "2020-01-01", "Two"),
            ],
            MOVIE_CONTROL: [movie("One", distributor=None, key=make_movie_key("One"))],
        }
    )
    assert not registration.register_movies(warehouse)
    assert column(warehouse.read(BRONZE_REVENUE), "source_movie_id") == [None, None]
    assert column(warehouse.read(MOVIE_CONTROL), "first_distributor") == [None]
    assert column(warehouse.read(tables.KEY_COLLISIONS), "movie_key") == [
        make_movie_key("One")
    ]


def test_registering_many_deliveries_matches_sequential_reference(
    warehouse_of, as_if_large
):
    rng = random.Random(5)

    def random_date_and_title():
        return f"2020-0{rng.randint(1, 3)}-0{rng.randint(1, 9)}", rng.choice("ABCDE")

    records = [
        record(
            f"run{run_number}",
            str(record_id),
            *random_date_and_title(),
            rng.choice(["1"] * 30 + ["bad"]),
        )
        for run_number in range(identities.MAX_TRACKED_DELIVERIES + 8)
        for record_id in rng.sample(range(16), 2)
    ]
    existing_rows = [
        revenue(record_id, *random_date_and_title()) for record_id in range(8, 20)
    ]
    warehouse = warehouse_of(
        make_delivery_tables(*records) | {BRONZE_REVENUE: existing_rows}
    )
    assert len(assert_registration_matches_reference(warehouse).queue) > 20


@pytest.mark.parametrize("streamed", [False, True])
def test_incremental_registration_handles_updated_records_without_full_scan(
    warehouse_of, monkeypatch, streamed
):
    existing_rows = [
        revenue(f"{title}{month}", f"2020-0{month}-01", title)
        for title in ("Redated", "Retitled", "Untouched")
        for month in (1, 2)
    ]
    warehouse = warehouse_of(
        {BRONZE_REVENUE: [*existing_rows, revenue("Lone", "2019-01-01", "Gone")]}
    )
    batches = [
        [record("one", "Still", "2018-01-01", "Still")],
        [
            record("two", "Redated1", "2020-05-01", "Redated"),
            record("two", "Retitled1", "2020-01-01", "Fresh"),
            record("two", "Lone", "2019-01-01", "Fresh"),
        ],
        [record("three", "Redated2", "2020-06-01", "Gone")],
    ]
    for minute, records in enumerate(batches):
        deliveries = {
            tables.REVENUE_DELIVERIES: [make_delivery(records[0]["run_id"], minute)]
        }
        write_tables(
            warehouse.base.folder.root, deliveries | {tables.REVENUE_STAGING: records}
        )
        if streamed:
            registration.merge_and_register_each(
                warehouse, Deliveries.waiting_in(warehouse)
            )
        else:
            ingest.merge_deliveries(warehouse, Deliveries.waiting_in(warehouse))
            registration.register_movies(warehouse)
        if minute == 0:
            monkeypatch.delattr(title_summaries, "summarize_titles")
            oldest_partition = warehouse.folders(BRONZE_REVENUE)[0]

    expected = ReferencePipeline(warehouse.base.folder.root).merge_deliveries(
        register_each=True
    )
    assert_same_rows(warehouse.read(BRONZE_REVENUE), expected.revenue.values())
    assert_same_rows(warehouse.read(MOVIE_CONTROL), expected.queue.values())
    recomputed_df = identities.build_movie_identities(warehouse.read(BRONZE_REVENUE))
    assert_same_rows(
        warehouse.read(tables.TITLE_SUMMARIES).select(recomputed_df.columns),
        recomputed_df,
    )
    assert oldest_partition in warehouse.folders(BRONZE_REVENUE)


def test_key_collision_blocks_registration_only_while_unresolved(warehouse_of):
    deliveries = make_delivery_tables(
        record("collides", "1", "2020-01-01", "Clash"),
        record("collides", "2", "2020-01-01", "Waits"),
        record("resolves", "1", "2020-01-02", "Clash"),
        record("collides_again", "3", "2020-01-01", "Clash"),
        record("still_collides", "2", "2020-01-01", "Never queued"),
    )
    warehouse = warehouse_of(
        deliveries | {MOVIE_CONTROL: [movie("Owner", key=make_movie_key("Clash"))]}
    )
    expected = assert_registration_matches_reference(warehouse)
    assert list(expected.registered_by.values()) == ["resolves", "resolves"]
    assert column(warehouse.read(tables.KEY_COLLISIONS), "movie_key") == [
        make_movie_key("Clash")
    ]


def test_incremental_refresh_matches_rebuild_and_skips_unchanged_partitions(
    warehouse_of,
):
    existing_rows = [
        revenue(month, f"2020-0{month}-01", "Title") for month in (1, 2, 3)
    ]
    deliveries = make_delivery_tables(
        record("one", "1", "2020-01-01", "Title", distributor=" Acme "),
        record("one", "2", "2020-02-01", "Title", "5"),
        record("one", "3", "2020-04-01", "Title"),
        record("two", "2", "2020-02-01", "Title"),
    )
    warehouse = warehouse_of(deliveries | {BRONZE_REVENUE: existing_rows})
    warehouse.publish("build", build_mart_write(warehouse, SILVER_REVENUE))
    whitespace_change_partition, reverted_partition, _ = warehouse.folders(
        SILVER_REVENUE
    )

    maintenance.merge_and_refresh(warehouse, Deliveries.waiting_in(warehouse))

    *unchanged_partitions, new_partition = warehouse.folders(SILVER_REVENUE)
    assert unchanged_partitions == [whitespace_change_partition, reverted_partition]
    assert new_partition.endswith("2020-04-01")
    assert_same_rows(
        warehouse.read(SILVER_REVENUE), clean_revenue(warehouse.read(BRONZE_REVENUE))
    )


@pytest.mark.parametrize(
    ("repair", "logged_key"),
    [
        (maintenance.backfill_movie_keys, 1),
        (maintenance.migrate_movie_keys, make_movie_key("Title")),
    ],
)
def test_backfill_and_migration_update_only_movie_keys(
    warehouse_of, repair, logged_key
):
    row = revenue(1, "2020-01-01", "Title", source_movie_id=1)
    attempt = make_logged_attempt("a", "batch", 1)
    unmatched_attempt = make_logged_attempt("b", "batch", 2)
    warehouse = warehouse_of(
        {
            BRONZE_REVENUE: [row],
            MOVIE_CONTROL: [movie("Title", key=1)],
            tables.ATTEMPT_LOG: [attempt, unmatched_attempt],
        }
    )
    for _ in range(2):
        repair(warehouse)
    assert_same_rows(
        warehouse.read(BRONZE_REVENUE),
        [row | {"source_movie_id": make_movie_key("Title")}],
    )
    assert_same_rows(
        warehouse.read(tables.ATTEMPT_LOG),
        [attempt | {"source_movie_id": logged_key}, unmatched_attempt],
    )
