"""Tests for request budgets, batch claims, the enrichment loop and crash recovery."""

from contextlib import nullcontext
from datetime import timedelta
from pathlib import Path

import pytest

from reeltally.operators.budget import max_claimable_movies, remaining_requests
from reeltally.plans import batches, enrichment
from reeltally.queries.lookups import enrichment_loop
from reeltally.queries.snapshot import load_recorded_service
from reeltally.settings import DEFAULT_LIMITS, Limits
from reeltally.sources import tables
from reeltally.sources.live_service import LiveService
from reeltally.sources.tables import (
    ATTEMPT_LOG,
    FETCH_BATCHES,
    LOOKUP_RESPONSES,
    MOVIE_CONTROL,
)
from tests.crashes import install_commit_hooks, run_with_injected_crashes
from tests.make import (
    NOT_FOUND_PAYLOAD,
    batch,
    make_movie_payload,
    held,
    movie,
    make_response,
    make_staged_attempt,
)
from tests.step_by_step import ReferencePipeline
from tests.support import (
    CREDENTIAL,
    NOW,
    assert_same_rows,
    index_by_key,
    column,
    make_dataframe,
    reopen_warehouse,
    collect_rows,
)

# Nine movies: Film 2 matches the previous year, Film 4 is never found and Film 5 times out.
QUEUE = [movie(f"Film {key}", key=key) for key in range(1, 10)]
RECORDED_RESPONSES = [
    *(make_response(f"Film {key}") for key in (1, 3, 6, 7, 8, 9)),
    *(make_response(f"Film {key}", text=NOT_FOUND_PAYLOAD) for key in (2, 4)),
    make_response("Film 2", 2019),
    make_response("Film 4", 2019, text=NOT_FOUND_PAYLOAD),
]


def make_stubbed_live_service(warehouse):
    """Create a LiveService with a stub transport that replays the recorded responses."""
    responses = ReferencePipeline(warehouse.base.folder.root).answers

    def send_request(title, year):
        if (title, year) not in responses:
            raise TimeoutError
        return responses[title, year]

    return LiveService(
        lambda: nullcontext(send_request), CREDENTIAL, connections=1, clock=lambda: NOW
    )


def assert_enrichment_matches_reference(warehouse, limits):
    expected = ReferencePipeline(warehouse.base.folder.root).enrich("run", limits)
    for table, rows, ignored_column in (
        (MOVIE_CONTROL, list(expected.queue.values()), "last_attempt_id"),
        (FETCH_BATCHES, list(expected.ledger.values()), "load_job_id"),
        (ATTEMPT_LOG, expected.log, "attempt_id"),
    ):
        columns = [name for name in rows[-1] if name != ignored_column]
        assert_same_rows(
            warehouse.read(table).select(columns),
            [{name: row[name] for name in columns} for row in rows],
            as_json={"payload"} & set(columns),
        )
    return [row["reserved_requests"] for row in expected.ledger.values()]


@pytest.mark.parametrize(
    ("ledger", "remaining", "movies"),
    [
        ([], 900, 50),
        ([("other", 0, "loaded", 850)], 50, 25),
        ([("other", 0, "loaded", 850), ("other", 0, "creating", 0)], 10, 5),
        ([("other", 0, "loaded", 899)], 1, 0),
        ([("other", 1, "loaded", 900)], 900, 50),
        ([("run", 1, "loaded", 880)], 20, 10),
        ([("other", 0, "loaded", 950)], -50, 0),
    ],
)
def test_remaining_requests_uses_stricter_of_daily_and_run_budgets(
    spark, ledger, remaining, movies
):
    rows = [
        batch(
            "id",
            status,
            used,
            40,
            run_id=run_id,
            created_at=NOW - timedelta(days=age_days),
        )
        for run_id, age_days, status, used in ledger
    ]
    remaining_df = make_dataframe(spark, FETCH_BATCHES.ddl, rows).agg(
        remaining_requests("run", NOW, DEFAULT_LIMITS)
    )
    assert remaining_df.first()[0] == remaining
    assert max_claimable_movies(remaining, DEFAULT_LIMITS) == movies


def test_every_commit_has_at_most_one_open_batch_and_stays_within_budget(
    warehouse_of, monkeypatch
):
    limits = Limits(batch_size=3, run_budget=10)
    statuses = []

    def check_commit(warehouse, _, committed):
        if committed:
            batches_df = reopen_warehouse(warehouse).read(FETCH_BATCHES)
            assert (
                batches_df.agg(remaining_requests("run", NOW, limits)).first()[0] >= 0
            )
            statuses.append(column(batches_df.filter("status != 'loaded'"), "status"))

    install_commit_hooks(monkeypatch, check_commit)
    warehouse = warehouse_of(
        {MOVIE_CONTROL: QUEUE, LOOKUP_RESPONSES: RECORDED_RESPONSES}
    )
    enrichment.enrich(warehouse, load_recorded_service(warehouse), "run", NOW, limits)
    assert statuses == [["creating"], ["ready"], ["loading"], []] * 3 + [[]]
    assert assert_enrichment_matches_reference(warehouse, limits) == [6, 6, 2, 0]


def test_response_with_trailing_garbage_is_marked_for_retry_without_failing_run(
    warehouse_of,
):
    malformed_response = make_response(
        "Film 1", text=make_movie_payload("Film 1") + "}]<html>"
    )
    warehouse = warehouse_of(
        {MOVIE_CONTROL: QUEUE[:1], LOOKUP_RESPONSES: [malformed_response]}
    )
    enrichment.enrich(warehouse, load_recorded_service(warehouse), "run", NOW)
    assert column(warehouse.read(MOVIE_CONTROL), "status") == ["retry_pending"]
    assert column(warehouse.read(ATTEMPT_LOG), "payload") == [None]


def test_claim_batch_is_idempotent_and_records_empty_batch_as_loaded(warehouse_of):
    warehouse = warehouse_of({MOVIE_CONTROL: QUEUE})
    for batch_id in ("first", "first", "second", "third"):
        enrichment.claim_batch(
            warehouse, "run", batch_id, NOW, Limits(batch_size=2, run_budget=7)
        )

    claimed_df = warehouse.read(MOVIE_CONTROL).filter("status = 'in_progress'")
    batch_id_by_movie = index_by_key(claimed_df, "source_movie_id", "active_batch_id")
    assert batch_id_by_movie == {1: "first", 2: "first", 3: "second"}
    batches_by_id = index_by_key(warehouse.read(FETCH_BATCHES), "batch_id")
    assert batches_by_id["third"] == dict.fromkeys(FETCH_BATCHES.columns) | batch(
        "third",
        "loaded",
        reserved=0,
        run_id="run",
        created_at=NOW,
        file_uri=batches.get_batch_archive(warehouse).uri("third"),
        file_name="third.ndjson",
    )


def test_enrichment_loop_matches_reference(spark, data_dir):
    expected = ReferencePipeline(data_dir).enrich("run_1", DEFAULT_LIMITS)
    state_columns = (
        "source_movie_id",
        "status",
        "attempt_count",
        "matched_imdb_id",
        "next_retry_at",
    )
    assert_same_rows(
        enrichment_loop(spark, data_dir),
        [
            {name: expected.queue[key][name] for name in state_columns}
            | {"batch_number": batch_number, "requests": requests}
            for key, (batch_number, requests) in expected.claimed.items()
        ],
    )


def test_enrichment_recovers_from_crash_at_every_commit(
    warehouse_of, as_if_large, monkeypatch
):
    limits = Limits(batch_size=3, run_budget=10)
    steps = ("claim", "fetch", "stage_attempts", "finalize")
    tables_with_unrelated_rows = {
        MOVIE_CONTROL: [
            *QUEUE,
            held("Held", 0, "old"),
            *(movie("Far", key=n) for n in (20, 21)),
        ],
        FETCH_BATCHES: [batch("old", "loading")],
        tables.STAGED_ATTEMPTS: [make_staged_attempt("left over", "old", 0)],
        LOOKUP_RESPONSES: RECORDED_RESPONSES,
    }
    warehouse = run_with_injected_crashes(
        monkeypatch,
        warehouse_of(tables_with_unrelated_rows),
        lambda current_warehouse: enrichment.enrich(
            current_warehouse,
            load_recorded_service(current_warehouse),
            "run",
            NOW,
            limits,
        ),
        steps,
    )
    assert assert_enrichment_matches_reference(warehouse, limits) == [10, 6, 6, 2, 0]
    assert column(warehouse.read(tables.STAGED_ATTEMPTS), "attempt_id") == ["left over"]
    assert (
        len(list(Path(batches.get_batch_archive(warehouse).folder.root).iterdir())) == 3
    )


def test_live_enrichment_stops_on_auth_error_and_redacts_credential(warehouse_of):
    auth_error = make_response(
        "Film 5", status=401, text=f'{{"Error": "Bad {CREDENTIAL}"}}'
    )
    warehouse = warehouse_of(
        {MOVIE_CONTROL: QUEUE, LOOKUP_RESPONSES: [*RECORDED_RESPONSES, auth_error]}
    )
    limits = Limits(batch_size=3)
    enrichment.enrich(
        warehouse, make_stubbed_live_service(warehouse), "run", NOW, limits
    )
    assert assert_enrichment_matches_reference(warehouse, limits) == [6, 6]
    archived_text = Path(
        batches.get_batch_archive(warehouse).uri("fetch_run_2")
    ).read_text()
    assert "Bad [REDACTED]" in archived_text
    assert CREDENTIAL not in archived_text


def test_enrichment_raises_when_batch_cannot_be_published(warehouse_of):
    warehouse = warehouse_of(
        {FETCH_BATCHES: [batch("fetch_run_1", "ready", run_id="run")]}
    )
    with pytest.raises(enrichment.StuckBatchesError, match="fetch_run_1"):
        enrichment.enrich(warehouse, load_recorded_service(warehouse), "run", NOW)


def test_unknown_batch_is_reported(warehouse_of):
    warehouse = warehouse_of({})
    assert batches.fetch_batches(
        warehouse, load_recorded_service(warehouse), NOW, ["ghost"]
    ).isEmpty()
    problems = index_by_key(warehouse.read(tables.BATCH_PROBLEMS), "batch_id", "detail")
    assert problems == {"ghost": "The batch is unknown"}


def test_recovery_reports_unrecoverable_batches_and_is_idempotent(
    warehouse_of, odd_dir
):
    warehouse = warehouse_of(odd_dir)
    batches.resume_batches(warehouse, load_recorded_service(warehouse), NOW)

    mismatched_batch_ids = ["lost_rows", "repeated", "foreign", "twins", "other"]
    assert index_by_key(
        warehouse.read(tables.BATCH_PROBLEMS), "batch_id", "detail"
    ) == {
        **dict.fromkeys(mismatched_batch_ids, "Batch contents do not match manifest"),
        "unassigned": "Unassigned movie",
        "two_finals": "Expected one final outcome per processed movie",
        "no_movies": "The batch holds no movies",
        "no_file": "The saved file is missing",
        "blank": "The saved file is empty",
        "damaged": "The saved file is unreadable",
    }
    staged_batch_ids = set(
        column(warehouse.read(tables.STAGED_ATTEMPTS), "staged_batch_id")
    )
    assert "two_finals" in staged_batch_ids
    assert "passes" not in staged_batch_ids
    assert (
        index_by_key(warehouse.read(FETCH_BATCHES), "batch_id", "last_error")["passes"]
        is None
    )

    checked_tables = (MOVIE_CONTROL, FETCH_BATCHES, ATTEMPT_LOG, tables.BATCH_PROBLEMS)
    snapshots = [collect_rows(warehouse.read(table)) for table in checked_tables]
    batches.resume_batches(warehouse, load_recorded_service(warehouse), NOW)
    for table, rows in zip(checked_tables, snapshots, strict=True):
        assert_same_rows(warehouse.read(table), rows)
