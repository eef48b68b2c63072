"""Look up movies over HTTP from the executors.

Tasks only decide whether to send another request. Redaction and outcome classification use the
same Spark expressions as recorded responses.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from reeltally.operators.lookup import to_attempts
from reeltally.operators.responses import (
    KEY_PHRASE,
    KEY_STATUSES,
    NOT_FOUND_ERROR,
    QUOTA_PHRASE,
    QUOTA_STATUSES,
    classify_responses,
)
from reeltally.session import materialize
from reeltally.sources.http_client import RequestSender, Transport
from reeltally.sources.task_files import register_pickle_by_value

register_pickle_by_value(__name__)

Clock = Callable[[], datetime]

_REQUEST_SCHEMA = pa.schema(
    {
        "batch_id": pa.string(),
        "run_id": pa.string(),
        "source_movie_id": pa.int64(),
        "requested_title": pa.string(),
        "requested_year": pa.int64(),
        "requested_at": pa.timestamp("us", "UTC"),
        "http_status": pa.int64(),
        "response_text": pa.string(),
        "is_final": pa.bool_(),
    }
)


@dataclass(frozen=True)
class LiveService:
    """Lookup client that sends requests through ``transport`` from ``connections`` parallel tasks.

    Every request, even a failed one, is recorded as an attempt and counts against the quota. After
    a quota or authentication error, a task skips the rest of that batch. With one connection the
    batch stops at the first such error; with more, each task continues until it gets one itself.

    If an executor is lost mid-task, that task's requests are sent again. Keep
    ``spark.speculation`` disabled, since speculative tasks would send duplicate requests.
    """

    transport: Transport
    credential: str = field(repr=False)
    connections: int = 4
    clock: Clock = field(default_factory=lambda: partial(datetime.now, UTC))

    def fetch(self, movies: DataFrame, now: datetime) -> DataFrame:
        """Look up movies and return the attempts, timestamped by ``clock`` rather than ``now``."""
        requests = (
            movies.repartition(self.connections, "source_movie_id")
            .sortWithinPartitions("batch_id", "source_movie_id")
            .mapInArrow(self.task(), from_arrow_schema(_REQUEST_SCHEMA))
        )
        attempts = to_attempts(classify_responses(requests, self.credential))
        return materialize(attempts, "attempts")

    def task(self) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Return the ``mapInArrow`` function that looks up one partition of movies."""
        return partial(work_through, self.transport, self.clock)


def work_through(
    transport: Transport, clock: Clock, record_batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Look up a partition's movies and yield the requests. Input must be sorted by ``batch_id``."""
    aborted_batch_id = None
    with transport() as send:
        for record_batch in record_batches:
            requests = []
            for movie in record_batch.to_pylist():
                if movie["batch_id"] == aborted_batch_id:
                    continue
                year = movie["estimated_release_year"]
                request = _send_request(send, movie, year, clock())
                if _is_not_found(request):
                    requests.append(request | {"is_final": False})
                    request = _send_request(send, movie, year - 1, clock())
                requests.append(request | {"is_final": True})
                if _is_quota_or_auth_error(request):
                    aborted_batch_id = movie["batch_id"]
            yield pa.RecordBatch.from_pylist(requests, _REQUEST_SCHEMA)


def _send_request(
    send: RequestSender, movie: dict, year: int, requested_at: datetime
) -> dict:
    try:
        status, text = send(movie["source_title"], year)
        status, text = int(status), text and text.encode(errors="replace").decode()
    except Exception:
        # Failing the task would lose the record of requests already sent. Discard the exception,
        # since its message may include the URL with the API key.
        status, text = None, None
    return movie | {
        "requested_title": movie["source_title"],
        "requested_year": year,
        "requested_at": requested_at,
        "http_status": status,
        "response_text": text,
    }


def _body(request: dict) -> dict:
    try:
        body = json.loads(request["response_text"] or "")
    except (ValueError, RecursionError):
        return {}
    return body if isinstance(body, dict) else {}


def _extract_error_message(request: dict) -> str:
    error = _body(request).get("Error")
    return error.lower() if isinstance(error, str) else ""


def _is_not_found(request: dict) -> bool:
    is_api_error = (
        request["http_status"] == 200 and _body(request).get("Response") != "True"
    )
    return is_api_error and _extract_error_message(request).strip() == NOT_FOUND_ERROR


def _is_quota_or_auth_error(request: dict) -> bool:
    has_fatal_status = request["http_status"] in QUOTA_STATUSES + KEY_STATUSES
    return has_fatal_status or any(
        phrase in _extract_error_message(request)
        for phrase in (QUOTA_PHRASE, KEY_PHRASE)
    )
