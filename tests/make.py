"""Row factories with simple defaults, so tests only specify the fields they need.

All titles, companies, ids and addresses are synthetic.
"""

import json
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from reeltally.sources.tables import RAW_REVENUE_FIELDS
from tests.step_by_step import movie_key
from tests.support import NOW

CSV_HEADER = "id,date,title,revenue,theaters,distributor\n"
NOT_FOUND_PAYLOAD = '{"Response": "False", "Error": "Movie not found!"}'


def parse_utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def revenue(record_id, day, title, amount="100", **overrides):
    loaded_at = parse_utc(day) + timedelta(days=1)
    return {
        "id": str(record_id),
        "source_movie_id": None,
        "revenue_date": date.fromisoformat(day),
        "title": title,
        "revenue": Decimal(amount),
        "theaters": 10,
        "distributor": "Acme",
        "loaded_at": loaded_at,
        "updated_at": loaded_at,
        "run_id": "old_run",
        "source_file": "old.csv",
    } | overrides


def record(
    run_id, record_id, day, title, amount="100", theaters="10", distributor="Acme"
):
    values = (record_id, day, title, amount, theaters, distributor)
    return {"run_id": run_id} | dict(zip(RAW_REVENUE_FIELDS, values, strict=True))


def make_delivery(run_id, minute):
    delivered_at = parse_utc("2024-01-30 08:00") + timedelta(minutes=minute)
    return {
        "run_id": run_id,
        "source_file": f"{run_id}.csv",
        "delivered_at": delivered_at,
    }


def upload(name, text, minute=0):
    uploaded_at = parse_utc("2024-01-30 08:00") + timedelta(minutes=minute)
    return {"file_uri": name, "uploaded_at": uploaded_at, "file_text": text}


def make_movie_key(title, day="2020-01-01", distributor="Acme"):
    return movie_key(title, date.fromisoformat(day), distributor)


def movie(title, day="2020-01-01", distributor="Acme", key=None, **overrides):
    return {
        "source_movie_id": (
            make_movie_key(title, day, distributor) if key is None else key
        ),
        "source_title": title,
        "first_revenue_date": date.fromisoformat(day),
        "first_distributor": distributor,
        "estimated_release_year": int(day[:4]),
        "status": "pending",
        "attempt_count": 0,
    } | overrides


def held(title, key, batch_id, **overrides):
    claim = {
        "status": "in_progress",
        "active_batch_id": batch_id,
        "claimed_at": parse_utc("2024-01-05"),
    }
    return movie(title, key=key, **claim | overrides)


def make_movie_payload(title, year=2020, **overrides):
    body = {
        "Response": "True",
        "Type": "movie",
        "Title": title,
        "Year": str(year),
        "imdbID": f"zz-{title}",
        "Genre": "Drama",
        "imdbRating": "7.1",
        "imdbVotes": "1,234",
    }
    return json.dumps(body | overrides)


def make_response(title, year=2020, status=200, text=...):
    text = make_movie_payload(title, year) if text is ... else text
    return {
        "title": title,
        "requested_year": year,
        "http_status": status,
        "response_text": text,
    }


def attempt(attempt_id, batch_id, key, outcome="succeeded", **overrides):
    return {
        "attempt_id": attempt_id,
        "batch_id": batch_id,
        "run_id": "old_run",
        "source_movie_id": key,
        "requested_title": "Asked",
        "requested_year": 2020,
        "requested_at": parse_utc("2024-01-05 04:00:00.000001"),
        "http_status": 200,
        "error_message": None,
        "payload": make_movie_payload("Known") if outcome == "succeeded" else None,
        "outcome": outcome,
        "is_final": True,
    } | overrides


def make_logged_attempt(*args, **overrides):
    load_metadata = {
        "loaded_at": parse_utc("2024-01-05 04:30"),
        "source_uri": "old.ndjson",
    }
    return attempt(*args, **load_metadata | overrides)


def make_staged_attempt(attempt_id, batch_id, *args, **overrides):
    return {"staged_batch_id": batch_id} | attempt(
        attempt_id, batch_id, *args, **overrides
    )


def line(*args, **overrides):
    return json.dumps(attempt(*args, **overrides), default=datetime.isoformat)


def make_batch_file(name, *lines, minute=0):
    uri = f"saved /{name}.ndjson"
    saved_at = NOW - timedelta(hours=1, minutes=-minute)
    return {"file_uri": uri, "saved_at": saved_at, "file_text": "\n".join(lines)}


def batch(batch_id, status, requests_used=0, reserved=10, **overrides):
    return {
        "batch_id": batch_id,
        "run_id": "old_run",
        "file_uri": f"saved /{batch_id}.ndjson",
        "status": status,
        "requests_used": requests_used,
        "reserved_requests": reserved,
        "stop_requested": False,
        "created_at": parse_utc("2024-01-05 03:30"),
    } | overrides
