"""Plain Python reference implementation of the Spark jobs.

It processes one character, record and request at a time, whereas the Spark jobs process all
deliveries and batches at once. Tests compare the Spark output against this implementation.
"""

import hashlib
import json
import re
from collections import defaultdict
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Context, Decimal, InvalidOperation, localcontext

from reeltally.sources import tables
from tests.support import CREDENTIAL, NOW, stored

FATAL_OUTCOMES = ("quota_exceeded", "configuration_error")
MOVIE_IDENTITY_COLUMNS = ("source_title", "first_revenue_date", "first_distributor")


def movie_key(title, first_date, distributor):
    identity = {
        "title": title,
        "first_revenue_date": str(first_date),
        "first_distributor": distributor,
    }
    text = json.dumps(identity, ensure_ascii=False, separators=(",", ":"))
    text = re.sub(
        r"\\(?:u(....)|.)", lambda m: "\\u" + m[1].upper() if m[1] else m[0], text
    )
    return int.from_bytes(hashlib.md5(text.encode()).digest()[:8], signed=True)


def parse_csv(text):
    """Parse CSV text into raw revenue records, or return None if it is malformed."""
    body = text.partition("\n")[2]
    records, fields, value, quoted, in_quotes, i = [], [], "", False, False, 0
    while i <= len(body):
        character = body[i : i + 1]
        if in_quotes and not character:
            return None
        if in_quotes and body.startswith('""', i):
            value, i = value + '"', i + 1
        elif character == '"' and (in_quotes or not value):
            in_quotes, quoted = not in_quotes, True
        elif in_quotes or (
            character not in ("", ",", "\n") and not body.startswith("\r\n", i)
        ):
            value += character
        elif character != "\r":
            fields.append(value if value or quoted else None)
            value, quoted = "", False
            if character != ",":
                records, fields = records + [fields] * (fields != [None]), []
        i += 1
    if any(len(fields) != 6 for fields in records):
        return None
    return [
        dict(zip(tables.RAW_REVENUE_FIELDS, fields, strict=True)) for fields in records
    ]


def parse_record(record):
    """Parse a raw record into its five typed values, or return None if it is invalid."""
    trimmed = {name: (record[name] or "").strip() for name in tables.RAW_REVENUE_FIELDS}
    date_match = re.fullmatch(
        r"(\d{4})-(\d\d?)-(\d\d?)", record["revenue_date"] or "", re.ASCII
    )
    if not (trimmed["id"] and trimmed["title"] and date_match):
        return None
    if not re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", trimmed["revenue"], re.ASCII
    ):
        return None
    if not re.fullmatch(r"([+-]?\d+)?", trimmed["theaters"], re.ASCII):
        return None
    theaters = int(trimmed["theaters"]) if trimmed["theaters"] else None
    try:
        (theaters or 0).to_bytes(8, signed=True)
        amount = Decimal(trimmed["revenue"]).quantize(
            Decimal("1e-9"), ROUND_HALF_UP, Context(38)
        )
        values = {
            "revenue_date": date(*map(int, date_match.groups())),
            "revenue": amount,
        }
    except (InvalidOperation, OverflowError, ValueError):
        return None
    string_values = {name: record[name] for name in ("title", "distributor")}
    return values | string_values | {"theaters": theaters}


def classify_response(status, text, year):
    """Return the outcome, error message and parsed body of an OMDb response."""
    if status is None:
        return "retry_pending", "OMDb connection failure or timeout", None
    try:
        body = json.loads(
            json.dumps(json.loads(text or "")).replace(CREDENTIAL, "[REDACTED]")
        )
    except ValueError:
        body = None
    body = body if isinstance(body, dict) else None
    payload = body or {}
    error = payload["Error"] if isinstance(payload.get("Error"), str) else ""
    default_error = None
    if status == 429 or "limit" in error.lower():
        outcome = "quota_exceeded"
    elif status in (401, 403) or "api key" in error.lower():
        outcome = "configuration_error"
    elif status == 200 and payload.get("Response") == "True":
        match_fields = (
            bool(payload.get("imdbID")),
            payload.get("Type"),
            str(payload.get("Year")),
        )
        outcome = (
            "succeeded"
            if match_fields == (True, "movie", str(year))
            else "needs_review"
        )
    elif status == 200 and error.strip().lower() == "movie not found!":
        outcome = "not_found"
    else:
        outcome = "retry_pending"
        default_error = "Invalid OMDb response" if status == 200 else f"HTTP {status}"
    return outcome, error or default_error, body


class ReferencePipeline:
    """In-memory reference pipeline that loads a folder's tables as dicts.

    With ``fresh``, existing state is ignored and only the input tables are read.
    """

    def __init__(self, folder, fresh=False):
        def load_state(table):
            return (
                {}
                if fresh
                else {row[table.key[0]]: row for row in stored(folder, table)}
            )

        self.folder, self.now = folder, NOW
        self.revenue = load_state(tables.BRONZE_REVENUE)
        self.queue = load_state(tables.MOVIE_CONTROL)
        self.ledger = load_state(tables.FETCH_BATCHES)
        self.log = list(load_state(tables.ATTEMPT_LOG).values())
        self.answers = {
            (row["title"], row["requested_year"]): (
                row["http_status"],
                row["response_text"],
            )
            for row in stored(folder, tables.LOOKUP_RESPONSES)
        }
        self.registered_by = {}
        self.claimed = {}

    def ingest_files(self, run_id, table=tables.REVENUE_FILES):
        uploads = stored(self.folder, table)
        for file in sorted(
            uploads, key=lambda row: (row["uploaded_at"], row["file_uri"])
        ):
            self.merge(
                parse_csv(file["file_text"]),
                run_id,
                file["file_uri"],
                file["uploaded_at"],
            )
        self.register(run_id)
        return self

    def merge_deliveries(self, register_each=False):
        staging = stored(self.folder, tables.REVENUE_STAGING)
        deliveries = stored(self.folder, tables.REVENUE_DELIVERIES)
        for row in sorted(
            deliveries, key=lambda row: (row["delivered_at"], row["run_id"])
        ):
            records = [
                record for record in staging if record["run_id"] == row["run_id"]
            ]
            accepted = self.merge(
                records, row["run_id"], row["source_file"], row["delivered_at"]
            )
            if accepted and register_each:
                self.register(row["run_id"])
        return self

    def merge(self, records, run_id, source_file, timestamp):
        incoming = {record["id"]: parse_record(record) for record in records or []}
        if not incoming or len(incoming) < len(records) or None in incoming.values():
            return False
        for record_id, values in incoming.items():
            new_row = {"id": record_id, "source_movie_id": None, "loaded_at": timestamp}
            row = self.revenue.setdefault(record_id, new_row)
            if row != row | values:
                row.update(
                    values, updated_at=timestamp, run_id=run_id, source_file=source_file
                )
        return True

    def register(self, run_id):
        identity_by_title = {}
        for row in sorted(
            self.revenue.values(), key=lambda row: (row["revenue_date"], row["id"])
        ):
            identity_by_title.setdefault(
                row["title"], (row["title"], row["revenue_date"], row["distributor"])
            )
        keys = {
            title: movie_key(*identity) for title, identity in identity_by_title.items()
        }
        identities_by_key = defaultdict(set)
        for key, movie in self.queue.items():
            identities_by_key[key].add(
                tuple(movie[name] for name in MOVIE_IDENTITY_COLUMNS)
            )
        for title, identity in identity_by_title.items():
            identities_by_key[keys[title]].add(identity)
        if any(len(identities) > 1 for identities in identities_by_key.values()):
            return
        for row in self.revenue.values():
            row["source_movie_id"] = keys[row["title"]]
        for title, identity in identity_by_title.items():
            if keys[title] not in self.queue:
                self.registered_by[keys[title]] = run_id
                self.queue[keys[title]] = movie = dict.fromkeys(
                    tables.MOVIE_CONTROL.columns
                )
                movie.update(
                    zip(MOVIE_IDENTITY_COLUMNS, identity, strict=True), status="pending"
                )
                movie.update(source_movie_id=keys[title], attempt_count=0)
            movie = self.queue[keys[title]]
            if (movie["status"], movie["attempt_count"]) == ("pending", 0):
                movie["estimated_release_year"] = identity[1].year

    def enrich(self, run_id, limits):
        for batch_number in range(1, limits.run_budget + 2):
            batch_size = min(
                limits.batch_size, max(self.remaining(run_id, limits) // 2, 0)
            )
            sorted_movies = (self.queue[key] for key in sorted(self.queue))
            movies = [movie for movie in sorted_movies if _is_due(movie, self.now)][
                :batch_size
            ]
            batch = self.ledger[f"fetch_{run_id}_{batch_number}"] = {
                "batch_id": f"fetch_{run_id}_{batch_number}",
                "run_id": run_id,
                "status": "loaded",
                "reserved_requests": 2 * len(movies),
                "requests_used": 0,
                "stop_requested": False,
                "created_at": self.now,
            }
            for movie in movies:
                requests_before = batch["requests_used"]
                movie.update(active_batch_id=None, claimed_at=None)
                if not batch["stop_requested"]:
                    self.look_up(movie, batch)
                if batch["stop_requested"]:
                    movie.update(
                        status="retry_pending",
                        next_retry_at=self.now + timedelta(days=1),
                    )
                self.claimed[movie["source_movie_id"]] = (
                    batch_number,
                    batch["requests_used"] - requests_before,
                )
            if not movies or batch["stop_requested"]:
                break
        return self

    def metadata(self):
        """Return the IMDb ID and title (if any) from each movie's latest successful attempt."""
        metadata_by_movie = {}
        for row in sorted(self.log, key=_recency_key):
            if row["outcome"] == "succeeded" and row["is_final"]:
                body = classify_response(200, row["payload"], None)[2] or {}
                title = (
                    row["requested_title"]
                    if body.get("Title") is None
                    else body["Title"]
                )
                title_field = {} if title is None else {"movie_title": title}
                metadata_by_movie[row["source_movie_id"]] = title_field | {
                    "imdb_id": body.get("imdbID")
                }
        return metadata_by_movie

    @staticmethod
    def takings(rows):
        with localcontext(prec=38):
            return {
                "row_count": len(rows),
                "total_revenue": sum(row["revenue"] for row in rows),
            }

    def remaining(self, run_id, limits):
        daily_usage = run_usage = 0
        for batch in self.ledger.values():
            requests = batch[
                "requests_used" if batch["status"] == "loaded" else "reserved_requests"
            ]
            daily_usage += requests * (batch["created_at"].date() == self.now.date())
            run_usage += requests * (batch["run_id"] == run_id)
        return min(limits.daily_budget - daily_usage, limits.run_budget - run_usage)

    def look_up(self, movie, batch, years_back=0):
        year = movie["estimated_release_year"] - years_back
        status, text = self.answers.get((movie["source_title"], year), (None, None))
        outcome, message, body = classify_response(status, text, year)
        is_final = outcome != "not_found" or years_back == 1
        self.log.append(
            {
                "attempt_id": f"new-{len(self.log)}",
                "batch_id": batch["batch_id"],
                "run_id": batch["run_id"],
                "source_movie_id": movie["source_movie_id"],
                "requested_title": movie["source_title"],
                "requested_year": year,
                "requested_at": self.now,
                "http_status": status,
                "error_message": message,
                "payload": None if body is None else json.dumps(body),
                "outcome": outcome,
                "is_final": is_final,
                "loaded_at": self.now,
            }
        )
        batch["requests_used"] += 1
        batch["stop_requested"] = outcome in FATAL_OUTCOMES
        movie["attempt_count"] += 1
        movie.update(status=outcome, http_status=status, last_error=message)
        movie.update(last_requested_year=year, last_attempt_at=self.now)
        retry_at = self.now + timedelta(hours=1)
        movie["next_retry_at"] = retry_at if outcome == "retry_pending" else None
        if outcome == "succeeded":
            movie.update(matched_imdb_id=body["imdbID"], last_success_at=self.now)
        if not is_final:
            self.look_up(movie, batch, years_back=1)


def _recency_key(attempt):
    requested_at = attempt["requested_at"]
    return (
        bool(requested_at),
        requested_at or NOW,
        attempt["loaded_at"],
        attempt["attempt_id"],
    )


def _is_due(movie, now):
    is_pending = (
        movie["status"] in ("pending", "retry_pending")
        and movie["last_success_at"] is None
    )
    return is_pending and (movie["next_retry_at"] or now) <= now
