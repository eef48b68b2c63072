"""Redact metadata service responses for safe storage and classify their outcomes."""

import json

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    length,
    lit,
    lower,
    replace,
    struct,
    when,
)

from reeltally import states
from reeltally.functions.payloads import (
    parse_json_object,
    get_scalar_text,
    normalize_json_escapes,
)
from reeltally.functions.text import trim_whitespace
from reeltally.settings import validate_credential

REDACTED = "[REDACTED]"

# HTTP statuses and lowercase error text that identify quota, API key and not-found errors.
QUOTA_STATUSES, QUOTA_PHRASE = (429,), "limit"
KEY_STATUSES, KEY_PHRASE = (401, 403), "api key"
NOT_FOUND_ERROR = "movie not found!"

# Fallback error messages, stored when the service does not return one.
CONNECTION_FAILURE = "OMDb connection failure or timeout"
INVALID_RESPONSE = "Invalid OMDb response"


def redact_responses(responses: DataFrame, credential: str) -> DataFrame:
    """Replace ``response_text`` with a credential-redacted ``payload`` and count the redactions.

    A body is kept only if it is a JSON object and has an HTTP status. JSON escapes are normalized
    first so that they cannot hide the credential. ``document`` is the payload parsed as a variant.
    """
    escaped_credential = json.dumps(
        validate_credential(credential), ensure_ascii=False
    )[1:-1]
    # Use a scalar subquery because a literal would expose the credential in plans and event logs.
    secret = responses.sparkSession.createDataFrame(
        pa.table({"secret": [escaped_credential]})
    ).scalar()

    text = col("response_text")
    removed_chars = length("_body") - length(replace("_body", secret))
    return (
        responses.withColumn(
            "document", when(isnotnull("http_status"), parse_json_object(text))
        )
        .withColumn("_body", when(isnotnull("document"), normalize_json_escapes(text)))
        .withColumns(
            {
                "payload": replace("_body", secret, lit(REDACTED)),
                "redactions": coalesce(
                    (removed_chars / len(escaped_credential)).cast("bigint"), lit(0)
                ),
            }
        )
        .withColumn(
            "document",
            when(expr("redactions > 0"), parse_json_object("payload")).otherwise(
                col("document")
            ),
        )
        .drop("response_text", "_body")
    )


def classify_responses(responses: DataFrame, credential: str) -> DataFrame:
    """Redact responses and add ``outcome``, ``error_message`` and, on success, ``imdb_id``.

    Classification uses ``http_status``, the body and ``requested_year``. A result that is not a
    movie from the requested year is flagged for manual review instead of being matched.
    """
    field_names = ("Error", "Response", "Type", "Year", "imdbID")
    response_fields = struct(
        *(
            coalesce(get_scalar_text("document", name), lit("")).alias(name)
            for name in field_names
        )
    )
    return (
        redact_responses(responses, credential)
        .withColumn("_said", response_fields)
        .withColumn("outcome", _outcome())
        .withColumns(
            {
                "error_message": _error_message(),
                "imdb_id": expr(
                    f"if(outcome = '{states.SUCCEEDED}', _said.imdbID, NULL)"
                ),
            }
        )
        .drop("document", "redactions", "_said")
    )


def _outcome() -> Column:
    status = col("http_status")
    error = lower("_said.Error")
    is_match = expr(
        "_said.imdbID != '' AND _said.Type = 'movie' AND _said.Year = string(requested_year)"
    )
    match_outcome = when(is_match, states.SUCCEEDED).otherwise(states.NEEDS_REVIEW)
    return (
        when(status.isNull(), states.RETRY_PENDING)
        .when(
            status.isin(*QUOTA_STATUSES) | error.contains(QUOTA_PHRASE),
            states.QUOTA_EXCEEDED,
        )
        .when(
            status.isin(*KEY_STATUSES) | error.contains(KEY_PHRASE),
            states.CONFIGURATION_ERROR,
        )
        .when(status != 200, states.RETRY_PENDING)
        .when(expr("_said.Response = 'True'"), match_outcome)
        .when(trim_whitespace(error) == NOT_FOUND_ERROR, states.NOT_FOUND)
        .otherwise(states.RETRY_PENDING)
    )


def _error_message() -> Column:
    return expr(f"""CASE
            WHEN http_status IS NULL THEN '{CONNECTION_FAILURE}'
            WHEN _said.Error != '' THEN _said.Error
            WHEN outcome != '{states.RETRY_PENDING}' THEN NULL
            WHEN http_status != 200 THEN concat('HTTP ', http_status)
            ELSE '{INVALID_RESPONSE}'
        END""")
