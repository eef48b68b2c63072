"""Shared DuckDB SQL fragments for building expected results.

These share no code with the Spark jobs, so a bug cannot be masked by appearing in both.
"""

NOW = "TIMESTAMPTZ '2024-01-30 12:00:00+00'"
FATAL_OUTCOMES = "('quota_exceeded', 'configuration_error')"
IS_MATCH = "(outcome = 'succeeded' AND is_final)"
IS_DUE = f"""(status IN ('pending', 'retry_pending') AND last_success_at IS NULL
    AND coalesce(next_retry_at <= {NOW}, true))"""
CHARGED_REQUESTS = (
    "CASE WHEN status = 'loaded' THEN requests_used ELSE reserved_requests END"
)
PERIOD = (
    "unnest(['all', strftime(revenue_date, '%Y'), strftime(revenue_date, '%Y-%m')])"
)
ATTEMPT_FIELDS = """attempt_id, batch_id, run_id, source_movie_id, requested_title, requested_year,
    requested_at, http_status, error_message, payload, outcome, is_final"""

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"


def trim(text: str) -> str:
    return f"regexp_replace({text}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def blank(text: str) -> str:
    return f"coalesce({trim(text)} = '', true)"


def cleaned(text: str) -> str:
    return f"nullif(nullif({trim(text)}, ''), 'N/A')"


def normalize_text(text: str) -> str:
    return f"lower(regexp_replace({trim(text)}, '{_WHITESPACE_PATTERN}+', ' ', 'g'))"


def utc_day(timestamp: str) -> str:
    return f"make_timestamp(epoch_us({timestamp}))::DATE"


def as_money(amount: str) -> str:
    return f"coalesce({amount}, 0)::DECIMAL(38, 9)"


def share(numerator: str, denominator: str) -> str:
    return f"CASE WHEN {denominator} > 0 THEN ({numerator})::DOUBLE / ({denominator})::DOUBLE END"


def as_date(text: str) -> str:
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?')
        AND {text} NOT LIKE '0000%'
        THEN try_cast({text} AS DATE) END"""


def as_integer(text: str) -> str:
    return rf"try_cast(regexp_extract({trim(text)}, '^[+-]?\d+$') AS BIGINT)"


def as_decimal(text: str) -> str:
    number_pattern = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"
    return (
        f"try_cast(regexp_extract({trim(text)}, '{number_pattern}') AS DECIMAL(38, 9))"
    )


def as_json_object(text: str) -> str:
    return f"""CASE WHEN json_valid({text}) THEN
        CASE WHEN json_type({text}) = 'OBJECT' THEN {text} END END"""


def extract_json_scalar(text: str, key: str) -> str:
    return f"""CASE WHEN json_type({as_json_object(text)}, '$.{key}') NOT IN ('ARRAY', 'OBJECT')
        THEN json_extract_string({as_json_object(text)}, '$.{key}') END"""


def select_identities(revenue_table: str) -> str:
    """Build a query for the identity and movie key of each title in a revenue table."""
    identity_json = """to_json({'title': title, 'first_revenue_date': revenue_date,
        'first_distributor': distributor})::VARCHAR"""
    return f"""
    SELECT (bits - CASE WHEN bits > 9223372036854775807 THEN 18446744073709551616
        ELSE 0 END)::BIGINT
        AS source_movie_id, * EXCLUDE (bits)
    FROM (
        SELECT ('0x' || md5({identity_json})[:16])::UBIGINT::HUGEINT AS bits, title AS source_title,
            revenue_date AS first_revenue_date, distributor AS first_distributor
        FROM {revenue_table}
        QUALIFY row_number() OVER (PARTITION BY title ORDER BY revenue_date, id) = 1
    )"""


def select_metadata(log_table: str) -> str:
    """Build a query for the typed metadata of each successful final attempt in an attempt log."""
    votes = f"replace({extract_json_scalar('payload', 'imdbVotes')}, ',', '')"
    return f"""
    SELECT source_movie_id, requested_title AS source_title,
        {extract_json_scalar("payload", "imdbID")} AS imdb_id,
        {extract_json_scalar("payload", "Title")} AS omdb_title,
        {as_integer(extract_json_scalar("payload", "Year"))} AS release_year,
        nullif({extract_json_scalar("payload", "Genre")}, 'N/A') AS genres,
        nullif({extract_json_scalar("payload", "Director")}, 'N/A') AS director,
        nullif({extract_json_scalar("payload", "Country")}, 'N/A') AS country,
        {as_decimal(extract_json_scalar("payload", "imdbRating"))} AS imdb_rating,
        {as_integer(votes)} AS imdb_votes,
        requested_at AS omdb_fetched_at, loaded_at, attempt_id
    FROM {log_table} WHERE {IS_MATCH}"""


def select_latest_metadata(log_table: str) -> str:
    """Build a query for the latest ``select_metadata`` row per movie."""
    return f"""
    SELECT DISTINCT ON (source_movie_id) * EXCLUDE (loaded_at, attempt_id)
    FROM ({select_metadata(log_table)})
    ORDER BY omdb_fetched_at DESC NULLS LAST, loaded_at DESC, attempt_id DESC"""
