"""Deterministic hash-based surrogate keys that need no lookup table or sequence."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    md5,
    struct,
    substring,
    to_json,
    xxhash64,
)


def movie_key(
    title_col: str, first_date_col: str, first_distributor_col: str
) -> Column:
    """Compute a signed 64-bit movie key from the first eight MD5 bytes of its JSON natural key.

    JSON delimits the three fields unambiguously, distinguishes a null distributor from any
    string, and lets other systems reproduce the key.
    """
    natural_key = struct(
        col(title_col).alias("title"),
        col(first_date_col).cast("string").alias("first_revenue_date"),
        col(first_distributor_col).alias("first_distributor"),
    )
    digest = md5(to_json(natural_key, {"ignoreNullFields": "false"}))
    return conv(substring(digest, 1, 16), 16, -10).cast("bigint")


def distributor_key(distributor: Column | str) -> Column:
    """Hash a cleaned distributor name into a surrogate key. A null distributor also gets a key."""
    return xxhash64(distributor)


def attempt_id(batch_id_col: str, movie_id_col: str, year_col: str) -> Column:
    """Compute an id that is unique per batch and request, and stable across task retries."""
    return md5(concat_ws("/", batch_id_col, movie_id_col, year_col))
