"""Skew-resistant deduplication, upserts and joins by key."""

from collections.abc import Sequence
from functools import reduce
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from reeltally.session import fits_broadcast

ROWS_PER_SLICE = 50_000

# Approximate cap on slices (salt buckets) per table. Beyond 50 billion rows, the slices grow.
SLICES_PER_TABLE = 2**20

# Maximum number of 64-bit words in a Bloom filter (16 MB including their indexes). It rejects 90%
# of non-matching rows at ten million keys; more keys only raise the false positive rate.
BLOOM_WORDS = 2**20


def first_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's first row by ``order_by``, with any ``aggregates`` over all its rows.

    Nulls sort first. This uses an aggregation, so each task shuffles at most one row per key.
    """
    return _deduplicate_by_key(
        rows, key, F.min(_sort_struct(rows, key, order_by)), aggregates
    )


def last_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return each key's last row by ``order_by``. See ``first_per_key``."""
    return _deduplicate_by_key(
        rows, key, F.max(_sort_struct(rows, key, order_by)), aggregates
    )


def upsert(stored: DataFrame, updates: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``stored``, replacing rows that have the same key."""
    return stored.join(updates.select(*key), list(key), "left_anti").unionByName(
        updates
    )


def upsert_sparse(stored: DataFrame, updates: DataFrame, key: str) -> DataFrame:
    """Upsert a small fraction of a large table's rows without shuffling the rest."""
    return join_sparse(stored, updates.select(key), key, "left_anti").unionByName(
        updates
    )


def join_sparse(
    rows: DataFrame, other: DataFrame, key: str, how: Literal["left", "left_anti"]
) -> DataFrame:
    """Join ``rows`` to ``other`` when few rows match. Definite non-matches bypass the join."""
    if fits_broadcast(other):
        return rows.join(other, key, how)
    candidates, unmatched = split_by_keys(rows, other, key)
    return stack(candidates.join(other, key, how), unmatched)


def split_by_keys(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without a shuffle, into those whose key may be in ``keys`` and the rest.

    The split is exact if the keys can be broadcast. Larger sets use ``split_by_bloom_filter``.
    """
    if not fits_broadcast(distinct_keys := keys.select(key).distinct()):
        return split_by_bloom_filter(rows, keys, key)
    distinct_keys = broadcast(distinct_keys)
    return rows.join(distinct_keys, key, "left_semi"), rows.join(
        distinct_keys, key, "left_anti"
    )


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into possible matches and definite non-matches using a Bloom filter.

    The filter's size is bounded regardless of the number of keys. The first DataFrame can contain
    false positives and is the only one that needs to be shuffled for an exact join.
    """
    word_index = f"pmod(xxhash64({key}), {BLOOM_WORDS})"
    mask = " | ".join(
        f"shiftleft(1L, int(xxhash64({key}) >> {n} & 63))" for n in (40, 46, 52)
    )
    bloom = keys.groupBy(expr(word_index).alias("_word")).agg(
        expr(f"bit_or({mask}) AS _bits")
    )
    might_contain = expr(f"_word = {word_index} AND _bits | {mask} = _bits")
    return (
        rows.join(broadcast(bloom), might_contain, "left_semi"),
        rows.join(broadcast(bloom), might_contain, "left_anti"),
    )


def stack(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls.

    Grouping the result by key combines several tables in one shuffle, with no join.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def join_skewed(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, key, how)`` where ``rows`` may have hot keys.

    A lookup within the session's broadcast threshold is broadcast, so ``rows`` is not shuffled.
    Larger lookups use ``join_salted``.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(key), how)
    return join_salted(rows, lookup, key, spread_by, how, counts)


def join_salted(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "left",
    counts: DataFrame | None = None,
    rows_per_slice: int = ROWS_PER_SLICE,
    hint: str | None = None,
) -> DataFrame:
    """Compute ``rows.join(lookup, key, how)``, salting hot keys to distribute them across tasks.

    A hot key's rows are assigned to slices (salt buckets) by the hash of ``spread_by``, and its
    lookup rows are replicated once per slice. The salt is deterministic, so a retried task
    produces the same assignment. Pass ``counts``, with the key and its ``row_count``, to skip the
    counting pass. ``hint`` sets the join strategy; a hint on either input would not propagate to
    the join.
    """
    if how not in ("left", "inner", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would repeat the copied lookup rows")
    if counts is None:
        counts = rows.groupBy(*key).agg(count("*").alias("row_count"))
    hot_keys = broadcast(find_hot_keys(counts, key, rows_per_slice))
    is_hot = col("_hot_key") == xxhash64(*key)
    num_slices = coalesce("_slices", lit(1))
    salted = rows.join(hot_keys, is_hot, "left").withColumn(
        "_salt", pmod(xxhash64(*spread_by), num_slices)
    )
    replicated = lookup.join(hot_keys, is_hot, "left").withColumn(
        "_salt", explode(sequence(lit(0), num_slices - 1))
    )
    salted, replicated = (df.drop("_hot_key", "_slices") for df in (salted, replicated))
    return salted.join(
        replicated.hint(hint) if hint else replicated, [*key, "_salt"], how
    ).drop("_salt")


def find_hot_keys(
    counts: DataFrame, key: Sequence[str], rows_per_slice: int
) -> DataFrame:
    """Return the hash (``_hot_key``) and slice count (``_slices``) of keys that exceed one slice.

    The slice size is at least ``1 / SLICES_PER_TABLE`` of all rows, so fewer than
    ``SLICES_PER_TABLE`` keys can be hot and the result is under 16 MB at any scale.
    """
    total_rows = counts.agg(F.sum("row_count")).scalar()
    num_slices = col("row_count") / greatest(
        lit(rows_per_slice), total_rows / SLICES_PER_TABLE
    )
    return (
        counts.filter(num_slices > 1)
        .select(xxhash64(*key).alias("_hot_key"), ceil(num_slices).alias("_slices"))
        .groupBy("_hot_key")
        .agg(F.max("_slices").alias("_slices"))
    )


def _sort_struct(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> Column:
    return struct(
        *order_by, *(name for name in rows.columns if name not in (*key, *order_by))
    )


def _deduplicate_by_key(
    rows: DataFrame, key: Sequence[str], row_agg: Column, aggregates: Sequence[Column]
) -> DataFrame:
    return (
        rows.groupBy(*key)
        .agg(row_agg.alias("_row"), *aggregates)
        .select("*", "_row.*")
        .drop("_row")
    )
