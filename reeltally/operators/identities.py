"""Movie identity resolution, key assignment and lookup queue maintenance.

Deliveries have no movie id. A title is identified by its exact text together with the date and
raw distributor of its earliest record, so a late-arriving record can change its key.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    expr,
    first,
    isnull,
    lit,
    min_by,
    struct,
    trunc,
    when,
    xxhash64,
    year,
)

from reeltally import states
from reeltally.functions.keys import movie_key
from reeltally.operators.keyed import (
    first_per_key,
    join_sparse,
    join_skewed,
    split_by_keys,
    stack,
)
from reeltally.session import materialize
from reeltally.sources.tables import MOVIE_CONTROL

IDENTITY_COLUMNS = ("source_title", "first_revenue_date", "first_distributor")

# Revenue columns needed to derive an identity.
RECORD_COLUMNS = ("title", "revenue_date", "id", "distributor")

# A set of deliveries is stored as a bitmask in one positive 64-bit integer.
MAX_TRACKED_DELIVERIES = 62


def build_movie_identities(revenue: DataFrame) -> DataFrame:
    """Return each title's identity, ``source_movie_id`` and ``row_count``.

    Ties on the earliest date are broken by the lowest id.
    """
    earliest = first_per_key(
        revenue.select(*RECORD_COLUMNS),
        ["title"],
        ["revenue_date", "id"],
        F.count("*").alias("row_count"),
    )
    return derive_identity_and_key(earliest, "row_count")


def union_identities(identities: DataFrame, control: DataFrame) -> DataFrame:
    """Union the computed and queued identities, keyed by ``movie_key``."""
    columns = [col("source_movie_id").alias("movie_key"), *IDENTITY_COLUMNS]
    return identities.select(columns).unionByName(control.select(columns))


def key_collisions(
    identities: DataFrame, key: Sequence[str] = ("movie_key",)
) -> DataFrame:
    """Return keys that map to multiple identities. Merging on them would conflate movies."""
    return (
        identities.select(*key, *IDENTITY_COLUMNS)
        .distinct()
        .groupBy(*key)
        .agg(
            F.count("*").alias("identity_count"),
            F.min("source_title").alias("first_title"),
            F.max("source_title").alias("last_title"),
        )
        .filter("identity_count > 1")
    )


def assign_movie_keys(revenue: DataFrame, identities: DataFrame) -> DataFrame:
    """Set ``source_movie_id`` on revenue rows whose title is in ``identities``.

    All other rows and columns are unchanged.
    """
    titles = identities.withColumnRenamed("source_title", "title")
    current_keys = titles.selectExpr("title", "source_movie_id AS _current")
    return (
        join_skewed(revenue, current_keys, ["title"], spread_by=["id"], counts=titles)
        .withColumn("source_movie_id", coalesce("_current", "source_movie_id"))
        .select(revenue.columns)
    )


def split_by_stale_keys(
    revenue: DataFrame, identities: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``revenue`` into the rows that ``assign_movie_keys`` may change and the rest.

    Only the distinct (title, key) pairs are shuffled to find them.
    """
    pair_hash = xxhash64("title", "source_movie_id")
    current_keys = identities.selectExpr(
        "source_title AS title", "source_movie_id AS _current"
    )
    stale = (
        revenue.select("title", "source_movie_id")
        .distinct()
        .join(current_keys, "title")
        .filter("source_movie_id IS DISTINCT FROM _current")
        .select(pair_hash.alias("_pair"))
    )
    candidates, unchanged = split_by_keys(
        revenue.withColumn("_pair", pair_hash), materialize(stale, "stale"), "_pair"
    )
    return candidates.drop("_pair"), unchanged.drop("_pair")


def find_stale_key_months(revenue: DataFrame, identities: DataFrame) -> DataFrame:
    """Return one ``revenue_date`` per month in which any row lacks its title's current key."""
    current_keys = identities.select(
        col("source_title").alias("title"), "source_movie_id"
    )
    return (
        revenue.select(
            "title", "source_movie_id", trunc("revenue_date", "month").alias("month")
        )
        .distinct()
        .join(current_keys, ["title", "source_movie_id"], "left_anti")
        .select(col("month").alias("revenue_date"))
    )


def enqueue_movies(control: DataFrame, identities: DataFrame) -> DataFrame:
    """Add new identities to the lookup queue as pending.

    Existing pending movies with no attempts have their date and year refreshed from the identity.
    All other rows are unchanged, even if their title now has a different key.
    """
    incoming = identities.select(
        "source_movie_id", struct(*IDENTITY_COLUMNS).alias("found")
    )
    is_new = isnull("source_title")
    is_untried = expr(
        f"found IS NOT NULL AND status = '{states.PENDING}' AND attempt_count = 0"
    )
    updates = {
        "source_title": (is_new, col("found.source_title")),
        "first_distributor": (is_new, col("found.first_distributor")),
        "status": (is_new, states.PENDING),
        "attempt_count": (is_new, 0),
        "first_revenue_date": (is_new | is_untried, col("found.first_revenue_date")),
        "estimated_release_year": (
            is_new | is_untried,
            year("found.first_revenue_date"),
        ),
    }
    return (
        control.join(incoming, "source_movie_id", "full")
        .withColumns(
            {name: when(*case).otherwise(col(name)) for name, case in updates.items()}
        )
        .select(MOVIE_CONTROL.columns)
    )


def build_current_key_map(control: DataFrame, identities: DataFrame) -> DataFrame:
    """Add the title's ``current_movie_id`` to each queue row, or null if it no longer exists."""
    current = identities.select(
        "source_title", col("source_movie_id").alias("current_movie_id")
    )
    return join_skewed(
        control, current, ["source_title"], spread_by=["source_movie_id"]
    )


def rekey_attempts(log: DataFrame, key_map: DataFrame) -> DataFrame:
    """Remap attempts from ``old_movie_id`` to ``current_movie_id``. Unmapped keys are unchanged."""
    lookup = key_map.withColumnRenamed("old_movie_id", "source_movie_id")
    return (
        join_skewed(log, lookup, ["source_movie_id"], spread_by=["attempt_id"])
        .withColumn("source_movie_id", coalesce("current_movie_id", "source_movie_id"))
        .select(log.columns)
    )


def build_identity_history(
    revenue: DataFrame, changes: DataFrame, delivery_ids: Sequence[str]
) -> DataFrame:
    """Compute, in a single pass, every identity that a title has after any of the deliveries.

    Bit n of ``held`` is set if the identity is in effect after the n-th delivery. Each record
    version has a similar bitmask of the deliveries for which it is current, and it determines its
    title's identity wherever no earlier record of that title is also current. Versions with equal
    bitmasks are reduced to the earliest before the window, which therefore processes at most
    1,953 rows for even the largest title.
    """
    if not 0 < len(delivery_ids) <= MAX_TRACKED_DELIVERIES:
        raise ValueError(f"Pass 1 to {MAX_TRACKED_DELIVERIES} deliveries at a time")

    def mask_before(delivery_col: str) -> Column:
        """Return the bitmask of deliveries before the given one, or of all if it is null."""
        position = array_position(lit(list(delivery_ids)), col(delivery_col)) - 1
        count = coalesce(position, lit(len(delivery_ids))).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), count) - 1

    first_changes = changes.groupBy("id").agg(
        min_by("delivery_id", mask_before("delivery_id")).alias("replaced_by")
    )
    stored = join_sparse(revenue, first_changes, "id", "left").select(
        *RECORD_COLUMNS, mask_before("replaced_by").alias("current")
    )
    delivered = changes.select("*", "new.*").select(
        *RECORD_COLUMNS,
        (mask_before("replaced_by") - mask_before("delivery_id")).alias("current"),
    )
    candidates = first_per_key(
        stored.unionByName(delivered),
        ["title", "current"],
        ["revenue_date", "id"],
        F.count("*").alias("row_count"),
    )

    title_window = Window.partitionBy("title")
    preceding_rows = title_window.orderBy("revenue_date", "id").rowsBetween(
        Window.unboundedPreceding, -1
    )
    covered_mask = coalesce(bit_or("current").over(preceding_rows), lit(0))
    identities = (
        candidates.withColumns(
            {
                "held": col("current").bitwiseAND(bitwise_not(covered_mask)),
                "row_count": F.sum("row_count").over(title_window),
            }
        )
        .filter("held != 0")
        .groupBy("title", "revenue_date", "distributor", "row_count")
        .agg(bit_or("held").alias("held"))
    )
    return derive_identity_and_key(identities, "row_count", "held")


def first_delivery_index(delivery_mask: Column) -> Column:
    """Return the zero-based index of the first delivery in a non-zero bitmask."""
    return bit_count(delivery_mask.bitwiseAND(-delivery_mask) - 1)


def find_colliding_identities(history: DataFrame, control: DataFrame) -> DataFrame:
    """Return history rows whose key already belongs to a different queued or earlier identity."""
    identities = stack(control.select("source_movie_id", *IDENTITY_COLUMNS), history)
    precedence_window = Window.partitionBy("source_movie_id").orderBy(
        first_delivery_index(col("held")), *IDENTITY_COLUMNS
    )
    identity = struct(*IDENTITY_COLUMNS)
    return (
        identities.withColumn(
            "usurps", identity != first(identity).over(precedence_window)
        )
        .filter("usurps")
        .drop("usurps")
    )


def derive_identity_and_key(earliest: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive each title's identity and key from its earliest record, keeping ``extra_cols``."""
    renamed = earliest.withColumnsRenamed(
        dict(
            zip(("title", "revenue_date", "distributor"), IDENTITY_COLUMNS, strict=True)
        )
    )
    return renamed.select(
        movie_key(*IDENTITY_COLUMNS).alias("source_movie_id"),
        *IDENTITY_COLUMNS,
        *extra_cols,
    )
