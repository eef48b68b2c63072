"""Repairs and incremental refreshes of stored tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, trunc

from reeltally.functions.measures import total
from reeltally.operators import identities, marts, revenue_merge
from reeltally.operators.keyed import stack, upsert_sparse
from reeltally.plans import ingest, registration
from reeltally.plans.marts import build_mart_write
from reeltally.sources import tables
from reeltally.sources.warehouse import Warehouse, Write


def backfill_movie_keys(warehouse: Warehouse) -> DataFrame:
    """Assign every revenue row its title's current key and return each row's old and new keys.

    Ignores the queue and preserves audit columns, since rekeying does not count as a record update.
    """
    before = warehouse.read(tables.BRONZE_REVENUE)
    current_identities = registration.compute_current_identities(warehouse)
    warehouse.publish(
        "backfill", registration.build_rekey_write(warehouse, current_identities)
    )
    with_previous_key = before.withColumn("previous_movie_id", col("source_movie_id"))
    return identities.assign_movie_keys(
        with_previous_key, current_identities
    ).selectExpr(
        "id",
        "title",
        "previous_movie_id",
        "source_movie_id",
        """CASE
            WHEN previous_movie_id IS NULL THEN 'assigned'
            WHEN previous_movie_id != source_movie_id THEN 'rekeyed'
            ELSE 'unchanged'
        END AS key_change""",
        "loaded_at",
        "updated_at",
        "run_id",
    )


def migrate_movie_keys(warehouse: Warehouse) -> DataFrame:
    """Migrate revenue and the attempt log to current keys atomically; return a per-title summary.

    Rekeying only the revenue would orphan the metadata fetched under a movie's old key.
    """
    log = warehouse.read(tables.ATTEMPT_LOG)
    current_identities = registration.compute_current_identities(warehouse)
    key_changes = (
        identities.build_current_key_map(
            warehouse.read(tables.MOVIE_CONTROL), current_identities
        )
        .filter("source_movie_id != current_movie_id")
        .withColumnRenamed("source_movie_id", "old_movie_id")
    )
    draft = warehouse.draft(Write(tables.MOVIE_KEY_MAP, key_changes))
    key_map = draft.read(tables.MOVIE_KEY_MAP)
    affected = log.join(
        key_map, col("source_movie_id") == col("old_movie_id"), "left_semi"
    )
    log_write = warehouse.editing(
        tables.ATTEMPT_LOG,
        affected,
        lambda existing: identities.rekey_attempts(existing, key_map),
    )
    warehouse.commit(
        "migrate",
        draft.draft(
            log_write, registration.build_rekey_write(warehouse, current_identities)
        ),
    )

    migrated_log = warehouse.read(tables.ATTEMPT_LOG)
    summary_inputs = stack(
        key_map.selectExpr("current_movie_id AS source_movie_id", "old_movie_id"),
        migrated_log.select("source_movie_id", "attempt_id"),
        marts.filter_successful_attempts(log).selectExpr(
            "source_movie_id", "true AS matched_before"
        ),
        marts.current_metadata(migrated_log).selectExpr(
            "source_movie_id", "true AS matched_after", "imdb_id"
        ),
    )
    summary = summary_inputs.groupBy("source_movie_id").agg(
        count("old_movie_id").alias("old_keys"),
        count("attempt_id").alias("logged_attempts"),
        *(
            F.max(name).alias(name)
            for name in ("matched_before", "matched_after", "imdb_id")
        ),
    )
    return (
        current_identities.join(summary, "source_movie_id", "left")
        .selectExpr("source_title AS title", *summary.columns)
        .fillna(0)
        .fillna(False)
    )


def merge_and_refresh(warehouse: Warehouse, deliveries: ingest.Deliveries) -> DataFrame:
    """Merge deliveries and rewrite only the affected month partitions of ``silver_revenue``.

    The silver table is built first if missing; otherwise it must be up to date. Both tables are
    updated in one commit. Returns each month's row count and revenue before and after.
    """
    silver = tables.SILVER_REVENUE
    if not warehouse.folders(silver):
        warehouse.publish("build_silver", build_mart_write(warehouse, silver))
    before = warehouse.read(silver)

    merge = ingest.Merge.prepare(warehouse, deliveries)
    old_rows = marts.clean_revenue(revenue_merge.rows_before(merge.changes))
    new_rows = marts.clean_revenue(revenue_merge.rows_after(merge.changes))
    # Identical old and new rows cancel out: the change was reverted or is removed by cleaning.
    net_changes = (
        stack(old_rows.withColumn("side", lit(-1)), new_rows.withColumn("side", lit(1)))
        .groupBy(*silver.columns)
        .agg(F.sum("side").alias("side"))
        .filter("side != 0")
    )
    upserts = net_changes.filter("side > 0").drop("side")
    silver_write = warehouse.editing(
        silver,
        net_changes,
        lambda existing: upsert_sparse(existing, upserts, "revenue_id"),
    )
    warehouse.publish("merge", *merge.writes(), silver_write)

    month = trunc("revenue_date", "month").alias("month_start")
    return (
        stack(
            before.select(month, col("revenue").alias("before")),
            warehouse.read(silver).select(month, col("revenue").alias("after")),
            net_changes.select(month, "revenue_id").distinct(),
        )
        .groupBy("month_start")
        .agg(
            count("before").alias("rows_before"),
            total("before").alias("revenue_before"),
            count("after").alias("rows_after"),
            total("after").alias("revenue_after"),
            count("revenue_id").alias("changed_ids"),
        )
        .withColumn("rewritten", col("changed_ids") > 0)
    )
