"""Exact deduplication using a content index that supports incremental inserts and deletes.

The index is sharded by digest. Each shard stores its contents and a cuckoo filter of their digests.
A filter miss means the digest is new; a filter hit is verified against the stored content. A filter
that overflows is rebuilt from the stored digests with a larger capacity.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    length,
    lit,
    pmod,
    replace,
    sha2,
    struct,
    substring,
    unhex,
    xxhash64,
)

from reeltally.llm.arrays import iter_chunk_slices
from reeltally.llm.corpus import (
    corpus_bytes,
    drop_rows,
    id_and_text,
    leaves_only_its_result,
)
from reeltally.llm.cuckoo import CuckooFilter
from reeltally.operators.keyed import join_skewed
from reeltally.session import materialize

# The initial shard size is small enough to let a new index grow 100x.
SHARD_BYTES = 1 << 19

# Row kinds, in the order a shard processes them: filter, existing entries, then changes.
# The filter row stores the serialized filter table in its content column.
_FILTER, _ENTRY, _INSERTION, _DELETION = range(4)
_SHARD_ROW_SCHEMA = (
    "shard long, kind int, digest binary, content binary, keep_id long, keep_length int, "
    "group_size long"
)


@dataclass(frozen=True)
class ContentIndex:
    """An index of exact-duplicate groups. ``rows`` can be written to Parquet and read back.

    Texts are compared with ASCII whitespace removed, and null is treated as empty. A group's
    canonical document has the most code points, with ties broken by smallest id (nulls last).
    """

    rows: DataFrame
    shards: int

    @classmethod
    def empty(cls, spark: SparkSession, shards: int) -> "ContentIndex":
        return cls(spark.createDataFrame([], _SHARD_ROW_SCHEMA).limit(0), shards)

    @classmethod
    def of(cls, docs: DataFrame) -> "ContentIndex":
        shards = corpus_bytes(docs, per_row=512) // SHARD_BYTES + 1
        return cls.empty(docs.sparkSession, shards).insert(docs)

    def insert(self, docs: DataFrame) -> "ContentIndex":
        """Return a new index with ``docs`` added to their duplicate groups."""
        return self._changed(docs, _INSERTION)

    def delete(self, docs: DataFrame) -> "ContentIndex":
        """Return a new index without the groups matching ``docs``. Unknown texts are ignored."""
        return self._changed(docs, _DELETION)

    def groups(self) -> DataFrame:
        """Return one row per group with its SHA-256 ``digest``, ``keep_id`` and ``group_size``."""
        return self.rows.filter(col("kind") == _ENTRY).select(
            "digest", "keep_id", "group_size"
        )

    def _changed(self, docs: DataFrame, kind: int) -> "ContentIndex":
        changes = (
            id_and_text(docs)
            .withColumn("content", _content_bytes())
            .withColumn("digest", _digest(col("content")))
            .select(
                pmod(xxhash64(substring("digest", 1, 8)), lit(self.shards)).alias(
                    "shard"
                ),
                lit(kind).alias("kind"),
                "digest",
                "content",
                col("doc_id").alias("keep_id"),
                coalesce(length("text"), lit(0)).alias("keep_length"),
                lit(1).cast("bigint").alias("group_size"),
            )
        )
        updated_rows = (
            self.rows.unionByName(
                changes.mapInArrow(_preaggregate_duplicates, _SHARD_ROW_SCHEMA)
            )
            .repartition("shard")
            .sortWithinPartitions("shard", "kind")
            .mapInArrow(_update_shards, _SHARD_ROW_SCHEMA)
        )
        return ContentIndex(materialize(updated_rows, "content-index"), self.shards)


@leaves_only_its_result
def exact_duplicate_groups(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` per row.

    See ``ContentIndex`` for how texts are compared and the canonical document is chosen. Duplicate
    rows are each counted and returned. A row is ``kept`` if its id equals ``keep_id`` (null-safe).
    """
    groups = ContentIndex.of(docs).groups()
    doc_digests = id_and_text(docs).select(
        "doc_id", _digest(_content_bytes()).alias("digest")
    )
    sizes = groups.selectExpr("digest", "group_size AS row_count")
    return join_skewed(
        doc_digests, groups, ["digest"], ["doc_id"], "left", sizes
    ).selectExpr(
        "doc_id", "keep_id", "group_size", "doc_id <=> keep_id AS kept", "digest"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return exactly one unchanged row per group: the canonical document in ``ContentIndex``."""
    key = struct(
        col("doc_id").cast("bigint").alias("id"),
        _digest(_content_bytes()).alias("digest"),
    )
    duplicates = exact_duplicate_groups(docs).filter("NOT kept")
    return drop_rows(
        docs, key, duplicates.selectExpr("struct(doc_id AS id, digest) AS key")
    )


def _content_bytes() -> Column:
    text = coalesce(col("text").cast("string"), lit(""))
    for whitespace in " \t\n\v\f\r":
        text = replace(text, lit(whitespace))
    return text.cast("binary")


def _digest(content: Column) -> Column:
    return unhex(sha2(content, 256))


def _merge_into_group(group: dict, other: dict) -> None:
    """Merge ``other`` into ``group`` in place, raising ``ValueError`` on a digest collision."""
    if group["content"] != other["content"]:
        raise ValueError(f"Different texts have the digest {group['digest'].hex()}")
    canonical = min(
        group,
        other,
        key=lambda row: (-row["keep_length"], row["keep_id"] is None, row["keep_id"]),
    )
    group["keep_id"], group["keep_length"] = (
        canonical["keep_id"],
        canonical["keep_length"],
    )
    group["group_size"] += other["group_size"]


def _preaggregate_duplicates(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Combine duplicates within each batch so that large groups do not skew the shuffle."""
    for batch in batches:
        groups = {}
        for row in _iter_rows([batch]):
            if (group := groups.setdefault(row["digest"], row)) is not row:
                _merge_into_group(group, row)
        yield pa.RecordBatch.from_pylist(list(groups.values()), batch.schema)


def _update_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply inserts and deletes to a sorted partition, holding one shard in memory at a time."""
    if (first_batch := next(batches, None)) is None:
        return
    for shard, rows in groupby(
        _iter_rows(chain([first_batch], batches)), itemgetter("shard")
    ):
        cuckoo_filter, entries = CuckooFilter(), {}
        for row in rows:
            digest = row["digest"]
            if row["kind"] == _FILTER:
                cuckoo_filter = CuckooFilter(row["content"])
            elif row["kind"] == _ENTRY:
                entries[digest] = row
            elif digest in cuckoo_filter and digest in entries:
                _merge_into_group(entries[digest], row)
                if row["kind"] == _DELETION:
                    cuckoo_filter.remove(entries.pop(digest)["digest"])
            elif row["kind"] == _INSERTION:
                entries[digest] = row | {"kind": _ENTRY}
                if not cuckoo_filter.add(digest):
                    cuckoo_filter = cuckoo_filter.resized(entries)
        filter_row = {"shard": shard, "kind": _FILTER, "content": bytes(cuckoo_filter)}
        yield pa.RecordBatch.from_pylist(
            [filter_row, *entries.values()], first_batch.schema
        )


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for chunk in iter_chunk_slices(batch["content"]):
            yield from batch[chunk].to_pylist()
