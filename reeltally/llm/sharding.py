"""A reproducible shuffle into shards of equal row counts, using a keyed permutation of row numbers.

A Feistel network permutes integers of an even bit width. Cycle walking, which reapplies it until
the value falls below the row count, restricts it to a permutation of the rows (Black and Rogaway,
"Ciphers with Arbitrary Finite Domains", CT-RSA 2002). The row count and seed are enough to map a
row to its slot, or a slot to its row, without a lookup table.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    expr,
    row_number,
    struct,
    to_json,
    when,
    xxhash64,
)

from reeltally.llm.arrays import GOLDEN_RATIO_64, mix64
from reeltally.llm.corpus import corpus_bytes, row_key
from reeltally.operators.ordered import running_totals
from reeltally.session import configure

FILE_BYTES = 128 << 20

_FEISTEL_ROUNDS = 6

# Shards are written once and read every epoch, which justifies a higher compression level.
_ZSTD_LEVEL = 7


@dataclass(frozen=True)
class FeistelPermutation:
    """A pseudo-random permutation of the integers in ``[0, size)``."""

    size: int
    seed: int = 0

    def positions(self, row_numbers: np.ndarray) -> np.ndarray:
        return self._walk(row_numbers, self._keys())

    def numbers(self, positions: np.ndarray) -> np.ndarray:
        """Map shuffled positions back to row numbers, inverting ``positions``."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed_hash = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(
            seed_hash
            + np.arange(1, _FEISTEL_ROUNDS + 1, dtype=np.uint64) * GOLDEN_RATIO_64
        )

    def _walk(self, values: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        values = np.array(values, np.int64).view(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only the numbers from 0 below {self.size} are permuted")
        half_bits = np.uint64(max((self.size - 1).bit_length() + 1, 2) // 2)
        mask = (np.uint64(1) << half_bits) - np.uint64(1)
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for key in round_keys:
                left, right = right, left ^ (mix64(right + key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def shuffle_into_shards(docs: DataFrame, shards: int, seed: int = 0) -> DataFrame:
    """Assign each row a ``shard`` and a ``slot`` within it, replacing any columns of those names.

    Rows are numbered by ``doc_id``, so the result is independent of the input's physical layout.
    Position ``p`` of the permutation maps to slot ``p // shards`` of shard ``p % shards``, so shard
    sizes differ by at most one row and slots are contiguous.

    Null ids sort first, and row content breaks ties between duplicate ids. Every row gets a unique
    slot, including duplicate rows and rows without text.
    """
    if shards < 1:
        raise ValueError(f"There must be at least one shard, not {shards}")
    configure(docs.sparkSession)
    permutation = FeistelPermutation(docs.count(), seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.positions(row_numbers.to_numpy()))

    return (
        _assign_row_numbers(docs.drop("shard", "slot"))
        .select("row", permute("number").alias("position"))
        .selectExpr(
            "row.*",
            f"int(position % {shards}) AS shard",
            f"position DIV {shards} AS slot",
        )
    )


def write_shards(
    docs: DataFrame, path: str, shards: int, seed: int = 0, file_bytes: int = FILE_BYTES
) -> DataFrame:
    """Write the output of ``shuffle_into_shards`` as Parquet to a new directory and read it back.

    Each ``shard=`` partition contains files of about ``file_bytes`` of text, with file names
    sorting in slot order. Each task writes one file, so shard size is not limited by a single task.
    """
    spark = docs.sparkSession
    sharded_df = shuffle_into_shards(docs, shards, seed)
    files_per_shard = corpus_bytes(docs, per_row=64) // (shards * file_bytes) + 1
    slots_per_file = docs.count() // (shards * files_per_shard) + 1
    (
        sharded_df.repartitionById(
            shards * files_per_shard,
            expr(f"int(shard * {files_per_shard} + slot DIV {slots_per_file})"),
        )
        .sortWithinPartitions("shard", "slot")
        .write.partitionBy("shard")
        .option("parquet.compression.codec.zstd.level", _ZSTD_LEVEL)
        .parquet(path, compression="zstd")
    )
    return (
        spark.read.schema(sharded_df.schema)
        .parquet(path)
        .to(sharded_df.schema.toNullable())
    )


def _assign_row_numbers(docs: DataFrame) -> DataFrame:
    """Return each ``row`` as a struct with its row ``number``.

    Only the keys are globally sorted, so the text is shuffled just once.
    """
    rows = docs.select(struct("*").alias("row"), row_key().alias("key"))
    key_counts = rows.groupBy("key").agg(count("*").alias("copies"))
    cumulative_counts = running_totals(key_counts, ["key"], {"end": col("copies")})
    tiebreaker = when(col("copies") > 1, xxhash64(to_json("row")))
    rank_within_key = row_number().over(Window.partitionBy("key").orderBy(tiebreaker))
    return rows.join(cumulative_counts, "key").select(
        "row", (col("end") - rank_within_key).alias("number")
    )
