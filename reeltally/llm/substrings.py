"""Exact substring deduplication across documents, using prefix doubling.

A window can be a duplicate only if both of its halves are. Short windows are compared first, and
only the duplicates are extended to twice their length at each level, until no candidates remain or
the target length is reached. A longer duplicate is a chain of such windows and is removed in full.

Documents are hash-partitioned into blocks once. At each level, a block sends packets of its
distinct candidate fingerprints to their cells (hash buckets) and gets back one bit per fingerprint.
A window that occurs in every document therefore costs a cell only one entry per block, and window
positions are never shuffled.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, xxhash64

from reeltally.llm.arrays import (
    GOLDEN_RATIO_64,
    Words,
    iter_chunk_slices,
    mix64,
    counts_to_offsets,
    pack_binary,
    concat_ranges,
    segment_sums,
    find_true_runs,
    unpack_binary,
)
from reeltally.llm.corpus import corpus_bytes, id_and_text
from reeltally.session import materialize, temporary_scratch

BLOCK_BYTES = 4 << 20

_PACKET_DDL = "block long, cell long, payload binary, owners binary"
_PACKET_ARROW_SCHEMA = pa.schema(
    {
        "block": pa.int64(),
        "cell": pa.int64(),
        "payload": pa.binary(),
        "owners": pa.binary(),
    }
)
_REPLY_DDL = "block long, cell long, payload binary"
_CLEANED_DDL = (
    "doc_id long, n_words long, n_removed long, kept_text binary, "
    "removed_spans array<struct<start: long, end: long>>"
)

_MAX_ID_SENTINEL = np.iinfo(np.int64).max


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 50,
    first_length: int = 4,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Returns one row per input row with ``doc_id``, ``n_words``, ``n_removed``, ``kept_text`` (words
    joined by single spaces) and ``removed_spans`` (half-open ranges of word indices). Words are
    split on ASCII whitespace and are not normalized. Windows are matched against the original input
    using fingerprints of more than 64 bits. The other parameters only affect performance.

    Null text is treated as empty. Duplicates within a document, or between rows with the same id,
    are kept. Rows with a null id sort last and are not deduplicated against each other.
    """
    if min(window, first_length) < 1:
        raise ValueError("A window needs at least one word")
    corpus = _Corpus.deal(docs, block_bytes)
    level = _Level(min(first_length, window), window, corpus.blocks)
    replies = corpus.compare(level, None)
    while not level.decides:
        level = level.doubled()
        replies = corpus.compare(level, replies)
    cleaned = corpus.per_block(
        replies, partial(_remove_repeated_windows, level), _CLEANED_DDL
    )
    return cleaned.withColumn("kept_text", col("kept_text").cast("string"))


def repeated_window_counts(
    docs: DataFrame, first_length: int = 4, block_bytes: int = BLOCK_BYTES
) -> dict[int, int]:
    """Count duplicate windows by length, doubling the length until none are found.

    Useful for estimating how much a given ``window`` would remove. Hash collisions may cause a few
    false positives per ten thousand windows.
    """
    corpus = _Corpus.deal(docs, block_bytes)
    counts = {}
    replies = None
    level = _Level(first_length, math.inf, corpus.blocks)
    with temporary_scratch():
        while True:
            replies = materialize(corpus.compare(level, replies), "replies")
            block_counts = corpus.per_block(
                replies, partial(_count_repeated_windows, level), "windows long"
            )
            if not (num_repeated := block_counts.agg(F.sum("windows")).first()[0]):
                return counts
            counts[level.length], level = num_repeated, level.doubled()


@dataclass(frozen=True)
class _Corpus:
    """Documents tagged with a ``block`` id. Spark shuffles them once for all levels."""

    docs: DataFrame
    blocks: int

    @classmethod
    def deal(cls, docs: DataFrame, block_bytes: int) -> "_Corpus":
        docs = id_and_text(docs)
        min_blocks = corpus_bytes(docs, per_row=32) // block_bytes + 1
        num_blocks = max(min_blocks, docs.sparkSession.sparkContext.defaultParallelism)
        block = pmod(xxhash64("doc_id", "text"), lit(num_blocks)).alias("block")
        return cls(docs.select(block, "doc_id", col("text").cast("binary")), num_blocks)

    def per_block(
        self, replies: DataFrame | None, func: Callable, schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and its replies, which are ``None`` at the first level."""
        blocks = self.docs.groupBy("block")
        if replies is None:
            return blocks.applyInArrow(lambda rows: func(_Block.of(rows), None), schema)
        replies = replies.selectExpr("block AS receiver", "cell", "payload")
        return blocks.cogroup(replies.groupBy("receiver")).applyInArrow(
            lambda rows, block_replies: func(_Block.of(rows), block_replies), schema
        )

    def compare(self, level: "_Level", replies: DataFrame | None) -> DataFrame:
        """Compute the replies for ``level`` from those of the previous level."""
        packets = self.per_block(replies, level.send, _PACKET_DDL)
        return packets.groupBy("cell").applyInArrow(
            lambda cell: level.answer(cell), _REPLY_DDL
        )


@dataclass(frozen=True)
class _Block:
    """Documents and their word hashes, sorted so that task retries are deterministic."""

    number: int
    ids: pa.Array
    texts: pa.Array
    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table) -> "_Block":
        rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        texts = rows["text"].combine_chunks()
        tokenized = (Words.of(texts[chunk]) for chunk in iter_chunk_slices(texts))
        hashes, counts = zip(
            *((words.hashes(), words.counts) for words in tokenized), strict=True
        )
        return cls(
            rows["block"][0].as_py(),
            rows["doc_id"].combine_chunks(),
            texts,
            np.concatenate(hashes),
            counts_to_offsets(np.concatenate(counts)),
        )

    def owners(self) -> np.ndarray:
        """Return the document id of each word."""
        return np.repeat(
            self.ids.fill_null(_MAX_ID_SENTINEL).to_numpy(), np.diff(self.offsets)
        )

    def fitting(self, length: int) -> np.ndarray:
        """Return a mask of the start positions where ``length`` words fit within the document."""
        mask = np.ones(len(self.hashes), bool)
        tails = np.minimum(np.diff(self.offsets), length - 1)
        mask[concat_ranges(self.offsets[1:] - tails, tails)] = False
        return mask

    def halves(self, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash each window's prefix and suffix, which overlap unless ``length`` is a power of 2."""
        hashes, width = self.hashes, 1
        while 2 * width < length:
            hashes = mix64(hashes[:-width] * GOLDEN_RATIO_64 + hashes[width:])
            width = 2 * width
        return hashes[starts], hashes[starts + length - width]


@dataclass(frozen=True)
class _Windows:
    """A block's candidate windows, sorted into runs of equal windows.

    ``starts`` holds the window positions and ``runs`` the run offsets. For each run, ``cells``
    holds its hash bucket and ``checks`` an independent fingerprint.
    """

    starts: np.ndarray
    runs: np.ndarray
    cells: np.ndarray
    checks: np.ndarray

    @classmethod
    def of(cls, block: _Block, is_candidate: np.ndarray, level: "_Level") -> "_Windows":
        starts = np.flatnonzero(is_candidate)
        head, tail = block.halves(starts, level.length)
        routing_keys = mix64(head * GOLDEN_RATIO_64 + tail)
        order = np.argsort(routing_keys)
        runs = _run_offsets(routing_keys[order])
        distinct = order[runs[:-1]]
        cells = (routing_keys[distinct] >> np.uint64(32)) * np.uint64(
            level.cells
        ) >> np.uint64(32)
        return cls(
            starts[order],
            runs,
            cells.view(np.int64),
            mix64(head[distinct]) + tail[distinct],
        )


@dataclass(frozen=True)
class _Level:
    """One comparison pass over windows of a given ``length``. ``shorter`` is the previous level.

    The final level, where ``length`` reaches ``goal``, checks whether a window occurs under a
    smaller document id. Earlier levels only check whether it occurs more than once. They use short
    fingerprints, because a false positive only adds a candidate.
    """

    length: int
    goal: float
    cells: int
    shorter: "_Level | None" = None

    @property
    def decides(self) -> bool:
        return self.length == self.goal

    def doubled(self) -> "_Level":
        return _Level(min(2 * self.length, self.goal), self.goal, self.cells, self)

    def send(self, block: _Block, replies: pa.Table | None) -> pa.Table:
        """Build a block's packets, plus a pass-through packet that preserves its candidate mask."""
        is_candidate = block.fitting(self.length)
        if self.shorter:
            is_repeated = np.zeros(len(is_candidate), bool)
            is_repeated[self.shorter.survivors(block, replies)] = True
            is_candidate &= is_repeated & np.roll(
                is_repeated, self.shorter.length - self.length
            )
        if not is_candidate.any():
            return _PACKET_ARROW_SCHEMA.empty_table()

        windows = _Windows.of(block, is_candidate, self)
        offsets = _run_offsets(windows.cells)
        cells = windows.cells[offsets[:-1]]
        if self.decides:
            min_doc_ids = np.minimum.reduceat(
                block.owners()[windows.starts], windows.runs[:-1]
            )
            content = [
                pack_binary(windows.checks, offsets),
                pack_binary(min_doc_ids, offsets),
            ]
        else:
            content = [
                pack_binary(windows.checks.astype(np.uint32), offsets),
                [None] * len(cells),
            ]
        mask_packet = [
            [block.number],
            [~block.number],
            [np.packbits(is_candidate).tobytes()],
            [None],
        ]
        packets = [np.full(len(cells), block.number), cells, *content]
        return pa.concat_tables(
            pa.table(part, schema=_PACKET_ARROW_SCHEMA)
            for part in (mask_packet, packets)
        )

    def answer(self, packets: pa.Table) -> pa.Table:
        """Build a cell's replies, with one duplicate bit per fingerprint in each packet."""
        if packets["cell"][0].as_py() < 0:
            return packets.drop_columns("owners")
        payload, offsets = unpack_binary(packets["payload"].combine_chunks())
        fingerprints = payload.view(np.uint64 if self.decides else np.uint32)
        doc_ids = unpack_binary(packets["owners"].combine_chunks())[0].view(np.int64)
        order = np.argsort(fingerprints)
        is_repeated = np.empty(len(fingerprints), bool)
        is_repeated[order] = self._verdicts(
            _run_offsets(fingerprints[order]), lambda: doc_ids[order]
        )

        counts = np.diff(offsets) // fingerprints.itemsize
        reply_offsets = counts_to_offsets((counts + 7) // 8)
        bits = np.zeros(8 * reply_offsets[-1], bool)
        bits[concat_ranges(8 * reply_offsets[:-1], counts)] = is_repeated
        replies = pack_binary(np.packbits(bits), reply_offsets)
        return packets.select(["block", "cell"]).append_column("payload", replies)

    def survivors(self, block: _Block, replies: pa.Table) -> np.ndarray:
        """Return the start positions of windows flagged as duplicates locally or by a cell."""
        if not len(replies):
            return np.empty(0, np.int64)
        payload, offsets = unpack_binary(
            replies.sort_by("cell")["payload"].combine_chunks()
        )
        bits = np.unpackbits(payload).view(bool)
        windows = _Windows.of(block, bits[: 8 * offsets[1]], self)
        remote_flags = bits[
            concat_ranges(8 * offsets[1:-1], np.diff(_run_offsets(windows.cells)))
        ]
        local_flags = self._verdicts(
            windows.runs, lambda: block.owners()[windows.starts]
        )
        return windows.starts[
            local_flags | np.repeat(remote_flags, np.diff(windows.runs))
        ]

    def _verdicts(
        self, runs: np.ndarray, get_doc_ids: Callable[[], np.ndarray]
    ) -> np.ndarray:
        """Flag the windows that count as duplicates at this level, given runs of equal windows."""
        sizes = np.diff(runs)
        if not self.decides:
            return np.repeat(sizes > 1, sizes)
        ids = get_doc_ids()
        return ids > np.repeat(np.minimum.reduceat(ids, runs[:-1]), sizes)


def _run_offsets(ordered: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [[0], np.flatnonzero(ordered[1:] != ordered[:-1]) + 1, [len(ordered)]]
    )


def _count_repeated_windows(
    level: _Level, block: _Block, replies: pa.Table
) -> pa.Table:
    return pa.table({"windows": [len(level.survivors(block, replies))]})


def _remove_repeated_windows(
    level: _Level, block: _Block, replies: pa.Table
) -> pa.Table:
    """Remove the words covered by duplicate windows from a block's documents."""
    starts = level.survivors(block, replies)
    deltas = np.zeros(len(block.hashes) + 1, np.int32)
    deltas[starts] += 1
    deltas[starts + level.length] -= 1
    is_removed = np.cumsum(deltas[:-1]) > 0

    kept_texts = []
    for chunk in iter_chunk_slices(block.texts):
        is_kept = ~is_removed[block.offsets[chunk.start] : block.offsets[chunk.stop]]
        kept_texts.append(Words.of(block.texts[chunk]).joined(is_kept))

    starts, ends, span_offsets = find_true_runs(is_removed, block.offsets)
    doc_starts = np.repeat(block.offsets[:-1], np.diff(span_offsets))
    spans = pa.StructArray.from_arrays(
        [starts - doc_starts, ends - doc_starts], ["start", "end"]
    )
    return pa.table(
        {
            "doc_id": block.ids,
            "n_words": np.diff(block.offsets),
            "n_removed": segment_sums(is_removed, block.offsets),
            "kept_text": pa.concat_arrays(kept_texts),
            "removed_spans": pa.ListArray.from_arrays(span_offsets, spans),
        }
    )
