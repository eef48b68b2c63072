"""Store token ids as length-delimited binary records, with a separate index for random access.

A folder contains ``part-*.records`` files whose name order matches ``doc_id`` order. All numbers
are little-endian. The record layout is::

    uint64  length of the payload
    uint32  masked CRC-32 of those eight bytes
    payload uint8 bytes per id (2 or 4), uint8 doc_id present flag, int64 doc_id, then the token ids
    uint32  masked CRC-32 of the payload

The Parquet table ``index`` stores each record's ``doc_id``, ``file``, byte ``offset``, ``n_tokens``
and ``start`` (its global token offset). It is written last, so it also acts as a commit marker.
Executors access the folder through ``pyarrow.fs``: a shared mount, HDFS or an object store.
"""

import os
import struct
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby, pairwise
from pathlib import Path
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64
from tokenizers import Tokenizer

from reeltally.llm.arrays import iter_chunk_slices, counts_to_offsets, slice_by_size
from reeltally.llm.corpus import corpus_bytes, id_and_text, share, sanitized_text
from reeltally.operators.ordered import running_totals
from reeltally.session import materialize, temporary_scratch
from reeltally.sources.files import Folder
from reeltally.sources.task_files import SharedFolder

FILE_BYTES = 128 << 20

_LENGTH_BYTES, _CHECKSUM_BYTES = 8, 4
_HEADER_FORMAT = "<B?q"

# Added to the rotated CRC, so that data with embedded checksums does not get a trivial CRC itself.
_CHECKSUM_MASK_DELTA = 0xA282EAD8

_INDEX_SCHEMA = "doc_id long, file string, offset long, n_tokens long, start long"

# Word delimiter that rarely occurs in text. If it does, words are encoded individually instead.
_SENTINEL = "\x01"

_TEXT_BYTES_AT_ONCE = 3 << 20
_TOKENS_PER_BATCH = 1 << 19
_TOKENS_PER_TASK = 1 << 23
_REMEMBERED_BYTES = 32 << 20


class CorruptRecordError(ValueError):
    """Raised when a record is truncated or fails checksum verification."""


@dataclass(frozen=True)
class Encoding:
    """A JSON-serialized ``tokenizers`` tokenizer and its end-of-document token id.

    Set ``by_word`` if the tokenizer discards whitespace, so that a text's ids are the concatenated
    ids of its words. Each distinct word is then encoded once, which is several times faster.
    """

    definition: str
    end_id: int
    by_word: bool = False

    @classmethod
    def load(
        cls, tokenizer_file: str, end_id: int, by_word: bool = False
    ) -> "Encoding":
        return cls(Path(tokenizer_file).read_text(encoding="utf-8"), end_id, by_word)


def frame_record(doc_id: int | None, ids: np.ndarray) -> bytes:
    payload = (
        struct.pack(_HEADER_FORMAT, ids.itemsize, doc_id is not None, doc_id or 0)
        + ids.tobytes()
    )
    length = len(payload).to_bytes(_LENGTH_BYTES, "little")
    return b"".join(
        [length, _masked_checksum(length), payload, _masked_checksum(payload)]
    )


def scan_records(stream: BinaryIO) -> Iterator[tuple[int | None, np.ndarray]]:
    """Yield each record's ``doc_id`` and token ids, from the current stream position to EOF."""
    while framed_length := stream.read(_LENGTH_BYTES + _CHECKSUM_BYTES):
        length = int.from_bytes(
            _verify_checksum(framed_length, _LENGTH_BYTES), "little"
        )
        payload = _verify_checksum(stream.read(length + _CHECKSUM_BYTES), length)
        width, has_id, doc_id = struct.unpack_from(_HEADER_FORMAT, payload)
        ids = np.frombuffer(
            payload, f"<u{width}", offset=struct.calcsize(_HEADER_FORMAT)
        )
        yield doc_id if has_id else None, ids


@temporary_scratch()
def write_token_records(
    docs: DataFrame, path: str, encoding: Encoding, file_bytes: int = FILE_BYTES
) -> None:
    """Tokenize each row into a record in a new folder, with about ``file_bytes`` of text per file.

    Null or empty text produces only the end token. Null ids sort first, rows with the same id are
    ordered by text hash, and duplicate rows are preserved. Each file is written atomically, and a
    retried task overwrites it with identical bytes.
    """
    spark, docs = docs.sparkSession, id_and_text(docs)
    folder = Folder(spark, path)
    if folder.exists():
        raise FileExistsError(path)
    target = SharedFolder(folder.qualified())
    shared_encoding = share(spark, encoding)

    # Round up to full task waves, since each task encodes one entire file.
    parallelism = spark.sparkContext.defaultParallelism
    num_files = (
        corpus_bytes(docs, per_row=32) // (file_bytes * parallelism) + 1
    ) * parallelism
    sort_keys = ["doc_id", xxhash64("text")]
    index = materialize(
        docs.repartitionByRange(num_files, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select("doc_id", sanitized_text())
        .mapInArrow(
            lambda batches: _write_file(batches, target, shared_encoding.value),
            _INDEX_SCHEMA,
        ),
        "records",
    )
    token_counts = index.groupBy("file").agg(F.sum("n_tokens").alias("tokens"))
    end_offsets = running_totals(token_counts, ["file"], {"end": col("tokens")})
    (
        index.join(materialize(end_offsets, "files"), "file")
        .selectExpr(
            "doc_id", "file", "offset", "n_tokens", "end - tokens + start AS start"
        )
        .write.parquet(folder.uri("index"))
    )


def read_token_records(
    spark: SparkSession, path: str, seed: int | None = None
) -> DataFrame:
    """Read and verify all records as ``doc_id``, ``start`` and ``ids`` (little-endian uint32 bytes).

    Records are returned in stored order, or shuffled deterministically if ``seed`` is given.
    """
    folder = Folder(spark, path)
    source = SharedFolder(folder.qualified())
    index = spark.read.schema(_INDEX_SCHEMA).parquet(folder.uri("index"))
    num_tasks = (index.agg(F.sum("n_tokens")).first()[0] or 0) // _TOKENS_PER_TASK + 1
    sort_key = col("start") if seed is None else xxhash64(lit(seed), "start")
    return (
        index.repartitionByRange(
            max(num_tasks, spark.sparkContext.defaultParallelism), sort_key
        )
        .sortWithinPartitions(sort_key)
        .mapInArrow(
            lambda batches: _read_indexed_records(batches, source),
            "doc_id long, start long, ids binary",
        )
    )


def _masked_checksum(data: bytes) -> bytes:
    checksum = zlib.crc32(data)
    masked = ((checksum >> 15 | checksum << 17) + _CHECKSUM_MASK_DELTA) & 0xFFFFFFFF
    return masked.to_bytes(_CHECKSUM_BYTES, "little")


def _verify_checksum(framed: bytes, size: int) -> bytes:
    if framed[size:] != _masked_checksum(framed[:size]):
        raise CorruptRecordError("A record is cut off or does not match its checksum")
    return framed[:size]


class _CachingEncoder:
    """Per-task tokenizer with a bounded cache of encoded words."""

    def __init__(self, encoding: Encoding):
        # A task has one core, so the library's own threads would only add overhead.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._encoding = encoding
        self._tokenizer = Tokenizer.from_str(encoding.definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        max_token_id = max(self._tokenizer.get_vocab_size() - 1, encoding.end_id)
        self._lists = pa.list_(pa.uint16() if max_token_id < 2**16 else pa.uint32())
        self._words, self._word_ids = pa.array([], pa.string()), pa.array(
            [], self._lists
        )

    def documents(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Return the token ids of each text, with the end token appended."""
        encode = self._by_word if self._encoding.by_word else self._whole
        encoded = encode(texts.fill_null(""))
        sizes = encoded.value_lengths().to_numpy()
        ids = np.insert(
            encoded.flatten().to_numpy(), np.cumsum(sizes), self._encoding.end_id
        )
        return (
            ids[start:end]
            for start, end in pairwise(counts_to_offsets(sizes + 1).tolist())
        )

    def _whole(self, texts: pa.Array) -> pa.Array:
        arrays = [pa.array([], self._lists)]
        for chunk in iter_chunk_slices(texts, 1 << 14):
            encoded = self._tokenizer.encode_batch_fast(
                texts[chunk].to_pylist(), add_special_tokens=False
            )
            arrays.append(pa.array([result.ids for result in encoded], self._lists))
        return pa.concat_arrays(arrays)

    def _each(self, words: pa.Array) -> pa.Array:
        """Encode words in sentinel-delimited groups, at half the cost of ``_whole``."""
        delimited = pc.binary_join_element_wise(words, _SENTINEL, " ")
        groups = pa.ListArray.from_arrays(
            [*range(0, len(words), 50), len(words)], delimited
        )
        ids = self._whole(pc.binary_join(groups, " ")).flatten().to_numpy()
        sentinel_ids = self._tokenizer.encode(_SENTINEL, add_special_tokens=False).ids
        ends = np.flatnonzero(np.isin(ids, sentinel_ids))
        if len(sentinel_ids) != 1 or len(ends) != len(words):
            return self._whole(words)
        offsets = np.append(0, ends - np.arange(len(ends)))
        return pa.ListArray.from_arrays(offsets, np.delete(ids, ends))

    def _by_word(self, texts: pa.Array) -> pa.Array:
        if self._words.nbytes + self._word_ids.nbytes > _REMEMBERED_BYTES:
            self._words, self._word_ids = self._words[:0], self._word_ids[:0]
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        words = word_lists.flatten().dictionary_encode()
        # Build the hash table on this batch's few words and probe it with the much larger cache.
        matches = pc.index_in(self._words, words.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words.dictionary), -1, np.int32)
        cache_indices[matches[matches >= 0]] = np.flatnonzero(matches >= 0)
        new_words = words.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(new_words))
        self._words = pa.concat_arrays([self._words, new_words])
        self._word_ids = pa.concat_arrays([self._word_ids, self._each(new_words)])
        by_word = self._word_ids.take(cache_indices).take(words.indices)
        return pa.ListArray.from_arrays(
            by_word.offsets.take(word_lists.offsets), by_word.values
        )


def _write_file(
    batches: Iterator[pa.RecordBatch], folder: SharedFolder, encoding: Encoding
):
    """Write a partition to one file and yield its index entries, with file-relative ``start``."""
    file_name = f"part-{TaskContext.get().partitionId():08d}.records"
    encoder = _CachingEncoder(encoding)
    token_offset = 0
    with folder.writing(file_name) as stream:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], _TEXT_BYTES_AT_ONCE):
                doc_ids, entries = batch["doc_id"][chunk], []
                documents = encoder.documents(batch["text"][chunk])
                for doc_id, ids in zip(doc_ids.to_pylist(), documents, strict=True):
                    location = {"file": file_name, "offset": stream.tell()}
                    entries.append(
                        location | {"n_tokens": len(ids), "start": token_offset}
                    )
                    stream.write(frame_record(doc_id, ids))
                    token_offset += len(ids)
                yield pa.RecordBatch.from_pylist(entries).add_column(
                    0, "doc_id", doc_ids
                )
            pa.default_memory_pool().release_unused()


def _read_indexed_records(batches: Iterator[pa.RecordBatch], folder: SharedFolder):
    """Yield the records for the given index entries in order, opening each file once per chunk."""
    for batch in batches:
        for chunk in slice_by_size(batch["n_tokens"].to_numpy(), _TOKENS_PER_BATCH):
            entries, records = batch[chunk], {}
            locations = [
                (entry["file"], entry["offset"]) for entry in entries.to_pylist()
            ]
            for file_name, file_locations in groupby(
                sorted(locations), key=lambda loc: loc[0]
            ):
                with folder.open(file_name) as stream:
                    for location in file_locations:
                        stream.seek(location[1])
                        if (record := next(scan_records(stream), None)) is None:
                            raise CorruptRecordError(
                                f"{file_name} ends before its index does"
                            )
                        records[location] = record
            doc_ids, documents = zip(
                *(records[location] for location in locations), strict=True
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids, pa.int64()),
                    "start": entries["start"],
                    "ids": [ids.astype("<u4").tobytes() for ids in documents],
                }
            )
