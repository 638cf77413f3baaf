"""Substring deduplication: remove all but the first occurrence of a passage, within and across documents.

Each fixed-size window of words gets a Rabin-Karp hash. Windows are shuffled by hash, and all but the first with each
hash are marked as repeats. A document's repeats are merged into maximal intervals, which are removed from its text.

There is one window per word of the corpus, so windows are packed for the shuffle. Each takes about ten bytes, or up to
three times that once buckets outnumber the words in a chunk. Each task resolves the repeats within a chunk before the
shuffle and flags them as ``settled``. This limits skew: a passage that makes up a third of the corpus still reaches its
bucket only once per chunk.

A second, independent hash selects the bucket, and bucket size is bounded, so the collision probability per window is
about 1e-13 regardless of corpus size.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import IntegralType

from bandwatch.llm.documents import (
    document_key,
    apply_text_udf,
    unique_column_name,
    encode_utf8,
)
from bandwatch.llm.words import (
    WHITESPACE_NORMALISED,
    rolling_hashes,
    word_hashes,
    word_offsets,
)
from bandwatch.operators.ordered import with_row_number
from bandwatch.operators.ranking import latest_per_key
from bandwatch.operators.skew import join_lookup
from bandwatch.workspace import materialize

WINDOW_WORDS = 20

# Bytes of input text per bucket: under a million windows for prose, and two million in the worst case.
_BUCKET_TEXT_BYTES = 4_000_000
# Above this limit, buckets share tasks, unless the session is configured with more shuffle partitions.
_MAX_OWN_TASKS = 20_000
_CHUNK_WORDS = 500_000
_LOCAL_REPEAT_BATCH_SIZE = 1024
_HASH_BASE = 0x9E3779B97F4A7C15
_BUCKET_BASE = 0xD1342543DE82EF95

# Column indices of a window array, which has one row of three integers per window.
_HASH, _DOCUMENT, _START = range(3)
_PACKED_WINDOWS_SCHEMA = pa.schema(
    [("bucket", pa.int32()), ("settled", pa.bool_()), ("windows", pa.binary())]
)
_REMOVAL_SCHEMA = "struct<n_words: bigint, n_removed: bigint, removed: array<struct<start: int, end: int>>, text: string>"


def remove_repeated_passages(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    output_col: str = "deduplicated",
    window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """Add a struct column holding each row's ``text`` with repeated passages removed.

    Words are split on ASCII whitespace and compared exactly. A word is removed if it is part of ``window_words``
    consecutive words that also occur earlier in the input: under a smaller id, or at an earlier offset in the same
    text. The struct also holds ``n_words``, ``n_removed``, and the ``removed`` spans in code points. Text outside those
    spans is unchanged.

    Null text stays null and has no words; text shorter than a window is unchanged. Rows with the same id and text are
    treated as one document and get the same result. Different texts with the same id are ordered by hash, and null ids
    sort first. Other columns pass through.
    """
    index_col = unique_column_name(docs, "place")
    intervals_col = unique_column_name(docs, "intervals")
    row_count, id_count, text_bytes = docs.agg(
        F.count("*"), F.count_distinct(id_col), F.sum(F.octet_length(text_col))
    ).first()
    if id_count == row_count and isinstance(docs.schema[id_col].dataType, IntegralType):
        indexed = distinct_docs = docs.withColumn(
            index_col, F.col(id_col).cast("bigint")
        )
    else:
        indexed = _with_document_index(docs, document_key(id_col, text_col), index_col)
        distinct_docs = latest_per_key(
            indexed.select(index_col, text_col), [index_col], [index_col]
        )

    texts = distinct_docs.select(
        F.col(index_col).alias("document"), encode_utf8(F.col(text_col)).alias("text")
    )
    repeats = materialize(
        _find_repeated_intervals(texts, window_words, text_bytes or 0).toDF(
            index_col, intervals_col
        )
    )

    removal = apply_text_udf(
        lambda: _remove_intervals,
        _REMOVAL_SCHEMA,
        F.col(text_col),
        F.col(intervals_col),
    )
    deduplicated = join_lookup(indexed, repeats, [index_col], "left").withColumn(
        output_col, removal
    )
    result = F.col(output_col).withField(
        "text", F.coalesce(F.col(output_col)["text"], F.col(text_col))
    )
    return deduplicated.withColumn(output_col, result).drop(index_col, intervals_col)


def _with_document_index(docs: DataFrame, key: Column, index_col: str) -> DataFrame:
    """Add each document's index in key order as ``index_col``. Used when the ids are not unique integers."""
    key_col = unique_column_name(docs, "document")
    keys = materialize(
        docs.select(key.alias(key_col), F.lit(0).alias("corpus")).distinct()
    )
    indexed_keys = materialize(
        with_row_number(keys, ["corpus"], [key_col], index_col).drop("corpus")
    )
    return join_lookup(docs.withColumn(key_col, key), indexed_keys, [key_col]).drop(
        key_col
    )


def _find_repeated_intervals(
    texts: DataFrame, window_words: int, text_bytes: int
) -> DataFrame:
    """Return each ``document`` that has repeated windows, with the maximal word intervals they cover."""
    min_buckets = 1 + text_bytes // _BUCKET_TEXT_BYTES
    num_tasks = max(
        min(min_buckets, _MAX_OWN_TASKS),
        int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    buckets = num_tasks * math.ceil(min_buckets / num_tasks)

    def group_by_bucket(packed: DataFrame) -> GroupedData:
        """Distribute buckets evenly across tasks, grouped so that each task processes one bucket at a time."""
        partitioned = packed.withColumn(
            "task", F.col("bucket") % num_tasks
        ).repartitionById(num_tasks, "task")
        return partitioned.groupBy("task", "bucket")

    schema = from_arrow_schema(_PACKED_WINDOWS_SCHEMA)
    # Sort the input so that a retried task builds the same chunks and resolves the same windows locally.
    windows = texts.sortWithinPartitions("document").mapInArrow(
        partial(_partition_windows, window_words, buckets), schema
    )
    repeats = group_by_bucket(windows).applyInArrow(
        lambda packed: _partition_repeats_by_document(packed, buckets), schema
    )
    return group_by_bucket(repeats).applyInArrow(
        lambda packed: _merge_repeats(packed, window_words),
        "document bigint, intervals array<array<int>>",
    )


def _iter_hash_chunks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[dict[int, np.ndarray]]:
    """Yield word hashes by document, in chunks of about ``_CHUNK_WORDS`` words. Documents are never split."""
    chunk, word_count = {}, 0
    for batch in batches:
        for doc_id, text in zip(batch["document"].to_pylist(), batch["text"]):
            chunk[doc_id] = word_hashes(text.as_py().split())
            word_count += len(chunk[doc_id]) + 1
            if word_count >= _CHUNK_WORDS:
                yield chunk
                chunk, word_count = {}, 0
    if chunk:
        yield chunk


def _build_windows(
    chunk: dict[int, np.ndarray], width: int, buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the chunk's windows and the bucket of each. Windows never cross document boundaries."""
    lengths = np.array([len(hashes) for hashes in chunk.values()])
    counts = np.maximum(lengths - width + 1, 0)
    windows = np.empty((counts.sum(), 3), np.int64)
    windows[:, _DOCUMENT] = np.repeat(list(chunk), counts)
    windows[:, _START] = np.arange(len(windows)) - np.repeat(
        counts.cumsum() - counts, counts
    )
    chunk_hashes = np.concatenate(list(chunk.values()))
    chunk_offsets = windows[:, _START] + np.repeat(lengths.cumsum() - lengths, counts)
    windows[:, _HASH] = rolling_hashes(chunk_hashes, width, _HASH_BASE).view(np.int64)[
        chunk_offsets
    ]
    return windows, _hash_to_bucket(
        rolling_hashes(chunk_hashes, width, _BUCKET_BASE)[chunk_offsets], buckets
    )


def _hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return (hashes >> 32).view(np.int64) % buckets


def _partition_windows(
    width: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack windows by chunk and bucket. Local repeats can go to any bucket, so they are assigned round-robin."""
    rng = np.random.default_rng(TaskContext.get().partitionId())
    for chunk in _iter_hash_chunks(batches):
        windows, bucket = _build_windows(chunk, width, buckets)
        is_repeat = _is_repeat(windows)
        bucket[is_repeat] = (
            rng.integers(buckets)
            + np.arange(is_repeat.sum()) // _LOCAL_REPEAT_BATCH_SIZE
        ) % buckets
        yield _pack_windows(windows[~is_repeat], bucket[~is_repeat], is_settled=False)
        yield _pack_windows(windows[is_repeat], bucket[is_repeat], is_settled=True)


def _pack_windows(
    windows: np.ndarray, bucket: np.ndarray, is_settled: bool
) -> pa.RecordBatch:
    """Pack windows into one binary payload per bucket, byte-transposed so that constant bytes compress well."""
    windows = windows[
        np.argsort(
            bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
        )
    ]
    if is_settled:
        windows[:, _HASH] = 0
    bucket_ids, sizes = np.unique(bucket, return_counts=True)
    payloads = [
        windows[end - size : end].view(np.uint8).T.tobytes()
        for end, size in zip(sizes.cumsum(), sizes)
    ]
    return pa.record_batch(
        [bucket_ids, [is_settled] * len(payloads), payloads],
        schema=_PACKED_WINDOWS_SCHEMA,
    )


def _unpack_windows(payloads: pa.ChunkedArray) -> np.ndarray:
    byte_planes = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(24, -1)
        for payload in payloads
    ]
    return np.ascontiguousarray(
        np.hstack([np.empty((24, 0), np.uint8), *byte_planes]).T
    ).view(np.int64)


def _is_repeat(windows: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the duplicate windows, excluding the first occurrence of each hash."""
    hash_order = np.argsort(windows[:, _HASH])
    equals_next = np.diff(windows[hash_order, _HASH]) == 0
    has_duplicate = np.zeros(len(windows), bool)
    has_duplicate[hash_order[:-1][equals_next]] = has_duplicate[
        hash_order[1:][equals_next]
    ] = True
    duplicate_indices = np.flatnonzero(has_duplicate)
    duplicate_indices = duplicate_indices[
        np.lexsort(windows[duplicate_indices].T[::-1])
    ]
    is_repeat = np.zeros(len(windows), bool)
    is_repeat[duplicate_indices[1:]] = np.diff(windows[duplicate_indices, _HASH]) == 0
    return is_repeat


def _partition_repeats_by_document(packed: pa.Table, buckets: int) -> pa.Table:
    """Find the repeated windows in one bucket and re-bucket them by document."""
    is_settled = packed["settled"].to_numpy()
    candidates = _unpack_windows(packed["windows"].filter(~is_settled))
    repeats = np.concatenate(
        [
            candidates[_is_repeat(candidates)],
            _unpack_windows(packed["windows"].filter(is_settled)),
        ]
    )
    bucket = _hash_to_bucket(
        repeats[:, _DOCUMENT].view(np.uint64) * np.uint64(_HASH_BASE), buckets
    )
    return pa.table(_pack_windows(repeats, bucket, is_settled=True))


def _merge_repeats(packed: pa.Table, width: int) -> pa.Table:
    """Merge overlapping or adjacent repeats into intervals for each document in one bucket."""
    repeats = _unpack_windows(packed["windows"])
    _, doc_ids, starts = repeats[
        np.lexsort((repeats[:, _START], repeats[:, _DOCUMENT]))
    ].T
    is_boundary = (doc_ids[1:] != doc_ids[:-1]) | (np.diff(starts) > width)
    is_first = np.append(True, is_boundary)
    is_last = np.append(is_boundary, True)
    bounds = (
        np.column_stack([starts[is_first], starts[is_last] + width])
        .astype(np.int32)
        .ravel()
    )
    intervals = pa.ListArray.from_arrays(np.arange(0, len(bounds) + 1, 2), bounds)
    unique_doc_ids, doc_offsets = np.unique(doc_ids[is_first], return_index=True)
    intervals_by_doc = pa.ListArray.from_arrays(
        np.append(doc_offsets, len(intervals)), intervals
    )
    return pa.table({"document": unique_doc_ids, "intervals": intervals_by_doc})


def _remove_intervals(text: bytes, intervals: list[list[int]] | None) -> tuple:
    """Remove word intervals and return a ``_REMOVAL_SCHEMA`` row. Unchanged text is null, to avoid sending it back."""
    offsets = word_offsets(text, WHITESPACE_NORMALISED)
    if not intervals:
        return len(offsets), 0, [], None
    spans = [(offsets[first, 0], offsets[end - 1, 1]) for first, end in intervals]
    decoded = text.decode(errors="replace")
    bounds = [0, *np.ravel(spans), None]
    remaining_text = "".join(
        decoded[start:end] for start, end in zip(bounds[::2], bounds[1::2])
    )
    return (
        len(offsets),
        sum(end - first for first, end in intervals),
        spans,
        remaining_text,
    )
