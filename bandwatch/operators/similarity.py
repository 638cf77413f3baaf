"""Cosine similarity search using random-hyperplane locality-sensitive hashing (LSH; Charikar, 2002).

Vectors on the same side of several hyperplanes share a bucket. Only the key and a short bit signature, computed from
additional hyperplanes, are shuffled to each bucket. Pairs are filtered there by the Hamming distance between their
signatures, and the full vectors are joined only to the remaining deduplicated candidates.
"""

import math
from collections.abc import Iterator
from functools import partial
from statistics import NormalDist

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.operators.skew import join_lookup
from bandwatch.workspace import materialize

_MIN_PLANES = 6
_BUCKET_SIZE = 128
_SIGNATURE_BITS = 512

# Fraction of the false-negative budget allocated to the Hamming distance filter; the rest goes to LSH bucketing.
_SCREENING_SHARE = 0.1


def choose_lsh_params(
    num_vectors: int, min_similarity: float, recall: float, bucket_size: int
) -> tuple[int, int]:
    """Return the hyperplanes per hash table for buckets of about ``bucket_size``, and the table count to reach ``recall``."""
    planes = max(_MIN_PLANES, math.ceil(math.log2(max(num_vectors, 1) / bucket_size)))
    collision_prob = (1 - math.acos(min_similarity) / math.pi) ** planes
    tables = (
        1
        if collision_prob == 1
        else math.ceil(math.log(1 - recall) / math.log(1 - collision_prob))
    )
    return planes, tables


def find_similar_pairs(
    vectors: DataFrame,
    min_similarity: float,
    recall: float = 0.99,
    slice_size: int = 1024,
    seed: int = 0,
) -> DataFrame:
    """Return similar pairs ``key_a < key_b`` with their exact cosine ``similarity`` and ``shared_indices`` count.

    ``vectors`` has a string ``key`` and sparse non-zero vectors as ``indices`` (int) and ``values`` (double). A pair at
    ``min_similarity`` is found with probability ``recall``, and more similar pairs with higher probability. Buckets
    with more than ``slice_size`` vectors are split into slices, and each pair of slices is processed separately, so no
    comparisons are skipped.
    """
    vectors = materialize(vectors)
    pairs = materialize(
        find_candidate_pairs(vectors, min_similarity, recall, slice_size, seed)
    )
    for side in ("a", "b"):
        side_vectors = vectors.select("key", "indices", "values").toDF(
            f"key_{side}", f"indices_{side}", f"values_{side}"
        )
        pairs = join_lookup(pairs, side_vectors, [f"key_{side}"])
    scored_pairs = pairs.mapInArrow(
        _compute_similarities,
        "key_a string, key_b string, similarity double, shared_indices bigint",
    )
    return scored_pairs.filter(F.col("similarity") >= min_similarity)


def find_candidate_pairs(
    vectors: DataFrame, min_similarity: float, recall: float, slice_size: int, seed: int
) -> DataFrame:
    """Return distinct pairs ``key_a < key_b`` that share a bucket and pass the Hamming distance filter."""
    filter_miss_rate = _SCREENING_SHARE * (1 - recall)
    planes, tables = choose_lsh_params(
        vectors.count(), min_similarity, recall + filter_miss_rate, _BUCKET_SIZE
    )
    mismatch_prob = math.acos(min_similarity) / math.pi
    margin = NormalDist().inv_cdf(1 - filter_miss_rate) * math.sqrt(
        _SIGNATURE_BITS * mismatch_prob * (1 - mismatch_prob)
    )
    max_distance = math.ceil(_SIGNATURE_BITS * mismatch_prob + margin)

    hash_batches = partial(_hash_vectors, planes, tables, seed)
    hashed = vectors.mapInArrow(
        hash_batches, "key string, signature binary, buckets array<bigint>"
    )
    bucket_members = materialize(hashed).select(
        "key", "signature", F.explode("buckets").alias("bucket")
    )
    slice_counts = bucket_members.groupBy("bucket").agg(
        F.ceil(F.count("*") / slice_size).alias("slices")
    )
    oversized_buckets = materialize(slice_counts.filter(F.col("slices") > 1))
    tiles = (
        join_lookup(bucket_members, oversized_buckets, ["bucket"], how="left")
        .fillna(1, ["slices"])
        .withColumn("slice", F.pmod(F.xxhash64("key"), "slices"))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)))
        .withColumns(
            {
                "first_slice": F.least("slice", "partner"),
                "second_slice": F.greatest("slice", "partner"),
            }
        )
    )
    candidates = tiles.groupBy("bucket", "first_slice", "second_slice").applyInArrow(
        lambda tile: _filter_by_hamming_distance(tile, max_distance),
        "one string, other string",
    )
    return candidates.select(
        F.least("one", "other").alias("key_a"),
        F.greatest("one", "other").alias("key_b"),
    ).distinct()


def _hash_vectors(
    planes: int, tables: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        indices, unit_vectors, _ = _to_dense_unit_vectors(
            batch["indices"], batch["values"]
        )
        # Seed one RNG per vector index so that all tasks generate the same hyperplanes without a broadcast.
        rngs = [np.random.default_rng([seed, int(index) % 2**32]) for index in indices]
        sign_bits = (
            unit_vectors
            @ np.array(
                [rng.standard_normal(_SIGNATURE_BITS + tables * planes) for rng in rngs]
            )
            > 0
        )
        signatures = [
            bits.tobytes()
            for bits in np.packbits(sign_bits[:, :_SIGNATURE_BITS], axis=1)
        ]
        bits_by_table = sign_bits[:, _SIGNATURE_BITS:].reshape(-1, tables, planes)
        buckets = bits_by_table @ (1 << np.arange(planes)) + (
            np.arange(tables) << planes
        )
        yield pa.record_batch(
            {"key": batch["key"], "signature": signatures, "buckets": list(buckets)}
        )


def _filter_by_hamming_distance(tile: pa.Table, max_distance: int) -> pa.Table:
    signatures = np.frombuffer(
        b"".join(tile["signature"].to_pylist()), np.uint64
    ).reshape(len(tile), -1)
    slice_ids = tile["slice"].to_numpy()
    first_slice = tile["first_slice"][0].as_py()
    second_slice = tile["second_slice"][0].as_py()
    row_idx = np.flatnonzero(slice_ids == first_slice)
    col_idx = np.flatnonzero(slice_ids == second_slice)
    distances = sum(
        np.bitwise_count(word[row_idx, None] ^ word[col_idx]).astype(np.int16)
        for word in signatures.T
    )
    is_candidate = distances <= max_distance
    i, j = np.nonzero(
        np.triu(is_candidate, 1) if first_slice == second_slice else is_candidate
    )
    return pa.table(
        {"one": tile["key"].take(row_idx[i]), "other": tile["key"].take(col_idx[j])}
    )


def _compute_similarities(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for pairs in batches:
        stacked_arrays = [
            pa.concat_arrays([pairs[f"{field}_a"], pairs[f"{field}_b"]])
            for field in ("indices", "values")
        ]
        _, unit_vectors, present_mask = _to_dense_unit_vectors(*stacked_arrays)
        cosines, shared_counts = (
            np.multiply(*np.split(matrix, 2)).sum(axis=1)
            for matrix in (unit_vectors, present_mask)
        )
        metrics = {
            "similarity": np.minimum(cosines, 1.0),
            "shared_indices": shared_counts,
        }
        yield pa.record_batch(
            {"key_a": pairs["key_a"], "key_b": pairs["key_b"], **metrics}
        )


def _to_dense_unit_vectors(
    indices: pa.ListArray, values: pa.ListArray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the unique indices, the L2-normalized dense vectors over them, and a mask of the entries present in the input."""
    unique_indices, col_idx = np.unique(
        indices.flatten().to_numpy(), return_inverse=True
    )
    row_idx = pc.list_parent_indices(indices).to_numpy()
    dense_vectors = np.zeros((len(indices), len(unique_indices)))
    present_mask = np.zeros(dense_vectors.shape, bool)
    dense_vectors[row_idx, col_idx], present_mask[row_idx, col_idx] = (
        values.flatten().to_numpy(),
        True,
    )
    return (
        unique_indices,
        dense_vectors / np.linalg.norm(dense_vectors, axis=1, keepdims=True),
        present_mask,
    )
