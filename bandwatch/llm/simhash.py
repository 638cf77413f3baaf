"""Near-duplicate detection using SimHash fingerprints and pivot distance tables.

Each distinct fingerprint is mapped to its Hamming distances from a set of reference fingerprints (pivots). By the
triangle inequality, the difference between two fingerprints' distances to any pivot is a lower bound on their own
distance. Pairs whose bound exceeds the threshold are pruned, and the rest are verified by exact Hamming distance.

A corpus-wide table would not fit in one task, so fingerprints are assigned to size-bounded buckets such that every
near-duplicate pair shares a bucket. Each task emits only a spanning forest of the edges it finds.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from bandwatch.llm.documents import document_key, apply_text_udf, unique_column_name
from bandwatch.operators.components import component_roots
from bandwatch.operators.ranking import top_per_group
from bandwatch.operators.skew import HotKeys, join_lookup
from bandwatch.workspace import keeps_only_its_result, materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
MAX_BUCKET_SIZE = 512

_HASH_SEED = 42
_HASH_BATCH_SIZE = 65_535
_BUCKET_BATCH_SIZE = 1024
_PIVOTS = np.array([xxh64_intdigest(b"pivot", seed) for seed in range(32)], np.uint64)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a text: a bit is 1 if it is set in more than half of the shingles' XXH64 hashes.

    Shingles are word n-grams, including duplicates, after splitting on ASCII whitespace and lowercasing A-Z. A text
    shorter than ``shingle_words`` is a single shingle, and a null or blank text has fingerprint 0.
    """
    return apply_text_udf(
        lambda: partial(_simhash, shingle_words=shingle_words), "bigint", text
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*[words[start:] for start in range(min(shingle_words, len(words)))]),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def near_duplicate_groups(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``id``, ``fingerprint`` and ``group_id``, the minimum id in its connected component.

    Fingerprints are connected if at most ``max_distance`` bits differ. Null and blank texts have fingerprint 0 and so
    share a group. Duplicate rows are preserved, null ids sort first, and other columns are ignored.
    """
    grouped = _assign_representatives(
        docs, id_col, text_col, shingle_words, max_distance
    )
    return grouped.select(
        "document.id", "fingerprint", F.col("leader.id").alias("group_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the row with the minimum id, unchanged, from each of the ``near_duplicate_groups``.

    Ties are broken by content hash so that the result is deterministic.
    """
    key_col = unique_column_name(docs, "document")
    rank_col = unique_column_name(docs, "choice")
    grouped = _assign_representatives(
        docs, id_col, text_col, shingle_words, max_distance
    )
    representatives = (
        grouped.filter(F.col("document") == F.col("leader"))
        .select(F.col("leader").alias(key_col))
        .distinct()
    )
    non_text_cols = [
        F.col(f"`{name.replace('`', '``')}`")
        for name in docs.columns
        if name != text_col
    ]
    keyed = docs.withColumn(key_col, document_key(id_col, text_col))
    deduplicated = top_per_group(
        keyed,
        [key_col],
        [F.xxhash64(F.struct(*non_text_cols).cast("string"))],
        1,
        rank_col,
    )
    return deduplicated.join(representatives, key_col, "left_semi").drop(
        key_col, rank_col
    )


def _assign_representatives(
    docs: DataFrame, id_col: str, text_col: str, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's ``document`` key and ``fingerprint``, with its group's minimum key as ``leader``."""
    simhash = fingerprint(F.col(text_col), shingle_words)
    doc_fingerprints = materialize(
        docs.select(
            document_key(id_col, text_col).alias("document"),
            simhash.alias("fingerprint"),
        )
    )
    unique_fingerprints = materialize(
        doc_fingerprints.groupBy("fingerprint").agg(
            F.min("document").alias("first"), F.count("*").alias("copies")
        )
    )
    roots = fingerprint_components(
        unique_fingerprints.select("fingerprint"), max_distance
    )
    with_roots = unique_fingerprints.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    groups = with_roots.groupBy("root").agg(
        F.min("first").alias("leader"), F.sum("copies").alias("members")
    )
    duplicate_groups = materialize(groups.filter(F.col("members") > 1).drop("members"))
    representatives = materialize(
        join_lookup(with_roots, duplicate_groups, ["root"]).select(
            "fingerprint", "leader"
        )
    )
    return join_lookup(
        doc_fingerprints, representatives, ["fingerprint"], "left"
    ).withColumn("leader", F.coalesce("leader", "document"))


@keeps_only_its_result
def fingerprint_components(
    fingerprints: DataFrame, max_distance: int, max_bucket: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Map distinct ``fingerprint`` values to ``root``, their connected component's minimum. Roots get no row."""
    members = _assign_buckets(
        fingerprints, max_distance, max(max_bucket, 2**max_distance)
    )
    buckets = (
        members.groupBy("bucket")
        .agg(F.collect_list("fingerprint").alias("members"))
        .filter(F.size("members") > 1)
    )
    edges = buckets.select("members").mapInArrow(
        partial(_link_buckets, max_distance), "node bigint, other bigint"
    )
    # A retried task may emit a different, equally valid spanning forest. Materialize so readers never see a mix.
    return component_roots(materialize(edges)).withColumnRenamed("node", "fingerprint")


def _assign_buckets(
    fingerprints: DataFrame, max_distance: int, max_bucket: int
) -> DataFrame:
    """Assign fingerprints to buckets of at most ``max_bucket`` so that each near-duplicate pair shares at least one.

    With the bits split into ``max_distance + 1`` bands, such a pair matches exactly on at least one band. Oversized
    buckets, caused by a large corpus or many variants of one text, are split recursively on their varying bits.
    """
    initial_masks = fingerprints.sparkSession.range(-1, 0, numPartitions=1).select(
        _parts(F.col("id"), max_distance + 1)
    )
    pending = fingerprints.withColumns(
        {"bucket": F.lit(0), "parts": F.lit(initial_masks.first()[0])}
    )
    assigned = []
    while True:
        bucket = F.xxhash64(
            "bucket", "part", F.col("fingerprint").bitwiseAND(F.col("part"))
        )
        members = pending.withColumn("part", F.explode("parts")).select(
            bucket.alias("bucket"), "fingerprint"
        )
        varying_bits = F.bit_or("fingerprint").bitwiseXOR(F.bit_and("fingerprint"))
        oversized_buckets = materialize(
            members.groupBy("bucket")
            .agg(F.count("*").alias("size"), varying_bits.alias("varying"))
            .filter(F.col("size") > max_bucket)
            .select("bucket", _parts(F.col("varying"), max_distance + 1).alias("parts"))
        )
        if oversized_buckets.isEmpty():
            return reduce(DataFrame.unionByName, assigned, members)
        hot_keys = HotKeys(members, ["bucket"])
        assigned.append(
            join_lookup(members, oversized_buckets, ["bucket"], "left_anti", hot_keys)
        )
        pending = materialize(
            join_lookup(members, oversized_buckets, ["bucket"], hot=hot_keys)
        )


def _parts(mask: Column, num_bands: int) -> Column:
    """Distribute the set bits of ``mask`` round-robin across ``num_bands`` masks."""
    single_bits = F.expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(single_bits, lambda bit: mask.bitwiseAND(bit) != 0)

    def build_band_mask(band_index: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, index: index % num_bands == band_index)
        return F.aggregate(
            band_bits, F.lit(0).cast("bigint"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return F.transform(F.sequence(F.lit(0), F.lit(num_bands - 1)), build_band_mask)


def _link_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, len(batch), _BUCKET_BATCH_SIZE):
            buckets = batch["members"].slice(start, _BUCKET_BATCH_SIZE)
            fingerprints = buckets.flatten().to_numpy()
            bucket_ids = buckets.value_parent_indices().to_numpy()
            nodes, node_indices = np.unique(fingerprints, return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in find_near_pairs(
                fingerprints.view(np.uint64), bucket_ids, max_distance
            ):
                roots = _union_components(
                    roots, node_indices[left], node_indices[right]
                )
            non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes[non_roots], "other": nodes[roots[non_roots]]}
            )


def find_near_pairs(
    fingerprints: np.ndarray, buckets: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of all near-duplicate pairs in each bucket, in batches of at most one pair per fingerprint.

    Rows are sorted by distance to the first pivot and only compared with later rows within ``max_distance`` on that key.
    """
    distances = np.column_stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in _PIVOTS]
    ).view(np.int8)
    order = np.lexsort((distances[:, 0], buckets))
    fingerprints, buckets, distances = (
        fingerprints[order],
        buckets[order],
        distances[order],
    )
    rows = np.arange(len(order))
    for offset in count(1):
        rows = rows[rows + offset < len(order)]
        rows = rows[
            (buckets[rows] == buckets[rows + offset])
            & (distances[rows + offset, 0] - distances[rows, 0] <= max_distance)
        ]
        if not len(rows):
            return
        candidates = rows[
            np.abs(distances[rows] - distances[rows + offset]).max(axis=1)
            <= max_distance
        ]
        verified = candidates[
            np.bitwise_count(
                fingerprints[candidates] ^ fingerprints[candidates + offset]
            )
            <= max_distance
        ]
        yield order[verified], order[verified + offset]


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Run vectorised union-find over the edges from ``left`` to ``right`` and return each node's root."""
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
