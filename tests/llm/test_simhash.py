import random
import re
from collections import Counter

import numpy as np
import pytest

from bandwatch.llm import simhash
from bandwatch.llm.simhash import (
    drop_near_duplicates,
    fingerprint_components,
    near_duplicate_groups,
    find_near_pairs,
)
from bandwatch.workspace import materialize
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)


def generate_clustered_fingerprints(seed: int) -> list[int]:
    """Generate signed fingerprints: a dense cluster, a long chain and isolated pairs around the distance threshold."""
    rng = random.Random(seed)

    def flip_bits(value: int, n_bits: int, bit_width: int = 64) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(bit_width), n_bits))

    center = rng.getrandbits(64)
    chain = [rng.getrandbits(64)]
    for _ in range(30):
        chain.append(flip_bits(chain[-1], 3))
    cluster = [flip_bits(center, rng.randrange(9), bit_width=28) for _ in range(500)]
    isolated = [rng.getrandbits(64) for _ in range(200)]
    return sorted(
        {
            value - 2**63
            for value in cluster
            + chain
            + isolated
            + [flip_bits(base, base % 6) for base in isolated]
        }
    )


@pytest.mark.parametrize("max_distance", [0, 3, 5])
def test_pivot_search_finds_all_near_pairs(max_distance):
    fingerprints = np.array(generate_clustered_fingerprints(1)).view(np.uint64)
    buckets = np.arange(len(fingerprints)) % 2
    actual = [
        sorted(pair)
        for left, right in find_near_pairs(fingerprints, buckets, max_distance)
        for pair in zip(left, right)
    ]
    is_near = (
        np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    ) & (buckets[:, None] == buckets)
    assert sorted(actual) == np.argwhere(np.triu(is_near, 1)).tolist()


def test_splitting_oversized_buckets_preserves_components(spark):
    fingerprints = generate_clustered_fingerprints(2)
    df = spark.createDataFrame(
        [(value,) for value in fingerprints], "fingerprint bigint"
    )
    roots = dict(fingerprint_components(df, 3, max_bucket=40).collect())
    assert {
        value: roots.get(value, value) for value in fingerprints
    } == brute_force.connected_components(dict(zip(fingerprints, fingerprints)))
    assert (
        simhash._assign_buckets(df, 3, 40)
        .groupBy("bucket")
        .count()
        .filter("count > 40")
        .isEmpty()
    )


def test_fingerprints_and_groups_match_brute_force(spark, as_if_large):
    text = generate_text(1, 800)
    texts = [f"{text} edit{i}" for i in range(20)] + [
        text.upper().replace(" ", "\n\t")
    ] * 30
    texts += [
        None,
        "",
        " \x0b",
        "one",
        "One two",
        "É é\xa0x",
        "a b c d",
        "a a a a a",
        generate_text(2, 70_000),
    ]
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in enumerate(texts)
    }
    groups = near_duplicate_groups(documents(spark, texts)).collect()
    assert {row.id: row.fingerprint % 2**64 for row in groups} == fingerprints
    assert {row.id: row.group_id for row in groups} == brute_force.connected_components(
        fingerprints
    )


def test_keeps_one_row_per_group_with_duplicate_rows_and_null_ids(spark):
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    text_c = generate_text(3, 50)
    rows = [
        (5, text_a),
        (2, text_a),
        (2, text_a),
        (2, text_b),
        (None, text_c),
        (7, text_c),
        (8, None),
        (9, ""),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [(2, text_a), (2, text_b), (None, text_c), (8, None)]
    assert Counter(
        (row.doc_id, row.text) for row in deduplicated_df.collect()
    ) == Counter(expected)
    assert_conflicting_columns_preserved(deduplicated_df)


def test_deduplication_shuffles_text_column_once(spark, as_if_large, capsys):
    drop_near_duplicates(materialize(documents(spark, ["some text"]))).explain(
        "formatted"
    )
    assert len(re.findall(r"\) Exchange\nInput .*text#", capsys.readouterr().out)) == 1


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
