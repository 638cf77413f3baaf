import random

import numpy as np
import pytest

from bandwatch.llm import substring_dedup
from bandwatch.llm.substring_dedup import remove_repeated_passages
from bandwatch.llm.words import rolling_hashes
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)

PASSAGE = generate_text(0, 20)


def collect_dedup_results(docs, **options) -> dict:
    return {
        row.doc_id: row.deduplicated
        for row in remove_repeated_passages(docs, **options).collect()
    }


def test_rolling_hashes_match_polynomial_hash_of_each_window():
    values = [random.Random(seed).getrandbits(64) for seed in range(12)]
    base = 2**63 + 12_345
    expected = [
        sum(values[start + power] * base**power for power in range(5)) % 2**64
        for start in range(8)
    ]
    assert rolling_hashes(np.array(values, np.uint64), 5, base).tolist() == expected


@pytest.mark.parametrize("chunk_words", [50, 10**6])
def test_dedup_matches_brute_force_for_any_chunk_size(
    spark, as_if_large, monkeypatch, chunk_words
):
    for name, value in {
        "_CHUNK_WORDS": chunk_words,
        "_BUCKET_TEXT_BYTES": 1000,
        "_MAX_OWN_TASKS": 10,
    }.items():
        monkeypatch.setattr(substring_dedup, name, value)
    rng = random.Random(1)
    doc_ids = rng.sample(range(-(2**40), 2**40), 300)
    rows = [
        (
            doc_id,
            generate_text(doc_id, rng.randrange(60), vocabulary=7)
            + f" {PASSAGE}" * (doc_id % 3 == 0),
        )
        for doc_id in doc_ids
    ]
    results = collect_dedup_results(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), window_words=5
    )
    expected = brute_force.deduplicate_passages(rows, 5)
    assert {
        doc_id: result.text.split() for doc_id, result in results.items()
    } == expected
    assert all(
        result.n_words - result.n_removed == len(expected[doc_id])
        for doc_id, result in results.items()
    )


def test_merges_adjacent_duplicate_spans_and_preserves_remaining_text(spark):
    other_passage = generate_text(9, 25)
    respaced = PASSAGE.replace(" ", "\n ")
    texts = [
        PASSAGE,
        other_passage,
        f"é😀\t{respaced} {other_passage}  end\n",
        PASSAGE.upper(),
        PASSAGE.rpartition(" ")[0] + " new",
    ]
    results = collect_dedup_results(documents(spark, texts))
    assert [results[doc_id].text for doc_id in range(5)] == [
        PASSAGE,
        other_passage,
        "é😀\t  end\n",
        *texts[3:],
    ]
    assert [texts[2][start:end] for start, end in results[2].removed] == [
        f"{respaced} {other_passage}"
    ]


def test_handles_null_empty_and_very_long_texts(spark):
    half = generate_text(1, 300_000)
    results = collect_dedup_results(
        documents(spark, [None, "", f"{half} {half}", "again " * 100_000])
    )
    assert [tuple(results[doc_id]) for doc_id in (0, 1)] == [
        (0, 0, [], None),
        (0, 0, [], ""),
    ]
    assert (results[2].text, results[3].text) == (f"{half} ", "again  ")


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    other_passage = generate_text(1, 20)
    rows = [
        (1, PASSAGE),
        (1, PASSAGE),
        (1, other_passage),
        (None, other_passage),
        (2, PASSAGE),
        (2, PASSAGE),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    deduplicated_df = remove_repeated_passages(docs)
    assert deduplicated_df.columns == [*docs.columns, "deduplicated"]
    removed_counts = sorted(
        (row.doc_id or 0, row.deduplicated.n_removed)
        for row in deduplicated_df.collect()
    )
    assert removed_counts == [(0, 0), (1, 0), (1, 0), (1, 20), (2, 20), (2, 20)]
    assert_conflicting_columns_preserved(deduplicated_df)


def test_handles_empty_input(spark):
    assert collect_dedup_results(documents(spark, [])) == {}
