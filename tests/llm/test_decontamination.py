import random
from pathlib import Path

import pytest

from bandwatch.llm.decontamination import drop_contaminated, mark_contamination
from bandwatch.workspace import get_checkpoint_dir
from tests.llm import brute_force
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION = "Which planet of the solar system has the most moons in orbit?"


def collect_contamination(docs, benchmark, **options) -> dict:
    return {
        row.doc_id: row.contamination
        for row in mark_contamination(docs, benchmark, **options).collect()
    }


@pytest.mark.parametrize("max_pattern_bytes", [10**6, 500])
def test_matches_brute_force_with_single_or_multiple_automata(spark, max_pattern_bytes):
    rng = random.Random(1)

    def make_text(n_words: int) -> str:
        return "".join(
            rng.choice(["a", "A", "ab", "é", "É", "7"]) + rng.choice(" ,\n_")
            for _ in range(n_words)
        )

    items = [(item_id, make_text(rng.randrange(2, 12))) for item_id in range(25)]
    docs = [(doc_id, make_text(rng.randrange(60))) for doc_id in range(200)]
    actual = collect_contamination(
        spark.createDataFrame(docs, DOCUMENT_SCHEMA),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
        window_words=4,
        max_pattern_bytes=max_pattern_bytes,
    )
    assert {
        doc_id: tuple(result)[:3] for doc_id, result in actual.items()
    } == brute_force.contamination(docs, items, 4)


def test_passage_offsets_refer_to_original_text(spark):
    leaked_passage = "WHICH planet--of the\n\nsolar system, has the most moons"
    text = f"🪐 Größe:   {leaked_passage}?! Unrelated."
    (passage,) = collect_contamination(
        documents(spark, [text]),
        spark.createDataFrame([(1, QUESTION)], BENCHMARK_SCHEMA),
    )[0].passages
    assert text[passage.start : passage.end] == leaked_passage


def test_ignores_nine_word_overlaps_and_partial_words(spark):
    docs = documents(
        spark,
        [
            "Which planet of the solar system has the most",
            "a scarlet foxglove",
            "a Scarlet fox.",
        ],
    )
    actual = collect_contamination(
        docs,
        spark.createDataFrame([(1, QUESTION), (2, "scarlet fox")], BENCHMARK_SCHEMA),
    )
    assert [actual[doc_id].n_hit for doc_id in range(3)] == [0, 0, 2]


def test_concatenates_question_and_answer_columns(spark):
    benchmark = spark.createDataFrame(
        [("q1", QUESTION, "Saturn")], "item_id string, question string, answer string"
    )
    docs = documents(
        spark, ["the solar system has the most moons in orbit: Saturn", "Saturn"]
    )
    actual = collect_contamination(
        docs, benchmark, item_text_cols=("question", "answer")
    )
    assert [actual[0].item_ids, actual[1].item_ids] == [["q1"], []]


def test_handles_null_empty_duplicate_and_very_long_rows(spark):
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, QUESTION),
        (3, None),
        (4, "?!"),
        (None, "nameless item"),
    ]
    rows = [
        (0, None),
        (1, ""),
        (2, f"{generate_text(1, 300_000)} {QUESTION}"),
        (None, "a nameless item"),
        (1, ""),
    ]
    marked_df = mark_contamination(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA),
        spark.createDataFrame(items, BENCHMARK_SCHEMA),
    )
    assert [
        tuple(row.contamination)[:3]
        for row in marked_df.select("contamination").collect()
    ] == [
        (0, 0, []),
        (0, 0, []),
        (300_012, 12, ["10", "9"]),
        (3, 2, []),
        (0, 0, []),
    ]


def test_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [QUESTION]), spark.createDataFrame([], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )
    assert (
        drop_contaminated(
            documents(spark, []),
            spark.createDataFrame([(1, QUESTION)], BENCHMARK_SCHEMA),
        ).count()
        == 0
    )


def test_drop_contaminated_preserves_clean_rows_without_a_shuffle(spark):
    docs = with_conflicting_columns(documents(spark, [QUESTION, "clean", None]))
    clean_df = drop_contaminated(
        docs, spark.createDataFrame([(1, QUESTION)], BENCHMARK_SCHEMA)
    )
    assert clean_df.columns == docs.columns
    assert [row.doc_id for row in clean_df.collect()] == [1, 2]
    assert_conflicting_columns_preserved(clean_df)
    assert (
        "Exchange" not in get_physical_plan(clean_df)
        and get_physical_plan(clean_df).count("ArrowEvalPython") == 1
    )


def test_multiple_automata_materialize_matches_without_copying_corpus(
    spark, as_if_large
):
    items = [(item_id, generate_text(item_id, 12)) for item_id in range(3)]
    contaminated_text = " ".join(text for _, text in items)
    rows = [(1, contaminated_text)] * 30 + [
        (None, f"see {items[2][1]}"),
        (2, None),
        (3, ""),
    ]
    rows += [(doc_id, generate_text(doc_id, 30)) for doc_id in range(10, 60)]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")

    checkpoint_dir = Path(get_checkpoint_dir(spark))
    existing_paths = set(checkpoint_dir.iterdir())
    marked_df = mark_contamination(docs, benchmark, max_pattern_bytes=250)
    assert (
        0
        < max(
            spark.read.parquet(str(path)).count()
            for path in set(checkpoint_dir.iterdir()) - existing_paths
        )
        <= 2
    )
    assert sorted(marked_df.collect(), key=str) == sorted(
        mark_contamination(docs, benchmark).collect(), key=str
    )
