from pathlib import Path

import pytest
from pyspark.sql import functions as F

from bandwatch.llm.stages import run_stages
from bandwatch.sources.tables import table_path
from bandwatch.workspace import materialize, get_checkpoint_dir
from tests.llm.corpora import documents


def without_nulls(spark, docs, data_dir):
    return materialize(docs.dropna())


def in_capitals(spark, docs, data_dir):
    return docs.withColumn("text", F.upper("text"))


def stopping(spark, docs, data_dir):
    return docs.withColumn(
        "text",
        F.when(F.col("text") == "b", F.raise_error("stopped")).otherwise(F.col("text")),
    )


STAGES = [("clean", without_nulls), ("shout", in_capitals)]


@pytest.fixture
def corpus_dir(spark, tmp_path) -> str:
    data_dir = str(tmp_path / "corpus")
    documents(spark, ["a", None, "b"]).write.parquet(table_path(data_dir, "documents"))
    documents(spark, ["question"]).write.parquet(table_path(data_dir, "benchmark"))
    return data_dir


def outcomes(spark, stages, corpus_dir) -> list[tuple[int, bool]]:
    results = run_stages(spark, stages, corpus_dir, f"{corpus_dir}-out", ["benchmark"])
    return [(result.documents, result.reused) for result in results]


def test_failed_run_resumes_from_last_completed_stage(spark, corpus_dir):
    initial_checkpoints = set(Path(get_checkpoint_dir(spark)).iterdir())
    with pytest.raises(Exception, match="stopped"):
        run_stages(
            spark, [STAGES[0], ("shout", stopping)], corpus_dir, f"{corpus_dir}-out"
        )

    cleaned, uppercased = run_stages(spark, STAGES, corpus_dir, f"{corpus_dir}-out")
    assert (cleaned.reused, uppercased.reused) == (True, False)
    assert sorted(spark.read.parquet(uppercased.path).collect()) == [(0, "A"), (2, "B")]
    assert set(Path(get_checkpoint_dir(spark)).iterdir()) == initial_checkpoints


@pytest.mark.parametrize(("table", "count"), [("documents", 3), ("benchmark", 2)])
def test_results_are_reused_until_an_input_changes(spark, corpus_dir, table, count):
    assert outcomes(spark, STAGES, corpus_dir) == [(2, False)] * 2
    assert outcomes(spark, STAGES, corpus_dir) == [(2, True)] * 2
    documents(spark, ["c"]).write.mode("append").parquet(table_path(corpus_dir, table))
    assert outcomes(spark, STAGES, corpus_dir) == [(count, False)] * 2


def test_inserted_stage_invalidates_downstream_stage_even_with_empty_output(
    spark, corpus_dir
):
    outcomes(spark, STAGES, corpus_dir)
    stages = [
        STAGES[0],
        ("drop_all", lambda spark, docs, data_dir: docs.limit(0)),
        STAGES[1],
    ]
    assert outcomes(spark, stages, corpus_dir) == [(2, True), (0, False), (0, False)]
