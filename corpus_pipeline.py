"""Five-stage pipeline that turns raw documents into a training mix.

Each stage takes a session, the previous stage's output and the directory of side tables. It returns documents with the
same columns, except that the last stage adds a ``copy`` number. Every stage returns an empty table for empty input.

Run ``corpus_pipeline.py DATA_DIR OUTPUT_DIR`` to persist each stage's output or to resume an interrupted run.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.decontamination import drop_contaminated
from bandwatch.llm.documents import read_corpus_table, unique_column_name
from bandwatch.llm.language_id import fit_text_model, filter_by_language
from bandwatch.llm.mixing import mix_sources
from bandwatch.llm.pii.detect import redact_personal_data
from bandwatch.llm.pii.model import fit_span_model
from bandwatch.llm.queries import MIX_CONFIG, document_origins
from bandwatch.llm.simhash import drop_near_duplicates
from bandwatch.llm.stages import run_stages
from bandwatch.operators.skew import ensure_parallelism
from bandwatch.session import build_session
from bandwatch.workspace import keeps_only_its_result, materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no confidently identified language, including null texts and texts without letters."""
    origins = document_origins(docs, read_corpus_table(spark, sf_dir, "pages"))
    return filter_by_language(
        ensure_parallelism(docs), fit_text_model(ensure_parallelism(docs)), origins
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates and duplicate rows, keeping the lowest id in each SimHash connected component."""
    return drop_near_duplicates(
        ensure_parallelism(docs), shingle_words=3, max_distance=3
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(
        ensure_parallelism(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with tags and update ``n_chars`` where the text changes. No rows are dropped."""
    original_col = unique_column_name(docs, "original")
    redacted_df = redact_personal_data(
        ensure_parallelism(docs).withColumn(original_col, F.col("text")),
        fit_span_model(ensure_parallelism(docs)),
    )
    n_chars = F.when(F.col("text") != F.col(original_col), F.length("text")).otherwise(
        F.col("n_chars")
    )
    return redacted_df.withColumn("n_chars", n_chars).drop(original_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of words. Null is treated as its own source."""
    return mix_sources(
        ensure_parallelism(docs),
        MIX_CONFIG,
        output_col=unique_column_name(docs, "copy"),
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("pii_redaction", redact),
    ("source_mixing", mix),
]
SIDE_TABLES = ("pages", "benchmark")


@keeps_only_its_result
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for stage_index, (_, stage) in enumerate(STAGES):
        docs = stage(spark, materialize(docs) if stage_index else docs, sf_dir)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix, or resume a stopped run."
    )
    parser.add_argument(
        "data_dir", help="the folder with the tables documents, pages and benchmark"
    )
    parser.add_argument("output_dir", help="where each stage's documents are stored")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    for name, path, doc_count, reused in run_stages(
        spark, STAGES, args.data_dir, args.output_dir, SIDE_TABLES
    ):
        print(
            f"{name:26}{doc_count:>14,} documents  {'reused' if reused else 'written':8}{path}"
        )


if __name__ == "__main__":
    main()
