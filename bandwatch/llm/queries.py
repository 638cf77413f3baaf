"""Queries that run each corpus operator with its production settings over a full table in a data directory.

The directory holds ``documents``, ``benchmark``, ``pages``, ``labels`` and ``embeddings``. Queries return counts and
digests, which are compact and comparable across runs; call the operators directly for the underlying texts and spans.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bandwatch.llm.decontamination import mark_contamination
from bandwatch.llm.documents import read_corpus_table
from bandwatch.llm.kd_search import quantize, top_k
from bandwatch.llm.language_id import fit_text_model, identify_languages
from bandwatch.llm.licenses import scan_licenses, strictest_terms
from bandwatch.llm.mixing import MixConfig, plan_mix
from bandwatch.llm.pii.detect import find_personal_data
from bandwatch.llm.pii.kinds import KINDS
from bandwatch.llm.pii.model import fit_span_model
from bandwatch.llm.simhash import near_duplicate_groups
from bandwatch.llm.substring_dedup import remove_repeated_passages
from bandwatch.llm.token_counts import count_tokens
from bandwatch.llm.url_filter import (
    ALLOW,
    BLOCK,
    SiteRule,
    classify_urls,
    mine_block_rules,
)
from bandwatch.llm.web import extract_declared_language, extract_host, extract_path
from bandwatch.llm.words import split_on_whitespace
from bandwatch.operators.skew import join_lookup, ensure_parallelism

SITE_RULES = (
    SiteRule(BLOCK, "net", "/"),
    SiteRule(ALLOW, "example.net", "/en/"),
    SiteRule(BLOCK, "example.com", "/de/"),
    SiteRule(ALLOW, "org", "/fr/"),
)
MIX_CONFIG = MixConfig(weights=(1, 2, 3), budget=1.0, max_repeats=3)
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 512
VECTOR_SCALE = 1024
NUM_NEIGHBOURS = 10
QUERY_SAMPLE_INTERVAL = 100


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_corpus_table(spark, data_dir, "documents"))


def _extract_document_id(url: Column) -> Column:
    """Extract the document id from the end of a URL path, e.g. 42 from ``/en/42.html``, or null if there is none."""
    return F.regexp_extract(extract_path(url), r"/([0-9]+)(?:\.html|/)?\z", 1).try_cast(
        "bigint"
    )


def document_origins(docs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the ``host`` and ``declared`` language of each document's first page. ``host`` defaults to its source."""
    host = extract_host(F.col("url"))
    declared_language = extract_declared_language(F.col("html"))
    origin = F.struct(
        "page_id", host.alias("host"), declared_language.alias("declared")
    )
    doc_pages = pages.select(
        _extract_document_id(F.col("url")).alias("doc_id"), origin.alias("page")
    )
    first_pages = doc_pages.groupBy("doc_id").agg(F.min("page").alias("page"))
    joined = (
        docs.select("doc_id", "source").distinct().join(first_pages, "doc_id", "left")
    )
    return joined.select(
        "doc_id", F.coalesce("page.host", "source").alias("host"), "page.declared"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by a benchmark 10-gram, and summarise the matching benchmark items."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    annotated = mark_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return annotated.select("doc_id", "contamination.*").select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans(F.col("passages"), "start", "end").alias("passages"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by site rules, falling back to rules mined from toxic or low-quality pages."""
    pages = read_corpus_table(spark, data_dir, "pages").select("page_id", "url")
    should_block = F.greatest(F.col("toxic") == 1, F.col("quality") == 0)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(F.max(should_block).alias("blocked"))
    )
    labelled = join_lookup(
        pages.withColumn("doc_id", _extract_document_id(F.col("url"))),
        labels,
        ["doc_id"],
    )
    classified = classify_urls(pages, mine_block_rules(labelled), SITE_RULES).select(
        "page_id", "judgement.*"
    )
    return classified.withColumn("mined_rule", F.array_join("mined_rule", " "))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of validated PII per document, plus all spans including classifier predictions."""
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    annotated = find_personal_data(docs, fit_span_model(docs))
    validated_spans = F.filter("personal_data", lambda span: span["proven"])

    def count_validated(kind: str) -> Column:
        return (
            F.size(F.filter(validated_spans, lambda span: span["kind"] == kind))
            .cast("bigint")
            .alias(f"n_{kind}")
        )

    return annotated.select(
        "doc_id",
        *[count_validated(kind.name) for kind in KINDS if kind.proof],
        F.sha2(_format_spans(validated_spans, "kind", "start", "end"), 256).alias(
            "base_sha256"
        ),
        _format_spans(F.col("personal_data"), "kind", "start", "end").alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix whose source weights cycle through 1, 2 and 3."""
    plan = plan_mix(_read_documents(spark, data_dir), MIX_CONFIG)
    n_sampled = F.col("size") * F.col("copies")
    return plan.select(
        F.col("id").alias("doc_id"),
        "size",
        "source_size",
        "target",
        n_sampled.alias("taken"),
        "copies",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 inner-product neighbours of every 100th embedding, with vectors quantized to 1/1024."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(F.col("embedding"), VECTOR_SCALE).alias("vector")
    )
    queries = vectors.filter(F.col("vec_id") % QUERY_SAMPLE_INTERVAL == 0)
    return top_k(vectors, queries, NUM_NEIGHBOURS).withColumnRenamed("id", "vec_id")


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag overlong ones. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    tokenizer_path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    counts = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path
    ).withColumnRenamed("id", "doc_id")
    return counts.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its connected component of near duplicates."""
    return near_duplicate_groups(_read_documents(spark, data_dir)).select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        F.col("group_id").alias("component_id"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language from its text, markup and URL. ``lang`` is only used to fit the text model."""
    docs = read_corpus_table(spark, data_dir, "documents")
    origins = document_origins(docs, read_corpus_table(spark, data_dir, "pages"))
    predictions = identify_languages(
        ensure_parallelism(docs), fit_text_model(ensure_parallelism(docs)), origins
    )
    signal_cols = ["text_language", "declared", "host"]
    return predictions.select(
        F.col("document.id").alias("doc_id"),
        "language",
        "confidence",
        "accepted",
        *signal_cols,
    )


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words removed as repeats of an earlier 20-gram, and a digest of the rest."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.select("doc_id", "deduplicated.*").select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(F.array_join(split_on_whitespace(F.col("text")), " "), 256).alias(
            "kept_sha256"
        ),
        _format_spans(F.col("removed"), "start", "end").alias("removed"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licences detected in each document, their strictest terms, and the span of each match."""
    matches = F.col("matches")
    return scan_licenses(
        _read_documents(spark, data_dir).select("doc_id", "text"), output_col="matches"
    ).select(
        "doc_id",
        F.size(matches).cast("bigint").alias("n_matches"),
        F.array_join(F.sort_array(F.array_distinct(matches["license"])), ",").alias(
            "licenses"
        ),
        strictest_terms(matches).alias("terms"),
        F.array_max(matches["containment"]).alias("containment"),
        _format_spans(matches, "license", "start", "end").alias("spans"),
    )


def _format_spans(spans: Column, *fields: str) -> Column:
    """Format spans as a comma-separated string, joining each span's ``fields`` with colons."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *[span[field] for field in fields])
        ),
        ",",
    )
