import tracemalloc
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F

from bandwatch.llm import language_id
from bandwatch.llm.documents import read_corpus_table
from bandwatch.llm.language_id import (
    fit_text_model,
    identify_languages,
    filter_by_language,
)
from bandwatch.llm.web import extract_declared_language
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    with_conflicting_columns,
)

# Two symmetric synthetic languages and a word that appears in both.
TEXTS = {"aa": "bada kaba daka baba dada kaka", "oo": "bodo kobo doko bobo dodo koko"}
SHARED_WORD = "lim"


@pytest.fixture(scope="module")
def model(spark):
    rows = [(language, f"{text} {SHARED_WORD}") for language, text in TEXTS.items()] + [
        (None, "zzz"),
        ("aa", None),
    ]
    return fit_text_model(spark.createDataFrame(rows, "lang string, text string"))


def collect_languages(spark, model, rows: list[tuple]) -> list:
    """Return language predictions for ``(text, host, declared language)`` rows, in input order."""
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    docs = spark.createDataFrame(
        rows_with_ids, f"{DOCUMENT_SCHEMA}, host string, declared string"
    )
    return sorted(
        identify_languages(docs, model, origins=docs).collect(),
        key=lambda row: row.document.id,
    )


def test_held_out_accuracy(spark, data_dir):
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out_df = docs.filter("doc_id % 2 = 1")
    predictions_df = identify_languages(
        held_out_df, fit_text_model(docs.filter("doc_id % 2 = 0"))
    )
    labeled_df = predictions_df.join(
        held_out_df, F.col("document.id") == F.col("doc_id")
    )
    assert (
        labeled_df.agg(
            F.avg(
                ((F.col("language") == F.col("lang")) & F.col("accepted")).cast("int")
            )
        ).first()[0]
        > 0.98
    )


def test_ambiguous_text_falls_back_to_host_then_domain_then_suffix(
    spark, model, as_if_large
):
    site_rows = [(TEXTS["oo"], "one.site.oo", None)] * 80 + [
        (TEXTS["aa"], "www.expat.oo", None)
    ] * 20
    site_rows += [(TEXTS["aa"], "one.site.aa", None)] * 60
    hosts = ["www.expat.oo", "new.expat.oo", "never.seen.oo", "never.seen.aa", None]
    test_rows = [(SHARED_WORD, host, None) for host in hosts] + [
        (TEXTS["aa"], "one.site.oo", "oo")
    ]
    predictions = collect_languages(spark, model, test_rows + site_rows)[
        : len(test_rows)
    ]
    assert [row.language if row.accepted else None for row in predictions] == [
        "aa",
        "aa",
        "oo",
        "aa",
        None,
        "aa",
    ]


def test_declared_language_is_weighted_by_observed_reliability(spark, model):
    # A template declares "aa" on pages in both languages, while "oo" is declared only where it is correct.
    pages = [(text, None, "aa") for text in TEXTS.values()] * 100 + [
        (TEXTS["oo"], None, "oo")
    ] * 20
    unreliable, reliable = collect_languages(
        spark, model, [(SHARED_WORD, None, "aa"), (SHARED_WORD, None, "oo"), *pages]
    )[:2]
    assert not unreliable.accepted
    assert reliable.language == "oo" and reliable.confidence > 0.9


def test_undetermined_tied_and_very_long_texts(spark, model):
    texts = [
        None,
        "",
        "12 34 !!",
        "совсем другой язык",
        SHARED_WORD,
        *[f"{text} " * 50_000 for text in TEXTS.values()],
    ]
    predictions = collect_languages(
        spark, model, [(text, None, None) for text in texts]
    )
    expected = [("und", False)] * 4 + [("aa", False), ("aa", True), ("oo", True)]
    assert [(row.language, row.accepted) for row in predictions] == expected


def test_scores_entire_long_text_with_memory_independent_of_language_count(model):
    log_ratios = np.zeros(
        (language_id.MAX_LANGUAGES, model.log_ratios.shape[1]), np.float32
    )
    log_ratios[:2] = model.log_ratios
    text = (f"{TEXTS['aa']} " * 10_000 + f"{TEXTS['oo']} " * 10_001).encode()
    tracemalloc.start()
    try:
        likelihoods = language_id._make_text_scorer(SimpleNamespace(value=log_ratios))(
            text
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert model.languages[likelihoods.argmax()] == "oo"
    assert peak_bytes < 100 * len(text)


def test_filter_handles_many_duplicate_rows_without_broadcast(
    spark, model, as_if_large
):
    rows = (
        [(1, TEXTS["aa"])] * 40
        + [(2, TEXTS["oo"])] * 40
        + [(3, TEXTS["aa"]), (4, TEXTS["oo"])]
    )
    filtered_df = filter_by_language(
        spark.createDataFrame(rows, DOCUMENT_SCHEMA), model, wanted=["aa"]
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == [1] * 40 + [3]


def test_filter_preserves_matching_rows_with_duplicates_and_null_ids(spark, model):
    rows = [
        (1, TEXTS["aa"]),
        (1, TEXTS["aa"]),
        (1, TEXTS["oo"]),
        (None, TEXTS["aa"].upper()),
        (None, None),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    filtered_df = filter_by_language(docs, model, wanted=["aa"])
    assert filtered_df.columns == docs.columns
    assert sorted(row.text for row in filtered_df.collect()) == [
        TEXTS["aa"].upper(),
        TEXTS["aa"],
        TEXTS["aa"],
    ]
    assert_conflicting_columns_preserved(filtered_df)


def test_empty_tables(spark, model):
    empty_model = fit_text_model(spark.createDataFrame([], "lang string, text string"))
    assert [
        row.language
        for row in identify_languages(documents(spark, ["text"]), empty_model).collect()
    ] == ["und"]
    assert filter_by_language(documents(spark, []), model).collect() == []


def test_extracts_declared_language_from_html_element(spark):
    expected = {
        "<!DOCTYPE html><HTML class=\"x\"\nLANG = 'De-CH'>": "de",
        "<html xml:lang=fr>": "fr",
        '<html data-lang="es"><p lang="es">': None,
        '<html lang="">': None,
        None: None,
    }
    pages = documents(spark, list(expected))
    assert [
        row[0]
        for row in pages.select(extract_declared_language(F.col("text"))).collect()
    ] == list(expected.values())
