"""Test the corpus queries on the sample tables against brute-force or SQL reference results."""

import os
import re
from collections import Counter
from urllib.parse import urlsplit

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from bandwatch.catalog import load_sql
from bandwatch.llm import queries
from bandwatch.sources.tables import table_path
from tests.comparison import assert_same_table
from tests.llm import brute_force
from tests.llm.brute_force import sha256

ALL_QUERIES = [
    queries.benchmark_contamination,
    queries.url_verdicts,
    queries.personal_data_spans,
    queries.source_mix,
    queries.nearest_vectors,
    queries.document_token_counts,
    queries.simhash_components,
    queries.document_languages,
    queries.repeated_passage_removal,
    queries.document_licenses,
]


def read_stored_rows(data_dir: str, table_name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(table_path(data_dir, table_name), columns=list(columns))
            .to_pydict()
            .values()
        )
    )


@pytest.fixture(scope="module")
def docs(data_dir) -> list[tuple]:
    return [
        (doc_id, text or "")
        for doc_id, text in read_stored_rows(data_dir, "documents", "doc_id", "text")
    ]


@pytest.fixture
def result_of(spark, data_dir):
    def run_query(query, *columns: str) -> dict[int, tuple]:
        rows = query(spark, data_dir).collect()
        rows_by_id = {row[0]: tuple(row[name] for name in columns) for row in rows}
        assert len(rows_by_id) == len(rows)
        return rows_by_id

    return run_query


def test_benchmark_contamination(result_of, docs, data_dir):
    expected = brute_force.contamination(
        docs, read_stored_rows(data_dir, "benchmark", "item_id", "text")
    )
    actual = result_of(
        queries.benchmark_contamination,
        "n_words",
        "n_hit",
        "n_items",
        "items_sha256",
        "contaminated",
    )
    assert actual == {
        doc_id: (n_words, n_hit, len(item_ids), sha256(",".join(item_ids)), n_hit > 0)
        for doc_id, (n_words, n_hit, item_ids) in expected.items()
    }


def test_url_verdicts(result_of, data_dir):
    actual = result_of(
        queries.url_verdicts, "host", "path", "rule", "verdict", "mined_rule"
    )
    for page_id, url in read_stored_rows(data_dir, "pages", "page_id", "url"):
        _, host, path, _, _ = urlsplit(url or "")
        matching_rules = {
            rule.host + rule.path: rule.verdict
            for rule in queries.SITE_RULES
            if f".{host}".endswith(f".{rule.host}") and path.startswith(rule.path)
        }
        rule = max(matching_rules, key=len, default=None)
        assert actual[page_id][:4] == (
            host,
            path,
            rule,
            matching_rules.get(rule, "block" if actual[page_id][4] else "allow"),
        )


def test_personal_data_spans(result_of, docs):
    actual = result_of(
        queries.personal_data_spans,
        "n_email",
        "n_ip",
        "n_card",
        "n_phone",
        "base_sha256",
        "spans",
    )
    for doc_id, text in docs:
        spans = brute_force.find_pii_spans(text)
        serialized_spans, kind_counts = ",".join(
            ":".join(map(str, span)) for span in spans
        ), Counter(span[0] for span in spans)
        assert actual[doc_id][:5] == (
            *[kind_counts[kind] for kind in brute_force.PII_PATTERNS],
            sha256(serialized_spans),
        )
        # The sample has no names or street addresses, so the classifier may only add spans for adjacent numbers.
        assert (
            re.sub(r"(payment|contact):\d+:\d+,?", "", actual[doc_id][5]).rstrip(",")
            == serialized_spans
        )


def test_source_mix(result_of, data_dir):
    actual = result_of(queries.source_mix, "size", "source_size", "target", "taken")
    rows = read_stored_rows(data_dir, "documents", "doc_id", "text", "source")
    sizes = Counter()
    sampled_sizes = Counter()
    for doc_id, text, source in rows:
        sizes[source] += len(brute_force.split_words(text))
        sampled_sizes[source] += actual[doc_id][3]
    targets = brute_force.compute_mix_targets(sizes)
    for doc_id, text, source in rows:
        assert actual[doc_id][:3] == (
            len(brute_force.split_words(text)),
            sizes[source],
            pytest.approx(targets[source]),
        )
    assert sampled_sizes == pytest.approx(targets, rel=0.1)


def test_nearest_vectors(spark, data_dir):
    with duckdb.connect() as conn:
        conn.execute(
            f"CREATE VIEW embeddings AS FROM read_parquet('{table_path(data_dir, 'embeddings')}')"
        )
        expected = conn.sql(load_sql("nearest_vectors")).to_arrow_table()
    assert_same_table(queries.nearest_vectors(spark, data_dir).toArrow(), expected)


def test_document_token_counts(result_of, docs):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE)
    )
    token_counts = {
        doc_id: len(tokenizer.encode(text, add_special_tokens=False))
        for doc_id, text in docs
    }
    assert result_of(
        queries.document_token_counts, "n_bytes", "n_tokens", "over_limit"
    ) == {
        doc_id: (len(text.encode()), token_counts[doc_id], token_counts[doc_id] > 512)
        for doc_id, text in docs
    }


def test_simhash_components(result_of, docs):
    fingerprints = {doc_id: brute_force.simhash(text) for doc_id, text in docs}
    assert result_of(queries.simhash_components, "fingerprint", "component_id") == {
        doc_id: (f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force.connected_components(
            fingerprints
        ).items()
    }


def test_document_languages(result_of, data_dir):
    actual = result_of(queries.document_languages, "language", "accepted", "declared")
    labels = [
        row[:2]
        for row in read_stored_rows(data_dir, "documents", "doc_id", "lang", "text")
        if None not in row
    ]
    assert sum(
        actual[doc_id][:2] == (language, True) for doc_id, language in labels
    ) > 0.98 * len(labels)
    assert any(declared for _, _, declared in actual.values())


def test_repeated_passage_removal(result_of, docs):
    deduplicated = brute_force.deduplicate_passages(docs)
    word_counts = {doc_id: len(brute_force.split_words(text)) for doc_id, text in docs}
    assert result_of(
        queries.repeated_passage_removal, "n_words", "n_removed", "kept_sha256"
    ) == {
        doc_id: (
            n_words,
            n_words - len(deduplicated[doc_id]),
            sha256(" ".join(deduplicated[doc_id])),
        )
        for doc_id, n_words in word_counts.items()
    }


def test_document_licenses(result_of, docs):
    notices = {
        "All-Rights-Reserved": "All rights reserved",
        "Apache-2.0": "Apache License, Version 2.0",
        "CC-BY-NC-4.0": "CC BY-NC 4.0",
        "GPL-3.0": "GNU General Public License, version 3",
        "MIT": "under the MIT License",
    }
    assert result_of(queries.document_licenses, "licenses") == {
        doc_id: (",".join(name for name, notice in notices.items() if notice in text),)
        for doc_id, text in docs
    }


@pytest.fixture(scope="module", params=["empty", "all null"])
def bare_dir(request, data_dir, tmp_path_factory) -> str:
    """Write tables that are empty or have two id-only rows, plus extra columns that collide with output names."""
    folder = tmp_path_factory.mktemp("bare")
    n_rows = 2 * (request.param == "all null")
    for name in ("documents", "benchmark", "pages", "labels", "embeddings"):
        id_field, *other_fields = pq.read_schema(table_path(data_dir, name))
        columns = {id_field.name: pa.array(range(n_rows), id_field.type)} | {
            field.name: pa.nulls(n_rows, field.type) for field in other_fields
        }
        for extra_col in (
            "n_words",
            "size",
            "host",
            "spans",
            "fingerprint",
            "language",
            "matches",
            "vector",
            "blocked",
        ):
            columns[extra_col] = pa.array(["extra"] * n_rows, pa.string())
        pq.write_table(pa.table(columns), table_path(folder, name))
    return str(folder)


@pytest.mark.parametrize("query", ALL_QUERIES, ids=lambda query: query.__name__)
def test_returns_one_row_per_id_for_empty_and_all_null_tables(spark, bare_dir, query):
    expected = (
        []
        if query is queries.nearest_vectors
        else read_stored_rows(bare_dir, "documents", "doc_id")
    )
    assert sorted(row[:1] for row in query(spark, bare_dir).collect()) == expected
