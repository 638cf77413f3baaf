import random
import re
import textwrap

import pytest
from pyspark.sql import functions as F

from bandwatch.llm.license_templates import LICENSES, License
from bandwatch.llm.licenses import (
    MISS_PROBABILITY,
    TemplateIndex,
    required_lsh_bands,
    scan_licenses,
    strictest_terms,
)
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def index() -> TemplateIndex:
    return TemplateIndex(LICENSES, 0.8, MISS_PROBABILITY)


def shingles(text: str) -> set[tuple]:
    words = re.findall("[a-z0-9]+", text.lower())
    return set(zip(words, words[1:], words[2:]))


def test_every_template_matches_its_license_inside_a_comment(index):
    for offset, (name, _, templates) in enumerate(LICENSES):
        for template in templates:
            comment = textwrap.indent(textwrap.fill(template.upper(), 40), " * ")
            text = f"{generate_text(1, offset)}\n{comment}\n{generate_text(2, 40)}"
            assert [(match[0], match[2]) for match in index.scan(text.encode())] == [
                (name, 1.0)
            ], template


def test_detects_shortest_notice_covered_by_single_window(index):
    assert all(
        index.scan(f"All rights reserved. {generate_text(seed, 12)}".encode())
        for seed in range(5000)
    )


def test_edited_passages_match_iff_containment_meets_threshold():
    rng = random.Random(1)
    synthetic_licenses = [
        License(f"L{size}", "permissive", (generate_text(size, size),))
        for size in range(3, 200, 7)
    ]
    index = TemplateIndex(synthetic_licenses, 0.8, MISS_PROBABILITY)
    outcomes = set()
    for trial in range(600):
        name, _, (template,) = rng.choice(synthetic_licenses)
        words = template.split()
        for _ in range(rng.randrange(1 + len(words) // 7)):
            position = rng.randrange(len(words))
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        prefix = generate_text(1000 + trial, rng.randrange(300))
        suffix = generate_text(2000 + trial, rng.randrange(300))
        text = " ".join([prefix, *words, suffix])
        containment = len(shingles(template) & shingles(text)) / len(shingles(template))
        expected = [(name, containment)] if containment >= 0.8 else []
        assert [(match[0], match[2]) for match in index.scan(text.encode())] == expected
        outcomes.add(bool(expected))
    assert outcomes == {True, False}


@pytest.mark.parametrize("similarity", [0.125, 0.3, 0.5])
def test_lsh_band_count_is_minimal_for_miss_probability(similarity):
    bands = required_lsh_bands(similarity, 1e-4)
    assert (1 - similarity**2) ** bands <= 1e-4 < (1 - similarity**2) ** (bands - 1)


def test_ignores_incidental_license_keywords(index):
    assert (
        index.scan(
            b"She studied at MIT under the license of a dean, who reserved all rights to version 3."
        )
        == []
    )


def test_breaks_ties_by_name_and_rejects_short_templates():
    tied_licenses = [License(name, "permissive", ("use it freely",)) for name in "BA"]
    assert [
        match[0]
        for match in TemplateIndex(tied_licenses, 0.8, MISS_PROBABILITY).scan(
            b"Use it freely!"
        )
    ] == ["A"]
    with pytest.raises(ValueError, match="fewer than 3 words"):
        TemplateIndex(
            [License("X", "permissive", ("too short",))], 0.8, MISS_PROBABILITY
        )


def test_match_offsets_strictest_terms_and_edge_cases(spark):
    multi_license_text = "© Zoë 😀 All rights reserved. Released under the MIT License; art: CC BY-NC 4.0."
    rows = [
        (1, multi_license_text),
        (1, multi_license_text),
        (None, f"{generate_text(1, 300_000)} All rights reserved"),
        (2, None),
        (3, ""),
    ]
    scanned_df = scan_licenses(spark.createDataFrame(rows, DOCUMENT_SCHEMA))
    actual = scanned_df.select("licenses", strictest_terms(F.col("licenses"))).collect()
    assert [terms for _, terms in actual] == [
        "restricted",
        "restricted",
        "proprietary",
        None,
        None,
    ]
    matched_notices = [
        multi_license_text[match.start : match.end] for match in actual[0].licenses
    ]
    assert matched_notices == [
        "All rights reserved",
        "under the MIT License",
        "CC BY-NC 4.0",
    ]
    assert scan_licenses(documents(spark, [])).collect() == []


def test_other_columns_pass_through_without_a_shuffle(spark):
    scanned_df = scan_licenses(with_conflicting_columns(documents(spark, ["text"])))
    assert_conflicting_columns_preserved(scanned_df)
    assert "Exchange" not in get_physical_plan(scanned_df)
