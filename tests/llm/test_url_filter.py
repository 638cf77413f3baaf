"""Tests for URL filtering. All URLs are synthetic."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from bandwatch.llm import url_filter
from bandwatch.llm.queries import SITE_RULES
from bandwatch.llm.url_filter import (
    SiteRule,
    classify_urls,
    mine_block_rules,
    url_tokens,
)
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    get_physical_plan,
    with_conflicting_columns,
)

LABELLED_URL_SCHEMA = "url string, blocked boolean"


def generate_labelled_urls(seed: int, noise: float) -> list[tuple[str, bool]]:
    """Generate synthetic URLs, labelled blocked for a casino host or for "free" with "pills" (but neither alone)."""
    rng, rows = random.Random(seed), []
    for page_id in range(1500):
        host = rng.choice(["casino", "free", "news", "shop", "wiki"])
        topic = rng.choice(["pills", "maps", "jobs"])
        should_block = host == "casino" or (host, topic) == ("free", "pills")
        rows.append(
            (
                f"https://{host}.example.test/{topic}/{page_id}",
                should_block != (rng.random() < noise),
            )
        )
    return rows


@pytest.fixture(scope="module")
def rules(spark):
    return mine_block_rules(
        spark.createDataFrame(
            generate_labelled_urls(1, noise=0.03), LABELLED_URL_SCHEMA
        )
    )


def collect_url_verdicts(spark, urls, rules, site_rules=()) -> dict:
    pages_df = spark.createDataFrame([(url,) for url in urls], "url string")
    return {
        row.url: row.judgement
        for row in classify_urls(pages_df, rules, site_rules).collect()
    }


def test_mined_rules_are_minimal_high_confidence_itemsets(spark, rules):
    labelled_df = spark.createDataFrame(
        generate_labelled_urls(1, noise=0.03), LABELLED_URL_SCHEMA
    )
    labels_by_itemset = {}
    for tokens, blocked in labelled_df.select(
        url_tokens(F.col("url")), "blocked"
    ).collect():
        for size in range(1, len(tokens) + 1):
            for subset in combinations(tokens, size):
                labels_by_itemset.setdefault(frozenset(subset), []).append(blocked)
    candidates = {
        tokens: sum(labels)
        for tokens, labels in labels_by_itemset.items()
        if sum(labels) >= max(10, 0.8 * len(labels))
    }
    minimal_itemsets = {
        tokens: count
        for tokens, count in candidates.items()
        if not any(other < tokens for other in candidates)
    }
    assert {
        frozenset(rule.tokens): rule.blocked for rule in rules.collect()
    } == minimal_itemsets
    assert set(minimal_itemsets) == {
        frozenset(["host:casino"]),
        frozenset(["host:free", "path:pills"]),
    }


def test_classifies_held_out_urls_correctly(spark, rules, as_if_large):
    held_out = dict(generate_labelled_urls(2, noise=0))
    results = collect_url_verdicts(spark, held_out, rules)
    assert {
        url: result.verdict == "block" for url, result in results.items()
    } == held_out


def test_longest_matching_site_rule_overrides_mined_rules(spark, rules):
    expected = {
        "http://Casino.EXAMPLE.net/en/1?x#y": (
            "casino.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/": ("net", "/", "net/", "block"),
        "http://example.net": ("example.net", "", None, "allow"),
        "http://planet/a?b=http://example.com/de/": ("planet", "/a", None, "allow"),
        "https://casino.org#/fr/": ("casino.org", "", None, "block"),
        "casino.net/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert {
        url: tuple(result)[:4]
        for url, result in collect_url_verdicts(
            spark, expected, rules, SITE_RULES
        ).items()
    } == expected


def test_block_takes_precedence_among_equal_length_site_rules(spark, rules):
    tied_rules = [SiteRule("allow", "a.test", "/"), SiteRule("block", "test", "/ab")]
    assert (
        collect_url_verdicts(spark, ["http://a.test/ab"], rules, tied_rules)[
            "http://a.test/ab"
        ].verdict
        == "block"
    )


def test_mines_itemsets_from_urls_exceeding_tree_basket_limit(spark):
    path = "/".join(map("".join, product("abcdef", repeat=2)))
    pairs = list(product(["free", "dear"], ["pills", "maps"])) * 12
    rows = [
        (f"http://{host}.test/{path}/{topic}/{n}", (host, topic) == ("free", "pills"))
        for n, (host, topic) in enumerate(pairs)
    ]
    mined_rules = mine_block_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    assert [rule.tokens for rule in mined_rules.collect()] == [
        ["host:free", "path:pills"]
    ]


def test_itemset_support_includes_both_short_and_long_urls(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "_LONGEST_TREE_BASKET", 3)
    rows = [
        (f"http://free.test/pills/{n}" + "/more" * (n < 5), True) for n in range(10)
    ]
    rows += [(f"http://other.test/more/{n}", n < 5) for n in range(20)]
    rows += [
        (f"http://{site}/{n}", False)
        for site in ("free.test", "other.test/pills")
        for n in range(10)
    ]
    mined_rules = mine_block_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    assert [rule.tokens for rule in mined_rules.collect()] == [
        ["host:free", "path:pills"]
    ]


def test_classifies_very_long_url_using_all_tokens(spark, rules):
    words = map("".join, product("abcdefghij", repeat=5))
    url = f"http://free.test/{'/'.join(words)}/pills"
    assert collect_url_verdicts(spark, [url], rules)[url].mined_rule == [
        "host:free",
        "path:pills",
    ]


@pytest.mark.parametrize(
    "rows",
    [[], [("http://once.test/", True), (None, True), ("http://a.test/", None)] * 50],
)
def test_mines_no_rules_from_empty_input_nulls_or_single_duplicated_url(spark, rows):
    mined_rules = mine_block_rules(spark.createDataFrame(rows, LABELLED_URL_SCHEMA))
    assert mined_rules.isEmpty()
    assert (
        collect_url_verdicts(spark, ["http://once.test/"], mined_rules)[
            "http://once.test/"
        ].verdict
        == "allow"
    )


def test_classification_preserves_rows_and_columns_without_python_udfs(spark, rules):
    pages_df = with_conflicting_columns(
        spark.range(3).withColumn("url", F.lit("http://casino.test/"))
    )
    classified_df = classify_urls(pages_df, rules)
    assert (
        classified_df.columns == [*pages_df.columns, "judgement"]
        and classified_df.count() == 3
    )
    assert_conflicting_columns_preserved(classified_df)
    assert "Python" not in get_physical_plan(classified_df)
    assert collect_url_verdicts(spark, [], rules) == {}
