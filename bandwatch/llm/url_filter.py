"""URL filtering with hand-written site rules and association rules mined from labelled URLs.

FP-growth finds the frequent token itemsets among blocked URLs. Itemsets that predict a block with enough confidence
become rules, which are matched to URLs through an inverted index. Everything runs in the JVM.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.functions.text import ascii_lower
from bandwatch.llm.documents import unique_column_name
from bandwatch.llm.web import extract_host, extract_path, extract_query
from bandwatch.operators.skew import join_lookup, ensure_parallelism
from bandwatch.workspace import keeps_only_its_result, materialize

ALLOW, BLOCK = "allow", "block"

# FP-growth enumerates every subset of a frequent basket, so its input is limited to baskets of up to this many tokens.
_LONGEST_TREE_BASKET = 12

_RULES_SCHEMA = "tokens array<string>, anchor string, blocked bigint, confidence double"


class SiteRule(NamedTuple):
    """An allow or block rule for a host and all its subdomains, applied to paths that start with ``path``."""

    verdict: str
    host: str
    path: str = ""


def url_tokens(url: Column) -> Column:
    """Return a URL's distinct words, each prefixed with its component, e.g. ``host:casino``. Numbers are excluded."""

    def tokenize(part: str, text: Column) -> Column:
        words = F.regexp_extract_all(ascii_lower(text), F.lit(r"\p{L}+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    parts = {
        "host": extract_host(url),
        "path": extract_path(url),
        "query": extract_query(url),
    }
    return F.array_distinct(
        F.concat(*[tokenize(part, text) for part, text in parts.items()])
    )


@keeps_only_its_result
def mine_block_rules(
    labelled: DataFrame,
    *,
    url_col: str = "url",
    blocked_col: str = "blocked",
    min_support: float = 0.002,
    min_blocked: int = 10,
    min_confidence: float = 0.8,
    max_rule_tokens: int = 3,
) -> DataFrame:
    """Mine all labelled URLs for the minimal sets of up to ``max_rule_tokens`` tokens that predict a block.

    A rule's ``tokens`` must match at least a ``min_support`` fraction of the blocked URLs, and no fewer than
    ``min_blocked``. At least a ``min_confidence`` fraction of the labelled URLs they match must be blocked. A rule's
    ``anchor`` is its least frequent token.

    URLs are deduplicated, and a URL counts as blocked if at least half of its labels say so. Rows with a null URL or
    label are ignored. No rules are returned if the input is empty or has too few blocked URLs.
    """
    urls = materialize(
        labelled.select(
            F.col(url_col).alias("url"),
            F.col(blocked_col).cast("boolean").cast("int").alias("label"),
        )
        .dropna()
        .groupBy("url")
        .agg((F.avg("label") >= 0.5).alias("is_blocked"))
        .withColumn("url_tokens", url_tokens(F.col("url")))
    )
    blocked = urls.filter("is_blocked")
    blocked_count = blocked.count()
    min_count = max(min_blocked, math.ceil(min_support * blocked_count), 1)
    if blocked_count < min_count:
        return labelled.sparkSession.range(0).select(
            F.inline(F.lit(None).cast(f"array<struct<{_RULES_SCHEMA}>>"))
        )

    metrics = [
        F.count_if("is_blocked").alias("blocked"),
        F.avg(F.col("is_blocked").cast("int")).alias("confidence"),
    ]
    frequent_tokens = materialize(
        urls.select("is_blocked", F.explode("url_tokens").alias("token"))
        .groupBy("token")
        .agg(*metrics, F.count("*").alias("addresses"))
        .filter(F.col("blocked") >= min_count)
    )
    # If a token is a rule by itself, every larger itemset containing it is redundant.
    low_confidence_tokens = frequent_tokens.filter(F.col("confidence") < min_confidence)
    baskets = materialize(
        join_lookup(
            blocked.select("url", F.explode("url_tokens").alias("token")),
            low_confidence_tokens,
            ["token"],
        )
        .groupBy("url")
        .agg(F.sort_array(F.collect_list("token")).alias("items"))
        .select("items")
    )
    singletons = frequent_tokens.select(F.array("token").alias("tokens"))
    itemsets = reduce(
        DataFrame.union,
        _mine_frequent_itemsets(baskets, min_count, max_rule_tokens),
        singletons,
    )
    itemset_tokens = itemsets.withColumn("token", F.explode("tokens"))
    candidate_rules = materialize(
        join_lookup(itemset_tokens, frequent_tokens, ["token"])
        .groupBy("tokens")
        .agg(F.min(F.struct("addresses", "token"))["token"].alias("anchor"))
    )
    rules = materialize(
        _join_matching_rules(ensure_parallelism(urls), candidate_rules)
        .groupBy("rule.tokens", "rule.anchor")
        .agg(*metrics)
        .filter(
            (F.col("blocked") >= min_count) & (F.col("confidence") >= min_confidence)
        )
    )
    subset_matches = _join_matching_rules(
        rules.select(F.col("tokens").alias("url_tokens")), rules
    )
    redundant = subset_matches.filter(F.size("rule.tokens") < F.size("url_tokens"))
    return rules.join(
        redundant.select(F.col("url_tokens").alias("tokens")), "tokens", "left_anti"
    )


def _mine_frequent_itemsets(
    baskets: DataFrame, min_count: int, max_tokens: int
) -> Iterator[DataFrame]:
    """Yield DataFrames of candidate itemsets, as sorted ``tokens`` arrays.

    Together they include every itemset of up to ``max_tokens`` tokens that occurs in at least ``min_count`` baskets.
    Short baskets are mined with FP-growth, while the small subsets of long baskets are counted directly. The support
    threshold is split between the two groups, so every frequent itemset is found in at least one of them.
    """
    is_long = F.size("items") > _LONGEST_TREE_BASKET
    short_count, long_count = baskets.agg(
        F.count_if(~is_long), F.count_if(is_long)
    ).first()
    long_threshold = min(long_count, min_count // 2)
    if short_count >= min_count - long_threshold:
        fp_growth = FPGrowth(
            minSupport=(min_count - long_threshold - 0.5) / short_count
        )
        itemsets = fp_growth.fit(baskets.filter(~is_long)).freqItemsets
        yield itemsets.filter(F.size("items") <= max_tokens).select(
            F.sort_array("items").alias("tokens")
        )
    if long_count > long_threshold:
        subsets = (
            baskets.filter(is_long)
            .groupBy("items")
            .count()
            .withColumn("tokens", F.array().cast("array<string>"))
        )
        next_items = F.filter(
            "items", lambda item: F.forall("tokens", lambda token: token < item)
        )
        for _ in range(max_tokens):
            subsets = subsets.withColumn("next", F.explode(next_items))
            subsets = subsets.withColumn("tokens", F.concat("tokens", F.array("next")))
            support_counts = subsets.groupBy("tokens").agg(
                F.sum("count").alias("baskets")
            )
            yield support_counts.filter(F.col("baskets") > long_threshold).select(
                "tokens"
            )


def _join_matching_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``rule`` whose tokens are a subset of its ``url_tokens``.

    Each rule is indexed by its least frequent token only, so tokens that appear in most URLs add almost no cost.
    """
    index = rules.groupBy(F.col("anchor").alias("token")).agg(
        F.collect_list(F.struct("*")).alias("listed")
    )
    candidates = join_lookup(
        rows.withColumn("token", F.explode_outer("url_tokens")), index, ["token"]
    )
    matches = F.filter(
        "listed",
        lambda rule: F.forall(
            rule["tokens"], lambda token: F.array_contains("url_tokens", token)
        ),
    )
    return candidates.select(*rows.columns, F.explode(matches).alias("rule"))


def classify_urls(
    pages: DataFrame,
    mined_rules: DataFrame,
    site_rules: Sequence[SiteRule] = (),
    *,
    url_col: str = "url",
    output_col: str = "judgement",
) -> DataFrame:
    """Add a struct column with each row's ``host``, ``path``, ``verdict`` and matching rules.

    The longest matching site rule takes precedence and is reported in ``rule``; block rules win ties. If no site rule
    matches, a URL is blocked when a mined rule matches. ``mined_rule`` and ``confidence`` describe the matching mined
    rule with the highest confidence, with ties broken by ascending tokens.

    A URL that is null or lacks ``://`` has an empty host and path and is allowed. All rows are preserved, including
    duplicates, and other columns pass through.
    """
    join_key = unique_column_name(pages, "address")
    best_rule_col = unique_column_name(pages, "best_rule")
    pages = pages.withColumn(join_key, F.coalesce(F.col(url_col), F.lit("")))
    urls = (
        pages.select(join_key)
        .distinct()
        .withColumn("url_tokens", url_tokens(F.col(join_key)))
    )
    sort_key = F.struct(
        (-F.col("rule.confidence")).alias("doubt"), "rule.tokens", "rule.confidence"
    )
    matches = materialize(
        _join_matching_rules(urls, mined_rules)
        .groupBy(join_key)
        .agg(F.min(sort_key).alias(best_rule_col))
    )

    host = extract_host(F.col(join_key))
    path = extract_path(F.col(join_key))
    no_site_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    by_precedence = sorted(
        site_rules,
        key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK),
    )
    site_match = F.coalesce(
        *[_match_site_rule(rule, host, path) for rule in by_precedence], no_site_rule
    )
    result = F.struct(
        host.alias("host"),
        path.alias("path"),
        site_match["rule"].alias("rule"),
        F.coalesce(
            site_match["verdict"],
            F.when(F.col(best_rule_col).isNull(), ALLOW).otherwise(BLOCK),
        ).alias("verdict"),
        F.col(best_rule_col)["tokens"].alias("mined_rule"),
        F.col(best_rule_col)["confidence"].alias("confidence"),
    )
    return (
        join_lookup(pages, matches, [join_key], "left")
        .withColumn(output_col, result)
        .drop(join_key, best_rule_col)
    )


def _match_site_rule(rule: SiteRule, host: Column, path: Column) -> Column:
    is_match = F.concat(F.lit("."), host).endswith(f".{rule.host}") & path.startswith(
        rule.path
    )
    return F.when(
        is_match,
        F.struct(
            F.lit(rule.host + rule.path).alias("rule"),
            F.lit(rule.verdict).alias("verdict"),
        ),
    )
