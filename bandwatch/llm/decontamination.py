"""Benchmark decontamination: detect passages from test questions and answers in training documents.

Every word window (n-gram) in the benchmark is added to an Aho-Corasick automaton. Each document is normalised the same
way and scanned once within its partition, so the corpus is never shuffled.
"""

from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import partial, reduce

import ahocorasick
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.documents import apply_text_udf, unique_column_name, encode_utf8
from bandwatch.llm.words import WITHOUT_PUNCTUATION, split_words, word_offsets
from bandwatch.operators.skew import join_lookup
from bandwatch.workspace import materialize

WINDOW_WORDS = 10

# Maximum total size of the windows in one automaton. The automaton itself uses about 50 times as much memory.
MAX_PATTERN_BYTES = 4_000_000

_CONTAMINATION_SCHEMA = """struct<n_words: bigint, n_hit: bigint, item_ids: array<string>,
    passages: array<struct<start: int, end: int, first_word: int, end_word: int>>>"""


def mark_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    *,
    text_col: str = "text",
    output_col: str = "contamination",
    item_id_col: str = "item_id",
    item_text_cols: Sequence[str] = ("text",),
    window_words: int = WINDOW_WORDS,
    max_pattern_bytes: int = MAX_PATTERN_BYTES,
) -> DataFrame:
    """Add a struct column describing each document's overlap with the benchmark.

    Matching ignores ASCII case, ASCII punctuation and spacing. Each item's ``item_text_cols``, such as question and
    answer, are concatenated and split into sliding windows of ``window_words`` words; a shorter item forms one window.
    The struct contains ``n_words``, ``n_hit`` (the number of words covered by a matching window), ``item_ids`` (the
    matching items' ids as sorted strings) and ``passages`` (maximal spans of matched words, as code point offsets in
    the original text and as word indices).

    Null and empty texts have no words in either input. Items with a null id still match but are omitted from
    ``item_ids``. Rows are evaluated independently, so duplicate rows get identical results. Duplicate items have no
    effect. Other columns are preserved.

    If the benchmark's windows exceed ``max_pattern_bytes``, they are sharded and the corpus is scanned once per shard,
    with the same result. The extra scans materialize only their matches, which are joined back to the documents once.
    """
    items_df = benchmark_df.select(
        F.col(item_id_col).cast("string"),
        encode_utf8(F.concat_ws(" ", *item_text_cols)),
    )
    shards = map(
        docs_df.sparkSession.sparkContext.broadcast,
        _build_window_shards(items_df, window_words, max_pattern_bytes),
    )
    text, (first_shard, *extra_shards) = F.col(text_col), shards
    if not extra_shards:
        return docs_df.withColumn(output_col, _scan_contamination(text, first_shard))

    digest_col = unique_column_name(docs_df, "text_digest")
    matches_col = unique_column_name(docs_df, "further_finding")
    matches_df = _scan_contamination_by_digest(
        docs_df.select(text.alias("text")), extra_shards
    ).toDF(digest_col, matches_col)
    joined_df = join_lookup(
        docs_df.withColumn(digest_col, F.sha2(text, 256)),
        matches_df,
        [digest_col],
        "left",
    )
    return joined_df.withColumn(
        output_col, _scan_contamination(text, first_shard, F.col(matches_col))
    ).drop(digest_col, matches_col)


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Drop rows in which ``mark_contamination`` finds a match, leaving the rest unchanged."""
    contamination_col = unique_column_name(docs_df, "contamination")
    marked_df = mark_contamination(
        docs_df, benchmark_df, output_col=contamination_col, **options
    )
    return marked_df.filter(F.col(contamination_col)["n_hit"] == 0).drop(
        contamination_col
    )


def _scan_contamination(
    text: Column, windows: Broadcast, prior: Column | None = None
) -> Column:
    """Scan ``text`` for the broadcast ``windows`` and merge the matches with an optional ``prior`` result."""
    return apply_text_udf(
        partial(_make_scanner, windows),
        _CONTAMINATION_SCHEMA,
        text,
        F.lit(prior).cast(_CONTAMINATION_SCHEMA),
    )


def _scan_contamination_by_digest(
    texts_df: DataFrame, shards: Sequence[Broadcast]
) -> DataFrame:
    """Return the digest of each distinct matching ``text``, with its matches from all shards concatenated."""

    def scan_shard(windows: Broadcast) -> DataFrame:
        # Use a generator (inline) so the UDF runs once. With a plain column, the filter would evaluate it again.
        matches_df = texts_df.select(
            "text", F.inline(F.array(_scan_contamination(F.col("text"), windows)))
        ).filter(F.col("n_hit") > 0)
        return materialize(
            matches_df.withColumn("digest", F.sha2("text", 256)).drop("text").distinct()
        )

    array_aggs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("item_ids", "passages")
    ]
    combined = F.struct(
        F.max("n_words").alias("n_words"), F.sum("n_hit").alias("n_hit"), *array_aggs
    )
    return materialize(
        reduce(DataFrame.union, map(scan_shard, shards))
        .groupBy("digest")
        .agg(combined.alias("found"))
    )


def _to_automaton_input(words: list[bytes]) -> str:
    """Join words into a string with one character per byte, padded with spaces so that only whole words match."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _build_window_shards(
    items_df: DataFrame, window_words: int, max_bytes: int
) -> Iterator[dict[str, set[str | None]]]:
    """Yield mappings from window to item ids, sharded to fit ``max_bytes``. Always yields at least one shard."""
    windows, shard_bytes = defaultdict(set), 0
    for item_id, text in items_df.toLocalIterator():
        words = split_words(bytes(text), WITHOUT_PUNCTUATION)
        width = min(window_words, len(words))
        for start in range(len(words) - width + 1 if words else 0):
            window = _to_automaton_input(words[start : start + width])
            if windows and shard_bytes + len(window) > max_bytes:
                yield windows
                windows, shard_bytes = defaultdict(set), 0
            windows[window].add(item_id)
            shard_bytes += len(window)
    yield windows


def _make_scanner(windows: Broadcast) -> Callable[[bytes, dict | None], dict]:
    automaton = ahocorasick.Automaton()
    for window in windows.value:
        automaton.add_word(window, window)
    automaton.make_automaton()

    def scan(text: bytes, prior: dict | None) -> dict:
        words = split_words(text, WITHOUT_PUNCTUATION)
        normalised = _to_automaton_input(words)
        spans = (
            [
                (passage["first_word"], passage["end_word"])
                for passage in prior["passages"]
            ]
            if prior
            else []
        )
        matched_windows, position, end_word = set(), 0, 0
        for match_end, window in automaton.iter(normalised) if len(automaton) else ():
            end_word += normalised.count(" ", position, match_end)
            position = match_end
            spans.append((end_word - window.count(" ") + 1, end_word))
            matched_windows.add(window)
        item_ids = set(prior["item_ids"] if prior else ()).union(
            *(windows.value[window] for window in matched_windows)
        )
        passages = _merge_intervals(spans)
        offsets = word_offsets(text, WITHOUT_PUNCTUATION) if passages else None
        return {
            "n_words": len(words),
            "n_hit": sum(end - start for start, end in passages),
            "item_ids": sorted(item_ids - {None}),
            "passages": [
                (offsets[start, 0], offsets[end - 1, 1], start, end)
                for start, end in passages
            ],
        }

    return scan


def _merge_intervals(intervals: list[tuple[int, int]]) -> list[list[int]]:
    merged = []
    for start, end in sorted(intervals):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged
