"""Column expressions over text spans. A span has a ``start`` and an exclusive ``end``, in code points.

Inputs are processed in blocks because appending to an array and seeking in a string both take linear time, and a long
text may contain a very large number of spans.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from bandwatch.functions.binding import let

_BLOCK_SIZE = 256


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the n + 1 running aggregates of an array of n integers, beginning with the initial value 0."""

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, item: F.concat(
                acc, F.array(combine(F.element_at(acc, -1), item))
            ),
        )

    def split_into_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: F.slice(items, start, _BLOCK_SIZE)
        )

    def scan_blocks(blocks: Column) -> Column:
        totals = F.transform(
            blocks, lambda block: F.aggregate(block, F.lit(0), combine)
        )
        prefixes = F.slice(scan(totals, F.lit(0)), 1, F.size(blocks))
        return F.flatten(
            F.zip_with(
                blocks,
                prefixes,
                lambda block, prefix: F.slice(scan(block, prefix), 1, _BLOCK_SIZE),
            )
        )

    return let(let(values, split_into_blocks), scan_blocks)


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column], Column]
) -> Column:
    """Replace ``spans`` (pre-sorted by start) in ``text``. Overlaps are merged and use the first span's replacement."""

    def extract_substring(blocks: Column, start: Column, end: Column) -> Column:
        length = F.greatest(end - start, F.lit(0))
        covering_blocks = F.slice(
            blocks,
            (start / _BLOCK_SIZE).cast("int") + 1,
            (length / _BLOCK_SIZE).cast("int") + 2,
        )
        return F.substr(
            F.array_join(covering_blocks, ""), start % _BLOCK_SIZE + 1, length
        )

    def apply_replacements(blocks: Column, max_ends: Column) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            preceding_text = extract_substring(blocks, max_ends[index], span["start"])
            return F.when(
                span["start"] >= max_ends[index],
                F.concat(preceding_text, replacement(span)),
            )

        trailing_text = extract_substring(
            blocks, F.element_at(max_ends, -1), F.length(text)
        )
        return F.concat(
            F.array_join(F.transform(spans, build_segment), ""), trailing_text
        )

    text_blocks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{_BLOCK_SIZE}}}+"), 0)
    running_max_ends = prefix_scan(
        spans["end"], lambda left, right: F.greatest(left, right)
    )
    replaced = let(
        text_blocks,
        lambda blocks: let(
            running_max_ends, lambda max_ends: apply_replacements(blocks, max_ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
