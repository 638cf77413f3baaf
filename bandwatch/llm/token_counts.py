"""Count tokens per document without encoding whole documents.

A tokenizer first splits text into pre-tokens, roughly words, and never merges across them. Each distinct pre-token in
the corpus is therefore tokenized only once, and a document's total is the sum of token count times frequency over its
pre-tokens.

The most frequent pre-tokens would be hot keys in that join, so they are broadcast and looked up map-side. Only the rare
ones are shuffled.
"""

from collections import Counter
from collections.abc import Callable, Iterator
from functools import partial
from pathlib import Path

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bandwatch.llm.documents import apply_text_udf, encode_utf8
from bandwatch.llm.pretokenizers import Pretokenizer, get_pretokenizer_class
from bandwatch.workspace import materialize

# Per-task memory limit for the broadcast pre-tokens, and the estimated overhead per entry on top of its text.
MAX_BROADCAST_BYTES = 48_000_000
_ENTRY_BYTES = 100

# A task flushes its pre-token counter whenever it reaches this many distinct entries.
_MAX_COUNTER_ENTRIES = 400_000


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str | Path,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Return each document's ``id``, UTF-8 size (``n_bytes``) and token count for its full text (``n_tokens``).

    ``tokenizer_file`` is a ``tokenizers`` JSON file or a SentencePiece model, and is read on the driver. No BOS or EOS
    token is added, and there is no truncation or padding. Special token strings in the text are counted according to
    the library's defaults.

    Null or empty text has zero bytes and zero tokens. Rows with the same id and text, including nulls, are deduplicated
    into one output row. Other columns are ignored.
    """
    sc = docs.sparkSession.sparkContext
    pretokenizer_cls = get_pretokenizer_class(tokenizer_file)
    definition = sc.broadcast(Path(tokenizer_file).read_bytes())

    def load() -> Pretokenizer:
        return pretokenizer_cls(definition.value)

    texts = docs.select(
        F.col(id_col).alias("id"), encode_utf8(F.col(text_col)).alias("text")
    )
    vocabulary = materialize(
        texts.select("text")
        .mapInArrow(
            partial(_count_pretokens, load), "pretoken string, occurrences bigint"
        )
        .groupBy("pretoken")
        .agg(F.floor(2 * F.log2(F.sum("occurrences"))).alias("commonness"))
        .withColumn(
            "pieces", apply_text_udf(lambda: load().pieces, "int", F.col("pretoken"))
        )
    )
    is_common = F.col("commonness") > _broadcast_frequency_cutoff(
        vocabulary, max_broadcast_bytes
    )
    common = (
        vocabulary.filter(is_common).select("pretoken", "pieces").toArrow().to_pydict()
    )
    make_counter = partial(
        _make_partial_token_counter,
        load,
        sc.broadcast(dict(zip(common["pretoken"], common["pieces"]))),
    )

    partial_counts = apply_text_udf(
        make_counter, "struct<tokens: bigint, rare: map<string, int>>", F.col("text")
    )
    frequencies = texts.select(
        "id",
        F.xxhash64("text").alias("digest"),
        F.length("text").alias("bytes"),
        partial_counts.alias("split"),
    ).select(
        "*", F.posexplode_outer("split.rare").alias("place", "pretoken", "frequency")
    )
    # Totals go on a document's first row. Rows with no rare pre-token use the digest as the join key to avoid skew.
    is_first = F.coalesce("place", F.lit(0)) == 0
    frequencies = frequencies.select(
        "id",
        "digest",
        F.coalesce("pretoken", F.hex("digest")).alias("pretoken"),
        "frequency",
        F.when(is_first, F.col("bytes")).alias("bytes"),
        F.when(is_first, F.col("split.tokens")).alias("common_tokens"),
    )
    rare_tokens = F.coalesce(
        F.sum(F.col("frequency").cast("bigint") * F.col("pieces")), F.lit(0)
    )
    return (
        frequencies.join(vocabulary.filter(~is_common), "pretoken", "left")
        .groupBy("id", "digest")
        .agg(
            F.max("bytes").cast("bigint").alias("n_bytes"),
            F.call_function(
                "div", F.sum("common_tokens") + rare_tokens, F.count("bytes")
            ).alias("n_tokens"),
        )
        .drop("digest")
    )


def _broadcast_frequency_cutoff(vocabulary: DataFrame, max_bytes: int) -> int:
    """Return the highest frequency bucket (of at most 128) that does not fit in the broadcast, or -1 if all fit."""
    bucket_sizes = vocabulary.groupBy("commonness").agg(
        F.sum(F.octet_length("pretoken") + _ENTRY_BYTES)
    )
    for frequency_bucket, size in sorted(bucket_sizes.collect(), reverse=True):
        max_bytes -= size
        if max_bytes < 0:
            return frequency_bucket
    return -1


def _count_pretokens(
    load: Callable[[], Pretokenizer], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pretokenizer, counts = load(), Counter()

    def flush_counts() -> pa.RecordBatch:
        columns = {
            "pretoken": pa.array(list(counts), pa.string()),
            "occurrences": pa.array(counts.values(), pa.int64()),
        }
        counts.clear()
        return pa.record_batch(columns)

    for batch in batches:
        for text in batch["text"]:
            counts.update(pretokenizer.split(text.as_py()))
            if len(counts) >= _MAX_COUNTER_ENTRIES:
                yield flush_counts()
    yield flush_counts()


def _make_partial_token_counter(
    load: Callable[[], Pretokenizer], common: Broadcast
) -> Callable[[bytes], tuple]:
    """Build a function that returns the token count of a text's common pre-tokens and the frequencies of the rest."""
    pretokenizer = load()
    get_piece_count = common.value.get

    def count_partial_tokens(text: bytes) -> tuple[int, list[tuple[str, int]]]:
        token_count, rare_frequencies = 0, []
        for pretoken, frequency in Counter(pretokenizer.split(text)).items():
            if (piece_count := get_piece_count(pretoken)) is None:
                rare_frequencies.append((pretoken, frequency))
            else:
                token_count += piece_count * frequency
        return token_count, rare_frequencies

    return count_partial_tokens
