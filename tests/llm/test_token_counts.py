import os
import random
import sys
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from bandwatch.llm.pretokenizers import get_pretokenizer_class
from bandwatch.llm.token_counts import count_tokens
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    documents,
    generate_text,
    with_conflicting_columns,
)

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
SENTENCE_PIECE = "piece_bpe_32k.model"
TEXT_FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0\u2028\u3000'sé7²!😀語\0",
    "  ",
    "'ll",
    "'S",
    "the",
    "e\u0301",
    "<|endoftext|>",
    "<|",
]
TEXT_FRAGMENTS += ["▁", "<s>"]


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_reference_counter(name: str):
    if name == SENTENCE_PIECE:
        model = SentencePieceProcessor(model_file=str(tokenizer_file(name)))
        return lambda text: len(model.encode(text))
    tokenizer = Tokenizer.from_file(str(tokenizer_file(name)))
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL, SENTENCE_PIECE])
def counters(request):
    """Return two token counters: one that sums over pre-tokens and one that uses the reference library."""
    pretokenizer = get_pretokenizer_class(request.param)(
        tokenizer_file(request.param).read_bytes()
    )
    return (
        lambda text: sum(
            pretokenizer.pieces(pretoken.encode())
            for pretoken in pretokenizer.split(text.encode())
        ),
        load_reference_counter(request.param),
    )


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8")).map(
        "".join
    )
)
def test_pretoken_counts_sum_to_reference_count(counters, text):
    for variant in (text, text.encode("latin-1", errors="ignore").decode("latin-1")):
        assert counters[0](variant) == counters[1](variant)


def test_counts_match_reference_across_scripts_and_unicode_versions(counters):
    for code_point in [*range(0x900), *range(0xE000, sys.maxunicode // 4, 23)]:
        text = chr(code_point).join(["the", "'s 1", "'ll  ", "!", "  a"])
        assert counters[0](text) == counters[1](text), hex(code_point)


@pytest.mark.parametrize(
    ("name", "max_broadcast_bytes"),
    [(BYTE_LEVEL, 0), (BYTE_LEVEL, 10**7), (WORD_LEVEL, 3000), (SENTENCE_PIECE, 3000)],
)
def test_counts_match_reference_for_any_broadcast_limit(
    spark, as_if_large, name, max_broadcast_bytes
):
    rng = random.Random(1)
    reference_counter = load_reference_counter(name)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(50))) for _ in range(300)
    ]
    rows = [
        *enumerate([*texts, None, "", generate_text(1, 100_000), "x" * 100_000]),
        (None, "no id"),
        (0, "the same id"),
    ]
    docs = with_conflicting_columns(
        spark.createDataFrame(rows + rows[:40], DOCUMENT_SCHEMA)
    )
    counts = count_tokens(
        docs, tokenizer_file(name), max_broadcast_bytes=max_broadcast_bytes
    ).collect()
    expected = [
        (doc_id, len((text or "").encode()), reference_counter(text or ""))
        for doc_id, text in rows
    ]
    assert sorted(map(tuple, counts), key=str) == sorted(expected, key=str)


def test_handles_empty_input(spark):
    assert (
        count_tokens(documents(spark, []), tokenizer_file(BYTE_LEVEL)).collect() == []
    )
