"""Tokenizer adapters that split text into pre-tokens and count the subword tokens in each pre-token."""

import json
import re
from pathlib import Path
from typing import Protocol

import regex
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

# Byte-level pre-tokenization regex, with placeholders for the letter, number and whitespace classes.
_BYTE_LEVEL_PATTERN = (
    " ?+[{L}]++|'(?:s|t|re|ve|m|ll|d)| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
)
_CHARACTER_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "S": r"\s"}
_LATIN_1 = bytes(range(256)).decode("latin-1")
_NON_LATIN_1_PATTERN = re.compile(r"[^\x00-\xff]")

# Byte-level vocabularies map visible bytes to themselves and all other bytes to code points starting at U+0100.
_INVISIBLE_CHARS = [
    character
    for character in _LATIN_1
    if character == " " or not character.isprintable()
]
_BYTE_ALPHABET = _LATIN_1.translate(
    {ord(character): 256 + index for index, character in enumerate(_INVISIBLE_CHARS)}
)

# SentencePiece encodes a space as "▁" and attaches it to the following word.
_METASPACE_WORD_PATTERN = re.compile("▁*+[^▁]+|▁+")


class Pretokenizer(Protocol):
    """A pre-tokenizer built from the contents of a tokenizer file. Texts and pre-tokens are passed as UTF-8 bytes."""

    def split(self, text: bytes) -> list[str]: ...

    def pieces(self, pretoken: bytes) -> int: ...


def get_pretokenizer_class(path: str | Path) -> type[Pretokenizer]:
    classes_by_suffix = {".json": JsonPretokenizer, ".model": SentencePiecePretokenizer}
    if Path(path).suffix not in classes_by_suffix:
        raise ValueError(
            f"{path} is neither a tokenizers .json file nor a SentencePiece .model file"
        )
    return classes_by_suffix[Path(path).suffix]


class SentencePiecePretokenizer:
    """Pre-tokenizer for standard SentencePiece models, which add a prefix space and never merge across words."""

    def __init__(self, definition: bytes):
        self._model = SentencePieceProcessor(model_proto=definition)
        vocabulary = self._model.id_to_piece(list(range(self._model.get_piece_size())))
        if self._model.normalize("a") != "▁a" or not all(
            map(_METASPACE_WORD_PATTERN.fullmatch, vocabulary)
        ):
            raise ValueError("this model does not tokenize word by word")

    def split(self, text: bytes) -> list[str]:
        return _METASPACE_WORD_PATTERN.findall(
            self._model.normalize(text.decode(errors="replace"))
        )

    def pieces(self, pretoken: bytes) -> int:
        """Count subword tokens, stripping the leading metaspace since the model re-adds it. A lone one counts as 1."""
        return len(self._model.encode(pretoken.decode().removeprefix("▁"))) or 1


class JsonPretokenizer:
    """Pre-tokenizer for ``tokenizers`` JSON files. A special token's literal text counts as that single token."""

    def __init__(self, definition: bytes):
        self._tokenizer = Tokenizer.from_buffer(definition)
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        if any(
            token.lstrip or token.rstrip or token.single_word or token.normalized
            for token in added_tokens
        ):
            raise ValueError(
                "only added tokens that match their exact text are supported"
            )
        self._added = {token.content for token in added_tokens}
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        config = json.loads(definition)
        byte_level_config = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        uses_standard_split = (
            byte_level_config.items() <= (config["pre_tokenizer"] or {}).items()
        )
        self._is_byte_level = uses_standard_split and not config["normalizer"]
        self._pattern = regex.compile(_BYTE_LEVEL_PATTERN.format(**_CHARACTER_CLASSES))
        latin_1_classes = {
            name: re.escape("".join(regex.findall(pattern, _LATIN_1)))
            for name, pattern in _CHARACTER_CLASSES.items()
        }
        self._latin_1_pattern = re.compile(
            _BYTE_LEVEL_PATTERN.format(**latin_1_classes)
        )
        self._agreed: dict[str, bool] = {}

    def split(self, text: bytes) -> list[str]:
        pretokens = []
        for part in self._added_pattern.split(text.decode(errors="replace")):
            pretokens += [part] if part in self._added else self._split_plain(part)
        return pretokens

    def pieces(self, pretoken: bytes) -> int:
        word = pretoken.decode()
        if word in self._added:
            return 1
        if self._is_byte_level:
            word = pretoken.decode("latin-1").translate(_BYTE_ALPHABET)
        return len(self._tokenizer.model.tokenize(word))

    def _split_plain(self, text: str) -> list[str]:
        """Split text as the library does. Standard byte-level splits use a regex, which is several times faster."""
        if not self._is_byte_level:
            normalizer = self._tokenizer.normalizer
            return [
                part
                for part, _ in self._library_split(
                    normalizer.normalize_str(text) if normalizer else text
                )
            ]
        if text.isascii() or not (
            non_latin_1_chars := set(_NON_LATIN_1_PATTERN.findall(text))
        ):
            return self._latin_1_pattern.findall(text)
        if all(map(self._is_agreed, non_latin_1_chars)):
            return self._pattern.findall(text, concurrent=False)
        return self._library_slices(text)

    def _is_agreed(self, character: str) -> bool:
        """Check if the regex and the library classify a character identically; their Unicode versions may differ."""
        if character not in self._agreed:
            probe = character.join(["a", "1", "!", ""])
            self._agreed[character] = self._pattern.findall(
                probe
            ) == self._library_slices(probe)
        return self._agreed[character]

    def _library_slices(self, text: str) -> list[str]:
        return [text[start:end] for _, (start, end) in self._library_split(text)]

    def _library_split(self, text: str) -> list[tuple[str, tuple[int, int]]]:
        pretokenizer = self._tokenizer.pre_tokenizer
        return (
            [(text, (0, len(text)))]
            if pretokenizer is None
            else pretokenizer.pre_tokenize_str(text)
        )
