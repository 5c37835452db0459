"""Hugging Face ``tokenizers`` support, with fast paths used only when the tokenizer config guarantees exact results."""

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from rollmatch.llm.segments import PUNCTUATION_MARKS, WORD_END_PATTERN, SegmentEncoder

_NFC = {"type": "NFC"}
_LOWER_CASE = {"type": "Lowercase"}
_WHITESPACE_NORMALIZER = {
    "type": "Replace",
    "pattern": {"Regex": r"\s+"},
    "content": " ",
}
_WORD_END_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": WORD_END_PATTERN},
    "behavior": "Removed",
    "invert": True,
}

_LATIN_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x100))))
_PLAIN_WORD = re.compile(f"[ \n]?[{_LATIN_LETTERS}]+")


def load_json_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer with truncation and padding disabled."""
    # Spark allocates one core per task, so the library's own threads would only contend for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def supports_segment_encoding(tokenizer: Tokenizer) -> bool:
    """Return whether encoding a text's :mod:`segments` separately gives the same ids as encoding the full text."""
    return _detect_pretokenizer_style(tokenizer) is not None


@lru_cache(maxsize=1)
def batch_encoder(path: str) -> Callable[[pa.Array], pa.ListArray]:
    """Return a function that encodes texts to token ids without adding special tokens. It is cached across tasks."""
    tokenizer = load_json_tokenizer(path)
    style = _detect_pretokenizer_style(tokenizer)
    model = tokenizer.model
    to_bytes = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str
    char_map = str.maketrans(
        {" ": "", "\n": ""}
        | {char: to_bytes(char.lower())[0][0] for char in _LATIN_LETTERS}
    )

    def encode(texts: list[str]) -> Iterator[list[int]]:
        for text in texts:
            if style == "word ends" and _PLAIN_WORD.fullmatch(text):
                # Normalization and pre-tokenization cost several times more than merging, and here only remap chars.
                yield [token.id for token in model.tokenize(text.translate(char_map))]
            else:
                yield tokenizer.encode_batch_fast([text], add_special_tokens=False)[
                    0
                ].ids

    if style:
        return SegmentEncoder(encode)
    return lambda texts: pa.array(encode(texts.to_pylist()), pa.list_(pa.int32()))


def _detect_pretokenizer_style(tokenizer: Tokenizer) -> str | None:
    """Return which of the two supported pre-tokenizer styles is used, or None if segment encoding may be inexact."""
    config = json.loads(tokenizer.to_str())
    if config["model"].get("dropout") or any(
        map(_may_span_words, config["added_tokens"])
    ):
        return None
    normalizers = _get_pipeline_steps(config["normalizer"], "normalizers")
    match _get_pipeline_steps(config["pre_tokenizer"], "pretokenizers"):
        case [
            {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True}
        ] if normalizers in ([], [_NFC]):
            return "byte level"
        case [split, {"type": "ByteLevel", "add_prefix_space": False}] if (
            split == _WORD_END_SPLIT
        ):
            return (
                "word ends"
                if normalizers == [_NFC, _WHITESPACE_NORMALIZER, _LOWER_CASE]
                else None
            )
    return None


def _may_span_words(added: dict) -> bool:
    """Return whether an added token can cross a segment boundary, start right after one or depend on adjacent text."""
    has_delimiter = not set(added["content"]).isdisjoint(" \n" + PUNCTUATION_MARKS)
    return (
        has_delimiter
        or added["lstrip"]
        or added["rstrip"]
        or added["single_word"]
        or added["content"][:1] != "<"
    )


def _get_pipeline_steps(config: dict | None, steps_key: str) -> list[dict]:
    return [] if config is None else config.get(steps_key, [config])
