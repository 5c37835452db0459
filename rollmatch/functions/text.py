"""Normalization of free text: names, job titles and employers."""

import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    contains,
    greatest,
    length,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

WHITESPACE_CHARS = " \t\r\n"

# Legal entity suffixes, which do not help to distinguish companies.
LEGAL_SUFFIXES = ("ltd", "inc", "llc", "plc", "co")

_LATIN_LETTERS = "".join(map(chr, range(0xE0, 0x250)))
_LATIN_BASES = "".join(
    unicodedata.normalize("NFD", letter)[0] for letter in _LATIN_LETTERS
)


def clean_text(text: Column | str) -> Column:
    """Lowercase and trim the text, collapsing each run of whitespace to a single space. Accents are preserved."""
    # Few values need the regex, and these substring checks are much cheaper than running it.
    needs_regex = greatest(
        *(
            contains(text, lit(whitespace))
            for whitespace in ("  ", *WHITESPACE_CHARS.strip(" "))
        )
    )
    return trim(
        lower(
            coalesce(
                when(needs_regex, regexp_replace(text, f"[{WHITESPACE_CHARS}]+", " ")),
                text,
            )
        )
    )


def normalize_words(text: Column | str) -> Column:
    """Extract the alphanumeric tokens, lowercased and joined by single spaces."""
    return lower(trim(regexp_replace(text, r"[^\p{L}\p{Nd}]+", " ")))


def plain_words(text: Column | str) -> Column:
    """Like :func:`normalize_words`, but also strip accents, whether composed or decomposed."""
    unaccented = translate(
        normalize_words(regexp_replace(text, r"\p{Mn}+", "")),
        _LATIN_LETTERS,
        _LATIN_BASES,
    )
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, normalize_words(text)).otherwise(unaccented)


def strip_legal_suffix(words: Column) -> Column:
    """Remove a trailing legal suffix from space-separated words, unless it is the only word."""
    return regexp_replace(words, rf" (?:{'|'.join(LEGAL_SUFFIXES)})\z", "")


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))
