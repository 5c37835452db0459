"""Validation and normalization of the match key, and classification of keys by the sources that contain them."""

import string

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, length, lit, rlike, translate, when

from rollmatch.functions.text import WHITESPACE_CHARS
from rollmatch.schema import (
    ABSENT,
    BOTH,
    DIFFERENT_JOB,
    FEED_ONLY,
    MAX_KEY_LENGTH,
    ROSTER_ONLY,
    SAME_JOB,
)


def is_valid_key(key: Column) -> Column:
    """Check that the key is exactly 32 lowercase hexadecimal digits. Return false for null."""
    return key.isNotNull() & key.rlike(r"\A[0-9a-f]{32}\z")


def fits_key_column(key: Column | str) -> Column:
    """Check that the key's length is valid for the relational profile table."""
    return length(key).between(1, MAX_KEY_LENGTH)


def clean_key(key: Column | str) -> Column:
    """Trim surrounding whitespace from the key and lowercase its ASCII letters."""
    trimmed = btrim(key, lit(WHITESPACE_CHARS))
    lowercased = translate(trimmed, string.ascii_uppercase, string.ascii_lowercase)
    return coalesce(when(rlike(key, lit(f"[A-Z{WHITESPACE_CHARS}]")), lowercased), key)


def key_format(key: Column) -> Column:
    """Classify the key as the first that applies of missing, blank, valid, repairable, too_long and malformed."""
    cleaned = clean_key(key)
    return (
        when(key.isNull(), "missing")
        .when(is_valid_key(key), "valid")
        .when(cleaned == "", "blank")
        .when(is_valid_key(cleaned), "repairable")
        .when(length(key) > MAX_KEY_LENGTH, "too_long")
        .otherwise("malformed")
    )


def presence(in_feed: Column, in_roster: Column, default: str | None = None) -> Column:
    """Label a key by the sources that contain it, or return ``default`` if neither does."""
    return (
        when(in_feed & in_roster, BOTH)
        .when(in_feed, FEED_ONLY)
        .when(in_roster, ROSTER_ONLY)
        .otherwise(default)
    )


def key_status(in_feed: Column, in_roster: Column, has_shared_job: Column) -> Column:
    """Like :func:`presence`, but label keys in both sources same_job or different_job, and keys in neither absent."""
    job_status = when(has_shared_job, SAME_JOB).when(in_feed & in_roster, DIFFERENT_JOB)
    return job_status.otherwise(presence(in_feed, in_roster, ABSENT))
