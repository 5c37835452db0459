"""The body of a feed response: ``{"rows":[{...},...],"num_rows":N}``."""

from pyspark.sql import Column
from pyspark.sql.functions import array, forall, isnotnull, struct, transform, when

from rollmatch.functions.strict_json import (
    Restore,
    is_valid_json,
    parse_preserving_numbers,
    parse_strict_json,
    replace_long_names,
)
from rollmatch.schema import FEED_FIELDS

ROWS_SCHEMA = f"array<struct<{', '.join(f'{field}: string' for field in FEED_FIELDS)}>>"


def parse_response(payload: Column, *extra_fields: str) -> Column:
    """Parse a response into a struct of ``rows`` and extra fields such as ``"num_rows: bigint"``; null on failure.

    Each row has the eight feed fields as strings. Missing fields are null, unknown fields are dropped, and non-string
    values are serialized as compact JSON, with numbers in their original notation.
    """

    def restore_rows(response: Column, restore: Restore) -> Column:
        def restore_row(row: Column) -> Column:
            return when(
                row.isNotNull(),
                struct(*(restore(row[field]).alias(field) for field in FEED_FIELDS)),
            )

        return response.withField("rows", transform(response["rows"], restore_row))

    return parse_preserving_numbers(
        payload,
        f"struct<{', '.join([f'rows: {ROWS_SCHEMA}', *extra_fields])}>",
        restore_rows,
    )


def payload_rows(payload: Column, schema: str | None = None) -> Column:
    """Parse ``rows`` with :func:`parse_response`, or with ``schema`` if given. Return null for a malformed payload.

    A well-formed payload is a single valid JSON object whose ``rows`` is an array of objects.
    """
    rows = (
        _parse_member(payload, "rows", schema)
        if schema
        else parse_response(payload)["rows"]
    )
    return transform(
        array(rows), lambda parsed: when(forall(parsed, isnotnull), parsed)
    )[0]


def parse_declared_row_count(payload: Column) -> Column:
    """Return the response's ``num_rows``, or null unless it is a JSON integer that fits in 64 bits."""
    return _parse_member(payload, "num_rows", "bigint")


def parse_failure_reason(payload: Column) -> Column:
    """Classify a malformed payload: ``no_rows`` for valid JSON with the wrong schema, otherwise ``not_json``."""
    return when(is_valid_json(payload), "no_rows").otherwise("not_json")


def _parse_member(payload: Column, name: str, schema: str) -> Column:
    return parse_strict_json(replace_long_names(payload), f"struct<{name}: {schema}>")[
        name
    ]
