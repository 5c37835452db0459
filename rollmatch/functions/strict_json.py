"""Strict JSON parsing on top of ``from_json``.

``from_json`` stops reading after the first value, so it accepts trailing text. To detect this, the input is wrapped
in an envelope that ends with a sentinel field, ``seal``, holding the input's hash. The parser reads exactly one value
and reaches the expected sentinel without an error only if the input is one complete JSON value. A value parsed as a
string is rejected if it is nested about a thousand levels deep; values that the schema skips have no depth limit.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    format_string,
    from_json,
    lit,
    octet_length,
    regexp_replace,
    size,
    transform,
    when,
    xxhash64,
)

type Restore = Callable[[Column], Column]

# Matches a string and captures its closing quote. An invalid string matches to the end of the input, with no capture.
_STRING = r'(?s)"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+(?:(")|.*)'

# The parser normalizes decimals, exponents and "-0". The second pattern finds each, skipping strings and other integers.
_MAY_HAVE_NONCANONICAL_NUMBER = r"[:,\[]\s*+(?:-?\d++[.eE][\d+-]|-0)"
_UP_TO_NONCANONICAL_NUMBER = (
    r'(?s)\G((?:[^"\d-]++|"(?:[^"\\]++|\\.)*+"|(?!-0)-?\d++(?![.eE]))*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?)(?=\s*+[,\]}])"
)

# The parser rejects field names over 50,000 UTF-16 code units. The pattern finds each name that may exceed this limit.
_MAX_NAME_UNITS = 50_000
_WHOLE_STRING = r'"(?:[^"\\]++|\\.)*+"'
_SHORT_STRING = r'"(?:[^"\\]|\\.){0,20000}+"'
_UP_TO_LONG_NAME = (
    rf'(?s)\G((?:[^"]++|{_WHOLE_STRING}(?!\s*+:)|{_SHORT_STRING})*+)({_WHOLE_STRING})'
)

LONG_NAME_PLACEHOLDER = "(long name)"

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxNestingDepth": str(2**31 - 1),
    "maxNumLen": str(2**31 - 1),
    "maxStringLen": str(2**31 - 1),
    "columnNameOfCorruptRecord": "fault",
}


def parse_strict_json(text: Column, schema: str) -> Column:
    """Parse the text, returning null unless it is exactly one valid JSON value that matches ``schema``."""
    return _parse_single_value(text, schema, seal=xxhash64(text))[0]


def replace_long_names(text: Column) -> Column:
    """Replace field names that may be too long to parse with :data:`LONG_NAME_PLACEHOLDER`. Validity is unchanged."""
    return _convert_long_names_to_values(
        text, lit(LONG_NAME_PLACEHOLDER), lit(LONG_NAME_PLACEHOLDER)
    )


def parse_preserving_numbers(
    text: Column, schema: str, postprocess: Callable[[Column, Restore], Column]
) -> Column:
    """Like :func:`parse_strict_json`, but numbers read as strings keep their notation: ``1.50`` stays ``1.50``.

    During parsing, such numbers are encoded as strings delimited by markers that contain the text's hash, as are
    field names that are too long for the parser. ``postprocess`` receives the parsed value and a function that strips
    the markers from a string, and must apply that function to every string.
    """

    def parse_with_marker(marker: Column) -> Column:
        def restore(value: Column) -> Column:
            unmarked = regexp_replace(
                value, format_string('"<%1$s":|,"%1$s>"|"?<%1$s|%1$s>"?', marker), ""
            )
            return when(value.contains(marker), unmarked).otherwise(value)

        marked = regexp_replace(
            text,
            _UP_TO_NONCANONICAL_NUMBER,
            concat(lit('$1"<'), marker, lit("$2"), marker, lit('>"')),
        )
        marked = _convert_long_names_to_values(
            marked, concat(lit("<"), marker), concat(marker, lit(">"))
        )
        parsed = _parse_single_value(
            when(marker.isNull(), text).otherwise(marked), schema, seal=xxhash64(text)
        )
        return transform(
            parsed,
            lambda value: when(marker.isNull(), value).otherwise(
                postprocess(value, restore)
            ),
        )[0]

    needs_markers = text.rlike(_MAY_HAVE_NONCANONICAL_NUMBER) | _has_long_name(text)
    marker = when(needs_markers, concat(lit("#"), F.hex(xxhash64(text)), lit("#")))
    return transform(array(marker), parse_with_marker)[0]


def is_valid_json(text: Column) -> Column:
    """Check for one JSON value with no raw control characters, unknown escapes or trailing text. False for null."""
    # Empty the valid strings first: profiles use job titles as field names, whose length the parser limits.
    return _parse_single_value(
        regexp_replace(text, _STRING, '"$1'), "string", seal=xxhash64(text)
    ).isNotNull()


def _has_long_name(text: Column) -> Column:
    return (octet_length(text) > _MAX_NAME_UNITS) & text.rlike(_UP_TO_LONG_NAME)


def _convert_long_names_to_values(
    text: Column, name_key: Column, value_key: Column
) -> Column:
    """Rewrite ``"long name":value`` as ``"name_key":"long name","value_key":value``, as values have no length limit."""
    replacement = concat(lit('$1"'), name_key, lit('":$2,"'), value_key, lit('"'))

    def rewrite_names(json_text: Column) -> Column:
        return when(
            _has_long_name(json_text),
            regexp_replace(json_text, _UP_TO_LONG_NAME, replacement),
        ).otherwise(json_text)

    return transform(array(text), rewrite_names)[0]


def _parse_single_value(text: Column, schema: str, seal: Column) -> Column:
    """Return a single-element array with the parsed value (which may be JSON null), or null if parsing fails."""
    envelope = concat(
        lit('{"values":['), text, lit('],"seal":'), seal.cast("string"), lit("}")
    )
    parsed = from_json(
        envelope,
        f"values array<{schema}>, seal bigint, fault string",
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_valid(document: Column) -> Column:
        values = document["values"]
        return when(
            document["fault"].isNull()
            & (document["seal"] == seal)
            & (size(values) == 1),
            values,
        )

    # Bind the parsed document to a lambda variable so that the text is parsed once rather than once per field.
    return transform(array(parsed), unwrap_if_valid)[0]
