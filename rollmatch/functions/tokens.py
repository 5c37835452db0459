"""Profile tokens: a post (a job at a company) serialized as the single-field JSON object ``{"job":"company"}``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    create_map,
    from_json,
    lit,
    regexp_replace,
    struct,
    substr,
    to_json,
    transform,
    when,
)

_STRING_BODY = r'(?:[^"\\]++|\\.)*+'


def raw_token(job: Column | str, company: Column | str) -> Column:
    """Build a token without escaping, so it may not be valid JSON. Return null if either value is null."""
    return concat(lit('{"'), job, lit('":"'), company, lit('"}'))


def json_token(job: Column, company: Column) -> Column:
    """Build a token as valid JSON. Return null if either value is null."""
    return when(
        job.isNotNull() & company.isNotNull(), to_json(create_map(job, company))
    )


def needs_escaping(text: Column) -> Column:
    """Check whether the text contains a character that must be escaped in JSON."""
    return text.rlike(r'["\\\x00-\x1f]')


def parse_posts(valid_json: Column) -> Column:
    """Parse a profile into an array of ``(job, company)`` structs, with null for elements that are not tokens.

    Spark returns nested objects as text, which a string element could be mistaken for, so every string is prefixed
    with a marker during parsing. Fields are first rewritten as ``"job":<name>,"company":<value>``.
    """
    marked = regexp_replace(valid_json, f'"({_STRING_BODY})"', '"_$1"')
    labelled = regexp_replace(
        marked, rf'(?<!\\)("_{_STRING_BODY}")\s*:', '"job":$1,"company":'
    )

    def parse_post(element: Column) -> Column:
        parsed = from_json(element, "job string, company string")
        return when(
            element.rlike(
                rf'\A\{{"job":"{_STRING_BODY}","company":"{_STRING_BODY}"\}}\z'
            ),
            struct(
                *(
                    substr(parsed[name], lit(2)).alias(name)
                    for name in ("job", "company")
                )
            ),
        )

    return transform(from_json(labelled, "array<string>"), parse_post)
