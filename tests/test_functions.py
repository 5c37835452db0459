"""Compare column expressions with Python's standard parsers. The malformed JSON and CSV inputs are synthetic."""

import json
import random
from datetime import date, datetime

from pyspark.sql.functions import array_size, col, concat, lit, when

from rollmatch.functions.dates import calendar_date, hour_start, lenient_birthdate
from rollmatch.functions.payloads import payload_rows
from rollmatch.functions.strict_json import is_valid_json
from rollmatch.functions.text import clean_text, plain_words
from rollmatch.functions.tokens import json_token, parse_posts
from tests.helpers import frame


def evaluate(spark, column_fn, values, data_type="string"):
    df = frame(spark, f"value {data_type}", [(value,) for value in values]).repartition(
        2
    )
    return dict(df.select("value", column_fn(col("value"))).collect())


def generate_mutations(seeds, alphabet, count):
    rng = random.Random(1)
    texts = set(seeds)
    while len(texts) < count:
        text = rng.choice(seeds)
        for _ in range(rng.randint(1, 2)):
            pos = rng.randrange(len(text) + 1)
            text = (
                text[:pos]
                + rng.choice(["", *alphabet])
                + text[pos + rng.randint(0, 2) :]
            )
        texts.add(text)
    return texts


def strict_parse(text):
    """Return the parsed value in a single-element list, or an empty list if the JSON is invalid."""
    try:
        return [json.loads(text, parse_constant=int)]
    except ValueError:
        return []


JSON_TEXTS = generate_mutations(
    [
        '{"rows":[{"id":10,"job":"a\\n\\u00e9"},{"x":[-1.5e3,null]}],"num_rows":2}',
        '[{"a":"b"}]',
        '{"rows":[]}',
        "0",
    ],
    [
        *"{}[]\",:\\ \n\t\0'+-.0e/",
        "NaN",
        "Infinity",
        "true",
        "//",
        '],"seal":1}',
        ',"fault":null',
        "\ufeff",
        "\xa0",
    ],
    count=12_000,
)


def test_json_validation_is_strict(spark):
    assert evaluate(spark, is_valid_json, JSON_TEXTS) == {
        text: bool(strict_parse(text)) for text in JSON_TEXTS
    }


def test_payload_must_be_an_object_with_an_array_of_row_objects(spark):
    def count_rows(text):
        match strict_parse(text):
            case [{"rows": [*rows]}] if all(isinstance(row, dict) for row in rows):
                return len(rows)
        return None

    actual = evaluate(spark, lambda text: array_size(payload_rows(text)), JSON_TEXTS)
    assert actual == {text: count_rows(text) for text in JSON_TEXTS}


def test_duplicate_json_keys_keep_last_value(spark):
    payload = '{"rows":[{"job":"first","id":1,"job":"last","id":null}]}'
    (row,) = evaluate(spark, payload_rows, [payload])[payload]
    assert (row.job, row.id) == ("last", None)


def test_tokens_round_trip_through_json(spark):
    texts = [
        "",
        "".join(map(chr, range(160))),
        '\\"',
        "é🌿\u2028",
        '"_": ',
        "long " * 30_000,
    ]

    def round_trip(text):
        profile = concat(lit("["), json_token(text, text), lit("]"))
        return when(is_valid_json(profile), parse_posts(profile)[0])

    assert evaluate(spark, round_trip, texts) == {text: (text, text) for text in texts}


def test_parse_posts_accepts_only_objects_with_a_single_string_field(spark):
    def get_expected_posts(text):
        match json.loads(text, object_pairs_hook=tuple):
            case list(elements):
                return [to_post(element) for element in elements]
        return []

    def to_post(element):
        match element:
            case tuple([(job, str(company))]):
                return job, company
        return None

    seeds = [
        '[{"a":"b"},"{\\"c\\":\\"d\\"}",{"e\\\\":"\\":"}]',
        '[":",{"a":{"b":"c"}},{"":"","d":1},[{"e":"f"}]]',
    ]
    texts = [
        text
        for text in generate_mutations(
            [*seeds, '{"a":"b"}'], '{}[]",:\\ _1', count=12_000
        )
        if strict_parse(text)
    ]
    actual = evaluate(spark, parse_posts, texts)
    assert len(texts) > 1000
    assert {text: posts or [] for text, posts in actual.items()} == {
        text: get_expected_posts(text) for text in texts
    }


def test_text_cleaning(spark):
    clean_text_cases = {
        " Ann \t\r\n LEE ": "ann lee",
        "É\xa0K": "é\xa0k",
        "\n": "",
        None: None,
    }
    assert evaluate(spark, clean_text, clean_text_cases) == clean_text_cases
    plain_words_cases = {
        "Café/Façade, No.2": "cafe facade no 2",
        "Cafe\u0301": "cafe",
        "李 明!": "李 明",
        "🌿": "",
    }
    assert evaluate(spark, plain_words, plain_words_cases) == plain_words_cases


def test_date_parsing(spark):
    strict_cases = {"2024-02-29": date(2024, 2, 29), "0001-01-01": date(1, 1, 1)}
    strict_cases |= dict.fromkeys(["2023-02-29", "0000-01-01", "2024-2-29", None])
    strict_cases |= dict.fromkeys(["2024-02-29\n", " 2024-02-29", "２０２４-02-29"])
    assert evaluate(spark, calendar_date, strict_cases) == strict_cases
    lenient_cases = dict.fromkeys(
        ["1980-03-04", "04/03/1980", "1980-03-04T00:00:00"], date(1980, 3, 4)
    )
    lenient_cases |= dict.fromkeys(["1900-01-01", "31/02/1980", "", None])
    assert evaluate(spark, lenient_birthdate, lenient_cases) == lenient_cases


def test_hour_start_ignores_dst_transitions(spark):
    dst_gap_ts = datetime(2024, 3, 10, 2, 30)
    assert evaluate(spark, hour_start, [dst_gap_ts], "timestamp_ntz") == {
        dst_gap_ts: datetime(2024, 3, 10, 2)
    }
