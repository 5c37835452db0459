"""Tests for paginated and single-response ingestion. The malformed responses are synthetic test data."""

import json

import pytest

from rollmatch.functions.strict_json import LONG_NAME_PLACEHOLDER
from rollmatch.operators.deliveries import audit_pages, count_fields
from rollmatch.operators.quality import split_by_validity
from rollmatch.schema import FEED_FIELDS
from rollmatch.sources.dataset import read_table
from rollmatch.sources.feed import (
    PAGE_QUARANTINE_TABLE,
    ingest_pages,
    page_records,
    parse_pages,
)
from rollmatch.sources.single_response import MalformedResponseError, ingest_response
from rollmatch.sources.tables import Store, Table
from tests.awkward import make_edge_case_tables
from tests.helpers import to_multiset, frame, page, explain_plan, settings

JSON_DELIMITER_STRINGS = [
    "},{",
    '},{"',
    '"},{"emd5":"',
    '{"rows":[',
    '"}],"num_rows":1}',
    "\\",
    '\\"},{',
    "}, {",
    "}]}",
    "{{[[",
]
JSON_FORMAT_OPTIONS = [
    dict(separators=(",", ":"), ensure_ascii=False),
    {},
    dict(indent=1, sort_keys=True),
]
ROWS = make_edge_case_tables()["feed_people"] + [
    dict.fromkeys(FEED_FIELDS, text) for text in JSON_DELIMITER_STRINGS
]


@pytest.fixture
def tables(spark, tmp_path):
    return Table(spark, f"{tmp_path}/target"), Table(spark, f"{tmp_path}/quarantine")


@pytest.fixture
def ingest(spark, tmp_path, tables):
    """Yield a function that ingests a response in 4 KB input splits, so split boundaries fall at arbitrary offsets."""

    def ingest_text(text):
        path = tmp_path / "response.json"
        path.write_text(text, encoding="utf-8")
        return ingest_response(spark, str(path), tables[0])

    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        yield ingest_text


def to_field_multiset(rows):
    return to_multiset([row.get(field) for field in FEED_FIELDS] for row in rows)


@pytest.mark.parametrize("layout", JSON_FORMAT_OPTIONS)
def test_single_response_is_read_losslessly_across_partitions(ingest, layout):
    ingested_df = ingest(
        json.dumps({"rows": ROWS, "num_rows": len(ROWS)}, **layout) + "\n"
    )
    assert to_multiset(ingested_df) == to_field_multiset(ROWS)
    assert len(ingested_df.inputFiles()) > 4


@pytest.mark.parametrize(
    "rows", [[], [{}], [{}, {}, {"job": "a"}, {"id": "1", "extra": {"job": [{}, {}]}}]]
)
def test_single_response_with_few_or_sparse_rows(ingest, rows):
    assert to_multiset(
        ingest(json.dumps({"num_rows": len(rows), "rows": rows}))
    ) == to_field_multiset(rows)


@pytest.mark.parametrize("layout", JSON_FORMAT_OPTIONS[:2])
def test_single_response_with_nested_arrays_of_row_like_objects(ingest, layout):
    rows = [
        {"id": str(n), "tags": [{"id": [{"id": "]}"}] * 2}] * (n % 4), "job": "{["}
        for n in range(200)
    ]
    assert to_multiset(
        ingest(json.dumps({"rows": rows, "num_rows": len(rows)}, **layout))
    ) == to_field_multiset(rows)


@pytest.mark.parametrize(
    "text",
    [
        "",
        '{"rows":[{"id":1},{"id":2',
        '{"rows":[{"id":1},{"id"',
        '{"rows":[{"id":1},{"id":2}]',
        '{"num_rows":2,"rows":[{"id":1},{"id":2',
        '{"rows":[{"id":1},{"id":2}]}',
        '{"rows":[{"id":1},{"id":2}],"num_rows":3}',
        '{"rows":[{"id":1},{"id":oops},{"id":3}],"num_rows":3}',
        '{"rows":[{"id":1},{"id":2},null],"num_rows":3}',
        '{"rows":[{"id":1},{"id":2}],"num_rows":2} trailing',
    ],
)
def test_malformed_single_response_raises_and_writes_nothing(ingest, tmp_path, text):
    with pytest.raises(MalformedResponseError):
        ingest(text)
    assert not (tmp_path / "target").exists()


def test_malformed_pages_are_quarantined_with_full_payload(spark):
    payloads = [[{"id": 17}], '{"rows":[{"id":1},', '{"error":"busy"}', None, []]
    pages = [page(page_id, payload) for page_id, payload in enumerate(payloads, 1)]
    store = Store(spark)
    ingested_df = ingest_pages(frame(spark, "feed_pages", pages), store)
    assert to_multiset(
        ingested_df.select("page_id", "row_no", "feed_id")
    ) == to_multiset([(1, 1, "17")])
    assert to_multiset(
        store.table(PAGE_QUARANTINE_TABLE).read().select("page_id", "reason", "payload")
    ) == to_multiset(
        [
            (2, "not_json", pages[1]["payload"]),
            (3, "no_rows", pages[2]["payload"]),
            (4, "not_json", None),
        ]
    )


NUMBER_LITERALS = "1.50 1e3 12345678.5 0.12345678901234567891 1e400 -0 -0.0E+07 17 -5 123456789012345678901234567890".split()


def test_number_literals_are_preserved_verbatim(spark, ingest):
    cases = {
        text: text
        for text in [*NUMBER_LITERALS, '{"a":1.10}', '[1.0,{"1.5":"x:2.50,"},true,-0]']
    }
    cases |= {
        '"1.50"': "1.50",
        r'"\":1.50,\\"': '":1.50,\\',
        " [ 2.50 , null ] ": "[2.50,null]",
    }
    rows_json = ",".join(f'{{"id":{text},"extra":0.10,"job":{text}}}' for text in cases)
    response = f'{{"rows":[{rows_json}],"num_rows":{len(cases)}}}'
    expected = to_multiset([text] * 2 for text in cases.values())
    records_df = page_records(
        parse_pages(frame(spark, "feed_pages", [page(1, response)]))
    )
    assert to_multiset(records_df.select("id", "job")) == expected
    assert to_multiset(ingest(response).select("feed_id", "feed_job")) == expected


def test_number_preservation_does_not_accept_malformed_payloads(spark):
    malformed_rows = [
        '{"id":01.5}',
        '{"id":1.}',
        '{"id":+1.5}',
        '{"id":1.5e}',
        '{"id":1.5.5}',
        '{"id":1,1.5:2}',
        "1.5",
        "null",
    ]
    pages = [
        page(n, f'{{"rows":[{{"id":2.50}},{row}]}}')
        for n, row in enumerate(malformed_rows)
    ]
    assert page_records(parse_pages(frame(spark, "feed_pages", pages))).isEmpty()


@pytest.mark.parametrize(
    "name",
    ["n" * 60_000, "🌿" * 26_000, '":\\' * 20_000],
    ids=["plain", "wide", "escaped"],
)
def test_very_long_field_names_do_not_drop_records(spark, name):
    nested_json = json.dumps(
        {"a": 1, name: {name: name}}, separators=(",", ":"), ensure_ascii=False
    )
    quoted_name = json.dumps(name, ensure_ascii=False)
    response = f'{{{quoted_name} :0,"rows":[{{"id":1.50,{quoted_name}:2}},{{"id":{quoted_name},"job":{nested_json}}}],"num_rows":2}}'
    malformed_payloads = [
        f'{{"rows":[{{"id":{quoted_name}:1}}]}}',
        f'{{"rows":[{{{quoted_name[:-1]}\\x":1}}]}}',
    ]
    pages_df = frame(
        spark,
        "feed_pages",
        [page(n, payload) for n, payload in enumerate([response, *malformed_payloads])],
    )
    first, second = page_records(parse_pages(pages_df)).orderBy("row_no").collect()
    assert (first.id, first.job, second.id, json.loads(second.job)) == (
        "1.50",
        None,
        name,
        json.loads(nested_json),
    )
    assert to_multiset(
        audit_pages(pages_df).select("page_id", "status")
    ) == to_multiset([(0, "ok"), (1, "not_json"), (2, "not_json")])
    assert to_multiset(
        count_fields(pages_df).where("NOT in_schema").select("field", "rows_with")
    ) == to_multiset([(LONG_NAME_PLACEHOLDER, 1)])


def test_deeply_nested_unknown_field_does_not_drop_record(spark):
    pages_df = frame(
        spark,
        "feed_pages",
        [page(1, f'{{"rows":[{{"x":{"[" * 50_000}{"]" * 50_000},"id":9}}]}}')],
    )
    assert to_multiset(page_records(parse_pages(pages_df)).select("id")) == to_multiset(
        [("9",)]
    )


def test_each_payload_is_parsed_once(spark, sample_dir):
    records_df = page_records(
        parse_pages(read_table(spark, sample_dir, "feed_pages"))
    ).where("emd5 IS NOT NULL")
    assert explain_plan(records_df).count("from_json") == 1


def test_union_of_valid_and_quarantined_rows_equals_feed(spark, sample_dir, tables):
    feed_df = read_table(spark, sample_dir, "feed_people")
    split_by_validity(feed_df, *tables)
    valid_rows, quarantined_rows = (
        to_multiset(table.read().select(*FEED_FIELDS)) for table in tables
    )
    assert valid_rows and quarantined_rows
    assert valid_rows + quarantined_rows == to_multiset(feed_df)
