"""Small tables made up almost entirely of edge cases. All people, keys and corrupted texts are synthetic."""

import random
from datetime import date

from tests.helpers import at, page

HOT_KEY = "f" * 32
HASHES = [f"{number:032x}" for number in range(0xAB0, 0xAB0 + 40)]
EDGE_CASE_KEYS = [None, None, "", " ", "NULL", "#1", 'a"b,c\\', "k" * 51, "🌿" * 50]
EDGE_CASE_KEYS += [
    HASHES[12].upper(),
    f" {HASHES[13]}\r\n",
    f"{HASHES[3]}\n",
    HASHES[38].upper(),
]

NAMES = [
    None,
    "",
    " ",
    "Unknown",
    "UNKNOWN",
    "Ann Lee",
    "ann  lee",
    "Ann\xa0Lee",
    "Anne Lee",
    "Lee, Ann",
    "Bo Ek",
]
NAMES += ["Bo Ék", "Bo E\u0301k", "Иван Ли", "李 明", "李 明明"]
JOBS = [
    None,
    None,
    "",
    " ",
    "Cook",
    "Cook",
    "COOK",
    "cook ",
    "Cok",
    "Cook!",
    "Baker",
    "Bäker",
    'Clerk "acting"',
]
JOBS += [
    "Clerk\\temp",
    "Clerk\\sales",
    "Clerk\r\n(on leave)",
    "\tClerk\x1b",
    '},{"address"',
    'a":"b"} {"c',
    "x" * 3000,
]
COMPANIES = [
    None,
    None,
    "",
    "...",
    "Co",
    "Oak Ltd",
    "OAK, Ltd.",
    "Oak",
    "Oak Co Ltd",
    "Élm 2 Inc",
    "Elm\\",
    "🌿",
    "～",
]
DATES = [
    None,
    date(1900, 1, 1),
    date(1980, 2, 29),
    date(1980, 2, 29),
    date(1991, 12, 31),
    date(1899, 5, 5),
]
DATE_TEXTS = [day and day.isoformat() for day in DATES]
DATE_TEXTS += [
    "",
    "29/02/1980",
    "1981-02-29",
    "1980-2-29",
    "1980-02-29\n",
    "1980-02-29T00:00",
    "0000-01-01",
]

# Hour offsets from midnight on a Saturday. They cover ties, both sides of a day boundary, days without events, and
# the hour skipped by the US daylight saving time transition.
HOURS = [0, 0, 1.5, 23.9999999997, 24, 24, 25.5, 26.5, 48, 120, 121]

UNREADABLE_PAYLOADS = [
    None,
    "",
    " ",
    "<html>busy</html>",
    '{"rows":[{"id":1},{"id"',
    '{"rows":[]} x',
    "null",
    "[]",
]
UNREADABLE_PAYLOADS += [
    '{"rows":null}',
    '{"rows":{}}',
    '{"rows":[{},7]}',
    '{"rows":[null]}',
    "{'rows':[]}",
    "",
    None,
]
EDGE_CASE_PAYLOADS = [
    '{"rows":[]}',
    '{"rows":[],"num_rows":"0"}',
    '{"rows":[{}],"num_rows":1.0}',
]
EDGE_CASE_PAYLOADS += [
    '{"num_rows":-2,"rows":[{}]}',
    '{"rows":[{"num_rows":1,"EMD5":"x"}],"num_rows":9223372036854775808}',
]
EDGE_CASE_PAYLOADS += [
    ' {"rows": [{"id": 5, "emd5": 12, "job": true, "address": {"box": [1, 2]}}], "num_rows": 1}\n'
]

EDGE_CASE_RECORDS = [
    "",
    ",,",
    "emd5,feed_json,roster_json",
    "a,[]",
    "a,[],[],",
    'a,"[],[]',
    'a"b,[],[]',
    '"a"b,[],[]',
]
EDGE_CASE_RECORDS += [
    '"",[],[]',
    "a,[] x,[]",
    "a,[],",
    " a ,null, 7 ",
    "a,[],[]\n",
    r'"\a\,b",{},"\"text\""',
]
EDGE_CASE_RECORDS += [
    r'a,"[1,null,{},{\"a\":2},\"{\\\"a\\\":\\\"b\\\"}\",{\"a\":\"b\",\"a\":\"c\"},[],{ \"\" : \"\" }]",[]'
]


def make_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    rng = random.Random(seed)

    def make_person(hashes: list[str], hot_key_fraction: float) -> dict:
        key = (
            HOT_KEY
            if rng.random() < hot_key_fraction
            else rng.choice(hashes + EDGE_CASE_KEYS)
        )
        return dict(
            emd5=key,
            name=rng.choice(NAMES),
            job=rng.choice(JOBS),
            company=rng.choice(COMPANIES),
        )

    def make_feed_record() -> dict:
        return make_person(HASHES[:28], 0.2) | dict(
            id=rng.choice(
                [None, "", "x1", "7\n", *(str(rng.randrange(150)) for _ in range(12))]
            ),
            address=rng.choice([None, "", "1 Oak Row\nTown", '"}],"num_rows":3}']),
            birthdate=rng.choice(DATE_TEXTS),
            sex=rng.choice([None, "", "F", "f", "M", "m", "X", "F "]),
        )

    def make_roster_row(row_id: int) -> dict:
        return make_person(HASHES[10:], 0.33) | dict(
            row_id=row_id, birthdate=rng.choice(DATES)
        )

    def make_change_event(change_id: int) -> dict:
        row_id = (
            row_ids[0]
            if rng.random() < 0.33
            else rng.choice([*row_ids, *range(1000, 1030)])
        )
        hours = rng.choice(HOURS) if rng.random() < 0.7 else rng.uniform(0, 40)
        op = rng.choice("IUUUD")
        values = (
            dict(row_id=row_id)
            if op == "D" and rng.random() < 0.8
            else make_roster_row(row_id)
        )
        if row_id == row_ids[0] and rng.random() < 0.6:
            values |= dict(emd5=HASHES[0], job="Cook", company=None)
        return values | dict(
            change_id=change_id, op=op, changed_at=at(hours), arrived_at=at(200)
        )

    def make_csv_record() -> str:
        feed_person = make_person(HASHES, 0)
        roster_person = make_person(HASHES, 0)
        json_arrays = (
            f'[{{"{row["job"]}":"{row["company"]}"}}]'
            for row in (feed_person, roster_person)
        )
        escaped = (
            text.replace("\\", "\\\\").replace('"', '\\"')
            for text in (feed_person["emd5"] or "", *json_arrays)
        )
        return ",".join(f'"{text}"' for text in escaped)

    row_ids = [*range(-3, 150), 2**62]
    feed = [make_feed_record() for _ in range(110)]
    payloads = [
        [make_feed_record() for _ in range(rng.randrange(9))] for _ in range(25)
    ]
    payloads += payloads[:3] + UNREADABLE_PAYLOADS + EDGE_CASE_PAYLOADS
    changes = [make_change_event(change_id) for change_id in range(160)]
    records = [make_csv_record() for _ in range(60)]
    return dict(
        feed_people=feed + feed[:15],
        roster=[
            make_roster_row(row_id)
            | dict(updated_at=rng.choice([None, at(-5), at(-9)]))
            for row_id in row_ids
        ],
        feed_pages=[
            page(page_id, payload, rng.choice(HOURS))
            for page_id, payload in enumerate(payloads)
        ],
        roster_changes=changes + changes[:20],
        load_records=list(enumerate(records + records[:5] + EDGE_CASE_RECORDS)),
        link_reviews=[
            (
                review_id,
                rng.choice(feed)["id"] or "gone",
                rng.randrange(170),
                rng.choice([True, False, None]),
                at(0),
            )
            for review_id in range(80)
        ],
    )
