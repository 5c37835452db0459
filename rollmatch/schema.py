"""Column names, constants and table schemas shared by all jobs."""

KEY = "emd5"
"""The join key, a hash of an email address. It is compared exactly, is not unique, and never matches when null."""

MAX_KEY_LENGTH = 50
"""Width of the key column in the relational profile table."""

FEED, ROSTER = SIDES = ("feed", "roster")
BOTH, FEED_ONLY, ROSTER_ONLY = PRESENCES = ("both", "feed_only", "roster_only")
SAME_JOB = "same_job"
DIFFERENT_JOB = "different_job"
ABSENT = "absent"

FEED_PREFIX = "feed_"
FEED_FIELDS = ("address", "birthdate", "company", KEY, "id", "job", "name", "sex")
PERSON_FIELDS = (KEY, "name", "job", "company")
SHARED_ATTRIBUTES = ("name", "job", "company", "birthdate")
PROFILE_FIELDS = (KEY, "feed_json", "roster_json")

# Sentinel values that the sources use for a missing name or birthdate.
PLACEHOLDER_NAME = "Unknown"
PLACEHOLDER_BIRTHDATE = "1900-01-01"

TABLE_SCHEMAS = {
    "roster": (
        "row_id bigint, emd5 string, name string, job string, company string, birthdate date, updated_at timestamp_ntz"
    ),
    "roster_changes": (
        "change_id bigint, row_id bigint, op string, emd5 string, name string, job string, company string, "
        "birthdate date, changed_at timestamp_ntz, arrived_at timestamp_ntz"
    ),
    "feed_people": ", ".join(f"{field} string" for field in FEED_FIELDS),
    "feed_pages": "page_id bigint, fetched_at timestamp_ntz, arrived_at timestamp_ntz, payload string",
    "link_reviews": "review_id bigint, feed_id string, row_id bigint, same_person boolean, reviewed_at timestamp_ntz",
    "load_records": "record_id bigint, csv_text string",
}
