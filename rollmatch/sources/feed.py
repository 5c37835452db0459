"""Landed feed responses, ``{"rows":[{...},...],"num_rows":N}``, one per row of a pages table."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, posexplode_outer, when

from rollmatch.frames import prefix_columns
from rollmatch.functions.payloads import payload_rows, parse_failure_reason
from rollmatch.schema import FEED, FEED_FIELDS, FEED_PREFIX
from rollmatch.sources.tables import Store
from rollmatch.workspace import persisted

PAGE_QUARANTINE_TABLE = "unreadable_pages"
"""Name of the table where jobs quarantine pages that fail to parse."""


def parse_pages(pages: DataFrame) -> DataFrame:
    """Parse each payload into a ``rows`` column. The raw payload is kept only on failure, for the quarantine table."""
    parsed = pages.withColumn("rows", payload_rows(col("payload")))
    return parsed.withColumn("payload", when(isnull("rows"), col("payload")))


def page_records(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages to one row per record: ``page_id``, ``fetched_at``, 1-based ``row_no`` and the eight fields."""
    exploded = parsed_pages.select(
        "page_id", "fetched_at", posexplode_outer("rows").alias("position", "record")
    )
    # A non-outer explode would make Spark infer a filter on the array and parse each payload three times.
    return exploded.where(isnotnull("position")).select(
        "page_id", "fetched_at", (col("position") + 1).alias("row_no"), "record.*"
    )


def unreadable_pages(parsed_pages: DataFrame) -> DataFrame:
    """Return the pages that failed to parse, with the failure ``reason``."""
    reason = parse_failure_reason(col("payload")).alias("reason")
    return parsed_pages.where(isnull("rows")).select(
        "page_id", "fetched_at", reason, "payload"
    )


def ingest_pages(pages: DataFrame, store: Store) -> DataFrame:
    """Overwrite the ``feed_rows`` table with the parsed records: ``page_id``, ``row_no`` and the prefixed fields."""
    with _parse_and_quarantine(pages, store) as records:
        return store.save(
            "feed_rows",
            prefix_columns(records.drop("fetched_at"), FEED_PREFIX, FEED_FIELDS),
        )


def ingest_feed(pages: DataFrame, store: Store, name: str = FEED) -> DataFrame:
    """Overwrite table ``name`` with the parsed records, keeping the eight feed fields the operators expect."""
    with _parse_and_quarantine(pages, store) as records:
        return store.save(name, records.select(*FEED_FIELDS))


@contextmanager
def _parse_and_quarantine(pages: DataFrame, store: Store) -> Iterator[DataFrame]:
    """Parse each page once, overwrite the quarantine table with the failures, and yield the valid pages' records."""
    with persisted(parse_pages(pages), StorageLevel.DISK_ONLY) as parsed:
        store.table(PAGE_QUARANTINE_TABLE).replace(unreadable_pages(parsed))
        yield page_records(parsed)
