"""Incrementally update stored tables from the roster's change log instead of rebuilding them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from rollmatch.frames import filter_not_null, union_all
from rollmatch.functions.keys import key_status
from rollmatch.operators.history import CHANGE_ORDER, is_delete, get_latest_changes
from rollmatch.operators.overlap import compute_job_outcomes
from rollmatch.operators.tallies import is_in_source
from rollmatch.schema import ABSENT, FEED, KEY, PERSON_FIELDS, ROSTER
from rollmatch.skew.prefilter import Prefilter
from rollmatch.sources.tables import KeyedTable
from rollmatch.workspace import materialize

_ROW_FIELDS = ("row_id", *PERSON_FIELDS, "birthdate")


class RosterMirror:
    """A stored roster replica whose merges are idempotent and independent of change order and batching.

    Each row records the change that last wrote or deleted it, so an older change never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = KeyedTable(spark, path, key=["row_id"], newest=CHANGE_ORDER)

    def load(self, roster: DataFrame) -> None:
        """Overwrite the table with a full extract. Any change takes precedence over the loaded rows."""
        null_change_cols = {
            "changed_at": lit(None).cast("timestamp_ntz"),
            "change_id": lit(None).cast("bigint"),
        }
        self.table.replace(
            roster.select(*_ROW_FIELDS, "updated_at").withColumns(null_change_cols)
        )

    def merge(self, changes: DataFrame) -> None:
        """Apply inserts, updates and deletes in one commit that writes only the changed rows."""
        rows = changes.select(*_ROW_FIELDS, *CHANGE_ORDER, is_delete().alias("deleted"))
        self.table.upsert(
            get_latest_changes(rows).withColumn("updated_at", col("changed_at")),
            delete_flag="deleted",
        )

    def read(self) -> DataFrame:
        return self.table.read().select(*_ROW_FIELDS, "updated_at")


def compute_key_statuses(feed: DataFrame, roster: DataFrame) -> DataFrame:
    """Return each key's ``status``: same_job, different_job, feed_only or roster_only."""
    status = key_status(is_in_source(FEED), is_in_source(ROSTER), col("same_job"))
    return compute_job_outcomes(feed, roster).select(KEY, status.alias("status"))


def update_statuses(
    statuses: KeyedTable, feed: DataFrame, roster: DataFrame, changes: DataFrame
) -> DataFrame:
    """Incrementally update stored :func:`compute_key_statuses` output and return the keys whose status changed.

    ``changes`` is the change log since the ``roster`` extract. Only affected keys are recomputed: those that appear
    in a change, and those that a changed row had in the extract.
    """
    latest_changes = materialize(
        get_latest_changes(changes.select("row_id", KEY, "job", "op", *CHANGE_ORDER))
    )
    superseded_rows = roster.join(latest_changes, "row_id", "left_semi")
    affected_keys = materialize(
        filter_not_null(
            union_all(df.select(KEY) for df in (changes, superseded_rows)), KEY
        ).distinct()
    )
    prefilter_affected = Prefilter.of(affected_keys, KEY).near

    current_roster = union_all(
        [
            prefilter_affected(roster).join(latest_changes, "row_id", "left_anti"),
            latest_changes.where(~is_delete()),
        ]
    )
    status_changes = materialize(
        affected_keys.join(
            prefilter_affected(statuses.read()).withColumnRenamed(
                "status", "status_before"
            ),
            KEY,
            "left",
        )
        .join(
            compute_key_statuses(
                prefilter_affected(feed), current_roster
            ).withColumnRenamed("status", "status_after"),
            KEY,
            "left",
        )
        .fillna(ABSENT)
        .where(col("status_before") != col("status_after"))
    )
    status = col("status_after")
    statuses.upsert(
        status_changes.select(
            KEY, status.alias("status"), (status == ABSENT).alias("gone")
        ),
        delete_flag="gone",
    )
    return status_changes
