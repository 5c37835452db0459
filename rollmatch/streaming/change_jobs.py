"""Streaming jobs over the roster's change data capture (CDC) events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnull,
    lit,
    sequence,
    stack,
    struct,
    when,
)

from rollmatch.frames import filter_not_null, keep_latest_per_key, union_all
from rollmatch.functions.dates import epoch_day
from rollmatch.functions.keys import presence
from rollmatch.operators.history import CHANGE_ORDER, is_delete, get_latest_changes
from rollmatch.operators.tallies import count_by_key
from rollmatch.schema import ABSENT, KEY
from rollmatch.skew.joins import skewed_inner_join
from rollmatch.skew.prefilter import Prefilter
from rollmatch.sources.feed import (
    PAGE_QUARANTINE_TABLE,
    page_records,
    parse_pages,
    unreadable_pages,
)
from rollmatch.sources.tables import Store, Table
from rollmatch.streaming.base import StreamJob, read_previous_state
from rollmatch.streaming.digest import BucketedSnapshot
from rollmatch.workspace import materialize, persisted


class RosterPresence(StreamJob):
    """Maintain the roster row count and presence status of each key affected by a change."""

    def __init__(self, store: Store, feed: DataFrame, roster: DataFrame):
        super().__init__(store)
        self.output = store.keyed_table("presence", [KEY])
        self.changed_rows = store.keyed_table("changed_rows", ["row_id"], CHANGE_ORDER)
        self.extract = BucketedSnapshot(
            store, "extract", "row_id", roster.select("row_id", KEY)
        )
        self.extract_counts = BucketedSnapshot(
            store, "extract_counts", KEY, count_by_key(feed, roster)
        )

    def apply(self, batch: DataFrame, commit_id: int) -> None:
        # Keep deleted rows as tombstones with a null key so that a late-arriving older change cannot restore them.
        changes = batch.select(
            "row_id", when(~is_delete(), col(KEY)).alias(KEY), *CHANGE_ORDER
        )
        incoming = materialize(get_latest_changes(changes))
        zero_deltas = batch.select(KEY, lit(0).alias("delta"))
        deltas = filter_not_null(
            union_all([self._row_moves(incoming, commit_id), zero_deltas]), KEY
        )
        key_deltas = materialize(deltas.groupBy(KEY).agg(F.sum("delta").alias("delta")))
        self._append(
            commit_id,
            (self.changed_rows, incoming),
            (self.output, self._presence_after(key_deltas, commit_id)),
        )

    def _row_moves(self, incoming: DataFrame, commit_id: int) -> DataFrame:
        """Return a ``delta`` per changed row of -1 for its old key and +1 for its new key, or 0 for a stale change."""
        previous_changes = Prefilter.of(incoming, "row_id").near(
            read_previous_state(self.changed_rows, commit_id, incoming)
        )
        row_versions = union_all([self.extract.matching(incoming), previous_changes])
        current = keep_latest_per_key(row_versions, ["row_id"], CHANGE_ORDER).select(
            "row_id",
            col(KEY).alias("old_key"),
            struct(*CHANGE_ORDER).alias("old_change"),
        )
        is_newer = (
            isnull("old_change") | (struct(*CHANGE_ORDER) > col("old_change"))
        ).cast("int")
        deltas = stack(lit(2), KEY, is_newer, "old_key", -is_newer).alias(KEY, "delta")
        return incoming.join(current, "row_id", "left").select(deltas)

    def _presence_after(self, key_deltas: DataFrame, commit_id: int) -> DataFrame:
        prefilter_by_batch_keys = Prefilter.of(key_deltas, KEY).near
        previous_counts = read_previous_state(
            self.output, commit_id, self.extract_counts.rows()
        ).select(KEY, "roster_rows")
        joined = key_deltas.join(
            self.extract_counts.matching(key_deltas), KEY, "left"
        ).join(
            prefilter_by_batch_keys(previous_counts).withColumnRenamed(
                "roster_rows", "stored_rows"
            ),
            KEY,
            "left",
        )
        n_rows = coalesce("stored_rows", "roster_rows", lit(0)) + col("delta")
        return joined.select(
            KEY,
            n_rows.alias("roster_rows"),
            presence(col("feed_rows") > 0, n_rows > 0, ABSENT).alias("presence"),
        )


class FeedChangePairs(StreamJob):
    """Join each feed record to changes on its key within 24 hours of its fetch time, however late either arrives.

    Both inputs are logged. Each batch joins its records to all changes and its changes to earlier records,
    so each pair is appended exactly once, by the batch that completes it.
    """

    def __init__(self, store: Store):
        super().__init__(store)
        self.output = store.table("pairs")
        self.quarantine = store.table(PAGE_QUARANTINE_TABLE)
        self.record_log = store.table("records")
        self.change_log = store.table("changes")

    @staticmethod
    def interleave(pages: DataFrame, changes: DataFrame) -> DataFrame:
        """Union the two streams into one input so that a single checkpoint tracks both."""
        return union_all(
            [
                pages.select(struct("*").alias("page")),
                changes.select(struct("*").alias("change")),
            ]
        )

    def apply(self, batch: DataFrame, commit_id: int) -> None:
        changes = self._unseen_changes(batch.select("change.*"), commit_id)
        with persisted(
            parse_pages(filter_not_null(batch, "page").select("page.*"))
        ) as pages:
            self.quarantine.append(unreadable_pages(pages), commit_id)
            records = materialize(
                filter_not_null(page_records(pages), KEY)
                .select(
                    "page_id", "row_no", KEY, col("job").alias("feed_job"), "fetched_at"
                )
                .withColumn("day", epoch_day(col("fetched_at")))
            )
        all_changes = union_all(
            [changes, self._logged_near(self.change_log, records, changes, commit_id)]
        )
        previous_records = self._logged_near(
            self.record_log, changes, records, commit_id
        )
        pairs = union_all(
            [self._pair(records, all_changes), self._pair(previous_records, changes)]
        )
        self._append(
            commit_id,
            (self.record_log, records),
            (self.change_log, changes),
            (self.output, pairs),
        )

    def _unseen_changes(self, changes: DataFrame, commit_id: int) -> DataFrame:
        """Return the inserts and updates with a non-null key, deduplicated within the batch and against the log."""
        upserts = (
            filter_not_null(changes.where(~is_delete()), KEY)
            .select("change_id", KEY, col("job").alias("roster_job"), "changed_at")
            .withColumn("day", epoch_day(col("changed_at")))
        )
        logged = self._logged_near(self.change_log, upserts, upserts, commit_id)
        return materialize(upserts.distinct().join(logged, "change_id", "left_anti"))

    @staticmethod
    def _logged_near(
        log_table: Table, df: DataFrame, template: DataFrame, commit_id: int
    ) -> DataFrame:
        """Read earlier log entries that may match ``df`` on key, within a day. Files for other days are skipped."""
        if not log_table.exists(before=commit_id):
            return template.limit(0)
        first_day, last_day = df.select(F.min("day") - 1, F.max("day") + 1).first()
        return Prefilter.of(df, KEY).near(
            log_table.read(before=commit_id).where(
                col("day").between(first_day, last_day)
            )
        )

    @staticmethod
    def _pair(records: DataFrame, changes: DataFrame) -> DataFrame:
        tolerance = expr("INTERVAL 24 HOURS")
        exploded_changes = changes.withColumn(
            "day", explode(sequence(col("day") - 1, col("day") + 1))
        )
        return (
            skewed_inner_join(records, exploded_changes, [KEY, "day"])
            .where(
                col("changed_at").between(
                    col("fetched_at") - tolerance, col("fetched_at") + tolerance
                )
            )
            .select("page_id", "row_no", "change_id", KEY, "feed_job", "roster_job")
            .withColumn("same_job", col("feed_job") == col("roster_job"))
        )
