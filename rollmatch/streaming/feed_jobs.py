"""Streaming jobs that process raw feed pages against a static roster."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    isnull,
    lit,
)

from rollmatch.frames import filter_not_null, keep_latest_per_key, union_all
from rollmatch.functions.aggregates import percent, total
from rollmatch.functions.dates import hour_start
from rollmatch.operators.overlap import (
    REPORT_COUNTS,
    build_ledger_from_job_counts,
    with_change_rate,
)
from rollmatch.operators.profiles import VALID_JSON, profiles_of_groups
from rollmatch.operators.tallies import is_in_source, is_matched
from rollmatch.schema import BOTH, FEED, FEED_FIELDS, FEED_ONLY, KEY, ROSTER, SIDES
from rollmatch.skew.groups import SkewAwareGroups
from rollmatch.skew.prefilter import Prefilter
from rollmatch.sources.feed import page_records
from rollmatch.sources.tables import Store
from rollmatch.streaming.base import PageStreamJob, read_previous_state
from rollmatch.streaming.digest import BucketedSnapshot
from rollmatch.workspace import materialize


class CurrentFeed(PageStreamJob):
    """Maintain the latest record per feed ID. Late pages are processed but never overwrite a newer record."""

    NEWEST = ("fetched_at", "page_id", "row_no")

    def __init__(self, store: Store):
        super().__init__(store)
        self.output = store.keyed_table("records", ["id"], self.NEWEST)
        self.records_without_id = store.table("records_without_id")

    def apply_pages(self, pages: DataFrame, commit_id: int) -> None:
        records = page_records(pages)
        self.records_without_id.append(records.where(isnull("id")), commit_id)
        self.output.upsert(
            keep_latest_per_key(filter_not_null(records, "id"), ["id"], self.NEWEST),
            commit_id,
        )

    def result(self) -> DataFrame:
        non_id_fields = (field for field in FEED_FIELDS if field != "id")
        return self.output.read().select("id", *non_id_fields, "page_id", "fetched_at")


class RunningReport(PageStreamJob):
    """Maintain the cumulative overlap and job change report. Each batch appends one report row."""

    def __init__(self, store: Store, roster: DataFrame):
        super().__init__(store)
        self.output = store.table("reports")
        self.feed_keys = store.table("feed_keys")
        job_counts = (
            filter_not_null(roster, KEY)
            .groupBy(KEY, "job")
            .agg(count("*").alias("roster_rows"))
        )
        self.roster_jobs = BucketedSnapshot(
            store, "roster_jobs", KEY, job_counts, skewed_like=roster
        )

    def apply_pages(self, pages: DataFrame, commit_id: int) -> None:
        records = filter_not_null(page_records(pages), KEY).select(
            KEY, "job", lit(1).alias("feed_rows")
        )
        prefilter_by_batch_keys = Prefilter.of(records, KEY).near
        job_counts = (
            union_all([records, self.roster_jobs.matching(records)])
            .groupBy(KEY, "job")
            .agg(*(total(f"{side}_rows").alias(f"{side}_rows") for side in SIDES))
        )
        seen_keys = prefilter_by_batch_keys(
            read_previous_state(self.feed_keys, commit_id, records.select(KEY))
        ).withColumn("seen", lit(True))
        ledger = materialize(
            build_ledger_from_job_counts(job_counts)
            .where(is_in_source(FEED))
            .join(seen_keys, KEY, "left")
        )

        is_new = isnull("seen")
        newly_matched = count_if(is_new & (col("presence") == BOTH))
        report_delta = ledger.agg(
            newly_matched.alias("both_keys"),
            count_if(is_new & (col("presence") == FEED_ONLY)).alias("feed_only_keys"),
            (-newly_matched).alias("roster_only_keys"),
            total("same_job_pairs").alias("same_job_pairs"),
        )
        sums = (total(name).alias(name) for name in REPORT_COUNTS)
        report = with_change_rate(
            union_all([self._report_before(commit_id), report_delta]).agg(*sums)
        )
        self._append(
            commit_id,
            (self.feed_keys, ledger.where(is_new).select(KEY)),
            (self.output, report.withColumn("batch", lit(commit_id).cast("bigint"))),
        )

    def result(self) -> DataFrame:
        return self._latest(self.output.read())

    def _report_before(self, commit_id: int) -> DataFrame:
        if self.output.exists(before=commit_id):
            return self._latest(self.output.read(before=commit_id))
        return self.roster_jobs.rows().agg(
            count_distinct(KEY).alias("roster_only_keys")
        )

    @staticmethod
    def _latest(reports: DataFrame) -> DataFrame:
        return reports.orderBy(desc("batch")).limit(1).drop("batch")


class CurrentProfiles(PageStreamJob):
    """Maintain each matched key's distinct posts as JSON arrays. A batch rebuilds only the keys with new posts.

    A profile that exceeds Spark's row size limit fails the stream with an error naming its key; its stored row is kept.
    """

    POST = (KEY, "job", "company")

    def __init__(self, store: Store, roster: DataFrame):
        super().__init__(store)
        self.output = store.keyed_table("profiles", [KEY])
        self.feed_posts = store.table("feed_posts")
        posts = filter_not_null(roster, KEY).select(*self.POST).distinct()
        self.roster_posts = BucketedSnapshot(
            store, "roster_posts", KEY, posts, skewed_like=roster
        )

    def apply_pages(self, pages: DataFrame, commit_id: int) -> None:
        batch_posts = filter_not_null(page_records(pages), KEY).select(*self.POST)
        previous_posts = self._earlier_posts(batch_posts, commit_id)
        new_posts = self.feed_posts.append_and_read(
            self._new_posts(batch_posts, previous_posts), commit_id
        )
        roster = materialize(self.roster_posts.matching(batch_posts))
        posts = union_all(
            [
                _to_side_counts(roster, ROSTER),
                _to_side_counts(previous_posts, FEED),
                _to_side_counts(new_posts, FEED, is_new=True),
            ]
        )
        changed_groups = (
            SkewAwareGroups.of(posts, [KEY])
            # Computing the totals scans the hot-key rows twice, so materialize them first.
            .map_hot(materialize)
            .with_totals(
                feed_total=F.sum("feed_rows"),
                roster_total=F.sum("roster_rows"),
                gains=F.max("is_new"),
            )
            .where(is_matched() & col("gains"))
            .map_hot(materialize)
        )
        self.output.upsert(
            profiles_of_groups(changed_groups, VALID_JSON).rows(), commit_id
        )

    def _earlier_posts(self, batch_posts: DataFrame, commit_id: int) -> DataFrame:
        """Return the posts stored by earlier batches for this batch's keys. Other keys may be included too."""
        previous_posts = read_previous_state(self.feed_posts, commit_id, batch_posts)
        if not self.feed_posts.exists(before=commit_id):
            return previous_posts
        prefilter = Prefilter.of(batch_posts, KEY)
        return (
            previous_posts
            if prefilter.hashes is None
            else materialize(prefilter.near(previous_posts))
        )

    def _new_posts(
        self, batch_posts: DataFrame, previous_posts: DataFrame
    ) -> DataFrame:
        """Return the batch's distinct posts that have not appeared in the feed before."""
        return (
            union_all(
                [
                    batch_posts.withColumn("is_new", lit(True)),
                    previous_posts.withColumn("is_new", lit(False)),
                ]
            )
            .groupBy(*self.POST)
            .agg(bool_and("is_new").alias("is_new"))
            .where("is_new")
            .select(*self.POST)
        )


def _to_side_counts(posts: DataFrame, side: str, is_new: bool = False) -> DataFrame:
    """Add per-side row counts to one side's distinct posts. ``is_new`` flags posts added by the current batch."""
    counts = {f"{name}_rows": lit(int(name == side)) for name in SIDES}
    return posts.withColumns(counts | {"is_new": lit(is_new)})


class HourlyMatchRate(PageStreamJob):
    """Count pages, malformed pages, rows and roster-matched rows per fetch hour. Late pages update their hour."""

    COUNTS = ("n_pages", "bad_pages", "n_rows", "matched_rows")

    def __init__(self, store: Store, roster: DataFrame):
        super().__init__(store)
        self.output = store.keyed_table("hours", ["hour_start"])
        self.roster_keys = BucketedSnapshot(
            store,
            "roster_keys",
            KEY,
            filter_not_null(roster, KEY).select(KEY).distinct(),
        )

    def apply_pages(self, pages: DataFrame, commit_id: int) -> None:
        hour = hour_start(col("fetched_at")).alias("hour_start")
        page_counts = pages.select(
            hour,
            lit(True).alias("in_batch"),
            lit(1).alias("n_pages"),
            isnull("rows").cast("int").alias("bad_pages"),
            array_size("rows").alias("n_rows"),
        )
        records = filter_not_null(page_records(pages), KEY)
        # Pre-aggregate to one row per key and hour so that hot keys do not skew the join.
        key_counts = records.groupBy(hour, KEY).agg(count("*").alias("matched_rows"))
        matched_counts = key_counts.join(
            self.roster_keys.matching(records), KEY, "left_semi"
        ).drop(KEY)
        hourly_counts = (
            union_all(
                [
                    page_counts,
                    matched_counts,
                    read_previous_state(self.output, commit_id, matched_counts),
                ]
            )
            .groupBy("hour_start")
            .agg(
                *(total(name).alias(name) for name in self.COUNTS),
                bool_or("in_batch").alias("in_batch"),
            )
        )
        match_rate = percent(col("matched_rows"), col("n_rows")).alias(
            "matched_percent"
        )
        self.output.upsert(
            hourly_counts.where("in_batch").select(
                "hour_start", *self.COUNTS, match_rate
            ),
            commit_id,
        )
