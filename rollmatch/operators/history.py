"""Roster history, derived from the extract and its change log.

Each change contains the full row. A row's changes apply in order of ``changed_at``, then ``change_id``, regardless of
arrival time or duplicate deliveries. Past snapshots are never rebuilt individually: each change becomes a delta of +1
for the values it sets and -1 for those it replaces, and running sums give the counts at any point in time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    lit,
    max_by,
    sequence,
    stack,
    struct,
    when,
)

from rollmatch.frames import filter_not_null, keep_latest_per_key, union_all
from rollmatch.functions.aggregates import total
from rollmatch.functions.keys import key_status
from rollmatch.schema import ABSENT, KEY, SAME_JOB
from rollmatch.skew.groups import SkewAwareGroups
from rollmatch.skew.hot_keys import find_hot_keys
from rollmatch.skew.prefilter import Prefilter
from rollmatch.skew.timeline import Timeline
from rollmatch.workspace import materialize

CHANGE_ORDER = ("changed_at", "change_id")


def is_delete() -> Column:
    return col("op") == "D"


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each ``row_id``, which determines its final state."""
    return keep_latest_per_key(changes, ["row_id"], CHANGE_ORDER)


def build_row_timelines(
    events: DataFrame, changes: DataFrame, order: Sequence[str]
) -> Timeline:
    """Order each roster row's events. Hot keys are detected from the change log, which is cheaper to scan."""
    return Timeline.of(
        SkewAwareGroups.of(events, ["row_id"], find_hot_keys(changes, ["row_id"])),
        order,
    )


def build_row_versions(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Build SCD Type 2 versions of each row's key, job and company, with ``valid_from`` and ``valid_to``."""
    tracked_cols = (KEY, "job", "company")
    prefilter = Prefilter.of(changes, "row_id")
    initial_states = prefilter.near(roster).select(
        "row_id", struct(*tracked_cols).alias("state")
    )
    events = union_all([_compute_row_states(changes, tracked_cols), initial_states])
    is_present = isnotnull("state")
    intervals = (
        build_row_timelines(events, changes, ["changed_at"])
        .with_previous("previous_state", "state")
        .where(~col("state").eqNullSafe(col("previous_state")))
        .with_next("valid_to", "changed_at")
        .with_running_sums(version_no=is_present.cast("int"))
        .rows()
    )
    versions = intervals.where(is_present).select(
        "row_id",
        col("version_no").cast("int"),
        "state.*",
        col("changed_at").alias("valid_from"),
        "valid_to",
    )
    return union_all(
        [
            versions,
            prefilter.apart(roster).select(
                "row_id", lit(1).alias("version_no"), *tracked_cols
            ),
        ]
    )


def compute_count_deltas(
    roster: DataFrame, changes: DataFrame, *columns: str
) -> DataFrame:
    """Return the row count ``delta`` for each non-null key and ``columns`` at each timestamp ``at``.

    Rows from the extract have a null ``at``. Summing the deltas up to a timestamp gives the counts as of that time.
    """
    tracked_cols = [KEY, *columns]
    timeline = build_row_timelines(
        _compute_row_states(changes, tracked_cols), changes, ["changed_at"]
    )
    intervals = (
        timeline.with_next("until", "changed_at")
        .rows()
        .select("state.*", "changed_at", "until")
    )
    first_changes = changes.groupBy("row_id").agg(F.min("changed_at").alias("until"))
    superseded_rows = (
        Prefilter.of(changes, "row_id").near(roster).join(first_changes, "row_id")
    )
    retractions = superseded_rows.select(
        *tracked_cols, col("until").alias("at"), lit(-1).alias("delta")
    )
    initial_deltas = roster.select(*tracked_cols, lit(1).alias("delta"))
    boundary_deltas = stack(lit(2), "changed_at", lit(1), "until", lit(-1)).alias(
        "at", "delta"
    )
    deltas = filter_not_null(
        union_all(
            [
                intervals.select(*tracked_cols, boundary_deltas),
                retractions,
                initial_deltas,
            ]
        ),
        KEY,
    )
    return deltas.where(isnotnull("at") | (col("delta") > 0))


def compute_daily_overlap(
    feed: DataFrame, roster: DataFrame, changes: DataFrame
) -> DataFrame:
    """Count the keys in both sources or only one at the end of each day in the change log's date range."""
    first_day, last_day = changes.select(
        *(agg_func(col("changed_at").cast("date")) for agg_func in (F.min, F.max))
    ).first()
    first_day, last_day = (lit(day).cast("date") for day in (first_day, last_day))
    events = union_all(
        [
            compute_count_deltas(roster, changes),
            filter_not_null(feed, KEY).select(KEY, lit(True).alias("in_feed")),
        ]
    )
    daily_key_deltas = events.groupBy(
        KEY, coalesce(col("at").cast("date"), first_day).alias("day")
    ).agg(total("delta").alias("delta"), (count("in_feed") > 0).alias("in_feed"))

    # The window is safe from skew: each key has at most one row per day here, regardless of its source row count.
    running_window = Window.partitionBy(KEY).orderBy("day")
    n_rows = F.sum("delta").over(running_window)
    presence_delta = (n_rows > 0).cast("int") - (n_rows - col("delta") > 0).cast("int")
    presence_changes = daily_key_deltas.select(
        "day",
        "in_feed",
        presence_delta.alias("entered"),
        bool_or("in_feed").over(running_window).alias("feed_key"),
    )
    daily_deltas = presence_changes.groupBy("day").agg(
        count_if("in_feed").alias("feed_keys"),
        F.sum("entered").alias("roster_keys"),
        F.sum(when(col("feed_key"), col("entered"))).alias("both_keys"),
    )

    first_day_row = feed.sparkSession.range(0, 1, numPartitions=1).select(
        first_day.alias("day")
    )
    effective_deltas = union_all([daily_deltas, first_day_row]).withColumn(
        "report_date", explode(sequence("day", last_day))
    )
    both_keys = total("both_keys")
    return effective_deltas.groupBy("report_date").agg(
        both_keys.alias("both_keys"),
        (total("feed_keys") - both_keys).alias("feed_only_keys"),
        (total("roster_keys") - both_keys).alias("roster_only_keys"),
    )


def match_as_of_fetch(
    records: DataFrame, roster: DataFrame, changes: DataFrame
) -> DataFrame:
    """For each feed record with a key, count the roster rows matching on key, and on key and job, as of fetch time."""
    fetches = materialize(
        filter_not_null(records, KEY).select(
            "page_id", "row_no", KEY, "job", col("fetched_at").alias("at")
        )
    )
    deltas = Prefilter.of(fetches, KEY).near(
        compute_count_deltas(roster, changes, "job")
    )
    # Deltas have a null page_id, so they sort before fetches with the same timestamp.
    order_cols = ["at", "page_id", "row_no"]
    events = _group_by_key(
        union_all([deltas, fetches.withColumn("delta", lit(0))]),
        fetches,
        roster,
        changes,
    ).map_hot(
        lambda df: df.groupBy(KEY, "job", *order_cols).agg(
            F.sum("delta").alias("delta")
        )
    )
    running_counts = (
        Timeline.of(events, order_cols)
        .with_running_sums(roster_rows=col("delta"))
        .with_running_sums(within=["job"], job_rows=col("delta"))
        .rows()
    )
    same_job_rows = (
        when(isnotnull("job"), col("job_rows")).otherwise(0).alias("same_job_rows")
    )
    return filter_not_null(running_counts, "page_id").select(
        "page_id", "row_no", KEY, "roster_rows", same_job_rows
    )


def find_open_breaks(
    feed: DataFrame, roster: DataFrame, changes: DataFrame
) -> DataFrame:
    """Return the keys on which the sources disagree after all changes, with their ``status`` and its start time.

    The start time, ``since``, is null if the status dates from the extract. ``n_turns`` counts status transitions.
    """
    feed_deltas = filter_not_null(feed, KEY).select(
        KEY, "job", lit(1).alias("feed_delta")
    )
    events = union_all(
        [
            compute_count_deltas(roster, changes, "job").withColumnRenamed(
                "delta", "roster_delta"
            ),
            feed_deltas,
        ]
    )
    delta_sums = [total(name).alias(name) for name in ("feed_delta", "roster_delta")]
    shared_delta = total(when(col("job_in_feed"), col("roster_delta"))).alias(
        "shared_delta"
    )
    deltas_by_timestamp = (
        _group_by_key(events, feed, roster, changes)
        .map_ordinary(lambda df: df.repartition(KEY))
        .map_hot(lambda df: materialize(df.groupBy(KEY, "job", "at").agg(*delta_sums)))
        .with_totals(
            within=["job"],
            job_in_feed=bool_or(isnotnull("job") & (col("feed_delta") > 0)),
        )
        .map(lambda df: df.groupBy(KEY, "at").agg(*delta_sums, shared_delta))
    )
    count_cols = ("feed", "roster", "shared")
    timeline = Timeline.of(deltas_by_timestamp, ["at"]).with_running_sums(
        **{name: col(f"{name}_delta") for name in count_cols}
    )
    status_after = key_status(*(col(name) > 0 for name in count_cols))
    status_before = key_status(
        *(col(name) > col(f"{name}_delta") for name in count_cols)
    )

    def get_latest_status(transitions: DataFrame) -> DataFrame:
        status = max_by(status_after, struct("at")).alias("status")
        return transitions.groupBy(KEY).agg(
            status, F.max("at").alias("since"), count("at").alias("n_turns")
        )

    return (
        timeline.groups.where(status_after != status_before)
        .map(get_latest_status)
        .rows()
        .where(~col("status").isin(SAME_JOB, ABSENT))
    )


def _group_by_key(events: DataFrame, *sources: DataFrame) -> SkewAwareGroups:
    """Group events by key. Hot keys are detected from the events' source tables, which are cheaper to scan."""
    return SkewAwareGroups.of(
        events, [KEY], find_hot_keys(union_all(df.select(KEY) for df in sources), [KEY])
    )


def _compute_row_states(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return each row's ``state`` after each change timestamp: a struct of ``columns``, or null if deleted."""
    states = changes.select(
        "row_id", *CHANGE_ORDER, when(~is_delete(), struct(*columns)).alias("state")
    )
    return keep_latest_per_key(states, ["row_id", "changed_at"], ["change_id"]).drop(
        "change_id"
    )
