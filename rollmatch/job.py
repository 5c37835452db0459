"""End-to-end reconciliation job: read both sources, report their overlap, and export the profiles."""

import logging
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import chain, islice, product
from operator import itemgetter

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, xxhash64

from rollmatch.frames import prefix_columns
from rollmatch.operators.overlap import build_report_from_groups, filter_shared_jobs
from rollmatch.operators.profiles import (
    PAIR_TOKENS,
    Profiles,
    Style,
    has_many_pairs,
    profiles_of_groups,
)
from rollmatch.operators.tallies import is_matched, count_with_key_totals, pool
from rollmatch.schema import FEED_PREFIX, KEY, PERSON_FIELDS
from rollmatch.skew.groups import SkewAwareGroups
from rollmatch.sources.profile_csv import ProfileExport
from rollmatch.sources.snapshots import publish_snapshot, snapshot
from rollmatch.sources.tables import Store
from rollmatch.workspace import materialize, run_concurrently, short_lived_steps

PREVIEW_ROWS = 20
PREVIEW_WIDTH = 200

PREVIEW_OVERFETCH = 10
"""Overfetch factor for preview candidates, so that the scan for matching rows can stop early."""

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Source:
    """One input of the reconciliation. Requires the columns ``emd5``, ``name``, ``job`` and ``company``.

    ``load`` reads the underlying source and is called only if no snapshot is used. With caching enabled,
    ``snapshot_path`` is where the snapshot is stored and ``snapshot_name`` is the name it is registered under
    in the catalog.
    """

    load: Callable[[], DataFrame] | None = None
    snapshot_path: str | None = None
    snapshot_name: str | None = None

    def open(
        self,
        spark: SparkSession,
        cache: bool = False,
        limit: int = 0,
        refresh: bool = False,
    ) -> DataFrame:
        """Read up to ``limit`` rows of the source, or all if it is 0. A snapshot always contains the full source."""
        if cache and self.snapshot_path:
            df = snapshot(spark, self.snapshot_path, self.load, refresh)
            if self.snapshot_name:
                publish_snapshot(spark, self.snapshot_path, self.snapshot_name)
        elif self.load and not cache:
            df = self.load()
        else:
            raise ValueError(
                "A source needs a snapshot path to be cached, and a way to load it to be read directly"
            )
        df = df.select(*PERSON_FIELDS)
        # limit() is non-deterministic, so materialize the result to give every action the same rows.
        return materialize(df.limit(limit)) if limit else df


@dataclass(frozen=True)
class ReconciliationResult:
    """The outputs of a run: the stored single-row report, the profile export, and short previews for display."""

    report: DataFrame
    export: ProfileExport
    same_job_preview: list[Row]
    profile_preview: list[Row]

    @property
    def profiles(self) -> DataFrame:
        """The profiles as read back from the CSV."""
        return self.export.read()


def reconcile(
    spark: SparkSession,
    feed: Source,
    roster: Source,
    output: str,
    *,
    cache: bool = False,
    limit: int = 0,
    refresh: bool = False,
    single_file: bool = False,
    style: Style = PAIR_TOKENS,
) -> ReconciliationResult:
    """Match the sources on their key, and overwrite the report and the profile CSV under ``output``.

    :param cache: read from the source snapshots, creating any that are missing
    :param limit: maximum number of rows to match from each source; 0 for no limit
    :param refresh: with ``cache``, rebuild the snapshots
    :param single_file: write the CSV as one file instead of one per task
    :param style: how posts are serialized in the profiles
    """
    with short_lived_steps(spark):
        source_dfs = run_concurrently(
            spark,
            *(
                partial(source.open, spark, cache, limit, refresh)
                for source in (feed, roster)
            ),
        )
        result = _reconcile_sources(
            *source_dfs, Store(spark, output), style, single_file
        )
    _log_result(result)
    return result


def _reconcile_sources(
    feed: DataFrame, roster: DataFrame, store: Store, style: Style, single_file: bool
) -> ReconciliationResult:
    groups = count_with_key_totals(
        pool(feed, roster, KEY, "job", "company"), "job", "company"
    )
    groups = groups.map_ordinary(_clear_unmatched_posts)
    export = ProfileExport(store.spark, store.path)

    def export_profiles(matched_groups: SkewAwareGroups) -> list[Row]:
        profiles = profiles_of_groups(matched_groups, style)
        return run_concurrently(
            store.spark,
            lambda: _preview_profiles(profiles),
            lambda: export.replace(profiles, single_file),
        )[0]

    # This is the run's only shuffle of the sources. The report, the profiles and the previews all reuse it.
    with groups.computed(apart=has_many_pairs(style)) as cached_groups:
        # Without hot keys every group is cached, so counting from the cache needs no additional shuffle.
        report_groups = groups if groups.hot is None else cached_groups
        report, same_job_preview, profile_preview = run_concurrently(
            store.spark,
            lambda: store.save("report", build_report_from_groups(report_groups)),
            lambda: _preview_same_job_pairs(
                feed, roster, filter_shared_jobs(report_groups)
            ),
            lambda: export_profiles(cached_groups.where(is_matched())),
        )
    return ReconciliationResult(report, export, same_job_preview, profile_preview)


def _preview_profiles(profiles: Profiles) -> list[Row]:
    """Collect preview rows, recomputing the expensive profiles only if the cheap ones do not fill the preview."""
    rows = chain.from_iterable(
        _truncate_cells(tier_df).take(PREVIEW_ROWS)
        for tier_df in profiles.cheapest_first()
    )
    return list(islice(rows, PREVIEW_ROWS))


def _clear_unmatched_posts(rows: DataFrame) -> DataFrame:
    """Null out ``job`` and ``company`` for unmatched keys to save cache space, as those rows are only counted."""
    return rows.withColumns(
        {name: when(is_matched(), col(name)) for name in ("job", "company")}
    )


def _preview_same_job_pairs(
    feed: DataFrame, roster: DataFrame, shared_jobs: DataFrame
) -> list[Row]:
    """Collect a preview of matched pairs for ``shared_jobs``, scanning each source only until enough rows are found.

    Every row of a shared job has a match in the other source, so the preview is short only if no more pairs exist.
    """
    n_feed_rows = PREVIEW_OVERFETCH * PREVIEW_ROWS
    candidates = (
        _with_job_hash(shared_jobs)
        .select("job_hash")
        .take(PREVIEW_OVERFETCH * n_feed_rows)
    )
    feed_rows = _take_rows_for_jobs(feed, candidates, n_feed_rows)
    roster_rows = _take_rows_for_jobs(roster, feed_rows, PREVIEW_ROWS)

    make_pair_row = Row(*roster.columns, *prefix_columns(feed, FEED_PREFIX).columns)
    get_join_key = itemgetter("job_hash", KEY, "job")
    get_fields = itemgetter(*PERSON_FIELDS)
    pairs = (
        (left, right)
        for left, right in product(roster_rows, feed_rows)
        if get_join_key(left) == get_join_key(right)
    )
    return [
        make_pair_row(*get_fields(left), *get_fields(right))
        for left, right in islice(pairs, PREVIEW_ROWS)
    ]


def _take_rows_for_jobs(
    source_df: DataFrame, job_rows: list[Row], max_rows: int
) -> list[Row]:
    """Collect up to ``max_rows`` rows whose ``job_hash`` appears in ``job_rows``, with long values truncated."""
    if not job_rows:
        return []
    # Build a SQL IN list, as Column.isin would make one Py4J call per value.
    hashes = ", ".join(str(row.job_hash) for row in job_rows)
    return _truncate_cells(
        _with_job_hash(source_df).where(f"job_hash IN ({hashes})")
    ).take(max_rows)


def _with_job_hash(rows: DataFrame) -> DataFrame:
    """Add ``job_hash`` as a surrogate for the key and job, whose values may be too long to collect to the driver."""
    return rows.withColumn("job_hash", xxhash64(KEY, "job"))


def _truncate_cells(rows: DataFrame) -> DataFrame:
    """Truncate long values, as ``show()`` does. For display only."""
    return rows.select(
        *(F.left(name, lit(PREVIEW_WIDTH)).alias(name) for name in rows.columns)
    )


def _log_result(result: ReconciliationResult) -> None:
    if not log.isEnabledFor(logging.INFO):
        return
    log.info("Report: %s", result.report.first().asDict())
    log.info(
        "Pairs with the same job:\n%s", "\n".join(map(str, result.same_job_preview))
    )
    log.info(
        "Profiles, exported to %s:\n%s",
        result.export.folder(),
        "\n".join(map(str, result.profile_preview)),
    )
