"""Streams give the batch answer when their input comes shuffled, in many batches, and through stops."""

import random
import re
from itertools import count

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rollmatch import files
from rollmatch.plans import streams
from rollmatch.skew.prefilter import Prefilter
from rollmatch.sources import tables
from rollmatch.sources.dataset import read_table, stream_table
from rollmatch.sources.tables import Store
from rollmatch.streaming.change_jobs import FeedChangePairs, RosterPresence
from rollmatch.streaming.feed_jobs import (
    CurrentFeed,
    CurrentProfiles,
    HourlyMatchRate,
    RunningReport,
)
from tests.awkward import UNREADABLE_PAYLOADS
from tests.helpers import (
    make_arrow_table,
    assert_matches_sql,
    to_multiset,
    frame,
    page,
    people,
    read_rows,
    settings,
)

# For each job: its fixed tables, its streams, and the SQL of its result.
JOBS = {
    CurrentFeed: ([], ["feed_pages"], streams.CURRENT_FEED_SQL),
    RunningReport: (["roster"], ["feed_pages"], streams.PAGES_REPORT_SQL),
    CurrentProfiles: (["roster"], ["feed_pages"], streams.DISTINCT_PROFILES_SQL),
    HourlyMatchRate: (["roster"], ["feed_pages"], streams.HOURLY_MATCH_RATE_SQL),
    RosterPresence: (
        ["feed_people", "roster"],
        ["roster_changes"],
        streams.AFFECTED_PRESENCE_SQL,
    ),
    FeedChangePairs: (
        [],
        ["feed_pages", "roster_changes"],
        streams.FEED_CHANGE_PAIRS_SQL,
    ),
}
N_BATCHES = 4


def write_batch_file(folder, name, number, rows):
    (folder / f"{name}.parquet").mkdir(exist_ok=True)
    pq.write_table(
        make_arrow_table(name, rows), folder / f"{name}.parquet" / f"{number}.parquet"
    )


@pytest.mark.parametrize("job_type", JOBS, ids=lambda job_type: job_type.__name__)
def test_result_survives_batching_and_stops(
    spark, awkward_dir, tmp_path, monkeypatch, job_type
):
    fixed, streamed, sql = JOBS[job_type]
    monkeypatch.setattr(tables, "COMPACTION_FAN_IN", 2)
    arrivals = {name: read_rows(awkward_dir, name) for name in streamed}
    for rows in arrivals.values():
        random.Random(5).shuffle(rows)

    def restart():
        job = job_type(
            Store(spark, f"{tmp_path}/job"),
            *(read_table(spark, awkward_dir, name) for name in fixed),
        )
        inputs = [
            stream_table(spark, str(tmp_path), name, max_batch_bytes=1)
            for name in streamed
        ]
        job.catch_up(job.interleave(*inputs) if len(inputs) > 1 else inputs[0])
        return job

    publish = files.publish_text
    apply = job_type.apply
    commits = count()

    def stop_between_two_tables(session, path, text):
        if "-00000002-" in path and next(commits) == 1:
            raise InterruptedError
        publish(session, path, text)

    def stop_before_the_checkpoint(job, batch, commit):
        apply(job, batch, commit)
        if commit == 3:
            raise InterruptedError

    for number in range(N_BATCHES):
        for name, rows in arrivals.items():
            write_batch_file(tmp_path, name, number, rows[number::N_BATCHES])
    for stop in (
        (files, "publish_text", stop_between_two_tables),
        (job_type, "apply", stop_before_the_checkpoint),
    ):
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="InterruptedError"
        ):
            patch.setattr(*stop)
            restart()
    job = restart()

    assert_matches_sql(job.result(), sql, awkward_dir)
    if "feed_pages" in streamed:
        assert to_multiset(job.quarantine.read().select("payload")) == to_multiset(
            (text,) for text in UNREADABLE_PAYLOADS
        )


def check_bucket_scans_shuffled(plan):
    """For each scan of buckets in a plan, whether it reaches a shuffle before a join has narrowed it."""
    above = []
    for line in plan.splitlines():
        step = line.lstrip(" :+-*")
        above = [
            (depth, name) for depth, name in above if depth < len(line) - len(step)
        ]
        if "FileScan" in step and ".rollmatch_" in step:
            moves = [name for _, name in above if re.match(r"\w*(Exchange|Join)", name)]
            yield "Exchange" in moves[-1]
        above.append((len(line) - len(step), step))


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize(
    "job_type", [RunningReport, CurrentProfiles, HourlyMatchRate, RosterPresence]
)
def test_a_batch_does_not_shuffle_the_roster(
    spark, small_sample_dir, stored_plans, job_type
):
    fixed, (streamed,), _ = JOBS[job_type]
    job = job_type(
        Store(spark), *(read_table(spark, small_sample_dir, name) for name in fixed)
    )
    batch = read_table(spark, small_sample_dir, streamed)
    job.apply(batch.limit(0), 0)
    stored_plans.clear()
    with settings(spark, {"spark.sql.shuffle.partitions": 7}):
        job.apply(batch, 1)
    assert {
        shuffled
        for plan in stored_plans
        for shuffled in check_bucket_scans_shuffled(plan)
    } == {False}
    assert not [plan for plan in stored_plans if "/roster.parquet" in plan]


def test_first_profiles_need_no_prefilter_and_no_regrouping_of_the_roster(
    spark, small_sample_dir, stored_plans, monkeypatch
):
    job = CurrentProfiles(Store(spark), read_table(spark, small_sample_dir, "roster"))
    monkeypatch.setattr(
        Prefilter,
        "of",
        lambda *_: pytest.fail("the batch was counted to filter an empty state"),
    )
    job.apply(read_table(spark, small_sample_dir, "feed_pages"), 1)
    (lookup,) = (plan for plan in stored_plans if ".rollmatch_" in plan)
    assert not re.search(r"hashpartitioning\(emd5#\d+, job", lookup)


@pytest.mark.parametrize("variant", [None, "no_broadcasts", "eager_splitting"])
def test_odd_and_repeated_posts_are_stored_once_and_rebuild_only_their_keys(
    spark, request, variant
):
    if variant:
        request.getfixturevalue(variant)
    known = [
        ("a", "J", "X"),
        ("a", "J", "X"),
        ("b", None, "X"),
        ("", "J", None),
        (None, "J", "X"),
        ("c", "J", "X"),
    ]
    job = CurrentProfiles(
        Store(spark), frame(spark, "roster", people(*known, *[("a", "K", None)] * 4))
    )

    def rebuilt_by(commit, *posts):
        job.apply(frame(spark, "feed_pages", [page(commit, people(*posts))]), commit)
        return sorted(
            row.emd5
            for row in spark.read.parquet(job.output.commits.live()[0].path).collect()
        )

    first = [
        ("a", "J", "X"),
        ("a", None, None),
        ("b", None, None),
        ("", "", ""),
        ("z", "J", "X"),
    ]
    second = [("a", "I", "Y"), ("c", None, "X")]
    assert rebuilt_by(1, *first, *first, (None, "J", "X")) == ["", "a", "b"]
    assert rebuilt_by(2, *first, *second) == ["a", "c"]
    assert rebuilt_by(3, *second) == rebuilt_by(4) == []
    assert to_multiset(job.feed_posts.read()) == to_multiset(first + second)
    post = '[{"J":"X"}]'
    expected = [
        ("a", '[{"I":"Y"},{"J":"X"}]', post),
        ("b", "[]", "[]"),
        ("", '[{"":""}]', "[]"),
        ("c", "[]", post),
    ]
    assert to_multiset(job.result()) == to_multiset(expected)


def test_report_exists_before_any_page_and_follows_the_pages(spark, tmp_path):
    (tmp_path / "feed_pages.parquet").mkdir()
    roster = frame(spark, "roster", people(("a", "Cook", "X"), ("b", "Cook", "X")))
    job = RunningReport(Store(spark, f"{tmp_path}/job"), roster)
    pages = stream_table(spark, str(tmp_path), "feed_pages")
    assert to_multiset(job.catch_up(pages)) == to_multiset([(0, 0, 2, 0, None)])
    write_batch_file(
        tmp_path,
        "feed_pages",
        0,
        [page(1, [{"emd5": "a", "job": "Cook"}, {"emd5": "c"}])],
    )
    assert to_multiset(job.catch_up(pages)) == to_multiset([(1, 1, 1, 1, 0.0)])


def test_ids_that_are_equal_only_as_numbers_stay_apart(spark, tmp_path):
    write_batch_file(
        tmp_path, "feed_pages", 0, [page(1, '{"rows":[{"id":1.10},{"id":1.1}]}')]
    )
    assert to_multiset(
        streams.stream_feed_upsert(spark, str(tmp_path)).select("id")
    ) == to_multiset([("1.10",), ("1.1",)])


def test_running_job_keeps_the_newer_record_and_sets_aside_those_without_id(
    spark, tmp_path
):
    write_batch_file(
        tmp_path,
        "feed_pages",
        0,
        [page(1, [{"id": 17, "job": "new"}, {"job": "nobody"}], hours=5)],
    )
    job = CurrentFeed(Store(spark, f"{tmp_path}/job"))
    query = job.start(
        stream_table(spark, str(tmp_path), "feed_pages"), every="100 milliseconds"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    write_batch_file(
        tmp_path, "feed_pages", 1, [page(2, [{"id": "17", "job": "old"}], hours=1)]
    )
    current = job.catch_up(stream_table(spark, str(tmp_path), "feed_pages"))
    assert to_multiset(current.select("id", "job")) == to_multiset([("17", "new")])
    assert to_multiset(job.records_without_id.read().select("job")) == to_multiset(
        [("nobody",)]
    )
