"""End-to-end tests for the reconciliation job and its CLI, using small example datasets."""

import json
import logging
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from rollmatch.cli import main
from rollmatch.job import PREVIEW_WIDTH, Source, _preview_same_job_pairs, reconcile
from rollmatch.operators.tallies import count_by_key
from rollmatch.plans import find_jobs
from rollmatch.schema import PERSON_FIELDS
from rollmatch.sources.tables import Table
from tests.helpers import to_multiset, frame, page, people, write_tables

FEED = people(("1", "Cook", "X Ltd"), ("1", "Baker", "Y Inc"), ("2", "Cook", "X Ltd"))
ROSTER = people(("1", "Clerk", "Z Plc"), ("3", "Cook", "X Ltd"))


@pytest.fixture
def run(spark, tmp_path):
    def run_job(feed, roster, **options):
        return reconcile(
            spark,
            Source(lambda: frame(spark, "feed_people", feed), f"{tmp_path}/feed"),
            Source(lambda: frame(spark, "roster", roster), f"{tmp_path}/roster"),
            str(tmp_path),
            **options,
        )

    return run_job


def test_duplicate_keys_can_make_percentage_negative(run):
    feed = people(
        ("1", "J", "C1"),
        ("1", "J", "C2"),
        ("2", "J", "C"),
        (None, "J", "C"),
        ("5", None, "C"),
    )
    roster = people(
        ("1", "J", "D1"),
        ("1", "J", "D2"),
        ("3", "J", "D"),
        (None, "J", "D"),
        ("5", None, "D"),
    )
    result = run(feed, roster)
    assert to_multiset(result.report) == to_multiset([(2, 1, 1, 4, -100.0)])
    assert ("5", "[]", "[]") in to_multiset(result.profiles)
    assert len(result.same_job_preview) == 4


def test_percentage_is_null_when_no_keys_match(run):
    result = run(people(("a", "J", "C")), people(("A", "J", "C"), ("a ", "J", "C")))
    assert to_multiset(result.report) == to_multiset([(0, 1, 2, 0, None)])
    assert not result.profile_preview


def test_logs_report_and_twenty_row_previews(run, caplog):
    rows = people(*((str(i), "Cook", "X") for i in range(30)))
    with caplog.at_level(logging.INFO, "rollmatch"):
        result = run(rows, rows)
    assert len(result.same_job_preview) == len(result.profile_preview) == 20
    assert "'both_keys': 30" in caplog.text
    assert caplog.text.count("roster_json") == caplog.text.count("feed_company") == 20


EDGE_CASE_POSITIONS = [
    (None, "J", "C"),
    ("a", None, "C"),
    ("", "", None),
    ("b", "J", None),
    ("b", "J", None),
    (None, "a", "C"),
]
LONG_POSITIONS = [("a", "x" * PREVIEW_WIDTH + suffix, suffix) for suffix in "123"]


@pytest.mark.parametrize(
    "feed_posts, roster_posts",
    [
        pytest.param([], EDGE_CASE_POSITIONS, id="empty"),
        pytest.param(EDGE_CASE_POSITIONS, EDGE_CASE_POSITIONS, id="nulls and copies"),
        pytest.param(
            LONG_POSITIONS[:2], LONG_POSITIONS, id="titles that differ beyond the cut"
        ),
        pytest.param([("a", "J", "C")] * 300, [("a", "J", "D")], id="many in the feed"),
        pytest.param(
            [("a", "J", "C")], [("a", "J", "D")] * 300, id="many in the roster"
        ),
    ],
)
def test_same_job_preview_returns_up_to_twenty_matching_pairs(
    run, feed_posts, roster_posts
):
    def truncate_fields(row):
        return [row[name] and row[name][:PREVIEW_WIDTH] for name in PERSON_FIELDS]

    def is_same_job(left, right):
        return all(
            left[name] is not None and left[name] == right[name]
            for name in ("emd5", "job")
        )

    feed = [row | {"name": f"feed {row['row_id']}"} for row in people(*feed_posts)]
    roster = [
        row | {"name": f"roster {row['row_id']}"} for row in people(*roster_posts)
    ]
    pairs = to_multiset(
        truncate_fields(left) + truncate_fields(right)
        for left in roster
        for right in feed
        if is_same_job(left, right)
    )
    preview = run(feed, roster).same_job_preview
    assert to_multiset(preview) <= pairs
    assert len(preview) == min(20, pairs.total())
    assert all(
        list(row.asDict())
        == [*PERSON_FIELDS, *(f"feed_{name}" for name in PERSON_FIELDS)]
        for row in preview
    )


def test_same_job_preview_avoids_full_scan(spark):
    def make_source_df(key):
        attribute_cols = (lit(name).alias(name) for name in ("name", "job", "company"))
        return spark.range(0, 2000, numPartitions=4).select(
            key.cast("string").alias("emd5"), *attribute_cols
        )

    full_df = make_source_df(col("id"))
    guarded_df = make_source_df(
        when(col("id") < 1000, col("id")).otherwise(raise_error("read too far"))
    )
    assert (
        to_multiset(
            _preview_same_job_pairs(
                guarded_df, guarded_df, count_by_key(full_df, full_df, "job")
            )
        ).total()
        == 20
    )


def test_csv_export_replaces_previous_and_partial_output(spark, run, tmp_path):
    run(ROSTER, ROSTER)
    stale_staging_dir = tmp_path / "profiles_csv" / "_staged" / "0123456789ab"
    (stale_staging_dir / "_temporary").mkdir(parents=True)
    (stale_staging_dir / "part-left-over.csv").write_text("9,[],[")
    (tmp_path / "notes.txt").write_text("mine")
    result = run(FEED[1:], ROSTER, single_file=True)
    export_dir = Path(result.export.folder())
    (csv_file,) = export_dir.glob("*.csv")
    assert (
        csv_file.read_text()
        == r'1,"[{\"Baker\":\"Y Inc\"}]","[{\"Clerk\":\"Z Plc\"}]"' + "\n"
    )
    assert result.profiles.count() == 1
    for stable_path in ("profiles_csv/current", "profiles_csv/*"):
        assert to_multiset(
            spark.read.csv(f"{tmp_path}/{stable_path}").select("_c0")
        ) == to_multiset([("1",)])
    assert not (export_dir / "_temporary").exists()
    assert (tmp_path / "notes.txt").exists()


def test_snapshots_cache_full_sources_until_refreshed(run):
    def get_key_counts(result):
        return result.report.first()[:3]

    assert sum(get_key_counts(run(FEED, ROSTER, cache=True, limit=1))) <= 2
    assert get_key_counts(run([], [], cache=True)) == (1, 1, 1)
    assert get_key_counts(run(FEED, [])) == (0, 2, 0)
    assert get_key_counts(run([], ROSTER, cache=True, refresh=True)) == (0, 0, 2)


def test_cli_runs_jobs_on_data_directory(spark, tmp_path, capsys):
    data_dir = write_tables(
        tmp_path, feed_people=FEED, roster=ROSTER, feed_pages=[page(1, FEED)]
    )
    main(f"run reconcile_metrics {data_dir} --output {data_dir}/metrics".split())
    main(
        f"reconcile --feed-pages {data_dir}/feed_pages.parquet --roster {data_dir}/roster.parquet --output {data_dir}/out".split()
    )
    assert to_multiset(spark.read.parquet(f"{data_dir}/metrics")) == to_multiset(
        Table(spark, f"{data_dir}/out/report").read()
    )
    main(["jobs"])
    assert "presence_counts: Control totals" in capsys.readouterr().out


def test_snapshot_views_are_queryable_and_reflect_refresh(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, feed_people=FEED, roster=ROSTER, feed_pages=[page(1, [])]
    )
    command = f"reconcile --feed-pages {data_dir}/feed_pages.parquet --output {data_dir}/o`ut --cache --publish-in default"
    try:
        for table, rows in (("roster", ROSTER), ("feed_people", FEED)):
            main(f"{command} --roster {data_dir}/{table}.parquet --refresh".split())
            assert to_multiset(
                spark.newSession().sql("SELECT job FROM roster_snapshot")
            ) == to_multiset([row["job"]] for row in rows)
        assert spark.table("feed_snapshot").isEmpty()
    finally:
        for name in ("feed_snapshot", "roster_snapshot"):
            spark.sql(f"DROP VIEW IF EXISTS {name}")
    assert Table(spark, f"{data_dir}/o`ut/roster_snapshot").read().count() == len(FEED)


def test_readme_lists_every_job():
    readme = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
    assert not [name for name in find_jobs() if f"`{name}`" not in readme]
