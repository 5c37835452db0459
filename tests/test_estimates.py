"""Check that sketch and sample estimates stay within their documented error bounds."""

import math
from collections import Counter, defaultdict
from pathlib import Path

from pyspark.sql.functions import col, md5, when

from rollmatch.operators import sketches
from rollmatch.operators.overlap import build_key_ledger
from rollmatch.plans import estimates
from rollmatch.schema import PRESENCES
from rollmatch.sources.dataset import read_sources
from rollmatch.sources.tables import Table
from tests.helpers import to_multiset, read_rows

TABLES = ("feed_people", "roster")


def count_keys(data_dir):
    return [
        Counter(
            row["emd5"] for row in read_rows(data_dir, name) if row["emd5"] is not None
        )
        for name in TABLES
    ]


def make_hashed_keys(spark, start, end):
    return spark.range(start, end, numPartitions=12).select(
        md5(col("id").cast("string")).alias("emd5")
    )


def get_table_size_bytes(table):
    return sum(
        path.stat().st_size for path in Path(table.path).rglob("*") if path.is_file()
    )


def assert_overlap_is_close(actual, n_feed, n_roster, n_both):
    n_either = n_feed + n_roster - n_both
    expected = dict(
        feed=n_feed,
        roster=n_roster,
        either=n_either,
        both=n_both,
        feed_only=n_feed - n_both,
        roster_only=n_roster - n_both,
    )
    actual = dict(actual.collect())
    assert actual.keys() == expected.keys()
    for measure, count in expected.items():
        assert abs(actual[measure] - count) <= 0.03 * (
            n_either if measure in PRESENCES else count
        )


def test_approx_overlap_counts(spark, data_dir):
    feed_counts, roster_counts = count_keys(data_dir)
    overlap_df = estimates.approx_overlap_counts(spark, data_dir)
    assert_overlap_is_close(
        overlap_df,
        len(feed_counts),
        len(roster_counts),
        len(feed_counts & roster_counts),
    )


def test_compact_sketches_estimate_overlap_of_a_million_keys(spark, tmp_path):
    feed_sketch = Table(spark, f"{tmp_path}/feed").replace(
        sketches.key_sketch(make_hashed_keys(spark, 0, 600_000))
    )
    roster_sketch = Table(spark, f"{tmp_path}/roster").replace(
        sketches.key_sketch(make_hashed_keys(spark, 300_000, 1_000_000))
    )
    assert (
        max(get_table_size_bytes(feed_sketch), get_table_size_bytes(roster_sketch))
        < 1_000_000
    )
    assert_overlap_is_close(
        sketches.estimate_overlap(feed_sketch.read(), roster_sketch.read()),
        600_000,
        700_000,
        300_000,
    )


def test_approx_people_per_company(spark, data_dir):
    keys_by_company = defaultdict(lambda: (set(), set()))
    for side, name in enumerate(TABLES):
        for row in read_rows(data_dir, name):
            if row["emd5"] is not None and row["company"] is not None:
                keys_by_company[row["company"]][side].add(row["emd5"])
    actual = estimates.approx_people_per_company(spark, data_dir).collect()
    assert sorted(row.company for row in actual) == sorted(keys_by_company)
    for company, *approx_counts in actual:
        feed_keys, roster_keys = keys_by_company[company]
        for estimate, exact_keys in zip(
            approx_counts,
            (feed_keys, roster_keys, feed_keys | roster_keys),
            strict=True,
        ):
            assert abs(estimate - len(exact_keys)) <= 0.05 * len(exact_keys)


def test_key_screen_has_no_false_negatives(spark, data_dir):
    feed_counts, roster_counts = count_keys(data_dir)
    actual = estimates.approx_key_screen(spark, data_dir).collect()
    assert to_multiset(row[:2] for row in actual) == to_multiset(feed_counts.items())
    flagged_keys = {row.emd5 for row in actual if row.maybe_in_roster}
    assert feed_counts.keys() & roster_counts.keys() <= flagged_keys
    assert (
        len(flagged_keys - roster_counts.keys())
        <= 0.02 * len(feed_counts.keys() - roster_counts.keys()) + 1
    )


def test_bloom_filter_is_compact_with_low_false_positive_rate(spark, tmp_path):
    bloom_table = Table(spark, str(tmp_path)).replace(
        sketches.build_bloom_filter(make_hashed_keys(spark, 0, 300_000))
    )
    assert get_table_size_bytes(bloom_table) < 3 * 300_000
    flagged_df = sketches.probe_bloom_filter(
        make_hashed_keys(spark, 250_000, 400_000), bloom_table.read()
    ).where("maybe_in_roster")
    assert 50_000 <= flagged_df.count() < 50_500


def test_approx_heavy_keys(spark, data_dir):
    actual = estimates.approx_heavy_keys(spark, data_dir).collect()
    for side, counts in zip(("feed", "roster"), count_keys(data_dir), strict=True):
        reported = {row.emd5: row.estimated_rows for row in actual if row.side == side}
        assert {
            key for key, count in counts.items() if count >= 0.005 * counts.total()
        } <= reported.keys()
        for key, estimate in reported.items():
            assert counts[key] >= 0.004 * counts.total()
            assert abs(estimate - counts[key]) <= 0.001 * counts.total()


def test_heavy_hitters_at_threshold_among_many_rare_keys(spark):
    bucket = col("id") % 10_000
    key = (
        when(bucket < 3300, "")
        .when(bucket < 3350, "just in")
        .when(bucket < 3389, "just out")
    )
    keys_df = spark.range(0, 1_000_000, numPartitions=7).select(
        key.otherwise(col("id").cast("string")).alias("emd5")
    )
    actual = {
        row.emd5: row.estimated_rows
        for row in sketches.find_heavy_hitters(keys_df, keys_df.limit(0)).collect()
    }
    assert actual.keys() == {"", "just in"}
    assert abs(actual[""] - 330_000) <= 500
    assert abs(actual["just in"] - 5_000) <= 500


def test_key_sample_is_proportional_subset_of_ledger(spark, data_dir):
    ledger = build_key_ledger(*read_sources(spark, data_dir)).collect()
    sample = estimates.sampled_reconciliation(spark, data_dir).collect()
    assert to_multiset(sample) <= to_multiset(ledger)
    for presence in PRESENCES:
        n_keys, n_sampled = (
            sum(row.presence == presence for row in rows) for rows in (ledger, sample)
        )
        assert abs(n_sampled - n_keys / 10) <= 1.5 * math.sqrt(n_keys) + 2
