"""Check that skew-aware joins and windows match native Spark results and spread hot keys across partitions."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lag,
    lead,
    lit,
    nullif,
    row_number,
    spark_partition_id,
    when,
)

from rollmatch.skew import joins, prefilter
from rollmatch.skew.groups import SkewAwareGroups, with_group_totals
from rollmatch.skew.prefilter import Prefilter
from rollmatch.skew.timeline import Timeline
from tests.helpers import to_multiset, frame, explain_plan, settings

pytestmark = pytest.mark.usefixtures("no_broadcasts")


@pytest.fixture
def sides(spark, eager_splitting):
    """Return join inputs with one-sided, two-sided and unmatched hot keys, plus duplicate rows and null keys."""
    left_keys = (
        ["both"] * 40
        + ["left"] * 50
        + ["only left"] * 40
        + [None] * 40
        + ["right", "a", "a", "b", ""]
    )
    right_keys = (
        ["both"] * 30
        + ["right"] * 50
        + ["only right"] * 40
        + [None] * 3
        + ["left", "left", "a", "c", ""]
    )
    return (
        frame(
            spark,
            "k string, x bigint",
            [(key, n // 2) for n, key in enumerate(left_keys)],
        ),
        frame(
            spark,
            "k string, y bigint",
            [(key, n // 3) for n, key in enumerate(right_keys)],
        ),
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_join_matches_native_join(sides, how):
    left_df, right_df = sides
    assert to_multiset(joins.lookup_join(left_df, right_df, ["k"], how)) == to_multiset(
        left_df.join(right_df, "k", how)
    )


def test_lookup_join_rejects_join_types_that_duplicate_lookup_rows(sides):
    with pytest.raises(ValueError, match="full"):
        joins.lookup_join(*sides, ["k"], "full")


def test_skewed_inner_join_matches_native_join(sides):
    left_df, right_df = sides
    assert to_multiset(
        joins.skewed_inner_join(left_df, right_df, ["k"])
    ) == to_multiset(left_df.join(right_df, "k"))


def test_full_outer_join_matches_native_join(sides):
    left_df, right_df = (df.where("k IS NOT NULL") for df in sides)
    expected_df = left_df.join(right_df, "k", "full").select(
        "k", "x", isnotnull("x"), "y", isnotnull("y")
    )
    assert to_multiset(joins.full_outer_join(left_df, right_df, "k")) == to_multiset(
        expected_df
    )


@pytest.mark.parametrize("within", [[], ["odd"]])
def test_group_totals_match_native_window(sides, within):
    df = sides[0].withColumn("odd", nullif(col("x") % 2, lit(0)))
    actual_df = (
        SkewAwareGroups.of(df, ["k"]).with_totals(within, total=F.sum("x")).rows()
    )
    assert to_multiset(actual_df) == to_multiset(
        df.withColumn("total", F.sum("x").over(Window.partitionBy("k", *within)))
    )


@pytest.fixture
def many_partitions(spark):
    with settings(
        spark, {"spark.sql.shuffle.partitions": 32, "spark.sql.adaptive.enabled": False}
    ):
        yield


def largest_partition_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def make_skewed_df(spark, n_rows, hot_key_interval, value_col):
    key = when(col("id") % hot_key_interval > 0, col("id")).otherwise(0)
    return spark.range(n_rows).select(key.alias("k"), col("id").alias(value_col))


@pytest.mark.usefixtures("many_partitions")
def test_hot_key_is_spread_across_partitions(spark):
    skewed_df = make_skewed_df(spark, 60_000, 3, "x")
    lookup_df = spark.range(60_000).toDF("k")
    assert largest_partition_share(skewed_df.join(lookup_df, "k")) > 0.33
    assert (
        largest_partition_share(joins.lookup_join(skewed_df, lookup_df, ["k"])) < 0.08
    )
    assert (
        largest_partition_share(joins.full_outer_join(skewed_df, lookup_df, "k")) < 0.08
    )
    assert (
        largest_partition_share(
            with_group_totals(skewed_df, ["k"], n=count("*")).where("n > 0")
        )
        < 0.1
    )


@pytest.mark.usefixtures("many_partitions")
def test_key_with_high_join_fanout_is_spread_across_partitions(spark):
    left_df, right_df = (make_skewed_df(spark, 200_000, 150, name) for name in "xy")
    assert largest_partition_share(left_df.join(right_df, "k")) > 0.85
    assert (
        largest_partition_share(joins.skewed_inner_join(left_df, right_df, ["k"]))
        < 0.12
    )


@pytest.mark.parametrize(
    "session_limit, own_limit, n_near",
    [("10MB", 10, 10), ("80b", 10, 10), ("1g", 9, 100), (79, 10, 100), (-1, 10, 100)],
)
def test_prefilter_broadcasts_only_within_size_limits(
    spark, monkeypatch, session_limit, own_limit, n_near
):
    monkeypatch.setattr(prefilter, "MAX_BROADCAST_HASHES", own_limit)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": session_limit}):
        df = spark.range(100)
        key_filter = Prefilter.of(spark.range(10), "id")
    assert (key_filter.near(df).count(), key_filter.apart(df).count()) == (
        n_near,
        100 - n_near,
    )
    assert ("Broadcast" in explain_plan(key_filter.near(df))) == (n_near == 10)


@pytest.mark.usefixtures("eager_splitting")
def test_timeline_matches_native_windows(spark):
    rng = random.Random(3)
    keys = [
        rng.choice(["hot", "hot", "warm", str(rng.randrange(40))]) for _ in range(400)
    ]
    df = frame(
        spark,
        "k string, t bigint, label string, kind string, n bigint",
        [
            (
                key,
                t or None,
                rng.choice([None, "a", "b"]),
                rng.choice([None, "x", "y"]),
                t % 7 - 3,
            )
            for t, key in enumerate(keys)
        ],
    )
    timeline = Timeline.of(SkewAwareGroups.of(df, ["k"]), ["t"])
    assert timeline.groups.hot is not None
    actual_df = (
        timeline.with_previous("before", "label")
        .where(col("n") > 1)
        .with_next("after", "label")
        .with_running_sums(within=["kind"], by_kind=col("n"), place=lit(1))
        .rows()
    )
    window = Window.partitionBy("k").orderBy("t")
    expected_df = (
        df.withColumn("before", lag("label").over(window))
        .where(col("n") > 1)
        .withColumn("after", lead("label").over(window))
        .withColumn("by_kind", F.sum("n").over(window.partitionBy("k", "kind")))
        .withColumn("place", row_number().over(window.partitionBy("k", "kind")))
    )
    assert to_multiset(actual_df.select(*expected_df.columns)) == to_multiset(
        expected_df
    )
