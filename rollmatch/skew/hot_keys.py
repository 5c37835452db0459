"""Detect hot keys that would overload a single task, and distribute their rows across salt buckets."""

import math
from collections.abc import Hashable, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    element_at,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from rollmatch.frames import union_all

SAMPLE_FRACTION = 0.01
MIN_SAMPLED_ROWS = 4
SALT_BUCKETS_PER_PARTITION = 4

MIN_HOT_ROWS = 20_000
DOMINANT_SHARE = 0.2
"""A key below both the row count and the row share threshold is not worth the overhead of skew handling."""

MAX_HOT_KEYS = 1024
"""Limits the keys collected from a sample. Any key beyond the limit accounts for less than 0.1% of the rows."""


@dataclass(frozen=True)
class HotKeys:
    """Hot values of the ``key`` expression. ``lanes`` maps each value to its number of salt buckets."""

    key: Column
    lanes: dict[Hashable, int]

    @classmethod
    def among(cls, key: Column, bucket_counts: dict[Hashable, int]) -> Self:
        """Build an instance from the values that need more than one salt bucket."""
        return cls(
            key, {value: count for value, count in bucket_counts.items() if count > 1}
        )

    def found_in(self, on: Sequence[str]) -> Self:
        """Rebind a :func:`find_hot_keys` result to differently named columns that hold the same values."""
        return replace(self, key=xxhash64(*on))

    def __bool__(self) -> bool:
        return bool(self.lanes)

    def is_hot(self) -> Column:
        return self.key.isin(*self.lanes) if self.lanes else lit(False)

    def scatter(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Assign each row to one of its key's salt buckets.

        The salt depends on the row's values and partition ID, never on row order, so a retried task assigns the same
        salts, and exact duplicates from different partitions are still spread across buckets.
        """
        salt = pmod(F.hash(*rows.columns, spark_partition_id()), self._lane_count())
        return rows.withColumn(salt_col, when(self.is_hot(), salt).otherwise(0))

    def replicate(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to all of its key's salt buckets."""
        max_salt = when(self.is_hot(), self._lane_count() - 1).otherwise(0)
        return rows.withColumn(salt_col, explode(sequence(lit(0), max_salt)))

    def _lane_count(self) -> Column:
        bucket_counts = map_from_arrays(
            lit(list(self.lanes)), lit(list(self.lanes.values()))
        )
        return element_at(bucket_counts, self.key)


@dataclass(frozen=True)
class KeySample:
    """Estimated row counts: the total across all sampled DataFrames, and per DataFrame for each frequent key."""

    n_rows: float
    frequent: dict[Hashable, list[float]]

    def is_worth_splitting(self, key_row_count: float) -> bool:
        return (
            exceeds_hot_threshold(key_row_count)
            or key_row_count >= DOMINANT_SHARE * self.n_rows
        )


def sample_keys(key: Column, *dfs: DataFrame) -> KeySample:
    """Estimate the frequencies of a non-null ``key`` in a single pass that reads only the key columns."""
    tagged_df = union_all(
        df.select(key.alias("key"), lit(i).alias("frame")) for i, df in enumerate(dfs)
    )
    estimated_counts = array(
        *(count_if(col("frame") == i) / SAMPLE_FRACTION for i in range(len(dfs)))
    )
    top_keys_df = (
        tagged_df.sample(fraction=SAMPLE_FRACTION, seed=0)
        .rollup("key")
        .agg(F.count("*").alias("n_sampled"), estimated_counts.alias("estimates"))
        .where(col("n_sampled") >= MIN_SAMPLED_ROWS)
        .orderBy(desc("n_sampled"), "key")
        .limit(MAX_HOT_KEYS + 1)
    )
    counts_by_key = {row.key: row.estimates for row in top_keys_df.collect()}
    # The rollup row with a null key holds the grand total.
    return KeySample(sum(counts_by_key.pop(None, [])), counts_by_key)


def find_hot_keys(rows: DataFrame, on: Sequence[str]) -> HotKeys:
    """Find the values of ``on``, including null, that would fill over a quarter of an average shuffle partition."""
    key = xxhash64(*on)
    sample = sample_keys(key, rows)
    max_buckets = get_max_salt_buckets(rows.sparkSession)
    row_counts = {
        value: count
        for value, (count,) in sample.frequent.items()
        if sample.is_worth_splitting(count)
    }
    return HotKeys.among(
        key,
        {
            value: math.ceil(max_buckets * n / sample.n_rows)
            for value, n in row_counts.items()
        },
    )


def exceeds_hot_threshold(n_rows: float) -> bool:
    return n_rows >= MIN_HOT_ROWS


def get_max_salt_buckets(spark: SparkSession) -> int:
    """Return the number of salt buckets for a key that accounts for all rows."""
    return SALT_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark)


def get_shuffle_partitions(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_fanout(rows: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition to the full shuffle partition count before a step whose output is much larger than its input.

    AQE coalesces partitions by input size and would otherwise run such a step on only a few tasks.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *partition_cols)
