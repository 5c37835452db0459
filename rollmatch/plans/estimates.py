"""Low-cost approximate queries based on samples and persisted sketches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from rollmatch.operators import sketches
from rollmatch.operators.overlap import build_key_ledger, sample_people
from rollmatch.schema import SIDES
from rollmatch.sources.dataset import read_sources
from rollmatch.sources.tables import Store


def approx_overlap_counts(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate key overlap from one small persisted sketch per source, without joining the sources.

    Returns one row each for feed, roster, either, both, feed_only and roster_only. The error is typically below 1% of
    the number of keys in the union of the sources.
    """
    return sketches.estimate_overlap(
        *_materialize_summaries(Store(spark, folder), data_dir, sketches.key_sketch)
    )


def approx_people_per_company(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Estimate distinct people per employer, in each source and in both, by merging persisted sketches.

    Returns one row per employer. Small counts are nearly exact, and large counts are typically within 2%.
    """
    return sketches.estimate_people(
        *_materialize_summaries(
            Store(spark, folder), data_dir, sketches.company_sketches
        )
    )


def approx_key_screen(
    spark: SparkSession, data_dir: str, folder: str | None = None
) -> DataFrame:
    """Probe a persisted Bloom filter of the roster with the feed's keys to identify people who are definitely new.

    Returns one row per feed key. ``maybe_in_roster`` has no false negatives and a false positive rate of about 0.1%.
    The filter uses about two bytes per key.
    """
    feed, roster = read_sources(spark, data_dir)
    return sketches.probe_bloom_filter(
        feed,
        Store(spark, folder).save("roster_filter", sketches.build_bloom_filter(roster)),
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters that could skew the join: keys that account for at least 0.5% of a source's rows.

    Returns one row per source and heavy hitter. The estimation error is at most 0.05% of the source's row count, so
    keys just below the threshold may also be included.
    """
    return sketches.find_heavy_hitters(*read_sources(spark, data_dir))


def sampled_reconciliation(
    spark: SparkSession, data_dir: str, fraction: float = 0.1
) -> DataFrame:
    """Reconcile the same sample of keys from both sources. Unlike a row limit, this preserves the overlap rate.

    Returns the ``key_status_ledger`` rows for the sampled keys. Sampling is deterministic across runs.
    """
    return build_key_ledger(
        *(sample_people(df, fraction) for df in read_sources(spark, data_dir))
    )


def _materialize_summaries(
    store: Store, data_dir: str, summarize: Callable[[DataFrame], DataFrame]
) -> list[DataFrame]:
    """Summarize each source independently, save each summary as a table and read it back."""
    sources = zip(SIDES, read_sources(store.spark, data_dir), strict=True)
    return [
        store.save(f"{side}_{summarize.__name__}", summarize(df))
        for side, df in sources
    ]
