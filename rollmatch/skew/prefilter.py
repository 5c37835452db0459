"""Prefilter a large table to approximately the keys of a small one at scan time, before any shuffle."""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, xxhash64

MAX_BROADCAST_HASHES = 2_000_000
"""Maximum number of key hashes to broadcast, regardless of the session's broadcast threshold."""

_HASH_BYTES = 8
_BYTES_PER_UNIT = {
    "": 1,
    "k": 1 << 10,
    "m": 1 << 20,
    "g": 1 << 30,
    "t": 1 << 40,
    "p": 1 << 50,
}


@dataclass(frozen=True)
class Prefilter:
    """A filter on key hashes. ``hashes`` is None if there are too many to broadcast, in which case all rows pass."""

    hashes: DataFrame | None
    on: Sequence[str]

    @classmethod
    def of(cls, rows: DataFrame, *on: str, for_wide_rows: bool = False) -> Self:
        """Build a filter from ``rows``, which are counted now and reread later, so should be materialized or cached.

        The session's broadcast threshold suits narrow rows. With ``for_wide_rows`` (e.g. whole documents), the shuffle
        savings justify broadcasting up to :data:`MAX_BROADCAST_HASHES`, unless the session has disabled broadcasts.
        """
        conf_limit = _broadcast_bytes(rows.sparkSession) // _HASH_BYTES
        max_hashes = (
            MAX_BROADCAST_HASHES
            if for_wide_rows and conf_limit > 0
            else min(MAX_BROADCAST_HASHES, conf_limit)
        )
        hashes = rows.select(xxhash64(*on).alias("_key_hash"))
        # Deduplicating the hashes requires a shuffle, so only try it if the raw row count exceeds the limit.
        broadcastable = (
            df
            for df in (hashes, hashes.distinct())
            if max_hashes > 0 and df.count() <= max_hashes
        )
        return cls(next(map(broadcast, broadcastable), None), on)

    def near(self, table: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus possible false positives. An exact join or grouping must follow."""
        return table if self.hashes is None else self._probe(table, "left_semi")

    def apart(self, table: DataFrame) -> DataFrame:
        """Return the rows that :meth:`near` filters out. None of them has a matching key."""
        return (
            table.limit(0) if self.hashes is None else self._probe(table, "left_anti")
        )

    def _probe(self, table: DataFrame, how: str) -> DataFrame:
        return table.join(self.hashes, xxhash64(*self.on) == col("_key_hash"), how)


def _broadcast_bytes(spark: SparkSession) -> int:
    """Return the session's broadcast join threshold in bytes; negative if broadcasts are disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.match(r"(-?\d+)([kmgtp]?)", threshold).groups()
    return int(number) * _BYTES_PER_UNIT[unit]
