"""Replicate rows by a count column, handling skew where one row may account for a third of the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

from rollmatch.skew.hot_keys import get_shuffle_partitions

RUN_LENGTH = 20_000
"""Maximum number of copies of a row generated in a single chunk."""


def repeat_rows(
    rows: DataFrame, count_col: str, counted_in: DataFrame | None = None
) -> DataFrame:
    """Repeat each row by its positive ``count_col`` value, adding the zero-based copy index ``nth``.

    No shuffle occurs unless a count exceeds ``RUN_LENGTH``, in which case copies are generated in chunks across tasks.
    Checking for such a count evaluates ``rows``. If that is expensive, pass the materialized DataFrame that contains
    the counts as ``counted_in``.
    """
    last_idx = col(count_col) - 1
    if (
        (rows if counted_in is None else counted_in)
        .where(col(count_col) > RUN_LENGTH)
        .isEmpty()
    ):
        return rows.withColumn("nth", explode(sequence(lit(0), last_idx)))
    chunks = rows.withColumn(
        "nth", explode(sequence(lit(0), last_idx, lit(RUN_LENGTH)))
    )
    chunks = chunks.repartition(get_shuffle_partitions(rows.sparkSession))
    return chunks.withColumn(
        "nth", explode(sequence("nth", least(col("nth") + RUN_LENGTH - 1, last_idx)))
    )
