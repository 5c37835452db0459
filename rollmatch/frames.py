"""Generic DataFrame helpers with no domain-specific logic."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, isnotnull, lit, max_by, struct


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def prefix_columns(
    df: DataFrame, prefix: str, columns: Sequence[str] | None = None
) -> DataFrame:
    """Prefix the given columns (all by default) to avoid name collisions when joining two sources."""
    columns_to_prefix = set(columns or df.columns)
    return df.toDF(
        *(prefix + name if name in columns_to_prefix else name for name in df.columns)
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Keep rows where all given columns are non-null. Unlike ``dropna``, this is pushed down to the Parquet scan."""
    return df.where(reduce(and_, map(isnotnull, columns)))


def keep_latest_per_key(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep each key's highest row by ``order_by``, with nulls lowest. Map-side aggregation reduces hot keys."""
    value_columns = [name for name in df.columns if name not in key_columns]
    latest_df = df.groupBy(*key_columns).agg(
        max_by(struct(*value_columns), struct(*order_by)).alias("_last")
    )
    return latest_df.select(
        *(name if name in key_columns else f"_last.{name}" for name in df.columns)
    )


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, object]]
) -> DataFrame:
    """Create a small DataFrame from literal rows. Unlike ``createDataFrame``, this starts no Python worker."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in row.items())) for row in rows
    )
    return spark.range(0, 1, numPartitions=1).select(inline(array(*structs)))
