"""Helpers for building small test tables and comparing results."""

import json
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from rollmatch.schema import TABLE_SCHEMAS

START = datetime(2024, 3, 9)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "double": pa.float64(),
    "float": pa.float32(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}
_ARROW_TYPES |= {
    f"array<{name}>": pa.list_(dtype) for name, dtype in _ARROW_TYPES.items()
}


def at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def make_arrow_table(schema: str, rows: Iterable[Mapping | Sequence]) -> pa.Table:
    """Build an Arrow table from tuples or dicts (missing keys are null). ``schema`` is a table name or DDL string."""
    columns = dict(
        column.split() for column in TABLE_SCHEMAS.get(schema, schema).split(", ")
    )
    records = [
        row if isinstance(row, Mapping) else dict(zip(columns, row, strict=True))
        for row in rows
    ]
    return pa.Table.from_pylist(
        records,
        pa.schema((name, _ARROW_TYPES[dtype]) for name, dtype in columns.items()),
    )


def frame(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | Sequence]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), TABLE_SCHEMAS.get(schema, schema)
    )


def write_tables(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write every table to ``folder`` as Parquet and return its path. Tables not provided are written empty."""
    for name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def people(*records: tuple) -> list[dict]:
    """Build feed or roster rows from (key, job, company) tuples."""
    return [
        dict(row_id=n, emd5=key, job=job, company=company)
        for n, (key, job, company) in enumerate(records)
    ]


def page(page_id: int, payload: str | list | None, hours: float = 0) -> dict:
    """Build a raw feed page row. A list payload is wrapped in a valid JSON envelope."""
    body = (
        json.dumps({"rows": payload, "num_rows": len(payload)})
        if isinstance(payload, list)
        else payload
    )
    return dict(
        page_id=page_id, fetched_at=at(hours), arrived_at=at(hours), payload=body
    )


def to_multiset(rows: DataFrame | Iterable[Sequence]) -> Counter:
    """Return the rows as a multiset, with floats rounded to nine decimal places."""
    rows = rows.collect() if isinstance(rows, DataFrame) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in rows
    )


def assert_matches_sql(actual_df: DataFrame, sql: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(sql)
        assert actual_df.columns == expected.columns
        assert to_multiset(actual_df) == to_multiset(expected.fetchall())


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    """Return the ``explain`` output as a string. Capturing stdout would not work while other threads are running."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), mode
    )


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for row, left_char in enumerate(left, 1):
        current = [row]
        for column, right_char in enumerate(right, 1):
            substitution_cost = previous[column - 1] + (left_char != right_char)
            current.append(
                min(previous[column] + 1, current[-1] + 1, substitution_cost)
            )
        previous = current
    return previous[-1]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session configs, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)
