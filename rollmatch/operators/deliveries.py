"""Data quality audits of the raw inputs: the feed's responses and the roster's change log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_size,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    expr,
    isnotnull,
    isnull,
    lit,
    map_keys,
    nullif,
    sha2,
    struct,
    when,
)

from rollmatch.frames import filter_not_null, create_literal_df, union_all
from rollmatch.functions.aggregates import total
from rollmatch.functions.payloads import (
    parse_declared_row_count,
    payload_rows,
    parse_failure_reason,
)
from rollmatch.operators.history import CHANGE_ORDER, is_delete, build_row_timelines
from rollmatch.schema import FEED_FIELDS, PERSON_FIELDS
from rollmatch.skew.groups import with_group_totals
from rollmatch.skew.prefilter import Prefilter
from rollmatch.workspace import materialize

LATE_ARRIVAL_THRESHOLD = "INTERVAL 1 HOUR"


def audit_pages(pages: DataFrame) -> DataFrame:
    """Return each page's ``status``, actual and declared row counts, and the earlier page it duplicates, if any.

    Retries are detected by the SHA-256 of the payload, which avoids shuffling the payloads.
    """
    payload = col("payload")
    n_rows = col("n_rows")
    n_declared = col("n_declared")
    status = (
        when(n_rows.isNull(), parse_failure_reason(payload))
        .when(n_declared.isNull(), "undeclared")
        .when(n_declared != n_rows, "count_mismatch")
        .otherwise("ok")
    )
    page_statuses = materialize(
        pages.withColumn("n_rows", array_size(payload_rows(payload)).cast("bigint"))
        .withColumn(
            "n_declared", when(n_rows.isNotNull(), parse_declared_row_count(payload))
        )
        .select(
            "page_id",
            status.alias("status"),
            n_rows,
            n_declared,
            sha2(payload, 256).alias("digest"),
        )
    )
    with_original = with_group_totals(
        page_statuses, ["digest"], original=F.min("page_id")
    )
    repeat_of = when(isnotnull("digest"), nullif("original", "page_id")).alias(
        "repeat_of"
    )
    return with_original.select("page_id", "status", n_rows, n_declared, repeat_of)


def count_fields(pages: DataFrame) -> DataFrame:
    """Count the rows with and without each expected or observed ``field``, with its first and last fetch times.

    Only parseable rows are counted. Names tens of thousands of characters long are grouped under "(long name)".
    """
    rows = payload_rows(col("payload"), "array<map<string, string>>")
    parsed_rows = filter_not_null(
        pages.select("fetched_at", explode_outer(rows).alias("row")), "row"
    )
    # Append a null field name to every row so that its count gives the total row count.
    field_names = array_append(array_distinct(map_keys("row")), lit(None))
    field_counts = materialize(
        parsed_rows.select("fetched_at", explode(field_names).alias("field"))
        .groupBy("field")
        .agg(
            count("*").alias("n_rows"),
            F.min("fetched_at").alias("first"),
            F.max("fetched_at").alias("last"),
        )
    )
    total_rows = field_counts.where(isnull("field")).select(total("n_rows")).first()[0]
    expected_fields = create_literal_df(
        pages.sparkSession, ({"field": name} for name in FEED_FIELDS)
    )
    return (
        union_all([filter_not_null(field_counts, "field"), expected_fields])
        .groupBy("field")
        .agg(
            col("field").isin(*FEED_FIELDS).alias("in_schema"),
            total("n_rows").alias("rows_with"),
            (total_rows - total("n_rows")).alias("rows_without"),
            F.min("first").alias("first_fetched_at"),
            F.max("last").alias("last_fetched_at"),
        )
    )


def audit_changes(roster: DataFrame, changes: DataFrame) -> DataFrame:
    """Count duplicate deliveries, late arrivals and changes inconsistent with the row's prior state, per change date.

    An insert of an existing row, or an update or delete of a missing row, suggests that the log lost a change.
    """
    values = struct(*PERSON_FIELDS, "birthdate")
    state = when(~is_delete(), values).alias("state")
    distinct_changes = changes.groupBy(
        "row_id", *CHANGE_ORDER, "op", "arrived_at", state
    ).agg(count("*").alias("copies"))
    initial_states = (
        Prefilter.of(changes, "row_id")
        .near(roster)
        .select("row_id", values.alias("state"))
    )
    timeline = build_row_timelines(
        union_all([distinct_changes, initial_states]), changes, CHANGE_ORDER
    ).with_previous("before", "state")

    is_insert = col("op") == "I"
    was_present = isnotnull("before")
    return (
        filter_not_null(timeline.rows(), "change_id")
        .groupBy(col("changed_at").cast("date").alias("change_date"))
        .agg(
            count("*").alias("n_changes"),
            F.sum(col("copies") - 1).alias("repeated_deliveries"),
            count_if(
                col("arrived_at") >= col("changed_at") + expr(LATE_ARRIVAL_THRESHOLD)
            ).alias("late_changes"),
            count_if(is_insert & was_present).alias("inserts_of_present_rows"),
            count_if(~is_insert & ~was_present).alias("changes_to_absent_rows"),
            count_if(col("state") == col("before")).alias("changes_without_effect"),
        )
    )
