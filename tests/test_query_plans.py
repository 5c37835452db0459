"""Check that the core jobs' query plans prune unused columns and avoid unnecessary shuffles."""

import re

import pytest

from rollmatch.plans import breakdowns, comparison, estimates, reconciliation
from rollmatch.sources.tables import KeyedTable
from tests.helpers import explain_plan


def get_scanned_columns(plan):
    return {
        name
        for schema in re.findall(r"ReadSchema: struct<(.*)>", plan)
        for name in re.findall(r"(\w+):", schema)
    }


def get_shuffle_keys(plan):
    """Return the first partitioning column of each hash-partitioned shuffle in the plan."""
    return re.findall(r"Arguments: hashpartitioning\((\w+)", plan)


@pytest.mark.parametrize(
    "job, columns, shuffles",
    [
        (reconciliation.presence_counts, {"emd5"}, ["emd5", "presence"]),
        (reconciliation.reconcile_metrics, {"emd5", "job"}, ["emd5", "emd5"]),
        (comparison.employment_differences, {"emd5", "job", "company"}, ["emd5"]),
        (breakdowns.company_net_moves, {"emd5", "company"}, ["emd5", "company"]),
        (
            breakdowns.reconcile_by_company,
            {"emd5", "job", "company"},
            ["emd5", "company"],
        ),
        (estimates.approx_heavy_keys, {"emd5"}, ["side", "side"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
@pytest.mark.usefixtures("no_broadcasts")
def test_aggregations_prune_columns_and_avoid_joins(
    spark, sample_dir, job, columns, shuffles
):
    plan = explain_plan(job(spark, sample_dir))
    assert get_scanned_columns(plan) == columns
    assert get_shuffle_keys(plan) == shuffles
    assert "Join" not in plan


def test_same_job_join_pushes_down_null_filters(spark, sample_dir):
    plan = explain_plan(reconciliation.same_job_pairs(spark, sample_dir))
    assert plan.count("PushedFilters: [IsNotNull(emd5), IsNotNull(job)]") == 2


def test_rows_unaffected_by_upsert_are_not_shuffled(spark, tmp_path):
    table = (
        KeyedTable(spark, str(tmp_path), ["id"])
        .replace(spark.range(100))
        .upsert(spark.range(98, 102))
    )
    plan = explain_plan(table.read())
    assert table.read().count() == 102
    assert "BroadcastHashJoin LeftAnti" in plan
    assert get_shuffle_keys(plan) == ["id"]
