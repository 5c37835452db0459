"""Check that jobs are idempotent when rerun on the same state directory and recover from lost shuffle output."""

import threading
from contextlib import contextmanager

import pytest

from rollmatch.cli import main
from rollmatch.plans import history, ingestion, learned, reconciliation
from rollmatch.sources.tables import Store
from tests.helpers import assert_matches_sql, people, write_tables


@pytest.mark.parametrize(
    "job", [ingestion.feed_snapshot_refresh, history.reconcile_incremental]
)
def test_incremental_rerun_returns_no_changes(spark, small_sample_dir, tmp_path, job):
    assert not job(spark, small_sample_dir, str(tmp_path)).isEmpty()
    assert job(spark, small_sample_dir, str(tmp_path)).isEmpty()


def test_retraining_supersedes_saved_model(spark, tmp_path, capsys):
    feed = people(("a", "Cook", "X"), ("b", "Clerk", "X"))
    roster = people(("a", "Cook", "X"), ("b", "Cook", "X"))
    data_dir = write_tables(tmp_path, feed_people=feed, roster=roster)
    store = Store(spark, f"{tmp_path}/job")
    learned.learned_job_change_risk(spark, data_dir, store.path)
    first_model_path, first_quality_path = (
        store.table(name).commits.live()[0].path for name in ("model", "quality")
    )
    for _ in range(2):
        main(["run", "learned_job_change_risk", data_dir, "--folder", store.path])
    capsys.readouterr()
    main(["superseded", store.path])
    assert capsys.readouterr().out.split() == [first_model_path, first_quality_path]


@contextmanager
def losing_shuffle_output(spark, every=7):
    """Simulate executor loss by unregistering all shuffle output at intervals of `every` stages."""
    spark_context = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()
    fault_stage_ids = []

    def drop_shuffle_output():
        while not stop_event.wait(0.005):
            stage_id = max(
                spark.sparkContext.statusTracker().getActiveStageIds(), default=None
            )
            if stage_id is not None and (
                not fault_stage_ids or stage_id >= fault_stage_ids[-1] + every
            ):
                spark_context.env().mapOutputTracker().removeOutputsOnExecutor(
                    spark_context.env().executorId()
                )
                fault_stage_ids.append(stage_id)

    thread = threading.Thread(target=drop_shuffle_output)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo,
        range(fault_stage_ids[0], fault_stage_ids[-1] + every),
    )
    assert any(
        stage.currentAttemptId > 0 for stage in stages if stage
    ), "no stage had to be run again"


@pytest.mark.parametrize(
    "job, sql",
    [
        (reconciliation.reconcile_sources, reconciliation.PAIR_PROFILES_SQL),
        (history.reconcile_as_of_fetch, history.AS_OF_FETCH_SQL),
    ],
    ids=["salted and sliced profiles", "sliced windows"],
)
def test_lost_shuffle_output_does_not_change_result(spark, awkward_dir, job, sql):
    with losing_shuffle_output(spark):
        assert_matches_sql(job(spark, awkward_dir), sql, awkward_dir)
