"""Check that incremental table updates are idempotent and independent of batching and order."""

import random

from rollmatch.operators.incremental import (
    RosterMirror,
    compute_key_statuses,
    update_statuses,
)
from rollmatch.plans.history import CURRENT_ROSTER_SQL, roster_apply_changes
from rollmatch.sources.dataset import read_sources, read_table
from rollmatch.sources.tables import KeyedTable, Table
from tests.helpers import assert_matches_sql, to_multiset, frame, read_rows


def test_merge_is_idempotent_and_order_independent(spark, awkward_dir, tmp_path):
    changes = read_rows(awkward_dir, "roster_changes")
    random.Random(0).shuffle(changes)
    mirror = RosterMirror(spark, str(tmp_path))
    mirror.load(read_table(spark, awkward_dir, "roster"))
    for batch_idx in [*range(7), 2, 0]:
        mirror.merge(frame(spark, "roster_changes", changes[batch_idx::7]))
    assert_matches_sql(mirror.read(), CURRENT_ROSTER_SQL, awkward_dir)


def test_incremental_status_updates_match_full_recompute(spark, awkward_dir, tmp_path):
    feed_df, roster_df = read_sources(spark, awkward_dir)
    changes_df = read_table(spark, awkward_dir, "roster_changes")
    status_table = KeyedTable(spark, str(tmp_path), ["emd5"]).replace(
        compute_key_statuses(feed_df, roster_df)
    )
    assert update_statuses(
        status_table, feed_df, roster_df, changes_df.where("change_id < 70")
    ).count()
    assert update_statuses(status_table, feed_df, roster_df, changes_df).count()
    assert not update_statuses(status_table, feed_df, roster_df, changes_df).count()
    assert to_multiset(status_table.read()) == to_multiset(
        compute_key_statuses(feed_df, roster_apply_changes(spark, awkward_dir))
    )
