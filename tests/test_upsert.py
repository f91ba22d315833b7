"""Change-feed upsert edge cases: deletes, re-inserts, replays, ties, reruns."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerloom.operators.upsert import apply_changes, latest_changes, state_as_of
from ledgerloom.plans.changes import write_new_snapshot
from ledgerloom.session import new_run_dir, table

T0 = dt.datetime(2025, 1, 1)
CHANGE_SCHEMA = ("change_id bigint, order_id bigint, seq bigint, op string, status string, "
                 "total_amount double, changed_at timestamp_ntz, ingested_at timestamp_ntz")
ORDER_SCHEMA = ("order_id bigint, account_ref string, store_id int, status string, "
                "total_amount double, order_ts timestamp_ntz")


def _orders(spark):
    return spark.createDataFrame(
        [(1, "AC-1", 5, "placed", 10.0, T0), (2, "AC-2", 6, "paid", 20.0, T0), (3, None, 7, "paid", None, T0)],
        ORDER_SCHEMA)


def _changes(spark, rows):
    return spark.createDataFrame([(i, *r, T0, T0) for i, r in enumerate(rows)], CHANGE_SCHEMA)


def _snapshot(df):
    return {r.order_id: (r.status, r.total_amount, r.account_ref, r.last_seq) for r in df.collect()}


def test_delete_insert_replay_and_unknown_keys(spark):
    changes = _changes(spark, [
        (1, 5, "D", None, None),          # delete ...
        (1, 6, "I", "placed", 11.0),      # ... then insert again: present
        (2, 9, "D", None, None),          # deleted
        (2, 3, "U", "shipped", 21.0),     # older change arriving late: ignored
        (4, 1, "D", None, None),          # delete of an absent key: absent
        (5, 2, "U", "paid", None),        # update of an absent key: present, nulls kept
    ])
    replayed = changes.unionByName(changes)
    out = _snapshot(apply_changes(_orders(spark), replayed))
    assert out == {
        1: ("placed", 11.0, "AC-1", 6),
        3: ("paid", None, None, None),
        5: ("paid", None, None, 2),
    }


def test_tied_conflicting_changes_fail(spark):
    changes = _changes(spark, [(1, 5, "U", "paid", 1.0), (1, 5, "U", "shipped", 1.0)])
    with pytest.raises(Exception, match="conflicting changes"):
        apply_changes(_orders(spark), changes).collect()


def test_identical_changes_at_one_seq_are_not_a_conflict(spark):
    latest = latest_changes(_changes(spark, [(1, 5, "U", "paid", 1.0), (1, 5, "U", "paid", 1.0)]))
    assert [r.tied for r in latest.collect()] == [False]


def test_as_of_uses_only_earlier_changes(spark):
    rows = [(1, 1, 1, "U", "paid", 1.0, T0, T0), (2, 1, 2, "D", None, None, T0 + dt.timedelta(days=2), T0)]
    changes = spark.createDataFrame(rows, CHANGE_SCHEMA)
    out = state_as_of(changes, T0 + dt.timedelta(days=1)).collect()
    assert [(r.order_id, r.is_present, r.status, r.seq) for r in out] == [(1, True, "paid", 1)]


def test_rerun_writes_the_same_snapshot(spark, sf):
    orders, changes = table(spark, sf, "shop_orders"), table(spark, sf, "order_changes")
    a = write_new_snapshot(orders, changes, f"{new_run_dir(spark, 'test-snap')}/s")
    b = write_new_snapshot(orders, changes.unionByName(changes), f"{new_run_dir(spark, 'test-snap')}/s")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
