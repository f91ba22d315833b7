"""Change-feed operators: latest change per key, upsert, as-of state, reconcile.

Replayed copies, the per-(key, seq) tie check and the per-key winner are all
aggregations with partial results on every task, so replays of one change,
or the many changes of one busy key, are combined before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_FIELDS = ("op", "status", "total_amount", "changed_at")


def latest_changes(changes: DataFrame, key: str = "order_id", seq: str = "seq") -> DataFrame:
    """The winning (highest ``seq``) change per key, replays counted once.

    Changes sharing a key's highest ``seq`` but leading to different results
    (operation, status or total) are a conflict; the returned ``tied`` column
    flags them so callers decide whether to fail.
    """
    distinct = changes.distinct()
    per_seq = distinct.groupBy(key, seq).agg(
        F.count_distinct(F.struct("op", "status", "total_amount")).alias("_n"),
        F.max(F.struct(*[F.col(c) for c in CHANGE_FIELDS])).alias("_c"),
    )
    win = per_seq.groupBy(key).agg(F.max(F.struct(F.col(seq), F.col("_n"), F.col("_c"))).alias("_w"))
    return win.select(
        key,
        F.col(f"_w.{seq}").alias(seq),
        *[F.col(f"_w._c.{c}").alias(c) for c in CHANGE_FIELDS],
        (F.col("_w._n") > 1).alias("tied"),
    )


def fail_on_ties(latest: DataFrame, key: str = "order_id") -> DataFrame:
    """Make any job that reads ``latest`` fail on a tied conflicting change."""
    guard = F.when(
        F.col("tied"),
        F.raise_error(F.concat(F.lit("conflicting changes share the highest seq of key "),
                               F.col(key).cast("string"))),
    )
    return latest.withColumn("op", F.coalesce(guard.cast("string"), F.col("op"))).drop("tied")


def apply_latest(snapshot: DataFrame, latest: DataFrame) -> DataFrame:
    """Apply winning changes (``order_id, seq, op, status, total_amount``) to a snapshot.

    A winning delete removes the order; an insert or update sets status and
    total (nulls included) and keeps the order's account, store and time when
    the order exists. Unchanged orders are copied with a null ``last_seq``.
    """
    base = snapshot.select("order_id", "account_ref", "store_id", "status", "total_amount", "order_ts")
    w = latest.select(
        "order_id", F.col("seq").alias("last_seq"), "op",
        F.col("status").alias("_status"), F.col("total_amount").alias("_total"))
    joined = base.join(w, "order_id", "full")
    changed = F.col("last_seq").isNotNull()
    return joined.where(F.coalesce(F.col("op"), F.lit("")) != "D").select(
        "order_id", "account_ref", "store_id",
        F.when(changed, F.col("_status")).otherwise(F.col("status")).alias("status"),
        F.when(changed, F.col("_total")).otherwise(F.col("total_amount")).alias("total_amount"),
        "order_ts", "last_seq",
    )


def apply_changes(snapshot: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the change feed into the order snapshot; tied conflicting changes fail the job."""
    return apply_latest(snapshot, fail_on_ties(latest_changes(changes)))


def state_as_of(changes: DataFrame, as_of) -> DataFrame:
    """State of every changed order from the changes made before ``as_of``."""
    latest = latest_changes(changes.where(F.col("changed_at") < F.lit(as_of))).drop("tied")
    present = F.col("op") != "D"
    return latest.select(
        "order_id", present.alias("is_present"),
        F.when(present, F.col("status")).alias("status"),
        F.when(present, F.col("total_amount")).alias("total_amount"),
        "changed_at", "seq",
    )


def reconcile(source: DataFrame, target: DataFrame, key: str, cols: tuple[str, ...]) -> DataFrame:
    """Label each key equal, changed, missing (source only) or extra (target only).

    Values compare null-safely: null equals null and differs from any value.
    """
    s = source.select(key, F.lit(True).alias("_in_s"), *[F.col(c).alias(f"src_{c}") for c in cols])
    t = target.select(key, F.lit(True).alias("_in_t"), *[F.col(c).alias(f"tgt_{c}") for c in cols])
    j = s.join(t, key, "full")
    same = F.lit(True)
    for c in cols:
        same = same & F.col(f"src_{c}").eqNullSafe(F.col(f"tgt_{c}"))
    state = (
        F.when(F.col("_in_t").isNull(), "missing")
        .when(F.col("_in_s").isNull(), "extra")
        .when(same, "equal")
        .otherwise("changed")
    )
    return j.select(key, state.alias("state"), *[f"src_{c}" for c in cols], *[f"tgt_{c}" for c in cols])
