"""Distributed ranking: positions in a total order without a single-task window.

A window without ``PARTITION BY`` (global ``row_number``, ``ntile`` or
``percent_rank``) moves every row into one task. Here the rows are instead
range-partitioned and sorted by the order keys, each row takes its offset
inside its partition from ``monotonically_increasing_id``, and a tiny table of
per-partition row counts (one row per partition) turns that into a global
position. Ties in the keys must be broken by the caller, so the order is total
and the positions are deterministic.

The same trick gives positions *within groups* (percentiles per store): sort
by (group, value) and subtract the group's first position. A hot group is then
spread over as many range partitions as its size needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import bounded_broadcast, cut_lineage

_LOW_BITS = (1 << 33) - 1


def with_global_position(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Add a 1-based position of every row in the total order ``order``.

    The sorted frame is checkpointed, so the per-partition counts and the
    positions are computed from the same materialized partitions.
    """
    sorted_df = cut_lineage(
        df.sort(*order).withColumn("_mid", F.monotonically_increasing_id())
    )
    part = F.shiftright(F.col("_mid"), 33)
    counts = sorted_df.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # Offsets of each partition: rows in all earlier partitions. The frame has
    # one row per partition, so this window is small by construction.
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    return (
        sorted_df.withColumn("_part", part)
        .join(F.broadcast(offsets), "_part")
        .withColumn(pos_col, F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS)) + 1)
        .drop("_mid", "_part", "_offset")
    )


def ntile_of_position(pos: Column, n_rows: Column, buckets: int) -> Column:
    """NTILE bucket (1-based) of a 1-based position among ``n_rows`` rows.

    Bucket sizes differ by at most one and the first ``n_rows % buckets``
    buckets hold the extra row, as SQL's ``ntile`` does.
    """
    q = F.floor(n_rows / buckets)
    r = n_rows % buckets
    big = r * (q + 1)
    return (
        F.when(pos <= big, F.floor((pos - 1) / (q + 1)) + 1)
        .otherwise(r + F.floor((pos - big - 1) / q) + 1)
        .cast("int")
    )


def rank_statistics(df: DataFrame, value: str, pos_col: str = "pos") -> DataFrame:
    """Add ``_rank`` (1 + rows with a strictly lower value) and ``_le`` (rows with
    a value lower or equal) for a frame positioned ascending by ``value``."""
    ties = df.groupBy(value).agg(F.min(pos_col).alias("_rank"), F.max(pos_col).alias("_le"))
    return df.join(ties, value)


def interpolated_quantiles(
    df: DataFrame, group: str, value: str, tiebreak: str, probs: dict[str, float],
) -> DataFrame:
    """Exact linearly interpolated quantiles of ``value`` per ``group``.

    The p-quantile of n sorted values sits at 0-based position (n - 1) * p,
    between the two neighbouring values. Only the rows at the wanted
    positions are kept and aggregated, so no group is gathered in one task.
    """
    vals = df.where(F.col(value).isNotNull()).select(group, value, tiebreak)
    positioned = with_global_position(vals, [F.col(group), F.col(value), F.col(tiebreak)])
    bounds = positioned.groupBy(group).agg(
        F.min("pos").alias("_first"), F.count(F.lit(1)).alias("n"))
    # one row per group: broadcast while few, so that the rows of a large group stay where they are
    local = positioned.join(bounded_broadcast(cut_lineage(bounds)), group).withColumn("_i", F.col("pos") - F.col("_first"))
    wanted = []
    for name, p in probs.items():
        at = (F.col("n") - 1) * F.lit(p)
        lo = F.floor(at)
        frac = at - lo
        wanted.append(
            F.sum(F.when(F.col("_i") == lo, F.col(value) * (1 - frac))
                  .when(F.col("_i") == lo + 1, F.col(value) * frac)
                  .otherwise(0.0)).alias(name)
        )
    lo_any = F.lit(False)
    for p in probs.values():
        lo = F.floor((F.col("n") - 1) * F.lit(p))
        lo_any = lo_any | (F.col("_i") == lo) | (F.col("_i") == lo + 1)
    return local.where(lo_any).groupBy(group, "n").agg(*wanted)
