"""De-duplication operators: latest row per key and groups of equal rows.

Both are aggregations with partial results on every task: a key or group
holding a large share of the rows is reduced to one partial row per task
before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_per_key
from ledgerloom.session import cut_lineage


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column], count_as: str | None = None) -> DataFrame:
    """One row per key: the row that is greatest in ``order`` (a total order).

    ``order`` lists ascending sort keys; the last row in that order wins. A
    null sorts first, so put ``col.isNotNull()`` before a nullable column to
    make null the oldest. With ``count_as``, the number of rows of the key is
    added under that name.
    """
    others = [c for c in df.columns if c not in keys]
    ranked = F.struct(*[o.alias(f"_o{i}") for i, o in enumerate(order)], *[F.col(c) for c in others])
    aggs = [F.max(ranked).alias("_w")]
    if count_as:
        aggs.append(F.count(F.lit(1)).alias(count_as))
    out = df.groupBy(*keys).agg(*aggs)
    return out.select(*keys, *[F.col(f"_w.{c}").alias(c) for c in others], *([count_as] if count_as else []))


def duplicate_groups(df: DataFrame, id_col: str, match: dict[str, Column]) -> DataFrame:
    """Rows with equal match keys (null equal to null) form a group.

    Returns ``id_col, group_id`` (smallest id of the group) and ``group_size``. A row alone in its group needs no
    partner, so only groups of several rows are joined back, and a very large one is dealt over many tasks.
    """
    keyed = df.select(id_col, F.struct(*[c.alias(n) for n, c in match.items()]).alias("_match"))
    groups = cut_lineage(keyed.groupBy("_match").agg(
        F.min(id_col).alias("group_id"), F.count(F.lit(1)).alias("group_size")).where("group_size > 1"))
    return join_per_key(keyed, groups, "_match", "left").select(
        id_col, F.coalesce("group_id", id_col).alias("group_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"))
