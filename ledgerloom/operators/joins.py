"""Join a table with one row per key to rows in which a few keys are very frequent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import BROADCAST_MAX_ROWS, cut_lineage, fits_broadcast

# A key is hot above this fraction of all rows; there can't be more hot keys than its inverse.
HOT_PARTS = 1000


def join_per_key(rows: DataFrame, per_key: DataFrame, key: str, how: str = "inner",
                 max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``per_key`` to ``rows`` on ``key`` (``inner`` or ``left``) without gathering a hot key in one task.

    A ``per_key`` of up to ``max_rows`` rows and a bounded size is broadcast. A larger side is shuffled: each hot key is dealt over as many
    parts as its number of rows calls for, and its row of ``per_key`` is repeated for each part. Rows without a key match
    nothing and are dealt over all parts. Parts follow from a row's content, so a repeated task deals alike.
    """
    if fits_broadcast(per_key, max_rows):
        return rows.join(F.broadcast(per_key), key, how)
    counts = cut_lineage(rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n")))
    total = counts.agg(F.sum("_n")).first()[0] or 0
    hot = F.broadcast(counts.where(F.col("_n") * HOT_PARTS > total)
                      .select(key, F.ceil(F.col("_n") * HOT_PARTS / F.lit(total)).alias("_parts")))
    parts = F.when(F.col(key).isNull(), HOT_PARTS).otherwise(F.coalesce("_parts", F.lit(1)))
    dealt = rows.join(hot, key, "left").withColumn("_part", F.pmod(F.xxhash64(*rows.columns), parts)).drop("_parts")
    repeated = (per_key.join(hot, key, "left")
                .withColumn("_part", F.explode(F.sequence(F.lit(0).cast("long"), F.coalesce("_parts", F.lit(1)) - 1))).drop("_parts"))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
