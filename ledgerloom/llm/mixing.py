"""Mix the documents of several sources to target sizes by weighted fair queueing.

Each source queues its documents in a shuffled order, again and again up to
``most`` times. A copy's virtual finish time is the number of its source's
words up to its end, divided by the source's target. Served in order of finish
time, all sources fill their targets at the same pace; the mix ends where the
budget is used up.

Running totals are computed in parts of about the square root of all rows, so
a source that holds most documents is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm.rows import KEY
from ledgerloom.session import bounded_broadcast, cut_lineage

WEIGHTS = (5.0, 2.0, 1.0)
#: Copies of one document in the mix at most.
MOST = 3
NOT_SPACE = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST) -> DataFrame:
    """``source, source_size, n_rows, target`` from ``source, size`` rows.

    Sources take the weights in turn, in code point order, null last. The targets share the total size by weight,
    but none is above ``most`` times its source's size: the level ``l`` at which the sum of ``min(limit, l * weight)``
    is the total is the largest of those found by taking the sources with the lowest limits as full. Works on one
    row per source.
    """
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("nth") % len(weights) + 1).cast("int"))
    sources = (sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n_rows"))
               .withColumn("nth", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
               .withColumn("weight", weight).withColumn("limit", F.col("source_size") * most))
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "nth")
    full, everything = by_limit.rowsBetween(Window.unboundedPreceding, -1), Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(full), F.lit(0))
    open_weight = F.sum("weight").over(by_limit.rowsBetween(0, Window.unboundedFollowing))
    levels = sources.withColumn("level", left / open_weight)
    return levels.select("source", "source_size", "n_rows", F.least("limit", F.max("level").over(everything) * F.col("weight")).alias("target"))


def _finish(copy: int) -> Column:
    """When the ``copy``-th round of the source's queue ends this document; null for a source without words."""
    return F.try_divide(F.col("through") + F.col("source_size") * copy, F.col("target"))


def plan_mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST, seed: int = 0) -> DataFrame:
    """How often the mix takes each document.

    ``docs`` has ``doc_id, text, source``; a size is the number of words, 0 for a null text. Returns a row for each
    row of ``docs``, from the checkpoint folder: ``doc_id, text_hash, size, source_size, target, copies`` and
    ``finishes``, the finish times of the copies taken. The order within a source follows from ``seed``, ids and
    texts alone, so reruns agree. Documents without words are not taken. Repeated rows of one id, text and source stand
    in the same place of the queue, so all of them are taken equally often.
    """
    text = F.coalesce("text", F.lit(""))
    sized = cut_lineage(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), "source",
                                    F.regexp_count(text, F.lit(NOT_SPACE)).cast("long").alias("size")))
    targets = cut_lineage(source_targets(sized, weights, most)).withColumnRenamed("source", "of")
    queued = sized.join(bounded_broadcast(targets), F.col("source").eqNullSafe(F.col("of"))).drop("of")

    # the shuffled order is that of a hash, so its leading part deals a source into even, ordered parts
    parts = F.ceil(F.sqrt("n_rows"))
    queued = queued.withColumn("order", F.xxhash64(F.lit(seed), *KEY)).withColumn("part", F.floor((F.col("order") / 2.0**64 + 0.5) * parts))
    sums = queued.groupBy("source", "part").agg(F.sum("size").alias("of_part"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = cut_lineage(sums.select(F.col("source").alias("of"), F.col("part").alias("nth"), F.coalesce(F.sum("of_part").over(earlier), F.lit(0)).alias("before")))
    inside = Window.partitionBy("source", "part").orderBy("order", *KEY).rangeBetween(Window.unboundedPreceding, 0)
    queued = (queued.withColumn("within", F.sum("size").over(inside))
              .join(bounded_broadcast(sums), F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("nth")))
              .withColumn("through", F.col("before") + F.col("within")))
    served = cut_lineage(queued.select(*KEY, "source", "size", "source_size", "target", F.array(*map(_finish, range(most))).alias("finishes")))

    end = _end_of_budget(served)
    taken = F.when(F.col("size") > 0, F.filter("finishes", lambda f: f <= end)).otherwise(F.array().cast("array<double>"))
    return served.withColumn("finishes", taken).withColumn("copies", F.size("finishes"))


def _end_of_budget(served: DataFrame) -> float:
    """The last finish time up to which the copies' sizes add up to no more than all documents' sizes."""
    n, budget = served.agg(F.count("*"), F.coalesce(F.sum("size"), F.lit(0))).first()
    steps = max(1.0, n**0.5)
    copies = served.where("size > 0").select("size", F.explode("finishes").alias("finish")).where("finish is not null")
    copies = copies.withColumn("step", F.floor(F.least(F.col("finish"), F.lit(2.0)) * steps))
    through = F.sum("of_step").over(Window.orderBy("step"))
    by_step = copies.groupBy("step").agg(F.sum("size").alias("of_step")).withColumn("through", through)
    over = by_step.where(F.col("through") > budget).orderBy("step").select("step", F.col("through") - F.col("of_step")).first()
    if over is None:
        return float("inf")
    within = copies.where(F.col("step") == over[0]).withColumn("total", F.sum("size").over(Window.orderBy("finish")) + over[1])
    last = within.where(F.col("total") <= budget).agg(F.max("finish")).first()[0]
    return over[0] / steps - 1e-12 if last is None else last


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST, seed: int = 0) -> DataFrame:
    """The mix itself: all columns of ``docs``, a row for each copy taken, sorted by ``mix_finish`` over all partitions.

    A column ``mix_finish`` that ``docs`` already has is replaced.
    """
    key = [*KEY, "source"]
    plan = plan_mix(docs, weights, most, seed).where("copies > 0").dropDuplicates(key)
    plan = cut_lineage(plan.select(*(F.col(k).alias(f"__{k}") for k in key), F.col("finishes").alias("__finishes")))
    match = (docs["doc_id"].eqNullSafe(F.col("__doc_id")) & docs["source"].eqNullSafe(F.col("__source"))
             & (F.xxhash64(F.coalesce(docs["text"], F.lit(""))) == F.col("__text_hash")))
    names = [c for c in docs.columns if c.lower() != "mix_finish"]
    mixed = docs.join(bounded_broadcast(plan), match).select(*names, F.explode("__finishes").alias("mix_finish"))
    return mixed.repartitionByRange("mix_finish").sortWithinPartitions("mix_finish")
