"""Connected components of a record-key graph by iterative min-label propagation.

Records are linked through shared keys (e-mail, account reference). The graph
is kept bipartite, record to key, so a key shared by a million records costs
a million edges, never a million squared pairs. Each round, every key takes
the smallest label of its records and every record the smallest label of its
keys; both steps are partial aggregations, so a very popular key is combined
on every task before the shuffle. Labels go back from keys to records, and from
labels to records, by joins that deal a very popular one over many tasks; the
labels of a small graph are broadcast. The rounds end when the records of each
key agree on a label. Each
round's labels are checkpointed to the shared checkpoint folder, so plans stay
short and a lost executor recomputes at most one round. Each round also replaces a label by the label of that label
(pointer jumping), so a long chain of links needs about log2 of its length in
rounds, not half its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.joins import join_per_key
from ledgerloom.session import BROADCAST_MAX_BYTES, BROADCAST_MAX_ROWS, cut_lineage, value_bytes

MAX_ROUNDS = 200


def connected_components(records: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS,
                         max_broadcast: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Component label of every record.

    ``records`` has a ``node`` column holding a comparable, unique struct; the
    smallest node of a component becomes its ``label``. ``edges`` has
    ``node`` and ``key``. Returns ``node, label``. Up to ``max_broadcast`` labels
    are broadcast in a round.
    """
    edges = cut_lineage(edges.select("node", "key").join(records.select("node"), "node", "left_semi").distinct())
    # a key of one record links nothing
    shared = cut_lineage(edges.groupBy("key").count().where("count > 1").select("key"))
    edges = cut_lineage(join_per_key(edges, shared, "key", max_rows=max_broadcast))
    labels = linked_components(edges, max_rounds, max_broadcast)
    # records without a shared key stand alone and take no part in the rounds
    alone = records.select("node", F.col("node").alias("label")).join(labels, "node", "left_anti")
    return labels.unionAll(alone)


def linked_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS, max_broadcast: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """``node, label`` of the nodes that ``edges`` has, as in :func:`connected_components`.

    ``edges`` holds distinct ``node, key`` rows without nulls and must come from a checkpoint, since each round reads it.
    """
    few = _few(edges, max_broadcast)
    labels = edges.select("node", F.col("node").alias("label")).distinct()
    for n in range(max_rounds):
        labelled = edges.join(F.broadcast(labels) if few else labels, "node") if n else edges.withColumn("label", F.col("node"))
        key_label = cut_lineage(labelled.groupBy("key").agg(F.min("label").alias("klabel"), (F.min("label") < F.max("label")).alias("_split")))
        if key_label.where("_split").isEmpty():
            return labels
        key_label = key_label.drop("_split")
        via_keys = edges.join(F.broadcast(key_label), "key") if few else join_per_key(edges, key_label, "key", max_rows=max_broadcast)
        stepped = via_keys.groupBy("node").agg(F.min("klabel").alias("label"))
        if n:
            # Pointer jumping: a label is itself a node of the same component, so
            # the label's own label is a valid, possibly smaller one. This halves
            # long chains each round instead of shortening them by one link. Most
            # labels in use are their own, so few are left to be looked up.
            hop = labels.where("label < node").select(F.col("node").alias("label"), F.col("label").alias("_hop"))
            if few:
                stepped = stepped.join(F.broadcast(hop), "label", "left")
            else:
                stepped = cut_lineage(stepped)
                hop = cut_lineage(hop.join(stepped.select("label").distinct(), "label", "left_semi"))
                stepped = join_per_key(stepped, hop, "label", "left", max_broadcast)
            stepped = stepped.select("node", F.least("label", F.coalesce("_hop", "label")).alias("label"))
        labels = cut_lineage(stepped)
    raise RuntimeError(f"components did not converge in {max_rounds} rounds")


def _few(edges: DataFrame, max_rows: int) -> bool:
    """Whether the labels of all nodes and keys may be broadcast, even if the longest node becomes the label of all."""
    width = sum(value_bytes(edges[f.name], f.dataType) for f in edges.schema.fields)
    n, widest = edges.select(width.alias("width")).limit(max_rows + 1).agg(F.count("*"), F.max("width")).first()
    return n <= max_rows and 2 * n * (widest or 0) <= BROADCAST_MAX_BYTES
