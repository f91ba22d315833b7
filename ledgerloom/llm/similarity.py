"""Exact near-duplicate join on word shingles (Jaccard similarity).

A document's set holds its distinct runs of five words. Documents with equal
sets form one class and are compared once. Each class sorts its shingles, rare
ones first, and keeps a prefix: two sets that are similar enough share several
shingles of their prefixes. Classes that meet in a prefix shingle are grouped
around the most typical of them; pairs with that one are verified first, and what
they link counts as one group from then on. Only pairs between different
groups are then expanded and verified, so a group of thousands of near copies
costs about as many comparisons as it has members, and no link between
different groups is lost.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm import tokens
from ledgerloom.llm.rows import KEY, keyed_texts, select_documents, with_results
from ledgerloom.operators.components import linked_components
from ledgerloom.session import cut_lineage, dropping_shuffles

SHINGLE = 5
#: Least similarity in hundredths.
SIMILAR = 75
#: At most so many of the most frequent shingles move to the end of the order. Affects speed, never results.
FREQUENT = 500_000
#: Prefixes are so long that similar sets share this many of their shingles (short sets: as many as must be equal).
SHARED = 10

_SECOND = np.uint64(0xE7037ED1A0B428DB)


def shingle_sets(words: tokens.Words, width: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle, an empty one has none."""
    all_codes = tokens.rolling(words.code, width)
    sets = []
    for lo, hi in pairwise(words.first.tolist()):
        if hi - lo >= width:
            own = np.sort(all_codes[lo : hi - width + 1])
            sets.append(own[np.concatenate(([True], own[1:] != own[:-1]))])
        else:
            sets.append(tokens.rolling(words.code[lo:hi], hi - lo) if hi > lo else np.zeros(0, np.uint64))
    return sets


def class_codes(sets: list[np.ndarray]) -> np.ndarray:
    """One 64-bit code for each set, from its size and two sums of hashes."""
    parts = [np.array([tokens.mix(s ^ x).sum() for s in sets], np.uint64) for x in (np.uint64(0), _SECOND)]
    return tokens.mix(tokens.mix(parts[0]) + tokens.mix(parts[1] ^ _SECOND) + np.array([len(s) for s in sets], np.uint64))


def _sets(column: pa.Array, width: int, size: int = tokens.CHUNK) -> Iterator[tuple[int, int, list[np.ndarray]]]:
    data, offsets = tokens.text_bytes(column)
    for a, b in tokens.chunks(offsets, size):
        yield a, b, shingle_sets(tokens.split_words(data, offsets[a : b + 1], tokens.UNSPACED, fold=True), width)


def _classes(width: int) -> Callable:
    """Size and code of each document's set."""
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b, sets in _sets(batch["text"], width, 2 * tokens.CHUNK):
                yield pa.record_batch([batch["doc_id"][a:b], batch["text_hash"][a:b], pa.array([len(s) for s in sets], pa.int64()),
                                       pa.array(tokens.signed(class_codes(sets)))], names=[*KEY, "n", "class"])
    return run


def _frequent(width: int) -> Callable:
    """Shingles that several of the texts at hand share, with their number."""
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, _, sets in _sets(batch["text"], width, 2 * tokens.CHUNK):
                code, n = np.unique(np.concatenate(sets), return_counts=True)
                yield pa.record_batch([pa.array(tokens.signed(code[n > 1])), pa.array(n[n > 1])], names=["code", "n"])
    return run


def _prefixes(width: int, similar: int, frequent: object) -> Callable:
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, rank = frequent.value
        for batch in batches:
            for _, _, sets in _sets(batch["text"], width):
                code = np.concatenate(sets)
                order = code >> np.uint64(1)
                if len(last):
                    at = np.minimum(np.searchsorted(last, code), len(last) - 1)
                    order = np.where(last[at] == code, rank[at] | np.uint64(1 << 63), order)
                kept, last_of, first = [], [], 0
                for s in sets:
                    equal = -(-len(s) * similar // 100)
                    n = len(s) - equal + min(SHARED, equal)
                    own = order[first : first + len(s)]
                    by_order = np.argsort(own, kind="stable")[:n]
                    kept.append(s[by_order])
                    last_of.append(own[by_order[-1]] if n else 0)
                    first += len(s)
                times, classes = [len(x) for x in kept], tokens.signed(class_codes(sets))
                # one more row of each class, under its own code, tells where its prefix ends in the order
                ends = tokens.signed(np.array(last_of, np.uint64) ^ np.uint64(1 << 63))
                yield pa.record_batch([pa.array(np.concatenate((tokens.signed(np.concatenate(kept)), classes))),
                                       pa.array(np.concatenate((np.repeat(classes, times), classes))),
                                       pa.array(np.concatenate((np.repeat([len(s) for s in sets], times), ends))),
                                       pa.array(np.concatenate([np.arange(t, dtype=np.int32) for t in times] + [np.zeros(len(times), np.int32)]))],
                                      names=["code", "class", "n", "nth"])
    return run


def _verify(width: int, similar: int) -> Callable:
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = np.zeros(len(batch), bool)
            left = (s for _, _, sets in _sets(batch["left_text"], width) for s in sets)
            right = (s for _, _, sets in _sets(batch["right_text"], width) for s in sets)
            for i, (x, y) in enumerate(zip(left, right)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                links[i] = 100 * both >= similar * (len(x) + len(y) - both)
            yield pa.record_batch([batch["left"], batch["right"]], names=["left", "right"]).filter(pa.array(links))
    return run


def _least_frequency(counts: DataFrame, most: int = FREQUENT) -> int:
    """The lowest ``n`` from which on ``counts`` has at most ``most`` rows, in steps of about a tenth."""
    step = F.when(F.col("n") < 10, F.col("n")).otherwise(F.floor(8 * F.log2("n")))
    steps = counts.groupBy(step.alias("step")).agg(F.min("n").alias("low"), F.max("n").alias("high"), F.count("*").alias("rows")).collect()
    for s in sorted(steps, key=lambda s: -s["low"]):
        most -= s["rows"]
        if most < 0:
            return s["high"] + 1
    return 0


def _linked(pairs: DataFrame, texts: DataFrame, speakers: DataFrame, width: int, similar: int) -> DataFrame:
    """The pairs whose texts are similar enough. Only texts that occur in a pair are moved."""
    pairs = cut_lineage(pairs)
    ends = pairs.select(F.explode(F.array("left", "right")).alias("class")).distinct()
    needed = with_results(texts, cut_lineage(speakers.select("class", *KEY).join(ends, "class")), "inner").select("class", "text").dropDuplicates(["class"])
    pairs = (pairs.join(needed.toDF("left", "left_text"), "left").join(needed.toDF("right", "right_text"), "right")
             .select("left", "right", "left_text", "right_text"))
    return cut_lineage(pairs.mapInArrow(_verify(width, similar), "left long, right long"))


def _groups(links: DataFrame) -> DataFrame:
    """``class, label`` of the classes that a link touches."""
    edges = links.select(F.explode(F.array("left", "right")).alias("node"), F.col("left").alias("key")).distinct()
    return linked_components(cut_lineage(edges)).toDF("class", "label")


def _named_classes(texts: DataFrame, sets: DataFrame, width: int, similar: int) -> DataFrame:
    """``class, component_id, label`` of each class of equal sets."""
    filled = sets.where("n > 0")
    # one row, of the smallest id, speaks for each class
    speakers = cut_lineage(filled.groupBy("class").agg(F.min(F.struct("doc_id", "text_hash", "n")).alias("s"), F.min("doc_id").alias("first_id"))
                           .select("class", "s.*", "first_id"))
    copies = cut_lineage(filled.join(speakers.select("class", F.struct(*KEY).alias("s")), "class").where(~F.struct(*KEY).eqNullSafe(F.col("s"))).select(*KEY))
    single = with_results(texts, copies, "left_anti")

    counts = cut_lineage(single.mapInArrow(_frequent(width), "code long, n long").groupBy("code").agg(F.sum("n").alias("n")))
    often = counts.where(F.col("n") >= _least_frequency(counts)).toPandas().sort_values(["n", "code"])
    often["rank"] = np.arange(len(often), dtype=np.uint64)
    last = often["code"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(last)
    frequent = texts.sparkSession.sparkContext.broadcast((last[order], often["rank"].to_numpy(np.uint64)[order]))

    code = Window.partitionBy("code")
    met = cut_lineage(single.mapInArrow(_prefixes(width, similar, frequent), "code long, class long, n long, nth int")
                      .withColumn("low", F.min("class").over(code)).withColumn("high", F.max("class").over(code))
                      .where("low < high or code = class").drop("low", "high"))
    ends = met.where("code = class").select("class", F.col("n").alias("end")).distinct()
    met = met.where("code != class")
    # what a class shares with one whose prefix ends later is in its own prefix and met there, or after its prefix
    rest = f"greatest(0, ceil({{0}} * {similar} / 100) - {SHARED})"
    most = met.groupBy("class").agg((F.count("*") + F.expr(rest.format("any_value(n)"))).alias("most"))
    # the member with the fewest shingles of its own is closest to all others, as an original is to its copies
    hub = F.min(F.struct((F.col("n") - F.col("most")).alias("own"), "class", "n")).over(code)
    met = cut_lineage(met.join(cut_lineage(most.join(ends, "class")), "class").withColumn("hub", hub))
    fits = f"100 * least({{0}}, {{1}}) >= {similar} * greatest({{0}}, {{1}})"
    pairs = met.where("hub.class != class").where(fits.format("n", "hub.n")).select(
        F.least("hub.class", "class").alias("left"), F.greatest("hub.class", "class").alias("right"), F.col("hub.n").alias("n1"), F.col("n").alias("n2"))
    pairs = cut_lineage(pairs.groupBy("left", "right").agg(F.count("*").alias("shared"), F.expr("any_value(least(n1, n2))").alias("n"))
                        .where(f"shared >= least({SHARED}, ceil(n * {similar} / 100))").select("left", "right"))
    links = _linked(pairs, texts, speakers, width, similar)

    label = F.coalesce("label", "class")
    grouped = met.drop("hub").join(_groups(links), "class", "left").select("code", "class", "n", "nth", "most", "end", label.alias("label"))
    apart = cut_lineage(grouped.groupBy("code").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a < b").select("code"))
    grouped = cut_lineage(grouped.join(apart, "code"))
    # the first shingle that two similar sets share comes early in both; it names the pair, then all shared ones are counted
    equal = f"ceil({similar} * (n1 + n2) / {100 + similar})"
    others = (grouped.toDF("code", "left", "n1", "nth1", "most1", "end1", "label1")
              .join(grouped.toDF("code", "right", "n2", "nth2", "most2", "end2", "label2"), "code")
              .where("label1 < label2").where(fits.format("n1", "n2")).where(f"{100 + similar} * if(end1 <= end2, most1, most2) >= {similar} * (n1 + n2)")
              .where(f"nth1 <= n1 - {equal} and nth2 <= n2 - {equal}").select("left", "right", "n1", "n2").distinct())
    prefixes = cut_lineage(grouped.groupBy("class").agg(F.collect_set("code").alias("codes")))
    others = (cut_lineage(others).join(prefixes.toDF("left", "codes1"), "left").join(prefixes.toDF("right", "codes2"), "right")
              .where(f"size(array_intersect(codes1, codes2)) >= {equal} - greatest({rest.format('n1')}, {rest.format('n2')})")
              .select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right")))
    others = others.join(pairs, ["left", "right"], "left_anti")
    links = links.union(_linked(others, texts, speakers, width, similar))

    members = cut_lineage(speakers.join(_groups(links), "class", "left").select("class", "first_id", label.alias("label")))
    smallest = members.groupBy("label").agg(F.min("first_id").alias("component_id"))
    return cut_lineage(members.join(smallest, "label").select("class", "component_id", "label"))


def similar_documents(docs: DataFrame, width: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """Group documents that are linked, directly or over others, by similar shingle sets.

    Words are runs of anything but white space, A-Z folded. Two documents link when their sets' intersection is at
    least ``similar`` hundredths of their union. Returns a row for each row of ``docs``: ``doc_id, text_hash,
    n_shingles, component_id``, the smallest id in the group, and ``label``, which names the group also without ids. Empty and null texts have no shingles and link with
    nothing. A group without any id has a null ``component_id``; repeated rows are copies like any others.
    """
    texts = keyed_texts(docs)
    with dropping_shuffles(docs.sparkSession):
        sets = cut_lineage(texts.mapInArrow(_classes(width), "doc_id long, text_hash long, n long, class long"))
        named = _named_classes(texts, sets, width, similar)
    return with_results(sets, named, "left", ["class"]).select(
        *KEY, F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id")).alias("component_id"), "label")


def one_of_each_group(docs: DataFrame, width: int = SHINGLE, similar: int = SIMILAR) -> DataFrame:
    """The documents, with all their columns, without near duplicates: exactly one row of each group stays.

    It is the row with the smallest id, or without one if the whole group has none. Of different texts under that id
    the one with the smallest hash stays, and of repeated rows any one. Texts without words are in no group and stay.
    """
    with dropping_shuffles(docs.sparkSession):
        groups = cut_lineage(similar_documents(docs, width, similar).where("n_shingles > 0").groupBy("label", *KEY).agg(F.count("*").alias("rows")))
        first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), *KEY)).alias("first")
        chosen = cut_lineage(groups.groupBy("label").agg(first).select(*(F.col(f"first.{n}").alias(n) for n in KEY)))
        others = cut_lineage(with_results(groups, chosen, "left_anti").select(*KEY))
        repeated = cut_lineage(with_results(groups.where("rows > 1"), chosen, "left_semi").select(*KEY))
    single = select_documents(docs, others, "left_anti")
    if repeated.isEmpty():
        return single
    once = select_documents(single, repeated, "left_semi").dropDuplicates(["doc_id", "text"])
    return select_documents(single, repeated, "left_anti").unionByName(once)
