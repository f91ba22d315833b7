"""Remove passages that an earlier document already has.

A window is ``window`` consecutive words. Consecutive windows of a document
that share a minimiser, the smallest hash of ``core`` neighbouring words in
them, form one run. Equal windows have equal minimisers, so only runs whose
minimiser occurs under two or more document ids can repeat anything. Equal runs
merge; where different ones share a minimiser, each travels as one packed string
of words. Their windows are then counted by two 64-bit hashes over all strings, so
that a frequent minimiser is not counted in one place.

Words are runs of anything but white space, compared unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import tokens
from ledgerloom.llm.rows import KEY, keyed_texts, with_results
from ledgerloom.session import cut_lineage

WINDOW = 50
CORE = 25

#: Makes the second of the two hashes that name a window.
_SECOND = np.uint64(0xA0761D6478BD642F)
SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))


def window_runs(words: tokens.Words, window: int, core: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window, number of windows and minimiser of each run, in word order."""
    low = tokens.sliding_min(tokens.rolling(words.code, core), window - core + 1)
    at = np.flatnonzero(words.room()[: len(low)] >= window)
    if not len(at):
        return at, at, np.zeros(0, np.uint64)
    new = np.concatenate(([True], (np.diff(at) > 1) | (low[at[1:]] != low[at[:-1]])))
    begin = np.flatnonzero(new)
    return at[begin], np.diff(np.append(begin, len(at))), low[at[begin]]


def _runs(window: int, core: int, brief: bool) -> Callable:
    """Rows of runs; ``brief``: only each document's minimisers."""
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tokens.text_bytes(batch["text"])
            for a, b in tokens.chunks(offsets):
                words = tokens.split_words(data, offsets[a : b + 1], tokens.UNSPACED)
                at, n, low = window_runs(words, window, core)
                text = np.searchsorted(words.first, at, "right") - 1
                ids, low = batch["doc_id"].take(pa.array(a + text)), pa.array(tokens.signed(low))
                if brief:
                    yield pa.record_batch([ids, low], names=["doc_id", "low"])
                else:
                    string = tokens.sequence_codes(words.code, at, at + n + window - 1)
                    yield pa.record_batch([ids, batch["text_hash"].take(pa.array(a + text)), low, pa.array(tokens.signed(string)),
                                           pa.array((at - words.first[text]).astype(np.int32)), pa.array(n.astype(np.int32))],
                                          names=[*KEY, "low", "string", "at", "n"])
    return run


def _pack(window: int) -> Callable:
    """Each listed run as one packed string."""
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tokens.text_bytes(batch["text"])
            for i, runs in enumerate(batch["runs"]):
                words, runs = bytes(data[offsets[i] : offsets[i + 1]]).split(), runs.as_py()
                packed = [b" ".join(words[r["at"] : r["at"] + r["n"] + window - 1]) for r in runs]
                yield pa.record_batch([*(pa.array([r[c] for r in runs], pa.int64()) for c in ("low", "string", "first_id", "last_id")),
                                       pa.array(packed, pa.binary()).cast(pa.string())], names=["low", "string", "first_id", "last_id", "packed"])
    return run


def _windows(window: int) -> Callable:
    """The windows of each packed string, named by two hashes."""
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tokens.text_bytes(batch["packed"])
            for a, b in tokens.chunks(offsets):
                words = tokens.split_words(data, offsets[a : b + 1], tokens.UNSPACED)
                one, two = tokens.rolling(words.code, window), tokens.rolling(tokens.mix(words.code ^ _SECOND), window)
                at = np.flatnonzero(words.room()[: len(one)] >= window)
                text = np.searchsorted(words.first, at, "right") - 1
                own = [batch[n].take(pa.array(a + text)) for n in ("low", "string", "first_id", "last_id")]
                yield pa.record_batch([*own, pa.array((at - words.first[text]).astype(np.int32)), pa.array(tokens.signed(one[at])),
                                       pa.array(tokens.signed(two[at]))], names=["low", "string", "first_id", "last_id", "nth", "w1", "w2"])
    return run


def _merge(window: int) -> Callable:
    """Join a document's ranges of repeated windows to disjoint ranges of words."""
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            merged = []
            for lists in batch["ranges"]:
                spans: list[dict[str, int]] = []
                for start, end in sorted((r["from"], r["to"] + window - 1) for own in lists.as_py() for r in own):
                    if spans and start <= spans[-1]["end"]:
                        spans[-1]["end"] = max(end, spans[-1]["end"])
                    else:
                        spans.append({"start": start, "end": end})
                merged.append(spans)
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(merged, SPANS)], names=[*KEY, "spans"])
    return run


@tokens.releasing
def _keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = tokens.text_bytes(batch["text"])
        n_words, n_removed, kept = [], [], []
        for i, spans in enumerate(batch["spans"]):
            words = bytes(data[offsets[i] : offsets[i + 1]]).split()
            n_words.append(len(words))
            for s in reversed(spans.as_py() or []):
                del words[s["start"] : s["end"]]
            n_removed.append(n_words[-1] - len(words))
            kept.append(b" ".join(words))
        yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                               batch["spans"], pa.array(kept, pa.binary()).cast(pa.string())],
                              names=[*KEY, "n_words", "n_removed", "spans", "kept_text"])


def repeated_spans(docs: DataFrame, window: int = WINDOW, core: int = CORE) -> DataFrame:
    """Word ranges of each document covered by windows that also start in a document with a smaller id.

    Returns ``doc_id, text_hash, spans`` for the documents that have any, stored in the checkpoint folder.
    """
    texts = keyed_texts(docs).where(F.col("doc_id").isNotNull())
    shared = cut_lineage(texts.mapInArrow(_runs(window, core, True), "doc_id long, low long").groupBy("low")
                         .agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("low"))
    runs = cut_lineage(texts.mapInArrow(_runs(window, core, False), "doc_id long, text_hash long, low long, string long, at int, n int")
                       .join(shared, "low"))

    # equal strings merge; a minimiser with one string left has nothing more to compare
    strings = cut_lineage(runs.groupBy("low", "string").agg(F.min(F.struct(*KEY, "at", "n")).alias("run"), F.max("doc_id").alias("last_id")))
    several = cut_lineage(strings.groupBy("low").agg(F.count("*").alias("strings")).where("strings > 1").select("low"))
    whole = (strings.join(several, "low", "left_anti").where("run.doc_id < last_id")
             .select("low", "string", F.array(F.struct(F.lit(0).alias("from"), F.col("run.n").alias("to"), F.col("run.doc_id").alias("first_id"))).alias("ranges")))

    listed = strings.join(several, "low").select(F.col("run.doc_id").alias("doc_id"), F.col("run.text_hash").alias("text_hash"), F.struct(
        "low", "string", F.col("run.doc_id").alias("first_id"), "last_id", F.col("run.at").alias("at"), F.col("run.n").alias("n")).alias("run"))
    packed = (with_results(texts, cut_lineage(listed.groupBy(*KEY).agg(F.collect_list("run").alias("runs"))), "inner")
              .mapInArrow(_pack(window), "low long, string long, first_id long, last_id long, packed string"))
    windows = packed.repartition("low", "string").mapInArrow(
        _windows(window), "low long, string long, first_id long, last_id long, nth int, w1 long, w2 long")
    repeated = cut_lineage(windows.groupBy("w1", "w2").agg(F.min("first_id").alias("first_id"), F.max("last_id").alias("last_id"))
                           .where("first_id < last_id").drop("last_id"))
    judged = (windows.select("low", "string", "nth", "w1", "w2").join(repeated, ["w1", "w2"]).groupBy("low", "string")
              .agg(F.collect_list(F.struct(F.col("nth").alias("from"), (F.col("nth") + 1).alias("to"), "first_id")).alias("ranges")))

    ranges = F.expr("transform(filter(ranges, r -> r.first_id < doc_id), r -> struct(at + r.from as from, at + r.to as to))")
    return cut_lineage(runs.join(cut_lineage(whole.union(judged)), ["low", "string"]).select(*KEY, ranges.alias("ranges"))
                       .where(F.size("ranges") > 0).groupBy(*KEY).agg(F.collect_list("ranges").alias("ranges"))
                       .mapInArrow(_merge(window), "doc_id long, text_hash long, spans array<struct<start:long,end:long>>"))


def remove_repeats(docs: DataFrame, window: int = WINDOW, core: int = CORE) -> DataFrame:
    """Each document without the words that repeat a passage of a document with a smaller id.

    Returns a row for each row of ``docs``: ``doc_id, text_hash, n_words, n_removed``, the removed word ranges
    ``spans`` (null: none) and ``kept_text``, the other words joined by single blanks. Windows are judged on the
    input, not on what is left. A document without an id neither loses words nor takes any from others; rows with
    the same id leave each other alone. Null and empty texts have no words.
    """
    return with_results(keyed_texts(docs), repeated_spans(docs, window, core)).mapInArrow(
        _keep, "doc_id long, text_hash long, n_words long, n_removed long, spans array<struct<start:long,end:long>>, kept_text string")
