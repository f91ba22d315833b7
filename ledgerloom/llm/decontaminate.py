"""Find passages of a benchmark in documents by winnowed fingerprints.

Every document and every benchmark item keeps the smallest hash of ``gram``
neighbouring words in each span of ``span`` words. A span that both hold has
the same smallest hash in both, so a join of the fingerprints names every item
that shares a span with a document. Each such meeting is then extended to all
spans that the two share, wherever they stand. A fingerprint counts once for
each text, however often its words are repeated. Items shorter than a span are
fingerprinted as a whole and looked up at every position.

Words are runs of digits, letters a-z (A-Z folded) and non-ASCII characters.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import tokens
from ledgerloom.llm.rows import KEY, keyed_texts, select_documents, with_results
from ledgerloom.session import bounded_broadcast, cut_lineage

SPAN = 10
GRAM = 5


def winnow(words: tokens.Words, span: int, gram: int) -> np.ndarray:
    """Positions of the smallest (of equals: last) ``gram``-word hash in each span of ``span`` words."""
    grams, n = tokens.rolling(words.code, gram), len(words.code) - span + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    best, at = grams[:n].copy(), np.arange(n)
    for step in range(1, span - gram + 1):
        smaller = grams[step : step + n] <= best
        best[smaller] = grams[step : step + n][smaller]
        at[smaller] = np.flatnonzero(smaller) + step
    keep = np.zeros(len(grams), bool)
    keep[at[words.room()[:n] >= span]] = True
    return np.flatnonzero(keep)


def _distinct(words: tokens.Words, at: np.ndarray, code: np.ndarray) -> pa.Array:
    """For each text, the different values of ``code``, which stand at the word positions ``at``."""
    text = np.searchsorted(words.first, at, "right") - 1
    order = np.lexsort((code, text))
    text, code = text[order], code[order]
    new = np.ones(len(code), bool)
    new[1:] = (text[1:] != text[:-1]) | (code[1:] != code[:-1])
    return tokens.list_column(tokens.signed(code[new]), np.searchsorted(text[new], np.arange(len(words.first))), pa.int64())


def _whole_spans(words: tokens.Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of all runs of ``width`` words within one text."""
    code = tokens.rolling(words.code, width)
    at = np.flatnonzero(words.room()[: len(code)] >= width)
    return at, code[at]


def _document_fingerprints(span: int, gram: int, short: list[int]) -> Callable:
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tokens.text_bytes(batch["text"])
            for a, b in tokens.chunks(offsets):
                words = tokens.split_words(data, offsets[a : b + 1], tokens.ALPHANUMERIC, fold=True)
                at = winnow(words, span, gram)
                found = [(at, tokens.rolling(words.code, gram)[at]), *(_whole_spans(words, width) for width in short)]
                yield pa.record_batch([batch["doc_id"][a:b], batch["text_hash"][a:b], _distinct(words, *map(np.concatenate, zip(*found)))],
                                      names=[*KEY, "code"])
    return run


def _item_fingerprints(span: int, gram: int) -> Callable:
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data, offsets = tokens.text_bytes(batch["text"])
            words = tokens.split_words(data, offsets, tokens.ALPHANUMERIC, fold=True)
            size = np.diff(words.first)
            at = winnow(words, span, gram)
            marks, spans = [(at, tokens.rolling(words.code, gram)[at])], [_whole_spans(words, span)]
            for width in np.unique(size[(size > 0) & (size < span)]):
                at, code = _whole_spans(words, int(width))
                whole = np.isin(at, words.first[:-1][size == width])
                marks.append((at[whole], code[whole]))
                spans.append(marks[-1])
            yield pa.record_batch([batch["item_id"], batch["text_hash"], pa.array(np.minimum(size, span), pa.int32()),
                                   *(_distinct(words, *map(np.concatenate, zip(*found))) for found in (spans, marks))],
                                  names=["item_id", "item_hash", "width", "spans", "code"])
    return run


def _extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Mark the words of each document that lie in a span of one of the items it has met."""
    for batch in batches:
        data, offsets = tokens.text_bytes(batch["text"])
        for a, b in tokens.chunks(offsets):
            words = tokens.split_words(data, offsets[a : b + 1], tokens.ALPHANUMERIC, fold=True)
            spans, items = [[] for _ in range(a, b)], [[] for _ in range(a, b)]
            met = batch["met"][a:b]
            for i in np.flatnonzero(met.is_valid().to_numpy(zero_copy_only=False)):
                code = words.code[words.first[i] : words.first[i + 1]]
                ids, widths, known = met[int(i)].values.flatten()
                runs = {width: tokens.signed(tokens.rolling(code, width)) for width in set(widths.to_pylist())}
                covers, found = np.zeros(len(code) + 1, np.int64), set()
                for item, width, own in zip(ids.to_pylist(), widths.to_pylist(), known):
                    at = np.flatnonzero(np.isin(runs[width], own.values.to_numpy()))
                    covers[at] += 1
                    covers[at + width] -= 1
                    if len(at):
                        found.add(item)
                edges = np.flatnonzero(np.diff(np.cumsum(covers) > 0, prepend=False))
                spans[i] = [{"start": int(s), "end": int(e)} for s, e in edges.reshape(-1, 2)]
                items[i] = sorted(found - {None})
            yield pa.record_batch([batch["doc_id"][a:b], batch["text_hash"][a:b], pa.array(np.diff(words.first), pa.int64()),
                                   pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                                   pa.array(items, pa.list_(pa.int64()))], names=[*KEY, "n_words", "spans", "items"])


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, span: int = SPAN, gram: int = GRAM) -> DataFrame:
    """Words of each document that lie in a passage of the benchmark.

    ``docs`` has ``doc_id, text``, ``benchmark`` has ``item_id, text``; other columns are ignored. A passage is
    ``span`` consecutive words of an item, or the whole of a shorter item that has words. Returns a row for each
    row of ``docs``: ``doc_id, text_hash, n_words``, the hit word ranges ``spans`` (from 0, end exclusive, sorted,
    disjoint) and the sorted ids ``items`` of the items met. Null and empty texts have no words. An item without
    an id marks words but is not listed; repeated items count once.
    """
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), F.coalesce("text", F.lit("")).alias("text")) \
        .withColumn("text_hash", F.xxhash64("item_id", "text")).distinct()
    items = cut_lineage(items.mapInArrow(
        _item_fingerprints(span, gram), "item_id long, item_hash long, width int, spans array<long>, code array<long>").where("width > 0"))
    short = [r.width for r in items.where(F.col("width") < span).select("width").distinct().collect()]
    marks = items.select("item_hash", F.explode("code").alias("code"))

    texts = keyed_texts(docs)
    prints = texts.mapInArrow(_document_fingerprints(span, gram, short), "doc_id long, text_hash long, code array<long>")
    met = (prints.select(*KEY, F.explode("code").alias("code"))
           .join(bounded_broadcast(marks), "code").select(*KEY, "item_hash").distinct()
           .join(bounded_broadcast(items.drop("code")), "item_hash")
           .groupBy(*KEY).agg(F.collect_list(F.struct("item_id", "width", "spans")).alias("met")))
    return with_results(texts, cut_lineage(met)).mapInArrow(
        tokens.releasing(_extend), "doc_id long, text_hash long, n_words long, spans array<struct<start:long,end:long>>, items array<long>")


def without_benchmark(docs: DataFrame, benchmark: DataFrame, span: int = SPAN) -> DataFrame:
    """The documents, with all their columns, that share no passage with the benchmark."""
    found = benchmark_passages(docs, benchmark, span).where(F.size("spans") > 0).select(*KEY).distinct()
    return select_documents(docs, cut_lineage(found), "left_anti")
