"""Score texts with a backoff n-gram model.

The next word's probability is its discounted share of what followed the last
two words. Where it never did, the probability left over after them is shared
out by the last word alone, and then by smoothed word frequency. All n-grams
are kept, whatever their count.

The texts are stored in blocks, with their words numbered. A block sends each
of its different n-grams once, sorted and packed by range of codes, and gets
back how often the training texts have it. So a very frequent n-gram is as
cheap as any other. Probability left over is only added up for states
that a text outside the training texts also has.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm import tokens
from ledgerloom.llm.rows import keyed_texts
from ledgerloom.session import dropping_shuffles, new_run_dir

#: Added to each word's count.
ADDED = 0.1
#: Taken from the count of each longer n-gram.
DISCOUNT = 0.5
#: Tokens for each range of codes; bounds what a task adds up at a time.
RANGE_TOKENS = 2_000_000
#: Blocks send sums of probabilities, and shares of an arc, in whole parts of this size, which pack well.
UNIT = 1 << 32

#: The token after the last word.
END = np.uint64(0x5851F42D4C957F2D)
_MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
#: Added to a count for each block that has the n-gram in a text outside the training texts.
_OUTSIDE = 1 << 40

_BLOCK = "block long, doc_id array<long>, text_hash array<long>, learned array<boolean>, scored array<boolean>, size array<int>, words binary, nth binary"
_SENT = "part int, block long, codes binary, counts binary"
_COUNTED = "words int, part int, block long, counts binary, different long"
_STATES = ("part int, block long, codes binary, arcs binary, mass binary, wanted binary, wanted_by binary,"
           " doc_id array<long>, text_hash array<long>, figures binary")
_SETTLED = "block long, nth binary, left binary, doc_id array<long>, text_hash array<long>, figures binary"
_FIGURES = "doc_id long, text_hash long, n_tokens double, n_known double, base double, score double"


def read_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The tokens of each text, each closed by an end, and the number of tokens of each text."""
    words = tokens.split_words(data, offsets, tokens.UNSPACED, fold=True)
    return np.insert(words.code, words.first[1:], END), np.diff(words.first) + 1


def _pack(values: np.ndarray) -> bytes:
    """Compressed values after their number, with all first bytes first, then all second ones, since high bytes are often equal."""
    planes = np.ascontiguousarray(values.view(np.uint8).reshape(-1, values.itemsize).T)
    return len(values).to_bytes(8, "little") + pa.compress(planes, codec="zstd", asbytes=True)


def _unpack(packed: pa.Scalar, kind: type) -> np.ndarray:
    data, width = packed.as_buffer(), np.dtype(kind).itemsize
    planes = pa.decompress(data.slice(8), int.from_bytes(data.slice(0, 8).to_pybytes(), "little") * width, codec="zstd")
    return np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(width, -1).T).view(kind).reshape(-1)


def _pack_sorted(codes: np.ndarray) -> bytes:
    return _pack(np.diff(codes, prepend=np.uint64(0)))


def _unpack_sorted(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(_unpack(packed, np.uint64), dtype=np.uint64)


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order that sorts the keys, where each different key starts in it, and how often each occurs."""
    order = np.argsort(keys)
    ranked = keys[order]
    new = np.ones(len(keys), bool)
    new[1:] = ranked[1:] != ranked[:-1]
    first = np.flatnonzero(new)
    return order, first, np.diff(first, append=len(keys))


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, first) if len(first) else values[:0]


def _cuts(codes: np.ndarray, parts: int) -> np.ndarray:
    """Where each of ``parts`` equal ranges of 64-bit codes starts in sorted ``codes``, and the end."""
    edges = np.array([(i << 64) // parts for i in range(parts)], np.uint64)
    return np.append(np.searchsorted(codes, edges), len(codes))


@tokens.releasing
def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data, offsets = tokens.text_bytes(batch["text"])
        for a, b in tokens.chunks(offsets):
            code, size = read_tokens(data, offsets[a : b + 1])
            order, first, times = _groups(code)
            # frequent words get small numbers, which pack better
            often = np.argsort(-times, kind="stable")
            number = np.empty(len(first), np.int32)
            number[often] = np.arange(len(first))
            nth = np.empty(len(code), np.int32)
            nth[order] = np.repeat(number, times)
            yield pa.RecordBatch.from_pylist([{
                "block": secrets.randbits(63), **{c: batch[c][a:b].to_pylist() for c in ("doc_id", "text_hash", "learned", "scored")}, "size": size.tolist(),
                "words": _pack(code[order[first]][often]), "nth": _pack(nth),
            }], pa.schema([("block", pa.int64()), ("doc_id", pa.list_(pa.int64())), ("text_hash", pa.list_(pa.int64())), ("learned", pa.list_(pa.bool_())),
                           ("scored", pa.list_(pa.bool_())), ("size", pa.list_(pa.int32())), ("words", pa.binary()), ("nth", pa.binary())]))


class _Block:
    """The tokens of a stored block, the number of the text each belongs to, and whose texts these are."""

    def __init__(self, row: pa.RecordBatch | pa.Table, i: int = 0) -> None:
        flags = {c: np.array(row[c][i].as_py(), bool) for c in ("learned", "scored")}
        size = np.array(row["size"][i].as_py(), np.int64)
        self.code = _unpack(row["words"][i], np.uint64)[_unpack(row["nth"][i], np.int32)]
        self.text = np.repeat(np.arange(len(size)), size)
        self.size, self.scored = size, flags["scored"]
        self.learned, self.outside = flags["learned"][self.text], (flags["scored"] & ~flags["learned"])[self.text]

    def ngrams(self, words: int) -> tuple[np.ndarray, np.ndarray]:
        """The codes of all n-grams of so many words, and where each ends."""
        code = self.code
        for n in range(1, words):
            code = _extended(code[:-1], self.code[n:])
        at = np.flatnonzero(self.text[words - 1 :] == self.text[: len(self.text) - words + 1])
        return code[at], at + words - 1


def _extended(history: np.ndarray, word: np.ndarray) -> np.ndarray:
    """The code of an n-gram: its history's code mixed with that of its last word."""
    code = history * _MIX[0] + word
    code = (code ^ (code >> np.uint64(32))) * _MIX[1]
    return code ^ (code >> np.uint64(29))


def _send(words: int, parts: int) -> Callable:
    """Each block's different n-grams of so many words, by range of codes."""
    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = _Block(batch, i)
                keys, at = block.ngrams(words)
                order, first, _ = _groups(keys)
                codes, at = keys[order[first]], at[order]
                counts = _sums(block.learned[at].astype(np.int64), first)
                if words < 3:  # triples are no states
                    counts += _OUTSIDE * (_sums(block.outside[at].astype(np.int64), first) > 0)
                cuts = _cuts(codes, parts)
                for part in np.flatnonzero(np.diff(cuts)).tolist():
                    mine = slice(cuts[part], cuts[part + 1])
                    yield pa.record_batch([pa.array([part], pa.int32()), batch["block"][i : i + 1], pa.array([_pack_sorted(codes[mine])], pa.binary()),
                                           pa.array([_pack(counts[mine])], pa.binary())], names=["part", "block", "codes", "counts"])
    return run


def _count(words: int) -> Callable:
    """Add up one range of codes and answer each block in the order in which it asked."""
    def run(sent: pa.Table) -> pa.Table:
        codes = [_unpack_sorted(c) for c in sent["codes"]]
        order, first, times = _groups(np.concatenate(codes))
        total = _sums(np.concatenate([_unpack(c, np.int64) for c in sent["counts"]])[order], first)
        total = total % _OUTSIDE + _OUTSIDE * (total >= _OUTSIDE)
        answer = np.empty(len(order), np.int64)
        answer[order] = np.repeat(total, times)
        answers = np.split(answer, np.cumsum([len(c) for c in codes])[:-1])
        different = np.zeros(len(codes), np.int64)
        different[0] = np.count_nonzero(total % _OUTSIDE)
        return pa.table({"words": pa.array([words] * len(codes), pa.int32()), "part": sent["part"], "block": sent["block"],
                         "counts": pa.array([_pack(a) for a in answers], pa.binary()), "different": different})
    return run


def _walk(parts: int, smoothed: float) -> Callable:
    """Score a block's texts but for what is left over after its states, which is asked for, and send what the block adds to that."""
    def run(stored: pa.Table, counted: pa.Table) -> pa.Table:
        block, words = _Block(stored), counted["words"].to_numpy()
        # for each token, how often the n-gram that ends with it was learned, whether an outside text has it, and its code
        times, outside, codes = ([np.zeros(len(block.code), kind) for _ in range(3)] for kind in (np.int64, bool, np.uint64))
        ends = []
        for n in range(3):
            keys, at = block.ngrams(n + 1)
            rows = np.flatnonzero(words == n + 1)
            rows = rows[np.argsort(counted["part"].to_numpy()[rows])]
            order, _, repeated = _groups(keys)
            answer = np.repeat(np.concatenate([np.zeros(0, np.int64), *(_unpack(counted["counts"][int(r)], np.int64) for r in rows)]), repeated)
            times[n][at[order]], outside[n][at[order]], codes[n][at] = answer % _OUTSIDE, answer >= _OUTSIDE, keys
            ends.append(at)
        (n1, n2, n3), (wanted1, wanted2, _), (_, two, three), state2 = times, outside, ends, codes[1]

        p1 = (n1 + ADDED) / smoothed
        p2 = np.zeros(len(p1))
        seen2, seen3 = two[n2[two] > 0], three[n3[three] > 0]
        p2[seen2] = (n2[seen2] - DISCOUNT) / n1[seen2 - 1]
        base = np.log10(p1)
        score = base.copy()
        score[seen2] = np.log10(p2[seen2])
        lost2 = two[(n2[two] == 0) & (n1[two - 1] > 0) & block.scored[block.text[two]]]
        lost2 = lost2[n3[lost2] == 0]
        lost3 = three[(n3[three] == 0) & (n2[three - 1] > 0) & block.scored[block.text[three]]]
        score[lost2] -= np.log10(n1[lost2 - 1])
        score[lost3] -= np.log10(n2[lost3 - 1])
        score[seen3] = np.log10((n3[seen3] - DISCOUNT) / n2[seen3 - 1])

        # every occurrence adds its share of one arc, so that all blocks together add each arc once
        arc2 = seen2[block.learned[seen2] & wanted1[seen2 - 1]]
        arc3 = seen3[block.learned[seen3] & wanted2[seen3 - 1]]
        keys = np.concatenate((block.code[arc2 - 1], state2[arc3 - 1]))
        share = 1 / np.concatenate((n2[arc2], n3[arc3]))
        order, first, _ = _groups(keys)
        codes, arcs = keys[order[first]], np.rint(_sums(share[order], first) * UNIT).astype(np.int64)
        mass = np.rint(_sums((share * np.concatenate((p1[arc2], p2[arc3])))[order], first) * UNIT).astype(np.int64)
        asked, by = np.concatenate((block.code[lost2 - 1], state2[lost3 - 1])), block.text[np.concatenate((lost2, lost3))]
        order = np.argsort(asked)
        asked, by = asked[order], by[order]

        number, rows = stored["block"][0].as_py(), []
        own, theirs = _cuts(codes, parts), _cuts(asked, parts)
        for i in np.flatnonzero(np.diff(own) + np.diff(theirs)).tolist():
            a, b = slice(own[i], own[i + 1]), slice(theirs[i], theirs[i + 1])
            rows.append({"part": i, "block": number, "codes": _pack_sorted(codes[a]), "arcs": _pack(arcs[a]), "mass": _pack(mass[a]),
                         "wanted": _pack_sorted(asked[b]), "wanted_by": _pack(by[b])})
        n = len(block.size)
        figures = np.stack([block.size.astype(float), *(np.bincount(block.text, x, n) for x in (n1 > 0, base, score))])
        if block.scored.any():
            rows.append({"part": -1 - number % parts, "block": number, "doc_id": stored["doc_id"][0].as_py(), "text_hash": stored["text_hash"][0].as_py(),
                         "figures": np.where(block.scored, figures, np.nan).tobytes()})
        binary, longs = pa.binary(), pa.list_(pa.int64())
        return pa.Table.from_pylist(rows, pa.schema([
            ("part", pa.int32()), ("block", pa.int64()), *((c, binary) for c in ("codes", "arcs", "mass", "wanted", "wanted_by")),
            ("doc_id", longs), ("text_hash", longs), ("figures", binary)]))
    return run


def _settle(sent: pa.Table) -> pa.Table:
    """The logarithms of what is left over after the states that each block asked for, by text; the texts' own figures are passed on."""
    longs = pa.list_(pa.int64())
    schema = pa.schema([("block", pa.int64()), ("nth", pa.binary()), ("left", pa.binary()), ("doc_id", longs), ("text_hash", longs), ("figures", pa.binary())])
    if sent["part"][0].as_py() < 0:
        return sent.select(["block", "wanted", "wanted_by", "doc_id", "text_hash", "figures"]).rename_columns(schema.names)
    codes = np.concatenate([_unpack_sorted(c) for c in sent["codes"]])
    order, first, _ = _groups(codes)
    arcs, mass = (_sums(np.concatenate([_unpack(x, np.int64) for x in sent[c]])[order], first) / UNIT for c in ("arcs", "mass"))
    codes, left, rows = codes[order[first]], np.log10(arcs * DISCOUNT / np.maximum(1 - mass, 1e-12)), []
    for i in range(len(sent)):
        nth, of = np.unique(_unpack(sent["wanted_by"][i], np.int64), return_inverse=True)
        if len(nth):
            total = np.bincount(of, left[np.searchsorted(codes, _unpack_sorted(sent["wanted"][i]))])
            rows.append({"block": sent["block"][i].as_py(), "nth": _pack(nth), "left": _pack(total)})
    return pa.Table.from_pylist(rows, schema)


def _total(settled: pa.Table) -> pa.Table:
    """A row for each text to be scored of one block."""
    own = next(i for i in range(len(settled)) if settled["figures"][i].is_valid)
    n_tokens, n_known, base, score = np.frombuffer(settled["figures"][own].as_buffer()).reshape(4, -1).copy()
    for i in range(len(settled)):
        if i != own:
            score[_unpack(settled["nth"][i], np.int64)] += _unpack(settled["left"][i], np.float64)
    there = np.flatnonzero(~np.isnan(n_tokens))
    ids = {c: pa.array(settled[c][own].as_py(), pa.int64()).take(pa.array(there)) for c in ("doc_id", "text_hash")}
    return pa.table(ids | {"n_tokens": n_tokens[there], "n_known": n_known[there], "base": base[there], "score": score[there]})


def score_texts(docs: DataFrame, training: DataFrame | Column, frequent: float | None = None) -> DataFrame:
    """Log-probability of each whole text under a model of the ``training`` texts.

    ``training`` is a table of its own or a condition that picks rows of ``docs``, which are then read only once.
    Tokens are runs of anything but white space, A-Z folded, and one end per text. Returns a row for each row of
    ``docs``: ``doc_id, text_hash, n_tokens, n_known`` (tokens that the training texts have), ``train_tokens``,
    ``base_score`` (by smoothed word frequency alone) and ``score`` (by the model), both log10. An empty or
    null text is just its end. Without training texts all tokens are unknown. ``frequent`` has no effect; it is
    accepted because earlier versions took it.
    """
    spark = docs.sparkSession
    folder = new_run_dir(spark, "likelihood")
    yes, no = F.lit(True), F.lit(False)
    if isinstance(training, Column):
        texts = keyed_texts(docs, F.coalesce(training, no).alias("learned"), yes.alias("scored"))
    else:
        texts = keyed_texts(docs, no.alias("learned"), yes.alias("scored")).unionAll(keyed_texts(training, yes.alias("learned"), no.alias("scored")))

    def stored(rows: DataFrame, name: str) -> DataFrame:
        with dropping_shuffles(spark):
            rows.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    blocks = stored(texts.mapInArrow(_blocks, _BLOCK), "blocks")
    sizes = blocks.select(F.explode(F.arrays_zip("size", "learned")).alias("text")).agg(F.sum("text.size"), F.sum(F.when(F.col("text.learned"), F.col("text.size"))))
    n, total = (x or 0 for x in sizes.first())
    parts = n // RANGE_TOKENS + 1
    # one length after the other, so that only one's n-grams are on disk
    counts = [stored(blocks.mapInArrow(_send(words, parts), _SENT).groupBy("part").applyInArrow(_count(words), _COUNTED), f"counts-{words}") for words in (1, 2, 3)]
    different = counts[0].agg(F.sum("different")).first()[0] or 0
    counted = counts[0].unionAll(counts[1]).unionAll(counts[2])
    smoothed = total + ADDED * (different + 1)
    walked = blocks.groupBy("block").cogroup(counted.drop("different").groupBy("block")).applyInArrow(_walk(parts, smoothed), _STATES)
    each = walked.groupBy("part").applyInArrow(_settle, _SETTLED).groupBy("block").applyInArrow(_total, _FIGURES)
    return each.select("doc_id", "text_hash", *(F.col(c).cast("long").alias(c) for c in ("n_tokens", "n_known")), F.lit(total).cast("long").alias("train_tokens"),
                       F.col("base").alias("base_score"), "score")
