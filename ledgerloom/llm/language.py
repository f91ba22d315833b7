"""Language identification by rank-order profiles of character n-grams.

Each language is described by its most frequent n-grams (one to three
letters, words set off by blanks), in order of frequency. A document is
described in the same way and gets the language whose order differs least: the
out-of-place distance adds, for each of the document's n-grams, how far its
rank lies from the rank in the profile, and the profile's length if it is
missing there.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.llm import tokens
from ledgerloom.llm.rows import KEY, keyed_texts
from ledgerloom.session import ship_library

PROFILE = 400
UNKNOWN = "und"

_BLANK = 0x20
_letters = np.zeros(0, np.uint32)


def letter_table() -> np.ndarray:
    """For each code point its lower-case letter, or a blank if it is no letter."""
    global _letters
    if not len(_letters):
        table = np.full(0x110000, _BLANK, np.uint32)
        for c in range(0x110000):
            if chr(c).isalpha():
                low = chr(c).lower()
                table[c] = ord(low) if len(low) == 1 else c
        _letters = table
    return _letters


def ngrams(text: str) -> np.ndarray:
    """Codes of all n-grams of one to three letters; blanks only mark where a word begins or ends."""
    raw = np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)
    c = letter_table()[raw].astype(np.uint64)
    c = c[np.flatnonzero((c != _BLANK) | np.concatenate(([True], c[:-1] != _BLANK)))]
    if len(c) < 3:
        return np.zeros(0, np.uint64)
    two = (c[:-1] << np.uint64(21)) | c[1:]
    three = ((two[:-1] << np.uint64(21)) | c[2:])[c[1:-1] != _BLANK]
    return np.concatenate((c[c != _BLANK], two, three))


def ranked(grams: np.ndarray, size: int) -> np.ndarray:
    """The most frequent codes in order of frequency, equals by code."""
    code, count = np.unique(grams, return_counts=True)
    return code[np.lexsort((code, -count))[:size]]


@tokens.releasing
def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        _, offsets = tokens.text_bytes(batch["text"])
        # a text's n-grams take many times its own size, and again as much to be sorted
        for a, b in tokens.chunks(offsets, tokens.CHUNK // 4):
            langs, texts = batch["lang"][a:b].to_pylist(), batch["text"][a:b].to_pylist()
            for lang in sorted(set(langs)):
                own = [ngrams(t) for t, of in zip(texts, langs) if of == lang]
                code, count = np.unique(np.concatenate(own), return_counts=True)
                yield pa.record_batch([pa.array([lang] * len(code), pa.string()), pa.array(tokens.signed(code)), pa.array(count)],
                                      names=["lang", "code", "n"])


def train_profiles(docs: DataFrame, size: int = PROFILE) -> dict[str, np.ndarray]:
    """The ``size`` most frequent n-grams of each language, from all rows with a text and a ``lang``.

    The result holds ``size`` codes for each distinct label. It is empty if no row has both.
    """
    ship_library(docs.sparkSession)
    counts = (docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
              .mapInArrow(_count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n")))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "code")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size).toPandas()
    return {lang: own.sort_values("rank")["code"].to_numpy().view(np.uint64) for lang, own in sorted(top.groupby("lang"))}


def _predict(profiles: dict[str, np.ndarray], size: int) -> Callable:
    names = list(profiles)

    @tokens.releasing
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = np.unique(np.concatenate([*profiles.values(), np.zeros(0, np.uint64)]))
        place = np.full((len(names), len(codes) + 1), -1)
        for i, own in enumerate(profiles.values()):
            place[i, np.searchsorted(codes, own)] = np.arange(len(own))
        for batch in batches:
            langs, scores = [], []
            for text in batch["text"]:
                own = ranked(ngrams(text.as_py()), size)
                if not len(own) or not names:
                    langs.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                at = np.searchsorted(codes, own)
                at[codes[np.minimum(at, len(codes) - 1)] != own] = len(codes)
                there = place[:, at]
                far = np.where(there < 0, size, np.abs(there - np.arange(len(own)))).sum(axis=1)
                langs.append(names[int(far.argmin())])
                scores.append(1 - float(far.min()) / (size * len(own)))
            yield pa.record_batch([batch["doc_id"], batch["text_hash"], pa.array(langs, pa.string()), pa.array(scores, pa.float64())],
                                  names=[*KEY, "lang_pred", "score"])
    return run


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray], size: int = PROFILE) -> DataFrame:
    """The most likely language of each whole text.

    Returns a row for each row of ``docs``: ``doc_id, text_hash, lang_pred, score``. ``score`` falls from 1 (the
    n-grams rank as in the profile) to 0 (none is in it). A null text and a text without letters get ``und`` and 0;
    so does every text if there are no profiles. Of equally near languages the first by name is taken.
    """
    return keyed_texts(docs).mapInArrow(_predict(profiles, size), "doc_id long, text_hash long, lang_pred string, score double")
