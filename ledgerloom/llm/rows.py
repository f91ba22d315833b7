"""Shared handling of document rows.

A document row is known by its ``doc_id`` and the hash of its text, compared
null-safely. Rows without an id, repeated rows and rows that share an id but
not a text therefore all keep results of their own.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import bounded_broadcast, ship_library

KEY = ["doc_id", "text_hash"]


def keyed_texts(docs: DataFrame, *more: Column) -> DataFrame:
    """``doc_id``, ``text_hash`` and ``text`` of each row, and ``more`` columns; a null text becomes an empty one.

    The rows may go on to Python workers, so these are given the library.
    """
    ship_library(docs.sparkSession)
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"), *more)


def same(left: DataFrame, right: DataFrame, names: list[str]) -> Column:
    """Null-safe equality of the named columns."""
    return reduce(and_, (left[n].eqNullSafe(right[n]) for n in names))


def with_results(rows: DataFrame, results: DataFrame, how: str = "left", key: list[str] = KEY) -> DataFrame:
    """Join stored per-document ``results`` to ``rows``: by broadcast while they are few, else by a shuffle.

    ``results`` must come from a checkpoint, since its size is counted first.
    """
    results = results.withColumnsRenamed({n: f"_{n}" for n in key})
    match = reduce(and_, (F.col(n).eqNullSafe(F.col(f"_{n}")) for n in key))
    joined = rows.join(bounded_broadcast(results), match, how)
    return joined.drop(*(f"_{n}" for n in key))


def select_documents(docs: DataFrame, chosen: DataFrame, how: str) -> DataFrame:
    """The rows of ``docs``, all columns, that have (``left_semi``) or lack (``left_anti``) a key in ``chosen``."""
    chosen = chosen.select(*(F.col(n).alias(f"__{n}") for n in KEY))
    text_hash = F.xxhash64(F.coalesce(docs["text"], F.lit("")))
    return docs.join(bounded_broadcast(chosen), docs["doc_id"].eqNullSafe(F.col("__doc_id"))
                     & text_hash.eqNullSafe(F.col("__text_hash")), how)
