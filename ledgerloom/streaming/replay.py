"""Replay of a stored table as an arriving stream of files (backfills, restarts).

A stored table has no arrival order of its own, so a replay names one: its
physical row order (file, then row index inside the file, read from Parquet's
hidden ``_metadata`` columns), or any columns such as ``loaded_at``. The rows
are cut into consecutive chunks in that order and each chunk is appended to a
landing folder as a separate write, so a file stream source picks the chunks
up one after the other, exactly like files landing over time.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.operators.ranking import ntile_of_position, with_global_position


def read_in_row_order(spark: SparkSession, path: str) -> DataFrame:
    """Read Parquet with ``_file`` and ``_row`` giving each row's physical place."""
    return spark.read.parquet(path).select(
        "*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def chunked(df: DataFrame, order: Sequence[Column], n_chunks: int) -> DataFrame:
    """Add ``_chunk`` (0-based): consecutive, near-equal slices of ``df`` in ``order``."""
    positioned = with_global_position(df, order)
    n = positioned.agg(F.count(F.lit(1))).scalar()
    return positioned.withColumn("_chunk", ntile_of_position(F.col("pos"), n, n_chunks) - 1).drop("pos")


def land_chunks(df: DataFrame, folder: str, chunks: Sequence[int]) -> None:
    """Append the given chunks to ``folder`` one write each, in the given order."""
    cols = [c for c in df.columns if c not in ("_chunk", "_file", "_row")]
    for k in chunks:
        df.where(F.col("_chunk") == k).select(*cols).write.mode("append").parquet(folder)


def chunk_by_group(df: DataFrame, group: str, order: Sequence[Column], n_chunks: int) -> DataFrame:
    """Add ``_chunk`` (0-based): up to ``n_chunks`` slices of whole ``group`` values, in the order of each group's first row.

    Used to land partner files whole, in their order, in a number of writes that
    does not grow with the number of files. The window runs over one row per
    group (files), not over rows; the join back is left to adaptive execution,
    which broadcasts the group list when it is small.
    """
    firsts = df.groupBy(group).agg(F.min(F.struct(*order)).alias("_first"))
    return df.join(firsts.select(group, (F.ntile(n_chunks).over(Window.orderBy("_first")) - 1).alias("_chunk")), group)
