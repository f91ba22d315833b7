"""Data-quality operators: rule violation counts and column profiles.

Row rules are evaluated in one pass as conditional counts, so checking ten
rules costs one scan and one single-row aggregate, whatever the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def rule_counts(df: DataFrame, rules: Sequence[tuple[str, Column, Column]]) -> DataFrame:
    """``rule, n_checked, n_failed`` for rules given as (name, applies, fails).

    A row counts as checked when ``applies`` is true and as failed when it also
    fails; a rule whose failure cannot be evaluated (null) counts as failed.
    """
    aggs = []
    for i, (_, applies, fails) in enumerate(rules):
        a = F.coalesce(applies, F.lit(False))
        aggs.append(F.count_if(a).alias(f"c{i}"))
        aggs.append(F.count_if(a & F.coalesce(fails, F.lit(True))).alias(f"f{i}"))
    one = df.agg(*aggs)
    stacked = ", ".join(f"'{name}', c{i}, f{i}" for i, (name, _, _) in enumerate(rules))
    return one.selectExpr(f"stack({len(rules)}, {stacked}) AS (rule, n_checked, n_failed)").select(
        "rule", F.col("n_checked").cast("bigint"), F.col("n_failed").cast("bigint"))


def profile_columns(df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, exact distinct non-null values, blanks and max length.

    Columns are unpivoted to (column, value-as-text) pairs and counted per
    distinct value first, so a frequent value collapses map-side and the
    per-column distinct counts never hold a whole column in one task. The text
    form is exact for the integer, text and timestamp types profiled here.
    """
    fields = df.schema.fields
    pairs = F.explode(F.array(*[
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.col(f.name).cast("string").alias("v"),
            F.lit(isinstance(f.dataType, StringType)).alias("is_text"),
        )
        for f in fields
    ])).alias("p")
    per_value = df.select(pairs).select("p.*").groupBy("column_name", "v", "is_text").agg(
        F.count(F.lit(1)).alias("c"))
    text = F.col("is_text")
    blank = F.when(F.col("v").isNotNull() & (F.trim("v") == ""), F.col("c")).otherwise(0)
    return per_value.groupBy("column_name", "is_text").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        F.coalesce(F.sum(F.when(F.col("v").isNull(), F.col("c"))), F.lit(0)).cast("bigint").alias("n_null"),
        F.count("v").cast("bigint").alias("n_distinct"),
        F.sum(blank).cast("bigint").alias("_blank"),
        F.max(F.char_length("v")).cast("int").alias("_len"),
    ).select(
        "column_name", "n_rows", "n_null", "n_distinct",
        F.when(text, F.col("_blank")).alias("n_blank"),
        F.when(text, F.col("_len")).alias("max_len"),
    )
