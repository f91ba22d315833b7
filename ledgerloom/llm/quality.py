"""Quality rules for documents: figures of each text, and boilerplate lines found across documents.

A line is normalised to its lower-case words. Lines that many different texts
of one host share are navigation, notices and the like; they are removed, and a
document that is depleted by that is rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.rows import KEY, keyed_texts, with_results
from ledgerloom.session import bounded_broadcast, cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
#: A line is boilerplate on more than this many different texts of a host, whatever else the host has.
FEWEST = 10
#: A document is depleted when boilerplate holds more than this share of its words.
DEPLETED = 0.5
WINDOW = 8


def _lines(text: Column) -> Column:
    """Hashes of the normalised lines; null for lines without letters."""
    plain = F.regexp_replace(F.lower(text), r"[\x00-\x09\x0B-\x60\x7B-\x7F]+", " ")
    return F.transform(F.split(plain, "\n"), lambda line: F.when(F.trim(line) != "", F.xxhash64(F.trim(line))))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur twice or more in the array."""
    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return F.element_at(F.transform(F.array(ordered), _covered_by_equals(window)), 1)

    def of_words(w: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(1), F.size(w) - (window - 1)), lambda i: F.xxhash64(F.slice(w, i, window)))
        count = F.transform(F.array(runs), lambda r: F.when(F.size(F.array_distinct(r)) == F.size(r), 0).otherwise(covered(r)))
        return F.when(F.size(w) < window, 0).otherwise(F.element_at(count, 1))

    return F.element_at(F.transform(F.array(words), of_words), 1)


def _covered_by_equals(window: int):
    """For sorted ``h, i`` entries: the words in the runs whose ``h`` occurs again."""
    def count(ordered: Column) -> Column:
        again = F.filter(ordered, lambda e, n: (e["h"] == F.get(ordered, n - 1)["h"]) | (e["h"] == F.get(ordered, n + 1)["h"]))
        places = F.array_sort(F.transform(again, lambda e: e["i"]))
        start = F.struct(F.lit(0).alias("end"), F.lit(0).alias("total"))
        return F.aggregate(places, start, lambda a, i: F.struct((i + window).alias("end"), (a["total"] + i + window - F.greatest(i, a["end"])).alias("total")),
                           lambda a: a["total"])
    return count


def text_figures(docs: DataFrame) -> DataFrame:
    """Figures of each text, for rules on single documents.

    ``doc_id, text_hash, text, n_words, word_chars, n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word
    that equal an earlier line) and ``n_repeat_words`` (words in runs of eight that occur twice or more).
    """
    rows = keyed_texts(docs).withColumn("words", F.array_remove(F.split("text", SPACE), ""))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD))
    dup_lines = F.element_at(F.transform(F.array(lines), lambda x: F.size(x) - F.size(F.array_distinct(x))), 1)
    figures = {"n_words": F.size("words"), "word_chars": F.length(F.array_join("words", "")),
               "n_symbols": F.length("text") - F.length(F.regexp_replace("text", r"[#*$%&|<>]+", "")), "n_dup_lines": dup_lines,
               "n_repeat_words": repeated_words(F.col("words"))}
    return rows.select(*KEY, "text", *(c.cast("long").alias(n) for n, c in figures.items()))


def boilerplate(docs: DataFrame, host: str, fewest: int = FEWEST) -> DataFrame:
    """``doc_id, text_hash, common``: the hashes of each text's lines that too many texts of its host have."""
    rows = docs.select(F.col(host).alias("host"), "doc_id", "text")
    rows = rows.select("host", *(c for c in (F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"))),
                       F.explode(F.array_compact(F.array_distinct(_lines(F.coalesce("text", F.lit("")))))).alias("line"))
    often = cut_lineage(rows.groupBy("host", "line").agg(F.count_distinct("text_hash").alias("n")).where(F.col("n") > fewest)
                        .select(F.col("host").alias("on"), F.col("line").alias("common_line")))
    return cut_lineage(rows.join(bounded_broadcast(often), F.col("host").eqNullSafe(F.col("on")) & (F.col("line") == F.col("common_line")))
                       .groupBy(*KEY).agg(F.collect_set("line").alias("common")))


def check_quality(docs: DataFrame, host: str = "source", fewest: int = FEWEST, depleted: float = DEPLETED) -> DataFrame:
    """Figures of each text, its text without boilerplate lines, and whether it is depleted.

    Returns a row for each row of ``docs``: the columns of :func:`text_figures`, ``kept_text``, ``n_kept`` (its words)
    and ``depleted``. Different texts are counted, so copies of one text don't make its lines common; a null host is
    a host of its own. Null and empty texts have no words and are not depleted.
    """
    rows = with_results(text_figures(docs), boilerplate(docs, host, fewest))
    lines = F.arrays_zip(F.split("text", "\n").alias("line"), _lines(F.col("text")).alias("hash"))
    left = F.filter(lines, lambda x: F.coalesce(~F.array_contains("common", x["hash"]), F.lit(True)))
    rows = rows.withColumn("kept_text", F.when(F.col("common").isNull(), F.col("text")).otherwise(F.array_join(F.transform(left, lambda x: x["line"]), "\n")))
    kept = F.when(F.col("common").isNull(), F.col("n_words")).otherwise(F.size(F.array_remove(F.split("kept_text", SPACE), "")).cast("long"))
    return rows.withColumn("n_kept", kept).drop("common").withColumn("depleted", F.col("n_words") - F.col("n_kept") > F.col("n_words") * depleted)
