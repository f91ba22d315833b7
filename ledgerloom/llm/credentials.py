"""Find credentials in documents through an inverted index of trigrams.

Each rule's pattern is turned into a Boolean query: texts that it must contain,
each as the trigrams of its alternatives. The postings of these trigrams are
intersected, and only the documents left are searched with the pattern itself.
A rule whose pattern implies no trigram searches every document.
"""

from __future__ import annotations

from re import _parser as pattern_parser
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.rows import KEY, keyed_texts, select_documents, with_results
from ledgerloom.session import bounded_broadcast, cut_lineage


class Rule(NamedTuple):
    """``group`` of a match (0: all of it) must have at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
    Rule("slack", r"xox[baprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)
_MOST = 64


def _literals(tree: list) -> list[set[str] | None]:
    """The parts of a parsed pattern in order: the texts that a part can be, or None if they can't be listed."""
    parts: list[set[str] | None] = []
    for kind, value in tree:
        kind = str(kind)
        if kind == "LITERAL":
            parts.append({chr(value).lower()})
        elif kind == "SUBPATTERN":
            parts += _literals(value[3])
        elif kind == "BRANCH":
            parts.append(_any([_joined(_literals(x)) for x in value[1]]))
        elif kind == "MAX_REPEAT" and value[:2] == (0, 1):
            parts.append(_any([{""}, _joined(_literals(value[2]))]))
        elif kind != "AT":
            parts.append(None)
    return parts


def _any(options: list[set[str] | None]) -> set[str] | None:
    return None if None in options else set().union(*options)


def _joined(parts: list[set[str] | None]) -> set[str] | None:
    texts = {""}
    for part in parts:
        if part is None or len(texts) * len(part) > _MOST:
            return None
        texts = {a + b for a in texts for b in part}
    return texts


def trigram_query(pattern: str) -> list[list[set[str]]]:
    """What each match of a pattern must contain, in lower case.

    Every entry of the result must hold; an entry holds if all trigrams of one of its sets occur.
    """
    runs: list[list[set[str]]] = [[]]
    for part in _literals(list(pattern_parser.parse(pattern))):
        if part is None:
            runs.append([])
        elif _joined([*runs[-1], part]) is None:
            runs.append([part])
        else:
            runs[-1].append(part)
    options = [_joined(run) or {""} for run in runs]
    return [[{x[i : i + 3] for i in range(len(x) - 2)} for x in sorted(texts)] for texts in options if min(map(len, texts)) > 2]


def trigram_postings(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """``doc_id, text_hash, trigram``: which of the trigrams each text contains, regardless of case."""
    low = texts.select(*KEY, F.lower("text").alias("low"))
    there = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(t)) for t in trigrams)))
    return low.select(*KEY, F.explode(there).alias("trigram"))


def candidates(spark: SparkSession, texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """``doc_id, text_hash, kinds``: the rules whose queries each text meets. None if no rule has a query."""
    rows = [(rule.kind, n, entry, option, trigram, len(trigrams)) for rule in rules
            for query in [trigram_query(rule.pattern)] for n in [len(query)] for entry, options in enumerate(query)
            for option, trigrams in enumerate(options) for trigram in sorted(trigrams)]
    if not rows:
        return None
    query = spark.createDataFrame(rows, "kind string, entries int, entry int, option int, trigram string, size int")
    met = (trigram_postings(texts, sorted({r[4] for r in rows})).join(bounded_broadcast(query), "trigram")
           .groupBy(*KEY, "kind", "entries", "entry", "option", "size").agg(F.collect_set("trigram").alias("t")).where(F.size("t") == F.col("size"))
           .groupBy(*KEY, "kind", "entries").agg(F.collect_set("entry").alias("e")).where(F.size("e") == F.col("entries")))
    return met.groupBy(*KEY).agg(F.collect_set("kind").alias("kinds"))


def _searchable(rule: Rule) -> str:
    """A pattern that each text with a long enough match has.

    Only where the whole pattern is one repeated character does the least length tell how often it must occur.
    """
    (kind, value), *more = pattern_parser.parse(rule.pattern)
    repeated = not more and not rule.group and str(kind) == "MAX_REPEAT" and rule.pattern[-1] == "+"
    if repeated and [str(part[0]) in ("IN", "LITERAL") for part in value[2]] == [True]:
        return f"{rule.pattern[:-1]}{{{rule.least}}}"
    return rule.pattern


def _matches(rule: Rule) -> Column:
    """Each match with the text before it; the last entry has no match."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    return F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"),
                        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
                        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Places of credentials in each whole text.

    For each rule the leftmost matches that don't overlap are taken, and those with a too short value dropped.
    Returns ``doc_id, text_hash, spans`` for the texts with any, from the checkpoint folder: an array of ``start,
    nth, kind, end`` in characters, end exclusive, sorted by start and the order ``nth`` of the rules.
    """
    texts = keyed_texts(docs)
    kinds = candidates(docs.sparkSession, texts, rules)
    if kinds is None:
        listed = texts.withColumn("kinds", F.lit(None).cast("array<string>"))
    else:
        listed = with_results(texts, cut_lineage(kinds))
    searched = {r.kind: F.coalesce(F.array_contains("kinds", r.kind), F.lit(False)) if trigram_query(r.pattern)
                else F.col("text").rlike(_searchable(r)) for r in rules}
    found = F.array_compact(F.array(*(F.when(searched[r.kind], F.struct(F.lit(n).alias("nth"), F.lit(r.kind).alias("kind"), F.lit(r.least).alias("least"),
                                                                        _matches(r).alias("matches"))) for n, r in enumerate(rules))))
    each = (listed.select(*KEY, F.explode(found).alias("f")).select(*KEY, "f.*").dropDuplicates([*KEY, "nth"])
            .select(*KEY, "nth", "kind", "least", F.posexplode("matches").alias("at", "m")).where("m.match is not null")
            .select(*KEY, "nth", "kind", "least", "at", F.length("m.gap").alias("gap"), F.length("m.match").alias("size"), F.length("m.value").alias("value")))
    before = Window.partitionBy(*KEY, "nth").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    placed = each.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(before)).where("value >= least")
    return cut_lineage(placed.groupBy(*KEY).agg(F.sort_array(F.collect_list(
        F.struct((F.col("end") - F.col("size")).alias("start"), "nth", "kind", "end"))).alias("spans")))


def without_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The documents, with all their columns, in which no rule finds anything."""
    return select_documents(docs, find_secrets(docs, rules), "left_anti")
