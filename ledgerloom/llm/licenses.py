"""Find license notices in documents, also damaged ones, by diagonal voting.

Every run of ``GRAM`` words of a document is joined by its hash to the places
where the notices have the same words. Each match votes for the diagonal,
document position less notice position, on which the notice would start. A
diagonal with all votes is a literal copy. Other diagonals are merged with
their neighbours, which mends words left out or added. Such a place counts if
enough of the notice's words stand there in their order, which is verified on
the text itself.

Words are runs of digits, letters a-z (A-Z folded) and non-ASCII characters.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.llm.rows import KEY, keyed_texts, with_results
from ledgerloom.session import bounded_broadcast, cut_lineage

GRAM = 3
#: Words that may be missing or added in one place.
SLACK = 3
#: Least share of a notice's words.
COVER = 0.8

NOT_WORD = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Short phrases that name a license.
PHRASES = (
    ("mit", "under the MIT License"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)
#: Longer notices, of which parts may be missing.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            "documentation files, to deal in the Software without restriction"),
    ("apache-2", "you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
            "the following conditions are met"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl", "you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("mpl-2", "subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial International License"),
)


def _words():
    return F.array_remove(F.split(F.lower("text"), NOT_WORD), "")


def _notice_words(text: str) -> list[str]:
    return [w for w in re.split(NOT_WORD, text.lower()) if w]


def _in_order(words: Column, notice: Column) -> Column:
    """Length of the longest common subsequence of two arrays of words."""
    def longer(row: Column, word: Column) -> Column:
        # entry i of a row: the most words in common with the first i words of the notice
        ends = F.transform(notice, lambda w, i: F.greatest(F.get(row, i + 1), F.get(row, i) + (w == word).cast("int")))
        return F.element_at(F.transform(F.array(ends), lambda e: F.transform(row, lambda _, i: F.coalesce(F.array_max(F.slice(e, 1, i)), F.lit(0)))), 1)

    return F.array_max(F.aggregate(words, F.array_repeat(F.lit(0), F.size(notice) + 1), longer))


def _marks(spark: SparkSession, notices: tuple[tuple[str, str], ...]) -> DataFrame:
    """Every run of words of every notice, with its place."""
    rows = []
    for number, (label, text) in enumerate(notices):
        words = _notice_words(text)
        rows += [(number, label, len(words), at, words[at : at + GRAM]) for at in range(len(words) - GRAM + 1)]
    return spark.createDataFrame(rows, "notice int, label string, size int, mark int, gram array<string>").withColumn("code", F.xxhash64("gram"))


def license_notices(docs: DataFrame, notices: tuple[tuple[str, str], ...] = PHRASES + NOTICES) -> DataFrame:
    """Places of license notices in each whole text.

    ``notices`` are pairs of a label and a text of at least three words. Returns a row for each row of ``docs``:
    ``doc_id, text_hash, n_words`` and ``places`` (null: none), an array of ``start, end`` (words from 0, end
    exclusive), ``notice`` (its number), ``label``, ``cover``, the share of the notice's words found there in order, and
    ``whole``, whether it is a literal copy. Null and empty texts have no words and no places.
    """
    texts = keyed_texts(docs)
    words = texts.select(*KEY, _words().alias("words"))
    runs = F.greatest(F.size("words") - GRAM + 1, F.lit(0))
    grams = words.select(*KEY, F.posexplode(F.arrays_zip(*(F.slice("words", i + 1, runs).alias(f"w{i}") for i in range(GRAM)))).alias("at", "gram"))
    grams = grams.select(*KEY, "at", F.array(*(F.col(f"gram.w{i}") for i in range(GRAM))).alias("found"))

    votes = (grams.withColumn("code", F.xxhash64("found")).join(bounded_broadcast(_marks(docs.sparkSession, notices)), "code")
             .where("found = gram").withColumn("diagonal", F.col("at") - F.col("mark")))
    diagonals = votes.groupBy(*KEY, "notice", "label", "size", "diagonal").agg(F.collect_set("mark").alias("marks"))
    whole = F.size("marks") == F.col("size") - GRAM + 1

    # copies keep a group of their own; the others join the neighbour before them
    near = Window.partitionBy(*KEY, "notice", "whole").orderBy("diagonal")
    alone = F.col("whole") | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(near) > SLACK)
    merged = (diagonals.withColumn("whole", whole).withColumn("alone", alone.cast("int"))
              .withColumn("part", F.sum("alone").over(near)).groupBy(*KEY, "notice", "label", "size", "whole", "part")
              .agg(F.min(F.col("diagonal") + F.array_min("marks")).alias("start"),
                   (F.max(F.col("diagonal") + F.array_max("marks")) + GRAM).alias("end"),
                   F.array_distinct(F.flatten(F.collect_list("marks"))).alias("marks")))
    covered = F.size(F.array_distinct(F.flatten(F.transform("marks", lambda m: F.sequence(m, m + GRAM - 1)))))
    merged = cut_lineage(merged.withColumn("cover", covered / F.col("size")).where(F.col("cover") >= COVER).drop("marks", "part"))

    # read what stands at the merged places
    known = F.array(*(F.split(F.lit(" ".join(_notice_words(text))), " ") for _, text in notices))
    partial = with_results(texts, merged.where(~F.col("whole")), "inner")
    partial = partial.withColumn("there", F.slice(_words(), F.col("start") + 1, F.col("end") - F.col("start")))
    ordered = _in_order(F.col("there"), F.get(known, F.col("notice"))) / F.col("size")
    partial = partial.withColumn("cover", F.least("cover", ordered)).where(F.col("cover") >= COVER).select(merged.columns)
    places = (merged.where("whole").unionByName(partial).groupBy(*KEY)
              .agg(F.sort_array(F.collect_set(F.struct("start", "end", "notice", "label", "cover", "whole"))).alias("places")))
    counted = texts.select(*KEY, F.size(F.array_remove(F.split("text", NOT_WORD), "")).cast("long").alias("n_words"))
    return with_results(counted, cut_lineage(places))
