"""Licenses, languages, mixing targets and the corpus pipeline against plain Python versions, on small made-up tables."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

import corpus_pipeline
from ledgerloom.llm import language, mixing, queries

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def test_license_phrases_match_every_place(spark, tmp_path):
    phrases = {"mit": "under the mit license", "apache-2": "apache license version 2", "cc-by-nc": "cc by nc"}
    pick = random.Random(4)
    parts = [*phrases.values(), "Under THE Mit\nLicense", "CC-BY-NC", "cc by", "under the", "mit license", "license", "2", "é", "İt", "cc_by_nc"]
    texts = [pick.choice(["", " ", "("]).join(["", pick.choice([" ", "--", "\t"]).join(pick.choices(parts, k=pick.randint(0, 12)))]) for _ in range(150)]
    texts += [None, "", "...", "cc by nc " * 2000]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.license_report(spark, str(tmp_path)).collect()}
    assert len(found) == len(texts)
    for doc_id, text in enumerate(texts):
        words = WORD.findall(fold(text))
        places = [(i, label) for label, phrase in phrases.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
        starts, labels = [p[0] for p in places], sorted({p[1] for p in places})
        r = found[doc_id]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(labels)), text
        assert set(labels) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def letter_runs(text: str | None) -> Counter:
    """One to three letters of each word with a blank before and after it."""
    letters = "".join((c.lower() if len(c.lower()) == 1 else c) if c.isalpha() else " " for c in text or "")
    padded = [f" {word} " for word in letters.split(" ") if word]
    return Counter(w[i : i + n] for w in padded for n in (1, 2, 3) for i in range(len(w) - n + 1) if w[i : i + n] != " ")


def by_frequency(counts: Counter, size: int) -> dict[str, int]:
    return {gram: rank for rank, gram in enumerate(sorted(counts, key=lambda g: (-counts[g], len(g), g))[:size])}


def test_languages_match_the_distance_to_every_profile(spark):
    pick = random.Random(5)
    alphabets = {"aa": "abcdeé", "bb": "defghß", "cc": "жзийк"}
    word = lambda lang: "".join(pick.choices(alphabets[lang], k=pick.randint(1, 6)))
    rows = [(i, pick.choice([" ", ", ", "\n"]).join(word(lang) for _ in range(pick.randint(0, 60))), lang) for i, lang in enumerate([*alphabets] * 20)]
    rows += [(100, None, "aa"), (101, "1 + 1", "bb"), (102, "DEF İ x", None), (103, "a", None), (104, "漢字", None), (104, "漢字", None)]
    docs, size = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(4), 60

    totals: dict[str, Counter] = defaultdict(Counter)
    for _, text, lang in rows:
        if lang and text is not None:
            totals[lang] += letter_runs(text)
    profiles = {lang: by_frequency(totals[lang], size) for lang in sorted(totals)}
    expected = Counter()
    for doc_id, text, _ in rows:
        own = by_frequency(letter_runs(text), size)
        far = {lang: sum(abs(rank - ranks[g]) if g in ranks else size for g, rank in own.items()) for lang, ranks in profiles.items()}
        nearest = min(far, key=far.get)
        expected[(doc_id, nearest, round(1 - far[nearest] / (size * len(own)), 9)) if own else (doc_id, "und", 0.0)] += 1
    found = language.identify_language(docs, language.train_profiles(docs, size), size).collect()
    assert Counter((r.doc_id, r.lang_pred, round(r.score, 9)) for r in found) == expected


@pytest.mark.parametrize("seed", range(3))
def test_mixing_targets_match_repeated_sharing(spark, seed):
    pick = random.Random(seed)
    names = ["a", "B", "", "￿", "\U0001f600", "zz", None][: 7 - seed]
    sizes = {name: pick.choice([0, 3, 40, 500, 9000]) for name in names}
    rows = [(name, part) for name, size in sizes.items() for part in (size // 3, size - size // 3)]
    order = sorted(n for n in names if n is not None) + [None] * (None in names)
    weight = {name: int(mixing.WEIGHTS[i % 3]) for i, name in enumerate(order)}

    # share what is left by weight, and close the sources that it takes above three times their size
    left, open_, target = Fraction(sum(sizes.values())), set(names), {}
    while open_:
        level = left / sum(weight[n] for n in open_)
        above = {n for n in open_ if level * weight[n] > 3 * sizes[n]}
        target |= {n: 3 * sizes[n] for n in above} if above else {n: level * weight[n] for n in open_}
        left -= sum(target[n] for n in above)
        open_ = open_ - above if above else set()
    found = mixing.source_targets(spark.createDataFrame(rows, "source string, size long")).collect()
    assert {r.source: r.source_size for r in found} == sizes
    assert {r.source: r.target for r in found} == pytest.approx({n: float(t) for n, t in target.items()})


def test_the_pipeline_drops_what_each_stage_finds_and_keeps_the_rest(spark, tmp_path):
    """The benchmark item and the credential are made up for the test."""
    pick = random.Random(6)
    some = lambda n: " ".join("".join(pick.choices("abcdefgh", k=5)) for _ in range(n))
    item, twin = some(30), some(80)
    texts = {i: some(60) for i in range(20)} | {
        30: "123 ... 456", 31: None, 40: twin, 41: twin, 42: f"{twin} end", 50: f"{some(40)} {item} {some(5)}", 60: f"{some(40)} password = abcdefgh12345"}
    rows = [(i, t, "aa", "web", "clash") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, words string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = [r.doc_id for r in kept]
    assert len(ids) == len(set(ids)) == 21 and set(range(20)) < set(ids) and len({40, 41, 42} & set(ids)) == 1
    assert all((r.text, r.lang, r.source, r.words) == (texts[r.doc_id], "aa", "web", "clash") for r in kept)
