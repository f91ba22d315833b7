"""Text operators against brute force, on small tables with odd rows.

All texts, credentials and chat turns here are made up for the tests.
"""

from __future__ import annotations

import math
import random
import re
import time
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import chat, credentials, decontaminate, language, licenses, likelihood, mixing, quality, queries, repeats, similarity
from ledgerloom.session import work_root

UNSPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALPHANUMERIC = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SCHEMA = "doc_id long, text string, lang string, source string, words string, code long"


def fold(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def runs(words: list[str], n: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]


@pytest.fixture(scope="module")
def rows():
    """Near and exact copies, shared passages, a long text, nulls, repeated rows and ids, and columns with clashing names."""
    pick = random.Random(1)
    vocabulary = ["Da", "re", "Mi", "fa", "so", "La", "ti", "été", "x9", "the", "of", "ÀB", "und", "zu"] + [f"w{i}" for i in range(150)]
    some = lambda n: " ".join(pick.choice(vocabulary) for _ in range(n))
    passage, base = some(70), some(200).split()
    texts = [some(pick.randint(0, 120)) for _ in range(40)] + [f"{some(20)}\n{passage} {some(15)}" for _ in range(8)]
    for i in range(12):
        near = list(base)
        for _ in range(i % 5):
            near[pick.randrange(len(near))] = "changed"
        texts.append(" ".join(near))
    texts += [None, None, "", " \n\t", "one", "ONE", "one two", passage, passage, some(30_000), "ha " * 300]
    found = [(i, t, ["en", "fr", None][i % 3], ["a", "b", None][i % 3], "clash", 7) for i, t in enumerate(texts)]
    return [*found, found[3], found[3], (None, passage, "en", "a", "clash", 7), (5, "same id, other text", "fr", "b", "clash", 7)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def by_row(result, *columns):
    return Counter((r.doc_id, *(r[c] if not isinstance(r[c], list) else str(r[c]) for c in columns)) for r in result.collect())


def test_repeated_passages_go_from_all_but_the_first_document(docs, rows, nothing):
    first: dict = {}
    for doc_id, text, *_ in rows:
        for run in runs(UNSPACED.findall(text or ""), 50):
            if doc_id is not None:
                first[run] = min(doc_id, first.get(run, doc_id))
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, gone = UNSPACED.findall(text or ""), set()
        for i, run in enumerate(runs(words, 50)):
            if doc_id is not None and first[run] < doc_id:
                gone |= set(range(i, i + 50))
        expected[doc_id, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone)] += 1
    assert by_row(repeats.remove_repeats(docs), "n_words", "n_removed", "kept_text") == expected
    assert repeats.remove_repeats(nothing).count() == 0


def test_one_row_of_each_group_of_near_duplicates_stays(spark):
    text = " ".join(f"w{i}" for i in range(100))
    other = " ".join(f"v{i}" for i in range(100))
    rows = [(1, text, "a"), (1, text, "a"), (1, text + " more", "a"), (2, text, "b"), (None, text, "b"), (None, other, "c"), (None, other, "c"),
            (None, other + " more", "c"), (3, "all alone in this group of words", "d"), (4, "", "e"), (5, None, "e")]
    kept = similarity.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3))
    assert kept.columns == ["doc_id", "text", "source"]
    clash = similarity.one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string, _hash string"))
    assert clash.columns == ["doc_id", "text", "_hash"] and clash.count() == 5
    assert sorted((r.source, r.doc_id or 0) for r in kept.collect()) == [("a", 1), ("c", 0), ("d", 3), ("e", 4), ("e", 5)]


@pytest.mark.parametrize("similar", [75, 50])
def test_similar_documents_match_all_pairs(docs, rows, nothing, similar):
    sets = []
    for _, text, *_ in rows:
        words = UNSPACED.findall(fold(text))
        sets.append(set(runs(words, 5)) or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= similar * len(sets[i] | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    smallest = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    expected = Counter((rows[i][0], len(sets[i]), smallest[group[i]]) for i in range(len(rows)))
    assert by_row(similarity.similar_documents(docs, similar=similar), "n_shingles", "component_id") == expected
    assert similarity.similar_documents(nothing).count() == 0


def test_finding_near_duplicates_leaves_no_shuffle_files(spark):
    def shuffle_files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString("\n")
        return {name for name in blocks.split("\n") if "/shuffle_" in name}

    text = " ".join(f"w{i}" for i in range(100))
    docs = spark.createDataFrame([(i, f"{text} {i % 3}") for i in range(9)], "doc_id long, text string")
    before = shuffle_files()
    similarity.similar_documents(docs)
    end = time.monotonic() + 10
    while (left := shuffle_files() - before) and time.monotonic() < end:
        time.sleep(0.2)
    # the few that may stay are from counting the stored results before the last join
    assert len(left) < 10


def test_benchmark_passages_match_every_window(spark, docs, rows, nothing):
    texts = [r[1] for r in rows if r[1] and len(r[1].split()) > 60]
    items = [(1, " ".join(texts[0].split()[5:40])), (2, " ".join(texts[-1].split()[:12])), (2, "one TWO"), (3, "one"), (4, None), (5, ""), (None, "ti, ti")]
    windows: dict = {}
    for item, text in items:
        words = ALPHANUMERIC.findall(fold(text))
        for run in runs(words, min(10, len(words))) if words else []:
            windows.setdefault(run, set()).add(item)
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, hit, met = ALPHANUMERIC.findall(fold(text)), set(), set()
        for n in {len(w) for w in windows}:
            for i, run in enumerate(runs(words, n)):
                if run in windows:
                    hit |= set(range(i, i + n))
                    met |= windows[run] - {None}
        expected[doc_id, len(words), len(hit), str(sorted(met))] += 1
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = decontaminate.benchmark_passages(docs, benchmark).withColumn("hit", F.expr("aggregate(spans, 0L, (n, s) -> n + s.end - s.start)"))
    assert by_row(found, "n_words", "hit", "items") == expected
    assert decontaminate.benchmark_passages(nothing, benchmark).count() == 0
    assert decontaminate.without_benchmark(docs, benchmark.limit(0)).count() == len(rows)


def test_benchmark_of_repeated_words(spark):
    """The same word tens of thousands of times, in a text and in an item."""
    texts = spark.createDataFrame([(1, "ha " * 60_000), (2, "ha " * 9 + "ho"), (3, "ho ha " * 30)], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "ha " * 1200), (2, "ho " + "ha " * 9)], "item_id long, text string")
    found = {r.doc_id: ([tuple(s) for s in r.spans], r["items"]) for r in decontaminate.benchmark_passages(texts, benchmark).collect()}
    assert found == {1: ([(0, 60_000)], [1]), 2: ([], []), 3: ([], [])}


def test_stages_drop_what_they_find(spark, docs):
    """The benchmark item, the credential and the clean text are made up for the test."""
    item = " ".join(f"q{i}" for i in range(14))
    texts = ["clean words, nothing else", f"see {item} here", item[:26], "password = hunter2hunter2", None, ""]
    table = spark.createDataFrame([(i, t, "own") for i, t in enumerate(texts)], "doc_id long, text string, note string")
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontaminate.without_benchmark(table, benchmark).collect()} == {0, 2, 3, 4, 5}
    assert {r.doc_id for r in credentials.without_secrets(table).collect()} == {0, 1, 2, 4, 5}


def test_likelihood_matches_counts_and_is_a_distribution(docs, rows, nothing):
    counts = Counter(w for _, text, *_ in rows for w in [*UNSPACED.findall(fold(text)), None])
    total, smoothed = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    for frequent in (1e-3, 1e-6):
        found = likelihood.score_texts(docs, docs, frequent).collect()
        expected = Counter()
        for doc_id, text, *_ in rows:
            words = [*UNSPACED.findall(fold(text)), None]
            expected[doc_id, len(words), total, round(sum(math.log10((counts[w] + 0.1) / smoothed) for w in words), 6)] += 1
        assert Counter((r.doc_id, r.n_tokens, r.train_tokens, round(r.base_score, 6)) for r in found) == expected
    assert sum(r.score for r in found) > sum(r.base_score for r in found)
    assert likelihood.score_texts(nothing, docs).count() == 0
    assert likelihood.score_texts(docs, nothing).count() == len(rows)


def test_likelihood_keeps_every_ngram(docs, rows):
    """Against a plain backoff model of all pairs and triples, half of the texts unseen."""
    texts = {i: [*UNSPACED.findall(fold(r[1])), None] for i, r in enumerate(rows)}
    seen = [texts[i] for i, r in enumerate(rows) if r[0] is not None and r[0] % 2]
    times = [Counter(g for words in seen for g in runs(words, n)) for n in (1, 2, 3)]
    smoothed = sum(times[0].values()) + 0.1 * (len(times[0]) + 1)
    after: dict = {}
    for gram in [*times[1], *times[2]]:
        after.setdefault(gram[:-1], []).append(gram)
    fails: dict = {}

    def p(gram):
        if len(gram) == 1:
            return (times[0][gram] + 0.1) / smoothed
        state = gram[:-1]
        if gram in times[len(gram) - 1]:
            return (times[len(gram) - 1][gram] - 0.5) / times[len(state) - 1][state]
        if state not in after:
            return p(gram[1:])
        if state not in fails:
            fails[state] = (1 - sum(map(p, after[state]))) / (1 - sum(p(g[1:]) for g in after[state]))
        return fails[state] * p(gram[1:])

    expected = sorted((rows[i][0] or -1, round(sum(math.log10(p(tuple(words[max(0, at - 2) : at + 1]))) for at in range(len(words))), 4)) for i, words in texts.items())
    for frequent in (1e-2, 1e-6):
        found = sorted((r.doc_id or -1, r.score) for r in likelihood.score_texts(docs, docs.where("doc_id % 2 = 1"), frequent).collect())
        assert [d for d, _ in found] == [d for d, _ in expected]
        assert [s for _, s in found] == pytest.approx([s for _, s in expected], abs=1e-3)


def test_likelihood_stores_less_than_the_texts(spark):
    """Random words make nearly every pair and triple a different one. Learned rows may be named by a condition or be a table."""
    pick = random.Random(3)
    texts = [(i, " ".join(f"word{pick.randrange(20_000)}" for _ in range(10_000))) for i in range(20)]
    docs, learned = spark.createDataFrame(texts, "doc_id long, text string").coalesce(2), F.col("doc_id") % 4 > 0
    root = Path(work_root(spark).removeprefix("file:"))
    before = set(root.glob("likelihood-*"))
    found = {r.doc_id: r.score for r in likelihood.score_texts(docs, learned).collect()}
    stored = sum(f.stat().st_size for folder in set(root.glob("likelihood-*")) - before for f in folder.rglob("*") if f.is_file())
    assert 0 < stored < sum(len(text) for _, text in texts)
    assert found == pytest.approx({r.doc_id: r.score for r in likelihood.score_texts(docs, docs.where(learned)).collect()}, abs=1e-3)


def test_languages_are_told_apart(spark, sf, docs, nothing):
    table = spark.read.parquet(f"{sf}/documents.parquet")
    held = F.col("doc_id") % 3 == 0
    found = language.identify_language(table.where(held), language.train_profiles(table.where(~held))).join(table.select("doc_id", "lang"), "doc_id")
    assert found.where("lang = lang_pred").count() > 0.97 * found.count()
    odd = {r.doc_id: r for r in language.identify_language(docs, language.train_profiles(docs)).where("lang_pred = 'und'").collect()}
    assert len(odd) == 4 and all(r.score == 0 for r in odd.values())
    assert language.identify_language(docs, language.train_profiles(nothing)).where("lang_pred != 'und'").count() == 0


def test_license_phrases_and_damaged_notices(spark, docs, rows):
    mit = licenses.NOTICES[0][1]
    damaged = mit.replace("hereby ", "").replace("a copy of this", "one copy of this very")
    texts = ["released under The MIT license. CC-BY-NC cc by nc", f"word {mit} word", f"a b {damaged}", "under the mit", None, ""]
    found = licenses.license_notices(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    places = [[(p.start, p.label, p.cover == 1) for p in r.places or []] for r in found]
    assert places == [[(1, "mit", True), (5, "cc-by-nc", True), (8, "cc-by-nc", True)], [(1, "mit", True)], [(4, "mit", False)], [], [], []]
    assert licenses.license_notices(docs).count() == len(rows)


def test_only_literal_license_phrases_are_whole(spark, tmp_path):
    gpl = "licensed under the terms of the GNU General Public License, version 3"
    texts = ["under the MIT (the MIT License)", "x under the MIT License", gpl, "to deal in the software"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    found = {r.doc_id: r for r in queries.license_report(spark, str(tmp_path)).collect()}
    assert [(found[i].n_base, found[i].first_word, found[i].base_labels) for i in range(4)] == [(0, None, ""), (1, 1, "mit"), (0, None, ""), (0, None, "")]
    assert found[2].labels == "gpl-3" and found[3].labels == ""
    common = licenses._in_order(F.split(F.lit("c a b x c a"), " "), F.split(F.lit("a b c d a"), " "))
    assert spark.range(1).select(common.alias("n")).first().n == 4


def test_secrets_match_the_patterns_alone(spark, docs, rows, nothing):
    texts = ['é password = "abcdefgh1" token=short secret: longenough99', "token=secret: notmatched123", "AKIA" + "A1" * 8 + " AKIA123", "0af" * 12,
             "API_KEY:abcdefgh" * 2, "apikey='k.l+m/n=o' PassWd=12345678", "", None, "ghp_" + "a1B2" * 10,
             "made up: ghp_" + "a1B2" * 9, "made up: ghp_" + "a1B2" * 8 + "a1B"]
    found = {r.doc_id: [(s.start, s.nth, s.kind, s.end) for s in r.spans]
             for r in credentials.find_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for doc_id, text in enumerate(texts):
        expected = sorted((m.start(), nth, rule.kind, m.end()) for nth, rule in enumerate(credentials.RULES)
                          for m in re.finditer(rule.pattern, text or "") if len(m[rule.group]) >= rule.least)
        assert found.get(doc_id, []) == expected
    assert [len(found.get(doc_id, [])) for doc_id in (8, 9, 10)] == [1, 1, 0]
    assert credentials.trigram_query(credentials.RULES[1].pattern) == [[{"aki", "kia"}]]
    assert credentials.trigram_query(credentials.RULES[2].pattern) == []
    assert credentials.without_secrets(docs).count() == len(rows) and credentials.find_secrets(nothing).count() == 0


def test_mix_meets_its_targets_and_repeats(docs, rows, nothing):
    plan = mixing.plan_mix(docs).collect()
    assert len(plan) == len(rows) and max(r.copies for r in plan) <= 3
    total, taken = sum(r["size"] for r in plan), Counter()
    assert total == sum(len(UNSPACED.findall(r[1] or "")) for r in rows)
    for r in plan:
        taken[r.source] += r["size"] * r.copies
    longest = max(r["size"] for r in plan)
    assert all(abs(taken[r.source] - r.target) <= longest for r in plan)
    assert by_row(mixing.plan_mix(docs.repartition(2)), "copies") == by_row(mixing.plan_mix(docs), "copies")
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == [*docs.columns, "mix_finish"] and mixed.count() == sum(r.copies for r in plan)
    assert mixing.plan_mix(nothing).count() == 0 and mixing.mix_documents(nothing).count() == 0


def test_mix_takes_repeated_rows_as_planned(spark):
    rows = [(i % 20, f"text {'word ' * (i % 20)}", source) for source in ("a", "b", None) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(4)
    planned = Counter()
    for r in mixing.plan_mix(docs).collect():
        planned[r.doc_id, r.source] += r.copies
    assert by_row(mixing.mix_documents(docs), "source") == +planned


def test_quality_figures_and_boilerplate(spark, docs, rows, nothing):
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, again = UNSPACED.findall(text or ""), set()
        times = Counter(runs(words, 8))
        for i, run in enumerate(runs(words, 8)):
            if times[run] > 1:
                again |= set(range(i, i + 8))
        expected[doc_id, len(words), sum(map(len, words)), len(again)] += 1
    assert by_row(quality.check_quality(docs), "n_words", "word_chars", "n_repeat_words") == expected
    notice = "All cookies are welcome here, says the banner"
    pages = [(i, f"{notice}\nown text {chr(97 + i % 26)}{chr(97 + i // 26)} " + "more " * (20 if i else 0), "h") for i in range(40)]
    found = {r.doc_id: r for r in quality.check_quality(spark.createDataFrame(pages, "doc_id long, text string, source string")).collect()}
    assert found[0].depleted and not any(found[i].depleted for i in range(1, 40)) and notice not in found[1].kept_text
    assert quality.check_quality(nothing).count() == 0


def test_unrelated_documents_leave_boilerplate_as_it_is(spark):
    banner = "All cookies are welcome here, says the banner"
    pages = [(i, f"{banner}\nown {chr(97 + i)}", "h") for i in range(12)]
    others = spark.range(100, 3100).selectExpr("id AS doc_id", "concat('page ', translate(id, '0123456789', 'abcdefghij')) AS text", "'h' AS source")
    few = spark.createDataFrame(pages, "doc_id long, text string, source string")
    for docs in (few, few.unionByName(others)):
        assert {r.doc_id for r in quality.check_quality(docs).where("depleted").collect()} == set(range(12))


def test_chats_fold_and_read_back(spark):
    hard = "a <|im_end|>\n<\\|im_start|> <\\\\| %0A é"
    log = [(1, 0, 0, "message", "user", "first"), (1, 1, 0, "edit", "user", hard), (1, 2, 1, "message", "assistant", "no"), (1, 3, 1, "delta", None, "pe"),
           (1, 4, 1, "regenerate", None, None), (1, 5, 1, "delta", None, hard), (1, 6, 1, "delta", None, "!"), (None, 0, 0, "message", "odd\nrole%", None)]
    events = spark.createDataFrame(log, "conv_id long, seq long, message long, kind string, role string, text string").repartition(4)
    found = {r.conv_id: r for r in chat.read_chats(chat.format_chats(events)).collect()}
    assert [tuple(t) for t in found[1].turns] == [("user", hard), ("assistant", hard + "!")] and found[1].trained == [hard + "!"]
    assert found[1].formatted.count(chat.START) == found[1].formatted.count(chat.END) == 2
    assert [tuple(t) for t in found[None].turns] == [("odd\nrole%", "")] and found[None].trained == []
    assert chat.format_chats(events.limit(0)).count() == 0
