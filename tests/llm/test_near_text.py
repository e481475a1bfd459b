"""Near-duplicates and repeated passages against brute force over small made-up texts."""

from __future__ import annotations

import random
import re

import pytest

from tests.llm.test_vectors import reachable
from vitrine.llm import near_text, passages


def made_up_texts(seed: int = 1) -> list[tuple[int, str | None]]:
    """Groups of edited copies, a passage that many texts share, and odd rows."""
    rng = random.Random(seed)
    word = lambda: "".join(rng.choice("abcdef") for _ in range(rng.randint(2, 6)))
    passage = [word() for _ in range(70)]
    texts = []
    for length, copies, most in ((150, 120, 4), (60, 30, 3), (700, 20, 25), (1500, 4, 10), (12, 10, 1)):
        base = [word() for _ in range(length)]
        for _ in range(copies):
            own = list(base)
            for _ in range(rng.randint(0, most)):
                own[rng.randrange(length)] = word()
            texts.append(" ".join(own))
    for _ in range(150):
        own = [word() for _ in range(rng.randint(1, 120))]
        at = rng.randint(0, len(own))
        texts.append(" ".join(own[:at] + passage[: rng.choice((30, 49, 50, 70))] + own[at:]))
    texts += [texts[0].upper(), texts[0].replace(" ", "\n "), None, "", " \t", "one", "one", "One two", "one two three four", "a b c d e"]
    rng.shuffle(texts)
    return list(enumerate(texts, 10))


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("percent", [80, 85])
def test_near_duplicates(spark, percent):
    rows = made_up_texts()
    sets = {}
    for i, text in rows:
        w = words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    links = [(i, j) for i in sets for j in sets if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j])]
    root = reachable(sets, links)
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent)
    assert sorted(tuple(r) for r in found.collect()) == [(i, len(sets[i]), root[i], root[i] == i) for i in sorted(sets)]


@pytest.mark.parametrize("percent", [80, 85])
def test_texts_within_the_longest_similar_ones(spark, percent):
    rng, rows = random.Random(5), []
    for i in range(0, 1200, 2):  # sketches hold the first text of a pair whole, the second in part
        shingles = rng.randint(123, 128)
        words = [str(rng.random()) for _ in range(shingles * 100 // percent + 4)]
        rows += [(i, " ".join(words[: shingles + 4])), (i + 1, " ".join(words))]
    found = near_text.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), percent).collect()
    assert len(found) == len(rows)
    assert [r.doc_id for r in found if r.component_id != r.doc_id // 2 * 2] == []


def test_estimate_by_the_sketch_of_a_union(spark):
    rng, rows = random.Random(3), []
    for size, shared in ((40, 30), (128, 100), (300, 250), (4000, 3500)):
        values = [rng.getrandbits(62) for _ in range(2 * size - shared)]
        rows.append((sorted(values[:size]), sorted(values[size - shared :]), shared / len(values)))
    docs = spark.createDataFrame(rows, "a array<long>, b array<long>, exact double")
    found = docs.select(near_text._estimate("a", "b").alias("estimate"), "a", "b", "exact").collect()
    for r in found:
        sample = sorted({*r.a, *r.b})[: near_text.SKETCH]
        assert r.estimate == sum(v in r.a and v in r.b for v in sample) / len(sample)
        assert r.estimate == pytest.approx(r.exact, abs=0.15)


def test_without_near_duplicates(spark):
    docs = spark.createDataFrame([(1, "a b c d e f", 1), (1, "a b c d e f", 1), (None, "A b c d e F", 2), (2, None, 3), (2, None, 3)], "doc_id long, text string, component_id int")
    left = near_text.without_near_duplicates(docs)
    assert left.columns == docs.columns and left.count() == 3
    assert near_text.without_near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages(spark):
    rows = [(i, t) for i, t in made_up_texts(2)]
    first, words = {}, {i: words_of(t) for i, t in rows}
    for i in sorted(words):
        for k in range(len(words[i]) - 49):
            first.setdefault(tuple(words[i][k : k + 50]), i)
    expected = []
    for i in sorted(words):
        gone = set()
        for k in range(len(words[i]) - 49):
            if first[tuple(words[i][k : k + 50])] < i:
                gone.update(range(k, k + 50))
        left = " ".join(w for k, w in enumerate(words[i]) if k not in gone)
        expected.append((i, len(words[i]), len(gone), left))
    assert sum(x[2] for x in expected) > 1000
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in passages.without_repeated_passages(docs).collect()) == expected
    assert passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_text_and_repeated_ids(spark):
    """Made up for this test: one passage in several rows, some with equal or no ids."""
    passage = " ".join(f"w{i}" for i in range(80))
    rows = [("b", passage), ("a", f"{passage} end"), ("a", f"start {passage}"), (None, "short"), (None, None), ("c", "other words")]
    docs = spark.createDataFrame(rows, "doc_id string, text string").coalesce(1)
    near = sorted(((r.doc_id or "", r.component_id or "", r.kept) for r in near_text.near_duplicates(docs).collect()))
    assert near == [("", "", True), ("", "", True), ("a", "a", False), ("a", "a", True), ("b", "a", False), ("c", "c", True)]
    cut = sorted((r.doc_id or "", r.n_words, r.n_removed) for r in passages.without_repeated_passages(docs).collect())
    assert cut == [("", 0, 0), ("", 1, 0), ("a", 81, 0), ("a", 81, 80), ("b", 80, 80), ("c", 2, 0)]
