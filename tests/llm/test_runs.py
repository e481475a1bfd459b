"""Periodic runs against a brute-force search over small texts."""

from __future__ import annotations

import hashlib
import random
import re

from vitrine.llm.runs import run_summary, without_periodic_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _runs(words, shortest=24):
    """Every maximal stretch that has a period, by trying all periods from each start."""
    best = {}
    for p in range(1, len(words) // 3 + 1):
        start = 0
        for i in range(p, len(words) + 1):
            if i == len(words) or words[i] != words[i - p]:
                if i - start >= max(shortest, 3 * p):
                    best.setdefault((start, i - start), p)
                start = i - p + 1
    return sorted((s, size, p) for (s, size), p in best.items())


def _left(words, runs):
    gone = {i for s, size, p in runs for i in range(s + p, s + size)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def _texts():
    """Made up for this test: random words with repeated passages, some inside each other or side by side."""
    rng = random.Random(5)
    texts = [None, "", " \t\n", "a", "a " * 23, "a " * 24, "b " + "a " * 25 + "b", "x y z " * 8, "x y z " * 8 + "x", "é ü " * 30]
    for _ in range(150):
        words = [rng.choice("abcdefgh"[: rng.randint(2, 8)]) for _ in range(rng.randint(0, 60))]
        for _ in range(rng.randint(1, 3)):
            unit = [rng.choice("abcxyz") for _ in range(rng.randint(1, 40))]
            if rng.random() < 0.3:
                unit = unit * rng.randint(1, 5) + [rng.choice("ab")]
            words += (unit * 9)[: rng.randint(1, 9 * len(unit))] + [rng.choice("abc") for _ in range(rng.randint(0, 9))]
        texts.append(" ".join(words))
    return [*texts, texts[-1], " ".join(f"w{i}" for i in range(3000)) + " again and" * 5000, " ".join(str(i % 1009) for i in range(4000))]


def test_runs_equal_brute_force(spark):
    rows = [(i, t, "extra") for i, t in enumerate(_texts())]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string").repartition(3)
    got = {r.doc_id: r for r in without_periodic_runs(docs).collect()}
    short = {r.doc_id: r for r in run_summary(docs).collect()}
    assert len(got) == len(rows)
    several = 0
    for i, text, _ in rows:
        words = WORD.findall(text or "")
        runs = _runs(words) if len(words) < 3500 else [(3000, 10000, 2)] if "again" in text else [(0, 4000, 1009)]
        assert [tuple(r) for r in got[i].runs] == runs, (i, text)
        assert got[i].text == _left(words, runs)
        several += len(runs) > 1
        s = short[i]
        assert s.n_runs == len(runs)
        assert s.runs_sha256 == hashlib.sha256("".join(f"{a},{b},{c}\n" for a, b, c in runs).encode()).hexdigest()
        assert s.collapsed_sha256 == hashlib.sha256(_left(words, runs).encode()).hexdigest()
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=(None,) * 3)
        assert (s.start, s.length, s.period) == best
        assert s.exponent_milli == (1000 * best[1] // best[2] if runs else None)
    assert several > 10


def test_empty_table_and_text_ids(spark):
    empty = spark.createDataFrame([], "doc_id string, text string")
    assert without_periodic_runs(empty).collect() == []
    twice = spark.createDataFrame([("k", "a " * 30), ("k", "a " * 30), (None, None)], "doc_id string, text string")
    assert sorted((r.doc_id or "", r.text) for r in without_periodic_runs(twice).collect()) == [("", ""), ("k", "a"), ("k", "a")]
