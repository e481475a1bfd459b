"""Language identification and text scoring on held-out documents and odd rows."""

from __future__ import annotations

import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import known_language
from tests.llm.test_near_text import words_of
from vitrine.llm import language, lattice, scoring
from vitrine.llm.tokens import tokenizer_file


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


def test_language_of_held_out_documents(spark, folder):
    found = language.document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang", "text"), "doc_id").collect()
    held = [r for r in found if r.held_out and r.lang]
    assert len(held) > 200
    assert np.mean([r.lang == r.lang_pred for r in held]) > 0.97
    assert all(0 <= r.score <= 1 for r in found)


def test_language_of_odd_rows(spark):
    rows = [(1, "the cat and the dog " * 5, "en", 0.5), (2, "le chat et les chiens " * 5, "fr", 1.0), (3, None, "fr", None), (4, "12 + 34", None, None), (5, "", None, None), (6, "the", None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score double")
    found = {r.doc_id: r for r in language.identify(docs, language.learn(docs)).collect()}
    assert [found[i].lang_pred for i in range(1, 7)] == ["en", "fr", "und", "und", "und", "en"]
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs.limit(0))).collect()} == {"und"}
    assert {r.lang_pred for r in language.identify(docs, language.learn(docs.where("lang = 'en'"))).collect()} == {"en", "und"}


def test_corpus_without_labels_keeps_its_texts(spark):
    rows = [(1, "the cat", None), (2, "12 + 34", None), (3, None, None), (4, "été", None), (5, "", None), (6, "猫", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert sorted(r.doc_id for r in known_language(spark, docs, "").collect()) == [1, 4, 6]


def test_corpus_keeps_columns_named_like_predictions(spark):
    rows = [(0.25, 1, "the cat and the dog " * 5, "en", "mine", 7), (None, 2, "le chat et les chiens " * 5, "fr", None, 8)]
    docs = spark.createDataFrame(rows, "score double, doc_id long, text string, lang string, lang_pred string, ambiguous int")
    left = known_language(spark, docs, "")
    assert left.columns == docs.columns and sorted(map(tuple, left.collect()), key=lambda r: r[1]) == rows


@pytest.mark.parametrize("languages", [2, 4, 7, 8, 40])
def test_codewords_differ(languages):
    codes = language.codewords(languages).astype(int)
    apart = (codes[:, None] != codes[None]).sum(axis=2) + 999 * np.eye(languages, dtype=int)
    assert apart.min() >= (1 if languages == 2 else codes.shape[1] // 4)


def test_scores_of_held_out_documents(spark, folder):
    rows = scoring.document_scores(spark, folder).collect()
    docs = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}
    tokens = {i: [*words_of(re.sub("[A-Z]+", lambda m: m[0].lower(), t or "")), None] for i, t in docs.items()}
    held = {i for i in docs if zlib.crc32(str(i).encode()) % 5 == 1}
    counts = Counter(w for i in docs if i not in held for w in tokens[i])
    total = sum(counts.values())
    assert {r.doc_id for r in rows} == set(docs)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (r.doc_id in held, len(own), sum(w in counts for w in own), total)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own))


def test_held_out_text_is_likelier_than_by_word_counts(spark, data_root):
    held = scoring.document_scores(spark, os.path.join(data_root, "sf0.1")).where("held_out")
    score, base, tokens = held.agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (score - base) / tokens > 0.1


def test_kinds_are_told_from_the_text_alone(spark):
    texts = {"en": "the cat and the dog", "fr": "le chat et le chien", None: "a b"}
    rows = [(i, texts[lang], lang) for i, lang in enumerate(["en", "fr", None] * 20)]
    docs = spark.createDataFrame([*rows, (100, "the cat and the dog", "fr"), (101, "the cat and the dog", None), (102, "the chat and le dog", "en")], "doc_id long, text string, lang string")
    found = {r.doc_id: r.score for r in scoring.score_texts(docs, F.col("doc_id") < 100, "lang").collect()}
    assert found[100] == pytest.approx(found[101]) == pytest.approx(found[0])
    assert found[102] < found[100] - 2
    apart = scoring.score_texts(docs, F.col("doc_id") < 100).where("doc_id = 100").first().score
    assert found[100] > apart


def test_scores_tell_held_out_text_from_reversed_words(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    held = docs.where("doc_id % 5 = 1 and length(text) > 200")
    backwards = held.select(F.expr("-doc_id").alias("doc_id"), F.expr("array_join(transform(split(text, ' '), w -> reverse(w)), ' ')").alias("text"))
    learned = docs.where("doc_id % 5 <> 1")
    scores = {r.doc_id: r.score / r.n_tokens for r in scoring.score_texts(learned.union(held).union(backwards), F.expr("doc_id >= 0 and doc_id % 5 <> 1")).collect()}
    pairs = [(scores[i], scores[-i]) for i in scores if i > 0 and -i in scores]
    assert len(pairs) > 100 and np.mean([a > b for a, b in pairs]) > 0.95


def segmentations(word):
    return [[word], *[[word[:i], *rest] for i in range(1, len(word)) for rest in segmentations(word[i:])]]


def test_lattice_adds_up_all_segmentations():
    pieces = ["a", "ab", "b", "bc", "c", "abc"]
    first, later = np.log([0.3, 0.2, 0.1, 0.2, 0.1, 0.1]), np.log([0.1, 0.05, 0.1, 0.1, 0.1, 0.05])
    model = lattice.Lattice(pieces, first, later, math.log(0.5))
    in_bytes = lambda piece: 1e-4 / 256 if len(piece) == 1 else 0
    chance = lambda piece, logs: (math.exp(logs[pieces.index(piece)]) if piece in pieces else 0) + in_bytes(piece)
    words = ["abcab", "", "c", "bxa", "abcabc", "abccb"]
    expected = [sum(chance(way[0], first) * math.prod(chance(p, later) for p in way[1:]) for way in segmentations(w)) / 2 for w in words if w]
    assert np.exp(model.score(words))[[0, 2, 3, 4, 5]] == pytest.approx(np.array(expected))
    assert math.isfinite(model.score(["a" * 300_000 + "é"])[0])


def test_lattice_scores_long_words_in_blocks(monkeypatch):
    model = lattice.Lattice.even(["a", "ab", "ba", "aba"])
    whole = model.score(["ab" * 40, "ba" * 40])
    monkeypatch.setattr(lattice, "BLOCK", 16)
    assert model.score(["ab" * 40, "ba" * 40]) == pytest.approx(whole)


def test_lattice_learns_the_pieces_of_words():
    words = [a + b + c for a in ("th", "on", "er") for b in ("th", "on", "er") for c in ("th", "on", "er")]
    before = lattice.Lattice.even(["th", "on", "er", "t", "h", "o", "n", "e", "r", "tho", "ne"])
    first, later = before.expected(words)
    assert first.sum() == pytest.approx(len(words))
    after = before.refitted(first, later)
    assert after.score(words).sum() > before.score(words).sum()
    assert after.later[after.pieces.index("th")] > after.later[after.pieces.index("t")]


def test_lattice_learns_from_long_words_in_blocks(monkeypatch):
    model = lattice.Lattice.even(["a", "ab", "ba", "aba"])
    whole = model.expected(["ab" * 40, "ba" * 40, "abc"])
    monkeypatch.setattr(lattice, "BLOCK", 16)
    for counts, expected in zip(model.expected(["ab" * 40, "ba" * 40, "abc"]), whole):
        assert counts == pytest.approx(expected)


def spelled_by_hand(counts, first, later, stop):
    """Chance of each word over all its segmentations, and how often each piece is expected in them."""
    chances, starts, rests = {}, Counter(), Counter()
    in_bytes = lambda piece: 1e-4 / 256 if len(piece) == 1 else 0
    for word in counts:
        ways = [(way, (first.get(way[0], 0) + in_bytes(way[0])) * math.prod(later.get(p, 0) + in_bytes(p) for p in way[1:])) for way in segmentations(word)]
        total = sum(chance for _, chance in ways)
        chances[word] = total * stop
        for way, chance in ways:
            starts[way[0]] += chance / total
            for piece in way[1:]:
                rests[piece] += chance / total
    return chances, starts, rests


@pytest.mark.parametrize("whole_words", [True, False])
def test_scores_add_up_all_segmentations(spark, whole_words):
    import sentencepiece

    known = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file("piece_bpe_32k.model"))
    usable = [i for i in range(known.get_piece_size()) if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i))]
    pieces = {known.id_to_piece(i).replace("▁", "") for i in usable} - {""}
    learned, other = ["the cat and the hat", "that cat then", "one hat"], ["the cats", ""]
    counts = Counter(" ".join(learned).split())
    first, later, stop = dict.fromkeys(pieces, 1 / len(pieces)), dict.fromkeys(pieces, 0.5 / len(pieces)), 0.5
    for _ in range(scoring.ROUNDS):
        _, starts, rests = spelled_by_hand(counts, first, later, stop)
        stop = starts.total() / (starts.total() + rests.total() + 1)
        kept = [p for p in first if len(p) == 1 or starts[p] + rests[p] > 0.5]
        sums = sum(starts[p] + 0.01 for p in kept), sum(rests[p] + 0.01 for p in kept)
        first, later = {p: (starts[p] + 0.01) / sums[0] for p in kept}, {p: (rests[p] + 0.01) / sums[1] * (1 - stop) for p in kept}
    spelled, _, _ = spelled_by_hand(counts | Counter(" ".join(other).split()), first, later, stop)
    tokens, once, twice = counts.total() + len(learned), *(sum(n == k for n in counts.values()) for k in (1, 2))
    discount = once / (once + 2 * twice)
    if whole_words:
        chance = {w: (max(0, counts[w] - discount) + (discount * len(counts) + 1) * p) / (tokens + 2) for w, p in spelled.items()}
    else:
        chance = {w: p * (counts.total() + 1) / (tokens + 2) for w, p in spelled.items()}
    rows = list(enumerate(learned + other))
    found = scoring.score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.col("doc_id") < len(learned), whole_words=whole_words).collect()
    expected = {i: sum(math.log10(chance[w]) for w in text.split()) + math.log10((len(learned) + 1) / (tokens + 2)) for i, text in rows}
    assert {r.doc_id: r.score for r in found} == pytest.approx(expected)


def test_most_used_words_stay_within_their_number(spark, monkeypatch):
    uses = spark.range(1, 1001).selectExpr("id AS key", "1000 DIV id AS uses")
    assert scoring._most_used(uses).count() == 1000 and scoring._most_used(uses.limit(0)).count() == 0
    monkeypatch.setattr(scoring, "FREQUENT", 50)
    most = {r.key for r in scoring._most_used(uses).collect()}
    assert 40 <= len(most) <= 50 and most == set(range(1, len(most) + 1))
    monkeypatch.setattr(scoring, "FREQUENT", 0)
    assert scoring._most_used(uses).count() == 0


def test_kinds_beyond_their_number_share_a_model(spark):
    rows = [(i, " ".join(["abc"[i % 3] * 4] * 6), "abc"[i % 3]) for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    apart, shared = (dict(scoring.score_texts(docs, F.lit(True), "lang", kinds=n).select("doc_id", "score").collect()) for n in (3, 2))
    assert apart[0] == pytest.approx(apart[1], abs=0.05) and shared[0] == pytest.approx(apart[0], abs=0.05)
    assert shared[1] < apart[1] - 0.1


def test_scores_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", 1.0), (1, "a b", 1.0), (2, None, None), (3, "あ" * 50, None)], "doc_id long, text string, score double")
    assert sorted((r.doc_id, r.n_tokens, r.n_known) for r in scoring.score_texts(docs, F.col("doc_id") < 3).collect()) == [(1, 3, 3), (1, 3, 3), (2, 1, 1), (3, 2, 1)]
    assert all(math.isfinite(r.score) for r in scoring.score_texts(docs, F.lit(False)).collect())
    assert scoring.score_texts(docs.limit(0), F.lit(True)).count() == 0
