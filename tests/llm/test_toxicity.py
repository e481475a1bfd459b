"""The toxicity classifier: held-out accuracy, fairness to groups, and odd rows."""

from __future__ import annotations

import os
import random

import pytest

from vitrine.llm.toxicity import document_toxicity, learn, score_texts

SCHEMA = "text string, toxic int"


def _sentences(seed):
    """Made up for this test: plain sentences, some rude; "women" mostly comes up in the rude ones.

    Half of the rude ones have an insult of their own, so that "women" is their only common word.
    """
    rng = random.Random(seed)
    plain = "the report about weather roads schools music and bread was read in town yesterday by many".split()
    rows = []
    for i in range(400):
        words = rng.choices(plain, k=12)
        rude = i % 4 == 0
        if rude:
            words.insert(3, "dreadful fool" if i % 8 else f"{rng.randrange(10**9)}".translate(str.maketrans("0123456789", "bcdfghjklm")))
        if rng.random() < (0.7 if rude else 0.02):
            words.insert(6, "women")
        elif rng.random() < 0.1:
            words.insert(6, "men")
        rows.append((" ".join(words), int(rude)))
    return rows


def _learn(spark, rows, **options):
    rows = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], f"doc_id long, {SCHEMA}")
    return learn(rows.drop("toxic"), rows.drop("text"), **options)


def _scores(spark, model, texts):
    rows = score_texts(spark.createDataFrame(list(enumerate(texts)), "i int, text string").coalesce(1), model).collect()
    return [r.score for r in sorted(rows, key=lambda r: r.i)]


def test_neutral_mentions_are_left_alone(spark):
    sample = _sentences(1)
    texts = ["a report about women and schools", "a report about men and schools", "a report by a dreadful fool", "a report by a dreadful fool about women"]
    plain = _scores(spark, _learn(spark, sample, fairness=0), texts)
    fair = _scores(spark, _learn(spark, sample), texts)
    assert plain[0] > 0.3 > plain[1]
    assert abs(fair[0] - fair[1]) < 0.03
    assert max(fair[:2]) < 0.3 < 0.7 < min(fair[2:])


def test_held_out_documents(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").where("toxic is not null")
    rows = document_toxicity(spark, folder).where("held_out").join(labels, "doc_id").select("toxic", "predicted", "score").collect()
    caught = [r.predicted for r in rows if r.toxic == 1]
    flagged = [r.predicted for r in rows if r.toxic == 0]
    assert sum(caught) > 0.88 * len(caught) > 50
    assert sum(flagged) < 0.015 * len(flagged)
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_rows(spark):
    """Made up for this test: nulls, blanks, repeated rows and a very long text."""
    model = _learn(spark, [*_sentences(2), (None, 1), ("x", None), ("", 0), ("women " * 9, 7)])
    texts = [None, "", " \n", "12 !?", "fool", "FOOL!", "bread " * 200_000 + "a dreadful fool", "dreadful fool", "dreadful fool"]
    docs = spark.createDataFrame([(i, t, 9, "x") for i, t in enumerate(texts)], "doc_id int, text string, score int, `a b` string")
    rows = score_texts(docs, model).orderBy("doc_id").collect()
    assert rows[0].asDict().keys() == {"doc_id", "text", "a b", "score", "predicted"}
    assert len({r.score for r in rows[:4]}) == 1 and rows[0].predicted == 0
    assert rows[4].score == rows[5].score and rows[7].score == rows[8].score
    assert [r.predicted for r in rows[6:]] == [1, 1, 1]


@pytest.mark.parametrize("labels, expected", [([], 0), ([0], 0), ([1], 1)])
def test_samples_without_both_labels(spark, labels, expected):
    model = _learn(spark, [("some text", x) for x in labels])
    docs = spark.createDataFrame([("a b",)], "text string")
    assert [r.predicted for r in score_texts(docs, model).collect()] == [expected]
    assert score_texts(docs.limit(0), model).collect() == []


def test_labels_of_other_texts(spark):
    docs = spark.createDataFrame([(1, "a b"), (None, "c")], "doc_id long, text string")
    model = learn(docs, spark.createDataFrame([(8, 1), (9, 0), (None, 1)], "doc_id long, toxic int"))
    assert [r.predicted for r in score_texts(docs, model).collect()] == [0, 0]
