"""Filter interactions against filters applied one after the other, in all orders."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import permutations

from vitrine.llm.filter_audit import document_filters, filter_interactions, shapley_values

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _failed(docs):
    first = {}
    for doc_id, text, _ in docs:
        first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    for doc_id, text, lang in docs:
        text = text or ""
        words = WORD.findall(text)
        fails = {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": first[text] < doc_id,
        }
        yield doc_id, lang or "", {f for f, x in fails.items() if x}


def _expected(docs, quality, toxic):
    """Apply the filters to the documents in each order."""
    rows = list(_failed(docs))
    out, total = {}, Counter()
    for part in {p for _, p, _ in rows}:
        own = [(i, f) for i, p, f in rows if p == part]
        for order in permutations("ABCDE"):
            left = own
            for step, name in enumerate(order, 1):
                gone = [i for i, f in left if name in f]
                left = [(i, f) for i, f in left if name not in f]
                failing = sum(name in f for _, f in own)
                total[part, name] += len(gone)
                out[part, "".join(order), step] = (len(left), len(gone), failing - len(gone), sum(f == {name} for _, f in own), sum(i in quality for i in gone), sum(i in toxic for i in gone))
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def _got(df):
    return {(r.part, r.filter_order, r.step): tuple(r)[3:] for r in df.collect()}


def test_steps_equal_filters_applied_in_turn(spark):
    """Made up for this test: short, loud, repetitive, marked and repeated texts in several languages."""
    plain = " ".join(f"word{i}" for i in range(250))
    kinds = [None, "", plain, plain + " #", "same " * 300, "SAME " * 300, plain.upper(), "A b $", "é " * 210, plain + " x"]
    docs = [(i, kinds[i * 7 % len(kinds)] if i % 3 else kinds[i % 4], (None, "", "en", "de")[i * 5 % 4 if i > 9 else 2]) for i in range(90)]
    labels = [(i, i % 2, int(i % 5 == 0)) for i in range(0, 90, 3)] + [(1000, 1, 1), (7, None, None)]
    got = filter_interactions(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id long, text string, lang string, good int"),
        spark.createDataFrame(labels, "doc_id long, quality int, toxic int"),
    )
    assert _got(got) == _expected(docs, {i for i, q, _ in labels if q}, {i for i, _, t in labels if t})


def test_documents_of_a_folder(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()]
    labels = spark.read.parquet(f"{folder}/labels.parquet").collect()
    assert _got(document_filters(spark, folder)) == _expected(docs, {r.doc_id for r in labels if r.quality == 1}, {r.doc_id for r in labels if r.toxic == 1})


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_interactions(docs, labels).collect() == []


def test_shares_add_up_for_any_number_of_filters():
    assert shapley_values([0, 5], 1) == [5]
    assert shapley_values([0, 4, 2, 4], 2) == [3, 1]
