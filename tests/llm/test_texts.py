"""Packing, mixing, exact duplicates and token files against plain Python over small rows."""

from __future__ import annotations

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from vitrine.llm import exact, mixing, packing, token_files
from vitrine.llm.tokens import Encoder, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, copies int, size string"
# Made up for these tests: nulls, blanks, repeated rows, unusual white space and one very long text.
ODD = [
    (5, None, None, None, None, "x"),
    (6, "", "en", "a", 1, None),
    (7, " \t\n", "en", "a", 1, None),
    (1, "One two  three.\n\nFour", "en", "b", 1, None),
    (2, "One two three. Four ", "en", "b", 1, None),
    (3, "One two three. four", "en", None, 1, None),
    (3, "One two three. four", "en", None, 1, None),
    (8, "café  d'été 　x <|endoftext|> don't", "fr", "a", 1, None),
    (9, "long " * 5000 + "end", "en", "c", 1, None),
]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def _ids(name, text, end):
    known = Tokenizer.from_file(tokenizer_file(name))
    return [*known.encode(text or "", add_special_tokens=False).ids, end]


def _crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_packing_keeps_every_token_once(spark, odd, small_documents):
    for docs in (odd, small_documents):
        rows = packing.pack_documents(docs).collect()
        texts = defaultdict(list)
        for r in docs.select("doc_id", "text").collect():
            texts[r.doc_id].append(_ids("byte_bpe_50k.json", r.text, 2))
        assert sum(r.length for r in rows) == sum(len(i) for v in texts.values() for i in v)
        for r in rows:
            ids = texts[r.doc_id][0]
            assert r.ids_crc32 == _crc(ids[r.start : r.start + r.length])
            assert r.length == 1024 or r.piece == 0
        places = defaultdict(list)
        for r in rows:
            places[r.sequence_id].append((r.offset, r.length))
        for parts in places.values():
            at = 0
            for offset, length in sorted(parts):
                assert offset == at
                at += length
            assert at <= 1024
        total = sum(r.length for r in rows)
        assert len(places) <= 1.08 * -(-total // 1024) + 1


def test_packing_empty_table(spark):
    assert packing.pack_documents(spark.createDataFrame([], SCHEMA)).count() == 0


def test_placing_reaches_a_perfect_fit():
    lengths = np.array([600, 424, 700, 324, 1000, 24] * 50)
    sequence, _ = packing.place(lengths, 1024)
    assert sequence.max() + 1 == 150


def _groups(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    out = []
    for bare, found in groups.items():
        keep = min(found)[1]
        out += [(i, keep, len(found), i == keep, hashlib.sha256(bare.encode()).hexdigest()) for _, i in found]
    return sorted(out)


def test_exact_duplicates(spark, odd, small_documents):
    many = spark.createDataFrame([(i, "same text" if i % 3 else f"other {i % 7}") for i in range(3000)], "doc_id long, text string")
    for docs in (odd, small_documents, many, many.limit(0)):
        rows = [tuple(r) for r in docs.select("doc_id", "text").collect()]
        assert sorted(tuple(r) for r in exact.exact_duplicates(docs).collect()) == _groups(rows)


def test_without_exact_duplicates_keeps_one_row_and_all_columns(odd):
    left = exact.without_exact_duplicates(odd)
    assert left.columns == odd.columns
    assert sorted(r.doc_id for r in left.collect()) == [1, 3, 7, 8, 9]


def test_token_files_round_trip(spark, odd, small_documents, scratch):
    for k, docs in enumerate((odd, small_documents, odd.limit(0))):
        path = f"{scratch}/tokens{k}"
        token_files.write_tokens(docs, path, tokenizer_file("word_bpe_49k.json"), 1)
        expected, start = [], 0
        for r in sorted(docs.select("doc_id", "text").collect(), key=lambda r: r.doc_id):
            ids = _ids("word_bpe_49k.json", r.text, 1)
            expected.append((r.doc_id, start, len(ids), _crc(ids)))
            start += len(ids)
        assert sorted(tuple(r) for r in token_files.with_checksum(token_files.read_tokens(spark, path)).collect()) == expected


def _targets(sizes, weights, share):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    w = {n: weights[i % len(weights)] for i, n in enumerate(names)}
    target, free, left = {}, set(names), share * sum(sizes.values())
    while free:
        level = left / sum(w[n] for n in free)
        over = {n for n in free if level * w[n] > 2 * sizes[n]}
        if not over:
            return target | {n: level * w[n] for n in free}
        target |= {n: 2 * sizes[n] for n in over}
        left -= sum(2 * sizes[n] for n in over)
        free -= over
    return target


def test_mixture_reaches_its_targets(spark, odd, small_documents):
    for docs in (odd, small_documents):
        rows = mixing.mixture(docs, [3, 1, 2]).collect()
        sizes, taken, largest = defaultdict(int), defaultdict(int), defaultdict(int)
        words = {r.doc_id: len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) for r in docs.select("doc_id", "text").collect()}
        for r in rows:
            assert r.size == words[r.doc_id] and 0 <= r.taken <= 2 * r.size
            sizes[r.source] += r.size
            taken[r.source] += r.taken
            largest[r.source] = max(largest[r.source], r.size)
        expected = _targets(sizes, [3, 1, 2], 1.5)
        for r in rows:
            assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
        for source, words_taken in taken.items():
            assert abs(words_taken - expected[source]) <= max(largest[source], 1)
        assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mixture(docs.repartition(3), [3, 1, 2]).collect()), key=str)


def test_mixed_documents_have_the_columns_and_copies_of_the_mixture(odd):
    mixed = mixing.mixed_documents(odd, [3, 1, 2])
    assert mixed.columns == odd.columns
    copies = sorted((r.doc_id, r.copies) for r in mixing.mixture(odd, [3, 1, 2]).collect())
    assert mixed.count() == sum(c for _, c in copies)
    assert mixing.mixed_documents(odd.limit(0), [3, 1, 2]).count() == 0


def test_longer_documents_are_likelier_to_be_taken_again(spark):
    """Two sources of equal weight, each taken one and a half times; half of the documents are nine times longer."""
    docs = spark.createDataFrame([(i, "w " * (90 if i % 2 else 10), f"s{i % 4 // 2}") for i in range(4000)], "doc_id long, text string, source string")
    rows = mixing.mixture(docs, [1, 1]).collect()
    again = {size: sum(r.copies - 1 for r in rows if r.size == size) / 2000 for size in (10, 90)}
    assert {r.copies for r in rows} == {1, 2}
    assert again[90] - again[10] > 0.15  # plain random order takes both alike
    assert abs(sum(r.taken for r in rows) - 1.5 * sum(r.size for r in rows)) <= 2 * 90


def test_starts_where_a_task_writes_several_files(spark, small_documents, scratch):
    spark.conf.set("spark.sql.files.maxRecordsPerFile", "30")
    try:
        token_files.write_tokens(small_documents, f"{scratch}/tokens", tokenizer_file("word_bpe_49k.json"), 1)
    finally:
        spark.conf.unset("spark.sql.files.maxRecordsPerFile")
    start = 0
    for r in token_files.read_tokens(spark, f"{scratch}/tokens").orderBy("doc_id").collect():
        assert r.start == start
        start += r.n_tokens


@pytest.mark.parametrize("name, special", [("byte_bpe_50k.json", True), ("byte_bpe_50k.json", False), ("word_bpe_49k.json", True), ("word_bpe_49k.json", False)])
def test_special_token_names_in_texts(name, special):
    plain = Tokenizer.from_file(tokenizer_file(name))
    plain.encode_special_tokens = not special
    texts = ["a <|endoftext|> b", "x<|endoftext|>y, <|ENDOFTEXT|> z", "<|startoftext|>", "<| endoftext |>, a<|b"]
    edges, ids = Encoder(tokenizer_file(name), special).encode(pa.array(texts))
    for text, a, b in zip(texts, edges[:-1], edges[1:]):
        assert ids[a:b].tolist() == plain.encode(text, add_special_tokens=False).ids
