"""Language identification with error-correcting output codes.

Every language gets a codeword of bits. For each bit, a classifier over hashed byte n-grams tells the
languages with a 1 from those with a 0; the language whose codeword loses least against all the
classifiers' answers wins, so single wrong bits are put right.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import text_slices

GRAM = 4
BUCKETS = 1 << 16
PER_LANGUAGE = 2000
UNKNOWN = "und"
CLEAR = 0.6
_FOLD = np.array([b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray  # languages x bits, -1 or 1
    weights: np.ndarray  # bits x (BUCKETS + 1): evidence of each n-gram for a 1; the last is no n-gram
    trust: np.ndarray  # bits


def codewords(languages: int) -> np.ndarray:
    """Codewords of -1 and 1: every way to part up to 7 languages in two, else well-spread random ones."""
    if languages <= 7:
        halves = [c for c in itertools.product((-1, 1), repeat=languages) if c[:1] == (1,) and -1 in c]
        return np.array(halves or [(1,) * languages], np.int8).T
    rng, bits = np.random.default_rng(7), math.ceil(10 * math.log2(languages))
    tries = [rng.choice(np.array([-1, 1], np.int8), (languages, bits)) for _ in range(50)]
    return min(tries, key=lambda c: (c.astype(int) @ c.T - bits * np.eye(languages)).max())


def _grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of the texts and the n-gram bucket from each byte; letters only, A-Z lower-cased."""
    texts = pa.concat_arrays([pc.ascii_lower(pc.fill_null(texts, "")).cast(pa.large_string())])
    _, edges, data = texts.buffers()
    edges = np.frombuffer(edges, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if edges[-1] == edges[0]:
        return edges - edges[0], np.zeros(0, np.uint32)
    letters = np.concatenate((_FOLD[np.frombuffer(data, np.uint8)[edges[0] : edges[-1]]], np.full(GRAM - 1, 32, np.uint32)))
    size = edges[-1] - edges[0]
    code = letters[:size]
    for k in range(1, GRAM):
        code = (code << np.uint32(8)) | letters[k : size + k]
    bucket = (code * np.uint32(0x9E3779B1)) >> np.uint32(16)
    bucket[code == 0x20202020] = BUCKETS
    edges = edges - edges[0]
    for k in range(1, GRAM):  # those that would reach into the next text
        bucket[np.maximum(edges[1:] - k, edges[:-1])[edges[1:] > edges[:-1]]] = BUCKETS
    return edges, bucket


def learn(labelled: DataFrame, per_language: int = PER_LANGUAGE) -> Model:
    """Fit the classifiers to rows with text and lang; rows with a null in either are left out.

    At most about `per_language` documents of each language are read for it, chosen by a hash of the text.
    Their n-grams are counted by Spark; the driver gets one count per language and bucket.
    """
    rows = labelled.select("text", "lang").where("text is not null and lang is not null")
    sizes = {r.lang: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    codes = codewords(len(languages))
    if not languages:
        return Model([], codes, np.zeros((0, BUCKETS + 1), np.float32), np.zeros(0))
    rates = F.create_map(*[F.lit(x) for lang in languages for x in (lang, per_language / sizes[lang])])
    chosen = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 20)) < F.element_at(rates, F.col("lang")) * (1 << 20))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(languages), BUCKETS + 1), np.int64)
        for batch in batches:
            for part in text_slices(batch):
                edges, grams = _grams(part["text"])
                rows = pc.index_in(part["lang"], pa.array(languages)).to_numpy()
                for lang in np.unique(rows):
                    own = np.repeat(rows == lang, np.diff(edges))
                    total[lang] += np.bincount(grams[own], minlength=BUCKETS + 1)
        lang, bucket = np.nonzero(total[:, :BUCKETS])
        yield pa.RecordBatch.from_arrays([pa.array(lang.astype(np.int32)), pa.array(bucket.astype(np.int32)), pa.array(total[lang, bucket])], ["lang", "bucket", "n"])

    counted = chosen.mapInArrow(count, "lang int, bucket int, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.full((len(languages), BUCKETS), 0.5)
    counts[counted["lang"].to_numpy(), counted["bucket"].to_numpy()] += counted["n"].to_numpy()
    share = counts / counts.sum(axis=1, keepdims=True)
    ones, zeros = (codes == 1).astype(float), (codes == -1).astype(float)
    evidence = np.log(ones.T @ share / np.maximum(ones.sum(axis=0), 1)[:, None] + 1e-12) - np.log(zeros.T @ share / np.maximum(zeros.sum(axis=0), 1)[:, None] + 1e-12)
    margins = np.maximum((codes * (share @ evidence.T)).min(axis=0), 1e-3)
    weights = np.concatenate((evidence, np.zeros((len(evidence), 1))), axis=1).astype(np.float32)
    return Model(languages, codes, weights, margins / margins.mean())


def _decode(model: Model, texts: pa.Array) -> tuple[list[str], np.ndarray]:
    """Language and score of each text."""
    edges, grams = _grams(texts)
    answers = np.zeros((len(texts), len(model.trust)))
    filled = edges[1:] > edges[:-1]
    if filled.any():
        for bit, weights in enumerate(model.weights):
            answers[filled, bit] = np.add.reduceat(weights[grams], edges[:-1][filled], dtype=np.float64)
    margins = answers[:, None, :] * model.codes[None] / GRAM
    loss = (np.logaddexp(0, -margins) * model.trust).sum(axis=2) * 2 / max(1, len(model.trust))
    chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
    best = loss.argmin(axis=1)
    return [model.languages[i] for i in best], 1 / chance.sum(axis=1)


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """`docs` with lang_pred, score (0 to 1) and ambiguous added (replacing columns of these names).

    Only the whole text is looked at. A null text, or one without any letter, is `und` with score 0. A text is
    ambiguous if another language's codeword is nearly as close. Without learned languages all are `und`.
    """
    names = [c for c in docs.columns if c not in ("lang_pred", "score", "ambiguous")]

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                letters = pc.fill_null(pc.match_substring_regex(part["text"], r"\pL"), False).to_numpy(zero_copy_only=False)
                langs, scores = _decode(model, part["text"]) if model.languages else ([UNKNOWN] * len(part), np.zeros(len(part)))
                known = letters & bool(model.languages)
                langs = [lang if k else UNKNOWN for lang, k in zip(langs, known)]
                added = [pa.array(langs, pa.string()), pa.array(np.where(known, scores, 0.0)), pa.array(known & (scores < CLEAR))]
                yield pa.RecordBatch.from_arrays([*part.columns, *added], [*part.schema.names, "lang_pred", "score", "ambiguous"])

    kept = docs.select(*[F.col(f"`{c}`") for c in names])
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(predict, f"{schema}, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of all documents of a folder; a quarter of them, by id, is held out of the learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs.where(~held_out))
    return identify(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "lang_pred", "score", "ambiguous")
