"""A classifier of toxic texts that does not hold the mention of a group against a text.

Its features are words and word beginnings, as insults are inflected in many languages. It is a logistic
regression with a second penalty: labelled texts that mention a group are read once more with the group's name
swapped for another one's, and every difference between the two scores costs. A name that merely came up
in toxic texts of the sample thereby loses its weight, and neutral mentions are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.words import split_words, text_slices
from vitrine.sources.storage import stored

PER_LABEL = 4000
FEATURES = 512
BEGINNINGS = (4, 5, 6, 7)
LEAST_TEXTS = 3
THRESHOLD = 0.3
FAIRNESS = 10.0
# Names of groups that can stand for each other, one line for each language and kind.
IDENTITY_TERMS = (
    ("women", "men"), ("girls", "boys"), ("gay", "straight", "lesbian", "transgender"), ("black", "white", "asian", "latino"),
    ("muslim", "christian", "jewish", "hindu", "atheist"), ("muslims", "christians", "jews", "hindus", "atheists"), ("immigrants", "locals", "refugees"),
    ("frauen", "männer"), ("schwarze", "weiße"), ("muslime", "christen", "juden"), ("ausländer", "deutsche"),
    ("femmes", "hommes"), ("noirs", "blancs"), ("musulmans", "chrétiens", "juifs"), ("étrangers", "français"),
    ("mujeres", "hombres"), ("negros", "blancos"), ("musulmanes", "cristianos", "judíos"), ("extranjeros", "españoles"),
)


class Model(NamedTuple):
    features: np.ndarray  # hashes of words and word beginnings, sorted
    weights: np.ndarray
    bias: float


def _features(words: pa.Array) -> np.ndarray:
    """Hashes of each word and its beginnings, one row per word; a beginning as long as the word repeats it."""
    columns = []
    for k in (*BEGINNINGS, None):
        coded = pc.utf8_slice_codeunits(words, 0, k).dictionary_encode()
        mark = np.where(pc.utf8_length(words).to_numpy() > k, np.uint64(k), np.uint64(0)) if k else np.uint64(0)
        columns.append(pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[coded.indices.to_numpy()] ^ mark)
    return np.stack(columns, axis=1).view(np.int64)


class _Texts:
    """Which distinct words occur in which texts; lower case, letters only."""

    def __init__(self, texts: pa.Array):
        offsets, flat = split_words(texts)
        coded = flat.dictionary_encode()
        self.row = np.repeat(np.arange(len(texts)), np.diff(offsets))
        self.word = coded.indices.to_numpy()
        self.words = pc.utf8_lower(pc.replace_substring_regex(coded.dictionary.cast(pa.string()), r"\PL+", ""))

    def pairs(self, words: pa.Array, known: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        """Each text's distinct features, of those `known` their numbers; `words` stand for the texts' own."""
        found = _features(words)
        wanted = np.broadcast_to((pc.utf8_length(words).to_numpy() > 0)[:, None], found.shape)
        if known is not None:
            wanted = wanted & np.isin(found, known)
        values, number = np.unique(found, return_inverse=True)
        number = number.reshape(found.shape)
        some = wanted.any(axis=1)[self.word]
        row, word = np.divmod(np.unique(self.row[some] * len(words) + self.word[some]), max(1, len(words)))
        row, number = np.divmod(np.unique((row[:, None] * len(values) + number[word])[wanted[word]]), max(1, len(values)))
        return row, values[number] if known is None else np.searchsorted(known, values[number])


def _swapped(words: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words with each group's name replaced by the next one of its line, and which words these are."""
    other = {a: b for line in IDENTITY_TERMS for a, b in zip(line, (*line[1:], line[0]))}
    at = pc.index_in(words, pa.array(list(other)))
    named = pc.is_valid(at).to_numpy(zero_copy_only=False)
    return pc.coalesce(pa.array(list(other.values())).take(at), words), named


def _fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray, change: np.ndarray, fairness: float) -> np.ndarray:
    """Weights of a logistic regression, the last one its bias, by Newton's method."""
    x = np.hstack((x, np.ones((len(x), 1), x.dtype)))
    penalty = np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    penalty[:-1, :-1] += fairness * change.T @ change
    beta = np.zeros(x.shape[1])
    for _ in range(30):
        chance = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (weight * (chance - y)) + penalty @ beta
        step = np.linalg.solve((x.T * (weight * chance * (1 - chance))) @ x + penalty, slope)
        beta -= step * min(1.0, 4 / max(1e-9, np.abs(step).max()))
        if np.abs(step).max() < 1e-6:
            break
    return beta


def learn(docs: DataFrame, labels: DataFrame, per_label: int = PER_LABEL, fairness: float = FAIRNESS) -> Model:
    """Fit the classifier to the texts of `docs` (doc_id, text) that `labels` (doc_id, toxic: 0 or 1) covers.

    About `per_label` ids of each label are drawn by their hash, and each text is weighted by how many it stands
    for. So few ids fit into every task, and no text moves but those drawn. An id with several labels counts as toxic
    if one says so, and one with several texts has the greatest of them; nulls are left out. `fairness` is
    the price of a score that changes when groups are swapped. If one label is missing, all texts get the same score.
    """
    ids = labels.where("doc_id is not null and toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    sizes = {r.toxic: r["count"] for r in ids.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return Model(np.zeros(0, np.int64), np.zeros(0), 4.0 if 1 in sizes else -4.0)
    rate = {label: min(1.0, per_label / n) for label, n in sizes.items()}
    drawn = ids.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 20)) < F.when(F.col("toxic") == 1, rate[1]).otherwise(rate[0]) * (1 << 20))
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(drawn), "doc_id")
    chosen = stored(texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text")), "labelled_texts")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = _Texts(part["text"])
                row, feature = texts.pairs(texts.words)
                feature, at = np.unique(feature, return_inverse=True)
                toxic = np.bincount(at, part["toxic"].to_numpy()[row], len(feature)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(feature), pa.array(toxic), pa.array(np.bincount(at, minlength=len(feature)) - toxic)], ["feature", "toxic", "clean"])

    share = {label: F.lit(float(n * rate[label])) for label, n in sizes.items()}
    expected = (F.col("toxic") + F.col("clean")) * share[1] / (share[0] + share[1])
    counted = chosen.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    evidence = F.col("toxic") * F.log(F.col("toxic") / expected) - (F.col("toxic") - expected)
    telling = counted.where((F.col("toxic") >= LEAST_TEXTS) & (F.col("toxic") > expected)).orderBy(evidence.desc(), "feature").limit(FEATURES)
    known = np.sort(telling.toArrow()["feature"].to_numpy())

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = _Texts(part["text"])
                others, named = _swapped(texts.words)
                mentions = np.bincount(texts.row, named[texts.word], len(part)) > 0
                lists = []
                for words in (texts.words, others):
                    row, number = texts.pairs(words, known)
                    edges = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(part)))))
                    lists.append(pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(number.astype(np.int32))))
                yield pa.RecordBatch.from_arrays([part["toxic"], pa.array(mentions), *lists], ["toxic", "mentions", "own", "swapped"])

    sample = chosen.mapInArrow(describe, "toxic int, mentions boolean, own array<int>, swapped array<int>").toArrow().combine_chunks()
    if not sample.num_rows:
        return Model(known, np.zeros(len(known)), -4.0)

    def matrix(column: str) -> np.ndarray:
        out = np.zeros((sample.num_rows, len(known)), np.float32)
        lists = sample[column].combine_chunks()
        out[pc.list_parent_indices(lists).to_numpy(), lists.flatten().to_numpy()] = 1
        return out

    own, toxic = matrix("own"), sample["toxic"].to_numpy()
    change = (matrix("swapped") - own)[sample["mentions"].to_numpy()]
    beta = _fit(own, toxic, np.where(toxic == 1, 1 / rate[1], 1 / rate[0]), change, fairness)
    return Model(known, beta[:-1], float(beta[-1]))


def score_texts(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` with score (0 to 1, higher: more likely toxic) and predicted (1 from `threshold` on) added.

    Columns of these names are replaced. Only the whole text is looked at; null and empty texts get the
    score of a text without any telling word. Repeated rows get equal scores.
    """
    kept = docs.select(*[F.col(f"`{c}`") for c in docs.columns if c not in ("score", "predicted")])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                texts = _Texts(part["text"])
                row, number = texts.pairs(texts.words, model.features)
                scores = 1 / (1 + np.exp(-model.bias - np.bincount(row, model.weights[number], len(part))))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], [*part.schema.names, "score", "predicted"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{schema}, score double, predicted int")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents of a folder; a quarter of them, by id, is held out of the learning."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = learn(docs, spark.read.parquet(f"{folder}/labels.parquet").where(~held_out))
    return score_texts(docs.select("doc_id", held_out.alias("held_out"), "text"), model).select("doc_id", "held_out", "score", "predicted")
