"""Score texts by the likelihood of a subword lattice.

A word can be spelled from the pieces of an existing vocabulary in many ways; their weights follow from
the words of the training texts (see `lattice`). Words seen in training also stand for themselves, and
what absolute discounting takes from their counts is what the spelled words share. There is one such
model for each kind of training text, such as its language. A text is its words and one end; its
probability adds up all kinds, so nothing but the text itself is needed to score it.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.lattice import Lattice
from vitrine.llm.tokens import tokenizer_file
from vitrine.llm.words import split_words, text_slices
from vitrine.sources.storage import stored

FREQUENT = 1 << 17
KINDS = 8
ROUNDS = 3
TOGETHER = 1 << 16
MARK = "▁"


class Kind(NamedTuple):
    """Counts of one kind of training text."""

    tokens: int  # ends included
    distinct: int
    texts: int
    once: int
    twice: int

    @property
    def discount(self) -> float:
        return min(0.95, max(0.1, self.once / (self.once + 2 * self.twice))) if self.once else 0.5

    def word(self, count: np.ndarray, spelled: np.ndarray, whole_words: bool = True) -> np.ndarray:
        """log10 probability of words from their counts and the natural logs of their spelling."""
        if not whole_words:
            return (spelled + math.log((self.tokens - self.texts + 1) / (self.tokens + 2))) / math.log(10)
        share = math.log((self.discount * self.distinct + 1) / (self.tokens + 2))
        with np.errstate(divide="ignore"):
            itself = np.log(np.maximum(count - self.discount, 0) / (self.tokens + 2))
        return np.logaddexp(itself, spelled + share) / math.log(10)

    def end(self) -> float:
        return math.log10((self.texts + 1) / (self.tokens + 2))


def _word_counter(kinds: int):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                offsets, words = split_words(part["text"], lower=True)
                coded = words.dictionary_encode()
                kind = np.repeat(part["kind"].to_numpy(), np.diff(offsets))
                counts = np.bincount(coded.indices.to_numpy() * (kinds + 1) + kind, minlength=len(coded.dictionary) * (kinds + 1))
                used = np.flatnonzero(counts)
                yield pa.RecordBatch.from_arrays([coded.dictionary.take(pa.array(used // (kinds + 1))).cast(pa.string()), pa.array((used % (kinds + 1)).astype(np.int32)), pa.array(counts[used])], ["word", "kind", "n"])

    return count


def _larger(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches of about `TOGETHER` rows, as the lattice handles words of one length together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TOGETHER:
            yield pa.concat_batches(held)
            held = []
    if held:
        yield pa.concat_batches(held)


def _learn_lattices(words: DataFrame, kinds: int, vocabulary: str) -> list[Lattice]:
    """Weights of the vocabulary's pieces for each kind, from all its distinct words.

    Each word counts once, as the words that need spelling are rare ones. The driver gets one row per kind
    and piece.
    """
    import sentencepiece

    known = sentencepiece.SentencePieceProcessor(model_file=vocabulary)
    usable = (i for i in range(known.get_piece_size()) if not (known.is_byte(i) or known.is_control(i) or known.is_unknown(i)))
    pieces = sorted({known.id_to_piece(i).replace(MARK, "") for i in usable} - {""})
    lattices = [Lattice.even(pieces)] * kinds
    for _ in range(ROUNDS):

        def expect(batches: Iterator[pa.RecordBatch], lattices: list[Lattice] = lattices) -> Iterator[pa.RecordBatch]:
            totals = [np.zeros((2, len(one.pieces) + 1)) for one in lattices]
            for batch in _larger(batches):
                for kind, total in enumerate(totals):
                    total += lattices[kind].expected(batch["word"].filter(pa.array(batch[f"n{kind}"].to_numpy() > 0)).to_pylist())
            for kind, total in enumerate(totals):
                used = np.flatnonzero(total.sum(axis=0))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(used), kind, np.int32)), pa.array(used), pa.array(total[0, used]), pa.array(total[1, used])], ["kind", "piece", "first", "later"])

        found = words.mapInArrow(expect, "kind int, piece long, first double, later double").groupBy("kind", "piece").agg(F.sum("first").alias("first"), F.sum("later").alias("later")).toPandas()
        counts = [np.zeros((2, len(one.pieces) + 1)) for one in lattices]
        for kind, own in found.groupby("kind"):
            counts[kind][:, own["piece"]] = own["first"], own["later"]
        lattices = [one.refitted(*count) for one, count in zip(lattices, counts)]
    return lattices


def _most_used(weighed: DataFrame) -> DataFrame:
    """The most used words, at most `FREQUENT`; any other word makes up less than two in `FREQUENT` of all uses.

    They are those above a number of uses, which follows from how many words have about as many.
    """
    level = F.floor(F.log2("uses") * 8)
    lowest, total = None, 0
    for row in weighed.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # a few hundred levels at most
        total += row["count"]
        if total > FREQUENT:
            break
        lowest = row.level
    return weighed.where(F.lit(False) if lowest is None else level >= lowest)


def score_texts(docs: DataFrame, learn, kind: str | None = None, vocabulary: str | None = None, kinds: int = KINDS, whole_words: bool = True) -> DataFrame:
    """Log10 probability of each text under a model learned from the rows where the column `learn` is true.

    Returns doc_id, learned, n_tokens, n_known (tokens that training has), train_tokens, base_score (add-half
    word counts) and score (the lattice). A-Z are lower-cased; a null or blank text is one end. Other columns
    are left out, repeated rows are scored each, and an empty table gives an empty one.

    `kind` names a column, such as the language, that parts the training rows; it is not used to score.
    Each value (null is one) has a model of its own if there are at most `kinds`; otherwise the `kinds` - 1
    most common ones do, and all other rows share one. With `whole_words` false, pieces alone spell all words.

    All words of all texts are counted. The `FREQUENT` most used ones go to every task, so that no
    frequent word becomes a join key; the others are looked up by a join.
    """
    vocabulary = vocabulary or tokenizer_file("piece_bpe_32k.model")
    learn, value = F.coalesce(learn, F.lit(False)), F.col(kind).cast("string") if kind else F.lit(None).cast("string")
    common = docs.where(learn).groupBy(value.alias("value")).count().orderBy(F.desc("count"), "value").limit(kinds).collect()
    kinds, place = max(1, len(common)), F.lit(len(common[1:]))
    for k, row in enumerate(common[:-1]):
        place = F.when(value.eqNullSafe(F.lit(row.value)), k).otherwise(place)
    texts = docs.select("doc_id", learn.alias("learn"), F.when(learn, place).otherwise(kinds).cast("int").alias("kind"), "text")

    found = texts.select("kind", "text").mapInArrow(_word_counter(kinds), "word string, kind int, n long").groupBy("word")
    counts = [f"n{k}" for k in range(kinds)]
    words = stored(found.agg(F.sum("n").alias("uses"), *[F.sum(F.when(F.col("kind") == k, F.col("n")).otherwise(0)).alias(n) for k, n in enumerate(counts)]), "word_counts")
    ends = {r.kind: r["count"] for r in texts.where("learn").groupBy("kind").count().collect()}
    sums = words.agg(F.count_if(sum(map(F.col, counts)) > 0), *[f(F.col(n)) for n in counts for f in (F.sum, lambda c: F.count_if(c > 0), lambda c: F.count_if(c == 1), lambda c: F.count_if(c == 2))]).first()
    totals = [Kind((sums[i] or 0) + ends.get(k, 0), sums[i + 1], ends.get(k, 0), sums[i + 2], sums[i + 3]) for k, i in enumerate(range(1, 4 * kinds, 4))]
    lattices = _learn_lattices(words, kinds, vocabulary)
    n_texts, n_tokens, distinct = sum(ends.values()), sum(t.tokens for t in totals), sums[0] + bool(ends)

    def base(count: np.ndarray) -> np.ndarray:
        return np.log10((count + 0.5) / (n_tokens + 0.5 * (distinct + 1)))

    columns = ["known", "base", *[f"s{k}" for k in range(kinds)]]
    doubles = ", ".join(f"{c} double" for c in columns)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _larger(batches):
            own = batch["word"].to_pylist()
            by_kind = [batch[n].to_numpy() for n in counts]
            count = np.sum(by_kind, axis=0)
            scores = [total.word(n, lattice.score(own), whole_words) for total, n, lattice in zip(totals, by_kind, lattices)]
            keys = pd.util.hash_array(np.array(own, object), categorize=False).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(keys), batch["uses"], *map(pa.array, [(count > 0).astype(float), base(count), *scores])], ["key", "uses", *columns])

    weighed = stored(words.mapInArrow(weigh, f"key long, uses long, {doubles}"), "word_scores")
    frequent = _most_used(weighed).toArrow().sort_by("key")
    shared = docs.sparkSession.sparkContext.broadcast((frequent["key"].to_numpy(), np.column_stack([frequent[c].to_numpy() for c in columns])))
    end = [float(n_texts > 0), float(base(np.array(n_texts))), *[t.end() for t in totals]]

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, table = shared.value
        for batch in batches:
            for part in text_slices(batch):
                offsets, words = split_words(part["text"], lower=True)
                coded = words.dictionary_encode()
                own = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False).view(np.int64) if len(words) else np.zeros(0, np.int64)
                place = np.minimum(np.searchsorted(keys, own), max(0, len(keys) - 1))
                common = keys[place] == own if len(keys) else np.zeros(len(own), bool)
                values = np.where(common[:, None], table[place] if len(keys) else 0.0, 0.0)
                codes = coded.indices.to_numpy()
                row = np.repeat(np.arange(len(part)), np.diff(offsets))
                sums = [np.bincount(row, values[codes, k], len(part)) + end[k] for k in range(len(columns))]
                rare = ~common[codes]
                edges = np.concatenate(([0], np.cumsum(rare)))[offsets]
                rest = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(own[codes[rare]]))
                yield pa.RecordBatch.from_arrays([part["_row"], part["doc_id"], part["learn"], pa.array(np.diff(offsets) + 1), *map(pa.array, sums), rest], ["_row", "doc_id", "learned", "n_tokens", *columns, "rest"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = texts.drop("kind").withColumn("_row", F.monotonically_increasing_id()).mapInArrow(look_up, f"_row long, doc_id {id_type}, learned boolean, n_tokens long, {doubles}, rest array<long>")
    rows = stored(rows, "common_scores")
    rare = rows.select("_row", F.explode("rest").alias("key")).join(weighed, "key").groupBy("_row").agg(*[F.sum(c).alias(f"_{c}") for c in columns])
    both = rows.drop("rest").join(rare, "_row", "left")
    added = {c: F.col(c) + F.coalesce(F.col(f"_{c}"), F.lit(0)) for c in columns}
    weights = [math.log10((t.texts + 1) / (n_texts + kinds)) for t in totals]
    ways = F.array(*[added[f"s{k}"] + weight for k, weight in enumerate(weights)])
    both = both.select("doc_id", "learned", "n_tokens", added["known"].cast("long").alias("n_known"), F.lit(n_tokens).cast("long").alias("train_tokens"), added["base"].alias("base_score"), ways.alias("_ways"))
    top = F.array_max("_ways")
    score = top + F.log10(F.aggregate("_ways", F.lit(0.0), lambda total, way: total + F.pow(F.lit(10.0), way - top)))
    return both.withColumn("score", score).drop("_ways")


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents of a folder; a fifth of them, by id, is held out of the learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(spark.read.parquet(f"{folder}/documents.parquet"), ~held_out, "lang")
    return scored.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
