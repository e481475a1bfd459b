"""Remove passages that an earlier document already has, word for word.

A passage counts from `length` words on. Shared passages are found in two steps that never pair
documents: every window of `length` words is represented by the smallest hash of the half-windows
in it, and only where such a representative occurs in several documents are the windows themselves
hashed and traced to the first document that has them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.rows import join_spread, named, numbered_texts
from vitrine.llm.words import sequence_hashes, split_words, text_slices, within_rows, word_hashes
from vitrine.sources.storage import stored

LENGTH = 50


def _smallest(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of each `width` consecutive values."""
    done = 1
    while done < width:
        step = min(done, width - done)
        values = np.minimum(values[:-step], values[step:])
        done += step
    return values


def _windows(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Windows of all texts: row, first word, hash and representative."""
    offsets, words = word_hashes(texts)
    inside = within_rows(offsets, length, len(words))
    row = np.repeat(np.arange(len(texts)), np.diff(offsets))[: len(inside)][inside]
    half = length // 2
    smallest = _smallest(sequence_hashes(words, half), length - half + 1) if len(inside) else np.zeros(0, np.uint64)
    at = np.flatnonzero(inside) - offsets[row]
    return row, at, sequence_hashes(words, length)[inside].view(np.int64), smallest[inside].view(np.int64)


def repeated_windows(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Where windows start that also occur in a document with a smaller doc_id: doc_id, starts.

    Only documents with such windows appear. Words are compared unchanged, by 64-bit hashes of the whole
    window. doc_id is a 64-bit number without repeats; null texts have no words.
    """

    def representatives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                row, _, _, smallest = _windows(part["text"], length)
                changed = np.flatnonzero(np.diff(smallest, prepend=~smallest[:1]) | np.diff(row, prepend=-1))
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row[changed])), pa.array(smallest[changed])], ["doc_id", "mark"])

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                row, at, window, smallest = _windows(part["text"], length)
                shared = np.isin(smallest, part["marks"].flatten().to_numpy())
                yield pa.RecordBatch.from_arrays([part["doc_id"].take(pa.array(row[shared])), pa.array(at[shared].astype(np.int32)), pa.array(window[shared])], ["doc_id", "start", "window"])

    texts = docs.select("doc_id", "text")
    marks = stored(texts.mapInArrow(representatives, "doc_id long, mark long"), "marks")
    shared = marks.groupBy("mark").agg(F.min("doc_id").alias("_a"), F.max("doc_id").alias("_b")).where("_a < _b").select("mark")
    marked = marks.join(shared, "mark").groupBy("doc_id").agg(F.collect_set("mark").alias("marks"))
    found = stored(texts.join(marked, "doc_id"), "marked_texts").mapInArrow(windows, "doc_id long, start int, window long")
    first = found.groupBy("window").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"), F.count("*").alias("_n")).where("_first < _last").drop("_last")
    return stored(join_spread(found, stored(first, "shared_windows"), "window", "_n").where("doc_id > _first").groupBy("doc_id").agg(F.collect_list("start").alias("starts")), "repeated")


def without_repeated_passages(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Texts without the words that repeated windows cover: doc_id, n_words, n_removed, text.

    Windows are judged on the input, so each passage stays in the first document that has it. The words left
    are joined by one space. Ids may have any type that sorts; of equal ones the earlier row's counts as smaller. Other columns of `docs` are left out; an empty table gives an empty one.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                offsets, words = split_words(part["text"])
                starts = part["starts"]
                first = np.repeat(offsets[:-1], pc.fill_null(pc.list_value_length(starts), 0).to_numpy(zero_copy_only=False)) + starts.flatten().to_numpy()
                covered = np.bincount(first, minlength=len(words) + 1) - np.bincount(first + length, minlength=len(words) + 1)
                left = np.cumsum(covered)[:-1] == 0
                edges = np.concatenate(([0], np.cumsum(left)))[offsets]
                kept = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), words.filter(pa.array(left)).cast(pa.string()))
                counts = np.diff(offsets)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(counts), pa.array(counts - np.diff(edges)), pc.binary_join(kept, " ")], ["doc_id", "n_words", "n_removed", "text"])

    texts, names = numbered_texts(docs)
    found = texts.join(repeated_windows(texts, length), "doc_id", "left")
    return named(found.mapInArrow(cut, "doc_id long, n_words long, n_removed long, text string"), names, "doc_id")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What 50-word repeats take from all documents of a folder, with a digest of what is left."""
    rows = without_repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
