"""Words of texts as vectors of 64-bit hashes, computed one Arrow batch at a time.

A word is a run of characters outside ASCII white space (`[^\\x20\\x09-\\x0D]+`). Each distinct
word of a batch is hashed once; sequences of words are then hashed with array arithmetic, so
no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 8 << 20
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in parts of about SLICE_BYTES of text, so that long texts don't add up."""
    sizes = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // SLICE_BYTES
    edges = np.flatnonzero(np.diff(part, prepend=-1, append=-1)) if len(part) else []
    for a, b in zip(edges[:-1], edges[1:]):
        yield batch.slice(a, b - a)


def mix(x: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values so that their order and low bits look random."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def split_words(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, pa.Array]:
    """Row offsets and the flat array of words; null and blank texts have none."""
    texts = pc.fill_null(texts, "")
    if lower:
        texts = pc.ascii_lower(texts)
    lists = pc.ascii_split_whitespace(texts)
    flat = lists.flatten()
    offsets = lists.offsets.to_numpy()
    offsets = offsets - offsets[0]
    filled = pc.not_equal(flat, "")
    before = np.concatenate(([0], np.cumsum(filled.to_numpy(zero_copy_only=False))))
    return before[offsets], flat.filter(filled)


def word_hashes(texts: pa.Array, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Row offsets and the 64-bit hash of each word."""
    offsets, flat = split_words(texts, lower)
    coded = flat.dictionary_encode()
    if len(coded.dictionary) == 0:
        return offsets, np.zeros(0, np.uint64)
    by_word = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)
    return offsets, by_word[coded.indices.to_numpy()]


def sequence_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hash of the `length` consecutive words from each position that has so many."""
    n = len(words) - length + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    powers = _powers(len(words), _BASE)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(words) * powers, dtype=np.uint64)))
    return mix((sums[length:] - sums[:n]) * _powers(n, _INVERSE))


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def within_rows(offsets: np.ndarray, length: int, total: int) -> np.ndarray:
    """Which sequence starts keep all `length` words inside their own row."""
    ends = np.repeat(offsets[1:], np.diff(offsets))
    starts = np.arange(max(0, total - length + 1))
    return starts + length <= ends[: len(starts)]
