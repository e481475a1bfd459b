"""Find stretches of words that repeat with a period, and cut each back to its first period.

A run is a stretch of consecutive words in which words one period apart are equal, at least three
periods long, and which no neighbouring word extends. Every completed block of 2^k words gets a catcher.
With each word that follows, for another 2^k words, the catcher compares its block with the words that end
there; where they are equal, a square with a period from 2^k to 2^(k+1) begins, and equal words on both sides
merge such squares into their run. A run holds a whole block of the size that fits its period, so none is missed.
All catchers of one size are compared at once with array arithmetic, so a word costs one comparison for
each doubling of the longest text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.llm.words import mix, split_words, text_slices, word_hashes

SHORTEST = 24
REPEATS = 3
RUN = "struct<start: bigint, length: bigint, period: bigint>"
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int, base: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def _agreement(same: Callable, a: np.ndarray, b: np.ndarray, room: np.ndarray, back: bool = False) -> np.ndarray:
    """How many words are equal from `a` and `b` on, at most `room`; with `back`, how many before them."""
    size = np.zeros(len(a), np.int64)
    step = 1 << int(room.max(initial=0)).bit_length()
    while step := step >> 1:
        at = np.flatnonzero(size + step <= room)
        shift = -size[at] - step if back else size[at]
        size[at[same(a[at] + shift, b[at] + shift, step)]] += step
    return size


def find_runs(words: np.ndarray, shortest: int = SHORTEST, longest: int | None = None) -> np.ndarray:
    """Runs of at least `shortest` words among `words` (64-bit codes), by start, then period.

    One row per run: start, length, smallest period. `longest` may name a bound on their length, to save time.
    """
    n = len(words)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * _powers(n, _BASE), dtype=np.uint64)))
    inverse = _powers(n, pow(_BASE, -1, 1 << 64))

    def same(a: np.ndarray, b: np.ndarray, size: int) -> np.ndarray:
        return (sums[a + size] - sums[a]) * inverse[a] == (sums[b + size] - sums[b]) * inverse[b]

    smallest = block = 1 << (max(1, (shortest + 2) // REPEATS).bit_length() - 1)
    squares = [np.zeros((2, 0), np.int64)]
    while block < n and (block == smallest or block * REPEATS <= (longest or n)):
        seen = np.zeros((-(-n // block) + 1) * block, np.uint64)
        seen[: n - block + 1] = (sums[block:] - sums[:-block]) * inverse[: n - block + 1]
        seen = seen.reshape(-1, block)
        for later in (0, 1) if block == smallest else (1,):
            caught = seen[later : len(seen) - 1 + later] == seen[:-1, :1]
            caught[1:] &= ~caught[:-1]  # the blocks that follow in a run are caught at the same distance
            at, distance = np.nonzero(caught)
            distance += later * block
            squares.append(np.stack((at * block, distance))[:, (distance > 0) & (at * block + distance <= n - block)])
        block *= 2
    start, period = np.concatenate(squares, axis=1)
    after = _agreement(same, start, start + period, n - start - period)
    before = _agreement(same, start, start + period, start, back=True)
    found = np.stack((start - before, before + after + period, period), axis=1)
    found = found[found[:, 1] >= np.maximum(shortest, REPEATS * period)]
    found = found[np.lexsort((found[:, 2], found[:, 1], found[:, 0]))]
    found = found[np.diff(found[:, :2], axis=0, prepend=-1).any(axis=1)]  # a stretch counts with its smallest period
    equal = [np.array_equal(words[a : a + size - p], words[a + p : a + size]) for a, size, p in found]
    found = found[np.array(equal, bool)]
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def _collapse(texts: pa.Array, shortest: int) -> tuple[pa.Array, pa.Array]:
    """The runs of each text and its words without the later periods of any run."""
    offsets, hashes = word_hashes(texts)
    _, words = split_words(texts)
    counts = np.diff(offsets)
    marks = mix(np.arange(1, len(counts) + 1, dtype=np.uint64))  # after each text a word of its own, which no run can cross
    runs = find_runs(np.insert(hashes, offsets[1:], marks), shortest, int(counts.max(initial=0)))
    row = np.searchsorted(offsets[1:] + np.arange(1, len(counts) + 1), runs[:, 0], side="right")
    first, length, period = runs[:, 0] - row, runs[:, 1], runs[:, 2]
    dropped = np.bincount(first + period, minlength=len(words) + 1) - np.bincount(first + length, minlength=len(words) + 1)
    left = np.cumsum(dropped)[:-1] == 0
    kept = pa.ListArray.from_arrays(pa.array(np.concatenate(([0], np.cumsum(left)))[offsets], pa.int32()), words.filter(pa.array(left)).cast(pa.string()))
    spans = pa.StructArray.from_arrays([pa.array(x) for x in (first - offsets[row], length, period)], ["start", "length", "period"])
    edges = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=len(counts)))))
    return pa.ListArray.from_arrays(pa.array(edges, pa.int32()), spans), pc.binary_join(kept, " ")


def without_periodic_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """Texts cut back to the first period of every run: doc_id, runs, text; one row per row of `docs`.

    Words are runs of characters outside ASCII white space, numbered from 0; those left are joined by one
    space. `runs` lists start, length and smallest period by start, then period. A word goes if any run holds
    it after that run's first period. Texts are read whole, however long. Null and blank texts have no runs and
    give an empty text; repeated rows and ids, of any type, are each judged alone. Other columns are left out.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], *_collapse(part["text"], shortest)], ["doc_id", "runs", "text"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(cut, f"doc_id {kind}, runs array<{RUN}>, text string")


def run_summary(docs: DataFrame) -> DataFrame:
    """Per document its number of runs, the run with most repeats, and digests of all runs and of the text left."""
    ranked = F.transform("runs", lambda r: F.struct((r["length"] / r["period"]).alias("repeats"), (-r["start"]).alias("first"), (-r["period"]).alias("shortest"), r.alias("run")))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    found = without_periodic_runs(docs).withColumns({"_best": F.array_max(ranked)["run"], "_lines": F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), "")})
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        *[F.col(f"_best.{c}").alias(c) for c in ("start", "length", "period")],
        F.expr("1000 * _best.length div _best.period").alias("exponent_milli"),
        F.sha2("_lines", 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
