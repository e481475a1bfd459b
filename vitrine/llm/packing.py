"""Pack token sequences of bounded length with as little padding as possible.

Documents become pieces of at most `capacity` tokens; the pieces are then placed by the
sum-of-squares rule: each goes where the squared counts of open sequences per remaining gap add
up to the least, which keeps every gap size available for what comes next. Pieces are placed
longest first, and a new sequence is opened only when no open one has room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.tokens import encoder, tokenizer_file
from vitrine.llm.words import text_slices
from vitrine.sources.storage import stored

CAPACITY = 1024
GROUP_PIECES = 50_000


def token_pieces(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = CAPACITY, with_ids: bool = False, special_tokens: bool = True) -> DataFrame:
    """Cut each document's ids, closed by `end_id`, into pieces of at most `capacity` ids.

    Only the first piece of a longer document may be shorter than `capacity`. Null and empty texts
    give one piece holding the end id. Repeated rows give their pieces again. Columns: doc_id,
    piece, start, length, ids_crc32, and `ids` if asked for; other columns of `docs` are left out. The names of
    special tokens in a text become these tokens; without `special_tokens` they are ordinary text.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer, special_tokens)
        for batch in batches:
            for part in text_slices(batch):
                offsets, ids = encode.encode(part["text"])
                rows, numbers, starts, lengths, sums, kept = [], [], [], [], [], []
                for row, (a, b) in enumerate(zip(offsets[:-1], offsets[1:])):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    first = (len(own) - 1) % capacity + 1
                    edges = [0, *range(first, len(own) + 1, capacity)]
                    for k, (i, j) in enumerate(zip(edges[:-1], edges[1:])):
                        rows.append(row)
                        numbers.append(k)
                        starts.append(i)
                        lengths.append(j - i)
                        sums.append(zlib.crc32(own[i:j].tobytes()))
                        if with_ids:
                            kept.append(own[i:j].astype(np.int32))
                out = [part["doc_id"].take(pa.array(rows, pa.int64())), pa.array(numbers, pa.int32()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64()), pa.array(sums, pa.int64())]
                names = ["doc_id", "piece", "start", "length", "ids_crc32"]
                if with_ids:
                    out.append(pa.array(kept, pa.list_(pa.int32())))
                    names.append("ids")
                yield pa.RecordBatch.from_arrays(out, names)

    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def place(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each length under the sum-of-squares rule, longest first."""
    gaps = np.zeros(capacity + 1, np.int64)  # open sequences by remaining gap; full and new ones count as none
    open_by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    opened = 0
    for i in np.argsort(-lengths, kind="stable"):
        size = int(lengths[i])
        left = gaps[: capacity - size + 1]  # what remains after placing, for gaps from size up
        before = gaps[size:]
        change = left - before + 1
        change[0] = -before[0]
        change[before == 0] = capacity * len(lengths)
        change[-1] = capacity * len(lengths) if before[:-1].any() else 0
        best = int(np.argmin(change))
        gap = best + size
        if gap == capacity:
            number, opened = opened, opened + 1
        else:
            number = open_by_gap[gap].pop()
            gaps[gap] -= 1
        sequence[i], offset[i] = number, capacity - gap
        if best:
            open_by_gap[best].append(number)
            gaps[best] += 1
    return sequence, offset


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Add sequence_id and offset to rows with a `length` of 1 to `capacity`.

    Full pieces are sequences of their own. The others are dealt evenly into groups of about
    `group_pieces`, whatever their keys, and each group is packed on its own; a group leaves only a
    few sequences part-filled, so larger data lose no density. An empty table gives an empty one.
    """
    rows = stored(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    short = F.col("length") < capacity
    groups = max(1, -(-rows.where(short).count() // group_pieces))
    full = rows.where(~short).select(*pieces.columns, (-1 - F.col("_row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("_row", ignore_index=True)
        sequence, offset = place(group["length"].to_numpy(), capacity)
        return pd.DataFrame({"_row": group["_row"], "sequence_id": sequence * groups + key[0], "offset": offset})

    spread = F.pmod(F.xxhash64("_row"), F.lit(groups))
    placed = rows.where(short).select("_row", "length", spread.alias("_group")).groupBy("_group").applyInPandas(pack, "_row long, sequence_id long, offset long")
    return rows.where(short).join(placed, "_row").select(*pieces.columns, "sequence_id", "offset").unionByName(full)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of at most 1024 tokens from all documents of a folder."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"))


def pack_documents(docs: DataFrame, tokenizer: str | None = None, end_id: int = 2, capacity: int = CAPACITY) -> DataFrame:
    """Tokenize, cut and pack documents; one row per piece."""
    return pack_pieces(token_pieces(docs, tokenizer or tokenizer_file("byte_bpe_50k.json"), end_id, capacity), capacity)
