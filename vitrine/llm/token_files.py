"""Token ids of documents in ORC files, in ascending document order.

ORC keeps the ids run-length encoded in stripes that tasks read in parallel. Row indexes and Bloom
filters on doc_id let a reader that looks for a document skip the stripes without it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.tokens import encoder, tokenizer_file
from vitrine.llm.words import text_slices
from vitrine.sources.storage import scratch_path

OPTIONS = {
    "compression": "zstd",
    "orc.create.index": "true",
    "orc.row.index.stride": "1000",
    "orc.stripe.size": str(64 << 20),
    "orc.bloom.filter.columns": "doc_id",
    "orc.bloom.filter.fpp": "0.01",
}


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, special_tokens: bool = True) -> None:
    """Encode every text, close it with `end_id`, and write the ids to new ORC files under `path`.

    Each file holds a range of doc_id in ascending order (nulls first) with columns doc_id, ids, n_tokens
    and start_in_file. Null texts have the end id alone; repeated rows are written as often as they
    occur. Other columns of `docs` are left out. An existing `path` is an error. The names of special tokens in a text
    become these tokens; without `special_tokens` they are ordinary text.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, start = encoder(tokenizer, special_tokens), 0
        for batch in batches:
            for part in text_slices(batch):
                offsets, ids = known.encode(part["text"])
                closed = np.insert(ids, offsets[1:], np.uint32(end_id)).astype(np.int32)
                edges = offsets + np.arange(len(offsets))
                lists = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(closed))
                yield pa.RecordBatch.from_arrays([part["doc_id"], lists, pa.array(np.diff(edges)), pa.array(start + edges[:-1])], ["doc_id", "ids", "n_tokens", "start_in_file"])
                start += int(edges[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(encode, f"doc_id {kind}, ids array<int>, n_tokens long, start_in_file long").write.options(**OPTIONS).orc(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of written files: doc_id, start (ids of all documents before it), n_tokens, ids."""
    rows = spark.read.orc(path).withColumn("_file", F.col("_metadata.file_path"))
    files = rows.groupBy("_file").agg(F.min(F.struct("doc_id")).alias("_lowest"), F.max("_file").alias("_name"), F.sum("n_tokens").alias("_tokens"), F.min("start_in_file").alias("_skipped"))
    before = F.sum("_tokens").over(Window.orderBy("_lowest", "_name").rowsBetween(Window.unboundedPreceding, -1))
    files = files.select("_file", (F.coalesce(before, F.lit(0)) - F.col("_skipped")).alias("_before"))  # a task may write several files
    return rows.join(files, "_file").select("doc_id", (F.col("_before") + F.col("start_in_file")).alias("start"), "n_tokens", "ids")


def with_checksum(tokens: DataFrame) -> DataFrame:
    """Replace `ids` by ids_crc32, the checksum of the ids as little-endian unsigned 32-bit integers."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = batch["ids"].offsets.to_numpy()
            ids = batch["ids"].values.to_numpy(zero_copy_only=False).astype("<u4")
            found = [zlib.crc32(ids[a:b].tobytes()) for a, b in zip(edges[:-1], edges[1:])]
            kept = batch.drop_columns(["ids"])
            yield pa.RecordBatch.from_arrays([*kept.columns, pa.array(found, pa.int64())], [*kept.schema.names, "ids_crc32"])

    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in tokens.schema if f.name != "ids"]
    return tokens.mapInArrow(sums, ", ".join([*others, "ids_crc32 long"]))


def stored_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ids of all documents of a folder to ORC files and list what the files hold."""
    path = scratch_path(spark, "tokens")
    write_tokens(spark.read.parquet(f"{folder}/documents.parquet"), path, tokenizer_file("word_bpe_49k.json"), 1)
    return with_checksum(read_tokens(spark, path))
