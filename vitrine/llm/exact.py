"""Exact duplicates by sorting contents.

Texts count as equal when they are identical without ASCII white space. The rows are range
partitioned by sampled splitters and sorted, so that equal texts become neighbours; each text is then
compared in full with the one before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
KEY_CHARACTERS = 16


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group equal texts: doc_id, keep_id, group_size, kept, text_sha256, one row per row of `docs`.

    The row with the most characters in its original text stays, of several the smallest doc_id. Null
    counts as empty, and empty texts are equal. Other columns are left out. doc_id may have any type that
    sorts; repeated ids with equal texts are all marked as kept.

    Rows are ordered by the first characters of the normalised text, its digest, length and id. Splitters
    may therefore fall inside a large group, and no task receives more than its share. A run of equal
    texts cut by a partition's edge is put together again by its digest.
    """
    text = F.coalesce("text", F.lit(""))
    bare = F.regexp_replace(text, SPACE, "")
    keyed = docs.select("doc_id", (-F.char_length(text)).alias("_longest"), bare.alias("_bare")).withColumns({"text_sha256": F.sha2("_bare", 256), "_start": F.substring("_bare", 1, KEY_CHARACTERS)})
    order = ["_start", "text_sha256", "_longest", "doc_id"]
    kind = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {kind}, text_sha256 string, _longest int, _head {kind}, _size long, _first boolean, _edge boolean"
    runs = stored(keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_runs, schema), "equal_texts")
    inner = runs.where("not _edge").select("doc_id", F.col("_head").alias("keep_id"), F.col("_size").alias("group_size"), "text_sha256")
    cut = runs.where("_edge")
    whole = cut.where("_first").groupBy("text_sha256").agg(F.min(F.struct("_longest", "_head"))["_head"].alias("keep_id"), F.sum("_size").alias("group_size"))
    groups = inner.unionByName(cut.select("doc_id", "text_sha256").join(whole, "text_sha256"))
    return groups.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of equal neighbours in one sorted partition: the first row of each run and its size."""
    slim, fresh, before = [], [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        bare = batch["_bare"]
        new = np.ones(len(bare), bool)
        new[1:] = pc.not_equal(bare[1:], bare[:-1]).to_numpy(zero_copy_only=False)
        new[0] = before is None or bare[0].as_py() != before
        before = bare[-1].as_py()
        fresh.append(new)
        slim.append(batch.select(["doc_id", "text_sha256", "_longest"]))
    if not slim:
        return
    rows = pa.Table.from_batches(slim).combine_chunks()
    starts = np.flatnonzero(np.concatenate(fresh))
    sizes = np.diff(starts, append=rows.num_rows)
    run = np.repeat(np.arange(len(starts)), sizes)
    first = np.zeros(rows.num_rows, bool)
    first[starts] = True
    columns = [*rows.columns, rows["doc_id"].take(pa.array(starts[run])), pa.array(sizes[run]), pa.array(first), pa.array((run == 0) | (run == run[-1]))]
    yield from pa.table(columns, [*rows.column_names, "_head", "_size", "_first", "_edge"]).to_batches(max_chunksize=50_000)


def without_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of `docs`, with their own columns, less those whose text another row already has.

    Rows are told apart by their place in the input files, so of repeated rows one stays.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    found = exact_duplicates(numbered.select(F.struct("doc_id", "_row").alias("doc_id"), "text"))
    return numbered.join(found.where("kept").select(F.col("doc_id._row").alias("_row")), "_row", "left_semi").drop("_row")


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Exact duplicates among all documents of a folder."""
    return exact_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
