"""Near-duplicate embeddings within a label: random hyperplanes find them, exact cosines decide.

Each vector gets, in several tables, the signs of its products with random directions. Vectors that
share all signs of one table meet in a bucket and are compared there. The number of tables follows
from the number of signs so that a pair right at the similarity limit is missed once in `1 / MISSED`.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.sources.storage import stored

MISSED = 1e-5
BLOCK_ROWS = 512


def tables_needed(bits: int, similarity: float) -> int:
    """Tables of `bits` signs each that leave a chance of `MISSED` to miss a pair at `similarity`."""
    same = (1 - math.acos(similarity) / math.pi) ** bits
    return math.ceil(math.log(MISSED) / math.log(1 - same))


def similar_embeddings(vectors: DataFrame, similarity: float = 0.98, seed: int = 5) -> DataFrame:
    """Links of each vector to others of its label: vec_id, n_links, component_id, kept.

    Cosines are computed in double precision. Vectors that are null, empty, zero or hold null or
    non-finite components, and those without a label, link with nothing; neither do vectors of different
    lengths. Equal vectors are compared once and counted as often as they occur. vec_id is a number
    without repeats. Buckets larger than `BLOCK_ROWS` are compared block by block in separate tasks.
    """
    number = F.coalesce(F.col("embedding").cast("array<double>"), F.array().cast("array<double>"))
    finite = F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0)
    usable = vectors.select("vec_id", "label", number.alias("v")).where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    distinct = stored(usable.groupBy("label", "v").agg(F.min("vec_id").alias("rep"), F.count("*").alias("copies")), "vectors")
    largest = distinct.groupBy("label").count().agg(F.max("count")).first()[0] or 1
    bits = min(30, max(6, math.ceil(math.log2(largest)) - 3))
    signed = stored(_signatures(distinct, bits, tables_needed(bits, similarity), seed), "signatures")
    found = stored(_compare(signed, similarity), "similar")

    direct = found.where("n_links > 0").groupBy("rep").agg(F.sum("n_links").alias("n_links"))
    groups = connected_components(found.where("other <> rep").select(F.col("rep").alias("a"), F.col("other").alias("b")))
    reps = distinct.join(direct, "rep", "left").join(groups.withColumnRenamed("id", "rep"), "rep", "left")
    reps = reps.select("label", "v", (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component_id", "rep").alias("component_id"))
    linked = usable.join(reps, ["label", "v"]).select("vec_id", "n_links", "component_id")
    rows = vectors.select("vec_id").join(linked, "vec_id", "left").select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
    return rows.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def _signatures(distinct: DataFrame, bits: int, tables: int, seed: int) -> DataFrame:
    """One row per vector and table: rep, copies, unit vector as bytes, signs of all tables, table and bucket."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = pd.DataFrame({"label": batch["label"].to_numpy(zero_copy_only=False), "rep": batch["rep"].to_numpy(), "copies": batch["copies"].to_numpy()})
            values, edges = batch["v"].values.to_numpy(), batch["v"].offsets.to_numpy()
            sizes = np.diff(edges)
            for size in np.unique(sizes):
                own = np.flatnonzero(sizes == size)
                matrix = values[edges[own][:, None] + np.arange(size)]
                matrix = matrix / np.abs(matrix).max(axis=1, keepdims=True)
                matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
                if size not in planes:
                    planes[size] = np.random.default_rng([seed, size]).standard_normal((size, bits * tables))
                signs = (matrix @ planes[size] > 0).reshape(len(own), tables, bits)
                codes = (signs @ (1 << np.arange(bits))).astype(np.int32)
                unit, all_codes = [m.tobytes() for m in matrix], [c.tobytes() for c in codes]
                for table in range(tables):
                    yield pa.RecordBatch.from_pandas(rows.iloc[own].assign(size=size, table=table, bucket=codes[:, table], codes=all_codes, unit=unit).astype({"size": "int32", "table": "int32"}), preserve_index=False)

    kind = distinct.schema["label"].dataType.simpleString()
    return distinct.mapInArrow(sign, f"label {kind}, rep long, copies long, size int, table int, bucket int, codes binary, unit binary")


def _compare(signed: DataFrame, similarity: float) -> DataFrame:
    """Compare the vectors of each bucket: links counted per vector, and links enough to connect them.

    A bucket is dealt into blocks by the hash of the id, and every two blocks meet in one group. A pair
    that meets in several tables counts in the first.
    """
    bucket = ["label", "size", "table", "bucket"]
    blocks = signed.groupBy(*bucket).count().where("count > 1").select(*bucket, F.ceil(F.col("count") / BLOCK_ROWS).cast("int").alias("_blocks"))
    rows = signed.join(blocks, bucket).withColumn("_own", F.pmod(F.xxhash64("rep"), F.col("_blocks")).cast("int"))
    rows = rows.withColumn("_with", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    rows = rows.withColumns({"_low": F.least("_own", "_with"), "_high": F.greatest("_own", "_with")})

    def links(group: pa.Table) -> pa.Table:
        reps, copies, own = (group[c].to_numpy() for c in ("rep", "copies", "_own"))
        table = group["table"][0].as_py()
        unit = np.frombuffer(b"".join(group["unit"].to_pylist()), np.float64).reshape(len(reps), -1)
        codes = np.frombuffer(b"".join(group["codes"].to_pylist()), np.int32).reshape(len(reps), -1)
        a, b = np.nonzero(np.triu(unit @ unit.T >= similarity, 1))
        within = group["_low"][0].as_py() == group["_high"][0].as_py()
        new = (codes[a, :table] != codes[b, :table]).all(axis=1) & (within | (own[a] != own[b]))
        a, b = a[new], b[new]
        counts = np.bincount(a, copies[b], len(reps)) + np.bincount(b, copies[a], len(reps))
        root = np.arange(len(reps))
        while True:  # smallest position reachable: each link lowers both its ends
            low = np.minimum(root[a], root[b])
            after = root.copy()
            np.minimum.at(after, a, low)
            np.minimum.at(after, b, low)
            after = after[after]
            if (after == root).all():
                break
            root = after
        linked = counts > 0
        return pa.table({"rep": reps[linked], "n_links": counts[linked].astype(np.int64), "other": reps[root[linked]]})

    return rows.drop("_with", "_blocks").groupBy(*bucket, "_low", "_high").applyInArrow(links, "rep long, n_links long, other long")


def similar_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate embeddings of a folder: cosine of 0.98 or more within a label."""
    return similar_embeddings(spark.read.parquet(f"{folder}/embeddings.parquet"))
