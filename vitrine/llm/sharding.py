"""Deal documents into shards under a byte limit by extendible hashing.

A directory maps the first bits of a document's hash to a shard. It starts as one shard; only shards
over the limit are split, each on its next bit, so the directory follows the data and most documents
keep their shard as a corpus grows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.storage import scratch_path, stored

SHARD_BYTES = 64 << 20
MOST_BITS = 62


def shard_directory(sizes: DataFrame, limit: int) -> DataFrame:
    """Directory of shards (depth, prefix, bytes, docs) for rows with _hash and bytes.

    Every round sums the rows that are still in oversized shards by one bit more. Rows of one hash can't be
    told apart, nor can a single document be cut: such a shard stays over the limit.
    """
    hashes = stored(sizes.groupBy("_hash").agg(F.sum("bytes").alias("bytes"), F.count("*").alias("docs")), "shard_hashes")
    done, depth = None, 0
    while True:
        prefix = F.shiftrightunsigned(F.col("_hash"), 63 - depth)
        level = hashes.groupBy(prefix.alias("prefix")).agg(F.sum("bytes").alias("bytes"), F.sum("docs").alias("docs"), F.count("*").alias("_n")).withColumn("depth", F.lit(depth))
        level = stored(level.withColumn("_split", (F.col("bytes") > limit) & (F.col("_n") > 1) & (F.col("depth") < MOST_BITS)), "shard_level")
        fits = level.where("not _split").select("depth", "prefix", "bytes", "docs")
        done = fits if done is None else done.unionByName(fits)
        over = level.where("_split").select("prefix")
        if over.isEmpty():
            return done
        hashes = stored(hashes.withColumn("prefix", prefix).join(over, "prefix", "left_semi").drop("prefix"), "shard_hashes")
        depth += 1


def _bytes() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("bytes")


def _hash() -> Column:
    return F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 1).alias("_hash")


def _shards(rows: DataFrame, limit: int) -> DataFrame:
    """Shards (shard, shard_bytes, shard_docs) for rows with _hash and bytes; a shard is its hash prefix as bits."""
    bits = F.when(F.col("depth") == 0, "").otherwise(F.expr("lpad(conv(prefix, 10, 2), depth, '0')"))
    return stored(shard_directory(rows, limit).select(bits.alias("shard"), F.col("bytes").alias("shard_bytes"), F.col("docs").alias("shard_docs")), "shard_directory")


def _with_prefixes(rows: DataFrame, shards: DataFrame) -> DataFrame:
    """Rows with _hash, once for each length of shard names, with their hash's prefix of that length as `shard`."""
    depths = sorted(r.depth for r in shards.select(F.length("shard").alias("depth")).distinct().collect())
    bits = F.lpad(F.conv("_hash", 10, 2), 63, "0")
    return rows.withColumn("shard", F.explode(F.array(*[F.substring(bits, 1, d) for d in depths]).cast("array<string>")))


def shard_documents(docs: DataFrame, limit: int = SHARD_BYTES) -> DataFrame:
    """Shard of each document: doc_id, bytes, shard (its hash prefix as bits), shard_bytes, shard_docs, fits.

    Bytes are those of the text in UTF-8; null counts as none. The hash is taken from doc_id and text, so
    repeated ids with other texts can part. `fits` is false where a shard can't be split further. Other
    columns are left out; an empty table gives an empty one.
    """
    rows = stored(docs.select("doc_id", _bytes(), _hash()), "shard_sizes")
    shards = _shards(rows, limit)
    placed = _with_prefixes(rows, shards).join(shards, "shard")
    return placed.select("doc_id", "bytes", "shard", "shard_bytes", "shard_docs", (F.col("shard_bytes") <= limit).alias("fits"))


def write_shards(docs: DataFrame, path: str, limit: int = SHARD_BYTES) -> None:
    """Write the rows of `docs` with all their columns, one folder per shard.

    Null and repeated ids are written as they occur. Tasks take ranges of the hash, so a shard lies in few
    files and no task gets more than its part.
    """
    shards = _shards(stored(docs.select(_bytes(), _hash()), "shard_sizes"), limit)
    placed = _with_prefixes(docs.drop("shard").withColumn("_hash", _hash()), shards).join(shards, "shard", "left_semi")
    placed.repartitionByRange("_hash").drop("_hash").withColumn("shard", F.concat(F.lit("s"), "shard")).write.partitionBy("shard").parquet(path)


def read_shards(spark: SparkSession, path: str, limit: int = SHARD_BYTES, id_type: str = "long") -> DataFrame:
    """What written shards hold, in the columns of `shard_documents`."""
    rows = spark.read.schema(f"doc_id {id_type}, text string, shard string").parquet(path)
    rows = rows.select("doc_id", _bytes(), F.expr("substring(shard, 2)").alias("shard"))
    sums = stored(rows.groupBy("shard").agg(F.sum("bytes").alias("shard_bytes"), F.count("*").alias("shard_docs")), "shard_sums")
    return rows.join(sums, "shard").select("doc_id", "bytes", "shard", "shard_bytes", "shard_docs", (F.col("shard_bytes") <= limit).alias("fits"))


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents of a folder to shards of at most 64 MB of text and list what the files hold."""
    docs, path = spark.read.parquet(f"{folder}/documents.parquet"), scratch_path(spark, "shards")
    write_shards(docs, path)
    return read_shards(spark, path, id_type=docs.schema["doc_id"].dataType.simpleString())
