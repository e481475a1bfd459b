"""Near-duplicate texts by bottom-k sketches.

A text is a set of hashed word shingles; its sketch keeps the `SKETCH` smallest hashes. Two similar
texts share most of their sketches, so inverted lists of the retained values lead from a text to those
like it. Sketches then estimate the similarity, and whole sets confirm it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connected_components
from vitrine.llm.rows import named, numbered_texts
from vitrine.llm.words import mix, sequence_hashes, text_slices, word_hashes
from vitrine.sources.storage import stored

SKETCH = 128
FIRST = 8
SPREAD = 4.5
LONG_LIST = 64


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; of a shorter text, its whole sequence."""
    offsets, hashes = word_hashes(texts, lower=True)
    shingles = sequence_hashes(hashes, words).view(np.int64)
    for a, b in zip(offsets[:-1], offsets[1:]):
        if b - a >= words:
            yield np.unique(shingles[a : b - words + 1])
        elif b > a:
            yield mix(sequence_hashes(hashes[a:b], b - a) + np.uint64(b - a)).view(np.int64)
        else:
            yield np.zeros(0, np.int64)


def _sketches(words: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                sets = list(shingle_sets(part["text"], words))
                sums = [int(mix(s.view(np.uint64)).sum(dtype=np.uint64).view(np.int64)) for s in sets]
                plain = [int(s.sum(dtype=np.int64)) for s in sets]
                yield pa.RecordBatch.from_arrays(
                    [part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(sums, pa.int64()), pa.array(plain, pa.int64()), pa.array([s[:SKETCH] for s in sets], pa.list_(pa.int64()))],
                    ["doc_id", "n_shingles", "_sum", "_plain", "sketch"],
                )

    return sketch


def _whole_sets(words: int):
    def whole(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(list(shingle_sets(part["text"], words)), pa.list_(pa.int64()))], ["id", "whole"])

    return whole


def near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Link texts whose shingle sets overlap by `percent` or more: doc_id, n_shingles, component_id, kept.

    Words are runs of characters outside ASCII white space, with A-Z lower-cased. Null and blank texts have
    no shingles and link with nothing. Ids may have any type that sorts, and repeated ones are rows of their own, of which
    the first in the table stands for a group; other columns are left out.

    Texts with equal sets are compared once. Values of a sketch are indexed from the rarest on, and only as
    many as two similar sketches can't both avoid, so common passages lead nowhere. In a long list every
    text first meets the one most like the others; afterwards only texts that are not yet connected with
    that one are compared with the rest of the list. No list or partner is cut off. A pair at the limit
    escapes the sketches with a chance of about one in 100,000.
    """
    docs, names = numbered_texts(docs)
    sketched = stored(docs.mapInArrow(_sketches(words), "doc_id long, n_shingles long, _sum long, _plain long, sketch array<long>"), "sketches")
    same = ["n_shingles", "_sum", "_plain"]
    groups = stored(sketched.where("n_shingles > 0").groupBy(*same).agg(F.min("doc_id").alias("rep")), "equal_sets")
    index = _index(sketched.join(groups.select(F.col("rep").alias("doc_id")), "doc_id", "left_semi"), percent / 100)
    sets = docs.join(index.select(F.col("id").alias("doc_id")), "doc_id", "left_semi").mapInArrow(_whole_sets(words), "id long, whole array<long>")
    sets = stored(sets, "whole_sets")

    lists = index.select("id", "weight", F.explode(F.slice("values", F.lit(1), F.col("indexed"))).alias("value"))
    sizes = lists.groupBy("value").agg(F.count("*").alias("n"), F.min(F.struct("weight", "id"))["id"].alias("centre")).where("n > 1")
    sizes = stored(sizes.withColumn("centre", F.when(F.col("n") > LONG_LIST, F.col("centre"))), "lists")
    stars = lists.join(sizes.where("centre is not null"), "value").where("id <> centre").select(F.least("id", "centre").alias("a"), F.greatest("id", "centre").alias("b")).distinct()
    first = _confirmed(stars, sets, percent)
    second = _confirmed(_pairs(index, sizes, connected_components(first), percent / 100), sets, percent)

    found = connected_components(first.unionByName(second))
    reps = groups.join(found.withColumnRenamed("id", "rep"), "rep", "left").select(*same, F.coalesce("component_id", "rep").alias("component_id"))
    rows = sketched.join(reps, same, "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    return named(rows.withColumn("kept", F.col("doc_id") == F.col("component_id")), names, "doc_id", "component_id")


def _least_shared(similarity: float) -> Column:
    """How many sketch values a text shares at least with any text that is similar enough.

    A whole set shares its part of `similarity`. A larger set's sketch is a sample of the union, and its
    share is taken lower by `SPREAD` standard deviations. A whole set that can be similar to such a larger
    one shares the smaller of both.
    """
    n = F.col("n_shingles")
    whole = F.ceil(n * similarity - 1e-9)
    spread = F.sqrt(SKETCH * similarity * (1 - similarity) * (1 - SKETCH * similarity / n))
    sampled = F.floor(SKETCH * similarity - SPREAD * spread)
    return F.when(n <= SKETCH * similarity, whole).when(n <= SKETCH, F.least(whole, sampled)).otherwise(sampled).cast("int")


def _shared_in_pair(similarity: float) -> Column:
    """How many sketch values the texts a and b share at least if they are similar enough.

    The larger set's part in the intersection follows from both sizes. If its sketch is only a sample, that
    part is taken lower by `SPREAD` standard deviations.
    """
    larger, smaller = F.greatest("a.n_shingles", "b.n_shingles"), F.least("a.n_shingles", "b.n_shingles")
    part = F.least(F.lit(1.0), similarity / (1 + similarity) * (1 + smaller / larger))
    held = F.least(larger, F.lit(SKETCH))
    return held * part - SPREAD * F.sqrt(held * part * (1 - part) * (1 - held / larger)) - 1e-6


def _index(reps: DataFrame, similarity: float) -> DataFrame:
    """Sketch values that texts share, from the rarest on, and how many of them are indexed.

    Similar texts share one of the `FIRST` smallest values for all but certain, so the others leave first.
    """
    few = reps.select("doc_id", F.explode(F.slice("sketch", 1, FIRST)).alias("value"))
    shared = few.groupBy("value").count().where("count > 1").select("value")
    active = stored(reps.join(few.join(shared, "value", "left_semi").select("doc_id").distinct(), "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch"), "active_sketches")
    entries = active.select("doc_id", "n_shingles", F.explode("sketch").alias("value"))
    common = entries.groupBy("value").agg(F.count("*").alias("count")).where("count > 1")
    ranked = entries.join(common, "value").groupBy("doc_id", "n_shingles").agg(F.sort_array(F.collect_list(F.struct("count", "value"))).alias("_ranked"))
    own = F.least(F.col("n_shingles"), F.lit(SKETCH)).cast("int")
    least = _least_shared(similarity)
    index = ranked.select(
        F.col("doc_id").alias("id"),
        "n_shingles",
        least.alias("least"),
        F.col("_ranked.value").alias("values"),
        (own - F.size("_ranked")).alias("weight"),
        (F.size("_ranked") - least + 1).alias("indexed"),
    )
    return stored(index.where("indexed > 0"), "index")


def _pairs(index: DataFrame, sizes: DataFrame, connected: DataFrame, similarity: float) -> DataFrame:
    """Pairs of a list that are not connected yet and whose sketches overlap enough, each pair once."""
    known = index.join(connected, "id", "left").withColumn("component", F.coalesce("component_id", "id"))
    entries = known.select("id", "component", "n_shingles", "least", "values", F.explode(F.slice("values", F.lit(1), F.col("indexed"))).alias("value"))
    centres = sizes.join(connected.select(F.col("id").alias("centre"), F.col("component_id")), "centre", "left").select("value", F.coalesce("component_id", "centre", F.lit(-1)).alias("main"), F.col("centre").isNotNull().alias("long"))
    entries = stored(entries.join(centres, "value").withColumn("apart", ~F.col("long") | (F.col("component") != F.col("main"))), "list_entries")
    a, b = entries.where("apart").alias("a"), entries.alias("b")
    both = F.array_intersect("a.values", "b.values")
    meet = (
        (F.col("a.value") == F.col("b.value"))
        & (F.col("a.component") != F.col("b.component"))
        & (~F.col("b.apart") | (F.col("a.id") < F.col("b.id")))
        & (_shared_in_pair(similarity) <= F.least(F.size("a.values"), F.size("b.values")))
        & (F.size(both) >= _shared_in_pair(similarity))
        & (F.get(both, F.lit(0)) == F.col("a.value"))
    )
    return a.join(b, meet).select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()


def _confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose whole sets overlap by `percent` or more.

    The smallest values of both sets together are a sample of their union. Pairs that it shows to be less similar,
    by more than `SPREAD` standard deviations, are spared the comparison of whole sets.
    """
    pairs = pairs.join(sets.withColumnsRenamed({"id": "a", "whole": "_a"}), "a").join(sets.withColumnsRenamed({"id": "b", "whole": "_b"}), "b")
    shared = F.size(F.array_intersect("_a", "_b"))
    similar = 100 * shared >= percent * (F.size("_a") + F.size("_b") - shared)
    return stored(pairs.where(F.when(_estimate("_a", "_b") >= _lowest_estimate(percent / 100), similar)).select("a", "b"), "near_links")


def _estimate(a: str, b: str) -> Column:
    """Similarity of two sorted sets by the sketch of their union: the part of its values that both sets have."""
    a, b = F.slice(a, 1, SKETCH), F.slice(b, 1, SKETCH)
    union = F.slice(F.sort_array(F.array_union(a, b)), 1, SKETCH)
    return F.size(F.array_intersect(F.array_intersect(a, b), union)) / F.size(union)


def _lowest_estimate(similarity: float) -> float:
    """What the sketch of a union shows at least of sets that are similar enough.

    A union smaller than a sketch is known whole, and its estimate is exact.
    """
    return similarity - SPREAD * (similarity * (1 - similarity) / SKETCH) ** 0.5


def without_near_duplicates(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """The rows of `docs`, with their own columns, that are the first of their group of similar texts.

    Rows are told apart by their place in the input files, so repeated ids do no harm.
    """
    numbered = docs.withColumn("_row", F.monotonically_increasing_id())
    found = near_duplicates(numbered.select(F.col("_row").alias("doc_id"), "text"), percent, words)
    return numbered.join(found.where("kept").select(F.col("doc_id").alias("_row")), "_row", "left_semi").drop("_row")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates among all documents of a folder: 85 % of five-word shingles in common."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), percent=85)
