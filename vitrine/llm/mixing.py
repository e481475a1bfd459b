"""Mix document sources to target weights by Pareto order sampling, with DataFrame functions only.

Each source gets a target number of words. A document is taken once for every whole time that the
target exceeds its source, and the rest of the target is filled from the documents with the lowest
ranking value `(u / (1 - u)) / (p / (1 - p))`, where u is the document's random number and p its
inclusion probability. Longer documents, which hold more connected text, are likelier to be taken again: their odds
grow with the square root of their length, from a quarter to four times those of a document of mean length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.sources.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
BINS = 4096
MOST_COPIES = 2.0
FAVOUR = 16.0


def word_count(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float = MOST_COPIES) -> DataFrame:
    """Target size of each source: `share` of all sizes, split by weight, at most `most` times its size.

    Weights go to sources in code point order, null last, and repeat. What exceeds a source's limit is
    shared again by weight among the others until none is above its limit. In order of limit per
    weight, that fills sources up to the first one whose limit its share does not reach; of several with the
    same limit per weight, the first one's share is the largest.
    Takes and returns one row per source: source, source_size, target.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sizes.withColumn("_w", F.element_at(cycle, (F.row_number().over(by_name) - 1) % len(weights) + 1)).withColumn("_limit", most * F.col("source_size"))
    ordered = Window.orderBy(F.col("_limit") / F.col("_w"), F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    below, above = ordered.rowsBetween(Window.unboundedPreceding, -1), ordered.rowsBetween(0, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(below), F.lit(0.0))
    level = weighed.withColumn("_level", left / F.sum("_w").over(above))
    open_level = F.min(F.when(F.col("_level") * F.col("_w") <= F.col("_limit"), F.struct(F.col("_limit") / F.col("_w"), (-F.col("_level")).alias("_minus")))).over(everything)
    return level.select("source", "source_size", F.least("_limit", F.coalesce(-open_level["_minus"], F.lit(float("inf"))) * F.col("_w")).alias("target"))


def source_cuts(sizes: DataFrame, weights: list[float], share: float = 1.5, most: float = MOST_COPIES) -> DataFrame:
    """Targets of all sources, and up to which ranking value their documents are taken once more.

    Takes rows with source, size, _length and _u. Sources keep their rows spread out: the ranking values are summed
    over `BINS` ranges, the range in which the target is reached is divided the same way again, and
    only what that leaves is walked value by value. Returns source, source_size, target, _mean, _whole,
    _odds and _cut.
    """
    by_source = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), (F.sum("_length") / F.count("*")).alias("_mean"))
    targets = _with_sources(source_targets(by_source, weights, share, most), by_source.select("source", "_mean"))
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = targets.withColumn("_whole", F.floor(ratio)).withColumn("_odds", (ratio - F.col("_whole")) / (1 - ratio + F.col("_whole")))
    targets = stored(targets.withColumn("_open", F.col("target") - F.col("_whole") * F.col("source_size")), "mix_targets")
    values = _with_sources(sizes, targets.where("_open > 0").select("source", "_odds", "_mean", "_open")).select("source", "size", "_open", _ranking().alias("_r"))
    for level in (1, 2):
        place = F.floor(F.col("_r") * F.lit(float(BINS**level)))
        sums = values.groupBy("source", place.alias("_bin")).agg(F.sum("size").alias("_sum"), F.first("_open").alias("_open"))
        upto = F.sum("_sum").over(Window.partitionBy("source").orderBy("_bin"))
        reached = sums.withColumn("_upto", upto).where(F.col("_upto") > F.col("_open")).groupBy("source").agg(F.min(F.struct("_bin", F.expr("_open - _upto + _sum").alias("_left"))).alias("_at"))
        reached = reached.select(F.col("source").alias("_source"), "_at._bin", "_at._left")
        here = values["source"].eqNullSafe(reached["_source"]) & (place == reached["_bin"])
        values = stored(values.join(reached, here).select("source", "size", F.col("_left").alias("_open"), "_r"), "mix_range")
    steps = values.groupBy("source", "_r").agg(F.sum("size").alias("size"), F.first("_open").alias("_open"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("_r"))
    bin_start = F.floor(F.col("_r") * F.lit(float(BINS**2))) / F.lit(float(BINS**2))
    cuts = steps.withColumn("_near", upto - F.col("size") / 2 <= F.col("_open")).groupBy("source").agg(F.coalesce(F.max(F.when(F.col("_near"), F.col("_r"))), F.min(bin_start)).alias("_cut"))
    return stored(_with_sources(targets, cuts, "left").drop("_open"), "mix_cuts")


def _with_sources(rows: DataFrame, by_source: DataFrame, how: str = "inner") -> DataFrame:
    """Add the columns of a table with one row per source; null is a source too."""
    other = by_source.withColumnRenamed("source", "_source")
    return rows.join(other, rows["source"].eqNullSafe(other["_source"]), how).drop("_source")


def _ranking() -> Column:
    """Pareto ranking value, brought from 0..infinity to 0..1; null where only whole copies are taken."""
    longer = F.coalesce(F.try_divide(F.col("_length"), F.col("_mean")), F.lit(1.0))
    odds = F.col("_odds") * F.sqrt(F.greatest(F.lit(1 / FAVOUR), F.least(F.lit(FAVOUR), longer)))
    value = F.try_divide(F.col("_u") / (1 - F.col("_u")), odds)
    return value / (1 + value)


def _chance(seed: int) -> Column:
    """The document's random number: strictly between 0 and 1, the same in every run."""
    bits = F.pmod(F.xxhash64("doc_id", "text", F.lit(seed)), F.lit(1 << 52))
    return (bits.cast("double") + 0.5) / float(1 << 52)


def _length() -> Column:
    return F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("_length")


def _copies() -> Column:
    again = F.when(F.col("_cut").isNotNull() & (_ranking() <= F.col("_cut")), 1).otherwise(0)
    return (F.col("_whole") + again).cast("int")


def mixture(docs: DataFrame, weights: list[float], share: float = 1.5, seed: int = 17) -> DataFrame:
    """How much of each document the mix takes: doc_id, source, size, source_size, target, copies, taken.

    Sizes count words, `taken` with repeats. A null text has size 0. Repeated rows share their random
    number, so all or none of them are taken once more. An empty table gives an empty one.
    """
    slim = stored(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), _length(), _chance(seed).alias("_u")), "mix_sizes")
    mixed = _with_sources(slim, source_cuts(slim, weights, share)).withColumn("copies", _copies())
    return mixed.select("doc_id", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame, weights: list[float], share: float = 1.5, seed: int = 17) -> DataFrame:
    """The mix itself: each row of `docs`, with its own columns, as often as the mix takes it."""
    slim = stored(docs.select("source", word_count(F.col("text")).alias("size"), _length(), _chance(seed).alias("_u")), "mix_sizes")
    cuts = source_cuts(slim, weights, share).select(F.col("source").alias("_source"), "_mean", "_whole", "_odds", "_cut")
    rows = docs.withColumns({"_u": _chance(seed), "_length": _length()})
    taken = rows.join(cuts, rows["source"].eqNullSafe(cuts["_source"])).withColumn("_copy", F.explode(F.array_repeat(F.lit(1), _copies())))
    return taken.select(*[taken[c] for c in docs.columns])


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Mix all documents of a folder with source weights 3, 1, 2 repeating, to 150 % of their words."""
    return mixture(spark.read.parquet(f"{folder}/documents.parquet"), [3, 1, 2])
