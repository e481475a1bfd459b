"""What each filter of a chain removes on its own, in every order, and in all orders together.

Every row is reduced to the set of filters that it fails, so one small table of counts per part of the corpus
tells how many rows any coalition of filters removes. What a filter removes at a step of an order is
the difference between two coalitions. A filter's share over all orders, its Shapley value, is the
least-squares fit of one number per filter to all coalitions' removals, with the weights of the Shapley kernel
and the shares bound to add up to what all filters remove; the equations are solved in exact fractions.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from fractions import Fraction
from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.storage import stored

SPACE = r"[\x20\x09-\x0D]+"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
STEPS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_failures(text: Column) -> dict[str, Column]:
    """Filters that look at one text, by letter: too short (A), repetitive (B), loud (C), or with markup signs (D)."""
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * (F.char_length(text) - F.char_length(F.translate(text, CAPITALS, ""))) > 3 * F.char_length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def shapley_values(removed: Sequence[int], filters: int) -> list[Fraction]:
    """Shapley value of each filter, from what every coalition removes; bit i of a coalition's number is filter i."""
    everyone = (1 << filters) - 1
    rows = [[Fraction(0)] * (filters + 2) for _ in range(filters)]
    for coalition in range(1, everyone):
        size = coalition.bit_count()
        weight = Fraction(filters - 1, math.comb(filters, size) * size * (filters - size))
        inside = [i for i in range(filters) if coalition >> i & 1]
        for i in inside:
            rows[i][-1] += weight * removed[coalition]
            for j in inside:
                rows[i][j] += weight
    for row in rows:
        row[filters] = Fraction(1)  # the multiplier of the bound that the shares add up
    rows.append([Fraction(1)] * filters + [Fraction(0), Fraction(removed[everyone])])
    for i in range(len(rows)):
        pivot = next(k for k in range(i, len(rows)) if rows[k][i])
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [x / rows[i][i] for x in rows[i]]
        for k in range(len(rows)):
            if k != i and rows[k][i]:
                rows[k] = [x - rows[k][i] * y for x, y in zip(rows[k], rows[i])]
    return [row[-1] for row in rows[:filters]]


def order_steps(counts: DataFrame, filters: str) -> DataFrame:
    """One row per part, order of the filters (a letter each) and step, from counts of rows by the filters they fail.

    `counts` has part, failed (bit i: fails filter i), n, good and toxic (rows, and those with these labels).
    kept: left after the step; removed: by it; redundant: fail its filter but went earlier; unique_fails: fail
    only its filter; good_lost, toxic_lost: labelled rows among the removed; shapley: what its filter removes,
    summed over all orders. An empty table gives an empty one.
    """
    size = len(filters)
    hits = np.array([[bool(c & f) for f in range(1 << size)] for c in range(1 << size)], np.int64)

    def audit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part, tallies in zip(batch["part"], batch["tallies"]):
                table = np.zeros((1 << size, 3), np.int64)
                for t in tallies:
                    table[t["failed"]] += (t["n"], t["good"], t["toxic"])
                lost = hits @ table
                shares = [int(x * math.factorial(size)) for x in shapley_values(lost[:, 0].tolist(), size)]
                rows = []
                for order in permutations(range(size)):
                    before = 0
                    for step, i in enumerate(order, 1):
                        after = before | 1 << i
                        removed, good, toxic = (lost[after] - lost[before]).tolist()
                        name = "".join(filters[k] for k in order)
                        rows.append((part, name, step, table[:, 0].sum() - lost[after, 0], removed, lost[1 << i, 0] - removed, table[1 << i, 0], good, toxic, shares[i]))
                        before = after
                yield pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])

    tallies = counts.groupBy("part").agg(F.collect_list(F.struct("failed", "n", "good", "toxic")).alias("tallies"))
    return tallies.mapInPandas(audit, STEPS)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How the text filters A to D and the filter of repeated texts (E) interact on `docs`, by language.

    A row fails E if its text equals that of a row with a smaller doc_id, anywhere in the table; of repeated ids
    one counts as the smaller. Null texts count as empty and null languages as an empty name. A document is
    good if `labels` (doc_id, quality, toxic) has a row with quality 1, and toxic likewise. Other columns don't matter.

    Equal texts fail the same text filters, so copies need not meet their first one: all rows are counted
    as copies, and then each text's first row, found by its digest, is counted back.
    """
    text = F.coalesce("text", F.lit(""))
    failures = text_failures(text)
    failed = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    repeated = 1 << len(failures)
    judged = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), failed.alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(*[F.max(F.when(F.col(c) == 1, 1).otherwise(0)).alias(a) for c, a in (("quality", "good"), ("toxic", "toxic"))])
    rows = stored(judged.join(known, "doc_id", "left").fillna(0, ["good", "toxic"]), "judged_texts")
    first = rows.groupBy("digest").agg(F.min(F.struct("doc_id", "part", "failed", "good", "toxic")).alias("_first")).select("_first.*")
    copies = F.col("failed") + repeated
    counted = (
        rows.select("part", copies.alias("failed"), F.lit(1).alias("n"), "good", "toxic")
        .unionByName(first.select("part", copies.alias("failed"), F.lit(-1).alias("n"), (-F.col("good")).alias("good"), (-F.col("toxic")).alias("toxic")))
        .unionByName(first.select("part", "failed", F.lit(1).alias("n"), "good", "toxic"))
    )
    counts = counted.groupBy("part", "failed").agg(*[F.sum(c).alias(c) for c in ("n", "good", "toxic")])
    return order_steps(counts, "".join(failures) + "E")


def document_filters(spark: SparkSession, folder: str) -> DataFrame:
    """Interaction of the filters over all documents of a folder."""
    return filter_interactions(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
