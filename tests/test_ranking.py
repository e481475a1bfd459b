"""Distributed ranks and top-k lists against plain window functions on built data.

The data has a hot value held by a third of the rows, ties and nulls.
"""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from vitrine.plans.ranking import global_row_number, rank_within_groups, top_k_with_ties


def _rows(n=3000, seed=3):
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        grp = "hot" if i % 3 == 0 else rnd.choice(["a", "b", "c", None])
        val = 7 if i % 3 == 0 else (None if i % 97 == 0 else rnd.randint(0, 50))
        out.append((i, grp, val))
    return out


def test_global_row_number_is_a_permutation_in_order(spark):
    df = spark.createDataFrame(_rows(), "id long, grp string, val int").repartition(7)
    ranked = global_row_number(df, [F.col("val").desc_nulls_first(), F.col("id").asc()], "rn")
    got = [(r.rn, r.id) for r in ranked.collect()]
    expected = sorted(_rows(), key=lambda r: (r[2] is not None, -(r[2] or 0), r[0]))
    assert sorted(got) == [(i + 1, r[0]) for i, r in enumerate(expected)]


def test_rank_within_groups_matches_sql_rank(spark):
    df = spark.createDataFrame(_rows(), "id long, grp string, val int")
    for dense in (False, True):
        ours = rank_within_groups(df, ["grp"], "val", descending=True, name="r", dense=dense)
        fn = F.dense_rank() if dense else F.rank()
        w = Window.partitionBy("grp").orderBy(F.col("val").desc_nulls_last())
        ref = df.withColumn("r", fn.over(w).cast("int"))
        assert sorted(ours.select("id", "r").collect()) == sorted(ref.select("id", "r").collect())


def test_rank_without_groups(spark):
    df = spark.createDataFrame(_rows(), "id long, grp string, val int")
    ours = rank_within_groups(df, [], "val", descending=False, name="r")
    ref = df.withColumn("r", F.rank().over(Window.orderBy(F.col("val").asc_nulls_last())).cast("int"))
    assert sorted(ours.select("id", "r").collect()) == sorted(ref.select("id", "r").collect())


def test_top_k_with_ties_keeps_ties_at_the_cut(spark):
    df = spark.createDataFrame(_rows(), "id long, grp string, val int")
    ours = top_k_with_ties(df, ["grp"], "val", 5, "pos", salt_key="id", salt_buckets=16)
    w = Window.partitionBy("grp").orderBy(F.col("val").desc())
    ref = df.where(F.col("val").isNotNull()).withColumn("pos", F.rank().over(w).cast("int")).where("pos <= 5")
    assert sorted(ours.select("id", "pos").collect()) == sorted(ref.select("id", "pos").collect())
