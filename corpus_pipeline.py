"""Prepare a training corpus: from raw documents to packed sequences, one stored table per stage.

    from corpus_pipeline import run
    sequences = run(spark, "/data/corpus")      # reads /data/corpus/documents.parquet
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm import exact, language, mixing, near_text, packing
from vitrine.sources.storage import stored


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents in a language; those without any letter have none.

    Where no document is labelled, no language can be learned, and all documents with a letter are kept.
    """
    model = language.learn(docs)
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    others = {c: f"_{i}" for i, c in enumerate(docs.columns) if c != "text"}  # names that identify() doesn't replace
    rows = docs.select("text", *[F.col(f"`{c}`").alias(other) for c, other in others.items()])
    found = language.identify(rows, model).where(f"lang_pred <> '{language.UNKNOWN}'")
    return found.select(*[F.col(others.get(c, "text")).alias(c) for c in docs.columns])


def no_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return exact.without_exact_duplicates(docs)


def no_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of texts that share 80 % of their five-word shingles."""
    return near_text.without_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's documents as often as its weight asks for."""
    return mixing.mixed_documents(docs, [3, 1, 2])


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the documents into pieces and pack these into sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language identification", known_language),
    ("exact duplicates", no_copies),
    ("near duplicates", no_near_copies),
    ("source mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
