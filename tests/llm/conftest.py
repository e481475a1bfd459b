from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def small_documents(spark, data_root):
    return spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet"))
