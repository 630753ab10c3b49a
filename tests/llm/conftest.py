from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture
def table(spark):
    """A DataFrame of rows, dealt over three partitions, with columns whose names clash with those the operators use."""

    def make(rows, schema, clash=("id", "h", "key", "host", "score", "text_", "_part", "_id", "_h", "row", "dropped", "items", "fp")):
        df = spark.createDataFrame(rows, schema)
        extra = [c for c in clash if c not in df.columns]
        return df.selectExpr("*", *(f"'x' as `{c}`" for c in extra)).repartition(3)

    return make
