"""The stages from raw documents to training sequences, one by one and in a row, on made-up rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"
QUESTION = "what did the old miller carry over the bridge on the morning after the flood had gone"


def good(rng: random.Random, n: int = 60) -> str:
    return " ".join(rng.choice(["river", "miller", "bridge", "morning", "carry", "village", "garden", "winter", "letter", "window"]) + rng.choice(["", "s", "ed"]) for _ in range(n))


@pytest.fixture
def tables(spark, tmp_path):
    """A folder of tables: good texts, junk, shared notices, near copies, a leaked question, nulls and repeats."""
    rng = random.Random(8)
    notice = "\n".join(good(rng, 12) for _ in range(3))
    texts = [good(rng) for _ in range(60)]
    docs = [(i, t) for i, t in enumerate(texts)] + [(100 + i, "click $$$ win !!! " * 9 + str(i)) for i in range(40)]
    docs += [(200, texts[0] + "\n" + notice), (201, texts[1][:90] + good(rng) + "\n" + notice), (202, texts[2]), (203, good(rng) + " " + QUESTION + " " + good(rng)), (204, None), (205, ""), (206, texts[3]), (206, texts[3])]
    rows = [(i, t, "en", None, None if t is None else len(t)) for i, t in docs]
    spark.createDataFrame(rows, DOCUMENTS).repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, int(i < 100), 0) for i, _ in docs[:100]]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, QUESTION)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def test_each_stage_takes_effect(spark, tables):
    docs, seen = spark.read.parquet(f"{tables}/documents.parquet"), {}
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == columns
        seen[name] = {r.doc_id: r.text for r in docs.collect()}
    assert not {i for i in seen["quality classifier"] if i is not None and 100 <= i < 140} and set(range(60)) <= seen["quality classifier"].keys()
    lined = seen["line dedup"]
    assert lined.keys() == seen["quality classifier"].keys()
    assert lined[201].count("\n") < seen["quality classifier"][201].count("\n") and lined[200] == seen["quality classifier"][200]
    single = seen["SimHash near-dedup"]
    assert not {202, 206} & single.keys() and {2, 3, 203} <= single.keys()
    assert seen["benchmark decontamination"].keys() == single.keys() - {203}


def test_the_run_packs_what_is_kept(spark, tables):
    got = corpus_pipeline.run(spark, tables).collect()
    ids = [r.doc_id for r in got]
    assert len(set(ids)) == len(ids) and {0, 1, 2, 3} <= set(ids) and not {100, 202, 203, 206} & set(ids)


def test_a_run_over_no_documents(spark, tables, tmp_path):
    empty = tmp_path / "empty"
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(str(empty / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(empty)).count() == 0
