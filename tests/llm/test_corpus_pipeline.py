"""The stages of the corpus pipeline, each on its own input."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline


@pytest.fixture(scope="module")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def _kept(stage, spark, documents, data_dir, label) -> dict[int, float]:
    """The share of rows with each value of a label that a stage keeps; its columns must stay."""
    kept = stage(spark, documents, data_dir)
    assert kept.columns == documents.columns
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(F.col(label).isNotNull())
    rows = labels.join(documents, "doc_id").join(kept.select("doc_id", F.lit(1).alias("kept")), "doc_id", "left")
    return {r[label]: r.share for r in rows.groupBy(label).agg((F.count("kept") / F.count("*")).alias("share")).collect()}


def test_quality_drops_bad_documents(spark, documents, data_dir):
    share = _kept(corpus_pipeline.keep_good, spark, documents, data_dir, "quality")
    assert share[1] > 0.97 and share[0] < 0.1


def test_toxicity_drops_toxic_documents(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")  # the smaller folders hold too few toxic labels to learn from
    share = _kept(corpus_pipeline.keep_harmless, spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir, "toxic")
    assert share[0] > 0.97 and share[1] < 0.15


def test_one_of_each_group_of_copies_stays(spark, documents, data_dir):
    some = documents.where("n_chars > 400").orderBy("doc_id").limit(40)
    once = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, some, data_dir).collect()}
    # Exact copies, and copies with one more word, under new ids.
    exact = some.withColumn("doc_id", F.col("doc_id") + 10**6)
    near = some.withColumn("doc_id", F.col("doc_id") + 2 * 10**6).withColumn("text", F.concat("text", F.lit(" end")))
    again = {r.doc_id for r in corpus_pipeline.keep_one_of_each(spark, some.union(exact).union(near), data_dir).collect()}
    assert once and again == once


def test_packing_places_every_token_once(spark, documents, data_dir):
    pieces = corpus_pipeline.pack(spark, documents, data_dir).select("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset").collect()
    by_document, by_sequence = {}, {}
    for p in pieces:
        by_document.setdefault((p.doc_id, p.doc_tokens), []).append((p.start, p.length))
        by_sequence.setdefault(p.sequence_id, []).append((p.offset, p.length))
    assert len(by_document) == documents.count()
    for groups in ([(spans, tokens) for (_, tokens), spans in by_document.items()], [(spans, None) for spans in by_sequence.values()]):
        for spans, tokens in groups:
            at = 0
            for start, length in sorted(spans):
                assert start == at
                at += length
            assert at == tokens if tokens is not None else at <= 1024
