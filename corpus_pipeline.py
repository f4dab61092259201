"""A training corpus from raw documents: drop bad and toxic texts, keep one of near copies, pack.

``run`` applies the stages in order. Each works on all that the stage before kept, and its result is
written to the shared folder before the next one starts. A stage takes (spark, documents, data_dir)
and may read other tables of data_dir.

Documents are judged by their id: rows that repeat an id stay or go together, and rows with a null
id always stay. All but the last stage return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnyard.llm import queries
from churnyard.llm.jaccard_join import jaccard_components
from churnyard.llm.quality import score_quality
from churnyard.llm.storage import RunFolder
from churnyard.llm.toxicity import score_toxicity


def _without(documents: DataFrame, rejected: DataFrame) -> DataFrame:
    return documents.join(rejected.select(F.col("id").alias("doc_id")).distinct(), "doc_id", "left_anti").select(*documents.columns)


def keep_good(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely of low quality than not."""
    scored = score_quality(documents, queries.quality_labels(spark, data_dir), RunFolder(spark, "quality-stage"))
    return _without(documents, scored.where("score < 0.5"))


def keep_harmless(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that are more likely toxic than not."""
    scored = score_toxicity(documents, queries.toxicity_labels(spark, data_dir), RunFolder(spark, "toxicity-stage"))
    return _without(documents, scored.where("score >= 0.5"))


def keep_one_of_each(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Of each group of near copies keep the document with the smallest id."""
    grouped = jaccard_components(documents, RunFolder(spark, "near-copies-stage"))
    return _without(documents, grouped.where("id <> component"))


def pack(spark: SparkSession, documents: DataFrame, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences of 1024, one row per piece."""
    return queries.packed_pieces(documents)


STAGES = [("quality", keep_good), ("toxicity", keep_harmless), ("near_copies", keep_one_of_each), ("packing", pack)]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the packed pieces."""
    folder = RunFolder(spark, "corpus")
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    for _, stage in STAGES:
        documents = folder.keep(stage(spark, documents, data_dir))
    return documents
