"""The queries of this package: each takes (spark, data_dir) and returns a DataFrame over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnyard.llm.bpe_tree import decode_ids, encode_texts
from churnyard.llm.embedding_dups import link_embeddings
from churnyard.llm.jaccard_join import jaccard_components
from churnyard.llm.lexical_search import best_documents
from churnyard.llm.licenses import scan_licenses
from churnyard.llm.packing import pack_documents
from churnyard.llm.quality import score_quality
from churnyard.llm.rule_forest import COUNTS, apply_quality_rules
from churnyard.llm.storage import RunFolder
from churnyard.llm.token_store import read_token_store, write_token_store
from churnyard.llm.toxicity import score_toxicity
from churnyard.llm.vector_search import top_k
from churnyard.llm.warc import read_warc, write_warc
from churnyard.llm.whitening import whiten

LICENSE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _tokenizer(name: str) -> str:
    """A tokenizer file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share at least 80% of their five-word shingles."""
    found = jaccard_components(_table(spark, data_dir, "documents"), RunFolder(spark, "jaccard"))
    return found.select(F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"), F.col("component").alias("component_id"))


def token_id_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as binary token-id shards and read each document back by its key."""
    documents = _table(spark, data_dir, "documents")
    manifest = write_token_store(documents, RunFolder(spark, "token-ids"), _tokenizer("byte_bpe_50k.json"), end_id=2)
    return read_token_store(manifest).select(
        F.col("key").alias("doc_id"), "start", F.col("tokens").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode all documents by BPE ranks, decode them again, and return digests of both."""
    ranks = _tokenizer("byte_bpe_multi_50k.tiktoken")
    documents = _table(spark, data_dir, "documents").select("doc_id", "text")
    digests = decode_ids(encode_texts(documents, ranks).drop("text"), ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
    # Small batches, since each task holds the ranks twice and texts, ids and bytes at once.
    return RunFolder(spark, "bpe").keep(digests, batch_bytes=1 << 22)


def packed_pieces(documents: DataFrame) -> DataFrame:
    """Pack the tokens of the given documents into sequences of 1024, with the ids of each piece."""
    return pack_documents(documents, _tokenizer("byte_bpe_50k.json"), end_id=0).withColumnRenamed("id", "doc_id")


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the tokens of all documents into sequences of 1024, with a checksum of each piece's ids."""
    packed = packed_pieces(_table(spark, data_dir, "documents"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def _fold(folds: int):
    """The fold of a document: the CRC-32 of its id as text, modulo the number of folds."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality labels to learn from; fold 2 of 4 is held out."""
    return _table(spark, data_dir, "labels").where(_fold(4) != 2).select("doc_id", "quality")


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The toxicity labels to learn from; fold 0 of 5 is held out."""
    return _table(spark, data_dir, "labels").where(_fold(5) != 0).select("doc_id", "toxic")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for quality, and say which ones are held out from learning."""
    labels = quality_labels(spark, data_dir)
    scored = score_quality(_table(spark, data_dir, "documents"), labels, RunFolder(spark, "quality"))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted")
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents for toxicity, and say which ones are held out from learning."""
    labels = toxicity_labels(spark, data_dir)
    scored = score_toxicity(_table(spark, data_dir, "documents"), labels, RunFolder(spark, "toxicity"))
    return scored.withColumnRenamed("id", "doc_id").select(
        "doc_id", (_fold(5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages as WARC records and read every record back by the index."""
    index = write_warc(_table(spark, data_dir, "pages"), RunFolder(spark, "warc"))
    return read_warc(index).select(F.col("id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find license mentions in all documents."""
    return scan_licenses(_table(spark, data_dir, "documents"), LICENSE_PHRASES).withColumnRenamed("id", "doc_id")


def embedding_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link all embeddings of a cosine of at least 0.9 and keep one of each group."""
    found = link_embeddings(_table(spark, data_dir, "embeddings"), RunFolder(spark, "embeddings"))
    return found.select(
        F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), (F.col("id") == F.col("component")).alias("kept")
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours, by inner product, of every vector whose id is divisible by 20."""
    vectors = _table(spark, data_dir, "embeddings")
    return top_k(vectors.where("vec_id % 20 = 0"), vectors, k=20).withColumnRenamed("id", "vec_id")


def ranked_lexical_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 best documents for each benchmark item, ranked by the terms they share."""
    found = best_documents(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"), RunFolder(spark, "search"), k=10)
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings projected on the 8 main components of their covariance, each to variance 1."""
    return whiten(_table(spark, data_dir, "embeddings"), RunFolder(spark, "whitening"), components=8).withColumnRenamed("id", "vec_id")


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count what quality rules test in all documents, and say which to keep."""
    labels = _table(spark, data_dir, "labels").select("doc_id", "quality")
    judged = apply_quality_rules(_table(spark, data_dir, "documents"), labels, RunFolder(spark, "rules"))
    return judged.select(F.col("id").alias("doc_id"), *COUNTS, "base_failed", "kept")
