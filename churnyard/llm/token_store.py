"""Token ids as raw binary shards, with constant-time access by document key.

A shard holds documents of a key range, in key order. Its ``.ids`` file is nothing but their ids as
little-endian unsigned integers, so a trainer can map it straight into memory. Ids take two bytes
if the whole vocabulary fits, otherwise four. Its ``.idx`` file starts with the bytes of an id, the
number of documents, of distinct keys and of hash levels, and the levels' sizes (int64 each),
followed by

* the documents' first ids in the shard and, last, the shard's length (int64, documents + 1),
* by key number: fingerprint (uint32), and the key's first document and document count (int64),
* the distinct keys in ascending order (int64), which only listings of a shard need,
* the bits of each level of the minimal perfect hash that numbers the keys.

The manifest, one row per shard, says which key range each shard holds and how many ids stand
before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnyard.llm import perfect_hash
from churnyard.llm.shared_files import create, open_random, shared_address
from churnyard.llm.storage import RunFolder
from churnyard.llm.token_ids import encoded_texts, encoder_for

NULL_KEY = -(1 << 63)  # stands for a null key, which sorts first
_MANIFEST = "shard int, ids_file string, index_file string, first_key long, last_key long, documents long, tokens long"


def _index(width: int, keys: np.ndarray, edges: np.ndarray) -> Iterator[bytes]:
    distinct, first, count = np.unique(keys, return_index=True, return_counts=True)
    levels = perfect_hash.build(distinct)
    number = perfect_hash.numbers(levels, distinct)
    order = np.argsort(number)
    yield np.array([width, len(keys), len(distinct), len(levels), *map(len, levels)], dtype="<i8").tobytes()
    yield edges.astype("<i8").tobytes()
    yield perfect_hash.fingerprints(distinct)[order].tobytes()
    yield first[order].astype("<i8").tobytes()
    yield count[order].astype("<i8").tobytes()
    yield distinct.astype("<i8").tobytes()
    for level in levels:
        yield np.packbits(level).tobytes()


class ShardIndex:
    """The ``.idx`` file of a shard, loaded."""

    def __init__(self, address: str):
        with open_random(address) as file:
            raw = file.read()
        self.width, documents, keys, levels = np.frombuffer(raw, "<i8", 4).tolist()
        sizes = np.frombuffer(raw, "<i8", levels, 32)
        at = 32 + 8 * levels
        self.edges = np.frombuffer(raw, "<i8", documents + 1, at)
        at += 8 * (documents + 1)
        self.fingerprints = np.frombuffer(raw, "<u4", keys, at)
        at += 4 * keys
        self.first = np.frombuffer(raw, "<i8", keys, at)
        self.count = np.frombuffer(raw, "<i8", keys, at + 8 * keys)
        self.keys = np.frombuffer(raw, "<i8", keys, at + 16 * keys)
        at += 24 * keys
        self.levels = []
        for size in sizes.tolist():
            length = -(-size // 8)
            self.levels.append(np.unpackbits(np.frombuffer(raw, np.uint8, length, at), count=size).astype(bool))
            at += length

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's first document in the shard and its document count, 0 if it has none."""
        number = perfect_hash.numbers(self.levels, keys)
        known = number >= 0
        known[known] = self.fingerprints[number[known]] == perfect_hash.fingerprints(keys[known])
        first, count = np.zeros(len(keys), np.int64), np.zeros(len(keys), np.int64)
        first[known], count[known] = self.first[number[known]], self.count[number[known]]
        return first, count


def _write(folder: str, tokenizer: str, end_id: int):
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, lengths, stream = [], [], None
        width = 2 if max(end_id + 1, encoder_for(tokenizer).tokenizer.get_vocab_size()) <= 1 << 16 else 4
        for batch in batches:
            if not len(batch):
                continue
            if stream is None:
                ids_file, stream = create(folder, ".ids")
            keys.append(batch.column("key").to_numpy())
            for ids in encoded_texts(batch.column("text"), tokenizer, end_id):
                stream.write(ids.astype(f"<u{width}").tobytes())
                lengths.append(len(ids))
        if stream is None:
            return
        stream.close()
        keys = np.concatenate(keys)
        edges = np.concatenate((np.zeros(1, np.int64), np.cumsum(lengths, dtype=np.int64)))
        index_file, stream = create(folder, ".idx")
        with stream:
            for part in _index(width, keys, edges):
                stream.write(part)
        row = [TaskContext.get().partitionId(), ids_file, index_file, int(keys[0]), int(keys[-1]), len(keys), int(edges[-1])]
        types = [pa.int32(), pa.string(), pa.string(), *[pa.int64()] * 4]
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types)], names=[f.split()[0] for f in _MANIFEST.split(", ")])

    return write


def write_token_store(
    documents: DataFrame, folder: RunFolder, tokenizer: str, end_id: int, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text, with ``end_id`` behind it, into shards in ascending key order.

    Returns the manifest with ``start``, the number of ids in all shards before. A null text is an
    empty one and gives the end id alone. Rows that repeat a key are all stored, next to each other;
    null keys come first. An empty table gives an empty manifest.
    """
    keyed = documents.select(F.coalesce(F.col(id_column).cast("long"), F.lit(NULL_KEY)).alias("key"), F.col(text_column).alias("text"))
    dealt = keyed.repartitionByRange("key").sortWithinPartitions("key")
    address = shared_address(folder.spark, f"{folder.path}/ids")
    # Small batches, since the tasks also hold the sorted texts and the tokenizer.
    shards = folder.keep(dealt.mapInArrow(_write(address, tokenizer, end_id), _MANIFEST), batch_bytes=1 << 22)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row per shard
    return shards.withColumn("start", F.coalesce(F.sum("tokens").over(before), F.lit(0)))


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            index = ShardIndex(row["index_file"])
            first, count = index.find(index.keys)
            keys = np.repeat(index.keys, count)
            documents = np.arange(count.sum()) + np.repeat(first - (np.cumsum(count) - count), count)
            begins, ends = index.edges[documents], index.edges[documents + 1]
            with open_random(row["ids_file"]) as file:
                done = 0
                while done < len(keys):
                    # Some documents at a time, by one read of the bytes from first to last.
                    upto = max(done + 1, int(np.searchsorted(ends, begins[done] + (1 << 19), side="right")))
                    file.seek(index.width * int(begins[done]))
                    stored = file.read(index.width * int(ends[upto - 1] - begins[done]))
                    raw = memoryview(np.frombuffer(stored, f"<u{index.width}").astype("<u4")).cast("B")
                    edges = (4 * (np.append(begins[done:upto], ends[upto - 1]) - begins[done])).tolist()
                    spans = zip(edges[:-1], (4 * (ends[done:upto] - begins[done])).tolist())
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(keys[done:upto], mask=keys[done:upto] == NULL_KEY),
                            pa.array(row["start"] + begins[done:upto]),
                            pa.array(ends[done:upto] - begins[done:upto]),
                            pa.array([raw[s:e] for s, e in spans], pa.binary()),
                        ],
                        names=["key", "start", "tokens", "ids"],
                    )
                    done = upto


def read_token_store(manifest: DataFrame) -> DataFrame:
    """Look up every key of every shard and read its documents.

    Returns (key, start, tokens, ids): the ids before the document in the whole store, its number of
    ids, and the ids as little-endian unsigned 32-bit integers. Single documents are found the same
    way: take the shard of the key's range, and ask ``ShardIndex.find``.
    """
    # Rows are few but stand for much data, so they are dealt out by number and not by their size.
    tasks = int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return manifest.repartition(tasks, "shard").mapInArrow(_read, "key long, start long, tokens long, ids binary")
