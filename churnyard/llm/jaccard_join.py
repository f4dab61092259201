"""Self-join of documents by the Jaccard similarity of their word shingles.

The method is PartEnum: the domain of all shingles is partitioned by a hash, and each set emits
one signature for every chosen subset of partitions. Sets that agree on all shingles of some
subset share its signature, so similar sets meet without comparing all pairs.

* *Size bands.* Sets of sizes a <= b can only reach the threshold t if a >= t*b. A band covers
  sizes up to 2**(j+1) and reaches down to t*2**j, so every possible pair has a band in common.
* *Blocks.* In a band the domain falls into blocks of about a dozen shingles of a set. A block
  has four partitions; each of the six pairs of them makes one signature. Bands of small sets
  partition the domain several times with other hashes, so that every set has ``BLOCKS`` blocks.
* *Recall.* At similarity 0.8 a pair shares a signature of one block with a chance of at least
  0.7, so it misses all 14 blocks with a chance below 4e-8; more similar pairs miss far less.
* *Filter.* Texts that merely share a passage meet too. 128 bits of each set, each from the smallest
  of its shingles under one hash function, agree in 115 places on average at similarity 0.8, and in
  fewer than ``AGREE`` with a chance below 1e-7. Pairs below that are dropped within the join.
* *Verification.* The other pairs are compared by their whole shingle sets.

Equal sets are merged before signatures are dealt, and a signature's sets are first compared with
two of them only: that of the smallest id, and one drawn at random. What this links is merged into
components; only sets of different components that still share a signature are then compared pair by
pair, by codes of their shingles within the join, which gives out just the pairs that reach the
threshold. So near copies cost a few comparisons a document, and no link between components is lost.
Sets that resemble many others but stay below the threshold are still compared with each of them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnyard.llm.components import connected_components
from churnyard.llm.storage import RunFolder
from churnyard.llm.textbytes import LOWER, hash_spans, mix, text_slices, word_spans

BLOCKS = 14
SHINGLES_A_BLOCK = 12
AGREE = 94
# Larger sets are compared by their texts alone, so that rows with codes stay small.
MOST_CODES = 4096
_PAIRS = np.array([(0, 1), (0, 2), (0, 3), (1, 2), (1, 3), (2, 3)])
_PLACES = mix(np.arange(1, 65, dtype=np.uint64)) | np.uint64(1)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """The sorted distinct 64-bit shingle hashes of each text of a column.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased. A text with
    fewer than ``words`` words has its whole word sequence as its one shingle; a null, empty or
    blank text has none.
    """
    for part in text_slices(column):
        data = LOWER[part.data]
        starts, ends, first_word = word_spans(data, part.offsets)
        codes = hash_spans(data, starts, ends)
        windows = np.zeros(max(0, len(codes) - words + 1), dtype=np.uint64)
        for k in range(words):
            windows += codes[k : k + len(windows)] * _PLACES[k]
        windows = mix(windows)
        for begin, end in zip(first_word[:-1].tolist(), first_word[1:].tolist()):
            if end - begin >= words:
                yield np.unique(windows[begin : end - words + 1])
            elif end > begin:
                few = codes[begin:end] * _PLACES[: end - begin]
                yield mix(np.array([few.sum(dtype=np.uint64) + np.uint64(end - begin)], dtype=np.uint64))
            else:
                yield np.empty(0, dtype=np.uint64)


def _bands(size: int, threshold: float) -> list[int]:
    """The bands of a set of ``size`` shingles: its power of two, and the next if within reach."""
    band = size.bit_length() - 1
    return [band, band + 1] if size >= threshold * 2 ** (band + 1) else [band]


def signatures(shingles: np.ndarray, threshold: float) -> np.ndarray:
    """The PartEnum signatures of one shingle set, as signed 64-bit numbers."""
    size = len(shingles)
    if size < threshold * (size + 1):
        return np.empty(0, dtype=np.int64)  # so small that only equal sets reach the threshold
    found = []
    for band in _bands(size, threshold):
        blocks = max(1, round(2 ** (band + 1) / SHINGLES_A_BLOCK))
        for turn in range(-(-BLOCKS // blocks)):
            code = mix(shingles ^ _PLACES[turn])
            block = (code >> np.uint64(34)) % np.uint64(blocks)
            few = min(blocks, BLOCKS - turn * blocks)
            if few < blocks:
                code, block = code[block < few], block[block < few]
            part = (block * np.uint64(4) + (code & np.uint64(3))).astype(np.int64)
            order = np.argsort(part)
            edges = np.searchsorted(part[order], np.arange(4 * few + 1))
            sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(code[order]), dtype=np.uint64)))
            content = (sums[edges[1:]] - sums[edges[:-1]]).reshape(few, 4)
            filled = (np.diff(edges) > 0).reshape(few, 4)
            label = (np.arange(6 * few, dtype=np.uint64) + np.uint64((band << 32) + (turn << 24))).reshape(few, 6)
            both = mix(content[:, _PAIRS[:, 0]] * _PLACES[40] + content[:, _PAIRS[:, 1]] * _PLACES[41] + label * _PLACES[42])
            found.append(both[filled[:, _PAIRS[:, 0]] | filled[:, _PAIRS[:, 1]]])
    return np.concatenate(found).view(np.int64)


_FUNCTIONS = mix(np.arange(1000, 1128, dtype=np.uint64)) | np.uint64(1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """128 bits, as two signed 64-bit numbers, that agree the more the more similar two sets are."""
    code = mix(shingles ^ _PLACES[60])[:, None]
    least = np.concatenate([(code * _FUNCTIONS[k : k + 8]).min(axis=0) for k in range(0, 128, 8)])
    return np.packbits(((mix(least) >> np.uint64(20)) & np.uint64(1)).astype(np.uint8)).view("<i8")


def _describe(words: int, threshold: float):
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, sums, xors, bits, codes, ends = [], [], [], [], [], [0]
            for shingles in shingle_sets(batch.column("text"), words):
                mixed = mix(shingles + _PLACES[50])
                sizes.append(len(shingles))
                sums.append(shingles.sum(dtype=np.uint64))
                xors.append(np.bitwise_xor.reduce(mixed) if len(mixed) else np.uint64(0))
                bits.append(sketch(shingles) if len(shingles) else np.zeros(2, np.int64))
                codes.append(signatures(shingles, threshold) if len(shingles) else np.empty(0, np.int64))
                ends.append(ends[-1] + len(codes[-1]))
            flat = np.concatenate(codes) if codes else np.empty(0, np.int64)
            both = np.array(bits, dtype=np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"),
                    pa.array(sizes, pa.int64()),
                    pa.array(np.array(sums, dtype=np.uint64).view(np.int64)),
                    pa.array(np.array(xors, dtype=np.uint64).view(np.int64)),
                    pa.array(both[:, 0]),
                    pa.array(both[:, 1]),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(flat)),
                ],
                names=["id", "size", "key_a", "key_b", "bits_a", "bits_b", "signatures"],
            )

    return describe


def _compare(words: int, percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        text, base = None, None
        for batch in batches:
            kept = []
            others = shingle_sets(batch.column("text_b"), words)
            column = batch.column("text_a")
            for row, other in enumerate(others):
                now = column[row].as_py()
                if base is None or now != text:
                    text, base = now, next(shingle_sets(column.slice(row, 1), words))
                common = len(np.intersect1d(base, other, assume_unique=True))
                kept.append(100 * common >= percent * (len(base) + len(other) - common))
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return compare


def short_codes(shingles: np.ndarray) -> np.ndarray | None:
    """A 32-bit code for each shingle of a set, or None for a large set or one with equal codes.

    Two sets have at least as many codes as shingles in common.
    """
    codes = (shingles >> np.uint64(32)).astype(np.uint32).view(np.int32)
    return codes if len(codes) <= MOST_CODES and len(np.unique(codes)) == len(codes) else None


def _add_codes(words: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = pa.array([short_codes(s) for s in shingle_sets(batch.column("text"), words)], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), codes], names=["id", "codes"])

    return add


def jaccard_components(
    documents: DataFrame,
    folder: RunFolder,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> DataFrame:
    """Group documents whose shingle sets A and B have 100*|A&B| >= percent*|A|B|.

    Returns (id, size, component), one row per input row: the number of distinct shingles, and the
    smallest id reachable over such links, the row's own included. Null, empty and blank texts have
    no shingles and are linked with nothing. Rows that repeat an id with the same text give repeated
    rows; ids should not be null. Other columns are ignored, and an empty table gives an empty result.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = folder.keep(
        source.mapInArrow(
            _describe(words, percent / 100),
            "id long, size long, key_a long, key_b long, bits_a long, bits_b long, signatures array<long>",
        )
    )
    key = ["size", "key_a", "key_b"]
    # One document stands for all with an equal set. Map tasks merge copies before the shuffle.
    signed = described.where("size > 0").groupBy(*key).agg(F.min(F.struct("id", "signatures")).alias("first"))
    group = Window.partitionBy("signature")
    shared = folder.keep(
        signed.select(F.col("first.id").alias("id"), F.explode("first.signatures").alias("signature"))
        .select("signature", "id", F.min("id").over(group).alias("least"), F.max("id").over(group).alias("most"))
        .where("least < most").drop("most")
    )
    texts = folder.keep(source.join(shared.select("id").distinct(), "id", "left_semi").dropDuplicates(["id"]))

    sketches = described.select("id", "size", "bits_a", "bits_b").dropDuplicates(["id"])
    # Sizes and sketches rule out most pairs x, y before their texts are fetched.
    alike = F.expr(
        f"100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
        f" and bit_count(x.bits_a ^ y.bits_a) + bit_count(x.bits_b ^ y.bits_b) <= {128 - AGREE}"
    )

    def linked(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b) that reach the threshold."""
        left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
        right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
        rows = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
        return folder.keep(rows.mapInArrow(_compare(words, percent), "a long, b long"))

    stars = shared.where("least < id").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    tried = folder.keep(
        stars.join(sketches.alias("x"), F.expr("x.id = a")).join(sketches.alias("y"), F.expr("y.id = b") & alike).select("a", "b")
    )
    links = linked(tried)
    parts = connected_components(links, folder)

    def open_groups(parts: DataFrame) -> DataFrame:
        """The signatures whose sets lie in several components, with their sets."""
        placed = shared.select("signature", "id").join(parts, "id", "left").withColumn("component", F.coalesce("component", "id"))
        ends = placed.select("*", F.min("component").over(group).alias("least"), F.max("component").over(group).alias("most"))
        return folder.keep(ends.where("least < most").select("signature", "id", "component").join(sketches, "id"))

    # A second star around a member drawn anew for each signature: a set among near copies meets dozens
    # of them, so hardly any is left over for the comparison pair by pair.
    still_open = open_groups(parts)
    drawn = F.min(F.struct(F.xxhash64("signature", "id").alias("draw"), "id", "size", "component", "bits_a", "bits_b")).over(group)
    around = still_open.select(F.struct("id", "size", "component", "bits_a", "bits_b").alias("x"), drawn.alias("y"))
    around = around.where(F.expr("x.component <> y.component") & alike)
    again = folder.keep(around.select(F.least("x.id", "y.id").alias("a"), F.greatest("x.id", "y.id").alias("b")).distinct())
    links = links.union(linked(again.join(tried, ["a", "b"], "left_anti")))
    tried = tried.union(again)
    still_open = open_groups(connected_components(links, folder))
    meets = F.expr("x.signature = y.signature and x.component <> y.component") & alike
    close = folder.keep(still_open.alias("x").join(still_open.alias("y"), meets, "left_semi"))
    codes = folder.keep(texts.join(close.select("id").distinct(), "id", "left_semi").mapInArrow(_add_codes(words), "id long, codes array<int>"))
    coded = close.join(codes, "id")
    reaches = F.expr(
        f"x.codes is null or y.codes is null"
        f" or {100 + percent} * size(array_intersect(x.codes, y.codes)) >= {percent} * (x.size + y.size)"
    )
    apart = (
        coded.alias("x").join(coded.alias("y"), F.expr("x.id < y.id") & meets & reaches)
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct().join(tried, ["a", "b"], "left_anti")
    )
    parts = connected_components(links.union(linked(apart)), folder)
    stands = described.where("size > 0").groupBy(*key).agg(F.min("id").alias("id"))
    groups = stands.join(parts, "id", "left").select(*key, F.coalesce("component", "id").alias("component"))
    return described.join(groups, key, "left").select("id", "size", F.coalesce("component", "id").alias("component"))


def jaccard_links(
    documents: DataFrame,
    folder: RunFolder,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = 5,
    percent: int = 80,
) -> tuple[DataFrame, DataFrame]:
    """All pairs of documents that reach the threshold of ``jaccard_components``, in two tables.

    Members (id, representative): the smallest id with an equal shingle set, for each distinct id
    with shingles. Links (a, b), a < b: every pair of representatives that reaches the threshold.
    Two documents are linked if their representatives are equal or linked, so copies do not multiply
    the links. Near copies do: a group of n different sets can have n * (n - 1) / 2 links.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    described = folder.keep(
        source.mapInArrow(
            _describe(words, percent / 100),
            "id long, size long, key_a long, key_b long, bits_a long, bits_b long, signatures array<long>",
        ).where("size > 0").dropDuplicates(["id"])
    )
    key = ["size", "key_a", "key_b"]
    first = described.groupBy(*key).agg(F.min("id").alias("representative"))
    members = folder.keep(described.join(first, key).select("id", "representative"))
    sets = described.join(members.where("id = representative").select("id"), "id", "left_semi")
    signed = folder.keep(sets.select("id", "size", "bits_a", "bits_b", F.explode("signatures").alias("signature")))
    meets = F.expr(
        f"x.signature = y.signature and x.id < y.id and 100 * least(x.size, y.size) >= {percent} * greatest(x.size, y.size)"
        f" and bit_count(x.bits_a ^ y.bits_a) + bit_count(x.bits_b ^ y.bits_b) <= {128 - AGREE}"
    )
    pairs = signed.alias("x").join(signed.alias("y"), meets).select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()
    texts = source.dropDuplicates(["id"])
    left = texts.select(F.col("id").alias("a"), F.col("text").alias("text_a"))
    right = texts.select(F.col("id").alias("b"), F.col("text").alias("text_b"))
    rows = pairs.join(right, "b").join(left, "a").select("a", "b", "text_a", "text_b")
    return members, folder.keep(rows.mapInArrow(_compare(words, percent), "a long, b long"))
