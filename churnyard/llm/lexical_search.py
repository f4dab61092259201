"""Ranked lexical search by sequential reads of impact-sorted lists (no random access, "NRA").

Every occurrence list of a term is sorted by the share it adds to a document's score. A query reads
its lists from the top, a stretch of each at a time. What a document has got so far is the lower end
of its score; the upper end adds, for every list it was not seen in, the share read there last, since
nothing further down is larger. Reading goes on until each document is either below the k best or
has equal ends, so membership, ties and scores are exact.

Documents are indexed in blocks, with the terms of the queries only. A task searches its blocks one
after another and keeps k documents a query, whose scores let it leave most lists of later blocks
early. What is shuffled is k rows a query and task, whatever the number of documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnyard.llm.storage import RunFolder
from churnyard.llm.textbytes import LOWER, TextSlice, hash_spans, text_slices, word_spans

# Bytes of query text searched in one pass over the documents; more queries take more passes.
QUERY_BYTES = 1 << 20
# Occurrences held in one block of the index.
BLOCK_ENTRIES = 1 << 18
# Entries read from each list at first; each further read is four times as long.
FIRST_READ = 64

# Stands for a null document id while searching.
_NO_ID = -(1 << 63)

# Every ASCII character but letters and digits parts two terms.
_GAP = np.zeros(256, dtype=bool)
_GAP[:128] = True
_GAP[48:58] = _GAP[65:91] = _GAP[97:123] = False

_INDEX = "ids array<long>, lengths array<long>, terms array<int>, rows array<int>, counts array<long>, documents long, words long"


def term_codes(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit code of each term of some texts, and for each text its first term's number."""
    lower = LOWER[part.data]
    starts, ends, first = word_spans(lower, part.offsets, _GAP)
    return hash_spans(lower, starts, ends), first


def _block(parts: list[tuple], documents: int, words: int) -> pa.RecordBatch:
    """One index block as a row: its documents, and where and how often each term stands in them."""
    base = np.cumsum([0, *(len(p[0]) for p in parts)])
    columns = [np.concatenate(c) if parts else np.empty(0, np.int64) for c in (list(zip(*parts)) or [[]] * 5)]
    if parts:
        columns[3] = np.concatenate([p[3] + b for p, b in zip(parts, base)])
    kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int64())
    arrays = [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), pa.array(c.astype(k.to_pandas_dtype()))) for c, k in zip(columns, kinds)]
    names = ["ids", "lengths", "terms", "rows", "counts", "documents", "words"]
    return pa.RecordBatch.from_arrays([*arrays, pa.array([documents]), pa.array([words])], names=names)


def _indexer(vocabulary: np.ndarray):
    """A function from (id, text) batches to index blocks over the terms of ``vocabulary``."""

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, entries, documents, words = [], 0, 0, 0
        for batch in batches:
            ids = batch.column("id").fill_null(_NO_ID).to_numpy()
            for part in text_slices(batch.column("text")):
                codes, first = term_codes(part)
                lengths = np.diff(first)
                documents, words = documents + int((lengths > 0).sum()), words + len(codes)
                at = np.minimum(np.searchsorted(vocabulary, codes), len(vocabulary) - 1)
                hit = vocabulary[at] == codes
                owner = np.repeat(np.arange(len(part)), lengths)[hit]
                keys, counts = np.unique(at[hit] * len(part) + owner, return_counts=True)
                term, row = np.divmod(keys, len(part))
                held, row = np.unique(row, return_inverse=True)
                parts.append((ids[part.first_row : part.first_row + len(part)][held], lengths[held], term, row, counts))
                entries += len(keys)
                if entries >= BLOCK_ENTRIES:
                    yield _block(parts, documents, words)
                    parts, entries, documents, words = [], 0, 0, 0
        if documents:
            yield _block(parts, documents, words)

    return index


def read_lists(
    rows: np.ndarray, shares: np.ndarray, starts: np.ndarray, terms: np.ndarray, factors: np.ndarray, size: int, k: int, known: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The documents of one block that can be among the k best, and their exact scores.

    ``rows`` and ``shares`` hold the lists one after another, each by falling share; list t begins at
    ``starts[t]``. The query asks for ``terms``, whose shares count ``factors`` times. ``known`` are the best scores
    found before. Every document of a score above 0 that is not worse than the k-th best comes back.
    """
    position, ends = starts[terms], starts[terms + 1]
    filled = position < ends
    position, ends, factors = position[filled], ends[filled], factors[filled]
    low = np.zeros(size, dtype=np.int64)
    seen_rows, seen_lists = [], []
    step = FIRST_READ
    while True:
        stop = np.minimum(position + step, ends)
        many = stop - position
        which = np.repeat(np.arange(len(many)), many)
        at = np.arange(len(which)) + np.repeat(position - (np.cumsum(many) - many), many)
        np.add.at(low, rows[at], factors[which] * shares[at])
        seen_rows.append(rows[at])
        seen_lists.append(which)
        position, step = stop, step * 4
        # No entry further down a list adds more than the one read last.
        rest = np.where(position < ends, factors * shares[position - 1], 0)
        high = low + rest.sum()
        if rest.any():
            np.subtract.at(high, np.concatenate(seen_rows), rest[np.concatenate(seen_lists)])
        reached = np.concatenate((known, low))
        bar = max(int(np.partition(reached, len(reached) - k)[len(reached) - k]) if len(reached) >= k else 0, 1)
        if not ((high >= bar) & (high > low)).any():
            found = np.flatnonzero(low >= bar)
            return found, low[found]


def _searcher(queries: list[tuple[int, np.ndarray, np.ndarray]], n_terms: int, documents: int, words: int, k: int):
    """A function from index blocks to each query's k best documents in them: (query, id, score)."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, np.int64), np.empty(0, np.int64)) for _ in queries]
        for batch in batches:
            for i in range(batch.num_rows):
                ids, lengths, terms, rows, counts = (batch.column(c)[i].values.to_numpy() for c in ("ids", "lengths", "terms", "rows", "counts"))
                if not len(terms):
                    continue
                damping = 25 + 75 * lengths * documents // words
                shares = 1_000_000_000 * counts // (1000 * counts + 8 * damping[rows])
                order = np.lexsort((-shares, terms))
                starts = np.searchsorted(terms[order], np.arange(n_terms + 1))
                rows, shares = rows[order], shares[order]
                for q, (_, asked, factors) in enumerate(queries):
                    scores, names = best[q]
                    found, more = read_lists(rows, shares, starts, asked, factors, len(ids), k, scores)
                    if len(found):
                        scores, names = np.concatenate((scores, more)), np.concatenate((names, ids[found]))
                        first = np.lexsort((names, -scores))[:k]
                        best[q] = scores[first], names[first]
        number = np.repeat([q for q, _, _ in queries], [len(s) for s, _ in best])
        columns = [number.astype(np.int64), np.concatenate([n for _, n in best]), np.concatenate([s for s, _ in best])]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["number", "id", "score"])

    return search


def _search_pass(documents: DataFrame, queries: list, folder: RunFolder, k: int) -> DataFrame | None:
    """The best documents of some queries, given as rows (query, text); None if they hold no term."""
    (part,) = text_slices(pa.array([q.text for q in queries], pa.string()), slice_bytes=1 << 62)
    codes, first = term_codes(part)
    vocabulary, at = np.unique(codes, return_inverse=True)
    if not len(vocabulary):
        return None
    spark = folder.spark
    index = folder.keep(documents.mapInArrow(_indexer(vocabulary), _INDEX))
    totals = index.agg(F.sum("documents").alias("documents"), F.sum("words").alias("words")).first()
    if not totals.words:
        return None
    # One number for each term of these queries.
    held = index.select(F.explode("terms").alias("term")).groupBy("term").count().collect()
    weights = np.zeros(len(vocabulary), dtype=np.int64)
    for row in held:
        weights[row["term"]] = math.floor(1000 * math.log((2 * totals.documents + 2) / (2 * row["count"] + 1)))
    asked = []
    for number in range(len(queries)):
        terms, repeats = np.unique(at[first[number] : first[number + 1]], return_counts=True)
        factors = weights[terms] * repeats
        asked.append((number, terms[factors > 0], factors[factors > 0]))
    found = index.mapInArrow(_searcher(asked, len(vocabulary), totals.documents, totals.words, k), "number long, id long, score long")
    names = spark.createDataFrame([(n, q.query) for n, q in enumerate(queries)], "number long, query_id long")
    return found.join(names, "number").select("query_id", "id", "score")


def best_documents(
    documents: DataFrame, queries: DataFrame, folder: RunFolder, k: int = 10,
    id_column: str = "doc_id", text_column: str = "text", query_column: str = "item_id", query_text_column: str = "text",
) -> DataFrame:
    """Rank all documents for each query and return the k best with a score above 0.

    Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; only A-Z match
    their lower-case letters. A term weighs floor(1000 * ln((2N + 2) / (2 df + 1))) for N documents with
    a term, df of them with this one. In a document of n terms, tf times this one, it adds weight *
    (1000000000 tf div (1000 tf + 8 m)) with m = 25 + (75 n N div L), where L counts all terms.
    Terms that a query repeats count as often.

    Returns (query_id, rank from 1, id, score); ties go to the smaller id. Rows of one query id are one
    query, in which equal texts count once. Null and empty texts have no terms; such queries get no
    row. Rows that repeat a document id are documents of their own, and a null id comes first among ties.
    Other columns are ignored. Terms are told apart by 64-bit hashes.
    """
    spark = folder.spark
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    texts = F.array_join(F.array_sort(F.collect_set(query_text_column)), "\n").alias("text")
    asked = folder.keep(queries.groupBy(F.col(query_column).cast("long").alias("query")).agg(texts))
    passes = (asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1
    found = spark.createDataFrame([], "query_id long, id long, score long")
    for number in range(passes):
        rows = asked.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == number).orderBy("query").collect()
        part = _search_pass(source, rows, folder, k) if rows else None
        found = found if part is None else found.union(part)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    ranked = found.withColumn("rank", rank).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.nullif("id", F.lit(_NO_ID)).alias("id"), "score")
