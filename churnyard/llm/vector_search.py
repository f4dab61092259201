"""Exact search of the k vectors with the largest inner products, pruned by segment statistics.

The squared distance of two vectors is |q|^2 + |v|^2 - 2 q.v. Cutting both into segments and knowing
only each segment's mean and deviation bounds it from below, which bounds the inner product from above:
no segment adds more than length * (mean * mean + deviation * deviation). Bounds are computed for
few long segments first and for more, shorter ones next. Candidates whose bound is below a query's
k-th best score so far are out; the rest get their exact score.

Queries and candidates meet in blocks of bounded size. Each pair of blocks gives its own k best per
query, so what is shuffled afterwards does not depend on the size of the blocks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnyard.llm.vectors import matrix, usable

QUERY_BLOCK = 4096
CANDIDATE_BLOCK = 16384
STEP = 1024
SEGMENTS = (4, 16)


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Each row's segment means and deviations, scaled so that the inner product of two rows of
    statistics is an upper bound of the inner product of the vectors."""
    edges = np.linspace(0, x.shape[1], min(segments, x.shape[1]) + 1).astype(int)
    lengths = np.diff(edges)
    means = np.add.reduceat(x, edges[:-1], axis=1) / lengths
    apart = x - np.repeat(means, lengths, axis=1)
    return np.hstack((means * np.sqrt(lengths), np.sqrt(np.add.reduceat(apart * apart, edges[:-1], axis=1))))


def best_of_block(queries: np.ndarray, query_ids: np.ndarray, rows: np.ndarray, ids: np.ndarray, k: int):
    """Each query's k rows of the largest inner products, ties to smaller ids: (query, row id, score).

    A row of the query's own id is no candidate. More than k rows may come back for a query.
    """
    width = max(queries.shape[1], rows.shape[1], 1)
    queries, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (queries, rows))
    reach = float(np.sqrt((queries**2).sum(axis=1).max(initial=0) * (rows**2).sum(axis=1).max(initial=0)))
    # Whole numbers are exact in each of these types up to the given size.
    exact = np.float32 if reach < 2**24 else np.float64 if reach < 2**53 else np.int64
    order = np.lexsort((ids, -(rows**2).sum(axis=1)))  # long vectors first: they raise the bar early
    rows, ids = rows[order], ids[order]
    bounds = [(segment_statistics(queries, n), segment_statistics(rows, n)) for n in SEGMENTS if n < width]
    q, r = queries.astype(exact), rows.astype(exact)
    bar = np.full(len(queries), -np.inf)
    found: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    for start in range(0, len(rows), STEP):
        part, wanted = np.arange(start, min(start + STEP, len(rows))), np.arange(len(queries))
        for of_queries, of_rows in bounds:
            if start == 0 or not len(part) or not len(wanted):
                continue
            limit = of_queries[wanted] @ of_rows[part].T
            open_pairs = limit + 1e-9 * np.abs(limit) + 1e-6 >= bar[wanted, None]
            part, wanted = part[open_pairs.any(axis=0)], wanted[open_pairs.any(axis=1)]
        if not len(part) or not len(wanted):
            continue
        scores = q[wanted] @ r[part].T
        own = query_ids[wanted, None] == ids[None, part]
        if start == 0 and len(part) > k:
            masked = np.where(own, -np.inf, scores)
            bar = np.partition(masked, len(part) - k, axis=1)[:, len(part) - k].astype(np.float64)
        a, b = np.nonzero((scores >= bar[wanted, None]) & ~own)
        found.append((wanted[a], ids[part[b]], scores[a, b].astype(np.int64)))
        if start and sum(len(f[0]) for f in found) > 2 * k * len(queries):
            found = [_trim(found, k)]
            query, _, score = found[0]
            last = np.flatnonzero(np.append(query[1:] != query[:-1], True))
            full = np.bincount(query, minlength=len(queries))[query[last]] >= k
            bar[query[last[full]]] = score[last[full]]
    return _trim(found, k)


def _trim(found: list[tuple[np.ndarray, np.ndarray, np.ndarray]], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The k best of each query, in the order of rank."""
    if not found:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.int64)
    query, ids, score = (np.concatenate(column) for column in zip(*found))
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    first = np.searchsorted(query, query, side="left")
    best = np.arange(len(query)) - first < k
    return query[best], ids[best], score[best]


def top_k(
    queries: DataFrame, candidates: DataFrame, k: int, id_column: str = "vec_id", vector_column: str = "embedding", scale: int = 64
) -> DataFrame:
    """Find each query's k candidates of the largest inner product, exactly.

    Components become floor(scale * x) first, so scores are whole numbers. Both tables have an id
    and a vector. A candidate with the query's id is not its partner. Ties go to the smaller id. Null
    vectors and vectors with null or non-finite components take no part; shorter vectors count as
    ending in zeros. Scores beyond 64 bits wrap around. A query with fewer than k candidates gets all
    of them, and one without any gets no row. Returns (query_id, rank from 1, id, score).
    """

    def clean(df: DataFrame) -> DataFrame:
        return df.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("x")).where(usable(F.col("x")))

    asked, rows = clean(queries), clean(candidates)
    query_blocks = -(-asked.count() // QUERY_BLOCK) or 1
    row_blocks = -(-rows.count() // CANDIDATE_BLOCK) or 1

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)).cast("array<long>"))
        )

    def search(asked: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(asked) or not len(rows):
            empty = np.empty(0, np.int64)
            return pa.table({"query_id": empty, "id": empty, "score": empty})
        query_ids = asked["id"].to_numpy()
        query, ids, score = best_of_block(
            np.floor(scale * matrix(asked["x"])), query_ids, np.floor(scale * matrix(rows["x"])), rows["id"].to_numpy(), k
        )
        return pa.table({"query_id": query_ids[query], "id": ids, "score": score})

    found = (
        dealt(asked, "query_block", query_blocks, "row_block", row_blocks).groupBy("query_block", "row_block")
        .cogroup(dealt(rows, "row_block", row_blocks, "query_block", query_blocks).groupBy("query_block", "row_block"))
        .applyInArrow(search, "query_id long, id long, score long")
    )
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
