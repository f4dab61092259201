"""Near-duplicate embeddings by counting collisions of one-dimensional projections.

Vectors of a cosine near 1 lie close together on every line through the origin. Each of several
tables deals the vectors into cells by the signs of some random projections, and sorts each cell by
one more projection. Around every vector a window of that order gives the pairs worth a look. For
these pairs the windows of further projections are counted in which both lie, and pairs with enough
collisions are verified by their cosine in double precision.

* *Calibration.* The number of signs grows with the logarithm of the number of vectors, so cells keep
  their size, and the number of tables is chosen so that a pair just at the threshold is missed by all
  tables with a chance of at most ``MISS``. Window width and collision count lose under 1% more.
* *Groups of copies.* Equal vectors are merged before. A cell with more than ``BLOCK`` vectors is cut
  into blocks, and each pair of blocks is a task's work of its own.
* *Output.* A task returns sums and a spanning forest of its links, one row per vector, not its pairs.
  A pair counts only in the first table where it meets, so sums are exact counts of the links found.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnyard.llm.components import connected_components
from churnyard.llm.storage import RunFolder
from churnyard.llm.vectors import matrix, usable

CELL = 256
BLOCK = 2048
MISS = 0.003
COUNTED = 16
PAIRS_AT_ONCE = 1 << 20


class Projections:
    """The random lines of all tables for vectors of one length."""

    def __init__(self, width: int, signs: int, tables: int, distance: float):
        random = np.random.default_rng(width)
        self.signs, self.tables = signs, tables
        self.by_sign = random.standard_normal((width, tables * signs))
        self.by_order = random.standard_normal((width, tables))
        self.counted = random.standard_normal((width, COUNTED))
        # Differences of a pair at the threshold are normal with its distance as deviation.
        self.window = 2.5 * distance
        self.enough = COUNTED - 2

    def cells(self, x: np.ndarray) -> np.ndarray:
        """The cell of each vector in each table."""
        bits = (x @ self.by_sign > 0).reshape(len(x), self.tables, self.signs)
        return bits @ (1 << np.arange(self.signs, dtype=np.int64))


def _forest(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For each of ``size`` vertices the smallest one it is connected with by the edges a-b."""
    root = np.arange(size)
    while True:
        least = np.minimum(root[a], root[b])
        before = root.copy()
        np.minimum.at(root, root[a], least)
        np.minimum.at(root, root[b], least)
        root = root[root]
        if np.array_equal(root, before):
            return root


def _links(x: np.ndarray, halves: np.ndarray, table: int, lines: Projections, threshold: float):
    """Index pairs of unit vectors that first meet in this table and reach the threshold.

    With two halves, only pairs across them are looked at.
    """
    place = x @ lines.by_order
    order = np.argsort(place[:, table], kind="stable")
    x, place, halves = x[order], place[order], halves[order]
    counted, cells = x @ lines.counted, lines.cells(x)
    reach = np.searchsorted(place[:, table], place[:, table] + lines.window, side="right")
    many = reach - np.arange(len(x)) - 1
    done, crossing = 0, bool(halves.any())
    sums = np.cumsum(many)
    while done < len(x):
        upto = max(done + 1, int(np.searchsorted(sums, (sums[done - 1] if done else 0) + PAIRS_AT_ONCE, side="right")))
        own = many[done:upto]
        left = np.repeat(np.arange(done, upto), own)
        right = left + 1 + np.arange(len(left)) - np.repeat(np.cumsum(own) - own, own)
        done = upto
        if crossing:
            apart = halves[left] != halves[right]
            left, right = left[apart], right[apart]
        missed = np.zeros(len(left), dtype=np.int8)
        for line in counted.T:
            missed += np.abs(line[left] - line[right]) > lines.window
            if len(left) > 4096 and line is not counted.T[-1]:
                near = missed <= COUNTED - lines.enough
                left, right, missed = left[near], right[near], missed[near]
        near = missed <= COUNTED - lines.enough
        left, right = left[near], right[near]
        near = np.einsum("ij,ij->i", x[left], x[right]) >= threshold
        left, right = left[near], right[near]
        for earlier in range(table):
            met = (cells[left, earlier] == cells[right, earlier]) & (np.abs(place[left, earlier] - place[right, earlier]) <= lines.window)
            left, right = left[~met], right[~met]
        yield order[left], order[right]


def link_embeddings(
    vectors: DataFrame, folder: RunFolder, id_column: str = "vec_id", vector_column: str = "embedding", threshold: float = 0.9
) -> DataFrame:
    """Link all vectors whose cosine is at least ``threshold``.

    Returns (id, n_links, component), one row per input row: how many other vectors it is linked
    with directly, and the smallest id reachable over links, its own included. Vectors that are null,
    empty or zero, or hold null or non-finite components, link with nothing, as do vectors of different
    lengths. Copies under one id or several all count. Of pairs just at the threshold about 1% are
    missed, of closer ones less; no pair below it is linked. Other columns are ignored.
    """
    source = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("x"))
    fit = usable(F.col("x")) & F.exists("x", lambda v: v != 0)
    hashed = source.select("id", F.when(fit, F.col("x")).alias("x")).select(
        "id", "x", F.xxhash64("x").alias("key_a"), F.xxhash64(F.lit(7), "x").alias("key_b")
    )
    key = ["key_a", "key_b"]
    merged = hashed.where("x is not null").groupBy(*key).agg(F.min(F.struct("id", "x")).alias("least"), F.count("*").alias("copies"))
    distinct = folder.keep(merged.select(*key, "copies", F.col("least.id").alias("id"), F.col("least.x").alias("x")))

    total = distinct.count()
    signs = max(1, round(math.log2(max(total, 2) / CELL)))
    one_table = (1 - math.acos(threshold) / math.pi) ** signs * 0.98
    tables = max(1, math.ceil(math.log(MISS) / math.log(1 - one_table)))
    distance = math.sqrt(2 - 2 * threshold)

    def projections(width: int) -> Projections:
        return Projections(width, signs, tables, distance)

    def unit(column) -> np.ndarray:
        x = matrix(column)
        x = x / np.abs(x).max(axis=1, keepdims=True)  # keeps very large and very small vectors in range
        return x / np.sqrt((x * x).sum(axis=1, keepdims=True))

    @F.arrow_udf("array<long>")
    def cells_of(column: pa.Array) -> pa.Array:
        lengths = column.value_lengths().to_numpy()
        cells = np.zeros((len(column), tables), dtype=np.int64)
        for width in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == width)
            cells[rows] = projections(width).cells(unit(column.take(pa.array(rows))))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, cells.size + 1, tables, dtype=np.int32)), pa.array(cells.ravel()))

    cell = ["width", "table", "cell"]
    placed = distinct.select("id", F.size("x").alias("width"), F.posexplode(cells_of("x")).alias("table", "cell"))
    placed = folder.keep(placed)
    crowded = placed.groupBy(*cell).count().where(F.col("count") > BLOCK).select(*cell, F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks"))
    mine, other = F.col("mine"), F.col("other")
    dealt = (
        placed.join(crowded, cell, "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
        .withColumn("mine", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("id", *cell, F.least(mine, other).alias("low"), F.greatest(mine, other).alias("high"), (mine > other).alias("upper"))
        .join(distinct.select("id", "copies", "x"), "id")
    )

    def link(group: pa.Table) -> pa.Table:
        ids, copies = group["id"].to_numpy(), group["copies"].to_numpy()
        x, table = unit(group["x"]), group["table"][0].as_py()
        halves = group["upper"].to_numpy()
        a, b = zip(*_links(x, halves, table, projections(x.shape[1]), threshold))
        a, b = np.concatenate(a), np.concatenate(b)
        links = np.bincount(a, copies[b], len(ids)) + np.bincount(b, copies[a], len(ids))
        found = links > 0
        root = _forest(len(ids), a, b)
        return pa.table({"id": ids[found], "links": links[found].astype(np.int64), "root": ids[root[found]]})

    found = folder.keep(dealt.groupBy(*cell, "low", "high").applyInArrow(link, "id long, links long, root long"))
    parts = connected_components(found.select(F.col("id").alias("a"), F.col("root").alias("b")), folder)
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "id", "left").join(parts, "id", "left").select(
        *key, (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component")
    )
    return hashed.withColumn("key_a", F.when(F.col("x").isNotNull(), F.col("key_a"))).join(groups, key, "left").select(
        "id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component", "id").alias("component")
    )
