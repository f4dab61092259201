"""Document quality rules: fixed limits first, then an isolation forest over the rules' statistics.

The statistics that quality rules usually test one by one (symbols, repeated lines, repeated word
groups, word length) are taken for every document as shares from 0 to 1. Random trees cut that space by
random statistics at random values until each part holds at most one sound document. A document that
few cuts set apart from all sound ones is an anomaly. How few are too few is read from labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnyard.llm.storage import RunFolder
from churnyard.llm.textbytes import SPACE, TextSlice, hash_spans, mix, text_slices, word_spans

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_CAPITAL = np.zeros(256, dtype=bool)
_CAPITAL[65:91] = True
_LOUD = np.zeros(256, dtype=bool)
_LOUD[list(b"!?")] = True
# Every byte but those that continue a character begins one.
_BEGINS = (np.arange(256) & 0xC0) != 0x80


def _repeats(owner: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item, whether its text holds an equal one, and whether that one is counted first."""
    keys = mix(codes ^ mix(owner.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    again, later = np.zeros(len(keys), dtype=bool), np.zeros(len(keys), dtype=bool)
    later[order[1:]] = equal
    again[order[1:]] = equal
    again[order[:-1]] |= equal
    return again, later


def rule_statistics(part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
    """For each text its ``COUNTS``, and the statistics that the forest cuts by, each from 0 to 1."""
    data, edges, size = part.data, part.offsets, len(part)

    def total(values: np.ndarray, at: np.ndarray = edges) -> np.ndarray:
        return np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.int64)))[at])

    starts, ends, first = word_spans(data, edges)
    words = np.diff(first)
    owner = np.repeat(np.arange(size), words)

    # Windows of three words that stand in one text.
    codes = hash_spans(data, starts, ends)
    inside = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.empty(0, np.int64)
    windows = mix(mix(codes[inside]) + codes[inside + 1]) * np.uint64(3) + codes[inside + 2]
    again = inside[_repeats(owner[inside], windows)[0]]
    repeated = np.zeros(len(codes), dtype=bool)
    for shift in range(3):
        repeated[again + shift] = True

    # Lines end at a line feed or with their text; only those with a word count.
    breaks = np.flatnonzero(data == 10)
    line_starts = np.unique(np.concatenate((edges[:-1], breaks + 1)))
    line_starts = line_starts[line_starts < len(data)]
    line_ends = np.append(line_starts[1:], len(data))
    line_ends = line_ends - (data[line_ends - 1] == 10) if len(line_ends) else line_ends
    filled = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = np.searchsorted(edges, line_starts, side="right") - 1
    doubled = _repeats(line_owner, hash_spans(data, line_starts, line_ends))[1]

    chars = total(_BEGINS[data] & ~SPACE[data])
    symbols, capitals = total(_SYMBOL[data]), total(_CAPITAL[data])
    dup_lines = np.bincount(line_owner[doubled], minlength=size)
    repeat_words = total(repeated, first)
    lines = np.bincount(line_owner, minlength=size)
    loud = total(_LOUD[data])

    def share(some: np.ndarray, rest: np.ndarray) -> np.ndarray:
        return some / np.maximum(some + rest, 1)

    statistics = np.column_stack([
        np.sqrt(share(symbols, words)), np.sqrt(share(loud, words)), share(chars, 5 * words),
        share(dup_lines, lines - dup_lines), share(repeat_words, words - repeat_words), share(capitals, chars - capitals),
    ])
    return np.column_stack([words, chars, symbols, dup_lines, repeat_words]).astype(np.int64), statistics


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column("text")):
            counts, x = rule_statistics(part)
            ids = batch.column("id").slice(part.first_row, len(part))
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, counts.T), pa.array(x.tolist())], names=["id", *COUNTS, "x"])


def _mean_depth(rows: np.ndarray | int) -> np.ndarray:
    """The mean number of cuts it takes to set one of so many rows apart."""
    n = np.asarray(rows, dtype=float)
    return np.where(n > 2, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), np.where(n == 2, 1.0, 0.0))


@dataclass
class IsolationForest:
    """Random trees in one list of nodes; a leaf is its own child and knows its depth."""

    roots: np.ndarray
    statistic: np.ndarray
    value: np.ndarray
    below: np.ndarray
    above: np.ndarray
    depth: np.ndarray
    levels: int

    @staticmethod
    def grow(x: np.ndarray, trees: int, rows_per_tree: int, levels: int, seed: int) -> "IsolationForest":
        """Grow trees over random rows of ``x``, whose columns lie between 0 and 1."""
        draw = np.random.default_rng(seed)
        nodes: list[list] = []  # statistic, value, below, above, depth
        roots = []

        def split(rows: np.ndarray, low: np.ndarray, high: np.ndarray, level: int) -> int:
            own = len(nodes)
            nodes.append([0, np.inf, own, own, level + float(_mean_depth(len(rows)))])
            if level < levels and len(rows) > 1:
                at = draw.integers(x.shape[1])
                cut = draw.uniform(low[at], high[at])
                inner_low, inner_high = low.copy(), high.copy()
                inner_low[at] = inner_high[at] = cut
                under = rows[:, at] <= cut
                below, above = split(rows[under], low, inner_high, level + 1), split(rows[~under], inner_low, high, level + 1)
                nodes[own][:4] = [at, cut, below, above]
            return own

        for _ in range(trees):
            rows = x[draw.choice(len(x), min(rows_per_tree, len(x)), replace=False)]
            roots.append(split(rows, np.zeros(x.shape[1]), np.ones(x.shape[1]), 0))
        statistic, value, below, above, depth = map(np.array, zip(*nodes))
        return IsolationForest(np.array(roots), statistic, value, below, above, depth, levels)

    def score(self, x: np.ndarray) -> np.ndarray:
        """Above 0 and up to 1 for each row; the fewer cuts set a row apart, the higher."""
        paths, rows = np.zeros(len(x)), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            for _ in range(self.levels):
                node = np.where(x[rows, self.statistic[node]] <= self.value[node], self.below[node], self.above[node])
            paths += self.depth[node]
        return 2 ** (-paths / len(self.roots) / self.levels)


def _scorer(forest: IsolationForest):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("x").flatten()).reshape(batch.num_rows, -1)
            rest = [c for c in batch.schema.names if c != "x"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in rest), pa.array(forest.score(x))], names=[*rest, "anomaly"])

    return score


def calibrated_limit(scored: DataFrame, steps: int = 1000) -> float:
    """The anomaly score that parts the labels 1 and 0 best: the largest sum of both classes' right shares.

    Scores are counted in steps of equal width, so all labelled rows take part. Without both labels
    nothing is an anomaly.
    """
    step = F.floor(F.col("anomaly") * steps).cast("int")
    counts = np.zeros((2, steps + 1))
    for row in scored.groupBy("label", step.alias("step")).count().collect():  # twice the number of steps at most
        counts[row["label"], row["step"]] = row["count"]
    if not counts.sum(axis=1).all():
        return 1.0
    kept_good = np.cumsum(counts[1]) / counts[1].sum()
    dropped_bad = 1 - np.cumsum(counts[0]) / counts[0].sum()
    right = kept_good + dropped_bad
    # Between equally good limits the middle one leaves most room on both sides.
    best = np.flatnonzero(right >= right.max() - 1e-12)
    return float((best[0] + best[-1]) / 2 + 1) / steps


def apply_quality_rules(
    documents: DataFrame, labels: DataFrame, folder: RunFolder, id_column: str = "doc_id", text_column: str = "text",
    fewest_words: int = 50, trees: int = 100, rows_per_tree: int = 256, levels: int = 12, seed: int = 7,
) -> DataFrame:
    """Count what quality rules test in each text, and say which documents to keep.

    A text fails outright with fewer than ``fewest_words`` words, or if more than half of them stand in
    groups of three words found again in it. Of the others, those the forest finds anomalous go.

    ``labels`` is (id, label): 1 for sound documents, 0 for bad ones; other rows teach nothing. The
    forest grows from at most trees * rows_per_tree sound documents, drawn by a hash of their ids; the
    limit is set by all labelled documents that do not fail outright. Without both labels only the fixed
    limits count. Returns (id, ``COUNTS``, base_failed, anomaly, kept), one row per document. Null texts
    count as empty ones, repeated ids are judged each by its own text, other columns are ignored and an
    empty table gives an empty result.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    counts = ", ".join(f"{c} long" for c in COUNTS)
    measured = folder.keep(source.mapInArrow(_measure, f"id long, {counts}, x array<double>"))
    base_failed = (F.col("n_words") < fewest_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    known = labels.toDF("id", "label").where("label in (0, 1)").select(F.col("id").cast("long"), F.col("label").cast("int"))
    labelled = measured.where(~base_failed).join(known, "id")
    sound = labelled.where("label = 1").orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(trees * rows_per_tree).select("x").collect()
    if not sound:
        return measured.drop("x").select("*", base_failed.alias("base_failed"), F.lit(0.0).alias("anomaly"), (~base_failed).alias("kept"))
    score = _scorer(IsolationForest.grow(np.array([row.x for row in sound]), trees, rows_per_tree, levels, seed))
    limit = calibrated_limit(labelled.select("label", "x").mapInArrow(score, "label int, anomaly double"))
    scored = measured.mapInArrow(score, f"id long, {counts}, anomaly double")
    return scored.select("*", base_failed.alias("base_failed"), (~base_failed & (F.col("anomaly") < limit)).alias("kept"))
