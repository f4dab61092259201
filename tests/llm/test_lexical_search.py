"""Ranked lexical search against a plain computation of every document's score."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from churnyard.llm import lexical_search
from churnyard.llm.lexical_search import best_documents, read_lists
from churnyard.llm.storage import RunFolder

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return TERM.findall(lower)


def expected(documents: list[tuple], queries: list[tuple], k: int) -> set[tuple]:
    """(query, rank, document, score) by scoring all documents for each query."""
    counted = [(i, Counter(terms(t))) for i, t in documents]
    counted = [(i, c) for i, c in counted if c]
    n, total = len(counted), sum(sum(c.values()) for _, c in counted)
    holding = Counter(t for _, c in counted for t in c)
    out = set()
    for query, text in queries:
        scores = []
        for i, c in counted:
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1))) * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t]
            )
            if score > 0:
                scores.append((-score, i))
        out |= {(query, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    draw = random.Random(3)
    words = [f"w{i}" for i in range(60)] + ["Été", "été", "ÀB", "naïve", "x9", "日本"]
    texts = [" ".join(draw.choice(words[: draw.randint(5, 66)]) for _ in range(draw.randint(1, 120))) for _ in range(400)]
    odd = [None, "", " ,.;\n", "W1-w1_W1", "w1\u0085w2 w3 w4", "w5 " * 40_000, texts[0], texts[0]]
    return list(enumerate(texts + odd))


def test_equals_scoring_every_document(spark, documents, monkeypatch):
    # Small blocks and short reads, so that lists are left early and bars carry over.
    monkeypatch.setattr(lexical_search, "BLOCK_ENTRIES", 500)
    monkeypatch.setattr(lexical_search, "FIRST_READ", 2)
    queries = [(1, "w1 w2 w2 W59 été"), (2, documents[5][1]), (3, "nothing-known"), (4, None), (5, ""), (6, "w5 w5 日本 x9"), (7, "w1\u0085w2")]
    table = spark.createDataFrame([(i, t, "clash", i) for i, t in documents], "doc_id long, text string, score string, number long").repartition(3)
    asked = spark.createDataFrame([(q, t, 0) for q, t in queries], "item_id long, text string, id int")
    for k in (1, 10, 1000):
        found = best_documents(table, asked, RunFolder(spark, "search"), k=k)
        assert {tuple(r) for r in found.collect()} == expected(documents, queries, k)


def test_many_queries_take_several_passes(spark, documents, monkeypatch):
    monkeypatch.setattr(lexical_search, "QUERY_BYTES", 40)
    queries = [(i, f"w{i} w{i + 1} w{i + 2}") for i in range(12)]
    found = best_documents(spark.createDataFrame(documents, "doc_id long, text string"), spark.createDataFrame(queries, "item_id long, text string"), RunFolder(spark, "search"), k=3)
    assert {tuple(r) for r in found.collect()} == expected(documents, queries, 3)


def test_ties_repeated_rows_and_null_ids(spark):
    documents = spark.createDataFrame([(7, "a b"), (3, "a b"), (3, "a b"), (None, "a b"), (9, "c")], "doc_id long, text string")
    queries = spark.createDataFrame([(1, "a"), (1, "a"), (None, "c")], "item_id long, text string")
    found = best_documents(documents, queries, RunFolder(spark, "search"), k=3).orderBy("query_id", "rank").collect()
    assert [(r.query_id, r["rank"], r.id) for r in found] == [(None, 1, 9), (1, 1, None), (1, 2, 3), (1, 3, 3)]


def test_empty_tables(spark, documents):
    none, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame(documents[:5], "doc_id long, text string")
    asked = some.toDF("item_id", "text")
    for rows, queries in ((none, asked), (some, asked.limit(0)), (spark.createDataFrame([(1, None)], "doc_id long, text string"), asked)):
        assert best_documents(rows, queries, RunFolder(spark, "search")).count() == 0


def test_reading_stops_before_the_ends_of_the_lists():
    rows, shares = np.arange(100_000), np.arange(100_000, 0, -1)

    class Watched(np.ndarray):
        largest = 0

        def __getitem__(self, at):
            if isinstance(at, np.ndarray):
                Watched.largest = max(Watched.largest, int(at.max(initial=0)))
            return np.asarray(super().__getitem__(at))

    found, scores = read_lists(rows.view(Watched), shares, np.array([0, 100_000]), np.array([0]), np.array([2]), 100_000, 3, np.empty(0, np.int64))
    assert list(zip(found, scores)) == [(0, 200_000), (1, 199_998), (2, 199_996)]
    assert Watched.largest < 1000
