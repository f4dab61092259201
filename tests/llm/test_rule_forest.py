"""Quality rules against counts taken word by word, and on documents held out from calibration."""

from __future__ import annotations

import random
import re
from collections import Counter

from churnyard.llm.rule_forest import COUNTS, apply_quality_rules
from churnyard.llm.storage import RunFolder

DOCUMENTS = "doc_id long, text string, kept string, n_words int"


def counts(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    seen, repeated_lines = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated_lines += line in seen
            seen.add(line)
    groups = Counter(zip(words, words[1:], words[2:]))
    covered = {i + j for i in range(len(words) - 2) if groups[tuple(words[i : i + 3])] > 1 for j in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeated_lines, len(covered)


def sentence(draw: random.Random, words: int, end: str = "") -> str:
    return " ".join("".join(draw.choice("abcdeéfghinorst") for _ in range(draw.randint(2, 9))) + end for _ in range(words))


def test_counts_equal_those_taken_word_by_word(spark):
    draw = random.Random(4)
    pieces = ["a", "b", "c", "é", "日本", "#", "|", " ", " ", " ", "\n", "\n", "\r\n", "\t", "\u0085", " ", "a b c", "\x00"]
    texts = ["".join(draw.choice(pieces) for _ in range(draw.randint(0, 80))) for _ in range(600)]
    texts += [None, "", "\n", " \n \n", "a", "a\na", "a\na\n", "\na", "a a a", "a a a a", "a b\n" * 200_000, "x" * 3_000_000]
    table = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], DOCUMENTS).repartition(3)
    found = apply_quality_rules(table, spark.createDataFrame([], "a long, b int"), RunFolder(spark, "rules")).collect()
    assert len(found) == len(texts)
    for row in found:
        wanted = counts(texts[row.id])
        assert tuple(row[c] for c in COUNTS) == wanted, texts[row.id]
        failed = wanted[0] < 50 or 100 * wanted[4] > 50 * wanted[0]
        assert (row.base_failed, row.kept) == (failed, not failed)


def test_forest_parts_documents_it_has_no_label_of(spark):
    draw = random.Random(5)
    rows, labels = [], []
    for i in range(1200):
        bad = i % 6 == 0
        words = draw.randint(60, 400)
        text = sentence(draw, words // 2) + "\n" + sentence(draw, words // 2, draw.choice(["###", "&&&"]) if bad else "")
        rows.append((i, text, "", 1))
        if i % 4:
            labels.append((i, int(not bad)))
    labels += [(1, None), (None, 1), (2, 5), (10**9, 0)]
    found = apply_quality_rules(spark.createDataFrame(rows, DOCUMENTS), spark.createDataFrame(labels, "a long, b int"), RunFolder(spark, "rules")).collect()
    held_out = [(r.id % 6 != 0, r.kept) for r in found if r.id % 4 == 0]
    assert len(found) == 1200 and sum(a == b for a, b in held_out) / len(held_out) > 0.99


def test_empty_table_and_repeated_ids(spark):
    labels = spark.createDataFrame([(1, 1), (1, 1), (2, 0)], "a long, b int")
    assert apply_quality_rules(spark.createDataFrame([], DOCUMENTS), labels, RunFolder(spark, "rules")).count() == 0
    draw = random.Random(6)
    good, bad = sentence(draw, 80), sentence(draw, 80, "***")
    rows = [(1, good, "", 1), (1, good, "", 1), (1, "short", "", 1), (2, bad, "", 1), (None, good, "", 1)]
    found = apply_quality_rules(spark.createDataFrame(rows, DOCUMENTS), labels, RunFolder(spark, "rules")).collect()
    assert sorted((r.id or 0, r.kept) for r in found) == [(0, True), (1, False), (1, True), (1, True), (2, False)]
