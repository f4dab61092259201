"""Training-data operators against brute force, round trips and held-out labels, on made-up rows."""

from __future__ import annotations

import base64
import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnyard.llm import licenses, perfect_hash
from churnyard.llm.bpe_tree import TreeCodec, decode_ids, encode_texts
from churnyard.llm.components import _with_least, connected_components
from churnyard.llm.embedding_dups import link_embeddings
from churnyard.llm.jaccard_join import jaccard_components, jaccard_links
from churnyard.llm.license_signatures import SIGNATURES, TITLES
from churnyard.llm.licenses import scan_licenses
from churnyard.llm.packing import pack_documents
from churnyard.llm.quality import score_quality
from churnyard.llm.queries import LICENSE_PHRASES
from churnyard.llm.storage import RunFolder
from churnyard.llm.token_store import read_token_store, write_token_store
from churnyard.llm.toxicity import score_toxicity
from churnyard.llm.vector_search import top_k
from churnyard.llm.warc import read_warc, write_warc

# Texts made up for the tests: nulls, blanks, repeats, odd characters, and one without white space.
ODD = [None, "", "  \n", "one", "One  two", "it's  　 \x85 한국어\U0001f600 <|endoftext|> don't", "x" * 9000, "a b c d e f g", "a b c d e f g"]


def _texts(spark, texts):
    # Extra columns whose names the operators use themselves must do no harm.
    rows = [(n, t, n, "other") for n, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, id long, size string")


def _tokenizer(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_jaccard_components_match_brute_force(spark):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(300)]
    base = [[rng.choice(words) for _ in range(rng.choice((6, 30, 200)))] for _ in range(25)]
    texts = list(ODD)
    for text in base * 5:
        text = list(text)
        for _ in range(rng.randint(0, 3)):
            text[rng.randrange(len(text))] = rng.choice(words)
        texts.append(" ".join(text))
    sets = []
    for text in texts:
        w = (text or "").encode().lower().split()
        sets.append({tuple(w[i : i + 5]) for i in range(len(w) - 4)} or ({tuple(w)} if w else set()))
    component = list(range(len(sets)))
    for _ in component:
        for a in range(len(sets)):
            for b in range(a):
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]):
                    component[a] = component[b] = min(component[a], component[b])
        if component == [component[c] for c in component]:
            break
    got = {r.id: (r.size, r.component) for r in jaccard_components(_texts(spark, texts), RunFolder(spark, "t")).collect()}
    assert got == {n: (len(s), component[n]) for n, s in enumerate(sets)}


def test_warc_round_trip(spark):
    pages = [(1, "http://a/é x\n", "same"), (2, None, "same"), (3, "http://b", None), (4, "http://c", ""), (5, "http://d", "p" * 100_000)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string")
    got = {r.id: r for r in read_warc(write_warc(df, RunFolder(spark, "t"))).collect()}
    for page, _, html in pages:
        raw = (html or "").encode()
        assert (got[page].payload_bytes, got[page].payload_digest) == (len(raw), base64.b32encode(hashlib.sha1(raw).digest()).decode())
    assert [(got[n].record_type, got[n].refers_to) for n in range(1, 6)] == [
        ("response", None), ("revisit", 1), ("response", None), ("revisit", 3), ("response", None)
    ]
    assert bytes(got[5].payload) == b"p" * 100_000


def test_license_phrases_match_brute_force(spark):
    """Texts are made up of phrases, parts of phrases and odd separators; each word window is compared."""
    phrases = LICENSE_PHRASES
    random = np.random.default_rng(8)
    words = sorted({word for phrase in phrases for word in phrase.split()}) + ["of", "b\u00fcro", "\u0130", "nc\u00a0", "2\u0085", "\u212a"]
    between = [" ", " ", "-", "\n", " / ", "\t(", ".", "\x00"]
    texts = [*ODD, "cc by nc cc by nc by nc", "xcc by nc", "CC BY NC" * 3]
    for _ in range(400):
        parts = [str(random.choice([*phrases] if random.random() < 0.3 else words)) for _ in range(random.integers(1, 30))]
        parts = [part.upper() if random.random() < 0.2 else part.replace(" ", str(random.choice(between))) for part in parts]
        texts.append("".join(part + str(random.choice(between)) for part in parts))
    texts.append(" by ".join(texts[-200:]) * 40)
    wanted = {}
    for number, text in enumerate(texts):
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(found)) if found[i : i + len(phrase.split())] == phrase.split()]
        starts = [i for i, _ in places]
        wanted[number] = (len(found), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places})))
    rows = scan_licenses(_texts(spark, texts), phrases).collect()
    assert {r.id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in rows} == wanted
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1 for r in rows)


def test_license_places_and_suppression(spark):
    texts = [*ODD, "Released under the MIT License; under  the mit-license!", "Licensed under the GPL version 3. Under the GPL version 3"]
    rows = {r.id: r for r in scan_licenses(_texts(spark, texts), {"under the mit license": "mit"}).collect()}
    assert len(rows) == len(texts) and rows[0].n_words == 0 and rows[0].labels == ""
    hit = rows[len(ODD)]
    assert (hit.n_words, hit.n_base, hit.first_word, hit.last_word, hit.base_labels, hit.labels) == (9, 2, 1, 5, "mit", "mit")
    assert rows[len(ODD) + 1].labels == "gpl-3" and rows[len(ODD) + 1].score == 1.0


def test_jaccard_links_match_brute_force(spark):
    rng = random.Random(4)
    base = [[f"w{rng.randrange(300)}" for _ in range(length)] for length in (6, 30, 60, 200) * 3]
    texts = list(ODD)
    for text in base * 5:
        text = list(text)
        for _ in range(rng.randint(0, 2)):
            text[rng.randrange(len(text))] = "other"
        texts.append(" ".join(text))
    sets = {}
    for n, text in enumerate(texts):
        w = (text or "").encode().lower().split()
        if w:
            sets[n] = {tuple(w[i : i + 5]) for i in range(len(w) - 4)} or {tuple(w)}
    members, links = jaccard_links(_texts(spark, texts), RunFolder(spark, "t"))
    first = {a: min(b for b in sets if sets[b] == sets[a]) for a in sets}
    assert {r.id: r.representative for r in members.collect()} == first
    heads = sorted(set(first.values()))
    true = [(a, b) for a in heads for b in heads if a < b and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert sorted(map(tuple, links.collect())) == true and len(true) > 20


def _labels(spark, texts):
    """The labels and the score of each text."""
    found = {r.id: (r.labels, r.score) for r in scan_licenses(_texts(spark, texts), {}).collect()}
    return [found[n] for n in range(len(texts))]


def test_bare_notices_are_license_mentions(spark):
    # Notices made up for the test.
    texts = ["(c) 2020 Acme. All rights reserved.", "Released into the public domain.", "A public domain work", "It is not in the public domain."]
    assert _labels(spark, texts) == [("proprietary", 0.5), ("public-domain", 0.9), ("public-domain", 0.5), ("", 0.0)]


def test_licenses_are_found_without_versions_spelled_out_and_by_their_own_text(spark):
    # Texts around the license wordings are made up for the test.
    expected = {
        "Licensed under the GNU GPL.": "gpl",
        "licensed under the LGPL": "lgpl",
        "Licensed under the Expat license": "mit",
        "Distributed under the BSD license": "bsd",
        "Licensed under the 3-clause BSD license": "bsd-3",
        "under the Apache Licence": "apache",
        "Licensed under the Apache License, Version 2.0": "apache-2",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "cc-by",
        "Creative Commons Attribution-NonCommercial-ShareAlike 3.0": "cc-by-nc-sa",
        "https://creativecommons.org/licenses/by-sa/4.0/": "cc-by-sa",
        "GNU LESSER GENERAL PUBLIC LICENSE Version 2.1, February 1999": "lgpl-2.1",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
        "Permission is hereby granted, free of charge": "mit",
        "redistribute it and/or modify it under the terms of the GNU General Public License as published by"
        " the Free Software Foundation; either version 3 of the License": "gpl-3",
        "This is free and unencumbered software released into the public domain.": "unlicense",
        "Redistribution and use in source and binary forms, with or without\n * modification, are permitted": "bsd",
        "The software runs under Linux and needs no permission.": "",
    }
    assert dict(zip(expected, [labels for labels, _ in _labels(spark, list(expected))])) == expected


def _spellings(wording):
    """Every text that a rule's wording matches, with one character for each character class."""
    wording = re.sub(r"\(\?<!.*?\)", "", wording)
    part = re.search(r"(?:\(\?:([^()]*)\)|(\[[^\]]*\]|[^()?]))(\?)|\(\?:([^()]*)\)", wording)
    if part is None:
        return {re.sub(r"\[(.)[^\]]*\]", r"\1", wording)} | {re.sub(r"\[[^\]]*(.)\]", r"\1", wording)}
    inner = part[1] if part[1] is not None else part[2] if part[2] is not None else part[4]
    options = [*inner.split("|"), *([""] if part[3] else [])]
    return set().union(*(_spellings(wording[: part.start()] + option + wording[part.end() :]) for option in options))


def test_license_keywords_occur_in_all_that_their_rules_match():
    rules = [name[1:] for name in (*licenses.NAMES, *TITLES)] + [(s[1], s[4]) for s in SIGNATURES]
    lost = [(k, text) for k, wording in rules for text in _spellings(wording.replace("license", "licen[cs]e")) if k not in text]
    assert lost == []
    alone = [title for _, _, title in TITLES] + [s[4] for s in SIGNATURES] + [m[2].replace("{name}", "x") for m in licenses.MENTIONS]
    texts = [f" {text} " for wording in alone for text in _spellings(wording.replace("license", "licen[cs]e"))]
    assert [text for text in texts if not any(k in text for k in licenses.KEYWORDS)] == []


def test_components_of_stars_chains_and_cliques(spark):
    """Groups of every shape get their smallest vertex; ids are shuffled so that it lies anywhere."""
    ids = np.random.default_rng(5).permutation(900).tolist()
    star = [(ids[0], v) for v in ids[1:400]]
    chain = list(zip(ids[400:470], ids[401:471]))
    clique = [(a, b) for a in ids[480:500] for b in ids[480:500]]
    edges = spark.createDataFrame([*star, *chain, *clique, *star[:9], (None, 3), (ids[600], ids[600])], "a long, b long")
    got = {r.id: r.component for r in connected_components(edges, RunFolder(spark, "t")).collect()}
    assert got == {v: min(group) for group in (ids[:400], ids[400:471], ids[480:500]) for v in group}


def test_the_edges_of_one_vertex_are_dealt_over_many_keys(spark):
    edges = spark.range(1, 20001).selectExpr("0L as a", "id as b")
    rows = _with_least(edges)
    assert rows.where("m = 1").count() == 20000
    assert rows.groupBy("a", "part").count().agg({"count": "max"}).first()[0] < 1000


def test_embedding_links_match_brute_force(spark):
    rng = np.random.default_rng(5)
    x = rng.standard_normal((600, 16))
    x[300:] = x[:300] + rng.standard_normal((300, 16)) * 0.25
    x[10] = x[11]
    rows = [(n, v.tolist()) for n, v in enumerate(x)] + [(600, None), (601, []), (602, [0.0] * 16), (603, [float("nan")] * 16), (604, [None] * 16)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {r.id: r for r in link_embeddings(df, RunFolder(spark, "t")).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    true = ((unit @ unit.T) >= 0.9).sum(axis=1) - 1
    found = np.array([got[n].n_links for n in range(600)])
    assert (found <= true).all() and found.sum() >= 0.97 * true.sum()
    assert all(got[n].n_links == 0 and got[n].component == n for n in range(600, 605))


def test_token_store_and_packing_keep_all_ids(spark):
    from tokenizers import Tokenizer

    path = _tokenizer("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    ids = [library.encode(t or "", add_special_tokens=False).ids for t in ODD]
    stored = {r.key: r for r in read_token_store(write_token_store(_texts(spark, ODD), RunFolder(spark, "t"), path, 2)).collect()}
    start = 0
    for n, own in enumerate(ids):
        assert stored[n].start == start and np.frombuffer(stored[n].ids, "<u4").tolist() == [*own, 2]
        start += len(own) + 1
    pieces = pack_documents(_texts(spark, ODD), path, 0, capacity=64).collect()
    for n, own in enumerate(ids):
        joined = b"".join(bytes(p.ids) for p in sorted((p for p in pieces if p.id == n), key=lambda p: p.start))
        assert np.frombuffer(joined, "<u4").tolist() == [*own, 0]
    for sequence in {p.sequence_id for p in pieces}:
        at = 0
        for p in sorted((p for p in pieces if p.sequence_id == sequence), key=lambda p: p.offset):
            assert p.offset == at
            at += p.length
        assert at <= 64


def test_bpe_tree_equals_the_library(spark):
    path = _tokenizer("byte_bpe_multi_50k.tiktoken")
    codec, rng = TreeCodec(path), random.Random(1)
    for _ in range(500):
        text = "".join(rng.choice(["a", "the", "'ll", " ", "  ", "\n", " ", "é", "日本", "1", "!", "'"]) for _ in range(60))
        assert codec.encode(text, leaf=5) == codec.library.encode_ordinary(text)
    rows = decode_ids(encode_texts(_texts(spark, ODD), path), path).collect()
    assert all(bytes(r.decoded).decode() == (r.text or "") for r in rows)


def test_classifiers_learn_and_take_odd_rows(spark):
    rng = random.Random(2)
    words = ["tree", "house", "river", "and", "the", "stone", "walks", "sees"]
    good = [" ".join(rng.choice(words) for _ in range(60)) + "." for _ in range(80)]
    bad = [("BUY!! NOW!! " * 30) for _ in range(40)]
    rude = [t.replace("stone", "idiot").replace("river", "scum") for t in good[:40]]  # insults made up for the test
    texts = [*good, *bad, *rude, *ODD]
    documents = _texts(spark, texts)
    quality = spark.createDataFrame([(n, int(n < 80)) for n in range(0, 120, 2)], "a long, b int")
    score = {r.id: r.score for r in score_quality(documents, quality, RunFolder(spark, "t")).collect()}
    assert len(score) == len(texts) and min(score[n] for n in range(80)) > 0.7 > max(score[n] for n in range(80, 120))
    toxic = spark.createDataFrame([(n, int(n >= 120)) for n in range(0, 160, 2)], "a long, b int")
    score = {r.id: r.score for r in score_toxicity(documents, toxic, RunFolder(spark, "t")).collect()}
    assert len(score) == len(texts) and max(score[n] for n in range(120)) < 0.5 < min(score[n] for n in range(120, 160))


def test_top_k_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-2, 3, (300, 12)) / 64
    df = spark.createDataFrame([(n, v.tolist()) for n, v in enumerate(x)] + [(300, None), (320, [float("inf")] * 12)], "vec_id long, embedding array<double>")
    got = top_k(df.where("vec_id % 20 = 0"), df, k=7).orderBy("query_id", "rank").collect()
    whole = np.floor(64 * x).astype(int)
    expected = []
    for q in range(0, 300, 20):
        ranked = sorted((-int(whole[q] @ whole[v]), v) for v in range(300) if v != q)[:7]
        expected += [(q, r + 1, v, -s) for r, (s, v) in enumerate(ranked)]
    assert [tuple(r) for r in got] == expected


def test_perfect_hash_numbers_each_key_once():
    keys = np.unique(np.random.default_rng(0).integers(-(1 << 62), 1 << 62, 5000))
    assert sorted(perfect_hash.numbers(perfect_hash.build(keys), keys)) == list(range(len(keys)))


@pytest.mark.parametrize("name", ["jaccard", "embeddings", "store", "pack", "quality", "toxic", "warc", "licenses", "search"])
def test_empty_tables_give_empty_results(spark, name):
    texts, folder = _texts(spark, ["a"]).where("doc_id < 0"), RunFolder(spark, "t")
    labels = spark.createDataFrame([], "a long, b int")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<double>")
    path = _tokenizer("byte_bpe_50k.json")
    result = {
        "jaccard": lambda: jaccard_components(texts, folder),
        "embeddings": lambda: link_embeddings(vectors, folder),
        "store": lambda: read_token_store(write_token_store(texts, folder, path, 2)),
        "pack": lambda: pack_documents(texts, path, 0),
        "quality": lambda: score_quality(texts, labels, folder),
        "toxic": lambda: score_toxicity(texts, labels, folder),
        "warc": lambda: read_warc(write_warc(texts.select("doc_id", "text", F.lit("u").alias("u")), folder, "doc_id", "u", "text")),
        "licenses": lambda: scan_licenses(texts, {}),
        "search": lambda: top_k(vectors, vectors, 3),
    }[name]()
    assert result.count() == 0
