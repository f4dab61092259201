"""Toxicity by weak supervision: many weak voters, a model of how far to trust them, a classifier.

1. *Voters.* Word lists of abuse in four languages, a pattern (abuse next to "you"), and word
   lists mined from labelled rows: whole words and word beginnings that toxic texts hold far more
   often than others. Each voter says toxic, clean or nothing for a text. The given label is one
   more voter.
2. *Label model.* Without taking any voter for the truth, expectation maximisation estimates how
   often each voter says what about toxic and clean texts, and from that how likely each text is
   toxic. Voters that repeat each other beyond what the class explains share their weight.
3. *Classifier.* A logistic regression on the counts of the listed words and beginnings learns
   these probabilities, and scores any text by a sum over its words.

Only a bounded sample of labelled rows is used for learning (``max_rows``); all texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnyard.llm.storage import RunFolder
from churnyard.llm.textbytes import LOWER, TextSlice, hash_spans, text_slices, word_spans

# Abusive words by kind, in English, German, French and Spanish.
LEXICONS = {
    "stupidity": "idiot idiots idiotic moron morons stupid dumb imbecile clown dumm dummkopf trottel depp stupide "
    "imbécile crétin abruti estúpido tonto imbécil payaso",
    "contempt": "pathetic worthless loser losers useless disgusting erbärmlich wertlos versager minable pitoyable "
    "raté patético inútil perdedor despreciable",
    "filth": "trash garbage scum filth vermin abschaum dreck müll ordure déchet vermine basura escoria",
    "threat": "kill murder hang töten umbringen tuer crever matar muere",
}
_READER = "you your youre du dich dein tu toi ton tú ti eres"

# Word beginnings are counted by these numbers of bytes; 0 stands for the whole word.
BEGINNINGS = (0, 4, 5, 6, 7, 8)
MINED_TERMS = 200
MINED_VOTERS = 5
_TABLE_BITS = 22

_GAP = np.ones(256, dtype=bool)
_GAP[65:91] = _GAP[97:123] = _GAP[128:] = False


def _word_codes(words: str) -> np.ndarray:
    """Codes of whole words, as ``_terms`` gives them."""
    raw = [w.encode("utf-8") for w in words.split()]
    ends = np.cumsum([len(w) for w in raw])
    return hash_spans(np.frombuffer(b"".join(raw), np.uint8), ends - [len(w) for w in raw], ends)


def _terms(part: TextSlice) -> tuple[list[np.ndarray], np.ndarray]:
    """For each of ``BEGINNINGS`` a code per word (0 where the word is no longer), and each text's first word."""
    data = LOWER[part.data]
    starts, ends, first = word_spans(data, part.offsets, _GAP)
    found = []
    for length in BEGINNINGS:
        if length:
            codes = hash_spans(data, starts, np.minimum(ends, starts + length)) ^ np.uint64(length)
            codes[ends - starts <= length] = 0
        else:
            codes = hash_spans(data, starts, ends)
        found.append(codes)
    return found, first


class TermCounter:
    """Counts listed terms per text. Columns: the mined terms, the lexicons, and abuse next to "you"."""

    def __init__(self, mined: np.ndarray):
        lists = [_word_codes(words) for words in LEXICONS.values()]
        self.columns = len(mined) + len(lists) + 1
        self.mined = len(mined)
        codes = np.concatenate([mined, *lists])
        column = np.concatenate([np.arange(len(mined)), *[np.full(len(c), len(mined) + k) for k, c in enumerate(lists)]])
        order = np.lexsort((column, codes))
        self.codes, self.column = codes[order], column[order].astype(np.int64)
        self.reader = np.sort(_word_codes(_READER))
        # Most words are in no list; a small table of hash bits tells so at once.
        self.maybe = np.zeros(1 << _TABLE_BITS, dtype=bool)
        self.maybe[self.codes >> np.uint64(64 - _TABLE_BITS)] = True

    def count(self, part: TextSlice) -> np.ndarray:
        found, first = _terms(part)
        texts, columns = [], []
        for codes in found:
            at = np.flatnonzero(self.maybe[codes >> np.uint64(64 - _TABLE_BITS)])
            begin = np.searchsorted(self.codes, codes[at], side="left")
            end = np.searchsorted(self.codes, codes[at], side="right")
            for shift in range(int((end - begin).max(initial=0))):
                hit = begin + shift < end
                texts.append(np.searchsorted(first, at[hit], side="right") - 1)
                columns.append(self.column[begin[hit] + shift])
            if codes is found[0] and len(at):
                abusive = at[(end > begin)]
                near = np.zeros(len(codes), dtype=bool)
                for step in (1, 2, 3):
                    before = abusive[abusive >= step] - step
                    near[before[np.isin(codes[before], self.reader)] + step] = True
                aimed = np.flatnonzero(near)
                texts.append(np.searchsorted(first, aimed, side="right") - 1)
                columns.append(np.full(len(aimed), self.columns - 1))
        flat = np.concatenate(texts or [np.empty(0, np.int64)]) * self.columns + np.concatenate(columns or [np.empty(0, np.int64)])
        return np.bincount(flat, minlength=len(part) * self.columns).reshape(len(part), self.columns)


def _votes(counts: np.ndarray, mined: int) -> np.ndarray:
    """One column per voter: 1 toxic, 0 clean, -1 nothing. A single hit is no verdict for mined lists."""
    groups = [counts[:, mined + k] * 2 for k in range(counts.shape[1] - mined)]
    groups += [counts[:, k:mined:MINED_VOTERS].sum(axis=1) for k in range(min(MINED_VOTERS, mined))]
    hits = np.column_stack(groups)
    return np.where(hits >= 2, 1, np.where(hits == 0, 0, -1))


def label_model(votes: np.ndarray, prior: float, rounds: int = 50) -> np.ndarray:
    """The probability that each row is toxic, from the votes alone (1, 0, or -1 for no vote).

    Starts from the belief that voters are more often right than wrong. Estimates for each class how
    often a voter says toxic, clean or nothing, and weights voters by their correlations within the
    classes: two voters that always agree count as one.
    """
    said = np.stack([votes == 1, votes == 0, votes == -1], axis=2).astype(float)  # row, voter, answer
    belief = np.clip((said[:, :, 0] * 2 - said[:, :, 1] * 0.5).sum(axis=1), -4, 4)
    toxic = 1 / (1 + np.exp(-belief))
    for _ in range(rounds):
        shares = []
        for weight in (1 - toxic, toxic):
            shares.append((np.einsum("r,rva->va", weight, said) + 0.5) / (weight.sum() + 1.5))
        plain = [weight @ (votes == 1) / max(weight.sum(), 1e-9) for weight in (1 - toxic, toxic)]
        residual = (votes == 1) - np.outer(1 - toxic, plain[0]) - np.outer(toxic, plain[1])
        spread = np.sqrt((residual**2).mean(axis=0))
        alike = np.abs(residual.T @ residual) / len(votes) / np.maximum(np.outer(spread, spread), 1e-9)
        # No more than chance, or voters whose answers the class explains almost fully.
        alike[(alike < 0.1) | (np.minimum.outer(spread, spread) < 0.1)] = 0
        np.fill_diagonal(alike, 1)
        evidence = np.einsum("rva,va,v->r", said, np.log(shares[1]) - np.log(shares[0]), 1 / alike.sum(axis=1))
        before, toxic = toxic, 1 / (1 + np.exp(-np.clip(evidence + np.log(prior / (1 - prior)), -30, 30)))
        if np.abs(toxic - before).max() < 1e-6:
            break
    return toxic


@dataclass
class ToxicityModel:
    """The mined terms and the weights of all counted columns; the last weight is the constant."""

    mined: np.ndarray
    weights: np.ndarray

    def scorer(self):
        counter = TermCounter(self.mined)

        def score(part: TextSlice) -> np.ndarray:
            return 1 / (1 + np.exp(-np.clip(np.log1p(counter.count(part)) @ self.weights[:-1] + self.weights[-1], -500, 500)))

        return score


def _fit_logistic(x: np.ndarray, target: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Weights and constant of a logistic regression on probabilities, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.append(np.full(x.shape[1] - 1, penalty), 1e-3)
    weights = np.zeros(x.shape[1])
    for _ in range(25):
        now = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (target - now) - ridge * weights
        step = np.linalg.solve((x * (now * (1 - now))[:, None]).T @ x + np.diag(ridge), slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _term_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch and term: how many toxic and how many other texts hold it."""
    for batch in batches:
        row, label = 0, batch.column("label").to_numpy()
        terms, toxic = [], []
        for part in text_slices(batch.column("text")):
            found, first = _terms(part)
            for begin, end in zip(first[:-1].tolist(), first[1:].tolist()):
                own = np.unique(np.concatenate([codes[begin:end] for codes in found]))
                terms.append(own[own != 0])
                toxic.append(np.full(len(terms[-1]), label[row]))
                row += 1
        if terms:
            distinct, place = np.unique(np.concatenate(terms), return_inverse=True)
            total = np.bincount(place, minlength=len(distinct))
            hits = np.bincount(place, weights=np.concatenate(toxic), minlength=len(distinct)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(distinct.view(np.int64)), pa.array(hits), pa.array(total - hits)], names=["term", "toxic", "other"]
            )


def fit_toxicity(
    documents: DataFrame, labels: DataFrame, folder: RunFolder, id_column: str, text_column: str, max_rows: int
) -> ToxicityModel:
    """Learn from at most ``max_rows`` labelled rows, chosen by a hash of their id."""
    known = labels.toDF("id", "label").where("label in (0, 1)").select(F.col("id").cast("long"), F.col("label").cast("int"))
    chosen = F.broadcast(known.orderBy(F.xxhash64("id"), "id").limit(max_rows))  # at most max_rows pairs of numbers
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    sample = folder.keep(source.join(chosen, "id"))
    size = {row.label: row["count"] for row in sample.groupBy("label").count().collect()}
    toxic, other = size.get(1, 0), size.get(0, 0)
    terms = (
        sample.mapInArrow(_term_rows, "term long, toxic long, other long")
        .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other")).where("toxic >= 5")
    )
    gap = F.col("toxic") / max(toxic, 1) - F.col("other") / max(other, 1)
    surprise = gap / F.sqrt(F.col("toxic") + F.col("other") + 1)
    # A term must be at least ten times as frequent in toxic texts.
    telling = terms.where(F.col("toxic") / max(toxic, 1) >= 10 * F.col("other") / max(other, 1))
    best = telling.orderBy(surprise.desc(), "term").limit(MINED_TERMS).select("term").collect()
    mined = np.array([row.term for row in best], dtype=np.int64).view(np.uint64)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TermCounter(mined)
        for batch in batches:
            rows = [np.minimum(c, 255).astype(np.uint8).tobytes() for part in text_slices(batch.column("text")) for c in counter.count(part)]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(rows, pa.binary())], names=["label", "counts"])

    table = sample.mapInArrow(count, "label int, counts binary").toArrow()  # max_rows rows at most
    columns = len(mined) + len(LEXICONS) + 1
    if toxic == 0 or other == 0:
        # Nothing to learn from: any two listed words make a text toxic.
        return ToxicityModel(mined, np.append(np.full(columns, 2.5), -4.0))
    counts = np.frombuffer(b"".join(table["counts"].to_pylist()), np.uint8).reshape(-1, columns)
    given = table["label"].to_numpy()
    votes = np.column_stack((_votes(counts.astype(np.int64), len(mined)), given))
    belief = label_model(votes, prior=(toxic + 1) / (toxic + other + 2))
    return ToxicityModel(mined, _fit_logistic(np.log1p(counts), belief))


def score_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    folder: RunFolder,
    id_column: str = "doc_id",
    text_column: str = "text",
    max_rows: int = 20_000,
) -> DataFrame:
    """Score every document for toxicity.

    ``labels`` is (id, label: 1 toxic, 0 not); rows with null or other labels teach nothing. Returns
    (id, score), one row per document, score being the probability that it is toxic. Null texts
    score as empty ones. Without labels of both classes the built-in word lists alone decide. Other
    columns are ignored, and an empty table gives an empty result.
    """
    model = fit_toxicity(documents, labels, folder, id_column, text_column, max_rows)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = model.scorer()
        for batch in batches:
            scores = [scorer(part) for part in text_slices(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.concatenate(scores) if scores else np.empty(0))], names=["id", "score"]
            )

    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(score, "id long, score double")
