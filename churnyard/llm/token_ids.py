"""Token ids of whole text columns by a ``tokenizer.json`` file of the tokenizers library.

Texts repeat their words a lot, so each distinct piece is encoded once per worker and its ids are
then copied with numpy. A piece is what byte-level tokenizers encode by itself: a run of letters,
digits or other signs with at most one space before it, or white space. Words with characters
whose kind is not plain from their bytes, and those with apostrophes, are one piece to us, which
the library splits itself.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from churnyard.llm.textbytes import SPACE, TextSlice, hash_spans, text_slices

# A worker forgets its pieces beyond this many and starts anew, which bounds its memory.
MAX_PIECES = 300_000

# Kinds of bytes: 0 white space, 1 letter, 2 digit, 3 other sign, 4 not plain.
_KIND = np.full(256, 4, dtype=np.uint8)
_KIND[:128] = 3
_KIND[SPACE] = 0
_KIND[65:91] = _KIND[97:123] = 1
_KIND[48:58] = 2
_KIND[ord("'")] = 4

# Byte-level vocabularies write each byte as one visible character: printable ones as themselves,
# the others, in order, as the characters from U+0100 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_SIGNS = np.arange(256, dtype="<u4")
_SIGNS[np.setdiff1d(np.arange(256), _PRINTABLE)] = np.arange(256, 512 - len(_PRINTABLE))

_encoders: dict[str, "WordEncoder"] = {}


def encoder_for(path: str) -> "WordEncoder":
    """The worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _word_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where white space follows a character that is surely visible, and where texts start.

    Surely visible are ASCII signs and the two-byte characters from U+00C0 on.
    """
    visible = np.zeros(len(data) + 1, dtype=bool)
    visible[1:] = (data > 32) & (data < 127)
    visible[2:] |= (data[1:] >= 0x80) & (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    cut = SPACE[data] & visible[:-1]
    cut[offsets[offsets < len(data)]] = True
    return np.flatnonzero(cut)


def _piece_starts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces start, and for each whether the library has to split it further."""
    kind = _KIND[data]
    # Latin-1 letters: C3 and a second byte, but for the signs of multiplication and division.
    latin = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7))
    kind[latin] = kind[latin + 1] = 1
    words = _word_starts(data, offsets)
    rough = np.maximum.reduceat(kind, words) == 4
    start = np.ones(len(data), dtype=bool)
    start[1:] = kind[1:] != kind[:-1]
    text_start = np.zeros(len(data) + 1, dtype=bool)
    text_start[offsets] = True
    # Of white space before a sign, the last character is apart, and a space goes with the sign.
    before = np.flatnonzero((kind[:-1] == 0) & (kind[1:] != 0) & ~text_start[1:-1])
    start[before] = True
    start[before[data[before] == 32] + 1] = False
    start[words] = True
    if rough.any():
        start &= ~np.repeat(rough, np.diff(np.append(words, len(data))))
        start[words] = True
    starts = np.flatnonzero(start)
    return starts, rough[np.searchsorted(words, starts, side="right") - 1]


class WordEncoder:
    """Encodes texts with a byte-level tokenizer file; strings of special tokens are ordinary text."""

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self._forget()

    def _forget(self) -> None:
        self.known = np.empty(0, dtype=np.uint64)
        self.where = np.empty(0, dtype=np.int64)
        self.count = np.empty(0, dtype=np.int64)
        self.ids = np.empty(1 << 16, dtype=np.uint32)
        self.used = 0

    def _learn(self, data: np.ndarray, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray, rough: np.ndarray) -> None:
        raw, signs = data.tobytes(), _SIGNS[data].tobytes().decode("utf-32-le")
        tokenize, encode = self.tokenizer.model.tokenize, self.tokenizer.encode
        ids: list[int] = []
        counts = np.empty(len(hashes), dtype=np.int64)
        for n, (s, e, split) in enumerate(zip(starts.tolist(), ends.tolist(), rough.tolist())):
            if split:
                found = encode(raw[s:e].decode("utf-8"), add_special_tokens=False).ids
            else:
                found = [t.id for t in tokenize(signs[s:e])]
            ids += found
            counts[n] = len(found)
        self._store(hashes, ids, counts)

    def _store(self, hashes: np.ndarray, ids: list[int], counts: np.ndarray) -> None:
        if self.used + len(ids) > len(self.ids):
            self.ids = np.concatenate((self.ids[: self.used], np.empty(self.used + 2 * len(ids), dtype=np.uint32)))
        self.ids[self.used : self.used + len(ids)] = ids
        places = np.searchsorted(self.known, hashes)
        self.known = np.insert(self.known, places, hashes)
        self.where = np.insert(self.where, places, self.used + np.cumsum(counts) - counts)
        self.count = np.insert(self.count, places, counts)
        self.used += len(ids)

    def encode(self, part: TextSlice) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts of a slice in one array, and where each text's ids start and end."""
        if not len(part.data):
            return np.empty(0, np.uint32), np.zeros(len(part.offsets), np.int64)
        starts, rough = _piece_starts(part.data, part.offsets)
        ends = np.append(starts[1:], len(part.data))
        codes = hash_spans(part.data, starts, ends) ^ rough.astype(np.uint64)
        hashes, first, piece = np.unique(codes, return_index=True, return_inverse=True)
        if len(self.known) + len(hashes) > MAX_PIECES:
            self._forget()
        places = np.searchsorted(self.known, hashes)
        new = places == len(self.known)
        new[~new] = self.known[places[~new]] != hashes[~new]
        if new.any():
            at = first[new]
            self._learn(part.data, hashes[new], starts[at], ends[at], rough[at])
            places = np.searchsorted(self.known, hashes)
        begins, counts = self.where[places][piece], self.count[places][piece]
        total = np.concatenate((np.zeros(1, np.int64), np.cumsum(counts)))
        gather = np.arange(total[-1]) + np.repeat(begins - total[:-1], counts)
        return self.ids[gather], total[np.searchsorted(starts, part.offsets)]


def encoded_texts(column: pa.Array, path: str, end_id: int) -> Iterator[np.ndarray]:
    """Each text's ids with ``end_id`` behind them, as little-endian unsigned 32-bit integers."""
    encoder = encoder_for(path)
    for part in text_slices(column):
        ids, edges = encoder.encode(part)
        closed = np.insert(ids, edges[1:], end_id).astype("<u4", copy=False)
        edges = edges + np.arange(len(edges))
        for begin, end in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield closed[begin:end]
