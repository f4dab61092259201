"""Byte-level BPE by tree reduction: encode halves, then join neighbours at their boundary.

A text is halved until its parts are short. Each part is encoded by the library, and two
neighbours are joined by encoding a window over their boundary anew. The window grows to both
sides until a visible character is followed by white space there, in the worst case over both
parts. The split pattern never matches across such a place, neither in the parts nor in the
whole, so no token outside the window can change: the joined ids are those of the whole text.
Decoding joins the tokens' bytes up the same kind of tree.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The split pattern of the rank files: contractions, words, numbers, signs and white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

LEAF_CHARACTERS = 4096
LEAF_TOKENS = 1 << 16

_codecs: dict[tuple[str, str], "TreeCodec"] = {}


def codec_for(ranks_path: str, pattern: str) -> "TreeCodec":
    """The worker's codec for a rank file, loaded once."""
    if (ranks_path, pattern) not in _codecs:
        _codecs[ranks_path, pattern] = TreeCodec(ranks_path, pattern)
    return _codecs[ranks_path, pattern]


def _safe(text: str, at: int) -> bool:
    """Whether an ASCII letter or sign stands before ``at`` and an ASCII white space at it."""
    return " " < text[at - 1] < "\x7f" and text[at] in " \t\n\v\f\r"


class TreeCodec:
    """Encodes and decodes by a file of base64 tokens and their ranks."""

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        import tiktoken

        with open(ranks_path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.library = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.tokens = {rank: token for token, rank in ranks.items()}

    def encode(self, text: str, leaf: int = LEAF_CHARACTERS) -> list[int]:
        """The ids of a whole text."""
        if len(text) <= leaf:
            return self.library.encode_ordinary(text)
        middle = len(text) // 2
        return self._join(text, middle, self.encode(text[:middle], leaf), self.encode(text[middle:], leaf))

    def _join(self, text: str, middle: int, left: list[int], right: list[int]) -> list[int]:
        """Join the ids of text[:middle] and text[middle:]."""
        begin = end = middle
        # A place counts only where both characters around it lie in the same part.
        while begin > 0 and not (begin < middle and _safe(text, begin)):
            begin -= 1
        while end < len(text) and not (end > middle and _safe(text, end)):
            end += 1
        return [
            *left[: len(left) - self._covering(reversed(left), text[begin:middle])],
            *self.library.encode_ordinary(text[begin:end]),
            *right[self._covering(right, text[middle:end]) :],
        ]

    def _covering(self, ids, text: str) -> int:
        """How many of the ids, from the first on, make up the text."""
        left, count = len(text.encode("utf-8")), 0
        for i in ids:
            if left <= 0:
                break
            left -= len(self.tokens[i])
            count += 1
        return count

    def decode(self, ids: list[int]) -> bytes:
        """The bytes of a list of ids."""
        if len(ids) <= LEAF_TOKENS:
            return b"".join(map(self.tokens.__getitem__, ids))
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def encode_texts(documents: DataFrame, ranks_path: str, text_column: str = "text", ids_column: str = "ids", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the ids of every whole text as array<int>. A null or empty text has no ids.

    All columns are kept; one named like ``ids_column`` is replaced.
    """

    @F.arrow_udf("array<int>")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(ranks_path, pattern)
        for column in texts:
            # As arrays at once: lists of numbers take nine times the memory.
            lists = [np.array(codec.encode(text.as_py() or ""), dtype=np.int32) for text in column]
            edges = np.concatenate((np.zeros(1, np.int32), np.cumsum([len(ids) for ids in lists], dtype=np.int32)))
            flat = np.concatenate(lists) if lists else np.empty(0, np.int32)
            yield pa.ListArray.from_arrays(pa.array(edges), pa.array(flat))

    return documents.withColumn(ids_column, encode(F.col(text_column)))


def decode_ids(documents: DataFrame, ranks_path: str, ids_column: str = "ids", bytes_column: str = "decoded", pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Add the bytes that the ids stand for. Null or empty ids give empty bytes; unknown ids raise.

    All columns are kept; one named like ``bytes_column`` is replaced.
    """

    @F.arrow_udf("binary")
    def decode(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = codec_for(ranks_path, pattern)
        for column in lists:
            yield pa.array([codec.decode(ids.values.to_pylist()) if ids.is_valid else b"" for ids in column], pa.binary())

    return documents.withColumn(bytes_column, decode(F.col(ids_column)))
