"""Packing of documents into training sequences of a fixed length: harmonic packing with cuts.

A piece of length l belongs to class j if j such pieces fill a sequence: capacity/(j+1) < l <=
capacity/j. Every sequence of class j takes exactly j pieces, so each task packs the rows it has at
hand on its own: no shuffle, no search for room, and memory for one open sequence a class.

Plain harmonic packing wastes what a piece lacks to capacity/j. Documents may be cut here, so a
document first fills whole sequences; its rest goes uncut into its class if it lacks no more than
``SLACK`` of a slot, and otherwise gives a piece of just the next smaller slot's length and goes on
with what remains. Pieces too short for ``CLASSES``, and a task's unfinished sequences at its end,
follow each other without gaps; the last of these sequences is cut into powers of two.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnyard.llm.token_ids import encoded_texts

CLASSES = 32
SLACK = 0.015

_PACKED = "id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


class _Packer:
    """The open sequences of one task, and the packed pieces that were not handed on yet."""

    def __init__(self, capacity: int, first_sequence: int):
        self.capacity, self.sequence = capacity, first_sequence
        self.open: dict[int, list[tuple]] = {}
        self.rest: list[tuple] = []
        self.rest_length = 0
        self.done: list[tuple] = []

    def add(self, key: int | None, ids: np.ndarray) -> None:
        """Cut a document into pieces (key, its length, start, ids) and place them."""
        total, start = len(ids), 0
        while start < total:
            left = total - start
            slots = max(1, self.capacity // left)
            if left > self.capacity or self.capacity // slots - left > SLACK * (self.capacity // slots):
                slots += left <= self.capacity
                length = self.capacity // slots
            else:
                length = left
            if slots > CLASSES:
                length = left
                self._append((key, total, start, ids[start:]))
            else:
                members = self.open.setdefault(slots, [])
                members.append((key, total, start, ids[start : start + length]))
                if len(members) == slots:
                    self._close(self.open.pop(slots))
            start += length

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for key, total, start, ids in pieces:
            self.done.append((key, start, len(ids), ids.tobytes(), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def _append(self, piece: tuple) -> None:
        self.rest.append(piece)
        self.rest_length += len(piece[3])
        while self.rest_length >= self.capacity:
            self._close(self._take(self.capacity))

    def _take(self, length: int) -> list[tuple]:
        """The first ``length`` ids of the gapless rest."""
        taken = []
        self.rest_length -= length
        while length:
            key, total, start, ids = self.rest.pop(0)
            if len(ids) > length:
                self.rest.insert(0, (key, total, start + length, ids[length:]))
            taken.append((key, total, start, ids[:length]))
            length -= len(taken[-1][3])
        return taken

    def finish(self) -> None:
        for slots in sorted(self.open):
            for piece in self.open[slots]:
                self._append(piece)
        while self.rest_length:
            self._close(self._take(1 << (self.rest_length.bit_length() - 1)))


def _pack(tokenizer: str, end_id: int, capacity: int):
    types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    names = [f.split()[0] for f in _PACKED.split(", ")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = _Packer(capacity, TaskContext.get().partitionId() << 40)

        def packed() -> pa.RecordBatch:
            columns = list(zip(*packer.done)) or [()] * len(types)
            packer.done = []
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        for batch in batches:
            for key, ids in zip(batch.column("id").to_pylist(), encoded_texts(batch.column("text"), tokenizer, end_id)):
                packer.add(key, ids)
                if len(packer.done) >= 4096:
                    yield packed()
        packer.finish()
        yield packed()

    return pack


def pack_documents(
    documents: DataFrame, tokenizer: str, end_id: int, capacity: int = 1024, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Encode every text, with ``end_id`` behind it, and pack all ids into sequences.

    ``capacity`` is a power of two. Returns one row per piece: (id, start, length, ids,
    doc_tokens, sequence_id, offset), with ``start`` the document's ids before the piece, ``ids`` as
    little-endian unsigned 32-bit integers and ``offset`` the piece's place in its sequence. Null and
    empty texts are packed as the end id alone; repeated and null document ids are packed like any
    others. An empty table gives no rows. Which pieces share a sequence follows the input's splits.
    """
    source = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    return source.mapInArrow(_pack(tokenizer, end_id, capacity), _PACKED)
