"""Pack token ids of documents into fixed-width matrices by best-fit decreasing.

Documents are encoded and closed by an end id. One longer than a row is cut into full rows
and a rest, without loss. Pieces are placed longest first, each into the row with the least
room that still fits; a segment tree over the free room of open rows finds it. Packing
works on blocks of a bounded number of ids inside each partition, so it needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from chronotrack.llm.tokens import encoder, vocabulary
from chronotrack.session import load_table

WIDTH = 2048
MATRIX_ROWS = 64
# Ids packed together; more fill rows better and take more memory.
BLOCK_IDS = 4_000_000


class RoomTree:
    """Open rows by free room; finds the smallest room of at least a given size."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.rows: list[list[int]] = [[] for _ in range(self.leaves)]
        self.used = bytearray(2 * self.leaves)

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        node = room + self.leaves
        while node and not self.used[node]:
            self.used[node] = 1
            node >>= 1

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, row) of a best fitting row."""
        node = size + self.leaves
        while not self.used[node]:
            while node & 1:  # a right child: go up until there is a sibling to the right
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.used[2 * node] else 2 * node + 1
        room = node - self.leaves
        row = self.rows[room].pop()
        if not self.rows[room]:
            self.used[node] = 0
            while node > 1 and not (self.used[node] or self.used[node ^ 1]):
                node >>= 1
                self.used[node] = 0
        return room, row


def best_fit_decreasing(sizes: list[int], width: int) -> list[list[int]]:
    """Rows of piece numbers; no row holds more than ``width``."""
    rows, tree = [], RoomTree(width)
    for piece in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        room, row = tree.take(sizes[piece]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        if room > sizes[piece]:
            tree.add(room - sizes[piece], row)
    return rows


_FIELDS = [("rows", pa.int32()), ("width", pa.int32()), ("token_ids", pa.binary()), ("cu_seqlens", pa.list_(pa.int32())),
           ("position_resets", pa.list_(pa.int32())), ("doc_ids", pa.list_(pa.int64())),
           ("doc_offsets", pa.list_(pa.int64()))]
SCHEMA = ("rows int, width int, token_ids binary, cu_seqlens array<int>, position_resets array<int>, "
          "doc_ids array<long>, doc_offsets array<long>")


def _matrices(docs: list[tuple], width: int, matrix_rows: int, dtype: np.dtype, pad: int) -> Iterator[pa.RecordBatch]:
    pieces = [(i, at, min(at + width, len(ids))) for i, (_, ids) in enumerate(docs) for at in range(0, len(ids), width)]
    rows = best_fit_decreasing([end - at for _, at, end in pieces], width)
    for first in range(0, len(rows), matrix_rows):
        part = rows[first:first + matrix_rows]
        matrix = np.full((len(part), width), pad, dtype)
        ends, resets, ids, offsets = [0], [], [], []
        for r, row in enumerate(part):
            column = 0
            for piece in row:
                doc, at, end = pieces[piece]
                matrix[r, column:column + end - at] = docs[doc][1][at:end]
                resets.append(r * width + column), ids.append(docs[doc][0]), offsets.append(at)
                column += end - at
                ends.append(r * width + column)
            if column < width:
                ends.append((r + 1) * width)
        values = (len(part), width, matrix.tobytes(), ends, resets, ids, offsets)
        yield pa.RecordBatch.from_arrays([pa.array([v], t) for v, (_, t) in zip(values, _FIELDS)], [n for n, _ in _FIELDS])


def pack_documents(docs: DataFrame, vocabulary_path: str, width: int = WIDTH, matrix_rows: int = MATRIX_ROWS,
                   block_ids: int = BLOCK_IDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of all documents as packed matrices, one per row.

    ``token_ids`` holds ``rows`` x ``width`` little-endian unsigned integers (two bytes each, or four for
    a vocabulary of over 65,535), padded with the end id. In the flattened matrix, ``cu_seqlens``
    are the cumulative lengths of its segments, padding included, and ``position_resets`` the offsets where a
    document's piece begins and positions restart at 0. ``doc_ids`` and ``doc_offsets`` say, for each of
    these, the document and the piece's first id in it. A null or empty text is a lone end id; repeated
    rows are packed as often as they occur.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = encoder(vocabulary_path)
        end, held, total = np.array([words.end_id], words.dtype).tobytes(), [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = np.frombuffer(words.encode(text.as_py() or "") + end, words.dtype)
                held.append((doc_id.as_py(), ids))
                total += len(ids)
                if total >= block_ids:
                    yield from _matrices(held, width, matrix_rows, words.dtype, words.end_id)
                    held, total = [], 0
        if held:
            yield from _matrices(held, width, matrix_rows, words.dtype, words.end_id)

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text")).mapInArrow(
        pack, SCHEMA)


def packed_documents(spark, tables_dir: str) -> DataFrame:
    """All documents as packed id matrices of 2,048 columns."""
    return pack_documents(load_table(spark, tables_dir, "documents"), vocabulary("byte_bpe_50k.tiktoken"))
