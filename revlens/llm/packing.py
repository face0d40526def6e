"""Packing tokenised documents into training sequences of a fixed length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.tokenizing import shared_encoder

#: (doc_id, start in the document, ids as bytes, ids of the whole document)
Piece = tuple[int | None, int, bytes, int]


class OpenWindows:
    """Open windows by the room they have left, found through a segment tree.

    A node is set when any capacity below it has a window, so the tightest window that
    takes a piece is found in one climb and one descent of the tree.
    """

    def __init__(self, window: int):
        self.leaves = 1 << window.bit_length()
        self.tree = bytearray(2 * self.leaves)
        self.by_room: dict[int, list[int]] = {}

    def add(self, room: int, window: int) -> None:
        self.by_room.setdefault(room, []).append(window)
        node = room + self.leaves
        while node and not self.tree[node]:
            self.tree[node] = 1
            node >>= 1

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, window) with the least room of at least `size`."""
        node = size + self.leaves
        if not self.tree[node]:
            while node > 1 and (node & 1 or not self.tree[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.tree[2 * node] else 2 * node + 1
        room = node - self.leaves
        windows = self.by_room[room]
        found = windows.pop()
        if not windows:
            self.tree[node] = 0
            while node > 1 and not self.tree[node ^ 1]:
                node >>= 1
                self.tree[node] = 0
        return room, found


def best_fit_decreasing(sizes: list[int], window: int) -> list[list[int]]:
    """Indices of `sizes` (each at most `window`) by window, longest pieces first."""
    rooms, windows = OpenWindows(window), []
    for i in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = rooms.take_tightest(sizes[i])
        if found is None:
            found = window, len(windows)
            windows.append([])
        windows[found[1]].append(i)
        if found[0] > sizes[i]:
            rooms.add(found[0] - sizes[i], found[1])
    return windows


def cut_without_padding(pieces: list[Piece], window: int) -> Iterator[list[Piece]]:
    """Lay pieces end to end and cut them into full windows, then into powers of two."""
    left = sum(len(p[2]) // 4 for p in pieces)
    room, held = 0, []
    for doc_id, start, ids, total in pieces:
        while ids:
            room = room or (window if left >= window else 1 << (left.bit_length() - 1))
            taken, ids = ids[: 4 * room], ids[4 * room :]
            held.append((doc_id, start, taken, total))
            start, left, room = start + len(taken) // 4, left - len(taken) // 4, room - len(taken) // 4
            if not room:
                yield held
                held = []


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    window: int = 2048,
    id_col: str = "doc_id",
    text_col: str = "text",
    buffer_tokens: int = 4_000_000,
) -> DataFrame:
    """Pack every whole text, followed by `end_id`, into sequences of at most `window` ids.

    Documents longer than a window are first cut into full windows; what is left of them
    and all shorter documents are packed by best-fit decreasing, a buffer at a time. The
    last windows of a task, which would need the most padding, are cut at powers of two
    instead. Nothing is shuffled: each task packs the documents that it reads.

    Returns a row per piece: doc_id, start (ids of its document before it), length, ids
    (little-endian unsigned 32-bit), doc_tokens, sequence_id, offset (ids of the sequence
    before it). Each id is in exactly one piece. A null or empty text has only `end_id`;
    repeated rows are packed each on their own; other columns are not read.
    """
    columns = "doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, end = shared_encoder(tokenizer_file), np.array([end_id], "<u4").tobytes()
        next_id = TaskContext.get().partitionId() << 36

        def table(sequences: list[list[Piece]]) -> pd.DataFrame:
            nonlocal next_id
            rows = []
            for pieces in sequences:
                offset = 0
                for doc_id, start, ids, total in pieces:
                    rows.append((doc_id, start, len(ids) // 4, ids, total, next_id, offset))
                    offset += len(ids) // 4
                next_id += 1
            out = pd.DataFrame(rows, columns=[c.split()[0] for c in columns.split(", ")])
            return out.astype({"doc_id": "Int64"})

        held: list[Piece] = []
        full: list[list[Piece]] = []
        size = 0
        for batch in batches:
            texts = [t or "" for t in batch["text"]]
            for doc_id, found in zip(batch["id"], encoder.encode(texts), strict=True):
                doc_id, ids = None if pd.isna(doc_id) else int(doc_id), found + end
                total = len(ids) // 4
                whole = total - total % window
                full += [[(doc_id, s, ids[4 * s : 4 * (s + window)], total)] for s in range(0, whole, window)]
                if whole < total:
                    held.append((doc_id, whole, ids[4 * whole :], total))
                size += total
                if size >= buffer_tokens:
                    windows = [[held[i] for i in w] for w in best_fit_decreasing([len(p[2]) // 4 for p in held], window)]
                    loose = [sum(len(p[2]) for p in w) < 4 * (window - window // 64) for w in windows]
                    yield table(full + [w for w, x in zip(windows, loose, strict=True) if not x])
                    held = [p for w, x in zip(windows, loose, strict=True) if x for p in w]
                    full, size = [], sum(len(p[2]) // 4 for p in held)
        windows = [[held[i] for i in w] for w in best_fit_decreasing([len(p[2]) // 4 for p in held], window)]
        loose = [sum(len(p[2]) for p in w) < 4 * (window - window // 64) for w in windows]
        full += [w for w, x in zip(windows, loose, strict=True) if not x]
        full += cut_without_padding([p for w, x in zip(windows, loose, strict=True) if x for p in w], window)
        if full:
            yield table(full)

    chosen = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return chosen.mapInPandas(pack, columns)
