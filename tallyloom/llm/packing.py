"""Packing documents into training windows by multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tallyloom.llm.tokens import word_encoder

PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def difference(sizes: np.ndarray, windows: int) -> list[list[int]]:
    """Deal ``sizes`` to ``windows`` lists of nearly equal sums (Karmarkar-Karp).

    Every size begins as a partition of its own, with all other windows empty.
    Again and again the two partitions with the widest spread merge, the fullest
    window of one with the emptiest of the other. Returns positions in ``sizes``.
    """
    after = np.full(len(sizes), -1)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        load, head = np.zeros(windows, "i8"), np.full(windows, -1)
        load[0], head[0] = size, i
        heap.append((-size if windows > 1 else 0, i, load, head, head.copy()))
    heapq.heapify(heap)
    while len(heap) > 1:
        _, at, load, head, tail = heapq.heappop(heap)
        _, _, load2, head2, tail2 = heapq.heappop(heap)
        load, head2, tail2 = load + load2[::-1], head2[::-1], tail2[::-1]
        both = (head >= 0) & (head2 >= 0)
        after[tail[both]] = head2[both]
        order = np.argsort(-load, kind="stable")
        load = load[order] - load[order[-1]]
        heapq.heappush(heap, (-int(load[0]), at, load, np.where(head >= 0, head, head2)[order],
                              np.where(head2 >= 0, tail2, tail)[order]))
    out = []
    for i in heap[0][3].tolist() if heap else []:
        out.append([])
        while i >= 0:
            out[-1].append(i)
            i = int(after[i])
    return out


def windows_of(sizes: np.ndarray, capacity: int) -> list[list[int]]:
    """Deal ``sizes``, none above ``capacity``, to as few nearly equal windows
    as hold them: one more whenever a window is above capacity."""
    count = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        dealt = difference(sizes, count)
        over = max((int(sizes[w].sum()) for w in dealt if w), default=0) - capacity
        if over <= 0:
            return [w for w in dealt if w]
        count += max(1, over * count // (2 * capacity))


def bundles(sizes: np.ndarray, least: int) -> list[list[int]]:
    """Positions in ``sizes``, those of small sizes together so that all bundles
    but the last hold ``least`` or more, and less than ``2 * least`` if several."""
    out, small, held = [], [], 0
    for i, size in enumerate(sizes.tolist()):
        if size >= least:
            out.append([i])
            continue
        small.append(i)
        held += size
        if held >= least:
            out.append(small)
            small, held = [], 0
    return out + [small] if small else out


def pack_documents(docs: DataFrame, tokenizer: str, end_id: int, capacity: int = 4096,
                   together: int = 1 << 19) -> DataFrame:
    """Pack the whole ``text`` of every row of ``docs``, encoded and followed by
    ``end_id``, into sequences of at most ``capacity`` ids.

    A document of ``capacity`` ids or more first fills sequences alone. What is
    left of the documents is packed by :func:`windows_of`, for about ``together``
    ids of a task at a time, so memory stays bounded and nothing is shuffled.

    Returns a row for each piece: ``doc_id``, ``start`` (ids of its document
    before it), ``length``, ``doc_tokens``, ``sequence_id``, ``offset`` in that
    sequence, and ``ids`` (little-endian unsigned 32-bit integers). A null text
    counts as an empty one. Repeated rows are packed as often as they stand there.
    """
    end = np.array([end_id], "<u4").tobytes()
    numbers = ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset"]

    def batch_of(rows: list) -> pa.RecordBatch:
        *columns, ids = zip(*rows)
        return pa.RecordBatch.from_arrays([*(pa.array(c, pa.int64()) for c in columns), pa.array(ids, pa.binary())],
                                          [*numbers, "ids"])

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer, spaces=False, remembered=300_000)
        sequence = TaskContext.get().partitionId() << 33
        rows, waiting, held = [], [], 0

        def packed() -> list:
            nonlocal sequence
            out = []
            sizes = np.array([len(x[3]) // 4 for x in waiting])
            # Tiny documents go together, as each one that is dealt takes room for all windows.
            groups = bundles(sizes, max(1, capacity // 64))
            for window in windows_of(np.array([sizes[g].sum() for g in groups]), capacity):
                offset = 0
                for doc_id, start, total, ids in (waiting[i] for g in window for i in groups[g]):
                    out.append((doc_id, start, len(ids) // 4, total, sequence, offset, ids))
                    offset += len(ids) // 4
                sequence += 1
            return out

        for batch in batches:
            # Texts become Python strings only as the encoder takes them, not a batch at a time.
            texts = (text.as_py() for text in batch.column("text"))
            for doc_id, encoded in zip(batch.column("doc_id").to_pylist(), encoder.encode_all(texts)):
                ids = encoded + end
                total, start = len(ids) // 4, 0
                while total - start >= capacity:
                    rows.append((doc_id, start, capacity, total, sequence, 0, ids[4 * start:4 * (start + capacity)]))
                    start, sequence, held = start + capacity, sequence + 1, held + capacity
                if start < total:
                    waiting.append((doc_id, start, total, ids[4 * start:]))
                    held += total - start
                if held >= together:
                    yield batch_of(rows + packed())
                    rows, waiting, held = [], [], 0
        if rows or waiting:
            yield batch_of(rows + (packed() if waiting else []))

    return docs.select("doc_id", "text").mapInArrow(pieces, PIECE_SCHEMA)
