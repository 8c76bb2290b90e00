"""Files of token ids in patched frame-of-reference blocks.

A file is a Parquet table of segments. A segment holds the ids of some whole
documents in a row, as blocks of ``BLOCK`` ids. Of each block the smallest id
is subtracted, and what remains is packed at the bit width that fits
``FITTING`` of its ids; the others stand in a list of exceptions. An index of
block starts lets a reader unpack only the blocks that it needs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyloom.llm.tokens import word_encoder

BLOCK = 256
FITTING = 0.95
SEGMENT = 1 << 17

SEGMENT_SCHEMA = "shard int, segment int, start long, doc_ids array<long>, counts array<long>, blocks binary"
DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def pack(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) as blocks, index and exceptions."""
    n = -(-len(ids) // BLOCK)
    if not n:
        return np.zeros(3, "<u4").tobytes()
    blocks = np.concatenate([ids, np.repeat(ids[-1], n * BLOCK - len(ids))]).astype("u4").reshape(n, BLOCK)
    least = blocks.min(axis=1)
    rest = blocks - least[:, None]
    at = int(BLOCK * FITTING) - 1
    widths = np.frexp(np.partition(rest, at, axis=1)[:, at].astype("f8"))[1].astype("u1")
    outside = rest.astype("u8") >> widths[:, None].astype("u8") != 0
    where = np.flatnonzero(outside)
    exceptions = rest.reshape(-1)[where]
    rest[outside] = 0
    starts = np.concatenate([[0], np.cumsum(widths.astype("u4") * (BLOCK // 8))]).astype("<u4")
    packed = np.empty(starts[-1], "u1")
    for width in set(widths[widths > 0].tolist()):
        chosen = widths == width
        bits = np.unpackbits(rest[chosen].astype(">u4").view("u1").reshape(-1, BLOCK, 4), axis=2)[:, :, 32 - width:]
        packed[starts[:-1][chosen][:, None] + np.arange(BLOCK // 8 * width)] = np.packbits(
            bits.reshape(len(bits), -1), axis=1)
    head = np.array([len(ids), n, len(where)], "<u4")
    parts = (head, least.astype("<u4"), starts, where.astype("<u4"), exceptions.astype("<u4"), widths, packed)
    return b"".join(x.tobytes() for x in parts)


def unpack(data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
    """Ids ``first`` to ``last`` (exclusive; all by default) of what
    :func:`pack` returned, reading only the blocks that hold them."""
    count, n, patched = np.frombuffer(data, "<u4", 3).tolist()
    last = count if last is None else min(last, count)
    if first >= last:
        return np.empty(0, "<u4")
    least, starts, where, exceptions = np.split(
        np.frombuffer(data, "<u4", 2 * n + 1 + 2 * patched, 12), np.cumsum([n, n + 1, patched]))
    after = 12 + 4 * (2 * n + 1 + 2 * patched)
    low, high = first // BLOCK, -(-last // BLOCK)
    widths = np.frombuffer(data, "u1", n, after)[low:high]
    packed = np.frombuffer(data, "u1", offset=after + n)
    out = np.zeros((high - low, BLOCK), "<u4")
    for width in set(widths[widths > 0].tolist()):
        chosen = widths == width
        of = packed[starts[low:high][chosen][:, None] + np.arange(BLOCK // 8 * width)]
        bits = np.zeros((len(of), BLOCK, 32), "u1")
        bits[:, :, 32 - width:] = np.unpackbits(of, axis=1).reshape(len(of), BLOCK, width)
        out[chosen] = np.packbits(bits, axis=2).view(">u4")[:, :, 0]
    a, b = np.searchsorted(where, [low * BLOCK, high * BLOCK])
    out.reshape(-1)[where[a:b] - low * BLOCK] = exceptions[a:b]
    out += least[low:high, None]
    return out.reshape(-1)[first - low * BLOCK:last - low * BLOCK]


def write_token_files(docs: DataFrame, tokenizer: str, end_id: int, folder: str) -> None:
    """Encode the whole ``text`` of every row of ``docs``, append ``end_id``,
    and write the ids to ``folder`` in ascending order of ``doc_id``.

    A null text counts as an empty one, a null ``doc_id`` stands first, and
    repeated rows are all written. Each task writes one range of documents, in
    segments of about ``SEGMENT`` ids; only a longer document has a longer one.
    """
    end = np.array([end_id], "<u4").tobytes()

    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = word_encoder(tokenizer, spaces=True, remembered=1_200_000), TaskContext.get().partitionId()
        ids, doc_ids, counts, held, written, number = [], [], [], 0, 0, 0

        def segment() -> pd.DataFrame:
            packed = pack(np.frombuffer(b"".join(ids), "<u4"))
            return pd.DataFrame({"shard": [shard], "segment": [number], "start": [written], "doc_ids": [list(doc_ids)],
                                 "counts": [list(counts)], "blocks": [packed]})

        for batch in batches:
            for doc_id, encoded in zip(batch["doc_id"].astype("Int64"), encoder.encode_all(batch["text"])):
                ids.append(encoded + end)
                doc_ids.append(None if doc_id is pd.NA else int(doc_id))
                counts.append(len(ids[-1]) // 4)
                held += counts[-1]
                if held >= SEGMENT:
                    yield segment()
                    written, number = written + held, number + 1
                    ids, doc_ids, counts, held = [], [], [], 0
        if ids:
            yield segment()

    (docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
     .mapInPandas(segments, SEGMENT_SCHEMA).write.parquet(folder))


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the files in ``folder``: ``doc_id``, ``start`` (ids of
    all documents before it), ``n_tokens`` and ``ids`` (little-endian unsigned
    32-bit integers)."""
    files = spark.read.schema(SEGMENT_SCHEMA).parquet(folder)
    # One row for each file that was written.
    ids = F.aggregate("counts", F.lit(0).cast("long"), lambda a, x: a + x)
    shards = files.groupBy("shard").agg(F.sum(ids).alias("n")).orderBy("shard").collect()
    starts = dict(zip([r["shard"] for r in shards], np.cumsum([0] + [r["n"] for r in shards]).tolist()))

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = unpack(row.blocks).tobytes()
                ends = np.cumsum(row.counts)
                begins = ends - row.counts
                yield pd.DataFrame({
                    "doc_id": pd.array(row.doc_ids, "Int64"), "start": begins + row.start + starts[row.shard],
                    "n_tokens": row.counts, "ids": [ids[4 * a:4 * b] for a, b in zip(begins, ends)]})

    return files.mapInPandas(documents, DOCUMENT_SCHEMA)
