"""Packs documents into token sequences of equal length and similar attention cost.

Each batch of documents is tokenised and packed where it is read, so nothing is
shuffled. Whole sequences are cut from long documents first. What is left is
assigned in descending order to the sequence of lowest estimated cost (linear
plus quadratic in the length of each piece), and cut where that one fills up.
Every sequence is full but one for each batch.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from genocall.llm.subwords import subwords
from genocall.llm.text import documents

LENGTH = 2048
#: The id that ends a document.
END_ID = 1
#: Cost of a piece of n tokens: ``n + QUADRATIC * n * n``.
QUADRATIC = 1 / 1024

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint, ids array<int>")


def assign(sizes: np.ndarray, length: int = LENGTH) -> list[tuple[int, int, int, int, int]]:
    """Pack documents of ``sizes`` tokens; returns (document, start, size, sequence, offset) of each piece."""
    pieces, sequence = [], 0
    for doc in np.flatnonzero(sizes >= length).tolist():
        for start in range(0, int(sizes[doc]) - length + 1, length):
            pieces.append((doc, start, length, sequence, 0))
            sequence += 1
    rest = sizes % length
    total = int(rest.sum())
    capacity = [length] * (total // length) + [total % length] * (total % length > 0)
    # The short sequence starts with the cost of what it can't hold.
    open_sequences = [(size + QUADRATIC * size * size, i) for i, size in enumerate(length - np.array(capacity, int))]
    heapq.heapify(open_sequences)
    used = [0] * len(capacity)
    for doc in np.argsort(-rest, kind="stable").tolist():
        left, start = int(rest[doc]), int(sizes[doc] - rest[doc])
        while left:
            cost, i = heapq.heappop(open_sequences)
            size = min(left, capacity[i] - used[i])
            pieces.append((doc, start, size, sequence + i, used[i]))
            used[i] += size
            left, start = left - size, start + size
            if used[i] < capacity[i]:
                heapq.heappush(open_sequences, (cost + size + QUADRATIC * size * size, i))
    return pieces


def pack(docs: DataFrame, length: int = LENGTH, tokenizer_dir: str | None = None, with_ids: bool = True) -> DataFrame:
    """Pieces of ``docs`` (``doc_id``, ``text``) in sequences of at most ``length`` tokens.

    A document's ids are those of its text and ``END_ID``; a null or empty text
    is that id alone. ``start`` and ``offset`` are places in the document and in
    the sequence. Equal or null ``doc_id`` don't matter: rows are packed one by one.
    """
    def pack_batch(batch: pa.RecordBatch, sequence: int) -> tuple[pa.RecordBatch, int]:
        flat, bounds = subwords(tokenizer_dir).encode(batch.column("text"))
        ids = np.insert(flat, bounds[1:], END_ID)
        del flat
        sizes = np.diff(bounds) + 1
        doc, start, size, place, offset = np.array(assign(sizes, length), np.int64).T
        first = np.cumsum(sizes)[doc] - sizes[doc] + start
        pieces = [ids[a:b] for a, b in zip(first.tolist(), (first + size).tolist())]
        column = pa.array([None] * len(pieces), pa.list_(pa.int32()))
        if with_ids:
            column = pa.ListArray.from_arrays(np.append(0, np.cumsum(size)).astype(np.int32), np.concatenate(pieces).astype(np.int32))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id").take(pa.array(doc)), pa.array(start), pa.array(size),
             pa.array([zlib.crc32(piece.astype("<u4")) for piece in pieces], pa.int64()), pa.array(sizes[doc]),
             pa.array(place + sequence), pa.array(offset), column],
            ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "ids"]), sequence + int(place.max()) + 1

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 32
        for batch in batches:
            if batch.num_rows:
                # Nothing but the result outlives the call, so no two batches are in memory at once.
                packed, sequence = pack_batch(batch, sequence)
                yield packed
                del packed

    return docs.selectExpr("CAST(doc_id AS bigint) AS doc_id", "text").mapInArrow(pack_batches, PIECES)


def pack_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences."""
    return pack(documents(spark, data_dir), with_ids=False).drop("ids")
