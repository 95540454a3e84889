"""Fast subword ids for columns of texts.

A byte-level BPE splits a text into pieces before merging, and a piece never
crosses the space in front of a word. So each batch is cut there, the distinct
words are found by Arrow's dictionary encoding, and only those are tokenised.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: How the vocabulary's byte-level BPE splits text before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_50k.tiktoken"
#: Bytes of text that are tokenised at once.
SLICE = 2 << 20


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column end to end, and where each text starts and the last ends.

    Null texts are empty.
    """
    texts = pc.fill_null(texts, "")
    _, offsets, data = texts.buffers()
    kind = np.int64 if pa.types.is_large_string(texts.type) else np.int32
    bounds = np.frombuffer(offsets, kind, len(texts) + 1, texts.offset * kind().itemsize) if len(texts) else np.zeros(1, kind)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0]:bounds[-1]], bounds.astype(np.int64) - bounds[0]


def opens_word(byte: np.ndarray) -> np.ndarray:
    """Whether a character that begins with ``byte`` is surely no white space."""
    return ((byte > 32) & (byte < 127)) | ((byte > 0xC2) & (byte < 0xE0))


class Subwords:
    """The ids that the vocabulary in ``folder`` gives to texts."""

    def __init__(self, folder: str | None = None) -> None:
        import tiktoken

        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, RANKS_FILE), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.encoding = tiktoken.Encoding("subwords", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.lengths = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            self.lengths[rank] = len(token)

    def encode_distinct(self, units: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Ids of all ``units`` (binary), where each one's begin, and how many it has."""
        raw, bounds = text_bytes(units.cast(pa.string()))
        sizes = np.diff(bounds)
        first = raw[np.minimum(bounds[:-1], len(raw) - 1)]
        second = raw[np.minimum(bounds[:-1] + 1, len(raw) - 1)]
        joinable = (sizes > 1) & (first == 32) & opens_word(second)
        ids = [np.zeros(0, np.uint16)] * 2
        counts = np.zeros(len(units), np.int64)
        order = np.concatenate([np.flatnonzero(joinable), np.flatnonzero(~joinable)])
        if joinable.any():
            joined = raw[np.repeat(joinable, sizes)].tobytes().decode()
            ids[0] = self.encoding.encode_to_numpy(joined).astype(np.uint16)
            ends = np.cumsum(self.lengths[ids[0]])
            counts[joinable] = np.diff(np.searchsorted(ends, np.cumsum(sizes[joinable]), "right"), prepend=0)
        alone = [self.encoding.encode_ordinary(units[int(i)].as_py().decode()) for i in np.flatnonzero(~joinable)]
        counts[~joinable] = [len(x) for x in alone]
        ids[1] = np.array([i for x in alone for i in x], np.uint16)
        starts = np.zeros(len(units), np.int64)
        starts[order] = np.cumsum(counts[order]) - counts[order]
        return np.concatenate(ids), starts, counts

    def _encode(self, raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        if not len(raw):
            return np.zeros(0, np.uint16), np.zeros(len(bounds), np.int64)
        follows = np.append(raw[1:], 0)
        cut = (raw == 32) & opens_word(follows)
        inner = bounds[1:-1]
        cut[np.append(inner, len(raw))[np.append(inner, len(raw)) > 0] - 1] = False
        cut[np.append(0, inner[inner < len(raw)])] = True
        places = np.append(np.flatnonzero(cut), len(raw)).astype(np.int32)
        units = pa.Array.from_buffers(pa.binary(), len(places) - 1, [None, pa.py_buffer(places), pa.py_buffer(np.ascontiguousarray(raw))])
        words = units.dictionary_encode()
        which = words.indices.to_numpy()
        flat, starts, counts = self.encode_distinct(words.dictionary)
        sizes = counts[which]
        ends = np.cumsum(sizes)
        ids = flat[np.repeat(starts[which] - ends + sizes, sizes) + np.arange(ends[-1])]
        return ids, np.append(0, ends)[np.searchsorted(places, bounds)]

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Ids (uint16) of all texts end to end, and the bounds of each text's ids."""
        raw, bounds = text_bytes(texts)
        parts, ends, done, row = [], [np.zeros(1, np.int64)], 0, 0
        while row < len(texts):
            stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE, "right")) - 1)
            ids, at = self._encode(raw[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
            parts.append(ids)
            ends.append(at[1:] + done)
            done, row = done + len(ids), stop
        return np.concatenate(parts) if parts else np.zeros(0, np.uint16), np.concatenate(ends)


@lru_cache(maxsize=2)
def subwords(folder: str | None = None) -> Subwords:
    """The vocabulary in ``folder`` (default: ``TOKENIZER_DIR``), loaded once in a Python worker."""
    return Subwords(folder)
