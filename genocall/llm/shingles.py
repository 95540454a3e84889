"""Word shingles of texts as numbers, for whole Arrow columns at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from genocall.llm.subwords import text_bytes

SHINGLE = 5
#: Bytes of text that are hashed at once.
SLICE = 2 << 20

_random = np.random.default_rng(20240607)
_BYTE = _random.integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[list(b" \t\n\x0b\f\r")] = 0  # white space adds nothing
_BYTE[ord("A"):ord("Z") + 1] = _BYTE[ord("a"):ord("z") + 1]
_PLACE = _random.integers(1, 2 ** 63, SHINGLE, np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2 ** 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit numbers over all bits."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x7FB5D329728EA185)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x81DADEF4BC2DD44D)
    return x ^ (x >> np.uint64(33))


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base, np.uint64)
    powers[:1] = 1
    return np.cumprod(powers, dtype=np.uint64)


_powers_of = {0: (_powers(_BASE, 1), _powers(_INVERSE, 1))}


def slices(bounds: np.ndarray) -> Iterator[tuple[int, int]]:
    """Runs of texts of about ``SLICE`` bytes, one text at least, as (first, stop)."""
    row = 0
    while row < len(bounds) - 1:
        stop = max(row + 1, int(np.searchsorted(bounds, bounds[row] + SLICE, "right")) - 1)
        yield row, stop
        row = stop


def word_hashes(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of each word (A-Z lower-cased), the bounds of each text's words, and where words start."""
    hashes, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for row, stop in slices(bounds):
        part, at = _hash_words(raw[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        hashes.append(part)
        places.append(at + bounds[row])
    places = np.concatenate(places)
    return np.concatenate(hashes), np.searchsorted(places, bounds), places


def _hash_words(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers_of[0][0]) < len(raw):
        _powers_of[0] = _powers(_BASE, max(len(raw), SLICE)), _powers(_INVERSE, max(len(raw), SLICE))
    up, down = _powers_of[0]
    values = _BYTE[raw]
    starts = values != 0
    inside = starts.copy()
    starts[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(raw)]
    starts[firsts] = inside[firsts]
    places = np.flatnonzero(starts)
    if not len(places):
        return np.zeros(0, np.uint64), places
    return mix(np.add.reduceat(values * up[:len(raw)], places) * down[places]), places


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct hashes of each text's shingles of ``SHINGLE`` words.

    All words of a shorter text make one shingle; a text without words has none.
    """
    raw, bounds = text_bytes(texts)
    sets = []
    for row, stop in slices(bounds):
        words, at, _ = word_hashes(raw[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        padded = np.append(words, np.zeros(SHINGLE - 1, np.uint64))
        hashes = mix(sum(padded[i:i + len(words)] * _PLACE[i] for i in range(SHINGLE)) if len(words) else words)
        for first, last in zip(at[:-1].tolist(), at[1:].tolist()):
            if last - first >= SHINGLE:
                sets.append(np.unique(hashes[first:last - SHINGLE + 1]))
            elif last > first:
                sets.append(mix(np.sum(words[first:last] * _PLACE[:last - first], keepdims=True) + np.uint64(last - first)))
            else:
                sets.append(np.zeros(0, np.uint64))
    return sets
