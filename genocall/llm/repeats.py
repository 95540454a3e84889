"""Removes passages that repeat earlier documents, by levelled runs of anchor hashes.

An anchor is the place with the smallest hash among the ``ANCHOR``-byte strings
inside some ``LENGTH``-byte string. Equal strings have equal anchors, so no match
is lost, and about one place in 16 is one. Each batch of documents becomes a run
of its anchors' hashes with document counts; runs of equal size merge into one
of the next level. Strings are then compared by hashes, and only those whose
anchor several documents hold.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genocall.llm.shingles import mix, slices
from genocall.llm.subwords import text_bytes
from genocall.llm.text import Scratch, documents, with_row_key

#: Bytes of the shortest passage that is removed.
LENGTH = 50
#: Bytes of an anchor; a passage of ``LENGTH`` bytes holds ``PLACES`` of them.
ANCHOR = 20
PLACES = LENGTH - ANCHOR + 1
#: Strings that are passed on at once.
BATCH = 500_000
#: Bits of the largest sieve (64 MB), and of one part of it.
SIEVE_BITS, PART_BITS = 1 << 29, 1 << 15

_BASE = 0x9E3779B97F4A7C15
_BYTE = np.random.default_rng(50).integers(1, 2 ** 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
#: Bytes on either side of an anchor that strings are first compared by; each string holds one of the two sides.
SIDE = (LENGTH - ANCHOR) // 2


def marks_of(tag: np.ndarray | int, first: np.ndarray, offset: np.ndarray | int, count: np.ndarray | int) -> np.ndarray:
    """A run of strings in one number: 22 bits of its text's hash, the first string's place, the anchor's offset, the count."""
    return (tag << 41) | (first << 10) | (offset << 5) | (count - 1)


def runs_of(marks: pa.ListScalar, row_text: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First places, offsets and counts of the marks that belong to the text with hash ``row_text``."""
    values = np.sort(marks.values.to_numpy()) if marks.is_valid else np.zeros(0, np.int64)
    values = values[values >> 41 == tag_of(row_text)]
    return values >> 10 & 0x7FFFFFFF, values >> 5 & 31, (values & 31) + 1


def tag_of(row_text: np.ndarray | int) -> np.ndarray | int:
    return row_text & 0x3FFFFF


class Strings:
    """Hashes of any strings inside ``raw``."""

    def __init__(self, raw: np.ndarray) -> None:
        powers = lambda base: np.cumprod(np.append(np.uint64(1), np.full(len(raw), base, np.uint64)), dtype=np.uint64)
        self.down = powers(pow(_BASE, -1, 2 ** 64))
        self.sums = np.append(np.uint64(0), np.cumsum(_BYTE[raw] * powers(_BASE)[:-1], dtype=np.uint64))

    def hashes(self, first: np.ndarray, size: np.ndarray | int) -> np.ndarray:
        return mix((self.sums[first + size] - self.sums[first]) * self.down[first] + np.asarray(size).astype(np.uint64))


def anchored(raw: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of ``LENGTH``-byte strings that have the same anchor, in texts that lie end to end in ``raw``.

    Returns each run's text, the hash of its anchor, the hash of all its bytes,
    the place of its first string in the text, the anchor's offset from there,
    and its number of strings.
    """
    if len(raw) < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.uint64, np.uint64, np.int64, np.int64, np.int64))
    strings = Strings(raw)
    hashes = strings.hashes(np.arange(len(raw) - ANCHOR + 1), ANCHOR)
    least = (hashes >> np.uint64(32) << np.uint64(32)) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < PLACES:
        step = min(width, PLACES - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = np.ones(len(least), bool)
    for end in bounds[1:-1].tolist():  # strings that would cross into the next text
        inside[max(0, end - LENGTH + 1):end] = False
    places = np.flatnonzero(inside)
    anchor = (least[places] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.flatnonzero(np.diff(anchor, prepend=-1))
    first, count = places[starts], np.diff(np.append(starts, len(places)))
    text = np.searchsorted(bounds, first, "right") - 1
    return text, hashes[anchor[starts]], strings.hashes(first, count + LENGTH - 1), first - bounds[text], anchor[starts] - first, count


def _runs(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, ...]]:
    raw, bounds = text_bytes(batch.column("text"))
    for row, stop in slices(bounds):
        text, *rest = anchored(raw[bounds[row]:bounds[stop]], bounds[row:stop + 1] - bounds[row])
        yield text + row, *rest


def _anchors(docs: DataFrame) -> DataFrame:
    """The hash of every ``anchor``, once for each document."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, anchor, *_ in _runs(batch):
                order = np.lexsort((anchor, text))
                text, anchor = text[order], anchor[order]
                new = (np.diff(text, prepend=-1) != 0) | (np.diff(anchor, prepend=np.uint64(0)) != 0)
                yield pa.RecordBatch.from_arrays([pa.array(anchor[new].view(np.int64))], ["anchor"])

    return docs.select("text").mapInArrow(find, "anchor bigint")


def sieve(anchors: DataFrame) -> np.ndarray:
    """Bits that are set for every hash in ``anchors`` and for few others.

    There are eight bits or more for each hash until the sieve has its full
    size. Beyond that it lets more through, but still loses none.
    """
    bits = min(max(PART_BITS, 1 << (8 * anchors.count()).bit_length()), SIEVE_BITS)

    def fill(rows: pa.Table) -> pa.Table:
        part = np.zeros(PART_BITS, bool)
        part[rows["place"].to_numpy() % PART_BITS] = True
        return pa.table({"part": rows["part"][:1], "bits": pa.array([np.packbits(part).tobytes()], pa.binary())})

    place = F.pmod("anchor", F.lit(bits))
    parts = anchors.select(place.alias("place"), F.floor(place / PART_BITS).cast("int").alias("part"))
    filled = np.zeros((bits // PART_BITS, PART_BITS // 8), np.uint8)
    for row in parts.groupBy("part").applyInArrow(fill, "part int, bits binary").collect():
        filled[row.part] = np.frombuffer(row.bits, np.uint8)
    return filled.ravel()


def _suffixes(docs: DataFrame, repeated: DataFrame) -> DataFrame:
    """Runs of strings with their ``anchor``, the hash of their bytes (``content``) and their ``mark``.

    All runs whose anchor is in ``repeated`` are there, and few others.
    """
    shared = docs.sparkSession.sparkContext.broadcast(sieve(repeated))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = shared.value
        for batch in batches:
            ids, tags = (batch.column(name).to_numpy() for name in ("row_id", "row_text"))
            for runs in _runs(batch):
                place = runs[1] & np.uint64(8 * len(held) - 1)
                passed = held[place >> np.uint64(3)] >> (np.uint64(7) - (place & np.uint64(7))).astype(np.uint8) & 1 > 0
                text, anchor, content, first, offset, count = (values[passed] for values in runs)
                mark = marks_of(tag_of(tags[text]), first, offset, count)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids[text], anchor.view(np.int64), content.view(np.int64), mark)], ["row_id", "anchor", "content", "mark"])

    return docs.select("row_id", "row_text", "text").mapInArrow(find, "row_id bigint, anchor bigint, content bigint, mark bigint")


class AnchorLevels:
    """Runs of anchor hashes in the shared work folder; level n holds 2**n batches or nothing."""

    def __init__(self, scratch: Scratch) -> None:
        self.scratch = scratch
        self.levels: list[tuple[str, DataFrame] | None] = []
        self.batches = 0

    def add(self, docs: DataFrame) -> None:
        """Index a batch; runs of equal size merge on the way up."""
        run, level, merged = _anchors(docs).groupBy("anchor").agg(F.count("*").alias("docs")), 0, []
        while level < len(self.levels) and self.levels[level] is not None:
            name, other = self.levels[level]
            run, self.levels[level] = self._merge([other, run]), None
            merged.append(name)
            level += 1
        self.levels += [None] * (level + 1 - len(self.levels))
        self.batches += 1
        name = f"anchors-{self.batches}"
        self.levels[level] = name, self.scratch.stored(run, name)
        self.scratch.delete(*merged)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("anchor").agg(F.sum("docs").alias("docs"))

    def repeated(self) -> DataFrame:
        """Anchors that several documents hold. They are stored in place of the levels."""
        held = [level for level in self.levels if level is not None]
        found = self.scratch.stored(self._merge([run for _, run in held]).where("docs > 1").select("anchor"), "repeated-anchors")
        self.scratch.delete(*(name for name, _ in held))
        self.levels = []
        return found


Runs = tuple[np.ndarray, np.ndarray, np.ndarray]


def _each(first: np.ndarray, offset: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, int, Runs]:
    """Every string of some runs: places to hash, their size, and the runs they stand for."""
    place = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    return place, LENGTH, (place, np.zeros_like(place), np.ones_like(place))


def _sides(first: np.ndarray, offset: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, int, Runs]:
    """The anchor with the bytes before it, and with those after it, each for the strings that hold it."""
    anchor, last = first + offset, first + count - 1
    split = np.clip(anchor - SIDE, first, last + 1)  # strings from here on hold the bytes after the anchor
    before, after = split > first, split <= last
    place = np.concatenate([(anchor - SIDE)[before], anchor[after]])
    begin = np.concatenate([first[before], split[after]])
    counts = np.concatenate([(split - first)[before], (last + 1 - split)[after]])
    return place, ANCHOR + SIDE, (begin, np.zeros_like(begin), counts)


def _hashed(docs: DataFrame, marks: DataFrame, choose: Callable[..., tuple[np.ndarray, int, Runs]]) -> DataFrame:
    """The hashes (``content``) of what ``choose`` picks from each marked run, with marks of their own."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, size = [], 0
            for row_id, row_text, text, marks in zip(*(batch.column(name) for name in ("row_id", "row_text", "text", "marks"))):
                place, length, runs = choose(*runs_of(marks, row_text.as_py()))
                if len(place):
                    strings = Strings(np.frombuffer(text.as_buffer(), np.uint8))
                    found.append((np.full(len(place), row_id.as_py()), strings.hashes(place, length).view(np.int64),
                                  marks_of(tag_of(row_text.as_py()), *runs)))
                    size += len(place)
                if size > BATCH:
                    yield rows_of(found)
                    found, size = [], 0
            if found:
                yield rows_of(found)

    def rows_of(found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["row_id", "content", "mark"])

    rows = docs.where("text IS NOT NULL").join(marks.groupBy("row_id").agg(F.collect_list("mark").alias("marks")), "row_id")
    return rows.select("row_id", "row_text", "text", "marks").mapInArrow(find, "row_id bigint, content bigint, mark bigint")


def _owned(rows: DataFrame) -> DataFrame:
    """``rows`` with ``owner``, the smallest ``row_id`` that has the same ``content``."""
    return rows.withColumn("owner", F.min("row_id").over(Window.partitionBy("content")))


def repeated_strings(keyed: DataFrame, batches: int = 3) -> DataFrame:
    """Marks (``row_id``, ``mark``) of all strings of ``LENGTH`` bytes that a smaller ``row_id`` holds too."""
    scratch = Scratch(keyed.sparkSession)
    levels = AnchorLevels(scratch)
    for batch in range(batches):
        levels.add(keyed.where(F.pmod(F.xxhash64("row_id"), F.lit(batches)) == batch))
    # An owner's strings are compared further on; of all others only the marks are kept.
    first = F.col("owner") == F.col("row_id")
    owned = scratch.stored(_owned(_suffixes(keyed, levels.repeated())).select(
        "row_id", "mark", *(F.when(first, F.col(name)).alias(name) for name in ("anchor", "content"))), "owned-strings")
    scratch.delete("repeated-anchors")
    # Where the bytes around an anchor vary, single strings decide; one document speaks for each variant.
    # Only variants that agree on one side of the anchor can have a string in common.
    owners = owned.where("anchor IS NOT NULL")
    varied = owners.select("anchor", "content").distinct().groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1")
    sides = scratch.stored(_hashed(keyed, owners.join(varied, "anchor", "left_semi").select("row_id", "mark"), _sides), "sides")
    alike = sides.groupBy("content").agg(F.count("*").alias("n")).where("n > 1")
    single = _owned(_hashed(keyed, sides.join(alike, "content", "left_semi"), _each)).where("owner < row_id")
    single = scratch.stored(single.select("row_id", "mark"), "single-strings")
    scratch.delete("sides")
    return owned.where("anchor IS NULL").select("row_id", "mark").union(single)


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Cut every byte covered by a string of ``LENGTH`` bytes that a smaller ``doc_id`` holds too.

    Returns a row for each of ``docs`` with ``doc_id``, ``n_bytes``, the removed
    ``spans`` (start and stop, in bytes) and what is left as binary ``kept``,
    since a cut may fall inside a character. A null text is empty. A null id
    counts as the smallest; rows with equal ids take nothing from each other.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for row_text, text, marks in zip(*(batch.column(name) for name in ("row_text", "text", "marks"))):
                raw = np.frombuffer(text.as_buffer(), np.uint8) if text.is_valid and len(text.as_py()) else np.zeros(0, np.uint8)
                first, _, count = runs_of(marks, row_text.as_py())
                change = np.zeros(len(raw) + 1, np.int64)
                np.add.at(change, first, 1)
                np.add.at(change, first + count + LENGTH - 1, -1)
                removed = np.cumsum(change)[:-1] > 0
                edges = np.flatnonzero(np.diff(removed.astype(np.int8), prepend=0, append=0))
                sizes.append(len(raw))
                spans.append([{"start": a, "stop": b} for a, b in edges.reshape(-1, 2).tolist()])
                kept.append(raw[~removed].tobytes())
            span = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, span), pa.array(kept, pa.binary())],
                ["doc_id", "n_bytes", "spans", "kept"])

    keyed = with_row_key(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"))
    marks = repeated_strings(keyed).groupBy("row_id").agg(F.collect_list("mark").alias("marks"))
    return keyed.join(marks, "row_id", "left").select("doc_id", "row_text", "text", "marks").mapInArrow(
        cut, "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, kept binary")


def repeat_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and passages removed from every document, with a hash of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["stop"] - span["start"])
    return remove_repeats(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
