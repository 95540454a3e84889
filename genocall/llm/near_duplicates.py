"""Near-duplicate documents by HyperMinHash sketches, confirmed on full shingle sets.

A document's shingles fall into buckets; each bucket keeps its smallest hash as
the number of leading zeros and a few bits after them. Runs of registers (bands)
that agree make candidates, an estimate of the similarity corrected for chance
collisions discards most false ones, and the rest are compared exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genocall.llm.components import connected_components
from genocall.llm.shingles import mix, shingle_sets
from genocall.llm.text import documents, stored, with_row_key

#: Registers in a band, and how often no band of a pair just similar enough may agree.
ROWS, MISSED = 7, 2e-7
MANTISSA = 10
EMPTY = 0xFFFF
#: Members of a group from which its pivot is chosen.
DRAWN = 64


def bands(percent: int) -> int:
    """How many bands miss a pair at a similarity of ``percent`` no more often than :data:`MISSED`."""
    return math.ceil(math.log(MISSED) / math.log1p(-(percent / 100) ** ROWS))


@lru_cache(maxsize=2)
def _probes(size: int) -> np.ndarray:
    """The buckets that an empty one looks at, in turn, to borrow a value."""
    return np.random.default_rng(7).integers(0, size, (4096, size))


def registers(shingles: np.ndarray, size: int) -> np.ndarray:
    """The sketch of a shingle set in ``size`` registers: 6 bits of leading zeros and ``MANTISSA`` bits for each bucket.

    An empty bucket borrows from a filled one, so that bands tell small sets
    apart as well as large ones. Without shingles all registers are ``EMPTY``.
    """
    smallest = np.full(size, 2 ** 63, np.uint64)
    np.minimum.at(smallest, (shingles % np.uint64(size)).astype(np.int64), (shingles // np.uint64(size)) << np.uint64(8) >> np.uint64(1))
    fraction, exponent = np.frexp(smallest.astype(np.float64))
    packed = ((63 - exponent) << MANTISSA) + ((fraction * 2 - 1) * 2 ** MANTISSA).astype(np.int64)
    packed = np.where(smallest == 2 ** 63, EMPTY, np.clip(packed, 0, EMPTY - 1))
    filled = packed != EMPTY
    if filled.any() and not filled.all():
        empty = np.flatnonzero(~filled)
        for probe in _probes(size):
            packed[empty] = np.where(filled[probe[empty]], packed[probe[empty]], EMPTY)
            empty = empty[packed[empty] == EMPTY]
            if not len(empty):
                break
    return packed.astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Estimated similarity of sketches row by row, less chance collisions, and its standard error at ``percent``."""
    count = a.shape[1]
    zeros = 2.0 ** -np.arange(40)
    level = lambda size: np.exp(-size[:, None] / count * zeros / 2) - np.exp(-size[:, None] / count * zeros)
    chance = (level(size_a) * level(size_b)).sum(1) / 2 ** MANTISSA
    same = (a == b).mean(1)
    filled = count * -np.expm1(-np.maximum(size_a, size_b) / count)
    return (same - chance) / (1 - chance), np.sqrt(percent / 100 * (1 - percent / 100) / filled)


def _sketches(docs: DataFrame, size: int) -> DataFrame:
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row_id"), batch.column("row_text"), batch.column("node"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([s.sum(dtype=np.uint64).view(np.int64) for s in sets], pa.int64()),
                 pa.array([s[:1].sum(dtype=np.uint64).view(np.int64) for s in sets], pa.int64()),
                 pa.array([registers(s, size).tobytes() for s in sets], pa.binary())],
                ["row_id", "row_text", "node", "n_shingles", "set_sum", "set_least", "sketch"])

    return docs.select("row_id", "row_text", "node", "text").mapInArrow(
        sketch, "row_id bigint, row_text bigint, node bigint, n_shingles bigint, set_sum bigint, set_least bigint, sketch binary")


def _likely(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Pairs (``a``, ``b``) whose estimate doesn't rule a link out."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                a, b = (np.frombuffer(b"".join(batch.column(name).to_pylist()), "<u2").reshape(batch.num_rows, -1) for name in ("sketch_a", "sketch_b"))
                value, error = estimate(a, b, *(batch.column(name).to_numpy().astype(float) for name in ("size_a", "size_b")), percent)
                yield batch.filter(pa.array(value >= percent / 100 - 4 * error)).select(["a", "b"])

    end = lambda name: sketches.select(F.col("node").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("n_shingles").alias(f"size_{name}"))
    close = (100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b"))
    return pairs.join(end("a"), "a").join(end("b"), "b").where(close).mapInArrow(keep, "a bigint, b bigint")


def _shingles(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The shingle sets of the nodes in ``rows``; of equal documents one is read."""
    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), pa.array([s.tobytes() for s in shingle_sets(batch.column("text"))], pa.binary())], ["node", "shingles"])

    return stored(docs.select("node", "text").join(rows.distinct(), "node", "left_semi").dropDuplicates(["node"]).mapInArrow(
        sets, "node bigint, shingles binary"), "shingle-sets")


def _with_sets(pairs: DataFrame, docs: DataFrame, a: str, b: str) -> DataFrame:
    """``pairs`` with the shingle sets of both ends as ``set_a`` and ``set_b``."""
    held = _shingles(docs, pairs.select(F.explode(F.array(a, b)).alias("node")))
    end = lambda name, column: held.select(F.col("node").alias(name), F.col("shingles").alias(column))
    return pairs.join(end(a, "set_a"), a).join(end(b, "set_b"), b)


def _confirmed(pairs: DataFrame, docs: DataFrame, percent: int) -> DataFrame:
    """Pairs that are linked by their full shingle sets."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked = []
            for a, b in zip(batch.column("set_a"), batch.column("set_b")):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                shared = len(np.intersect1d(a, b, assume_unique=True))
                linked.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    return _with_sets(pairs, docs, "a", "b").mapInArrow(compare, "a bigint, b bigint")


#: How a document stands to a pivot: linked, not linked, not linked (further edits), linked but not known to be so.
NEAR, FAR, FURTHER, NEW = range(4)


def edits(pivot: np.ndarray, shingles: np.ndarray, percent: int, usual: np.ndarray, made: np.ndarray) -> tuple[int, np.ndarray, np.ndarray]:
    """What tells a shingle set from a pivot's: :data:`NEAR` or :data:`FAR`, the first edits, and further ones if far.

    Edits are shingles that one of both sets lacks, those last that many make:
    ``usual`` ones, sorted, with how often each was ``made``. Two linked sets
    differ in few shingles, so if one of them is far from the pivot they must
    have made many of the same edits: by counting, two far sets have one of
    their first edits in common, and a far and a near set one of the near one's
    first and of the far one's first or further edits. That holds for any order
    of the edits; this one parts sets that have only usual edits in common.
    """
    changed = np.setxor1d(shingles, pivot, assume_unique=True)
    if len(usual):
        at = np.minimum(np.searchsorted(usual, changed), len(usual) - 1)
        changed = changed[np.argsort(np.where(usual[at] == changed, made[at], 0), kind="stable")]
    apart, whole = 100 - percent, 100 + percent
    # Sets linked to this one differ from it in fewer shingles than that.
    most = apart * len(shingles) // percent + 1
    first = min(-(-(whole * len(changed) + apart * (len(shingles) - len(pivot))) // (2 * whole)), most)
    if whole * len(changed) <= apart * (len(shingles) + len(pivot)):
        return NEAR, changed[:first], changed[:0]
    return FAR, changed[:first], changed[first:most]


def _centred(groups: DataFrame, docs: DataFrame) -> DataFrame:
    """``groups`` (``pivot``, ``node``, ``component``) with a better pivot each, its component and its usual edits.

    Among a few members of a group, drawn by hash, the one most like the others
    is the new pivot: it has the fewest edits of its own, which all others would
    share. The draw decides how fast sets are told apart, never which are linked.
    """
    def centre(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")]
        shingles, counts = np.unique(np.concatenate(sets), return_counts=True)
        # What the distances to all others add up to, less what is equal for all.
        apart = [len(sets) * len(s) - 2 * counts[np.searchsorted(shingles, s)].sum() for s in sets]
        best = int(np.lexsort((group.column("node").to_numpy(), apart))[0])
        counts[np.searchsorted(shingles, sets[best])] *= -1
        made = np.where(counts < 0, len(sets) + counts, counts)
        usual = made > 1
        return pa.table({"pivot": group.column("pivot").slice(0, 1), "centre": group.column("node").slice(best, 1),
                         "centre_component": group.column("component").slice(best, 1),
                         "usual": pa.array([shingles[usual].tobytes()], pa.binary()),
                         "made": pa.array([made[usual].astype(np.uint8).tobytes()], pa.binary())})

    turn = F.row_number().over(Window.partitionBy("pivot").orderBy(F.xxhash64("node"), "node"))
    drawn = stored(groups.withColumn("turn", turn).where(F.col("turn") <= DRAWN).drop("turn"), "drawn-members")
    centres = stored(drawn.join(_shingles(docs, drawn.select("node")), "node").groupBy("pivot").applyInArrow(
        centre, "pivot bigint, centre bigint, centre_component bigint, usual binary, made binary"), "centres")
    return groups.join(centres, "pivot").where("node != centre").drop("pivot").withColumnRenamed("centre", "pivot")


def _edited_alike(pairs: DataFrame, docs: DataFrame, percent: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of different components that made an edit of the same pivot, and new links to pivots.

    ``pairs`` are those of :func:`_centred`.
    """
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, roles, rows = [], [], [], []
            pivots, components, theirs = (batch.column(name).to_numpy() for name in ("pivot", "component", "centre_component"))
            for i, (a, b, usual, made) in enumerate(zip(*(batch.column(name) for name in ("set_a", "set_b", "usual", "made")))):
                a, b, usual = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b, usual))
                role, first, further = edits(a, b, percent, usual, np.frombuffer(made.as_buffer(), np.uint8))
                seed = mix(pivots[i:i + 1].view(np.uint64))
                parts = [(role, mix(first ^ seed)), (FURTHER, mix(further ^ seed))]
                if role == NEAR and components[i] != theirs[i]:
                    parts.append((NEW, pivots[i:i + 1]))
                for role, part in parts:
                    keys.append(part.view(np.int64))
                    sizes.append(len(part))
                    roles.append(role)
                    rows.append(i)
            if rows:
                row = np.repeat(rows, sizes)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(keys)), batch.column("node").take(pa.array(row)), pa.array(components[row]),
                     pa.array(np.repeat(roles, sizes).astype(np.int32))], ["edit", "node", "component", "role"])

    made = stored(_with_sets(pairs, docs, "pivot", "node").mapInArrow(
        find, "edit bigint, node bigint, component bigint, role int"), "edits")
    contested = made.where(F.col("role") != NEW).groupBy("edit").agg(
        F.min("component").alias("least"), F.max("component").alias("most")).where("least < most").select("edit")
    shared = stored(made.where(F.col("role") != NEW).join(contested, "edit", "left_semi"), "shared-edits")
    x, y = shared.where(F.col("role") != NEAR).alias("x"), shared.where(F.col("role") != FURTHER).alias("y")
    alike = x.join(y, "edit").where("x.component != y.component").where(
        (F.col("y.role") == NEAR) | ((F.col("x.role") == FAR) & (F.col("x.node") < F.col("y.node"))))
    return (alike.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct(),
            made.where(F.col("role") == NEW).select(F.col("edit").alias("a"), F.col("node").alias("b")))


def near_duplicates(docs: DataFrame, percent: int = 80) -> DataFrame:
    """``row_id``, ``row_text``, ``n_shingles``, ``component`` and ``kept`` of each document.

    Documents are linked if they share at least ``percent`` of 100 shingles.
    ``docs`` has ``row_id``, ``row_text`` (see :func:`with_row_key`) and
    ``text``. Each different pair of both is a document of its own, also if its
    id is null or repeated. ``component`` is the smallest id reached over
    links; ``kept`` marks the smallest pair reached, in all rows that have it.

    Equal sets are compared once. In each band
    bucket all members are first held against its smallest. Members that are
    still in different components are then held against a pivot, and only those
    that differ from it in the same way are compared, so a group of copies
    costs as much as it has members, also where few of them are linked.
    """
    docs, n_bands = docs.withColumn("node", F.xxhash64("row_id", "row_text")), bands(percent)
    sketched = stored(_sketches(docs, n_bands * ROWS), "sketches")
    same_set = ["n_shingles", "set_sum", "set_least"]
    pair = F.struct("row_id", "row_text")
    classes = stored(sketched.where("n_shingles > 0").groupBy(*same_set).agg(
        F.min(pair).alias("least"), F.min_by("node", pair).alias("node"), F.first("sketch").alias("sketch")), "distinct-sets")

    band = lambda i: F.substring("sketch", i * 2 * ROWS + 1, 2 * ROWS)
    keys = [F.when(band(i) != F.lit(b"\xff" * 2 * ROWS), F.xxhash64(F.lit(i), band(i))) for i in range(n_bands)]
    banded = classes.select("node", F.explode(F.array_compact(F.array(*keys))).alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("members")).where("members > 1")
    members = stored(banded.join(shared.select("band", "hub"), "band"), "band-members")

    def verify(pairs: DataFrame) -> DataFrame:
        return stored(_confirmed(stored(_likely(pairs, classes, percent), "likely-pairs"), docs, percent), "links")

    links = verify(members.where("hub < node").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct())
    found = connected_components(links)
    grouped = stored(members.select("band", "node").join(found, "node", "left").select(
        "band", "node", F.coalesce("component", "node").alias("component")), "grouped-members")
    # A band with several components takes its largest one's root as the pivot, so that a large group has few pivots.
    sizes = grouped.groupBy("component").agg((F.count("*") * 2 ** 20 + F.pmod(F.xxhash64("component"), F.lit(2 ** 20))).alias("size"))
    pivots = grouped.select("band", "component").distinct().join(sizes, "component").groupBy("band").agg(
        F.max_by("component", "size").alias("pivot"), F.count("*").alias("components")).where("components > 1")
    apart = stored(grouped.join(pivots, "band").select("pivot", "node", "component").distinct(), "apart")
    rest, near = _edited_alike(_centred(apart, docs), docs, percent)
    found = connected_components(links.union(near).union(verify(rest)))

    linked = stored(classes.select("node", "least").join(found, "node"), "linked-sets")
    smallest = linked.groupBy("component").agg(F.min("least").alias("smallest"))
    first = linked.join(smallest, "component").select("node", "smallest")
    labelled = classes.join(first, "node", "left").select(*same_set, F.coalesce("smallest", "least").alias("smallest"))
    return sketched.join(labelled, same_set, "left").withColumn("smallest", F.coalesce("smallest", pair)).select(
        "row_id", "row_text", "n_shingles", F.col("smallest.row_id").alias("component"), (F.col("smallest") == pair).alias("kept"))


def near_duplicate_report(spark: SparkSession, data_dir: str, percent: int = 85) -> DataFrame:
    """The near-duplicate class of every document; the smallest id of a class is kept."""
    return near_duplicates(with_row_key(documents(spark, data_dir)), percent).select(
        F.col("row_id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"), "kept")
