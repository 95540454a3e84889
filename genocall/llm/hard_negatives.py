"""Hard negatives: rows of another label that score just below an anchor's positives.

A threshold join finds, for an anchor, all rows whose inner product reaches a
threshold. It keeps an inverted index of the rows' components. A row's first
components are left out of the index as long as their norm shows that they
can't reach the threshold alone. The index gives partial scores; a pair is
dropped when even the norms of what was left out can't lift it to the
threshold, and only the others are scored in full. Thresholds start high and
are lowered for the anchors whose windows haven't filled.

Rows and anchors are cut into blocks. Each pair of blocks is one group of a
shuffle and returns a few rows for each anchor, so no task sees more than two
blocks and nothing is broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genocall.llm.text import stored

#: Rows of a block, and anchors of a block.
ROW_BLOCK = 8192
ANCHOR_BLOCK = 2048
#: Components that the index adds up at a time.
STEP = 8
#: Thresholds tried in turn, as shares of the highest score that an anchor could reach in a block.
LEVELS = (0.6, 0.4, 0.25, 0.1)
#: Room for rounding in bounds computed from norms.
SLACK = 1 + 1e-9


class ThresholdIndex:
    """Finds the rows of a matrix whose inner products reach thresholds of at least ``share`` times both norms' bound."""

    def __init__(self, rows: np.ndarray, least: float):
        """``least`` is the lowest threshold divided by the norm of its anchor, over all anchors to come."""
        self.order = np.argsort((rows ** 2).sum(axis=0), kind="stable")
        values = rows[:, self.order]
        norms = np.sqrt(np.cumsum(values ** 2, axis=1)) * SLACK
        omitted = (norms < least).sum(axis=1) // STEP * STEP
        self.row = np.argsort(omitted, kind="stable")
        self.values, self.omitted = values[self.row], omitted[self.row]
        self.left_out = np.where(self.omitted > 0, norms[self.row, np.maximum(self.omitted, 1) - 1], 0.0)

    def search(self, anchors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchor, row and score of each pair that reaches the anchor's threshold."""
        anchors = anchors[:, self.order]
        partial = np.zeros((len(anchors), len(self.row)))
        for start in range(0, anchors.shape[1], STEP):
            listed = np.searchsorted(self.omitted, start, side="right")
            partial[:, :listed] += anchors[:, start:start + STEP] @ self.values[:listed, start:start + STEP].T
        norms = np.concatenate([np.zeros((len(anchors), 1)), np.sqrt(np.cumsum(anchors ** 2, axis=1)) * SLACK], axis=1)
        reach = partial + norms[:, self.omitted] * self.left_out
        found, at = np.nonzero(reach >= thresholds[:, None])
        scores = partial[found, at]
        for start in range(0, int(self.omitted.max(initial=0)), STEP):
            rest = np.flatnonzero(self.omitted[at] > start)
            part = slice(start, start + STEP)
            scores[rest] += np.einsum("ij,ij->i", anchors[found[rest], part], self.values[at[rest], part])
        right = scores >= thresholds[found]
        return found[right], self.row[at[right]], scores[right]


def best(group: np.ndarray, score: np.ndarray, key: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores of each group, ties by smaller key."""
    order = np.lexsort((key, -score, group))
    ranked = group[order]
    rank = np.arange(len(order)) - np.searchsorted(ranked, ranked)
    return order[rank < count]


def search_lowering(rows: np.ndarray, anchors: np.ndarray, floor: np.ndarray, settle: Callable) -> None:
    """Search with falling thresholds, down to each anchor's ``floor``, until all are settled.

    ``settle`` gets the anchors still searched for, whether each is at its floor,
    and the pairs found (place among those anchors, row, score). It says which
    anchors are done.
    """
    norms = np.linalg.norm(anchors, axis=1)
    highest = norms * np.linalg.norm(rows, axis=1).max(initial=0)
    left = np.arange(len(anchors))
    for level in (*LEVELS, None):
        if len(left):
            thresholds = floor[left] if level is None else np.maximum(level * highest[left], floor[left])
            least = np.min(thresholds / np.where(norms[left] > 0, norms[left], 1))
            found = ThresholdIndex(rows, least).search(anchors[left], thresholds)
            left = left[~settle(left, thresholds <= floor[left], *found)]


def _matrix(table: pa.Table, width: int) -> np.ndarray:
    """The vectors of a block, filled up with zeros to the same length."""
    column = table.column("vector").combine_chunks()
    sizes = np.diff(column.offsets.to_numpy())
    out = np.zeros((len(sizes), width))
    out[np.arange(width) < sizes[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return out


def _block(rows: pa.Table, anchors: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    width = max(int(np.diff(t.column("vector").combine_chunks().offsets.to_numpy()).max(initial=0)) for t in (rows, anchors))
    return _matrix(rows, width), _matrix(anchors, width)


def _columns(kinds: dict[str, type], parts: list[tuple]) -> pa.Table:
    """A table of the pieces' columns, one below the other."""
    empty = tuple(np.zeros(0, kind) for kind in kinds.values())
    return pa.table({name: np.concatenate(column) for name, column in zip(kinds, zip(empty, *parts))})


def _positives(count: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of the anchor's own label in a block, the anchor left out."""
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        parts = []
        matrix, wanted = _block(rows, anchors)
        ids, labels, anchor_ids, anchor_labels = (t.column(name).to_numpy() for t in (rows, anchors) for name in ("vec_id", "label"))
        for label in np.intersect1d(labels, anchor_labels):
            row_ids, own_ids = ids[labels == label], anchor_ids[anchor_labels == label]

            def settle(left, at_floor, a, r, score):
                other = row_ids[r] != own_ids[left[a]]
                a, r, score = a[other], r[other], score[other]
                done = at_floor | (np.bincount(a, minlength=len(left)) >= count)
                top = best(a, score, row_ids[r], count)
                top = top[done[a[top]]]
                parts.append((own_ids[left[a[top]]], row_ids[r[top]], score[top]))
                return done

            search_lowering(matrix[labels == label], wanted[anchor_labels == label], np.full(len(own_ids), -np.inf), settle)
        return _columns({"anchor_id": np.int64, "vec_id": np.int64, "score": np.float64}, parts)
    return find


def _negatives(count: int, low: int, high: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """The best rows of other labels in a block, for each positive's window of scores."""
    def find(rows: pa.Table, anchors: pa.Table) -> pa.Table:
        parts = []
        matrix, wanted = _block(rows, anchors)
        ids, labels, anchor_ids, anchor_labels = (t.column(name).to_numpy() for t in (rows, anchors) for name in ("vec_id", "label"))
        windows = anchors.column("windows").combine_chunks()
        sizes = np.diff(windows.offsets.to_numpy())
        tops = np.full((len(sizes), int(sizes.max(initial=0))), np.nan)
        tops[np.arange(tops.shape[1]) < sizes[:, None]] = windows.flatten().to_numpy(zero_copy_only=False)

        def settle(left, at_floor, a, r, score):
            other = labels[r] != anchor_labels[left[a]]
            a, r, score = a[other], r[other], score[other]
            filled, chosen = np.ones(len(left), bool), []
            for top in tops[left].T:
                inside = np.flatnonzero((low * top[a] <= 100 * score) & (100 * score <= high * top[a]))
                filled &= np.isnan(top) | (np.bincount(a[inside], minlength=len(left)) >= count)
                chosen.append((top, inside[best(a[inside], score[inside], ids[r[inside]], count)]))
            done = at_floor | filled
            for top, pairs in chosen:
                pairs = pairs[done[a[pairs]]]
                parts.append((anchor_ids[left[a[pairs]]], top[a[pairs]], ids[r[pairs]], score[pairs]))
            return done

        search_lowering(matrix, wanted, np.nanmin(tops, axis=1, initial=np.inf) * low / 100 / SLACK - 1e-6, settle)
        return _columns({"anchor_id": np.int64, "positive_score": np.float64, "negative_id": np.int64, "score": np.float64}, parts)
    return find


def searchable(rows: DataFrame) -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` (whole numbers) of the rows that take part.

    Rows with a null id, label or vector, or a null or non-finite component,
    don't. Equal rows count once.
    """
    whole = F.col("embedding").cast("array<double>")
    usable = F.forall(whole, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull()).where(usable)
            .select(F.col("vec_id").cast("long"), F.col("label").cast("long"),
                    F.transform(whole, lambda x: F.floor(x * 256).cast("double")).alias("vector")).distinct())


def _meet(rows: DataFrame, anchors: DataFrame, find: Callable, schema: str, row_blocks: int, anchor_blocks: int) -> DataFrame:
    """What ``find`` returns for each pair of a block of rows and a block of anchors."""
    def blocks(table: DataFrame, own: str, count: int, other: str, copies: int) -> DataFrame:
        return (table.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    left = blocks(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy("row_block", "anchor_block")
    right = blocks(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy("row_block", "anchor_block")
    return left.cogroup(right).applyInArrow(find, schema)


def _top(rows: DataFrame, group: list[str], order: list, count: int, rank: str) -> DataFrame:
    return rows.withColumn(rank, F.row_number().over(Window.partitionBy(*group).orderBy(*order))).where(F.col(rank) <= count)


def hard_negatives(rows: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and positive, the best rows of other labels that score in the positive's window.

    ``rows`` are those of :func:`searchable`; ``is_anchor`` is a condition on
    them. A row's score is its inner product with the anchor; ties go to the
    smaller id. An anchor's positives are its ``positives`` best other rows of
    its label. A negative's score lies between ``low`` and ``high`` percent of
    the positive's. Vectors of unequal length are compared as if filled up with
    zeros. Scores are exact below 2**53.
    """
    rows = stored(rows, "vectors")
    anchors = rows.where(is_anchor)
    # Of equal vectors with one label only the smallest ids can be chosen.
    searched = stored(_top(rows, ["label", "vector"], ["vec_id"], max(positives + 1, negatives), "_copy").drop("_copy"), "searched")
    row_blocks, anchor_blocks = searched.count() // ROW_BLOCK + 1, anchors.count() // ANCHOR_BLOCK + 1
    near = _meet(searched, anchors, _positives(positives), "anchor_id long, vec_id long, score double", row_blocks, anchor_blocks)
    chosen = stored(_top(near, ["anchor_id"], [F.desc("score"), "vec_id"], positives, "_rank").select(
        "anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")
    # No score lies between two shares of a negative number, the higher share first.
    windows = chosen.where("positive_score >= 0").groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("windows"))
    below = _meet(searched, anchors.join(windows, "vec_id"), _negatives(negatives, low, high),
                  "anchor_id long, positive_score double, negative_id long, score double", row_blocks, anchor_blocks)
    best_below = _top(below, ["anchor_id", "positive_score"], [F.desc("score"), "negative_id"], negatives, "rank")
    return chosen.join(best_below, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", F.col("positive_score").cast("long").alias("positive_score"),
        F.col("score").cast("long").alias("negative_score"))


def hard_negative_report(spark: SparkSession, data_dir: str, anchors_every: int = 50, relabel_every: int = 7, labels: int = 10) -> DataFrame:
    """Hard negatives for every ``anchors_every``-th embedding among all of them.

    Every ``relabel_every``-th row gets the next label first, so some near rows
    carry a wrong label, as in hand-labelled data.
    """
    rows = spark.read.parquet(f"{data_dir}/embeddings.parquet").select("vec_id", "label", "embedding")
    moved = F.when(F.col("vec_id") % relabel_every == 0, (F.col("label") + 1) % labels).otherwise(F.col("label"))
    return hard_negatives(searchable(rows.withColumn("label", moved)), f"vec_id % {anchors_every} = 0")
