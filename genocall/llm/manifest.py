"""A Merkle manifest of a table: one digest for all rows, and a proof for each.

Rows are leaves, ordered inside their group (a language, say). Every run of
``FAN`` neighbours is hashed into a parent until one node of the group is left;
the groups' nodes are hashed together likewise. The digests travel by
time-forward processing: nodes are labelled (level, place), children before
parents, and a priority queue ordered by label hands each digest to its parent.
A sweep in reverse order hands each node the part of the proof above it.

The queue has two parts. Subtrees of a few thousand leaves fit in memory
and keep theirs in a heap. Between subtrees, digests are written to a table and
shuffled by the label of the subtree that receives them, so a tree of any size
takes a few rounds and no task holds more than one subtree.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genocall.llm.text import ascii_lower, documents, stored

#: Children of a node.
FAN = 8
#: Levels of a subtree that one task computes; it has up to ``FAN ** LEVELS_PER_TASK`` leaves.
LEVELS_PER_TASK = 4
#: Rows that one task orders at a time.
ROWS_PER_RANGE = 100_000


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value: Column) -> Column:
    """A field of a leaf: its UTF-8 length, a colon and the value; ``-`` for null."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    return F.sha2(F.concat(*map(field, values)), 256)


def sweep_up(leaves: list[str], levels: int | None) -> list[list[str]]:
    """The digests of each level over ``leaves``, leaves first.

    With ``levels`` the subtree is part of a larger one and has exactly so many
    levels above its leaves; without, it ends at a single node.
    """
    queue = [(0, place, value) for place, value in enumerate(leaves)]
    done: list[list[str]] = [[]]
    while queue:
        level, place, value = heapq.heappop(queue)
        if level == len(done):
            done.append([])
        done[level].append(value)
        last_of_level = not queue or queue[0][0] > level
        ends_run = place % FAN == FAN - 1 or last_of_level
        ends_tree = level == levels if levels is not None else last_of_level and place == 0
        if ends_run and not ends_tree:
            heapq.heappush(queue, (level + 1, place // FAN, digest(*done[level][place - place % FAN:])))
    return done


def sweep_down(done: list[list[str]], above: list[str]) -> list[list[str]]:
    """For each leaf the siblings on its way to the root, as left and right part of each run.

    ``above`` is that list for the subtree's top node.
    """
    proofs = [above]
    for level in range(len(done) - 2, -1, -1):
        below = []
        for place in range(len(done[level])):
            start = place - place % FAN
            run = done[level][start:start + FAN]
            below.append(["".join(run[:place - start]), "".join(run[place - start + 1:]), *proofs[place // FAN]])
        proofs = below
    return proofs


def fold(leaf: str, proof: list[str]) -> str:
    """The root that follows from ``leaf`` and its siblings."""
    for left, right in zip(proof[::2], proof[1::2]):
        leaf = digest(left, leaf, right)
    return leaf


def number_leaves(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Add ``place``, each row's exact place in its ``group`` from 0, and ``size``, the group's rows.

    The rows are cut into ranges of similar size along (``group``, ``order``);
    they are numbered inside a range and the range's offset is added, so a group
    may hold any share of them.
    """
    ranges = rows.count() // ROWS_PER_RANGE + 1
    cut = stored(rows.repartitionByRange(ranges, group, *order).withColumn("_range", F.spark_partition_id()), "ranges")
    counts = cut.groupBy(group, "_range").count()
    before = Window.partitionBy(group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(F.col(group).alias("_group"), F.col("_range").alias("_part"),
                            F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"),
                            F.sum("count").over(Window.partitionBy(group)).alias("size"))
    inside = F.row_number().over(Window.partitionBy(group, "_range").orderBy(*order)) - 1
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_range") == F.col("_part"))
    return cut.withColumn("_inside", inside).join(offsets, same).withColumn(
        "place", F.col("_inside") + F.col("_offset")).drop("_range", "_inside", "_group", "_part", "_offset")


class Rounds:
    """The subtrees' part of the queue: which subtree a node belongs to, and what one task makes of a subtree.

    A subtree has ``levels`` levels above its leaves, and fewer only if it is the whole tree.
    """

    def __init__(self, levels: int):
        self.levels, self.leaves = levels, FAN ** levels

    def addressed(self, nodes: DataFrame) -> DataFrame:
        return nodes.withColumn("subtree", F.floor(F.col("place") / self.leaves).cast("long"))

    def digests(self, frame: pd.DataFrame) -> list[list[str]]:
        return sweep_up(frame["digest"].tolist(), self.levels if frame["size"].iloc[0] > self.leaves else None)

    def top(self, frame: pd.DataFrame) -> pd.DataFrame:
        """The top node of one subtree, addressed to its parent."""
        top = self.digests(frame.sort_values("place"))[-1][0]
        size = -(-int(frame["size"].iloc[0]) // self.leaves)
        return pd.DataFrame({"tree": frame["tree"].iloc[:1], "place": frame["subtree"].iloc[:1], "digest": top, "size": size})

    def proofs(self, frame: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
        """The proof of each node of one subtree, given that of its top node."""
        frame = frame.sort_values("place")
        return frame.assign(proof=sweep_down(self.digests(frame), list(tops["proof"].iloc[0])))

    def checks(self, root: str) -> Callable[[pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        """Digests each leaf's proof, and folds the leaf as found with it."""
        def check(frame: pd.DataFrame, tops: pd.DataFrame) -> pd.DataFrame:
            leaves = self.proofs(frame, tops)
            return pd.DataFrame({
                "id": leaves["id"], "tree": leaves["tree"], "leaf": leaves["digest"], "root": root,
                "proof_sha256": [digest(*proof) for proof in leaves["proof"]],
                "folded_root": [fold(leaf, proof) for leaf, proof in zip(leaves["found"], leaves["proof"])]})
        return check

    def grow(self, leaves: DataFrame) -> list[DataFrame]:
        """Rounds of nodes from ``leaves`` (``tree``, ``place``, ``digest``, ``size``) to one node for each tree."""
        rounds = [self.addressed(leaves)]
        while True:
            tops = stored(rounds[-1].groupBy("tree", "subtree").applyInPandas(lambda frame: self.top(frame), NODE), "nodes")
            rounds.append(self.addressed(tops))
            if tops.where("size > 1").isEmpty():
                return rounds

    def hand_down(self, nodes: DataFrame, above: DataFrame, deliver: Callable | None = None, schema: str | None = None) -> DataFrame:
        """What ``deliver`` makes of each subtree of ``nodes`` and its top node's ``proof`` in ``above``; by default proofs."""
        keys = above.select("tree", F.col("place").alias("subtree"), "proof")
        schema = schema or ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in nodes.schema) + ", proof array<string>"
        pairs = nodes.groupBy("tree", "subtree").cogroup(keys.groupBy("tree", "subtree"))
        return pairs.applyInPandas(deliver or (lambda frame, tops: self.proofs(frame, tops)), schema)


NODE = "tree string, place long, digest string, size long"
CHECKED = "id long, tree string, leaf string, root string, proof_sha256 string, folded_root string"


def manifest(rows: DataFrame, levels: int = LEVELS_PER_TASK) -> DataFrame:
    """Check rows against the manifest of their table.

    ``rows`` have an ``id``, a ``tree`` (group, string), ``digest`` (the leaf
    that the manifest records) and ``found`` (the leaf as the table holds it
    now). Leaves are ordered by id, then digest, nulls first; equal rows take
    neighbouring places. Returns ``id``, ``leaf``, ``subroot``, ``root``,
    ``proof_sha256``, ``folded_root`` and ``verified``. No rows give no rows.
    ``levels`` says how many levels of the tree one task computes.
    """
    # Trees are named by their place in the order of groups, null first.
    placed = stored(number_leaves(rows, "tree", ["id", "digest", "found"]).withColumn(
        "tree", F.coalesce(F.concat(F.lit("="), "tree"), F.lit(""))), "leaves")
    tasks = Rounds(levels)
    rounds = tasks.grow(placed)
    tops = rounds[-1].select(F.lit("").alias("top"), F.col("tree").alias("name"), "digest")
    groups = number_leaves(tops, "top", ["name"]).select(F.col("top").alias("tree"), "place", "digest", "size", "name")
    upper = tasks.grow(groups)
    first = upper[-1].first()
    if first is None:
        return rows.sparkSession.createDataFrame([], REPORT)
    proofs = upper[-1].withColumn("proof", F.array().cast("array<string>"))
    for nodes in reversed(upper[:-1]):
        proofs = tasks.hand_down(nodes, proofs)
    subroots = stored(proofs.select(F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "proof", "digest"), "subroots")
    proofs = subroots
    for nodes in reversed(rounds[1:-1]):
        proofs = stored(tasks.hand_down(nodes, proofs), "proofs")
    checked = tasks.hand_down(rounds[0], proofs, tasks.checks(first["digest"]), CHECKED)
    # One row for each group of leaves.
    return checked.join(subroots.select("tree", F.col("digest").alias("subroot")), "tree").select(
        "id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified"))


REPORT = ("id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean")


def manifest_report(spark: SparkSession, data_dir: str, levels: int = LEVELS_PER_TASK) -> DataFrame:
    """Check that the manifest of all documents shows a change of letter case.

    In every third document (by a checksum of its id) the text's A-Z are
    lower-cased after the manifest is made; those whose text thereby changes
    don't verify.
    """
    docs = documents(spark, data_dir)
    rest = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    changed = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, ascii_lower(F.col("text"))).otherwise(F.col("text"))
    rows = docs.select(F.col("doc_id").alias("id"), F.col("lang").alias("tree"), leaf_digest(*rest, F.col("text")).alias("digest"),
                       leaf_digest(*rest, changed).alias("found"))
    return manifest(stored(rows, "digests"), levels).withColumnRenamed("id", "doc_id")
