"""Removes lines that many documents share.

Documents arrive in batches. Each batch's line hashes become a sorted run; a
level that has collected ``fanout`` runs is merged into one run of the next
level, so that a hash is rewritten a logarithmic number of times and a lookup
meets few runs. A batch is then anti-joined with the runs by a merge of the
two sorted sides.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.llm.text import SPACE_CHARS, ascii_lower, documents, stored, with_row_key

#: Shorter lines are never removed.
MIN_LENGTH = 20


def line_keys(text: Column, min_length: int = MIN_LENGTH) -> Column:
    """For each line of ``text`` the hash it is compared by, null for short lines.

    Lines are compared without the white space around them and with A-Z
    lower-cased.
    """
    def key(line: Column) -> Column:
        return F.when(F.char_length(line) >= min_length, F.xxhash64(line))

    trimmed = F.transform(F.split(ascii_lower(text), "\n", -1), lambda line: F.btrim(line, F.lit(SPACE_CHARS)))
    return F.transform(trimmed, key)


class LineRuns:
    """Levelled sorted runs of line hashes in the session's shared work folder.

    A run has one row per ``line_key`` with the number of documents that hold
    the line (``docs``) and the largest id among them (``owner``).
    """

    def __init__(self, fanout: int = 3) -> None:
        self.fanout = fanout
        self.levels: list[list[DataFrame]] = []

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (``row_id``, ``line_key``) rows, one for each document and line."""
        run = lines.groupBy("line_key").agg(F.count("*").alias("docs"), F.max("row_id").alias("owner"))
        for level in range(len(self.levels) + 1):
            if level == len(self.levels):
                self.levels.append([])
            run = stored(run.sortWithinPartitions("line_key"), f"line-run-{level}")
            self.levels[level].append(run)
            if len(self.levels[level]) < self.fanout:
                return
            run, self.levels[level] = self._merge(self.levels[level]), []

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.union, runs).groupBy("line_key").agg(
            F.sum("docs").alias("docs"), F.max("owner").alias("owner"))

    def shared(self, min_docs: int) -> DataFrame:
        """Lines that at least ``min_docs`` documents hold, over all levels."""
        return self._merge([run for level in self.levels for run in level]).where(F.col("docs") >= min_docs)


def drop_shared_lines(docs: DataFrame, min_docs: int = 3, batches: int = 4) -> DataFrame:
    """Keep a line that ``min_docs`` or more documents hold in its largest ``doc_id`` only.

    Returns a row for each of ``docs``: ``doc_id``, ``text`` (the remaining
    lines, or null for a null text), ``n_lines``, ``n_dropped`` and all other
    columns in a struct ``rest``. A null or
    empty text is one empty line. A null id counts as the smallest; rows with
    equal ids are documents of their own, and all of them keep the lines that
    their id keeps.
    """
    keyed = with_row_key(docs)
    placed = keyed.select("row_id", "row_text", F.posexplode_outer(line_keys(F.col("text"))).alias("place", "line_key"))
    lines = stored(placed.where("line_key IS NOT NULL").withColumn(
        "batch", F.pmod(F.xxhash64("row_id", "row_text"), F.lit(batches)).cast("int")), "lines", "batch")
    runs = LineRuns()
    for batch in range(batches):
        one = lines.where(F.col("batch") == batch)
        runs.add(one.dropDuplicates(["row_id", "row_text", "line_key"]).select("row_id", "line_key"))
    shared = runs.shared(min_docs).withColumnRenamed("line_key", "shared_key")
    repeated = (F.col("line_key") == F.col("shared_key")) & (F.col("row_id") < F.col("owner"))
    dropped = lines.join(shared.hint("merge"), repeated, "left_semi").groupBy("row_id", "row_text").agg(
        F.collect_set("place").alias("dropped"))
    split = keyed.join(dropped, ["row_id", "row_text"], "left").select(
        "doc_id", "text", "rest", "dropped", F.split(F.coalesce("text", F.lit("")), "\n", -1).alias("lines"))
    left = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    return split.withColumn("left", left).select(
        "doc_id", "rest",
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(
            F.array_join(F.transform("left", lambda i: F.get("lines", i)), "\n")).alias("text"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(F.size("dropped"), F.lit(0)).cast("long").alias("n_dropped"))


def line_dedup_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines found and dropped in every document, with a hash of what is left."""
    return drop_shared_lines(documents(spark, data_dir)).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
