"""Exact duplicates by a 128-bit content hash, with the bytes compared.

Texts are grouped by their hash and, inside it, by the text itself, so two
texts that share a hash but differ in a byte are never taken for copies. Copies
are counted where they are read, before the shuffle: each task sends a text
once, however often it holds it. A row then finds its group by two digests of
the text; groups that hold a large share of all rows are joined by broadcast,
so no task receives a whole group.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.llm.text import ascii_lower, documents, stored

#: A group with at least this share of all rows is joined by broadcast; at most 1 / share groups are that large.
LARGE_SHARE = 0.001
GROUP_KEY = ["content_hash", "text_sha256"]


def content_hash(text: Column) -> Column:
    """The 128-bit hash that brings equal texts together."""
    return F.unhex(F.md5(text))


def _normalised(docs: DataFrame, hashed: Callable[[Column], Column]) -> DataFrame:
    text = ascii_lower(F.coalesce("text", F.lit("")))
    return docs.select("doc_id", text.alias("body")).select("doc_id", "body", hashed(F.col("body")).alias("content_hash"))


def duplicate_groups(docs: DataFrame, keep: str = "smallest", hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """``content_hash``, ``text_sha256``, ``keep_id`` and ``group_size`` of each different text.

    Texts are equal if they are identical once A-Z are lower-cased; null counts
    as empty. ``keep_id`` is the ``smallest`` or ``largest`` id; null only if
    no row of the group has an id.
    """
    chosen = {"smallest": F.min, "largest": F.max}[keep]
    groups = _normalised(docs, hashed).groupBy("content_hash", "body").agg(
        chosen("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
    return groups.select("content_hash", F.sha2("body", 256).alias("text_sha256"), "keep_id", "group_size")


def exact_duplicates(docs: DataFrame, keep: str = "smallest", hashed: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For each row of ``docs`` its group: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    Rows that repeat both id and text count one by one in ``group_size`` and
    share their ``kept``; :func:`drop_exact_duplicates` leaves one of them.
    """
    groups = stored(duplicate_groups(docs, keep, hashed), "duplicate-groups")
    rows = stored(_normalised(docs, hashed).select("doc_id", "content_hash", F.sha2("body", 256).alias("text_sha256")), "digests")
    large = groups.where(F.col("group_size") >= LARGE_SHARE * rows.count())
    few = F.broadcast(large.select(*GROUP_KEY))
    found = rows.join(F.broadcast(large), GROUP_KEY).unionByName(
        rows.join(few, GROUP_KEY, "left_anti").join(groups.join(few, GROUP_KEY, "left_anti"), GROUP_KEY))
    return found.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each different text, its columns as they were."""
    row = F.struct(*docs.columns)
    whole = docs.select(row.alias("row"), F.col("doc_id").alias("id"), ascii_lower(F.coalesce("text", F.lit(""))).alias("body"))
    keyed = whole.select("row", "id", content_hash(F.col("body")).alias("content_hash"), F.sha2("body", 256).alias("text_sha256"))
    kept = duplicate_groups(docs, keep).select(*GROUP_KEY, "keep_id")
    same = [keyed[name] == kept[name] for name in GROUP_KEY] + [keyed["id"].eqNullSafe(kept["keep_id"])]
    return keyed.join(kept, same, "left_semi").dropDuplicates(GROUP_KEY).select("row.*")


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exact duplicates among all documents; of each group the largest id stays."""
    return exact_duplicates(documents(spark, data_dir), "largest")


DUPLICATE_REPORT_SQL = """
WITH d AS (SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
           FROM documents)
SELECT doc_id, max(doc_id) OVER g AS keep_id, count(*) OVER g AS group_size,
       doc_id = max(doc_id) OVER g AS kept, sha256(body) AS text_sha256
FROM d WINDOW g AS (PARTITION BY body)
"""
