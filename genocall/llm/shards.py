"""Shards chosen by weighted rendezvous hashing of a stable record key.

Every shard draws a number from the record's key and its own; the highest
weighted draw wins. Adding a shard therefore only moves the records that the
new shard wins, and a shard's share follows its weight.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genocall.llm.text import documents

#: Rows that one task numbers at a time.
ROWS_PER_BUCKET = 200_000


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (int, 0 to ``len(weights) - 1``) of a record with this key.

    Null is a key like any other. A shard of weight 0 gets nothing.
    """
    def draw(shard: int, weight: float) -> Column:
        bits = F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11)
        share = (bits + F.lit(0.5)) / F.lit(float(2 ** 53))
        return F.struct((F.lit(float(weight)) / -F.log(share)).alias("score"), F.lit(-shard).alias("shard"))

    drawn = [draw(shard, weight) for shard, weight in enumerate(weights) if weight > 0]
    return -(F.greatest(*drawn) if len(drawn) > 1 else drawn[0])["shard"]


def number_within(rows: DataFrame, group: str, order: Sequence[str], slot: str = "slot") -> DataFrame:
    """Number the rows of each group from 0 without gaps, in ``slot``.

    A group may hold any share of the rows: each is cut into buckets by the
    hash of the ``order`` columns, rows are numbered inside their bucket, and
    the bucket's offset in its group is added. Ties get arbitrary neighbouring
    numbers.
    """
    buckets = rows.count() // ROWS_PER_BUCKET + 1
    cut = rows.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = cut.groupBy(group, "_bucket").count().select(
        group, "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_offset"))
    inside = F.row_number().over(Window.partitionBy(group, "_bucket").orderBy(*order))
    return cut.withColumn("_inside", inside).join(offsets, [group, "_bucket"]).withColumn(
        slot, F.col("_offset") + F.col("_inside") - 1).drop("_bucket", "_offset", "_inside")


def shard_plan(spark: SparkSession, data_dir: str, n_shards: int = 16) -> DataFrame:
    """Shard, place in the shard and shard after growth by one, of every document.

    Shards depend on the document's id and the number of shards alone.
    ``size`` is what the record takes: the text's UTF-8 bytes and one more.
    """
    docs = documents(spark, data_dir).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    placed = docs.select("*", F.lit("key").alias("law"),
                         rendezvous_shard(F.col("doc_id"), [1.0] * n_shards).alias("shard"),
                         rendezvous_shard(F.col("doc_id"), [1.0] * (n_shards + 1)).alias("grown_shard"))
    return number_within(placed, "shard", ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
