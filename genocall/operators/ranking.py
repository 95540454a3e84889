"""Exact positions within a few huge groups, without sorting a group in one task.

A plain ``row_number`` over ``Window.partitionBy(group)`` sends a whole
group to one task; here the groups are runs, doses or classes, and the
control person's runs are hot. Instead each row gets a bucket that is
non-decreasing along the wanted order; rows are counted per (group, bucket),
running totals over that small table give each bucket's offset, and the
window only sorts within (group, bucket). Buckets affect balance only: the
positions are exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genocall.session import bounded_broadcast

# Buckets of a score in [0, 1]; fine enough that one bucket of a hot run
# stays a small share of it.
SCORE_BUCKETS = 4096
# Buckets of a hashed (random) order.
HASH_BUCKETS = 1024
# Buckets between quantiles, and how many of them one coarse step spans.
QUANTILE_STEP = 16
QUANTILE_BUCKETS = QUANTILE_STEP ** 2


def score_bucket_desc(score: Column, buckets: int = SCORE_BUCKETS) -> Column:
    """Bucket for ordering a [0, 1] score descending with nulls last.

    Out-of-range values clip into the end buckets, which keeps the bucket
    non-decreasing along the order.
    """
    b = F.floor(F.least(F.greatest(score, F.lit(0.0)), F.lit(1.0)) * buckets)
    b = F.least(b, F.lit(buckets - 1))
    return F.when(score.isNull(), F.lit(buckets)).otherwise(F.lit(buckets - 1) - b).cast("int")


def quantile_buckets(df: DataFrame, by: tuple[str, ...], score: str, name: str = "_bucket") -> DataFrame:
    """Add a bucket, non-decreasing as ``score`` falls, with similarly many rows in each bucket of a group.

    The edges are quantiles of each group's own scores, so a group whose scores
    crowd together is cut as finely as any other; only equal scores can't be
    parted. Null scores come last.
    """
    shares = [i / QUANTILE_BUCKETS for i in range(QUANTILE_BUCKETS - 1, 0, -1)]
    edges = df.groupBy(*by).agg(F.percentile_approx(score, shares, 2000).alias("_edges"))
    steps = F.transform(F.sequence(F.lit(1), F.lit(QUANTILE_STEP - 1)), lambda i: F.get("_edges", i * QUANTILE_STEP - 1))
    edges = edges.select(*[F.col(c).alias(f"_of_{c}") for c in by], "_edges", steps.alias("_steps"))
    same = [df[c].eqNullSafe(edges[f"_of_{c}"]) for c in by]

    def above(column: Column) -> Column:
        return F.size(F.filter(column, lambda edge: edge > F.col(score)))

    # First among every sixteenth edge, then among the fifteen before it.
    found = df.join(bounded_broadcast(edges), same).withColumn("_step", above(F.col("_steps")))
    place = F.col("_step") * QUANTILE_STEP + above(F.slice("_edges", F.col("_step") * QUANTILE_STEP + 1, QUANTILE_STEP - 1))
    bucket = F.when(F.col(score).isNull(), F.lit(QUANTILE_BUCKETS)).otherwise(place)
    return found.withColumn(name, bucket).drop("_edges", "_steps", "_step", *[f"_of_{c}" for c in by])


def uniform_hash(seed: int, *cols: Column | str) -> Column:
    """A 64-bit hash of the seed and the row key, independent of partitioning."""
    return F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])


def unit_interval(h: Column) -> Column:
    """Map a 64-bit hash to a uniform double in [0, 1)."""
    return F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)


def positions(df: DataFrame, by: tuple[str, ...], bucket: Column, order: list[Column],
              name: str = "_pos") -> DataFrame:
    """Add the 0-based position of each row within its ``by`` group.

    The order is (bucket, *order); ``bucket`` must already agree with the
    order the caller wants, and ``order`` must break every tie that matters.
    Also adds ``_group_rows``, the size of the row's group.
    """
    b = df.withColumn("_bucket", bucket)
    counts = b.groupBy(*by, "_bucket").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*by)
    offsets = counts.select(*by, "_bucket",
                            F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset"),
                            F.sum("_cnt").over(whole).alias("_group_rows"))
    b = b.join(bounded_broadcast(offsets), [*by, "_bucket"])
    within = Window.partitionBy(*by, "_bucket").orderBy(*order)
    return (b.withColumn(name, F.row_number().over(within) - 1 + F.col("_offset"))
            .drop("_bucket", "_offset"))


def rank_by_score(df: DataFrame, by: tuple[str, ...], score: str, ties: list[str],
                  name: str = "rank") -> DataFrame:
    """1-based rank by ``score`` descending (nulls last), ties by ``ties`` ascending."""
    order = [F.col(score).desc_nulls_last(), *[F.col(c).asc_nulls_last() for c in ties]]
    out = positions(df, by, score_bucket_desc(F.col(score)), order)
    return out.withColumn(name, (F.col("_pos") + 1).cast("bigint")).drop("_pos", "_group_rows")


def random_positions(df: DataFrame, by: tuple[str, ...], key: list[str], seed: int,
                     buckets: int = HASH_BUCKETS) -> DataFrame:
    """0-based positions in a seeded random order within each group.

    The order comes from hashes of (seed, key), so the same seed and input
    give the same positions whatever the partitioning.
    """
    return positions(df, by, *random_order(key, seed, buckets))


def random_order(key: list[str], seed: int, buckets: int) -> tuple[Column, list[Column]]:
    """A bucket and an order inside it, which together are a seeded random order."""
    h1 = uniform_hash(seed, *key)
    h2 = uniform_hash(seed + 1, *key)
    return F.pmod(h1, F.lit(buckets)).cast("int"), [h2, h1, *[F.col(c) for c in key]]
