"""Splits, folds, weights and exact-size samples.

Sizes are exact (never Bernoulli sampling with approximate sizes) and every
draw comes from hashes of a seed and the row key, so results do not depend
on partitioning. Strata are few and huge, so positions come from the
bucketed ranking in ``ranking``; the draw tables are small by construction
(strata x n) and broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genocall.operators.ranking import HASH_BUCKETS, random_order, random_positions, uniform_hash, unit_interval
from genocall.schema import PAIR_KEY
from genocall.session import BROADCAST_MAX_ROWS, bounded_broadcast, cut_lineage

# Buckets of a stratum for each draw: few of them hold a drawn row.
BUCKETS_PER_DRAW = 16


def latest_sheet(sheet: DataFrame) -> DataFrame:
    """One sample-sheet row per sample_id: the latest registered_at."""
    return (sheet.groupBy("sample_id")
            .agg(F.max_by(F.struct(*[c for c in sheet.columns if c != "sample_id"]),
                          F.col("registered_at")).alias("_s"))
            .select("sample_id", "_s.*"))


def holdout_sides(pairs: DataFrame, sheet: DataFrame) -> DataFrame:
    """Side of each sample having pairs: test, excluded (null split) or train."""
    counts = pairs.groupBy("sample_id").agg(F.count(F.lit(1)).alias("rows"))
    s = latest_sheet(sheet).select("sample_id", "split", F.lit(True).alias("_listed"))
    side = (F.when(F.col("_listed") & F.col("split").isNull(), F.lit("excluded"))
            .when(F.lower(F.trim(F.col("split"))) == "test", F.lit("test"))
            .otherwise(F.lit("train")))
    return counts.join(s, "sample_id", "left").select("sample_id", side.alias("side"), "rows")


def on_side(df: DataFrame, sides: DataFrame, side: str, sides_rows: int | None = None) -> DataFrame:
    """Rows of samples on one side (a semi join with the small sides table).

    The side's person list grows with the number of people, so it is
    broadcast only under a proven bound: ``sides_rows``, the row count of
    the whole sides table when the caller has it, else a count of the list.
    """
    chosen = sides.filter(F.col("side") == side).select("sample_id")
    if sides_rows is not None and sides_rows <= BROADCAST_MAX_ROWS:
        small = F.broadcast(chosen)
    else:
        small = bounded_broadcast(chosen)
    return df.join(small, "sample_id", "left_semi")


def assign_folds(counts: list[tuple[int, int]], k: int) -> list[tuple[int, int, int]]:
    """Greedy fold assignment: largest sample first to the lightest fold.

    Ties go to the smaller sample id, then to the lower fold number. Takes
    (sample_id, rows) pairs, one per person, and returns (sample_id, rows, fold).
    """
    if not counts:
        return []
    k = min(k, len(counts))
    loads = [0] * k
    out = []
    for sample_id, rows in sorted(counts, key=lambda t: (-t[1], t[0])):
        fold = min(range(k), key=lambda f: (loads[f], f))
        loads[fold] += rows
        out.append((sample_id, rows, fold))
    return out


def group_kfold(sides: DataFrame, k: int = 7) -> DataFrame:
    """Folds of whole training people with similar row counts.

    Only one (sample_id, rows) pair per person reaches the driver, which
    bounds the work there by the number of people, not of rows.
    """
    train = sides.filter(F.col("side") == "train").select("sample_id", "rows")
    counts = [(r["sample_id"], r["rows"]) for r in train.collect()]
    spark = sides.sparkSession
    schema = "sample_id bigint, rows bigint, fold int"
    return spark.createDataFrame(assign_folds(counts, k), schema)


def balanced_weights(rows: DataFrame, truth: str = "truth") -> DataFrame:
    """weight = n / (classes present * rows of the row's class)."""
    counts = rows.groupBy(truth).agg(F.count(F.lit(1)).alias("_n_t"))
    totals = counts.agg(F.sum("_n_t").alias("_n"), F.count(F.lit(1)).alias("_c"))
    w = counts.crossJoin(totals).select(truth, (F.col("_n") / (F.col("_c") * F.col("_n_t"))).alias("weight"))
    # One row per class: three rows at most.
    return rows.join(F.broadcast(w), truth)


def draws_with_replacement(rows: DataFrame, strata: tuple[str, ...], n: int, seed: int,
                           key: tuple[str, ...] = PAIR_KEY) -> DataFrame:
    """Exactly ``n`` uniform draws with replacement from each non-empty stratum.

    Draw j of a stratum takes the row at place floor(u * size) of a seeded random
    order, with u from a hash of (seed, stratum, j). The order is cut into many
    buckets. A first pass only counts their rows, which tells the buckets that
    hold a drawn place; a second pass shuffles and sorts the rows of those alone.
    """
    bucket, order = random_order(list(key), seed, max(HASH_BUCKETS, BUCKETS_PER_DRAW * n))
    cut = rows.withColumn("_bucket", bucket)
    counts = cut.groupBy(*strata, "_bucket").agg(F.count(F.lit(1)).alias("_cnt")).persist()
    before = Window.partitionBy(*strata).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select(*strata, "_bucket", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_start"))
    draw_ids = rows.sparkSession.range(1, n + 1).select(F.col("id").cast("int").alias("draw"))
    u = unit_interval(uniform_hash(seed + 7, *[F.col(c) for c in strata], F.col("draw")))
    places = (counts.groupBy(*strata).agg(F.sum("_cnt").alias("_size")).crossJoin(F.broadcast(draw_ids))
              .select(*strata, "draw", F.floor(u * F.col("_size")).cast("bigint").alias("_place")))
    # Buckets and drawn places in one order: a place lies in the last bucket that starts before or at it.
    line = starts.withColumn("_place", F.col("_start")).unionByName(places, allowMissingColumns=True)
    upto = (Window.partitionBy(*strata).orderBy("_place", F.col("draw").asc_nulls_first())
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    found = line.select(*strata, "draw", F.last("_bucket", ignorenulls=True).over(upto).alias("_bucket"),
                        (F.col("_place") - F.last("_start", ignorenulls=True).over(upto)).alias("_inside"))
    drawn = bounded_broadcast(found.where(F.col("draw").isNotNull()))
    hit = cut.join(bounded_broadcast(drawn.select(*strata, "_bucket").distinct()), [*strata, "_bucket"], "left_semi")
    inside = F.row_number().over(Window.partitionBy(*strata, "_bucket").orderBy(*order)) - 1
    return hit.withColumn("_inside", inside.cast("bigint")).join(drawn, [*strata, "_bucket", "_inside"]).drop("_bucket", "_inside")


def balanced_downsample(train_rows: DataFrame, n: int = 50, seed: int = 0,
                        strata: tuple[str, ...] = ("input_ng", "truth", "is_correct")) -> DataFrame:
    """n draws with replacement per (dose, truth, correctness) stratum."""
    return draws_with_replacement(train_rows, strata, n, seed)


def even_class_sample(pairs: DataFrame, seed: int = 0,
                      group: tuple[str, ...] = ("sample_id", "input_ng"),
                      truth: str = "truth") -> DataFrame:
    """Cut each truth class of a group to its smallest class, without replacement.

    Repeated pair rows are separate rows; they get distinct positions from
    a per-row sequence number within their key.
    """
    positioned = random_positions(pairs, (*group, truth), list(PAIR_KEY), seed)
    sizes = positioned.groupBy(*group, truth).agg(F.max("_group_rows").alias("_size"))
    smallest = sizes.groupBy(*group).agg(F.min("_size").alias("_m"))
    return (positioned.join(bounded_broadcast(smallest), list(group))
            .filter(F.col("_pos") < F.col("_m")).drop("_pos", "_group_rows", "_m"))


def calibration_split(train_rows: DataFrame, n: int = 1000, seed: int = 0,
                      truth: str = "truth") -> DataFrame:
    """A class-balanced calibration side and the fit side it leaves behind.

    Output: key columns, side ('calibration' or 'fit'), truth, draw and
    weight (recomputed on the fit side; null on calibration rows).
    """
    key = list(PAIR_KEY)
    draws = draws_with_replacement(train_rows, (truth,), n, seed)
    calib = draws.select(*key, F.lit("calibration").alias("side"), truth, "draw",
                         F.lit(None).cast("double").alias("weight"))
    # At most classes x n drawn keys: a bounded table.
    drawn_keys = bounded_broadcast(draws.select(*key).distinct())
    fit = train_rows.join(drawn_keys, key, "left_anti")
    fit = balanced_weights(fit, truth).select(*key, F.lit("fit").alias("side"), truth,
                                              F.lit(None).cast("int").alias("draw"), "weight")
    return calib.unionByName(fit)


def calibration_sides(train_rows: DataFrame, n: int = 1000, seed: int = 0, truth: str = "truth") -> tuple[DataFrame, DataFrame]:
    """The whole rows of both sides of :func:`calibration_split`: those to fit on, and the drawn ones.

    Only the drawn keys, at most classes x n, are joined to the training rows, so these aren't shuffled.
    """
    key = list(PAIR_KEY)
    drawn = cut_lineage(draws_with_replacement(train_rows, (truth,), n, seed).select(*key, "draw"))
    fit = train_rows.join(bounded_broadcast(drawn.select(*key).distinct()), key, "left_anti")
    return fit, train_rows.join(bounded_broadcast(drawn), key)


def sample_rows(rows: DataFrame, n: int, seed: int = 0, key: tuple[str, ...] = PAIR_KEY) -> DataFrame:
    """Exactly n rows uniformly without replacement (all when fewer).

    A seeded hash order and ``limit``: Spark keeps a top-n per partition and
    merges them, so no partition or group is gathered whole.
    """
    h = uniform_hash(seed, *key)
    return rows.withColumn("_h", h).orderBy("_h", *key).limit(n).drop("_h")
