"""The model feature table.

Group statistics (per run, per sample) are whole-group aggregates copied
back to each row. There are few groups and many rows per group, and the
control person's group is hot, so they are computed as a grouped aggregate
(partial aggregation map-side) and joined back as a broadcast of a counted,
bounded table, never as a window that would sort a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from genocall.functions.genotype import called_code, one_hot
from genocall.functions.polar import polar_features
from genocall.schema import RUN_KEY
from genocall.session import bounded_broadcast

RUN_Z_COLUMNS = ("gc_score", "gt_score", "cluster_sep", "xy_raw")
SAMPLE_Z_COLUMNS = ("xy_mean", "xy_var")

FEATURE_COLUMNS = (
    "run_id", "snp_index", "truth_run_id", "sample_id", "input_ng", "snp_name", "chrom", "pos",
    "called", "truth", "is_correct", "gc_score", "gt_score", "cluster_sep", "theta", "r", "x",
    "y", "called_code", "called_aa", "called_ab", "called_bb", "xy_raw", "theta_to_bb",
    "theta_to_ab", "arc_aa", "arc_bb", "arc_ab", "angle_error", "xy_mean", "xy_var",
    "z_gc_score", "z_gt_score", "z_cluster_sep", "z_xy_raw", "abs_z_xy_raw", "z_xy_mean",
    "z_xy_var",
)


def run_intensity_stats(usable: DataFrame) -> DataFrame:
    """Mean and sample variance of x_raw + y_raw per (sample_id, input_ng).

    Runs of one person and dose from different batches pool. Rows with a
    null channel are skipped in both; the variance of one value is null.
    """
    xy = F.col("x_raw") + F.col("y_raw")
    return (usable.groupBy(*RUN_KEY)
            .agg(F.count(xy).alias("rows"), F.avg(xy).alias("xy_mean"),
                 F.var_samp(xy).alias("xy_var")))


def zscore_stats(df: DataFrame, keys: tuple[str, ...], cols: tuple[str, ...]) -> DataFrame:
    """Per-group mean, population deviation, min and max of each column."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"_mean_{c}"), F.stddev_pop(c).alias(f"_sd_{c}"),
                 F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows"), *aggs)


def pooled_stats(runs: DataFrame, key: str, cols: tuple[str, ...]) -> DataFrame:
    """What ``zscore_stats`` gives for columns that are constant in each run, from
    one row for each run: its values and ``_rows``, how often they count."""
    means, aggs = {}, []
    for c in cols:
        rows = F.when(F.col(c).isNotNull(), F.col("_rows"))
        whole = Window.partitionBy(key)
        means[f"_mean_{c}"] = F.sum(rows * F.col(c)).over(whole) / F.sum(rows).over(whole)
        spread = F.sum(rows * (F.col(c) - F.col(f"_mean_{c}")) ** 2) / F.sum(rows)
        aggs += [F.first(f"_mean_{c}").alias(f"_mean_{c}"), F.sqrt(spread).alias(f"_sd_{c}"),
                 F.min(c).alias(f"_min_{c}"), F.max(c).alias(f"_max_{c}")]
    return runs.withColumns(means).groupBy(key).agg(*aggs)


def apply_zscores(df: DataFrame, stats: DataFrame, keys: tuple[str, ...],
                  cols: tuple[str, ...]) -> DataFrame:
    """z = (v - mean) / deviation; 0 for a constant group, null stays null.

    A constant group is detected by min = max: the computed deviation of
    identical doubles can be a tiny non-zero number.
    """
    joined = df.join(bounded_broadcast(stats), list(keys), "left")
    z = {}
    for c in cols:
        v, mean, sd = F.col(c), F.col(f"_mean_{c}"), F.col(f"_sd_{c}")
        z[f"z_{c}"] = (F.when(v.isNull(), F.lit(None).cast("double"))
                       .when(F.col(f"_min_{c}") == F.col(f"_max_{c}"), F.lit(0.0))
                       .otherwise((v - mean) / sd))
    return joined.withColumns(z).drop(*[c for c in stats.columns if c not in keys])


def build_features(pairs: DataFrame, run_stats: DataFrame) -> DataFrame:
    """Truth pairs plus run statistics to the full feature table."""
    run_stats = run_stats.select(*RUN_KEY, "xy_mean", "xy_var")
    df = pairs.join(bounded_broadcast(run_stats), list(RUN_KEY), "left")
    aa, ab, bb = one_hot("called")
    df = df.withColumns({
        "xy_raw": F.col("x_raw") + F.col("y_raw"),
        "called_code": called_code("called"),
        "called_aa": aa, "called_ab": ab, "called_bb": bb,
        **polar_features(),
    })
    per_run = zscore_stats(df, RUN_KEY, RUN_Z_COLUMNS).persist()
    runs = per_run.select(*RUN_KEY, "_rows").join(run_stats, list(RUN_KEY), "left")
    df = apply_zscores(df, per_run, RUN_KEY, RUN_Z_COLUMNS)
    df = apply_zscores(df, pooled_stats(runs, "sample_id", SAMPLE_Z_COLUMNS), ("sample_id",), SAMPLE_Z_COLUMNS)
    return df.withColumn("abs_z_xy_raw", F.abs("z_xy_raw")).select(*FEATURE_COLUMNS)
