"""Profiles of the call table and per-scan quality."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def profile(df: DataFrame, stage: str) -> DataFrame:
    """One row per column: rows, nulls (NaN counts as null), distinct chromosomes.

    One aggregate pass; the chromosome set is bounded by the number of
    chromosomes, not of rows.
    """
    aggs = [F.count(F.lit(1)).alias("_rows"),
            F.sort_array(F.collect_set("chrom")).alias("_chroms")]
    for f in df.schema.fields:
        miss = F.col(f.name).isNull()
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            miss = miss | F.isnan(f.name)
        aggs.append(F.count_if(miss).alias(f"_n_{f.name}"))
    one = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(f.name).alias("column"), F.col(f"_n_{f.name}").alias("nulls"))
                     for f in df.schema.fields])
    return (one.select(F.lit(stage).alias("stage"), "_rows", "_chroms", F.explode(rows).alias("c"))
            .select("stage", "c.column", F.col("_rows").alias("rows"), "c.nulls",
                    F.col("_chroms").alias("chromosomes")))


def run_qc(clean: DataFrame, runs: DataFrame) -> DataFrame:
    """Calls, no-calls, call rate and mean confidence of each scan."""
    no_call = F.col("called") == "- -"
    per_run = (clean.groupBy("run_id")
               .agg(F.count(F.lit(1)).alias("calls"), F.count_if(no_call).alias("no_calls"),
                    F.avg(F.when(~no_call, F.col("gc_score"))).alias("mean_gc")))
    out = runs.join(per_run, "run_id", "left")
    calls = F.coalesce(F.col("calls"), F.lit(0)).cast("bigint")
    no_calls = F.coalesce(F.col("no_calls"), F.lit(0)).cast("bigint")
    return out.select(
        "run_id", "sample_id", "input_ng", "chip_barcode", "chip_position", "scanned_at",
        F.trim("software_version").alias("software_version"), calls.alias("calls"),
        no_calls.alias("no_calls"),
        F.when(calls > 0, (calls - no_calls) / calls).alias("call_rate"), "mean_gc")


def score_quantiles(clean: DataFrame, qs: tuple[float, ...], value: str = "gc_score",
                    by: str = "input_ng", accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles per group (relative rank error 1/accuracy) and exact counts.

    ``percentile_approx`` keeps a bounded sketch per group and merges sketches
    across partitions, so no group is gathered.
    """
    data = clean.filter((F.col("called") != "- -") & F.col(value).isNotNull())
    agg = data.groupBy(by).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("_v"), F.count(F.lit(1)).alias("n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return (agg.select(by, "n", F.arrays_zip(qarr.alias("q"), F.col("_v").alias("value")).alias("z"))
            .select(by, F.explode("z").alias("z"), "n")
            .select(by, F.col("z.q").alias("q"), F.col("z.value").alias("value"), "n"))
