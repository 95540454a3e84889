"""Joining low-input calls to the same person's 50 ng truth call.

All joins are null-safe: a person without a family still matches their own
truth rows. Spark plans ``<=>`` as an ordinary equi-join key, so the join is
a hash-partitioned shuffle join on the composite key; the hot control
person's rows spread over many loci, and adaptive execution splits any
partition that is still skewed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from genocall.functions.quality import gc_content
from genocall.schema import DROPPED_CHROMS, NO_CALL, TRUTH_NG

TRUTH_KEYS = ("sample_id", "chrom", "pos", "snp_name", "family", "relationship")
LOCUS_KEYS = ("chrom", "pos", "snp_name")

PAIR_COLUMNS = (
    "run_id", "snp_index", "truth_run_id", "sample_id", "input_ng", "snp_name", "chrom",
    "pos", "family", "relationship", "called", "truth", "is_correct", "gc_score",
    "gt_score", "cluster_sep", "theta", "r", "x", "y", "x_raw", "y_raw",
)


PAIR_SCHEMA = T.StructType([
    T.StructField("run_id", T.LongType()), T.StructField("snp_index", T.LongType()),
    T.StructField("truth_run_id", T.LongType()), T.StructField("snp_name", T.StringType()),
    T.StructField("chrom", T.StringType()), T.StructField("pos", T.LongType()),
    T.StructField("family", T.StringType()), T.StructField("relationship", T.StringType()),
    T.StructField("called", T.StringType()), T.StructField("truth", T.StringType()),
    T.StructField("is_correct", T.BooleanType()),
    *[T.StructField(c, T.DoubleType()) for c in ("gc_score", "gt_score", "cluster_sep", "theta", "r", "x", "y")],
    T.StructField("x_raw", T.LongType()), T.StructField("y_raw", T.LongType()),
    T.StructField("sample_id", T.LongType()), T.StructField("input_ng", T.DoubleType()),
])


def drop_no_calls(df: DataFrame, *cols: str) -> DataFrame:
    """Drop rows whose genotype is the no-call in any of ``cols``; nulls stay."""
    cond = reduce(lambda a, b: a & b, [~F.col(c).eqNullSafe(NO_CALL) for c in cols or ("called",)])
    return df.filter(cond)


def filter_chromosomes(df: DataFrame, autosomes_only: bool = False) -> DataFrame:
    """Drop X and XY loci (a null chrom stays). ``autosomes_only`` keeps 1-22."""
    if autosomes_only:
        return df.filter(F.col("chrom").isin(*[str(i) for i in range(1, 23)]))
    return df.filter(~F.coalesce(F.col("chrom").isin(*DROPPED_CHROMS), F.lit(False)))


def usable_calls(clean: DataFrame) -> DataFrame:
    """Clean calls that take part in the study: no no-calls, no X or XY."""
    return filter_chromosomes(drop_no_calls(clean, "called"))


def split_truth(calls: DataFrame, truth_ng: float = TRUTH_NG) -> tuple[DataFrame, DataFrame]:
    """(low-input calls, truth rows) of the usable calls."""
    return (calls.filter(F.col("input_ng") != truth_ng),
            calls.filter(F.col("input_ng") == truth_ng))


def null_safe_join(left: DataFrame, right: DataFrame, keys: tuple[str, ...], how: str) -> DataFrame:
    """Equi-join where a null key matches a null key. Right keys are dropped."""
    r = right.select(*[F.col(c).alias(f"_t_{c}") for c in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_t_{c}")) for c in keys])
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_t_{c}" for c in keys])


def attach_truth(usable: DataFrame, truth_ng: float = TRUTH_NG) -> DataFrame:
    """Truth pairs: each low-input call with each matching truth row.

    Calls without truth are dropped (the inner join); several truth rows
    multiply, as they would in any relational join.
    """
    low, truth = split_truth(usable, truth_ng)
    truth = truth.select(*TRUTH_KEYS, F.col("run_id").alias("truth_run_id"),
                         F.col("called").alias("truth"))
    pairs = null_safe_join(low, truth, TRUTH_KEYS, "inner")
    return pairs.withColumn("is_correct", F.col("called") == F.col("truth")).select(*PAIR_COLUMNS)


def truth_pairs(clean: DataFrame, truth_ng: float = TRUTH_NG) -> DataFrame:
    """Clean calls to truth pairs: drop no-calls and X/XY, then attach truth."""
    return attach_truth(usable_calls(clean), truth_ng)


def control_sample(clean: DataFrame) -> DataFrame:
    """One-row frame with the sample holding the most clean calls (ties: smallest id)."""
    counts = clean.groupBy("sample_id").count()
    return counts.agg(F.min_by("sample_id", F.struct(-F.col("count"), F.col("sample_id")))
                      .alias("truth_sample"))


def attach_locus_truth(clean: DataFrame, truth_sample: int | None = None,
                       truth_ng: float = TRUTH_NG) -> DataFrame:
    """Left-join every low-input call to one chosen truth set on the locus alone.

    The default truth set is the control person's: the sample with the most
    clean calls. The truth side is one person's loci, joined by shuffle.
    """
    usable = usable_calls(clean)
    low, truth = split_truth(usable, truth_ng)
    if truth_sample is None:
        chosen = control_sample(clean)
        truth = truth.join(F.broadcast(chosen), F.col("sample_id") == F.col("truth_sample"), "left_semi")
    else:
        truth = truth.filter(F.col("sample_id") == truth_sample)
    truth = truth.select(*LOCUS_KEYS, F.col("called").alias("truth"), F.lit(True).alias("has_truth"))
    joined = null_safe_join(low, truth, LOCUS_KEYS, "left")
    return joined.select("run_id", "snp_index", "sample_id", "input_ng", "called", "truth",
                         F.coalesce(F.col("has_truth"), F.lit(False)).alias("has_truth"))


def annotate_probes(pairs: DataFrame, probes: DataFrame) -> DataFrame:
    """Add the allele-A probe sequence and its GC content by SNP name and chromosome."""
    p = probes.select("snp_name", "chrom", "probe_seq")
    joined = null_safe_join(pairs.select("run_id", "snp_index", "truth_run_id", "snp_name", "chrom"),
                            p, ("snp_name", "chrom"), "left")
    return joined.withColumn("gc_content", gc_content("probe_seq"))
