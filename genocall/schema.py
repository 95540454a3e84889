"""Column names, genotype labels and declared table schemas."""

from __future__ import annotations

from pyspark.sql import types as T

# Genotype labels in their fixed order; codes are their positions (A A = 0).
LABELS = ("A A", "A B", "B B")
NO_CALL = "- -"
# Probability column of each label, in label order.
PROB_COLS = ("p_aa", "p_ab", "p_bb")
# DNA amount whose call is taken as truth.
TRUTH_NG = 50.0
# Chromosomes the cleaning step drops (the sex-chromosome loci).
DROPPED_CHROMS = ("X", "XY")

# Row key of a truth pair.
PAIR_KEY = ("run_id", "snp_index", "truth_run_id")
# A run in the study sense: one person at one dose (batches pooled).
RUN_KEY = ("sample_id", "input_ng")

# Features shared by every model.
SHARED_FEATURES = (
    "z_gc_score", "z_gt_score", "z_cluster_sep", "r", "x", "y", "theta",
    "z_xy_raw", "theta_to_bb", "theta_to_ab", "abs_z_xy_raw", "arc_bb",
    "arc_aa", "arc_ab", "z_xy_mean", "z_xy_var", "angle_error",
)
# Logistic regression and the network: shared plus the one-hot call.
DENSE_FEATURES = SHARED_FEATURES + ("called_aa", "called_ab", "called_bb")
# Boosted trees: shared plus the call as one categorical feature.
TREE_FEATURES = SHARED_FEATURES + ("called_code",)

GENOTYPE_CALLS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("input_ng", T.DoubleType()),
    T.StructField("snp_index", T.LongType()),
    T.StructField("snp_name", T.StringType()),
    T.StructField("chrom", T.StringType()),
    T.StructField("pos", T.LongType()),
    T.StructField("family", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("allele1_ab", T.StringType()),
    T.StructField("allele2_ab", T.StringType()),
    T.StructField("gc_score", T.DoubleType()),
    T.StructField("gt_score", T.DoubleType()),
    T.StructField("cluster_sep", T.DoubleType()),
    T.StructField("theta", T.DoubleType()),
    T.StructField("r", T.DoubleType()),
    T.StructField("x", T.DoubleType()),
    T.StructField("y", T.DoubleType()),
    T.StructField("x_raw", T.LongType()),
    T.StructField("y_raw", T.LongType()),
    T.StructField("exported_at", T.TimestampType()),
])

ARRAY_RUNS = T.StructType([
    T.StructField("run_id", T.LongType()),
    T.StructField("sample_id", T.LongType()),
    T.StructField("input_ng", T.DoubleType()),
    T.StructField("chip_barcode", T.StringType()),
    T.StructField("chip_position", T.StringType()),
    T.StructField("scanned_at", T.TimestampType()),
    T.StructField("software_version", T.StringType()),
    T.StructField("cluster_file", T.StringType()),
])

SAMPLE_SHEET = T.StructType([
    T.StructField("sample_id", T.LongType()),
    T.StructField("sample_name", T.StringType()),
    T.StructField("family", T.StringType()),
    T.StructField("relationship", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("split", T.StringType()),
    T.StructField("registered_at", T.TimestampType()),
])

MANIFEST_LINES = T.StructType([
    T.StructField("line_no", T.LongType()),
    T.StructField("line", T.StringType()),
])

TABLE_SCHEMAS = {
    "genotype_calls": GENOTYPE_CALLS,
    "array_runs": ARRAY_RUNS,
    "sample_sheet": SAMPLE_SHEET,
    "manifest_lines": MANIFEST_LINES,
}

# Columns of the clean call table, in order.
CLEAN_CALL_COLUMNS = (
    "run_id", "sample_id", "input_ng", "snp_index", "snp_name", "chrom", "pos",
    "family", "relationship", "called", "gc_score", "gt_score", "cluster_sep",
    "theta", "r", "x", "y", "x_raw", "y_raw", "exported_at",
)
DOUBLE_MEASURES = ("gc_score", "gt_score", "cluster_sep", "theta", "r", "x", "y")

# Columns of a scored table, the common output of every classifier.
SCORED_COLUMNS = (
    "run_id", "snp_index", "truth_run_id", "model", "sample_id", "input_ng",
    "truth", "p_aa", "p_ab", "p_bb", "predicted",
)
