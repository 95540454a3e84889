"""Hand-sized cases for the exact rules: nulls, joins, angles, statistics,
Phred scores, bins, ROC ties, folds, weights and GC content.

All rows here are made up for the tests.
"""

import math

import pytest
from pyspark.sql import functions as F

from genocall.functions.polar import polar_features
from genocall.functions.quality import gc_content, phred
from genocall.operators import features as feat
from genocall.operators import metrics
from genocall.operators import sampling as smp
from genocall.operators import truth as truth_ops
from genocall.operators.pedigree import mendelian_errors


def test_chromosome_filter_keeps_null_y_mt(spark):
    df = spark.createDataFrame([(c,) for c in ("1", "X", "XY", "Y", "MT", None)], "chrom string")
    kept = sorted(r.chrom or "null" for r in truth_ops.filter_chromosomes(df).collect())
    assert kept == ["1", "MT", "Y", "null"]
    assert [r.chrom for r in truth_ops.filter_chromosomes(df, autosomes_only=True).collect()] == ["1"]


def _call(run, ng, snp, called, family=None, sample=1):
    return (run, sample, ng, snp, f"rs{snp}", "1", 100 + snp, family, "unrelated", called,
            0.9, 0.8, 0.7, 0.1, 1.0, 1.0, 0.1, 100, 10)


CALL_SCHEMA = ("run_id bigint, sample_id bigint, input_ng double, snp_index bigint, snp_name string, "
               "chrom string, pos bigint, family string, relationship string, called string, "
               "gc_score double, gt_score double, cluster_sep double, theta double, r double, "
               "x double, y double, x_raw bigint, y_raw bigint")


def test_truth_join_null_safe_no_call_and_repeats(spark):
    rows = [
        _call(1, 50.0, 1, "A A"), _call(2, 1.0, 1, "A A"),          # null family matches
        _call(1, 50.0, 2, "- -"), _call(2, 1.0, 2, "A B"),          # no-call truth: lost
        _call(1, 50.0, 3, "B B"), _call(3, 50.0, 3, "B B"), _call(2, 1.0, 3, "A B"),  # two truths
    ]
    pairs = truth_ops.truth_pairs(spark.createDataFrame(rows, CALL_SCHEMA)).collect()
    by_snp = {}
    for p in pairs:
        by_snp.setdefault(p.snp_index, []).append(p)
    assert len(by_snp[1]) == 1 and by_snp[1][0].is_correct
    assert 2 not in by_snp
    assert len(by_snp[3]) == 2 and not by_snp[3][0].is_correct


def test_angle_error(spark):
    df = spark.createDataFrame([(2.0, 0.5, c) for c in ("A A", "A B", "B B")], "r double, theta double, called string")
    got = [r.angle_error for r in df.withColumns(polar_features()).collect()]
    assert got == pytest.approx([1.0, 0.570796, 2.141593], abs=1e-6)


def test_run_statistics(spark):
    df = spark.createDataFrame([(1, 1.0, float(v)) for v in (1, 2, 3)], "sample_id bigint, input_ng double, gc_score double")
    stats = feat.zscore_stats(df, ("sample_id", "input_ng"), ("gc_score",))
    z = [r.z_gc_score for r in feat.apply_zscores(df, stats, ("sample_id", "input_ng"), ("gc_score",))
         .orderBy("gc_score").collect()]
    assert z == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)
    xy = spark.createDataFrame([(1, 1.0, 1, 0), (1, 1.0, 2, 0), (1, 1.0, 3, 0), (2, 1.0, 5, 5)],
                               "sample_id bigint, input_ng double, x_raw bigint, y_raw bigint")
    s = {r.sample_id: r for r in feat.run_intensity_stats(xy).collect()}
    assert s[1].xy_var == pytest.approx(1.0) and s[2].xy_var is None


def test_constant_group_gives_zero(spark):
    df = spark.range(100_000).select(F.lit(1).cast("bigint").alias("sample_id"),
                                     F.lit(1.0).alias("input_ng"), F.lit(0.1).alias("gc_score"))
    stats = feat.zscore_stats(df, ("sample_id", "input_ng"), ("gc_score",))
    out = feat.apply_zscores(df, stats, ("sample_id", "input_ng"), ("gc_score",))
    assert out.agg(F.max(F.abs("z_gc_score"))).first()[0] == 0.0


def test_phred(spark):
    df = spark.createDataFrame([(p,) for p in (0.0, 0.9, 0.99, 1.0)], "p double")
    got = [r.q for r in df.select(phred("p").alias("q")).collect()]
    assert got[0] == 0.0 and math.copysign(1, got[0]) == 1
    assert got[1:3] == pytest.approx([23.025851, 46.051702], abs=1e-6)
    assert got[3] == float("inf")


def test_reliability_bins(spark):
    df = spark.createDataFrame([(c, (1 - c) / 2, (1 - c) / 2) for c in (0.4, 0.8, 1.0)], "p_aa double, p_ab double, p_bb double")
    df = df.withColumns({"model": F.lit("m"), "sample_id": F.lit(1), "input_ng": F.lit(1.0),
                         "predicted": F.lit("A A"), "truth": F.lit("A A")})
    bins = sorted(r.bin for r in metrics.reliability_curve(df).collect())
    assert bins == [1, 3, 4]


def test_zero_precision_for_unpredicted_class(spark):
    df = spark.createDataFrame([("A A", "A A"), ("A B", "A A"), ("B B", "B B")], "truth string, predicted string")
    rep = {r.label: r for r in metrics.report_from_confusion(metrics.confusion_counts(df, ()), ()).collect()}
    assert rep["A B"].precision == 0.0 and rep["A B"].recall == 0.0 and rep["A B"].f1 == 0.0
    assert rep["accuracy"].f1 == pytest.approx(2 / 3)


def test_group_kfold_example():
    got = smp.assign_folds([(1, 10), (2, 8), (3, 5), (4, 4)], 2)
    assert [f for _, _, f in sorted(got)] == [0, 1, 1, 0]


def test_balanced_weights(spark):
    df = spark.createDataFrame([("A A",)] * 6 + [("A B",)] * 3 + [("B B",)] * 3, "truth string")
    w = {r.truth: r.weight for r in smp.balanced_weights(df).distinct().collect()}
    assert w == pytest.approx({"A A": 2 / 3, "A B": 4 / 3, "B B": 4 / 3})


def test_gc_content(spark):
    df = spark.createDataFrame([("GCAT",), ("ggcc",), ("",), (None,)], "s string")
    assert [r.g for r in df.select(gc_content("s").alias("g")).collect()] == [50.0, 100.0, None, None]


def test_inheritance_of_made_up_trios(spark):
    sheet = spark.createDataFrame(
        [(1, "F1", " Father", "train"), (2, "F1", "mother", "train"), (3, "F1", "CHILD ", "test"),
         (4, "F1", "child", None), (5, None, "child", "train")],
        "sample_id bigint, family string, relationship string, split string").withColumn(
            "registered_at", F.lit("2020-01-01").cast("timestamp"))
    # (father, mother, child) calls of one locus each, and whether the child's can be inherited.
    cases = [("A A", "A A", "A A", True), ("A A", "B B", "A B", True), ("A A", "B B", "A A", False),
             ("A B", "A B", "B B", True), ("B B", "B B", "A B", False), ("A B", "A A", "B B", False)]
    calls = [(10 * who, who, 1.0, snp, called) for snp, case in enumerate(cases)
             for who, called in ((1, case[0]), (2, case[1]), (3, case[2]), (4, case[2]), (5, case[2]))]
    calls.append((30, 3, 1.0, 99, "A A"))  # no call of the parents: no row
    rows = mendelian_errors(spark.createDataFrame(
        calls, "run_id bigint, sample_id bigint, input_ng double, snp_index bigint, called string"), sheet).collect()
    assert {(r.snp_index, r.child_id): r.can_inherit for r in rows} == {
        (snp, 3): case[3] for snp, case in enumerate(cases)}
    assert len(rows) == len(cases)
