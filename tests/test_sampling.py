"""Exact sample sizes, stratum membership and independence from partitioning."""

from pyspark.sql import functions as F

from genocall.operators import sampling as smp
from genocall.session import cut_lineage

# Made-up pair rows: three strata of very different sizes.
def _rows(spark):
    return spark.range(0, 3000).select(
        F.col("id").alias("run_id"), F.lit(1).cast("bigint").alias("snp_index"),
        F.lit(7).cast("bigint").alias("truth_run_id"), F.lit(1).cast("bigint").alias("sample_id"),
        F.when(F.col("id") < 3, "A B").when(F.col("id") < 2000, "A A").otherwise("B B").alias("truth"),
        F.lit(1.0).alias("input_ng"), (F.col("id") % 2 == 0).alias("is_correct"))


def test_draws_exact_and_stable(spark):
    rows = _rows(spark)
    a = smp.balanced_downsample(rows, 50, seed=3)
    b = smp.balanced_downsample(rows.repartition(7), 50, seed=3)
    ka = sorted((r.truth, r.is_correct, r.draw, r.run_id) for r in a.collect())
    kb = sorted((r.truth, r.is_correct, r.draw, r.run_id) for r in b.collect())
    assert ka == kb
    counts = {}
    for t, c, _, _ in ka:
        counts[(t, c)] = counts.get((t, c), 0) + 1
    assert set(counts.values()) == {50} and len(counts) == 6


def test_even_class_sample(spark):
    rows = _rows(spark)
    out = smp.even_class_sample(rows, seed=1).groupBy("truth").count().collect()
    assert {r["count"] for r in out} == {3}


def test_calibration_split_disjoint(spark):
    rows = _rows(spark)
    out = smp.calibration_split(rows, 20, seed=2)
    cal = out.filter(F.col("side") == "calibration")
    fit = out.filter(F.col("side") == "fit")
    assert cal.count() == 60
    key = ["run_id", "snp_index", "truth_run_id"]
    assert cal.select(*key).join(fit.select(*key), key).count() == 0
    sums = {r.truth: r.s for r in fit.groupBy("truth").agg(F.sum("weight").alias("s")).collect()}
    assert max(sums.values()) - min(sums.values()) < 1e-9


def test_sample_rows_exact(spark):
    rows = _rows(spark)
    assert smp.sample_rows(rows, 20, seed=5).count() == 20
    assert smp.sample_rows(rows.limit(7), 20, seed=5).count() == 7


def test_draws_sort_only_the_buckets_they_hit(spark):
    rows = spark.range(200_000).select(F.col("id").alias("run_id"), F.lit(1).alias("snp_index"), F.lit(1).alias("truth_run_id"), F.lit("A A").alias("truth"))
    drawn = smp.draws_with_replacement(rows, ("truth",), 50, seed=1)
    assert drawn.count() == 50 and drawn.select("draw").distinct().count() == 50
    plan = drawn._jdf.queryExecution().optimizedPlan().toString()
    # The rows meet the drawn buckets before the window that sorts them.
    assert plan.index("Window") < plan.index("LeftSemi")


def test_draws_are_uniform(spark):
    rows = spark.range(10).select(F.col("id").alias("run_id"), F.lit(1).alias("snp_index"), F.lit(1).alias("truth_run_id"), F.lit("A A").alias("truth"))
    counts = [r["count"] for r in smp.draws_with_replacement(rows, ("truth",), 5000, seed=1).groupBy("run_id").count().collect()]
    assert len(counts) == 10 and min(counts) > 400 and max(counts) < 600


def test_calibration_leaves_the_rows_to_fit_unshuffled(spark):
    # Made-up training rows; a broadcast needs no exchange by key.
    rows = spark.range(300).selectExpr("id AS run_id", "id AS snp_index", "id AS truth_run_id", "element_at(array('A A', 'A B', 'B B'), int(id % 3) + 1) AS truth")
    fit, drawn = smp.calibration_sides(rows, 20)
    split = smp.calibration_split(rows, 20)
    assert {r.run_id for r in fit.collect()} == {r.run_id for r in split.where("side = 'fit'").collect()}
    assert sorted((r.run_id, r.draw) for r in drawn.collect()) == sorted((r.run_id, r.draw) for r in split.where("side = 'calibration'").collect())
    assert "hashpartitioning" not in fit._jdf.queryExecution().executedPlan().toString().split("InMemoryRelation")[0]


def test_cut_tables_are_stored_by_column(spark):
    rows = spark.createDataFrame([(1, None), (None, "b")], "id long, name string")
    cut = cut_lineage(rows)
    assert sorted(cut.collect(), key=str) == sorted(rows.collect(), key=str) and cut.schema == rows.schema
    assert all(name.endswith(".zstd.parquet") for name in cut.inputFiles()) and cut.inputFiles()
