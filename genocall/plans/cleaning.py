"""Jobs over the call table: ingestion, quarantine, truth pairs, features,
run and locus quality. Each job takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.operators import features as feat
from genocall.operators import metrics
from genocall.operators import truth as truth_ops
from genocall.plans import inputs
from genocall.plans.sql_common import CLEAN_CTE, PAIRS_CTE
from genocall.sources import calls as call_src
from genocall.sources.feature_store import read_or_build_features, write_partitioned
from genocall.sources.store import publish_table, stored_table
from genocall.sources.tables import table_path

INGEST_CALLS_SQL = f"WITH {CLEAN_CTE} SELECT * FROM clean"

QUARANTINE_CALLS_SQL = r"""
WITH n AS (
  SELECT *, upper(regexp_replace(allele1_ab, '^\s+|\s+$', '', 'g')) AS a1,
            upper(regexp_replace(allele2_ab, '^\s+|\s+$', '', 'g')) AS a2
  FROM genotype_calls
), r AS (
  SELECT run_id, sample_id, input_ng, snp_index, allele1_ab, allele2_ab, exported_at,
    CASE WHEN run_id IS NULL OR sample_id IS NULL OR input_ng IS NULL OR snp_index IS NULL
           THEN 'missing_key'
         WHEN isnan(input_ng) OR input_ng <= 0 THEN 'bad_dose'
         WHEN a1 IS NULL OR a2 IS NULL OR a1 NOT IN ('A', 'B', '-') OR a2 NOT IN ('A', 'B', '-')
           THEN 'bad_allele'
         WHEN (a1 = '-') <> (a2 = '-') THEN 'half_call' END AS reason
  FROM n
)
SELECT * FROM r WHERE reason IS NOT NULL"""

TRUTH_PAIRS_SQL = f"WITH {PAIRS_CTE} SELECT * FROM pairs"

RUN_INTENSITY_STATS_SQL = f"""WITH {PAIRS_CTE}
SELECT sample_id, input_ng, count(x_raw + y_raw) AS rows, avg(x_raw + y_raw) AS xy_mean,
       var_samp(x_raw + y_raw) AS xy_var
FROM usable GROUP BY sample_id, input_ng"""

BUILD_FEATURE_TABLE_SQL = f"""WITH {PAIRS_CTE},
rs AS (SELECT sample_id, input_ng, avg(x_raw + y_raw) AS xy_mean, var_samp(x_raw + y_raw) AS xy_var
       FROM usable GROUP BY sample_id, input_ng),
f AS (
  SELECT p.*, rs.xy_mean, rs.xy_var, p.x_raw + p.y_raw AS xy_raw,
         CASE p.called WHEN 'A A' THEN 0 WHEN 'A B' THEN 1 WHEN 'B B' THEN 2 END AS called_code,
         CAST(p.called = 'A A' AS DOUBLE) AS called_aa, CAST(p.called = 'A B' AS DOUBLE) AS called_ab,
         CAST(p.called = 'B B' AS DOUBLE) AS called_bb,
         pi() / 2 - p.theta AS theta_to_bb, pi() / 4 - p.theta AS theta_to_ab,
         p.r * p.theta AS arc_aa, p.r * (pi() / 2 - p.theta) AS arc_bb,
         p.r * (pi() / 4 - p.theta) AS arc_ab
  FROM pairs p LEFT JOIN rs USING (sample_id, input_ng)
),
g AS (
  SELECT *,
    CASE called WHEN 'A A' THEN arc_aa WHEN 'A B' THEN arc_ab WHEN 'B B' THEN arc_bb END AS angle_error,
    avg(gc_score) OVER run AS m1, stddev_pop(gc_score) OVER run AS s1,
    min(gc_score) OVER run AS lo1, max(gc_score) OVER run AS hi1,
    avg(gt_score) OVER run AS m2, stddev_pop(gt_score) OVER run AS s2,
    min(gt_score) OVER run AS lo2, max(gt_score) OVER run AS hi2,
    avg(cluster_sep) OVER run AS m3, stddev_pop(cluster_sep) OVER run AS s3,
    min(cluster_sep) OVER run AS lo3, max(cluster_sep) OVER run AS hi3,
    avg(xy_raw) OVER run AS m4, stddev_pop(xy_raw) OVER run AS s4,
    min(xy_raw) OVER run AS lo4, max(xy_raw) OVER run AS hi4,
    avg(xy_mean) OVER smp AS m5, stddev_pop(xy_mean) OVER smp AS s5,
    min(xy_mean) OVER smp AS lo5, max(xy_mean) OVER smp AS hi5,
    avg(xy_var) OVER smp AS m6, stddev_pop(xy_var) OVER smp AS s6,
    min(xy_var) OVER smp AS lo6, max(xy_var) OVER smp AS hi6
  FROM f
  WINDOW run AS (PARTITION BY sample_id, input_ng), smp AS (PARTITION BY sample_id)
)
SELECT run_id, snp_index, truth_run_id, sample_id, input_ng, snp_name, chrom, pos, called, truth,
  is_correct, gc_score, gt_score, cluster_sep, theta, r, x, y, called_code, called_aa, called_ab,
  called_bb, xy_raw, theta_to_bb, theta_to_ab, arc_aa, arc_bb, arc_ab, angle_error, xy_mean, xy_var,
  CASE WHEN gc_score IS NULL THEN NULL WHEN lo1 = hi1 THEN 0.0 ELSE (gc_score - m1) / s1 END AS z_gc_score,
  CASE WHEN gt_score IS NULL THEN NULL WHEN lo2 = hi2 THEN 0.0 ELSE (gt_score - m2) / s2 END AS z_gt_score,
  CASE WHEN cluster_sep IS NULL THEN NULL WHEN lo3 = hi3 THEN 0.0 ELSE (cluster_sep - m3) / s3 END AS z_cluster_sep,
  CASE WHEN xy_raw IS NULL THEN NULL WHEN lo4 = hi4 THEN 0.0 ELSE (xy_raw - m4) / s4 END AS z_xy_raw,
  abs(CASE WHEN xy_raw IS NULL THEN NULL WHEN lo4 = hi4 THEN 0.0 ELSE (xy_raw - m4) / s4 END) AS abs_z_xy_raw,
  CASE WHEN xy_mean IS NULL THEN NULL WHEN lo5 = hi5 THEN 0.0 ELSE (xy_mean - m5) / s5 END AS z_xy_mean,
  CASE WHEN xy_var IS NULL THEN NULL WHEN lo6 = hi6 THEN 0.0 ELSE (xy_var - m6) / s6 END AS z_xy_var
FROM g"""

RUN_QC_SQL = f"""WITH {CLEAN_CTE},
c AS (SELECT run_id, count(*) AS calls, count(*) FILTER (WHERE called = '- -') AS no_calls,
             avg(gc_score) FILTER (WHERE called <> '- -') AS mean_gc
      FROM clean GROUP BY run_id)
SELECT a.run_id, a.sample_id, a.input_ng, a.chip_barcode, a.chip_position, a.scanned_at,
       rtrim(ltrim(a.software_version)) AS software_version,
       coalesce(c.calls, 0) AS calls, coalesce(c.no_calls, 0) AS no_calls,
       CASE WHEN coalesce(c.calls, 0) = 0 THEN NULL
            ELSE (c.calls - c.no_calls)::DOUBLE / c.calls END AS call_rate,
       c.mean_gc
FROM array_runs a LEFT JOIN c USING (run_id)"""

LOCUS_ACCURACY_SQL = f"""WITH {PAIRS_CTE}
SELECT snp_index, input_ng, any_value(snp_name) AS snp_name, any_value(chrom) AS chrom,
       count(DISTINCT sample_id) AS people, count(*) AS rows,
       count(*) FILTER (WHERE is_correct) AS correct,
       (count(*) FILTER (WHERE is_correct))::DOUBLE / count(*) AS accuracy
FROM pairs GROUP BY snp_index, input_ng"""

ATTACH_LOCUS_TRUTH_SQL = f"""WITH {PAIRS_CTE},
ctrl AS (SELECT sample_id FROM clean GROUP BY sample_id ORDER BY count(*) DESC, sample_id LIMIT 1),
t AS (SELECT u.chrom, u.pos, u.snp_name, u.called FROM usable u
      WHERE u.input_ng = 50 AND u.sample_id = (SELECT sample_id FROM ctrl))
SELECT l.run_id, l.snp_index, l.sample_id, l.input_ng, l.called, t.called AS truth,
       t.called IS NOT NULL AS has_truth
FROM usable l LEFT JOIN t
  ON l.chrom IS NOT DISTINCT FROM t.chrom AND l.pos IS NOT DISTINCT FROM t.pos
 AND l.snp_name IS NOT DISTINCT FROM t.snp_name
WHERE l.input_ng <> 50"""

ARRAY_BASELINE_ACCURACY_SQL = f"""WITH {PAIRS_CTE},
d AS (SELECT sample_id, input_ng, count(*) AS rows, count(*) FILTER (WHERE is_correct) AS correct
      FROM pairs GROUP BY sample_id, input_ng)
SELECT 'sample_dose' AS level, sample_id, input_ng, rows, correct, correct::DOUBLE / rows AS accuracy FROM d
UNION ALL
SELECT 'sample', sample_id, NULL, sum(rows)::BIGINT, sum(correct)::BIGINT,
       sum(correct)::DOUBLE / sum(rows) FROM d GROUP BY sample_id"""

ARRAY_BASELINE_CONFUSION_SQL = f"""WITH {PAIRS_CTE},
g AS (SELECT DISTINCT sample_id, input_ng FROM pairs),
l AS (SELECT * FROM (VALUES ('A A'), ('A B'), ('B B')) v(lab)),
c AS (SELECT sample_id, input_ng, truth, called, count(*) AS n FROM pairs GROUP BY ALL)
SELECT g.sample_id, g.input_ng, t.lab AS truth, p.lab AS called, coalesce(c.n, 0) AS n
FROM g CROSS JOIN l t CROSS JOIN l p
LEFT JOIN c ON c.sample_id = g.sample_id AND c.input_ng = g.input_ng
           AND c.truth = t.lab AND c.called = p.lab"""

CLASS_DISTRIBUTION_SQL = f"""WITH {PAIRS_CTE}
SELECT sample_id, input_ng, truth, count(*) AS n,
       100.0 * count(*) / sum(count(*)) OVER (PARTITION BY sample_id, input_ng) AS percent
FROM pairs GROUP BY sample_id, input_ng, truth"""

ERROR_SCORE_HISTOGRAM_SQL = f"""WITH {PAIRS_CTE},
d AS (SELECT input_ng, is_correct, gc_score FROM pairs WHERE gc_score IS NOT NULL),
g AS (SELECT input_ng, is_correct, min(gc_score) AS lo_all, max(gc_score) AS hi_all
      FROM d GROUP BY ALL),
b AS (SELECT d.input_ng, d.is_correct,
             CASE WHEN g.hi_all = g.lo_all THEN 0
                  ELSE least(floor((d.gc_score - g.lo_all) / ((g.hi_all - g.lo_all) / 10)), 9)::INT END AS bin
      FROM d JOIN g USING (input_ng, is_correct)),
c AS (SELECT input_ng, is_correct, bin, count(*) AS n FROM b GROUP BY ALL),
grid AS (SELECT g.*, i.bin FROM g CROSS JOIN (SELECT range::INT AS bin FROM range(10)) i
         WHERE g.hi_all <> g.lo_all OR i.bin = 0)
SELECT grid.input_ng, grid.is_correct, grid.bin,
       CASE WHEN hi_all = lo_all THEN lo_all ELSE lo_all + grid.bin * ((hi_all - lo_all) / 10) END AS lo,
       CASE WHEN hi_all = lo_all THEN hi_all ELSE lo_all + (grid.bin + 1) * ((hi_all - lo_all) / 10) END AS hi,
       coalesce(c.n, 0) AS n
FROM grid LEFT JOIN c USING (input_ng, is_correct, bin)"""


def _run_attribute_sql(attribute: str) -> str:
    return f"""WITH {PAIRS_CTE},
r AS (SELECT run_id, count(*) AS rows, count(*) FILTER (WHERE is_correct) AS correct
      FROM pairs GROUP BY run_id)
SELECT trim(a.{attribute}) AS {attribute}, a.input_ng, count(*) AS runs,
       sum(r.rows)::BIGINT AS rows, sum(r.correct)::BIGINT AS correct,
       avg(r.correct::DOUBLE / r.rows) AS mean_run_accuracy,
       sum(r.correct)::DOUBLE / sum(r.rows) AS accuracy
FROM r LEFT JOIN array_runs a USING (run_id)
GROUP BY trim(a.{attribute}), a.input_ng"""


CHIP_POSITION_EFFECTS_SQL = _run_attribute_sql("chip_position")

SOFTWARE_VERSION_EFFECTS_SQL = _run_attribute_sql("software_version")

LOCUS_DROPOUT_BY_DOSE_SQL = f"""WITH {PAIRS_CTE},
who AS (SELECT snp_index, input_ng, sample_id, min(snp_name) AS snp_name, min(chrom) AS chrom,
               avg(is_correct::INT) >= 0.5 AS works
        FROM pairs GROUP BY snp_index, input_ng, sample_id),
d AS (SELECT snp_index, input_ng, min(snp_name) AS snp_name, min(chrom) AS chrom,
             count(*) FILTER (WHERE works)::DOUBLE / count(*) AS accuracy
      FROM who GROUP BY snp_index, input_ng),
f AS (SELECT snp_index, max(input_ng) AS dropout_ng FROM d WHERE accuracy < 0.5 GROUP BY snp_index)
SELECT d.snp_index, min(d.snp_name) AS snp_name, min(d.chrom) AS chrom, count(*) AS doses,
       count(*) FILTER (WHERE d.accuracy < 0.5) AS failing_doses, any_value(f.dropout_ng) AS dropout_ng,
       max(d.accuracy) FILTER (WHERE d.input_ng = f.dropout_ng) AS dropout_accuracy,
       min(d.accuracy) AS worst_accuracy
FROM d LEFT JOIN f USING (snp_index)
GROUP BY d.snp_index"""


# --- jobs -----------------------------------------------------------------

def ingest_calls(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Validate raw exports, quarantine bad rows and write the clean call table.

    The clean table is Parquet partitioned by sample_id and input_ng; the
    quarantine is its own table. Both are written fresh on every run, so a
    rerun on the same input gives the same tables. Without ``out_dir`` the
    clean table becomes the stored copy every later job of this input reads
    (truth pairs, features, run quality), so the exports are cleaned once, and
    the quarantine is stored beside it.
    Returns the clean table read back from storage.
    """
    raw = inputs.raw_calls(spark, data_dir)
    if out_dir is None:
        publish_table(spark, "quarantine", [table_path(data_dir, "genotype_calls")], call_src.quarantine(raw), (), None, None)
        return inputs.publish_clean_calls(spark, data_dir)
    return _write_ingest(spark, raw, out_dir)


def ingest_export(spark: SparkSession, export_path: str, out_dir: str, sep: str = "\t") -> DataFrame:
    """Ingest the array software's delimited text exports (file, folder or
    pattern) into ``out_dir``: the same validation, quarantine and clean
    table as ``ingest_calls``, with headers mapped and values cast by name."""
    from genocall.sources.call_export import read_call_export
    return _write_ingest(spark, read_call_export(spark, export_path, sep), out_dir)


def _write_ingest(spark: SparkSession, raw: DataFrame, out_dir: str) -> DataFrame:
    write_partitioned(call_src.quarantine(raw), f"{out_dir}/quarantine", ())
    write_partitioned(call_src.clean_calls(raw, by_run=True), f"{out_dir}/clean", ("sample_id", "input_ng"), clustered=True)
    from genocall.schema import CLEAN_CALL_COLUMNS
    return spark.read.schema(call_src.clean_schema()).parquet(f"{out_dir}/clean").select(*CLEAN_CALL_COLUMNS)


def quarantine_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw rows failing validation, with the first rule each breaks.

    They are kept in a stored table of their own, which cleaning the same
    exports writes too.
    """
    return stored_table(spark, "quarantine", [table_path(data_dir, "genotype_calls")],
                        lambda: call_src.quarantine(inputs.raw_calls(spark, data_dir)), (), None, None)


def truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every low-input call joined to the same person's 50 ng call."""
    return inputs.truth_pairs(spark, data_dir)


def run_intensity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and sample variance of total raw intensity per person and dose."""
    return feat.run_intensity_stats(inputs.usable_calls(spark, data_dir))


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature table, computed from the stored clean calls and truth pairs."""
    usable = truth_ops.usable_calls(inputs.clean_calls(spark, data_dir))
    return feat.build_features(inputs.truth_pairs(spark, data_dir), feat.run_intensity_stats(usable))


def build_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (or reuse a completely stored copy of) the feature table.

    The table is stored as Parquet partitioned by sample_id and input_ng
    and read back with its declared schema.
    """
    return read_or_build_features(spark, data_dir, lambda: feature_table(spark, data_dir))


def cached_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored feature table when complete and current, else built and stored."""
    return build_feature_table(spark, data_dir).select(
        "run_id", "snp_index", "truth_run_id", "sample_id", "input_ng", "truth", "called",
        "z_gc_score", "z_xy_raw", "angle_error")


def profile_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls per column and distinct chromosomes, raw and clean."""
    from genocall.operators.profile import profile
    raw = inputs.raw_calls(spark, data_dir)
    return profile(raw, "raw").unionByName(profile(inputs.clean_calls(spark, data_dir), "clean"))


def run_qc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per scan: calls, no-calls, call rate and mean confidence, with chip details."""
    from genocall.operators.profile import run_qc as qc
    return qc(inputs.clean_calls(spark, data_dir), inputs.array_runs(spark, data_dir))


def locus_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per locus and dose, how often the array's low-input call matches truth."""
    return metrics.locus_accuracy(inputs.truth_pairs(spark, data_dir))


def gc_score_quantiles(spark: SparkSession, data_dir: str,
                       qs: tuple[float, ...] = (0.01, 0.05, 0.1, 0.25, 0.5)) -> DataFrame:
    """Approximate quantiles of call confidence per dose (rank error <= 0.001)."""
    from genocall.operators.profile import score_quantiles
    return score_quantiles(inputs.clean_calls(spark, data_dir), qs)


def attach_locus_truth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every low-input call against the control person's 50 ng calls, by locus."""
    return truth_ops.attach_locus_truth(inputs.clean_calls(spark, data_dir))


def array_baseline_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the array's own calls per person and dose and per person."""
    pairs = inputs.truth_pairs(spark, data_dir)
    return metrics.two_level_accuracy(pairs, (), F.col("is_correct"))


def array_baseline_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 x 3 counts of truth against the array's call per person and dose."""
    pairs = inputs.truth_pairs(spark, data_dir)
    return metrics.confusion_counts(pairs, ("sample_id", "input_ng"), "truth", "called")


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percent of each true genotype per person and dose."""
    return metrics.class_distribution(inputs.truth_pairs(spark, data_dir))


def error_score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Histogram of call confidence for wrong and right calls at each dose."""
    return metrics.error_score_histogram(inputs.truth_pairs(spark, data_dir))


def chip_position_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the array's call per chip slot and dose, to tell slot
    effects apart from low-input effects."""
    return metrics.chip_position_effects(inputs.truth_pairs(spark, data_dir),
                                         inputs.array_runs(spark, data_dir))


def locus_dropout_by_dose(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per locus, the highest dose where the array's call is wrong for most
    people, to flag loci that fail early in the titration."""
    return metrics.locus_dropout_by_dose(inputs.truth_pairs(spark, data_dir))


def software_version_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the array's call per exporting software version and dose,
    to check that a software change does not shift call quality."""
    return metrics.software_version_effects(inputs.truth_pairs(spark, data_dir),
                                            inputs.array_runs(spark, data_dir))
