"""Jobs that check labels, kinship and truth calls, and combine repeated scans of a person."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.operators import identity, metrics
from genocall.operators import truth as truth_ops
from genocall.operators.sampling import latest_sheet
from genocall.plans import inputs
from genocall.plans.sql_common import CLEAN_CTE, SCORED_CTE
from genocall.session import bounded_broadcast

SHEET_CTE = """sheet AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY sample_id ORDER BY registered_at DESC) AS rn FROM sample_sheet)
  WHERE rn = 1)"""
_RUNS_CTE = SHEET_CTE + """,
runs AS (SELECT a.run_id, a.sample_id, a.input_ng, s.family FROM array_runs a LEFT JOIN sheet s USING (sample_id)
         WHERE s.sample_id IS NULL OR s.split IS NOT NULL)"""

SAMPLE_IDENTITY_CHECK_SQL = f"""WITH {CLEAN_CTE}, {_RUNS_CTE},
c AS (SELECT r.run_id, r.sample_id, r.input_ng, snp_index, called FROM clean JOIN runs r USING (run_id)
      WHERE called <> '- -' AND coalesce(chrom NOT IN ('X', 'XY'), true)),
p AS (SELECT l.run_id, l.sample_id, t.sample_id AS other, count(*) AS shared, avg((l.called = t.called)::INT) AS concordance
      FROM c l JOIN c t USING (snp_index) WHERE l.input_ng <> 50 AND t.input_ng = 50
      GROUP BY l.run_id, l.sample_id, t.run_id, t.sample_id),
b AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY concordance DESC, shared DESC, other) AS rn FROM p) WHERE rn = 1),
o AS (SELECT run_id, max(concordance) AS own FROM p WHERE other = sample_id GROUP BY run_id)
SELECT r.run_id, r.sample_id, r.input_ng, o.own AS own_concordance, b.other AS best_sample_id, b.concordance AS best_concordance,
       b.shared AS best_shared, o.own = b.concordance AS label_ok
FROM runs r LEFT JOIN b USING (run_id) LEFT JOIN o USING (run_id) WHERE r.input_ng <> 50"""

FIND_RELATIVES_SQL = f"""WITH {CLEAN_CTE}, {_RUNS_CTE},
c AS (SELECT r.*, snp_index, called FROM clean JOIN runs r USING (run_id)
      WHERE called <> '- -' AND try_cast(chrom AS INT) BETWEEN 1 AND 22),
p AS (SELECT l.run_id, t.run_id AS other_run_id, l.sample_id, l.input_ng, t.sample_id AS other_sample_id, count(*) AS shared,
             count(*) FILTER (WHERE l.called = 'A B' AND t.called = 'A B') AS both_ab,
             count(*) FILTER (WHERE (l.called, t.called) IN (('A A', 'B B'), ('B B', 'A A'))) AS opposite,
             count(*) FILTER (WHERE l.called = 'A B') + count(*) FILTER (WHERE t.called = 'A B') AS mixed,
             coalesce(any_value(l.family) = any_value(t.family), false) AS same_family
      FROM c l JOIN c t USING (snp_index) WHERE l.input_ng <> 50 AND t.input_ng = 50 AND l.sample_id <> t.sample_id
      GROUP BY ALL)
SELECT * EXCLUDE (mixed), (both_ab - 2 * opposite) / nullif(mixed, 0)::DOUBLE AS kinship FROM p"""

TRUTH_LOCUS_QUALITY_SQL = f"""WITH {CLEAN_CTE}, {SHEET_CTE},
c AS (SELECT * FROM (
        SELECT snp_index, called, row_number() OVER (PARTITION BY snp_index, sample_id ORDER BY exported_at DESC, run_id) AS turn
        FROM clean JOIN (SELECT sample_id FROM sheet WHERE split IS NOT NULL AND lower(trim(relationship)) <> 'child') USING (sample_id)
        WHERE input_ng = 50 AND chrom IN (SELECT CAST(range AS VARCHAR) FROM range(1, 23))) WHERE turn = 1),
n AS (SELECT snp_index, count(*) AS people, count(*) FILTER (WHERE called = 'A A') AS n_aa,
             count(*) FILTER (WHERE called = 'A B') AS n_ab, count(*) FILTER (WHERE called = 'B B') AS n_bb FROM c GROUP BY snp_index)
SELECT *, (n_aa + n_ab + n_bb) / people AS call_rate, (n_ab + 2 * n_bb) / nullif(2 * (n_aa + n_ab + n_bb), 0)::DOUBLE AS freq_b,
       (n_aa + n_ab + n_bb) * (4 * n_aa * n_bb - n_ab * n_ab)::DOUBLE ** 2
       / nullif((2 * n_aa + n_ab)::DOUBLE ** 2 * (2 * n_bb + n_ab)::DOUBLE ** 2, 0) AS hwe_chi2
FROM n"""

CONSENSUS_GENOTYPES_SQL = f"""WITH {SCORED_CTE}, {SHEET_CTE},
s AS (SELECT model, sample_id, snp_index, truth_run_id, count(*) AS scans, any_value(truth) AS truth, list(predicted) AS votes,
             sum(ln(p_aa)) AS a, sum(ln(p_ab)) AS b, sum(ln(p_bb)) AS c
      FROM scored WHERE sample_id NOT IN (SELECT sample_id FROM sheet WHERE split IS NULL) GROUP BY ALL),
e AS (SELECT *, exp(a - greatest(a, b, c)) AS ea, exp(b - greatest(a, b, c)) AS eb, exp(c - greatest(a, b, c)) AS ec FROM s),
p AS (SELECT *, ea / (ea + eb + ec) AS p_aa, eb / (ea + eb + ec) AS p_ab, ec / (ea + eb + ec) AS p_bb FROM e),
q AS (SELECT *, CASE WHEN p_aa >= greatest(p_aa, p_ab, p_bb) - 1e-9 THEN 'A A'
                     WHEN p_ab >= greatest(p_aa, p_ab, p_bb) - 1e-9 THEN 'A B' ELSE 'B B' END AS predicted FROM p)
SELECT model, sample_id, snp_index, truth_run_id, scans, p_aa, p_ab, p_bb, predicted, truth,
       len(list_filter(votes, lambda v: v = predicted)) AS agreeing FROM q"""


def _withdrawn(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_sheet(inputs.sample_sheet(spark, data_dir)).where(F.col("split").isNull()).select("sample_id")


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scans with person, dose and family, without people who withdrew their consent."""
    sheet = latest_sheet(inputs.sample_sheet(spark, data_dir)).select("sample_id", "family")
    runs = inputs.array_runs(spark, data_dir).select("run_id", "sample_id", "input_ng")
    return runs.join(sheet, "sample_id", "left").join(_withdrawn(spark, data_dir), "sample_id", "left_anti")


def sample_identity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each low-input scan, the person whose truth genotypes it matches best.

    A scan that matches somebody else better than its own label is mislabelled
    and would spoil the truth join.
    """
    return identity.sample_identity(inputs.usable_calls(spark, data_dir), _runs(spark, data_dir))


def find_relatives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kinship of each low-input scan with every other person, to see down to which dose relatives show."""
    calls = truth_ops.filter_chromosomes(truth_ops.drop_no_calls(inputs.clean_calls(spark, data_dir)), autosomes_only=True)
    return identity.relatives(calls, _runs(spark, data_dir))


def truth_locus_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per autosomal locus, how far the calls that serve as truth can be trusted.

    Children are left out, since they repeat their parents' alleles.
    """
    people = latest_sheet(inputs.sample_sheet(spark, data_dir)).where(
        F.col("split").isNotNull() & (F.lower(F.trim("relationship")) != "child")).select("sample_id")
    calls = truth_ops.filter_chromosomes(inputs.clean_calls(spark, data_dir), autosomes_only=True).where("input_ng = 50")
    return identity.truth_quality(calls.join(people, "sample_id", "left_semi"))


def consensus_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """All low-input scans of a person combined into one genotype per locus; people who withdrew are left out."""
    scored = inputs.scored_pairs(spark, data_dir)
    return metrics.consensus_genotypes(scored.join(bounded_broadcast(_withdrawn(spark, data_dir)), "sample_id", "left_anti"))
