"""Jobs that split people, assign folds, weight rows and draw samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.operators import metrics
from genocall.operators import sampling as smp
from genocall.plans import inputs
from genocall.plans.sql_common import PAIRS_CTE, SIDES_CTE

HOLDOUT_SPLIT_SQL = f"WITH {PAIRS_CTE}, {SIDES_CTE} SELECT * FROM sides"

BALANCED_WEIGHTS_SQL = f"""WITH {PAIRS_CTE}, {SIDES_CTE},
tr AS (SELECT * FROM pairs WHERE sample_id IN (SELECT sample_id FROM sides WHERE side = 'train')),
c AS (SELECT truth, count(*) AS n_t FROM tr GROUP BY truth),
w AS (SELECT truth, (SELECT sum(n_t) FROM c)::DOUBLE / ((SELECT count(*) FROM c) * n_t) AS weight FROM c)
SELECT tr.run_id, tr.snp_index, tr.truth_run_id, tr.truth, w.weight FROM tr JOIN w USING (truth)"""

MAJORITY_BASELINE_SQL = f"""WITH {PAIRS_CTE}, {SIDES_CTE},
maj AS (SELECT truth AS majority FROM pairs
        WHERE sample_id IN (SELECT sample_id FROM sides WHERE side = 'train')
          AND truth IN ('A A', 'A B', 'B B')
        GROUP BY truth ORDER BY count(*) DESC, truth LIMIT 1)
SELECT sample_id, input_ng, majority, count(*) AS rows,
       count(*) FILTER (WHERE truth = majority) AS correct,
       (count(*) FILTER (WHERE truth = majority))::DOUBLE / count(*) AS accuracy
FROM pairs CROSS JOIN maj
WHERE sample_id IN (SELECT sample_id FROM sides WHERE side = 'test')
GROUP BY sample_id, input_ng, majority"""


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Side (train, test, excluded) and pair count of every person with pairs."""
    return inputs.sides(spark, data_dir)


def group_kfold(spark: SparkSession, data_dir: str, k: int = 7) -> DataFrame:
    """Training people assigned to k folds of similar row counts."""
    return smp.group_kfold(inputs.sides(spark, data_dir), k)


def training_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth pairs of training-side people (one per feature row)."""
    return smp.on_side(inputs.truth_pairs(spark, data_dir), inputs.sides(spark, data_dir), "train")


def balanced_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-balanced weight of every training pair."""
    return smp.balanced_weights(training_pairs(spark, data_dir)).select(
        "run_id", "snp_index", "truth_run_id", "truth", "weight")


def balanced_downsample(spark: SparkSession, data_dir: str, n: int = 50, seed: int = 0) -> DataFrame:
    """n draws with replacement per (dose, truth, correctness) of the training rows."""
    out = smp.balanced_downsample(training_pairs(spark, data_dir), n, seed)
    return out.select("run_id", "snp_index", "truth_run_id", "input_ng", "truth", "is_correct",
                      "draw", "sample_id")


def even_class_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Each truth class of each run cut to the run's smallest class."""
    out = smp.even_class_sample(inputs.truth_pairs(spark, data_dir), seed)
    return out.select("run_id", "snp_index", "truth_run_id", "sample_id", "input_ng", "truth", "called")


def calibration_split(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = 0) -> DataFrame:
    """A class-balanced calibration set drawn from the training rows, and the rest."""
    return smp.calibration_split(training_pairs(spark, data_dir), n, seed)


def sample_errors(spark: SparkSession, data_dir: str, n: int = 20, seed: int = 0) -> DataFrame:
    """n wrong array calls chosen uniformly without replacement."""
    wrong = inputs.truth_pairs(spark, data_dir).filter(~F.col("is_correct"))
    return smp.sample_rows(wrong, n, seed).select(
        "run_id", "snp_index", "truth_run_id", "sample_id", "input_ng", "snp_name", "called",
        "truth", "gc_score")


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of always predicting the training people's most frequent genotype."""
    return metrics.majority_baseline(inputs.truth_pairs(spark, data_dir), inputs.sides(spark, data_dir))
