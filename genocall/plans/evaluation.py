"""Evaluation jobs over scored pairs.

The scored pairs come from the fixed stand-in model, so every result here
has an exact reference; a trained model's scored table has the same
columns and flows through the same operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.operators import filtering as flt
from genocall.operators import metrics
from genocall.operators.sampling import on_side
from genocall.plans import inputs
from genocall.plans.sql_common import PHRED_CTE, SCORED_CTE, SIDES_CTE, report_sql

PREDICT_GENOTYPES_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, snp_index, truth_run_id, sample_id, input_ng, called, truth, gc_score, theta, model,
       p_aa, p_ab, p_bb, predicted FROM scored"""

MODEL_ACCURACY_SQL = f"""WITH {SCORED_CTE},
d AS (SELECT model, sample_id, input_ng, count(*) AS rows,
             count(*) FILTER (WHERE predicted = truth) AS correct FROM scored GROUP BY ALL)
SELECT model, 'sample_dose' AS level, sample_id, input_ng, rows, correct,
       correct::DOUBLE / rows AS accuracy FROM d
UNION ALL
SELECT model, 'sample', sample_id, NULL, sum(rows)::BIGINT, sum(correct)::BIGINT,
       sum(correct)::DOUBLE / sum(rows) FROM d GROUP BY model, sample_id"""

MODEL_CONFUSION_SQL = f"""WITH {SCORED_CTE},
g AS (SELECT DISTINCT model, sample_id, input_ng FROM scored),
l AS (SELECT * FROM (VALUES ('A A'), ('A B'), ('B B')) v(lab)),
c AS (SELECT model, sample_id, input_ng, truth, predicted, count(*) AS n FROM scored GROUP BY ALL)
SELECT g.model, g.sample_id, g.input_ng, t.lab AS truth, p.lab AS predicted, coalesce(c.n, 0) AS n
FROM g CROSS JOIN l t CROSS JOIN l p
LEFT JOIN c ON c.model = g.model AND c.sample_id = g.sample_id AND c.input_ng = g.input_ng
           AND c.truth = t.lab AND c.predicted = p.lab"""

CLASSIFICATION_REPORT_SQL = f"""WITH {SCORED_CTE},
src AS (SELECT model, 'array' AS caller, sample_id, input_ng, truth, called AS call FROM scored
        UNION ALL
        SELECT model, 'model', sample_id, input_ng, truth, predicted FROM scored),
{report_sql('src', ['model', 'caller', 'sample_id', 'input_ng'])}
SELECT * FROM report"""

LOG_LOSS_SQL = f"""WITH {SCORED_CTE},
l AS (SELECT *, -ln(least(greatest(CASE truth WHEN 'A A' THEN p_aa WHEN 'A B' THEN p_ab
                                         WHEN 'B B' THEN p_bb END, 1e-15), 1 - 1e-15)) AS loss
      FROM scored),
d AS (SELECT model, sample_id, input_ng, count(*) AS rows, sum(loss) AS s FROM l GROUP BY ALL)
SELECT model, 'sample_dose' AS level, sample_id, input_ng, rows, s / rows AS log_loss FROM d
UNION ALL
SELECT model, 'sample', sample_id, NULL, sum(rows)::BIGINT, sum(s) / sum(rows) FROM d
GROUP BY model, sample_id"""

RELIABILITY_CURVE_SQL = f"""WITH {SCORED_CTE},
c AS (SELECT *, greatest(p_aa, p_ab, p_bb) AS conf FROM scored)
SELECT model, sample_id, input_ng,
       ((conf > 0.2::DOUBLE)::INT + (conf > 0.4::DOUBLE)::INT + (conf > 0.6::DOUBLE)::INT
        + (conf > 0.8::DOUBLE)::INT) AS bin,
       count(*) AS n, avg(conf) AS mean_confidence, avg((predicted = truth)::INT::DOUBLE) AS frac_correct
FROM c GROUP BY ALL"""

PHRED_SCORES_SQL = f"""WITH {PHRED_CTE}
SELECT run_id, snp_index, truth_run_id, model, sample_id, input_ng, phred_aa, phred_ab, phred_bb,
       max_phred FROM phm"""

THRESHOLD_INDICATORS_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, snp_index, truth_run_id, model, (p_aa > 0.5::DOUBLE)::INT AS over_aa,
       (p_ab > 0.5::DOUBLE)::INT AS over_ab, (p_bb > 0.5::DOUBLE)::INT AS over_bb FROM scored"""

TOP_CONFIDENCE_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, snp_index, truth_run_id, model, sample_id, input_ng,
       greatest(p_aa, p_ab, p_bb) AS confidence, predicted = truth AS "right" FROM scored"""

QUALITY_FILTER_SQL = f"""WITH {PHRED_CTE}
SELECT run_id, snp_index, truth_run_id, 0.0::DOUBLE AS threshold, model, sample_id, input_ng, called,
       predicted, truth, max_phred FROM phm WHERE max_phred >= 0.0"""

CONCORDANCE_FILTER_SQL = f"""WITH {SCORED_CTE}
SELECT run_id, snp_index, truth_run_id, model, sample_id, input_ng, called, predicted, truth
FROM scored WHERE predicted = called"""

DOSE_ACCURACY_CURVE_SQL = f"""WITH {SCORED_CTE}, {SIDES_CTE}
SELECT model, input_ng, count(DISTINCT sample_id) AS people, count(*) AS rows,
       avg((called = truth)::INT::DOUBLE) AS array_accuracy,
       avg((predicted = truth)::INT::DOUBLE) AS model_accuracy
FROM scored WHERE sample_id IN (SELECT sample_id FROM sides WHERE side = 'test')
GROUP BY model, input_ng"""


def predict_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth pairs scored by the fixed stand-in model."""
    return inputs.scored_pairs(spark, data_dir)


def model_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy of the predictions per model, person and dose and per model and person."""
    scored = inputs.scored_pairs(spark, data_dir)
    return metrics.two_level_accuracy(scored, ("model",), F.col("predicted") == F.col("truth"))


def model_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """3 x 3 counts of truth against prediction per model, person and dose."""
    scored = inputs.scored_pairs(spark, data_dir)
    return metrics.confusion_counts(scored, ("model", "sample_id", "input_ng"), "truth", "predicted")


def caller_rows(scored: DataFrame) -> DataFrame:
    """Scored pairs twice: as the array's call and as the model's prediction."""
    base = ["model", "sample_id", "input_ng", "truth"]
    return (scored.select(*base, F.lit("array").alias("caller"), F.col("called").alias("call"))
            .unionByName(scored.select(*base, F.lit("model").alias("caller"),
                                       F.col("predicted").alias("call"))))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support for both callers per person and dose."""
    rows = caller_rows(inputs.scored_pairs(spark, data_dir))
    by = ("model", "caller", "sample_id", "input_ng")
    return metrics.report_from_cells(metrics.confusion_cells(rows, by, "truth", "call"), by)


def log_loss(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean negative log probability of the true genotype per model, person and dose."""
    return metrics.log_loss_levels(inputs.scored_pairs(spark, data_dir))


def reliability_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibration curve per run in five bins of top confidence."""
    return metrics.reliability_curve(inputs.scored_pairs(spark, data_dir))


def phred_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Phred value per class (natural log) and the row's largest."""
    out = flt.phred_scores(inputs.scored_pairs(spark, data_dir))
    return out.select("run_id", "snp_index", "truth_run_id", "model", "sample_id", "input_ng",
                      "phred_aa", "phred_ab", "phred_bb", "max_phred")


def threshold_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each class probability is strictly above 0.5."""
    out = flt.threshold_indicators(inputs.scored_pairs(spark, data_dir))
    return out.select("run_id", "snp_index", "truth_run_id", "model", "over_aa", "over_ab", "over_bb")


def top_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest class probability of every scored pair and whether it is right."""
    s = inputs.scored_pairs(spark, data_dir)
    return s.select("run_id", "snp_index", "truth_run_id", "model", "sample_id", "input_ng",
                    F.greatest("p_aa", "p_ab", "p_bb").alias("confidence"),
                    (F.col("predicted") == F.col("truth")).alias("right"))


def quality_filter(spark: SparkSession, data_dir: str, thresholds=(0.0,)) -> DataFrame:
    """Scored pairs whose largest Phred value reaches each threshold."""
    kept = flt.quality_filter(flt.phred_scores(inputs.scored_pairs(spark, data_dir)), thresholds)
    return kept.select("run_id", "snp_index", "truth_run_id", "threshold", "model", "sample_id",
                       "input_ng", "called", "predicted", "truth", "max_phred")


def concordance_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored pairs where the prediction agrees with the array's call."""
    return flt.concordance_filter(inputs.scored_pairs(spark, data_dir)).select(
        "run_id", "snp_index", "truth_run_id", "model", "sample_id", "input_ng", "called",
        "predicted", "truth")


def dose_accuracy_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Array and model accuracy per dose over all held-out people together."""
    scored = on_side(inputs.scored_pairs(spark, data_dir), inputs.sides(spark, data_dir), "test")
    return metrics.dose_accuracy_curve(scored)
