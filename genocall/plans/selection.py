"""Jobs that rank, filter and compare the two callers, and the titration report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from genocall.operators import filtering as flt
from genocall.operators.metrics import class_distribution
from genocall.operators.sampling import on_side
from genocall.plans import inputs
from genocall.plans.sql_common import PAIRS_CTE, PHRED_CTE, SIDES_CTE, report_sql
from genocall.session import cut_lineage, fresh_work_path
from genocall.sources.exports import write_csv_report

TOP_BY_GC_SCORE_SQL = f"""WITH {PAIRS_CTE}
SELECT run_id, snp_index, truth_run_id,
       row_number() OVER (ORDER BY gc_score DESC NULLS LAST, sample_id, input_ng, snp_index,
                          run_id, truth_run_id) AS rank,
       sample_id, input_ng, gc_score, called, truth
FROM pairs ORDER BY rank LIMIT 1000"""

# Model sets of both concordance modes at threshold 0, and the array's matched sets.
_SETS_CTE = PHRED_CTE + r""",
kept AS (SELECT *, 0.0::DOUBLE AS threshold FROM phm WHERE max_phred >= 0.0),
msets AS (SELECT *, false AS concordant FROM kept
          UNION ALL SELECT *, true FROM kept WHERE predicted = called),
k AS (SELECT model, threshold, concordant, sample_id, input_ng, count(*) AS k FROM msets GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY sample_id, input_ng
               ORDER BY gc_score DESC NULLS LAST, snp_index, run_id, truth_run_id) AS rank FROM pairs),
matched AS (SELECT r.run_id, r.snp_index, r.truth_run_id, k.model, k.threshold, k.concordant,
                   r.sample_id, r.input_ng, r.rank, r.gc_score, r.called, r.truth
            FROM ranked r JOIN k ON r.sample_id = k.sample_id AND r.input_ng = k.input_ng
            WHERE r.rank <= k.k),
sets AS (SELECT run_id, snp_index, truth_run_id, model, threshold, concordant, 'model' AS caller,
                sample_id, input_ng, predicted AS call, truth FROM msets
         UNION ALL
         SELECT run_id, snp_index, truth_run_id, model, threshold, concordant, 'array',
                sample_id, input_ng, called, truth FROM matched)"""

MATCHED_YIELD_BASELINE_SQL = f"WITH {_SETS_CTE} SELECT * FROM matched"

FILTERED_CALL_SETS_SQL = f"WITH {_SETS_CTE} SELECT * FROM sets"

COMPARE_CALLERS_SQL = f"""WITH {_SETS_CTE},
{report_sql('sets', ['model', 'threshold', 'concordant', 'caller', 'sample_id', 'input_ng'], True)}
SELECT * FROM report"""

ACCURACY_BY_THRESHOLD_SQL = f"""WITH {_SETS_CTE}
SELECT model, threshold, concordant, sample_id, input_ng,
       count(*) FILTER (WHERE caller = 'model') AS kept,
       avg((call = truth)::INT::DOUBLE) FILTER (WHERE caller = 'model') AS model_accuracy,
       avg((call = truth)::INT::DOUBLE) FILTER (WHERE caller = 'array') AS array_accuracy
FROM sets GROUP BY ALL"""

TITRATION_REPORT_SQL = (f"""WITH {_SETS_CTE}, {SIDES_CTE},
tsets AS (SELECT * FROM sets WHERE sample_id IN (SELECT sample_id FROM sides WHERE side = 'test')),
{report_sql('tsets', ['model', 'threshold', 'concordant', 'caller', 'sample_id', 'input_ng'])},
kc AS (SELECT model, threshold, concordant, caller, sample_id, input_ng, count(*) AS kept
       FROM tsets GROUP BY ALL)
SELECT r.model, r.threshold, r.concordant, r.caller, r.sample_id, r.input_ng, r.label, kc.kept,
       r.f1, r.support
FROM report r JOIN kc USING (model, threshold, concordant, caller, sample_id, input_ng)
WHERE r.label IN ('accuracy', 'macro avg', 'weighted avg')""")


def top_by_gc_score(spark: SparkSession, data_dir: str, k: int = 1000) -> DataFrame:
    """The k truth pairs with the highest call confidence, ranked 1..k.

    A top-k report: Spark keeps the best k per partition and merges them,
    so only k rows ever meet in one task.
    """
    pairs = inputs.truth_pairs(spark, data_dir).select(
        "run_id", "snp_index", "truth_run_id", "sample_id", "input_ng", "gc_score", "called", "truth")
    ties = ["sample_id", "input_ng", "snp_index", "run_id", "truth_run_id"]
    order = [F.col("gc_score").desc_nulls_last(), *[F.col(c).asc() for c in ties]]
    top = pairs.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("bigint"))
    return ranked.select("run_id", "snp_index", "truth_run_id", "rank", "sample_id", "input_ng",
                         "gc_score", "called", "truth")


def _model_rows(spark: SparkSession, data_dir: str, thresholds=(0.0,), scored: DataFrame | None = None):
    scored = scored if scored is not None else inputs.scored_pairs(spark, data_dir)
    kept = flt.quality_filter(flt.phred_scores(scored), thresholds)
    return flt.model_sets(kept)


def matched_yield_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """The array's most confident calls of each run, as many as the model kept."""
    pairs = inputs.truth_pairs(spark, data_dir)
    out = flt.matched_yield(pairs, _model_rows(spark, data_dir))
    return out.select("run_id", "snp_index", "truth_run_id", "model", "threshold", "concordant",
                      "sample_id", "input_ng", "rank", "gc_score", "called", "truth")


def filtered_call_sets(spark: SparkSession, data_dir: str, even: bool = False) -> DataFrame:
    """The model's filtered calls and the array's matched set, side by side."""
    return flt.filtered_call_sets(inputs.truth_pairs(spark, data_dir), _model_rows(spark, data_dir),
                                  even)


def compare_callers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion cells and per-class metrics for each caller on its own set."""
    sets = filtered_call_sets(spark, data_dir)
    return flt.compare_callers(sets, flt.expected_groups(inputs.scored_pairs(spark, data_dir)))


def accuracy_by_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows kept and both callers' accuracy per setting, person and dose."""
    return flt.accuracy_by_threshold(filtered_call_sets(spark, data_dir))


def titration_tables(pairs: DataFrame, scored: DataFrame, thresholds=(0.0,)) -> dict[str, DataFrame]:
    """Summary, accuracy table and class shares for the given (test) pairs."""
    kept = flt.quality_filter(flt.phred_scores(scored), thresholds)
    model_rows = flt.model_sets(kept)
    # Both callers' sets feed the summary and the accuracy table.
    sets = cut_lineage(flt.filtered_call_sets(pairs, model_rows))
    report = flt.compare_callers(sets, flt.expected_groups(scored, thresholds))
    return {
        "summary": flt.titration_summary(report, sets),
        "accuracy_by_threshold": flt.accuracy_by_threshold(sets),
        "class_distribution": class_distribution(pairs),
    }


def write_titration(tables: dict[str, DataFrame], out_dir: str) -> None:
    """Write the titration summary (partitioned by person, model and dose)
    and its companion tables as CSV with headers."""
    write_csv_report(tables["summary"], f"{out_dir}/summary", ("sample_id", "model", "input_ng"))
    write_csv_report(tables["accuracy_by_threshold"], f"{out_dir}/accuracy_by_threshold",
                     ("sample_id", "model", "input_ng"))
    write_csv_report(tables["class_distribution"], f"{out_dir}/class_distribution",
                     ("sample_id", "input_ng"))


def titration_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model against the array for every held-out person, dose and setting.

    Test people are scored once for all settings; the summary is written as
    CSV beside the accuracy table and the class shares.
    """
    sides = inputs.sides(spark, data_dir)
    # The test pairs and their scores feed every table of the report: cut
    # their lineage once instead of recomputing the join for each table.
    pairs = cut_lineage(on_side(inputs.truth_pairs(spark, data_dir), sides, "test"))
    from genocall.models.standin import stand_in_scores
    tables = titration_tables(pairs, cut_lineage(stand_in_scores(pairs)))
    # The summary is both written and returned: materialise it once (a row
    # per person, dose, setting and label) so the caller's action reads it.
    tables["summary"] = cut_lineage(tables["summary"])
    write_titration(tables, out_dir or fresh_work_path(spark, "titration"))
    return tables["summary"]


def export_predictions(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write predictions as CSV partitioned by person, model and dose; read them back."""
    from genocall.models.standin import stand_in_scores
    from genocall.sources.exports import read_predictions, write_predictions
    path = out_dir or fresh_work_path(spark, "predictions")
    write_predictions(stand_in_scores(inputs.truth_pairs(spark, data_dir), keep=("snp_name",)), path)
    return read_predictions(spark, path)
