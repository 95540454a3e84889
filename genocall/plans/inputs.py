"""The chain of derived inputs shared by the jobs.

raw call exports -> clean calls -> truth pairs -> scored pairs, plus the
sample sheet's sides. Every step is lazy; jobs that reuse a step several
times cut its lineage explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from genocall.operators import truth as truth_ops
from genocall.sources import calls as call_src
from genocall.sources.tables import read_table


def raw_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "genotype_calls")


def _clean_store_args(data_dir: str) -> tuple:
    from genocall.schema import CLEAN_CALL_COLUMNS
    from genocall.sources.tables import table_path
    return ("clean_calls", [table_path(data_dir, "genotype_calls")], ("sample_id", "input_ng"),
            call_src.clean_schema(), list(CLEAN_CALL_COLUMNS))


def clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean call table, written once per input and read back after."""
    from genocall.sources.store import stored_table
    name, paths, parts, schema, cols = _clean_store_args(data_dir)
    return stored_table(spark, name, paths, lambda: call_src.clean_calls(raw_calls(spark, data_dir), by_run=True),
                        parts, schema, cols, clustered=True)


def publish_clean_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw exports now and make the result the stored clean table."""
    from genocall.sources.store import publish_table
    name, paths, parts, schema, cols = _clean_store_args(data_dir)
    return publish_table(spark, name, paths, call_src.clean_calls(raw_calls(spark, data_dir), by_run=True),
                         parts, schema, cols, clustered=True)


def usable_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return truth_ops.usable_calls(clean_calls(spark, data_dir))


def pair_tasks(clean: DataFrame) -> int:
    """Tasks that join a stored clean table to its truth: enough that each sorts its rows in memory."""
    return clean.count() // call_src.TASK_ROWS + 1


def truth_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth pairs, written once per input and read back after."""
    from genocall.sources.store import stored_table
    from genocall.sources.tables import table_path
    return stored_table(spark, "truth_pairs", [table_path(data_dir, "genotype_calls")],
                        lambda: truth_ops.truth_pairs(clean_calls(spark, data_dir)),
                        ("sample_id", "input_ng"), truth_ops.PAIR_SCHEMA, list(truth_ops.PAIR_COLUMNS), clustered=True,
                        tasks=lambda: pair_tasks(clean_calls(spark, data_dir)))


def sample_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "sample_sheet")


def array_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "array_runs")


def manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_lines")


def scored_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truth pairs scored by the fixed stand-in model."""
    from genocall.models.standin import stand_in_scores
    return stand_in_scores(truth_pairs(spark, data_dir))


def sides(spark: SparkSession, data_dir: str) -> DataFrame:
    from genocall.operators.sampling import holdout_sides
    return holdout_sides(truth_pairs(spark, data_dir), sample_sheet(spark, data_dir))
