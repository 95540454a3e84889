"""The inputs every modelling job shares: features, sides, folds and samples."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from genocall.models.prep import check_classes
from genocall.operators import features as feat
from genocall.operators import sampling as smp
from genocall.operators import truth as truth_ops
from genocall.plans import inputs
from genocall.schema import CLEAN_CALL_COLUMNS, DENSE_FEATURES
from genocall.session import BROADCAST_MAX_ROWS, cut_lineage
from genocall.sources import calls as call_src
from genocall.sources.feature_store import read_or_build_features, write_partitioned


@dataclass
class Study:
    """Features and sides of one input; ``inputs`` (the input files) lets
    derived tables such as the balanced sample be stored once per input."""
    spark: SparkSession
    features: DataFrame
    sides: DataFrame
    inputs: list[str] | None = None

    @cached_property
    def sides_rows(self) -> int:
        """Rows of the sides table (one per person), counted once."""
        return self.sides.count()

    @property
    def train(self) -> DataFrame:
        return smp.on_side(self.features, self.sides, "train", self.sides_rows)

    @property
    def test(self) -> DataFrame:
        return smp.on_side(self.features, self.sides, "test", self.sides_rows)

    @property
    def consented(self) -> DataFrame:
        """Feature rows of everyone but the people who withdrew their consent."""
        withdrawn = self.sides.filter(F.col("side") == "excluded").select("sample_id")
        small = F.broadcast(withdrawn) if self.sides_rows <= BROADCAST_MAX_ROWS else withdrawn
        return self.features.join(small, "sample_id", "left_anti")

    def folds(self, k: int) -> DataFrame:
        return smp.group_kfold(self.sides, k)

    def balanced_sample(self, n: int = 50, seed: int = 0, features=DENSE_FEATURES) -> DataFrame:
        """Balanced draws of training feature rows, complete in ``features``.

        The sample has at most n x strata rows whatever the data size, and
        every fit on it is iterative (one Spark job per optimiser step), so
        it is written as one partition: each step is then a single task.
        Repartition, not coalesce, keeps the draws upstream parallel. With
        known inputs the sample is stored once per input, n, seed and
        feature list and reused by every job; otherwise it is checkpointed.
        """
        def build() -> DataFrame:
            rows = smp.balanced_downsample(self.train.dropna(subset=list(features)), n, seed)
            return rows.repartition(1)
        if self.inputs:
            from genocall.sources.store import stored_table
            version = f"n{n}-seed{seed}-" + ",".join(features)
            rows = stored_table(self.spark, "balanced_sample", self.inputs, build, (), None, None, version)
        else:
            rows = cut_lineage(build())
        check_classes(rows)
        return rows


def ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Write the clean call table and the quarantine under ``out_dir``; read the clean table back."""
    raw = inputs.raw_calls(spark, data_dir)
    write_partitioned(call_src.quarantine(raw), f"{out_dir}/quarantine", ())
    write_partitioned(call_src.clean_calls(raw, by_run=True), f"{out_dir}/clean", ("sample_id", "input_ng"), clustered=True)
    return spark.read.parquet(f"{out_dir}/clean").select(*CLEAN_CALL_COLUMNS)


def ingested_pairs(clean: DataFrame, out_dir: str) -> DataFrame:
    """Write the truth pairs of a clean table under ``out_dir`` and read them back."""
    write_partitioned(truth_ops.truth_pairs(clean), f"{out_dir}/pairs", ("sample_id", "input_ng"), clustered=True,
                      tasks=inputs.pair_tasks(clean))
    return clean.sparkSession.read.schema(truth_ops.PAIR_SCHEMA).parquet(f"{out_dir}/pairs").select(*truth_ops.PAIR_COLUMNS)


def study(spark: SparkSession, data_dir: str, ingest_dir: str | None = None) -> Study:
    """Features (stored, or reused when a complete copy exists) and sides.

    With ``ingest_dir`` the raw exports are first validated and written as
    the clean table, and the features are built from that table.
    """
    clean = ingest(spark, data_dir, ingest_dir) if ingest_dir else inputs.clean_calls(spark, data_dir)

    def build() -> DataFrame:
        # Every feature row comes from a pair, and pairs are stored by person and dose.
        pairs = ingested_pairs(clean, ingest_dir) if ingest_dir else inputs.truth_pairs(spark, data_dir)
        return feat.build_features(pairs, feat.run_intensity_stats(truth_ops.usable_calls(clean)))

    features = read_or_build_features(spark, data_dir, build)
    if ingest_dir:
        sides = cut_lineage(smp.holdout_sides(features, inputs.sample_sheet(spark, data_dir)))
        return Study(spark, features, sides)
    from genocall.sources.store import stored_table
    from genocall.sources.tables import table_path
    paths = [table_path(data_dir, "genotype_calls"), table_path(data_dir, "sample_sheet")]
    # One row per person: a tiny table, stored once per input.
    sides = stored_table(spark, "sides", paths,
                         lambda: smp.holdout_sides(features, inputs.sample_sheet(spark, data_dir)).repartition(1),
                         (), None, None)
    return Study(spark, features, sides, paths)


def scored_for_report(scored: DataFrame) -> DataFrame:
    """Scored rows with the columns the comparison with the array needs."""
    return scored.select("run_id", "snp_index", "truth_run_id", "sample_id", "input_ng", "called",
                         "truth", "gc_score", "model", "p_aa", "p_ab", "p_bb", "predicted")
