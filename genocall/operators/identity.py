"""Agreement between scans: who was scanned, who is related, which truth to trust.

Comparing every low-input scan with every truth scan would pair all their
calls at each locus. Instead the scans are cut into blocks of runs and loci.
A pair of blocks is one group of a shuffle, in which products of small
matrices count the genotype pairs of all its scans at once.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genocall.functions.genotype import called_code
from genocall.schema import LABELS, TRUTH_NG

#: Runs and loci of a block: at most about a million calls, which a task holds in memory.
RUN_BLOCK = 512
LOCUS_BLOCK = 2048
#: n_kl counts the shared loci called k in the first run and l in the other (codes of genotypes).
PAIR_COUNTS = [f"n_{k}{l}" for k in range(len(LABELS)) for l in range(len(LABELS))]


def genotype_pairs(first: DataFrame, others: DataFrame) -> DataFrame:
    """Genotype counts of every two runs, one of each table, that share a called locus.

    Both tables hold ``run_id``, ``snp_index`` and ``called``, once for each run
    and locus and without no-calls.
    """
    blocks = [table.select("run_id").distinct().count() // RUN_BLOCK + 1 for table in (first, others)]

    def side(table: DataFrame, own: int) -> DataFrame:
        names = ["block", "other_block"] if own == 0 else ["other_block", "block"]
        return table.select(F.col("run_id").alias("run"), F.pmod("snp_index", F.lit(LOCUS_BLOCK)).cast("short").alias("locus"),
                            called_code("called").cast("byte").alias("code"),
                            F.floor(F.col("snp_index") / LOCUS_BLOCK).alias("loci"),
                            F.pmod(F.xxhash64("run_id"), F.lit(blocks[own])).cast("int").alias(names[0]),
                            F.explode(F.sequence(F.lit(0), F.lit(blocks[1 - own] - 1))).alias(names[1]))

    keys = ["loci", "block", "other_block"]
    pairs = side(first, 0).groupBy(*keys).cogroup(side(others, 1).groupBy(*keys))
    counts = pairs.applyInArrow(_count_pairs(), "run_id long, other_run_id long, " + ", ".join(f"{name} long" for name in PAIR_COUNTS))
    return counts.groupBy("run_id", "other_run_id").agg(*(F.sum(name).alias(name) for name in PAIR_COUNTS))


def _count_pairs() -> Callable[[pa.Table, pa.Table], pa.Table]:
    def calls_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids, run = np.unique(table["run"].to_numpy(), return_inverse=True)
        one_hot = np.zeros((len(LABELS), len(ids), LOCUS_BLOCK), np.float32)
        one_hot[table["code"].to_numpy(), run, table["locus"].to_numpy()] = 1
        return ids, one_hot

    def count(first: pa.Table, others: pa.Table) -> pa.Table:
        (ids, calls), (other_ids, other_calls) = calls_of(first), calls_of(others)
        found = [a @ b.T for a in calls for b in other_calls]
        at, other = np.nonzero(sum(found))
        return pa.table({"run_id": ids[at], "other_run_id": other_ids[other],
                         **{name: part[at, other].astype(np.int64) for name, part in zip(PAIR_COUNTS, found)}})
    return count


def total(*names: str) -> Column:
    return sum((F.col(name) for name in names[1:]), F.col(names[0]))


def sample_identity(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """For each low-input run, how well it agrees with its own person's truth runs and with the best of all.

    ``runs`` tell each run's person and dose. A run without calls, or that
    shares no locus with a truth run, has nulls.
    """
    truth, low = runs.where(F.col("input_ng") == TRUTH_NG), runs.where(F.col("input_ng") != TRUTH_NG)
    of = lambda some: calls.join(some.select("run_id"), "run_id", "left_semi")
    pairs = genotype_pairs(of(low), of(truth)).select(
        "run_id", "other_run_id", total(*PAIR_COUNTS).alias("shared"), total("n_00", "n_11", "n_22").alias("equal"))
    named = (pairs.withColumn("concordance", F.col("equal") / F.col("shared"))
             .join(truth.select(F.col("run_id").alias("other_run_id"), F.col("sample_id").alias("other_id")), "other_run_id")
             .join(low.select("run_id", "sample_id"), "run_id"))
    best = F.max(F.struct("concordance", "shared", (-F.col("other_id")).alias("id"))).alias("best")
    own = F.max(F.when(F.col("other_id") == F.col("sample_id"), F.col("concordance"))).alias("own_concordance")
    found = named.groupBy("run_id").agg(best, own)
    return low.select("run_id", "sample_id", "input_ng").join(found, "run_id", "left").select(
        "run_id", "sample_id", "input_ng", "own_concordance", (-F.col("best.id")).alias("best_sample_id"),
        F.col("best.concordance").alias("best_concordance"), F.col("best.shared").alias("best_shared"),
        (F.col("own_concordance") == F.col("best.concordance")).alias("label_ok"))


def relatives(calls: DataFrame, runs: DataFrame) -> DataFrame:
    """Kinship of each low-input run with every other person's truth runs.

    ``runs`` tell each run's person, dose and family. The kinship is the robust
    estimate from shared heterozygous and opposite homozygous loci.
    """
    truth, low = runs.where(F.col("input_ng") == TRUTH_NG), runs.where(F.col("input_ng") != TRUTH_NG)
    of = lambda some: calls.join(some.select("run_id"), "run_id", "left_semi")
    other = truth.select(F.col("run_id").alias("other_run_id"), F.col("sample_id").alias("other_sample_id"), F.col("family").alias("other_family"))
    pairs = (genotype_pairs(of(low), of(truth)).join(low, "run_id").join(other, "other_run_id")
             .where("sample_id != other_sample_id"))
    opposite = total("n_02", "n_20")
    mixed = total("n_10", "n_11", "n_12") + total("n_01", "n_11", "n_21")
    return pairs.select("run_id", "other_run_id", "sample_id", "input_ng", "other_sample_id", total(*PAIR_COUNTS).alias("shared"),
                        F.col("n_11").alias("both_ab"), opposite.alias("opposite"),
                        F.when(mixed > 0, (F.col("n_11") - 2 * opposite) / mixed).alias("kinship"),
                        F.coalesce(F.col("family") == F.col("other_family"), F.lit(False)).alias("same_family"))


def truth_quality(calls: DataFrame) -> DataFrame:
    """Call rate, allele frequency and Hardy-Weinberg deviation of each locus.

    ``calls`` are the truth calls of unrelated people; a person's latest call at a locus counts.
    """
    latest = Window.partitionBy("snp_index", "sample_id").orderBy(F.desc("exported_at"), "run_id")
    counts = (calls.withColumn("_turn", F.row_number().over(latest)).where("_turn = 1").groupBy("snp_index")
              .agg(F.count(F.lit(1)).alias("people"),
                   *(F.count_if(F.col("called") == label).alias(name) for label, name in zip(LABELS, ("n_aa", "n_ab", "n_bb")))))
    aa, ab, bb = (F.col(name).cast("double") for name in ("n_aa", "n_ab", "n_bb"))
    n, a, b = aa + ab + bb, 2 * aa + ab, 2 * bb + ab
    return counts.select("*", (n / F.col("people")).alias("call_rate"), F.when(n > 0, b / (2 * n)).alias("freq_b"),
                         F.when((a > 0) & (b > 0), n * (4 * aa * bb - ab * ab) ** 2 / (a * a * b * b)).alias("hwe_chi2"))
