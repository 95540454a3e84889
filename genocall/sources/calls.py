"""Call exports: validation, quarantine, de-duplication and the clean table.

Raw exports are dirty: repeated rows, re-exports of a run and locus with a
later time, lower-case or padded alleles, half-written allele pairs, NaN
intensities. A row is valid when its keys are present, its dose is a
positive number and its two alleles are each A, B or -, both - or neither.
Invalid rows are kept aside with the first rule they break; among valid rows
sharing (run_id, snp_index) the latest export wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from genocall.functions.genotype import _trimmed_upper, trimmed
from genocall.functions.quality import nan_to_null
from genocall.schema import CLEAN_CALL_COLUMNS, DOUBLE_MEASURES

ALLELES = ("A", "B", "-")
#: Rows of a run that are clustered together, and rows of one task, at most.
PART_ROWS, TASK_ROWS = 100_000, 1_000_000
QUARANTINE_COLUMNS = ("run_id", "sample_id", "input_ng", "snp_index",
                      "allele1_ab", "allele2_ab", "exported_at")


def _alleles(df: DataFrame) -> tuple[Column, Column]:
    return _trimmed_upper(F.col("allele1_ab")), _trimmed_upper(F.col("allele2_ab"))


def failed_rule(df: DataFrame) -> Column:
    """Name of the first validation rule a raw row breaks, null when valid.

    Rules in order: missing_key, bad_dose, bad_allele, half_call.
    """
    a1, a2 = _alleles(df)
    missing_key = (F.col("run_id").isNull() | F.col("sample_id").isNull()
                   | F.col("input_ng").isNull() | F.col("snp_index").isNull())
    bad_dose = F.isnan("input_ng") | (F.col("input_ng") <= 0)
    bad_allele = (a1.isNull() | a2.isNull() | ~a1.isin(*ALLELES) | ~a2.isin(*ALLELES))
    half_call = (a1 == "-") != (a2 == "-")
    return (F.when(missing_key, F.lit("missing_key"))
            .when(bad_dose, F.lit("bad_dose"))
            .when(bad_allele, F.lit("bad_allele"))
            .when(half_call, F.lit("half_call")))


def quarantine(raw: DataFrame) -> DataFrame:
    """Rows that fail validation, repeats kept, with the first failed rule."""
    return (raw.withColumn("reason", failed_rule(raw))
            .filter(F.col("reason").isNotNull())
            .select(*QUARANTINE_COLUMNS, "reason"))


def valid_calls(raw: DataFrame) -> DataFrame:
    """Valid rows, normalised: combined genotype, NaN as null, trimmed text."""
    a1, a2 = _alleles(raw)
    out = raw.filter(failed_rule(raw).isNull())
    cleaned = {
        "called": F.concat(a1, F.lit(" "), a2),
        "snp_name": trimmed(F.col("snp_name")),
        "chrom": F.nullif(trimmed(F.col("chrom")), F.lit("")),
    }
    cleaned.update({c: nan_to_null(c) for c in DOUBLE_MEASURES})
    return out.withColumns(cleaned).select(*CLEAN_CALL_COLUMNS)


def latest_per_key(calls: DataFrame, key: tuple[str, ...] = ("run_id", "snp_index"),
                   cluster_by: tuple[str, ...] = (), tasks: int = 0) -> DataFrame:
    """One row per key: latest exported_at, then highest gc_score (nulls
    last), then smallest called.

    Re-exports are rare, so a map-side partial aggregate would hardly shrink
    the shuffle; a row number over the key shuffles each row once and sorts
    only within the post-shuffle tasks. Key groups are a run's exports of
    one locus, a handful of rows at most, so no group is ever large.

    ``cluster_by`` (a prefix of ``key``) shuffles by those columns instead;
    the window accepts that clustering, so there is still one shuffle. It has
    the session's number of partitions, or ``tasks`` if that is more.
    """
    others = [c for c in calls.columns if c not in key]
    # Rows equal on the rules above are interchangeable; the largest of the
    # remaining columns (non-null before null) makes the choice repeatable.
    rest = [c for c in others if c not in ("exported_at", "gc_score", "called")]
    order = [F.col("exported_at").desc(), F.col("gc_score").desc_nulls_last(),
             F.col("called").asc(), *[F.col(c).desc_nulls_last() for c in rest]]
    w = Window.partitionBy(*key).orderBy(*order)
    if cluster_by:
        usual = int(calls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        calls = calls.repartition(*([tasks] if tasks > usual else []), *[F.col(c) for c in cluster_by])
    return (calls.withColumn("_rn", F.row_number().over(w))
            .filter(F.col("_rn") == 1).select(*calls.columns))


def clean_calls(raw: DataFrame, by_run: bool = False) -> DataFrame:
    """The clean call table: valid rows, one per (run_id, snp_index).

    ``by_run`` clusters the result by parts of runs: each part, at most about
    ``PART_ROWS`` rows, lands whole in one task. A run is one scan of one person
    at one dose, so a write partitioned by person and dose then needs no shuffle
    of its own, and no task grows with the number of loci.
    """
    if not by_run:
        return latest_per_key(valid_calls(raw))
    rows, largest = raw.groupBy("run_id").count().agg(F.coalesce(F.sum("count"), F.lit(0)), F.coalesce(F.max("count"), F.lit(0))).first()
    part = F.pmod(F.xxhash64("snp_index"), F.lit(largest // PART_ROWS + 1))
    parted = valid_calls(raw).withColumn("_part", part)
    return latest_per_key(parted, ("run_id", "_part", "snp_index"), ("run_id", "_part"), rows // TASK_ROWS).drop("_part")


def clean_schema():
    """Schema of the clean call table."""
    from pyspark.sql import types as T
    from genocall.schema import GENOTYPE_CALLS
    by_name = {f.name: f for f in GENOTYPE_CALLS.fields}
    fields = [T.StructField("called", T.StringType()) if c == "called" else by_name[c]
              for c in CLEAN_CALL_COLUMNS]
    return T.StructType(fields)
