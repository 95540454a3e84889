"""Inheritance checks within families: a child's call against its parents' calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genocall.operators.sampling import latest_sheet
from genocall.session import bounded_broadcast

LOCUS_AND_DOSE = ["snp_index", "input_ng"]


def trios(sheet: DataFrame) -> DataFrame:
    """Every (child, father, mother) of a family; people who withdrew their consent are left out."""
    people = latest_sheet(sheet).filter(F.col("family").isNotNull() & F.col("split").isNotNull())

    def member(role: str) -> DataFrame:
        return (people.filter(F.lower(F.trim("relationship")) == role)
                .select("family", F.col("sample_id").alias(f"{role}_id")))
    return member("child").join(member("father"), "family").join(member("mother"), "family")


def mendelian_errors(calls: DataFrame, sheet: DataFrame) -> DataFrame:
    """Whether a child's call can be one allele of the father and one of the mother.

    ``calls`` holds real calls only (no no-calls). Calls of one locus and dose
    are compared; repeated scans give a row for each combination. The joins
    shuffle on (person, locus, dose), so no family or locus meets in one task.
    """
    families = bounded_broadcast(trios(sheet))

    def member(role: str) -> DataFrame:
        people = families.select(f"{role}_id").distinct()
        return (calls.select(F.col("sample_id").alias(f"{role}_id"), *LOCUS_AND_DOSE,
                             F.col("run_id").alias(f"{role}_run_id"), F.col("called").alias(f"{role}_called"))
                .join(people, f"{role}_id", "left_semi"))
    joined = (member("child").join(families, "child_id")
              .join(member("father"), ["father_id", *LOCUS_AND_DOSE])
              .join(member("mother"), ["mother_id", *LOCUS_AND_DOSE]))
    one, other = F.substring("child_called", 1, 1), F.substring("child_called", 3, 1)
    father, mother = F.col("father_called"), F.col("mother_called")
    can = (father.contains(one) & mother.contains(other)) | (father.contains(other) & mother.contains(one))
    return joined.select("family", "input_ng", "snp_index", "child_id", "father_id", "mother_id",
                         "child_run_id", "father_run_id", "mother_run_id",
                         "child_called", "father_called", "mother_called", can.alias("can_inherit"))
