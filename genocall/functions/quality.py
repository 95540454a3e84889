"""Quality expressions: NaN cleaning, Phred scores, confidence, GC content."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes null, so comparisons and aggregates skip it."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def phred(p: Column | str, base: float = math.e) -> Column:
    """-10 * log_base(1 - p); +Infinity at p = 1 and 0 (never -0) at p = 0.

    Spark's log of 0 is null, which ``greatest`` would skip; the explicit
    infinity keeps the surest row on top.
    """
    p = F.col(p) if isinstance(p, str) else p
    value = F.lit(-10.0) * F.log(1 - p) / F.lit(math.log(base))
    return (F.when(p.isNull(), F.lit(None).cast("double"))
            .when(p >= 1, F.lit(float("inf")))
            .otherwise(value + F.lit(0.0)))


def top_confidence(*probs: str) -> Column:
    """Largest of the class probabilities."""
    return F.greatest(*[F.col(p) for p in probs])


def gc_content(seq: Column | str) -> Column:
    """Percent of G or C characters (any case); null for null or empty."""
    s = F.col(seq) if isinstance(seq, str) else seq
    n = F.length(s)
    return F.when(n > 0, F.regexp_count(F.upper(s), F.lit("[GC]")) * 100.0 / n)
