"""A fixed, closed-form stand-in model.

It scores truth pairs from theta alone, like a model whose classes sit at
the three cluster centres of the theta axis. Evaluation jobs read its output
so their results can be checked exactly without training anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genocall.functions.genotype import predicted_from_probs
from genocall.schema import LABELS, PROB_COLS

# Class centres on the thousandth scale of theta, and class priors, in label order.
CENTRES = (50.0, 500.0, 950.0)
PRIORS = (45.0, 25.0, 30.0)

SCORED_PAIR_COLUMNS = (
    "run_id", "snp_index", "truth_run_id", "sample_id", "input_ng", "called", "truth",
    "gc_score", "theta", "model", "p_aa", "p_ab", "p_bb", "predicted",
)


def stand_in_scores(pairs: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Score pairs with non-null theta: w = prior * (1 + max(0, 500 - |t - centre|)^2)."""
    t = F.lit(1000.0) * F.col("theta")
    weights = {}
    for label, centre, prior, col in zip(LABELS, CENTRES, PRIORS, PROB_COLS):
        d = F.greatest(F.lit(0.0), F.lit(500.0) - F.abs(t - F.lit(centre)))
        weights[f"_w_{col}"] = F.lit(prior) * (F.lit(1.0) + d * d)
    df = pairs.filter(F.col("theta").isNotNull()).withColumns(weights)
    total = sum((F.col(f"_w_{c}") for c in PROB_COLS[1:]), F.col(f"_w_{PROB_COLS[0]}"))
    df = df.withColumns({c: F.col(f"_w_{c}") / total for c in PROB_COLS})
    df = df.withColumns({"predicted": predicted_from_probs(*[f"_w_{c}" for c in PROB_COLS]),
                         "model": F.lit("stand_in")})
    return df.select(*SCORED_PAIR_COLUMNS, *[c for c in keep if c not in SCORED_PAIR_COLUMNS])
