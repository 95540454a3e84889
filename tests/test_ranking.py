"""Score buckets of crowded groups, and ROC curves against sorted lists."""

import numpy as np
from pyspark.sql import functions as F
from genocall.operators.ranking import QUANTILE_BUCKETS, quantile_buckets
from genocall.schema import LABELS


def test_crowded_scores_spread_over_buckets(spark):
    # Nearly all scores of group a lie within a millionth of 1; b has one score and c nulls.
    rows = spark.range(60_000).select(
        F.when(F.col("id") < 50_000, "a").when(F.col("id") < 55_000, "b").otherwise(None).alias("g"),
        F.when(F.col("id") < 50_000, 1 - F.col("id") * 1e-11).when(F.col("id") < 55_000, 0.5)
        .when(F.col("id") % 2 == 0, F.col("id") / 60_000).alias("score"))
    found = quantile_buckets(rows, ("g",), "score").toPandas()
    assert len(found) == 60_000
    crowded = found[found.g == "a"].sort_values("score", ascending=False)
    assert crowded["_bucket"].is_monotonic_increasing
    assert crowded["_bucket"].value_counts().max() < 50_000 / QUANTILE_BUCKETS * 1.5
    rest = found[found.g.isna()]
    assert set(rest[rest.score.isna()]["_bucket"]) == {QUANTILE_BUCKETS}
    assert rest[rest.score.notna()].sort_values("score", ascending=False)["_bucket"].is_monotonic_increasing


def made_up_scores(spark):
    """Scored pairs with ties, two doses, and a genotype that one dose lacks."""
    rng = np.random.default_rng(8)
    chances = np.round(rng.dirichlet([0.3, 0.3, 0.3], 400), 2)
    truth = [LABELS[k] for k in np.where(rng.random(400) < 0.6, chances.argmax(axis=1), rng.integers(0, 3, 400))]
    rows = [("m", 1.0 if i % 4 else 0.1, t if i % 4 or t != "B B" else "A A", *map(float, p)) for i, (t, p) in enumerate(zip(truth, chances))]
    return rows, spark.createDataFrame(rows, "model string, input_ng double, truth string, p_aa double, p_ab double, p_bb double")


def curve(scores: np.ndarray, positive: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """False and true positive rates at every threshold, from (0, 0) on."""
    cuts = np.unique(scores)[::-1]
    rates = [(np.mean(scores[~positive] >= c), np.mean(scores[positive] >= c)) for c in cuts]
    fpr, tpr = np.array([(0.0, 0.0), *rates]).T
    return fpr, tpr


def on_grid(fpr: np.ndarray, tpr: np.ndarray) -> np.ndarray:
    """The curve at 1,000 rates; where it rises upright, its highest point."""
    last = np.append(np.diff(fpr) > 0, True)
    grid = np.arange(1000) / 999
    out = np.interp(grid, fpr[last], tpr[last])
    for i, x in enumerate(grid):
        right = np.flatnonzero(fpr >= x - 1e-12)[0]
        if fpr[right] > x + 1e-12:  # between two rates: from the highest point on the left to the lowest on the right
            left = right - 1
            out[i] = tpr[left] + (tpr[right] - tpr[left]) * (x - fpr[left]) / (fpr[right] - fpr[left])
    return out
