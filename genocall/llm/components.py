"""Connected components of links, as joins over the edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from genocall.llm.text import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it reaches, for all ends of links (``a``, ``b``).

    Each step takes the smallest label among a node's neighbours and then that
    label's own label, so long chains shrink quickly. Labels are written to the
    shared folder between steps.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select("node", "component", F.least("component", "near").alias("lower"))
        roots = labels.select(F.col("node").alias("root"), F.col("component").alias("root_label"))
        step = stored(lower.join(roots, lower["lower"] == roots["root"]).select(
            "node", F.least("lower", "root_label").alias("component"),
            (F.least("lower", "root_label") < F.col("component")).alias("changed")), "labels")
        labels = step.select("node", "component")
        if step.where("changed").isEmpty():
            return labels
