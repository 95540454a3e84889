"""Polar intensity features.

theta is used as an angle in radians against pi/2 and pi/4, as the study
defines its arcs; it is deliberately not rescaled.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def polar_features(theta: str = "theta", r: str = "r", called: str = "called") -> dict[str, Column]:
    """Angle offsets, arcs and the signed arc of the called genotype."""
    t, rr, c = F.col(theta), F.col(r), F.col(called)
    theta_to_bb = F.pi() / 2 - t
    theta_to_ab = F.pi() / 4 - t
    arc_aa = rr * t
    arc_bb = rr * theta_to_bb
    arc_ab = rr * theta_to_ab
    angle_error = (F.when(c == "A A", arc_aa).when(c == "A B", arc_ab)
                   .when(c == "B B", arc_bb))
    return {
        "theta_to_bb": theta_to_bb,
        "theta_to_ab": theta_to_ab,
        "arc_aa": arc_aa,
        "arc_bb": arc_bb,
        "arc_ab": arc_ab,
        "angle_error": angle_error,
    }
