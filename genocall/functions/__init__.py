"""Column expressions: built-in Spark functions only, so they stay inside
whole-stage code generation."""

from genocall.functions.genotype import (
    called_code, combine_alleles, decode_label, one_hot, predicted_from_probs,
)
from genocall.functions.polar import polar_features
from genocall.functions.quality import gc_content, nan_to_null, phred, top_confidence

__all__ = [
    "called_code", "combine_alleles", "decode_label", "one_hot", "predicted_from_probs",
    "polar_features", "gc_content", "nan_to_null", "phred", "top_confidence",
]
