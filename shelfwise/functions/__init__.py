"""Column expressions shared by the operators."""

from shelfwise.functions.parsing import parse_finite, parse_integral
from shelfwise.functions.scores import holdout_bucket, score_band

__all__ = [
    "holdout_bucket",
    "parse_finite",
    "parse_integral",
    "score_band",
]
