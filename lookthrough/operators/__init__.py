"""Reusable DataFrame -> DataFrame operators."""

from lookthrough.operators.versions import current_versions, flag_current_version, version_order
from lookthrough.operators.series import cumulative_as_of, roll_forward
from lookthrough.operators.compare import align_full_outer, classify_difference

__all__ = [
    "current_versions",
    "flag_current_version",
    "version_order",
    "cumulative_as_of",
    "roll_forward",
    "align_full_outer",
    "classify_difference",
]
