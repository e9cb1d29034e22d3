"""Reusable table operators built from DataFrame primitives."""

from lengthball.operators.lookup import left_lookup, venue_surfaces
from lengthball.operators.windows import running_sum_exclusive
from lengthball.operators.stats import standardize
from lengthball.operators.dedupe import latest_version

__all__ = [
    "left_lookup", "venue_surfaces", "running_sum_exclusive",
    "standardize", "latest_version",
]
