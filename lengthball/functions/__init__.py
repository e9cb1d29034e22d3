"""Column expressions shared by the jobs."""

from lengthball.functions.exact import exact_r2, cap_above, cents
from lengthball.functions.cricket import (
    over_num, ball_in_over, phase, team_runs, conceded, is_credited,
    normalize_wicket_type, is_legal_ball,
)

__all__ = [
    "exact_r2", "cap_above", "cents", "over_num", "ball_in_over", "phase",
    "team_runs", "conceded", "is_credited", "normalize_wicket_type", "is_legal_ball",
]
