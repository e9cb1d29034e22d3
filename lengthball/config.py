"""Fixed rating rules, gathered in one immutable object.

Every job takes a ``Rules`` so that a sweep can vary them; the defaults are the
values the ratings are defined with.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Dismissal kinds credited to the bowler when valuing wickets.
CREDITED_KINDS = ("caught", "bowled", "lbw", "stumped")

# Raw dismissal spellings rewritten to one form: 'hit wicket' is stored as 'hitwicket'.
WICKET_ALIASES = {"hit wicket": "hitwicket"}

# Phases of an innings by zero-based over number, inclusive bounds.
PHASES = (("Powerplay", 0, 5), ("Middle", 6, 14), ("Death", 15, 19))

# The dismissal kind that does not end an innings for a batter.
NOT_OUT_KIND = "retired hurt"


@dataclass(frozen=True)
class Rules:
    """Parameters of the rating job."""

    total_overs: int = 20
    balls_per_over: int = 6
    rate_cap: int = 36
    unknown_wicket_value: float = 10.0
    min_overs: int = 15
    credited_kinds: tuple = CREDITED_KINDS
    wicket_aliases: dict = field(default_factory=lambda: dict(WICKET_ALIASES))
    phases: tuple = PHASES

    def __hash__(self) -> int:
        return hash((self.total_overs, self.balls_per_over, self.rate_cap,
                     self.unknown_wicket_value, self.min_overs, self.credited_kinds,
                     tuple(sorted(self.wicket_aliases.items())), self.phases))


DEFAULT_RULES = Rules()
