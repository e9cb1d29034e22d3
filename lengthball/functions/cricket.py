"""Cricket column expressions over the deliveries schema."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules


def over_num(over: str | Column = "over") -> Column:
    """Zero-based over number from the over.ball label: floor(5.3) = 5."""
    c = F.col(over) if isinstance(over, str) else over
    return F.floor(c).cast("int")


def ball_in_over(over: str | Column = "over") -> Column:
    """Ball number from the label: round(10 * (over - floor(over)))."""
    c = F.col(over) if isinstance(over, str) else over
    return F.round((c - F.floor(c)) * F.lit(10)).cast("int")


def phase(num: Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Phase name of an over number; NULL outside every phase."""
    expr = None
    for name, lo, hi in rules.phases:
        cond = num.between(lo, hi)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def team_runs() -> Column:
    """Runs added to the batting side's total by a delivery."""
    return F.col("runs_of_bat") + F.col("extras")


def conceded() -> Column:
    """Runs charged to the bowler; byes and leg byes are not.  NULL if a part is NULL."""
    return F.col("runs_of_bat") + F.col("extras") - F.col("legbyes") - F.col("byes")


def is_credited(kind: str | Column = "wicket_type", rules: Rules = DEFAULT_RULES) -> Column:
    """True when the dismissal kind is credited to the bowler (exact match)."""
    c = F.col(kind) if isinstance(kind, str) else kind
    return c.isin(*rules.credited_kinds)


def normalize_wicket_type(kind: str | Column = "wicket_type", rules: Rules = DEFAULT_RULES) -> Column:
    """The dismissal kind with known alternative spellings rewritten."""
    c = F.col(kind) if isinstance(kind, str) else kind
    expr = c
    for raw, norm in rules.wicket_aliases.items():
        expr = F.when(c == F.lit(raw), F.lit(norm)).otherwise(expr)
    return expr


def is_legal_ball() -> Column:
    """A delivery that counts toward the six of an over: no wide and no no-ball."""
    return (F.coalesce(F.col("wides"), F.lit(0)) == 0) & (F.coalesce(F.col("noballs"), F.lit(0)) == 0)
