"""Matches at which a bowler's level shifted for good, as against the ups and downs of form."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SCHEMA = "bowler string, period int, first_match_id long, last_match_id long, matches long, mean_rating double, change double"
#: Costs this close are equal.
SAME = 1e-9


def best_periods(ratings: np.ndarray) -> list[int]:
    """Where each period of ``ratings`` starts, so that squared distances from the periods' means plus a penalty per period are least.

    The penalty grows with the logarithm of the career and with how much
    successive ratings differ, so chance alone hardly ever pays for a new period.
    Of equally good splits one with the fewest periods is taken.
    """
    n = len(ratings)
    penalty = 2 * np.log(n) * np.mean(np.diff(ratings) ** 2) / 2 if n > 1 else 0.0
    x = ratings - ratings.mean()
    sums, squares = np.concatenate(([0.0], np.cumsum(x))), np.concatenate(([0.0], np.cumsum(x * x)))
    cost, periods, start = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    open_starts = np.zeros(0, int)
    for end in range(1, n + 1):
        open_starts = np.append(open_starts, end - 1)
        spread = squares[end] - squares[open_starts] - (sums[end] - sums[open_starts]) ** 2 / (end - open_starts)
        without = cost[open_starts] + np.maximum(spread, 0)
        good = np.flatnonzero(without <= without.min() + SAME)
        best = open_starts[good[periods[open_starts[good]].argmin()]]
        cost[end], periods[end], start[end] = without.min() + penalty, periods[best] + 1, best
        # a start that is worse by a whole penalty now can never be the best one again
        open_starts = open_starts[without <= cost[end] + SAME]
    starts, at = [], n
    while at:
        at = int(start[at])
        starts.append(at)
    return starts[::-1]


def turning_points(form: DataFrame) -> DataFrame:
    """One row per bowler and period of steady level, from (bowler, match_id, match_start, rating).

    ``change`` is the period's mean rating minus the one before.  A bowler is one
    task group of two numbers a match, so even a long career is small.
    """
    def split(group: pa.Table) -> pa.Table:
        group = group.sort_by([("match_start", "ascending"), ("match_id", "ascending")])
        ratings, matches = group["rating"].to_numpy(), group["match_id"].to_pylist()
        starts = best_periods(ratings)
        ends = [*starts[1:], len(ratings)]
        means = [float(ratings[a:b].mean()) for a, b in zip(starts, ends)]
        rows = [(group["bowler"][0].as_py(), k + 1, matches[a], matches[b - 1], b - a, means[k], means[k] - means[k - 1] if k else None)
                for k, (a, b) in enumerate(zip(starts, ends))]
        names = [part.split()[0] for part in SCHEMA.split(", ")]
        types = [pa.string(), pa.int32(), *[pa.int64()] * 3, pa.float64(), pa.float64()]
        return pa.table([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    rated = form.where("rating IS NOT NULL").select("bowler", "match_id", "match_start", F.col("rating").cast("double").alias("rating"))
    return rated.groupBy("bowler").applyInArrow(split, SCHEMA)
