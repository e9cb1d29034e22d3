"""Choosing bowlers: who could replace whom, and who should bowl which over."""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from functools import lru_cache
from itertools import product

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.sources.tables import materialize

# Ship this module's code with its functions, so Python workers need not find the package on their own path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most cells that bowlers are dealt to, and bowlers compared with as many others at once.
MOST_CELLS, BLOCK = 512, 256
#: Bowlers, about, whose neighbours in one cell a task looks for.
MOST_VISITORS = 20_000


def profiles(phase_rows: DataFrame, overall: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """(name, at) for each bowler in ``overall``: when they bowl and how well, as standardised numbers.

    There are two numbers for each innings and phase, the impact and the share of
    the bowler's overs.  A missing impact counts as average.
    """
    cells = list(product((1, 2), (name for name, *_ in rules.phases)))
    total = F.sum(F.when(F.col("phase").isNotNull(), F.col("overs_bowled")))
    here = lambda cell, column: F.max(F.when((F.col("innings") == cell[0]) & (F.col("phase") == cell[1]), F.col(column))).cast("double")
    numbers = phase_rows.groupBy("bowler").agg(
        *[here(c, "impact").alias(f"impact_{k}") for k, c in enumerate(cells)],
        *[F.coalesce(here(c, "overs_bowled") / total, F.lit(0.0)).alias(f"share_{k}") for k, c in enumerate(cells)])
    wanted = overall.select(F.col("bowler").alias("name"))
    numbers = materialize(wanted.join(numbers, F.col("name").eqNullSafe(F.col("bowler"))).drop("bowler"), "bowler-numbers")
    columns = numbers.columns[1:]
    spread = numbers.agg(*[f(c).alias(f"{f.__name__}_{c}") for c in columns for f in (F.avg, F.stddev_pop)]).first()
    standard = [F.coalesce((F.col(c) - spread[f"avg_{c}"]) / spread[f"stddev_pop_{c}"], F.lit(0.0)) if spread[f"stddev_pop_{c}"] else F.lit(0.0)
                for c in columns]
    return numbers.select("name", F.array(*standard).alias("at"))


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.sqrt(((a[:, None, :] - b[None, :, :]) ** 2).sum(axis=2))


def nearest(points: DataFrame, k: int) -> DataFrame:
    """(name, neighbour, distance): the ``k`` nearest others of each of ``points`` (name, at), or all if there are fewer.

    Each point belongs to the cell of the nearest of some chosen points.  The
    distances of a cell's innermost members from its centre bound how far a
    point's k-th neighbour can be, so a point is compared only with cells that
    reach into that distance.  The visitors of a cell are split among tasks when
    there are many points.  The result is exact.
    """
    points = materialize(points, "points")
    n = points.count()
    wanted, slices = min(MOST_CELLS, math.isqrt(n) + 1), 1 + n // MOST_VISITORS
    centres = np.array([r["at"] for r in points.orderBy(F.xxhash64("name")).limit(wanted).collect()])
    if not len(centres):
        return points.select("name", F.col("name").alias("neighbour"), F.lit(0.0).alias("distance"))

    def settle(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                away = np.concatenate([_distances(np.stack(frame["at"].iloc[start:start + BLOCK]), centres)
                                       for start in range(0, len(frame), BLOCK)])
                yield frame.assign(cell=away.argmin(axis=1), away=away.min(axis=1))

    members = materialize(points.mapInPandas(settle, "name string, at array<double>, cell int, away double"), "cell-members")
    ranked = members.selectExpr("cell", "away", "row_number() OVER (PARTITION BY cell ORDER BY away) AS place").where(F.col("place") <= k + 1)
    inner = [(r["cell"], r["away"]) for r in ranked.select("cell", "away").collect()]
    radius = np.full(len(centres), -np.inf)
    for r in members.groupBy("cell").agg(F.max("away").alias("radius")).collect():
        radius[r["cell"]] = r["radius"]
    inner_cell, inner_away = (np.array(x) for x in zip(*inner))

    def visit(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for start in range(0, len(frame), BLOCK):
                part = frame.iloc[start:start + BLOCK]
                away = _distances(np.stack(part["at"]), centres)
                # the point itself is among the k + 1 nearest
                reach = np.partition(away[:, inner_cell] + inner_away, k, axis=1)[:, k] if len(inner_away) > k else np.full(len(part), np.inf)
                row, cell = np.nonzero(away - radius <= reach[:, None] + 1e-9)
                yield part.iloc[row][["name", "at"]].assign(cell=cell)

    def compare(visitors: pd.DataFrame, residents: pd.DataFrame) -> pd.DataFrame:
        found, names = [], residents["name"].to_numpy(object)
        at = np.stack(residents["at"]) if len(residents) else None
        for start in range(0, len(visitors) if len(residents) else 0, BLOCK):
            part = visitors.iloc[start:start + BLOCK]
            here = np.stack(part["at"])
            best, away = np.empty((len(part), 0), int), np.empty((len(part), 0))
            for first in range(0, len(names), BLOCK):
                others = _distances(here, at[first:first + BLOCK])
                away = np.hstack([away, others])
                best = np.hstack([best, np.broadcast_to(np.arange(first, first + others.shape[1]), others.shape)])
                order = np.argsort(away, axis=1, kind="stable")[:, :k + 1]
                away, best = np.take_along_axis(away, order, 1), np.take_along_axis(best, order, 1)
            for name, whom, far in zip(part["name"], best, away):
                found += [(name, names[b], d) for b, d in zip(whom, far) if names[b] != name][:k]
        return pd.DataFrame(found, columns=["name", "neighbour", "distance"])

    visits = points.mapInPandas(visit, "name string, at array<double>, cell int")
    visits = visits.withColumn("slice", F.pmod(F.xxhash64("name"), F.lit(slices)).cast("int"))
    residents = members.select("name", "at", "cell", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
    close = (visits.groupBy("cell", "slice").cogroup(residents.groupBy("cell", "slice"))
             .applyInPandas(compare, "name string, neighbour string, distance double"))
    return (close.selectExpr("*", "row_number() OVER (PARTITION BY name ORDER BY distance, neighbour) AS place")
            .where(F.col("place") <= k).drop("place"))


def similar_bowlers(phase_rows: DataFrame, overall: DataFrame, k: int = 10, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """For every rated bowler, the ``k`` others most like them by when they bowl and how well."""
    return nearest(profiles(phase_rows, overall, rules), k).withColumnRenamed("name", "bowler")


def best_shares(impacts: list[list[int | None]], lengths: list[int], most: int) -> list[tuple[int, ...]] | None:
    """How many overs of each phase every bowler gets for the greatest total impact; None if they can't fill all overs.

    ``impacts`` has each bowler's impact an over by phase, None where they aren't
    to bowl.  Nobody gets more than ``most`` overs, nor more of a phase than every other one.
    """
    choices = [c for c in product(*(range(min(most, (n + 1) // 2) + 1) for n in lengths)) if sum(c) <= most]
    best: dict[tuple[int, ...], tuple[int, tuple | None]] = {tuple(lengths): (0, None)}  # overs still open: (total, choices so far)
    for own in impacts:
        gains = [(c, sum(n * x for n, x in zip(c, own) if n)) for c in choices if all(x is not None or not n for n, x in zip(c, own))]
        after: dict[tuple[int, ...], tuple[int, tuple | None]] = {}
        for left, (total, before) in best.items():
            for c, gain in gains:
                rest = tuple(a - b for a, b in zip(left, c))
                if min(rest) >= 0 and (rest not in after or after[rest][0] < total + gain):
                    after[rest] = total + gain, (c, before)
        best = after
    found = best.get((0,) * len(lengths))
    if found is None:
        return None
    shares, link = [], found[1]
    while link:
        shares.append(link[0])
        link = link[1]
    return shares[::-1]


def in_order(shares: list[tuple[int, ...]], lengths: list[int]) -> list[int] | None:
    """The bowler of each over, so that nobody bowls two running; None if there is no such order."""
    @lru_cache(maxsize=None)
    def rest(phase: int, left: tuple[int, ...], last: int) -> tuple[int, ...] | None:
        if not any(left):
            return () if phase + 1 == len(lengths) else rest(phase + 1, tuple(s[phase + 1] for s in shares), last)
        if 2 * max(left) > sum(left) + 1:
            return None
        for b in sorted((b for b, n in enumerate(left) if n and b != last), key=lambda b: -left[b]):
            following = rest(phase, (*left[:b], left[b] - 1, *left[b + 1:]), b)
            if following is not None:
                return (b, *following)
        return None

    found = rest(0, tuple(s[0] for s in shares), -1)
    return None if found is None else list(found)


def bowling_plan(deliveries: DataFrame, phase_rows: DataFrame, min_overs: int = 5, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Who should bowl which over for each team, batting first or second, for the greatest total impact.

    Bowlers are those of the team's latest season with ``min_overs`` overs or more
    in the innings and phase.  Each may bowl a fifth of the overs, and no two
    running.  A team whose bowlers can't fill an innings has no plan for it.
    """
    phases = [name for name, *_ in rules.phases]
    first, lengths = [low for _, low, _ in rules.phases], [high - low + 1 for _, low, high in rules.phases]
    most = rules.total_overs // 5
    seen = deliveries.where("bowling_team IS NOT NULL AND bowler IS NOT NULL").select("bowling_team", "season", "bowler").distinct()
    latest = deliveries.groupBy("bowling_team").agg(F.max("season").alias("season"))
    able = (phase_rows.where(F.col("phase").isNotNull() & F.col("impact").isNotNull() & (F.col("overs_bowled") >= min_overs))
            .select("bowler", "innings", "phase", (F.col("impact") * 100).cast("long").alias("cents")))

    def plan(team: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        bowlers = sorted(set(rows["bowler"]))
        known = {(b, p): int(c) for b, p, c in zip(rows["bowler"], rows["phase"], rows["cents"])}
        shares = best_shares([[known.get((b, p)) for p in phases] for b in bowlers], lengths, most)
        out = []
        if shares is not None:
            order = in_order(shares, lengths)
            if order is None:
                raise ValueError(f"no order of {shares} keeps a bowler from bowling two overs running")
            overs = [(start + k, p) for start, n, p in zip(first, lengths, phases) for k in range(n)]
            out = [(*team, over, p, bowlers[b], known[bowlers[b], p]) for (over, p), b in zip(overs, order)]
        found = pd.DataFrame(out, columns=["bowling_team", "innings", "over_num", "phase", "bowler", "cents"])
        return found.assign(total=found["cents"].sum() if out else [])

    as_impact = lambda cents: (F.col(cents).cast("decimal(18,0)") / 100).cast("decimal(9,2)")
    return (seen.join(latest, ["bowling_team", "season"]).join(able, "bowler").groupBy("bowling_team", "innings")
            .applyInPandas(plan, "bowling_team string, innings int, over_num int, phase string, bowler string, cents long, total long")
            .select("bowling_team", "innings", "over_num", "phase", "bowler", as_impact("cents").alias("impact"),
                    as_impact("total").alias("plan_impact")))
