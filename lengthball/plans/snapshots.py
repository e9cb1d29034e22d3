"""Ratings of many versions of the feed at once.

Every number in the rating tables is worked out from sums over matches.  So a
match is reduced once to what it adds, and a version of the feed is another way
of adding the same rows up: as they were known at a moment, or as often as a
match was drawn.  The deliveries are never repeated per version.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.operators.dedupe import latest_version
from lengthball.plans import economy, wickets
from lengthball.plans.clean import DELIVERY_KEY
from lengthball.plans.enrich import bowler_chase, over_facts
from lengthball.plans.ranking import Ratings
from lengthball.sources.schemas import RATING_COLUMNS
from lengthball.sources.tables import materialize, together

DAY = 86_400_000_000  # microseconds


@dataclass(frozen=True)
class MatchSums:
    """What each match adds to every bowler's ratings, one table for each kind of sum."""

    first: DataFrame
    chase: DataFrame
    overs: DataFrame
    wickets: DataFrame

    @classmethod
    def of(cls, facts: DataFrame, wicket_values: DataFrame, rules: Rules = DEFAULT_RULES, by: tuple = ()) -> "MatchSums":
        keys = [*by, "bowler"]
        return cls(economy.first_innings_by_match(facts, rules, keys),
                   economy.chase_by_match(bowler_chase(facts, rules, by), rules, keys),
                   economy.overs_by_match(facts, by), wickets.wickets_by_match(wicket_values, by))

    def ratings(self, add: Callable[[DataFrame, list], DataFrame], batters: DataFrame, version: str, rules: Rules = DEFAULT_RULES) -> Ratings:
        """Ratings per ``version``, a column that ``add`` brings in: it sums the rows of a table per version and the given keys."""
        r = Ratings(self.overs, batters, None, rules, (version,))
        keys = [version, "bowler"]
        totals = materialize(add(self.overs, ["bowler"]), "version-totals")  # read by the wicket summary and the ranking
        r.__dict__.update(
            totals=totals, phase_impact=economy.phase_rows(add(self.first, ["bowler", "phase"]), add(self.chase, ["bowler", "phase"]), keys),
            wicket_summary=wickets.wicket_table(add(self.wickets, ["bowler"]), totals, (version,)))
        return r


def first_after(micros: Column, moments: Sequence[int]) -> Column:
    """The number of the first of the ascending ``moments`` after ``micros``, which must be before the last; by halving."""
    def pick(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        return F.when(micros < moments[middle], pick(low, middle)).otherwise(pick(middle + 1, high))
    return pick(0, len(moments) - 1)


def month_ends(received_at: Column) -> Column:
    """The first instant of the month after ``received_at`` in UTC, in microseconds, whatever the session's time zone."""
    epoch = F.lit("1970-01-01").cast("date")
    day = F.date_add(epoch, F.floor(F.unix_micros(received_at) / DAY).cast("int"))
    return F.date_diff(F.add_months(F.trunc(day, "month"), 1), epoch).cast("long") * DAY


def versions(deliveries: DataFrame, moments: Sequence[int]) -> DataFrame:
    """The rows of every match as they were known from one change of it to the next.

    Adds ``since`` and ``until``, the numbers of the first moment at which a
    state of the match was known and of the first at which it no longer was.  A
    match of which nothing arrived later has one state.
    """
    micros = F.unix_micros("received_at")
    seen = deliveries.where(micros < moments[-1]).withColumn("_seen", first_after(micros, moments))
    # of versions that arrived between two moments only the last was ever known at one
    known = together(latest_version(seen, (*DELIVERY_KEY, "_seen")), "match_id")
    next_version = F.lead("_seen", 1, len(moments)).over(Window.partitionBy(*DELIVERY_KEY).orderBy("_seen"))
    changes = seen.select("match_id", "_seen").distinct().groupBy(F.col("match_id").alias("_match")).agg(F.array_sort(F.collect_set("_seen")).alias("_changes"))
    changes = changes.select("_match", F.transform("_changes", lambda since, k: F.struct(
        since.alias("since"), F.coalesce(F.get("_changes", k + 1), F.lit(len(moments))).alias("until"))).alias("_states"))
    rows = known.withColumn("_replaced", next_version).join(changes, F.col("match_id") == F.col("_match"))
    state = F.filter("_states", lambda s: (s["since"] >= F.col("_seen")) & (s["since"] < F.col("_replaced")))
    return rows.withColumn("_state", F.explode(state)).select(*deliveries.columns, "_state.since", "_state.until")


def known_at(per_match: DataFrame, keys: list, moments: int) -> DataFrame:
    """Sums per ``keys`` and ``moment`` of the rows known then, from rows known from ``since`` until before ``until``.

    A row counts up when it comes and down when it goes; a running total between
    changes is then spread over the moments it holds for.  ``keys`` include
    ``bowler``; all sums of a bowler come from one task, so that later steps can add
    them up before they are shuffled.
    """
    values = [c for c in per_match.columns if c not in (*keys, "match_id", "since", "until")]
    turns = F.explode(F.array(F.struct(F.col("since").alias("at"), F.lit(1).alias("sign")),
                              F.struct(F.col("until").alias("at"), F.lit(-1).alias("sign"))))
    changes = (per_match.withColumn("_turn", turns).where(F.col("_turn.at") < moments).groupBy(*keys, F.col("_turn.at").alias("moment"))
               .agg(*[F.sum(F.col(c) * F.col("_turn.sign")).alias(c) for c in values],
                    *[F.sum(F.when(F.col(c).isNotNull(), F.col("_turn.sign")).otherwise(0)).alias(f"_n_{c}") for c in values]))
    changes = together(changes, "bowler")
    order = Window.partitionBy(*keys).orderBy("moment")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    totals = changes.select(*keys, "moment", F.lead("moment", 1, moments).over(order).alias("_next"),
                            *[F.when(F.sum(f"_n_{c}").over(so_far) > 0, F.sum(c).over(so_far)).alias(c) for c in values])
    return (totals.where("matches > 0").withColumn("moment", F.explode(F.sequence("moment", F.col("_next") - 1))).drop("_next"))


def ratings_as_of(deliveries: DataFrame, batters: DataFrame, moments: Sequence[datetime] | None = None,
                  rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The master summary as it stood at each of ``moments``, from the feed records received before it.

    A correction counts from its arrival on, and a late record is missing until
    then.  By default the moments are the ends of the months (UTC) in which
    records arrived.  Moments without ranked bowlers give no rows.
    """
    if moments is None:  # one number for each month of the feed
        ends = sorted(r[0] for r in deliveries.select(month_ends(F.col("received_at"))).distinct().collect() if r[0] is not None)
    else:
        ends = sorted({int((m if m.tzinfo else m.replace(tzinfo=timezone.utc)).timestamp() * 1e6) for m in moments})
    ends = ends or [0]
    by = ("since", "until")
    # Versions are told apart with the columns that the ratings use, not with whole records.
    used = [c for c in RATING_COLUMNS if c != "venue"]
    deliveries = deliveries.select(*dict.fromkeys((*DELIVERY_KEY, "received_at", *used)))
    rows = materialize(versions(deliveries, ends).select(*used, *by).withColumn("pitch_surface_type", F.lit(None).cast("string")), "versions")
    # All sums are first taken within a match, so its overs are brought together once.
    facts = materialize(over_facts(rows, rules, by), "version-facts").repartition("match_id")
    sums = MatchSums.of(facts, wickets.wicket_values(rows, batters, rules, by), rules, by)
    found = sums.ratings(lambda rows, keys: known_at(rows, keys, len(ends)), batters, "moment", rules).master_summary
    at = F.timestamp_micros(F.element_at(F.array(*[F.lit(e).cast("long") for e in ends]), F.col("moment") + 1))
    return found.withColumn("moment", at).withColumnRenamed("moment", "as_of")
