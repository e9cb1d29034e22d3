"""Which different spellings name the same player, with a probability learned from the names themselves.

Neither the feed nor the lookup has player ids.  Two spellings are compared by
given name, surname, team and seasons.  How often two unrelated players agree in
each is counted over all players; how often two spellings of one player do is
learned by expectation maximisation.  Agreement that chance seldom brings about
then weighs most, without any labelled pairs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lengthball.functions.names import fold_name, one_shorter
from lengthball.sources.tables import materialize

#: What is compared, each with its levels of agreement, the closest first.
LEVELS = {"given_names": ("same", "initial", "near", "other"), "surnames": ("same", "near"),
          "teams": ("shared", "other"), "seasons": ("near", "apart")}
#: Names with fewer letters count as near no other: most of them are one letter from an unrelated name.
LEAST_LETTERS = 4
TOLERANCE, MOST_STEPS = 1e-9, 1000


def _forms(name: Column) -> Column:
    """A folded name, the name less any one letter, and the halves of a double-barrelled one; near names share a form."""
    none = F.array().cast("array<string>")
    return F.array_distinct(F.concat(
        F.array(name), F.when(F.length(name) >= LEAST_LETTERS, one_shorter(F.array(name))).otherwise(none),
        F.when(name.contains("-"), F.array_remove(F.split(name, "-"), "")).otherwise(none)))


def _is_initial(given: Column) -> Column:
    return F.length(F.substring_index(given, " ", 1)) == 1


def players(deliveries: DataFrame, batters: DataFrame) -> DataFrame:
    """Every name of the feed and the lookup once, split in two, with its teams and seasons (NULL for names not in the feed).

    Case, accents, full stops and extra white space don't count.  The last word is
    the surname.  NULL and blank names are left out.
    """
    seen = lambda name, team: F.struct(F.col(name).alias("name"), F.col(team).alias("team"), F.col("season"))
    feed = (deliveries.select(F.explode(F.array(
                seen("striker", "batting_team"), seen("non_striker", "batting_team"),
                seen("player_dismissed", "batting_team"), seen("bowler", "bowling_team"))).alias("seen"))
            .select("seen.*").distinct().groupBy("name")
            .agg(F.collect_set("team").alias("team"), F.min("season").alias("first"), F.max("season").alias("last")))
    listed = batters.select(F.col("Player").alias("name"), F.lit(True).alias("listed")).distinct()
    words = F.split(F.trim(F.regexp_replace(fold_name(F.col("name"), trim=True), r"(?U)[\s.]+", " ")), " ")
    return (feed.join(listed, "name", "full_outer").where("name IS NOT NULL").withColumn("words", words)
            .select("name", F.coalesce("listed", F.lit(False)).alias("listed"), "team", "first", "last",
                    F.array_join(F.slice("words", 1, F.size("words") - 1), " ").alias("given"),
                    F.element_at("words", -1).alias("surname"))
            .where("surname <> ''"))


def close_pairs(people: DataFrame) -> DataFrame:
    """Pairs of names with near surnames and the same first letter, each with its levels of agreement.

    A level is NULL where one of the two names isn't in the feed.
    """
    keyed = people.select(F.left("given", F.lit(1)).alias("letter"), F.explode(_forms(F.col("surname"))).alias("form"),
                          F.struct("name", "listed", "given", "surname", "team", "first", "last").alias("one"))
    pairs = keyed.join(keyed.withColumnRenamed("one", "other"), ["letter", "form"]).where("one.name < other.name")
    one, other = (lambda c: F.col(f"one.{c}")), (lambda c: F.col(f"other.{c}"))
    given = (F.when(one("given") == other("given"), "same")
             .when(_is_initial(one("given")) | _is_initial(other("given")), "initial")
             .when(F.arrays_overlap(_forms(one("given")), _forms(other("given"))), "near").otherwise("other"))
    known = (F.size(one("team")) > 0) & (F.size(other("team")) > 0)
    apart = (one("first") - other("last") > 1) | (other("first") - one("last") > 1)
    return pairs.select(
        one("name").alias("name"), one("listed").alias("listed"), other("name").alias("other_name"), other("listed").alias("other_listed"),
        given.alias("given_names"), F.when(one("surname") == other("surname"), "same").otherwise("near").alias("surnames"),
        F.when(known, F.when(F.arrays_overlap(one("team"), other("team")), "shared").otherwise("other")).alias("teams"),
        F.when(apart, "apart").when(~apart, "near").alias("seasons")).distinct()


def _pairs(n: Column | float) -> Column | float:
    return n * (n - 1) / 2


def chance_agreement(people: DataFrame) -> dict[str, list[float]]:
    """How often two unrelated players agree at each level, counted over all pairs without forming them."""
    spellings = people.select("given", "surname").distinct()
    n = spellings.count()

    def names(part: str) -> list[float]:
        counted = materialize(spellings.groupBy(part).agg(F.count(F.lit(1)).cast("double").alias("n")), f"{part}-counts")
        form = counted.select(F.struct(F.col(part).alias("text"), "n").alias("one"), F.explode(_forms(F.col(part))).alias("form"))
        near = (form.join(form.withColumnRenamed("one", "other"), "form").where("one.text < other.text").select("one", "other").distinct()
                .agg(F.sum(F.col("one.n") * F.col("other.n"))).first()[0])
        same = counted.agg(F.sum(_pairs(F.col("n"))), F.sum(F.when(_is_initial(F.col(part)), _pairs(F.col("n"))))).first()
        if part == "surname":
            return [same[0], near]
        letters = counted.groupBy(F.left(part, F.lit(1))).agg(
            F.sum("n").alias("n"), F.coalesce(F.sum(F.when(~_is_initial(F.col(part)), F.col("n"))), F.lit(0.0)).alias("whole"))
        initial = letters.agg(F.sum(_pairs(F.col("n")) - _pairs(F.col("whole")))).first()[0]
        return [same[0], (initial or 0) - (same[1] or 0), near]

    in_feed = people.where(F.size("team") > 0)
    fellows = in_feed.select(F.explode("team").alias("team")).groupBy("team").count().agg(F.sum(_pairs(F.col("count")))).first()[0]
    # One row for each first and last season: as many as there are seasons, squared, at most.
    spans = np.array([tuple(r) for r in people.where("first IS NOT NULL").groupBy("first", "last").count().collect()], float).reshape(-1, 3)
    first, last, many = spans.T
    near = many @ ((first[:, None] - last <= 1) & (first - last[:, None] <= 1)) @ many

    def shares(found: Sequence[float | None], pairs: float) -> list[float]:
        pairs = max(pairs, 1.0)
        return [min(max(x or 0.0, 0.5) / pairs, 1.0) for x in found]

    given, seasons = shares(names("given"), _pairs(n)), min(near / max(many.sum(), 1) ** 2, 1.0)
    teams = shares([fellows], _pairs(in_feed.count()))[0]
    rest = lambda x: max(1 - x, 1e-6)
    return {"given_names": [*given, rest(sum(given))], "surnames": shares(names("surname"), _pairs(n)),
            "teams": [teams, rest(teams)], "seasons": [max(seasons, 1e-6), rest(seasons)]}


def learn(patterns: Mapping[tuple, int], chance: Mapping[str, Sequence[float]], pairs: float) -> dict[tuple, float]:
    """The probability that two names are one player, for each pattern of levels.

    ``patterns`` counts the close pairs; the rest of all ``pairs`` are different
    players.  Each level starts with one pair's worth of belief in agreement, so
    that a level never seen isn't impossible.
    """
    belief = [[0.9] + [0.1 / (len(levels) - 1)] * (len(levels) - 1) for levels in LEVELS.values()]
    places = [[None if level is None else levels.index(level) for level, levels in zip(p, LEVELS.values())] for p in patterns]
    many = np.array(list(patterns.values()), float)
    by_chance = np.array([np.prod([u[k] for u, k in zip(chance.values(), p) if k is not None]) for p in places])
    agree, share, found = belief, many.sum() / 2 / max(pairs, 1), np.zeros(len(many))
    for _ in range(MOST_STEPS):
        linked = share * np.array([np.prod([m[k] for m, k in zip(agree, p) if k is not None]) for p in places])
        before, found = found, linked / (linked + (1 - share) * by_chance)
        if not len(many) or np.abs(found - before).max() < TOLERANCE:
            break
        share = min((found * many).sum() / max(pairs, 1), 0.5)
        agree = []
        for c, start in enumerate(belief):
            seen = np.array([sum(f * n for f, n, p in zip(found, many, places) if p[c] == k) for k in range(len(start))]) + start
            agree.append(seen / seen.sum())
    return dict(zip(patterns, found.tolist()))


def link_player_names(deliveries: DataFrame, batters: DataFrame) -> DataFrame:
    """Pairs of different spellings that may be one player, with the probability that they are.

    ``listed`` and ``other_listed`` tell which of the two is in the lookup.  Names
    are compared if they share the first letter and their surnames are the same, a
    letter apart or one half of the other.
    """
    people = materialize(players(deliveries, batters), "player-names")
    pairs = materialize(close_pairs(people), "name-pairs")
    # At most one row for each combination of levels.
    patterns = {tuple(r)[:-1]: r["count"] for r in pairs.groupBy(*LEVELS).count().collect()}
    if not patterns:
        return pairs.withColumn("match_probability", F.lit(None).cast("double"))
    found = learn(patterns, chance_agreement(people), _pairs(people.count()))
    key = lambda levels: "/".join(x or "" for x in levels)
    table = F.create_map(*[F.lit(x) for levels, p in found.items() for x in (key(levels), p)])
    return pairs.withColumn("match_probability", table[F.concat_ws("/", *[F.coalesce(c, F.lit("")) for c in LEVELS])])
