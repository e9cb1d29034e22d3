"""Cleaning the feed: validation with a quarantine, and the latest-version table.

``upsert`` keeps one row per delivery, the version with the greatest
``received_at``.  It is an aggregation keyed by delivery, so it collapses
copies map-side, and it is associative: merging batches in any split, order
or repetition gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, Rules
from lengthball.functions.cricket import ball_in_over, over_num
from lengthball.operators.dedupe import latest_version
from lengthball.sources.matches import FEWEST, PLACE, MatchTables
from lengthball.sources.tables import TableStore

DELIVERY_KEY = ("match_id", "innings", "ball_seq")
PARTS = ("wides", "noballs", "byes", "legbyes")


def reasons(rules: Rules = DEFAULT_RULES) -> Column:
    """Sorted array of the rule codes a feed row breaks; empty when valid."""
    num, ball = over_num(), ball_in_over()
    any_null = F.lit(False)
    for p in PARTS:
        any_null = any_null | F.col(p).isNull()
    part_sum = F.col(PARTS[0])
    for p in PARTS[1:]:
        part_sum = part_sum + F.col(p)
    checks = [
        ("bad_label", ~num.between(0, rules.total_overs - 1) | ~ball.between(1, rules.balls_per_over)),
        ("bad_innings", ~F.col("innings").between(1, 4)),
        ("missing_extras_part", any_null),
        ("extras_mismatch", ~any_null & (F.col("extras") != part_sum)),
        ("negative_runs", (F.col("runs_of_bat") < 0) | (F.col("extras") < 0)),
        ("missing_score", F.col("final_or_needed_score").isNull()),
    ]
    codes = [F.when(F.coalesce(cond, F.lit(False)), F.lit(code)) for code, cond in checks]
    return F.array_sort(F.filter(F.array(*codes), lambda c: c.isNotNull()))


def validate(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Every feed row with its ``reasons`` column."""
    return deliveries.withColumn("reasons", reasons(rules))


def quarantine(deliveries: DataFrame, store: TableStore, rules: Rules = DEFAULT_RULES,
               clean_name: str = "clean_deliveries", quarantine_name: str = "quarantined_deliveries") -> DataFrame:
    """Publish valid rows to ``clean_name`` and the rest, with reasons, to
    ``quarantine_name``; return every row with its reasons.

    Each row lands in exactly one table, because the two filters are a
    predicate and its negation over the same column.
    """
    checked = validate(deliveries, rules)
    valid = F.size("reasons") == 0
    clean = store.publish(checked.filter(valid).drop("reasons"), clean_name)
    held = store.publish(checked.filter(~valid), quarantine_name)
    empty = F.array().cast("array<string>")
    return clean.withColumn("reasons", empty).unionByName(held)


def upsert(deliveries: DataFrame, by: tuple = ()) -> DataFrame:
    """One row per delivery: the version received last.

    ``by`` names columns that are the same for a whole match; rows already dealt
    to tasks by them stay where they are.
    """
    return latest_version(deliveries, (*by, *DELIVERY_KEY))


def clean_table(root: str, parts: int = FEWEST) -> MatchTables:
    """Table ``deliveries`` under ``root``: the latest version of every delivery added."""
    return MatchTables(root, {"deliveries": lambda rows: upsert(rows, PLACE)}, parts, by_match=True)
