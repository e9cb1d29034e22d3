"""Mixing sources to target weights by iterative proportional fitting (raking).

Token counts are summed into one cell for each combination of source, language
and topic.  Raking scales the cells in turn until each marginal has its target
share.  A cell's weight per token, 1 on average, is the number of copies that its
documents get in expectation: below 1 some are left out, above 1 some are
repeated.  So the sampled tokens have the target shares and are as many as
before, and a handful of rare texts can't decide how much of the rest is sampled.

Cells stay a DataFrame throughout: their number is that of the combinations
that occur, and nothing of them is gathered in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lengthball.sources.tables import materialize

MARGINALS = ("source", "lang", "topic")
#: Share of each marginal's natural imbalance that the default targets keep: 1 keeps all, 0 evens it out.
TEMPERATURE = 0.7
#: Raking ends when a pass finds every marginal within this share of its targets.  Targets that contradict
#: one another are never met: then it ends when a pass moves no weight by more than SETTLED, or after so many passes.
TOLERANCE, SETTLED, MAX_PASSES = 0.002, 1e-6, 30

#: Words that place a text; the topic with most of them wins, in this order on a tie.
TOPICS: Mapping[str, Sequence[str]] = {
    "legal": ("license", "licence", "copyright", "rights", "terms", "warranty", "reserved"),
    "contact": ("email", "mail", "phone", "contact", "call", "address"),
    "technical": ("token", "password", "key", "secret", "code", "server"),
}
OTHER_TOPIC = "general"


def topic_of(text: Column, topics: Mapping[str, Sequence[str]] = TOPICS) -> Column:
    """The topic whose words occur most in ``text``; ``general`` if none does."""
    counts = [(F.coalesce(F.regexp_count(text, F.lit(rf"(?i)\b(?:{'|'.join(words)})\b")), F.lit(0)), -k, name)
              for k, (name, words) in enumerate(topics.items())]
    best = F.greatest(*[F.struct(n.alias("n"), F.lit(k).alias("k"), F.lit(name).alias("name")) for n, k, name in counts]) \
        if len(counts) > 1 else F.struct(counts[0][0].alias("n"), F.lit(0).alias("k"), F.lit(counts[0][2]).alias("name"))
    return F.when(best["n"] > 0, best["name"]).otherwise(OTHER_TOPIC)


def tempered_targets(cells: DataFrame, marginal: str, temperature: float = TEMPERATURE) -> DataFrame:
    """(value, target): each value's share of tokens raised to ``temperature``, then scaled to sum to 1."""
    sums = cells.groupBy(F.col(marginal).alias("value")).agg(F.sum("tokens").alias("tokens"))
    raised = sums.select("value", F.pow(F.col("tokens").cast("double"), F.lit(temperature)).alias("raised"))
    total = raised.agg(F.sum("raised")).first()[0]
    return raised.select("value", (F.col("raised") / F.lit(total)).alias("target"))


def rake(cells: DataFrame, targets: Mapping[str, DataFrame]) -> DataFrame:
    """Adds ``raised`` to cells (the marginals and ``tokens``): the weight of their tokens, 1 on average.

    ``targets`` has (value, target share) for each marginal.  A value without a
    target gets no weight.  Where targets contradict one another, the last
    marginal's are met.
    """
    total = float(cells.agg(F.sum("tokens")).first()[0] or 1)
    joined = cells.withColumn("weight", F.col("tokens") / F.lit(total))
    for name, shares in targets.items():
        joined = (joined.join(shares.select(F.col("value").alias(f"{name}_value"), F.col("target").alias(f"{name}_target")),
                              F.col(name).eqNullSafe(F.col(f"{name}_value")), "left")
                  .drop(f"{name}_value").fillna(0.0, [f"{name}_target"]))
    current = materialize(joined, "mix-cells")
    for _ in range(MAX_PASSES):
        scaled = current.withColumn("before", F.col("weight")).withColumn("missed", F.lit(0.0))
        for name in targets:
            # summed by groupBy, so that each task adds up its own cells of a value that most cells have
            sums = scaled.groupBy(F.col(name).alias("value")).agg(F.sum("weight").alias("share"))
            scaled = (scaled.join(sums, F.col(name).eqNullSafe(F.col("value"))).drop("value")
                      .withColumn("scale", F.when(F.col("share") > 0, F.col(f"{name}_target") / F.col("share")).otherwise(1.0))
                      .drop("share")
                      .withColumn("weight", F.col("weight") * F.col("scale"))
                      .withColumn("missed", F.greatest("missed", F.abs(F.col("scale") - 1))))
        moved = F.when(F.col("before") > 0, F.abs(F.col("weight") / F.col("before") - 1)).otherwise(0.0)
        current = materialize(scaled.withColumn("moved", moved).drop("before", "scale"), "mix-cells")
        missed, moved = current.agg(F.max("missed"), F.max("moved")).first()
        if (missed or 0.0) <= TOLERANCE or moved <= SETTLED:
            break
    return current.select(*cells.columns, (F.col("weight") * F.lit(total) / F.col("tokens")).alias("raised"))


def given_targets(spark: SparkSession, shares: Mapping[str | None, float]) -> DataFrame:
    """(value, target) of shares stated in any unit, scaled to sum to 1."""
    total = sum(shares.values())
    if not total > 0 or min(shares.values()) < 0:
        raise ValueError("target shares must not be negative, and at least one must be above 0")
    return spark.createDataFrame([(value, share / total) for value, share in shares.items()], "value string, target double")


def mix(docs: DataFrame, temperature: float = TEMPERATURE, seed: int = 0,
        targets: Mapping[str, Mapping[str | None, float]] | None = None) -> DataFrame:
    """Every document with its cell and how often it is sampled.

    ``targets`` states the shares of tokens wanted for the values of a marginal, as
    in ``{"lang": {"en": 0.6, "de": 0.4}}``; values that it leaves out aren't sampled.
    Marginals without stated shares get their own, evened out by ``temperature``.
    Needs doc_id, source, lang and text.  Returns doc_id, source, lang, topic,
    n_tokens (words), ``expected`` copies, the ``copies`` drawn (the whole number
    below or above ``expected``), the ``probability`` of at least one, and whether
    the document is ``sampled`` at all.  Copies times n_tokens has the target
    shares.  The draw depends only on doc_id and ``seed``, so a rerun or a retried
    task takes the same documents.  Null values of a marginal are a value of their
    own.  Texts without words weigh nothing and are never sampled; repeated rows
    share a draw; an empty table gives an empty result.
    """
    measured = materialize(docs.select(
        "doc_id", "source", "lang", topic_of(F.col("text")).alias("topic"),
        F.coalesce(F.regexp_count("text", F.lit(r"\S+")), F.lit(0)).cast("long").alias("n_tokens")), "mix-documents")
    cells = measured.where("n_tokens > 0").groupBy(*MARGINALS).agg(F.sum("n_tokens").alias("tokens"))
    stated = targets or {}
    # stated shares come last, as the last ones are met if some contradict others
    raked = rake(cells, {m: given_targets(docs.sparkSession, stated[m]) if m in stated else tempered_targets(cells, m, temperature)
                         for m in sorted(MARGINALS, key=lambda m: m in stated)})
    factors = raked.select(*[F.col(m).alias(f"cell_{m}") for m in MARGINALS], "raised")
    same = F.lit(True)
    for m in MARGINALS:
        same = same & F.col(m).eqNullSafe(F.col(f"cell_{m}"))
    draw = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 40)) / float(1 << 40))
    whole = F.floor("expected")
    return (measured.join(factors, same, "left")
            .withColumn("expected", F.when(F.col("n_tokens") > 0, F.coalesce("raised", F.lit(0.0))).otherwise(0.0))
            .withColumn("copies", (whole + (draw < F.col("expected") - whole).cast("int")).cast("int"))
            .select("doc_id", *MARGINALS, "n_tokens", "expected", "copies",
                    F.least("expected", F.lit(1.0)).alias("probability"), (F.col("copies") > 0).alias("sampled")))
