"""Context models learned from the feed with Spark ML.

Both models are trained with Spark's distributed optimisers on a match-level
split (every row of a match falls on one side), and both score every row, so
a bowler's actual figures can be read against what the match state predicts.
Features are built from built-in expressions and windows bounded by one
innings.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lengthball.config import DEFAULT_RULES, NOT_OUT_KIND, Rules
from lengthball.functions.cricket import ball_in_over, is_credited, over_num, phase, team_runs
from lengthball.functions.exact import cap_above
from lengthball.operators.dedupe import latest_version
from lengthball.operators.lookup import with_surface
from lengthball.operators.windows import running_sum_exclusive
from lengthball.plans.clean import DELIVERY_KEY, upsert
from lengthball.sources.tables import materialize


def _split(test_fraction: float) -> F.Column:
    """'test' for a fixed share of matches chosen by a hash of match_id, else 'train'."""
    u = F.pmod(F.xxhash64("match_id", F.lit("split")), F.lit(10_000)) / F.lit(10_000.0)
    return F.when(u < test_fraction, F.lit("test")).otherwise(F.lit("train"))


def _encoders(categorical: list, numeric: list) -> list:
    idx = [StringIndexer(inputCol=c, outputCol=f"{c}_i", handleInvalid="keep") for c in categorical]
    ohe = OneHotEncoder(inputCols=[f"{c}_i" for c in categorical], outputCols=[f"{c}_v" for c in categorical],
                        handleInvalid="keep")
    vec = VectorAssembler(inputCols=[f"{c}_v" for c in categorical] + numeric, outputCol="features")
    return [*idx, ohe, vec]


def _with_features(rows: DataFrame, categorical: list, numeric: list) -> DataFrame:
    """``rows`` with their feature vector, whose categories are those of the 'train' rows.

    Categories are encoded once per combination that occurs; every row looks its own up.
    """
    encoders = Pipeline(stages=_encoders(categorical, [])).fit(rows.filter(F.col("split") == "train").select(*categorical))
    codes = encoders.transform(rows.select(*categorical).distinct()).select(*categorical, F.col("features").alias("categories"))
    # A few combinations of the names that the fitted encoders hold as well, so they fit every task.
    coded = rows.join(F.broadcast(materialize(codes, "category-codes")), categorical)
    return VectorAssembler(inputCols=["categories", *numeric], outputCol="features").transform(coded)


def over_table(deliveries: DataFrame, venues: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per (match, innings 1 or 2, over): runs, wickets lost before it and surface."""
    latest = latest_version(deliveries.filter(F.col("innings").isin(1, 2)), DELIVERY_KEY)
    d = with_surface(latest, venues)
    fell = F.col("wicket_type").isNotNull() & (F.col("wicket_type") != F.lit(NOT_OUT_KIND))
    per_over = d.groupBy("match_id", "innings", over_num().alias("over_num")).agg(
        F.sum(team_runs()).cast("double").alias("runs"),
        F.count_if(fell).alias("_w"),
        F.min("pitch_surface_type").alias("pitch_surface_type"))
    before = running_sum_exclusive(F.col("_w"), ["match_id", "innings"], "over_num")
    return (per_over.withColumn("wickets_before", before.cast("int"))
            .withColumn("pitch_surface_type", F.coalesce("pitch_surface_type", F.lit("unknown")))
            .withColumn("phase", F.coalesce(phase(F.col("over_num"), rules), F.lit("other")))
            .drop("_w"))


def expected_over_runs(deliveries: DataFrame, venues: DataFrame, rules: Rules = DEFAULT_RULES,
                       test_fraction: float = 0.2) -> DataFrame:
    """Poisson regression of runs per over on innings, over number, wickets lost and surface.

    Returns every over with its expected runs and its split; the held-out
    error can be read from the 'test' rows.
    """
    overs = over_table(deliveries, venues, rules).withColumn("split", _split(test_fraction)) \
        .withColumn("over_key", F.col("over_num").cast("string")) \
        .withColumn("innings_key", F.col("innings").cast("string")) \
        .withColumn("wickets_key", F.col("wickets_before").cast("string"))
    overs = materialize(overs, "over-features")
    stages = _encoders(["innings_key", "over_key", "wickets_key", "pitch_surface_type"], [])
    glm = GeneralizedLinearRegression(family="poisson", link="log", labelCol="runs", featuresCol="features",
                                      predictionCol="expected_runs", maxIter=50, regParam=1e-4)
    model = Pipeline(stages=[*stages, glm]).fit(overs.filter(F.col("split") == "train"))
    scored = model.transform(overs)
    return scored.select("match_id", "innings", "over_num", "wickets_before", "pitch_surface_type", "runs",
                         F.round("expected_runs", 4).alias("expected_runs"), "split")


def delivery_features(deliveries: DataFrame, venues: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per delivery of innings 1 and 2: phase, wickets down and runs so far before
    the ball, required rate in chases, surface and the credited-wicket label.

    "Before the ball" counts the latest version of every ball with a smaller
    ball_seq in the innings.  Every innings lies in one task, sorted once: that finds
    the latest versions and adds them up as well.  A chase without a stated target has no required rate: it reads 0, and
    ``no_target`` is 1.
    """
    d = with_surface(deliveries.filter(F.col("innings").isin(1, 2)), venues).repartition("match_id", "innings")
    fell = (F.col("wicket_type").isNotNull() & (F.col("wicket_type") != F.lit(NOT_OUT_KIND))).cast("int")
    version = F.row_number().over(Window.partitionBy(*DELIVERY_KEY).orderBy(F.col("received_at").desc()))
    w = Window.partitionBy("match_id", "innings").orderBy("ball_seq") \
        .rangeBetween(Window.unboundedPreceding, -1)
    before = lambda x: F.coalesce(F.sum(F.when(F.col("_version") == 1, x)).over(w), F.lit(0))
    d = d.withColumn("_version", version).withColumns({"_runs_before": before(team_runs()), "_fell_before": before(fell)})
    num = over_num()
    runs_before = F.col("_runs_before")
    balls_left = F.greatest(F.lit(rules.total_overs * rules.balls_per_over) - num * rules.balls_per_over, F.lit(1))
    need = F.col("final_or_needed_score") - runs_before
    rate = F.when(F.col("innings") == 2, cap_above(need * rules.balls_per_over / balls_left, rules.rate_cap))
    no_target = (F.col("innings") == 2) & F.col("final_or_needed_score").isNull()
    return d.select(
        "match_id", "innings", "ball_seq", "received_at", "bowler",
        F.coalesce(phase(num, rules), F.lit("other")).alias("phase"),
        F.col("innings").cast("string").alias("innings_key"),
        F.col("_fell_before").cast("double").alias("wickets_down"),
        runs_before.cast("double").alias("runs_so_far"),
        F.coalesce(rate, F.lit(0.0)).cast("double").alias("required_rate"),
        no_target.cast("double").alias("no_target"),
        F.coalesce("pitch_surface_type", F.lit("unknown")).alias("pitch_surface_type"),
        F.coalesce(is_credited(rules=rules), F.lit(False)).cast("double").alias("label"))


def wicket_probability(deliveries: DataFrame, venues: DataFrame, rules: Rules = DEFAULT_RULES,
                       test_fraction: float = 0.2) -> DataFrame:
    """Logistic regression of a credited wicket on phase, innings, match state and surface;
    every delivery of innings 1 and 2 is scored."""
    feats = materialize(delivery_features(deliveries, venues, rules).withColumn("split", _split(test_fraction)), "delivery-features")
    rows = _with_features(feats, ["phase", "innings_key", "pitch_surface_type"], ["wickets_down", "runs_so_far", "required_rate", "no_target"])
    # Only the probability is wanted, so the model works out no other column.
    lr = LogisticRegression(maxIter=50, regParam=1e-3, rawPredictionCol="", predictionCol="")
    scored = lr.fit(rows.filter(F.col("split") == "train")).transform(rows)
    return scored.select("match_id", "innings", "ball_seq", "received_at", "bowler", "phase", "pitch_surface_type",
                         F.col("label").cast("int").alias("credited_wicket"),
                         F.round(vector_to_array("probability")[1], 6).alias("wicket_probability"), "split")


def chase_states(deliveries: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """The latest version of every ball of a chase with a stated target: runs needed
    and wickets lost before it, legal balls left, and whether the chase was won."""
    balls = upsert(deliveries).filter(F.col("innings") == 2)
    match = Window.partitionBy("match_id")
    before = match.orderBy("ball_seq").rowsBetween(Window.unboundedPreceding, -1)
    fell = F.coalesce(F.col("wicket_type") != F.lit(NOT_OUT_KIND), F.lit(False)).cast("int")
    target = F.max("final_or_needed_score").over(match)
    bowled = over_num() * rules.balls_per_over + ball_in_over() - 1
    return (balls.select(
        "match_id", "ball_seq", "bowler", target.alias("_target"),
        (target - F.coalesce(F.sum(team_runs()).over(before), F.lit(0))).cast("bigint").alias("runs_needed"),
        F.coalesce(F.sum(fell).over(before), F.lit(0)).cast("bigint").alias("wickets_lost"),
        F.greatest(F.lit(rules.total_overs * rules.balls_per_over) - bowled, F.lit(0)).cast("double").alias("balls_left"),
        (F.sum(team_runs()).over(match) >= target).alias("won"))
        .filter(F.col("_target").isNotNull()).drop("_target"))


def chase_win_probability(deliveries: DataFrame, rules: Rules = DEFAULT_RULES, folds: int = 3) -> DataFrame:
    """The chasing side's chance before every ball, and how much the ball took from it.

    Matches fall into ``folds`` groups, and each group is judged by a logistic
    regression learned from the others, so no result informs its own match.  A
    chase that has its runs is won; where there is nothing to learn from, the
    chance is a half.  ``swing`` is the chance before the ball minus that before
    the next one, or minus the result after the last.
    """
    root = F.sqrt(F.col("balls_left") + 1)
    states = chase_states(deliveries, rules).withColumns({
        "fold": F.pmod(F.xxhash64("match_id", F.lit("fold")), F.lit(folds)), "label": F.col("won").cast("double"),
        "root": root, "pressure": F.col("runs_needed") / root, "lost": F.col("wickets_lost").cast("double"),
        "lost_early": F.col("wickets_lost") * root})
    states = materialize(states, "chase-states")
    vector = VectorAssembler(inputCols=["root", "pressure", "lost", "lost_early"], outputCol="features")
    open_ = vector.transform(states)
    judged = None
    for fold in range(folds):
        others, own = open_.filter((F.col("fold") != fold) & (F.col("runs_needed") > 0)), open_.filter(F.col("fold") == fold)
        if others.isEmpty():
            part = own.withColumn("_p", F.lit(0.5))
        else:
            model = LogisticRegression(maxIter=50, regParam=1e-4).fit(others)
            part = model.transform(own).withColumn("_p", vector_to_array("probability")[1])
        part = part.select(*states.columns, "_p")
        judged = part if judged is None else judged.unionByName(part)
    chance = F.when(F.col("runs_needed") <= 0, F.lit(1.0)).otherwise(F.col("_p"))
    after = F.lead("win_probability").over(Window.partitionBy("match_id").orderBy("ball_seq"))
    return judged.withColumn("win_probability", chance).select(
        "match_id", "ball_seq", "bowler", "runs_needed", "wickets_lost", "won", "win_probability",
        (F.col("win_probability") - F.coalesce(after, F.col("label"))).alias("swing"))
