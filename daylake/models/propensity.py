"""Predict each user's probability of making a purchase in the coming week."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daylake.functions.times import DEFAULT_ZONE
from daylake.functions.values import CART, PURCHASE, is_type
from daylake.operators.enrich import filter_valid_events
from daylake.sources.snapshot import read_events
from daylake.sources.storage import materialize

HORIZON_DAYS = 7
TRAINING_WEEKS = 3

_HALF_LIFE_DAYS = 7
_REG_PARAM = 0.01
_SCORE_DIGITS = 6


def score_propensity(
    events: DataFrame,
    first_day: date,
    zone: str = DEFAULT_ZONE,
    training_weeks: int = TRAINING_WEEKS,
) -> DataFrame:
    """Predict each previously seen user's purchase probability for the week starting ``first_day``.

    A logistic regression is trained on one example per user for each of the previous
    ``training_weeks``. Features cover all activity before that week, and the label is whether the
    user purchased during it. Events from ``first_day`` on only populate ``bought``, for evaluation.
    """
    examples = materialize(
        _build_weekly_examples(events, first_day, zone, training_weeks), "propensity"
    )
    score = _fit_probability_expr(examples.filter("weeks_back > 0")).alias("score")
    return examples.filter("weeks_back = 0").select(
        "user_id", "history_events", score, "bought"
    )


def _fit_probability_expr(examples: DataFrame) -> Column:
    """Fit a purchase probability expression over ``features``, or a constant if all labels match."""
    training = examples.select(
        array_to_vector(F.col("features")).alias("features"),
        F.col("bought").cast("double").alias("label"),
    )
    base_rate = training.agg(F.avg("label")).first()[0] or 0.0
    if base_rate in (0, 1):
        return F.lit(base_rate)
    model = LogisticRegression(regParam=_REG_PARAM).fit(training)
    terms = [
        f"features[{i}] * {weight}D"
        for i, weight in enumerate(model.coefficients.toArray())
    ]
    log_odds = F.expr(" + ".join(terms)) + model.intercept
    # Floating-point sums depend on evaluation order, so round to make reruns reproducible.
    return F.round(1 / (1 + F.exp(-log_odds)), _SCORE_DIGITS)


def _build_weekly_examples(
    events: DataFrame, first_day: date, zone: str, training_weeks: int
) -> DataFrame:
    """Build one example per user and week, with features from earlier days and a purchase label."""
    daily_counts = (
        filter_valid_events(events, "user_id", zone=zone)
        .groupBy("user_id", "day")
        .agg(
            F.count("*").alias("events"),
            F.count_if(is_type(CART)).alias("carts"),
            F.count_if(is_type(PURCHASE)).alias("purchases"),
        )
    )
    counts_by_cutoff = daily_counts.withColumn(
        "weeks_back", F.explode(F.sequence(F.lit(0), F.lit(training_weeks)))
    ).withColumn(
        "age", F.datediff(F.lit(first_day), "day") - HORIZON_DAYS * F.col("weeks_back")
    )
    count_exprs = ("1", "events", "carts", "purchases")
    agg_exprs = [
        "min(age)",
        *(f"sum({expr})" for expr in count_exprs),
        *(f"sum({expr} * pow(0.5, age / {_HALF_LIFE_DAYS}))" for expr in count_exprs),
    ]
    features_sql = ", ".join(
        f"log1p({expr} FILTER (WHERE age > 0))" for expr in agg_exprs
    )
    return (
        counts_by_cutoff.groupBy("user_id", "weeks_back")
        .agg(
            F.expr("sum(events) FILTER (WHERE age > 0) AS history_events"),
            F.expr(f"array({features_sql}) AS features"),
            F.expr(
                f"any(purchases > 0 AND age BETWEEN {1 - HORIZON_DAYS} AND 0) AS bought"
            ),
        )
        .dropna(subset="history_events")
    )


def purchase_propensity(
    spark: SparkSession, data_dir: str, first_day: date = date(2024, 3, 18)
) -> DataFrame:
    """Run :func:`score_propensity` on a snapshot's events."""
    return score_propensity(read_events(spark, data_dir), first_day)
