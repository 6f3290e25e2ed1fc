"""Forecast repository activity from its history up to a cutoff, and report the actual outcomes for comparison."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from itertools import product

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count_if,
    datediff,
    exp,
    explode,
    expm1,
    expr,
    get,
    greatest,
    isnotnull,
    lit,
    log1p,
    sort_array,
    transform,
    when,
)

from repotide.analytics.series import daily_gains
from repotide.functions.times import MICROS_PER_DAY, micros_between, time_literal
from repotide.learning.holdout import is_held_out
from repotide.operators.lineage import checkpoint_and_measure

STAR_HORIZON = timedelta(days=14)
RELEASE_HORIZON = timedelta(days=90)

# Lookback windows for the baseline growth rate and for the recent rates that are compared with it.
_BASELINE_DAYS = 28
_RECENT_DAYS = (2, 7, 14)

# The ridge penalty is fixed, so it keeps the correction near zero on small training sets and matters less as they grow.
_REGULARISATION_PENALTY = 50.0

_RELEASE_COUNT_DAYS = (30, 90, 180, 365)


def _fit_linear_predictor(estimator: LogisticRegression, train_df: DataFrame) -> Column:
    """Fit the estimator on ``features`` and ``label``, and return its linear predictor (log-odds) as a column."""
    model = estimator.fit(
        train_df.withColumn("features", array_to_vector(col("features")))
    )
    weights = model.coefficients.toArray().tolist()
    return sum(
        (weight * get("features", index) for index, weight in enumerate(weights)),
        lit(model.intercept),
    )


def _build_growth_features(gains: DataFrame, origins: list[date]) -> DataFrame:
    """Compute growth features and the actual gain over the horizon for each repository observed on each origin date.

    ``steady`` is the baseline gain, projected from the mean daily rate of the last four weeks excluding bursts and
    purges. ``features`` holds each recent window's deviation from that baseline. Both are on a log scale.
    """
    horizon = STAR_HORIZON.days
    age = datediff("origin", "snapshot_date")

    def rate_within(days: int) -> Column:
        return when(age.between(0, days - 1), col("rate"))

    def log_ratio_to_baseline(rate: Column) -> Column:
        return when(rate.isNull(), 0.0).otherwise(
            log1p(horizon * greatest(rate, lit(0))) - col("steady")
        )

    return (
        gains.withColumn("origin", explode(lit(origins)))
        .filter(age.between(-horizon, _BASELINE_DAYS))
        .groupBy("repo_id", "origin")
        .agg(
            F.max(when(age == 0, col("stars"))).alias("stars_at_cutoff"),
            F.max(when(age == -horizon, col("stars").cast("bigint"))).alias(
                "stars_at_end"
            ),
            sort_array(collect_list(rate_within(_BASELINE_DAYS))).alias("rates"),
            array(*(avg(rate_within(days)) for days in _RECENT_DAYS)).alias("recent"),
        )
        .filter("stars_at_cutoff IS NOT NULL")
        .withColumn(
            "usual",
            expr(
                "filter(rates, rate -> rate BETWEEN 0 AND 3 + 3 * rates[size(rates) div 2])"
            ),
        )
        .withColumn(
            "daily",
            expr(
                "aggregate(usual, 0D, (total, rate) -> total + rate) / greatest(size(usual), 1)"
            ),
        )
        .withColumn("steady", log1p(horizon * col("daily")))
        .withColumn("features", transform("recent", log_ratio_to_baseline))
        .withColumn(
            "actual_gain",
            expr(
                "if(stars_at_end < stars_at_cutoff, 0, stars_at_end - stars_at_cutoff)"
            ),
        )
        .select(
            "repo_id", "origin", "stars_at_cutoff", "steady", "features", "actual_gain"
        )
    )


def forecast_star_gain(snapshots: DataFrame, cutoff: date) -> DataFrame:
    """Forecast each repository's star gain in the two weeks after ``cutoff``, alongside the actual gain if known.

    The forecast is the repository's baseline gain, corrected by a ridge regression on its recent growth. The model is
    trained on the two weeks ending at the cutoff, which prevents leakage from later rows.
    """
    train_origin = cutoff - STAR_HORIZON
    is_train = (col("origin") == train_origin) & isnotnull("actual_gain")
    features_df = _build_growth_features(daily_gains(snapshots), [train_origin, cutoff])
    feature_cols = [get("features", index) for index in range(len(_RECENT_DAYS))]
    column_pairs = product(
        feature_cols, [*feature_cols, log1p("actual_gain") - col("steady")]
    )
    moments = {
        f"moment{index}": F.sum(when(is_train, x * y))
        for index, (x, y) in enumerate(column_pairs)
    }
    features_df, stats = checkpoint_and_measure(features_df, **moments)
    moment_matrix = np.reshape(
        [stats[name] or 0.0 for name in moments], (len(feature_cols), -1)
    )
    weights = np.linalg.solve(
        moment_matrix[:, :-1] + _REGULARISATION_PENALTY * np.eye(len(feature_cols)),
        moment_matrix[:, -1],
    ).tolist()
    log_gain = sum(
        (weight * feature for weight, feature in zip(weights, feature_cols)),
        col("steady"),
    )
    predicted = greatest(expm1(log_gain), lit(0.0)).alias("predicted_gain")
    return features_df.filter(col("origin") == cutoff).select(
        "repo_id", "stars_at_cutoff", predicted, "actual_gain"
    )


def _build_release_features(releases: DataFrame, cutoff: datetime) -> DataFrame:
    """Compute each repository's pre-cutoff release ``features`` and whether it ``released`` within the horizon.

    All features are simple aggregates, so map-side partial aggregation handles repositories with millions of releases.
    """
    age, count, days_since_last, days_since_first = (
        col(name) for name in ("age", "releases", "quiet_days", "active_days")
    )
    recent_counts = {
        f"within_{days}": count_if((age > 0) & (age <= days))
        for days in _RELEASE_COUNT_DAYS
    }
    mean_gap = when(
        count > 1, (days_since_first - days_since_last) / (count - 1)
    ).otherwise(days_since_last)
    feature_cols = [
        count,
        days_since_last,
        days_since_first,
        *recent_counts,
        mean_gap,
        days_since_last / (1 + mean_gap),
    ]
    return (
        releases.withColumn(
            "age",
            micros_between(col("published_at"), time_literal(cutoff)) / MICROS_PER_DAY,
        )
        .groupBy("repo_id")
        .agg(
            bool_or((age <= 0) & (age > -RELEASE_HORIZON.days)).alias("released"),
            count_if(age > 0).alias("releases"),
            F.min(when(age > 0, age)).alias("quiet_days"),
            F.max(age).alias("active_days"),
            *(value.alias(name) for name, value in recent_counts.items()),
        )
        .filter(count > 0)
        .select(
            "repo_id", "released", array(*map(log1p, feature_cols)).alias("features")
        )
    )


def predict_next_release(releases: DataFrame, cutoff: datetime) -> DataFrame:
    """Return each held-out repository's ``probability`` of a release within 90 days of ``cutoff``, and the outcome.

    A logistic regression is trained on the release recency, frequency and cadence of the other repositories. If the
    training set has only one class, that class is predicted; if it is empty, the probability is 0.5.
    """
    label = when(~is_held_out("repo_id"), col("released").cast("double"))
    features_df, stats = checkpoint_and_measure(
        _build_release_features(releases, cutoff), rate=avg(label)
    )
    if stats["rate"] in (None, 0, 1):
        probability = lit(0.5 if stats["rate"] is None else stats["rate"])
    else:
        train_df = features_df.withColumn("label", label).filter("label IS NOT NULL")
        probability = 1 / (
            1
            + exp(
                -_fit_linear_predictor(
                    LogisticRegression(regParam=0.01, tol=1e-4), train_df
                )
            )
        )
    return features_df.filter(is_held_out("repo_id")).select(
        "repo_id", "released", probability.alias("probability")
    )
