"""Row-level metric and score expressions that reference cleaned repository columns by name."""

from __future__ import annotations

import operator
from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, least, lit, lower, rint, when

from repotide.domain import NEVER_PUSHED_DAYS, PUSH_HORIZON_DAYS, RECENT_RELEASE_DAYS
from repotide.functions.times import whole_days_since


def clamp(value: Column | str, low: float, high: float) -> Column:
    """Clamp the value to the range ``[low, high]``."""
    return least(greatest(value, lit(low)), lit(high))


def language_key() -> Column:
    """Return the lowercased language as a grouping key, or ``unknown`` if it is null."""
    return coalesce(lower("language"), lit("unknown"))


def age_days(as_of: datetime) -> Column:
    """Return the days since creation, with a minimum of 1 to avoid division by zero."""
    return greatest(whole_days_since("created_at", as_of), lit(1))


def days_since_push(as_of: datetime) -> Column:
    """Return the days since the last push, or ``NEVER_PUSHED_DAYS`` if there has been none."""
    return coalesce(whole_days_since("pushed_at", as_of), lit(NEVER_PUSHED_DAYS))


def fork_to_star_ratio() -> Column:
    """Return forks per star, or 0 if there are no stars."""
    stars = col("stars")
    return when(stars > 0, col("forks") / stars).otherwise(0.0)


def push_recency() -> Column:
    """Return 1 for a push today, decaying linearly to 0 at ``PUSH_HORIZON_DAYS``."""
    return 1 - clamp("days_since_push", 0, PUSH_HORIZON_DAYS) / PUSH_HORIZON_DAYS


def recent_release() -> Column:
    """Return 1 if the latest release is recent or dated in the future, otherwise 0."""
    return when(col("days_since_release") < RECENT_RELEASE_DAYS, 1.0).otherwise(0.0)


def issue_health() -> Column:
    """Return 1 minus open issues per star, clamped to [0, 1], or a neutral 0.5 if there are no stars."""
    stars = col("stars")
    return when(stars > 0, 1 - clamp(col("open_issues") / stars, 0.0, 1.0)).otherwise(
        0.5
    )


def weighted_sum(weights: Mapping[str, float]) -> Column:
    """Sum ``weight * column`` from left to right in double precision."""
    return reduce(
        operator.add,
        (col(column) * float(weight) for column, weight in weights.items()),
    )


def score(weights: Mapping[str, float]) -> Column:
    """Return the weighted sum of the component columns, rounded half to even to four decimal places."""
    return rint(weighted_sum(weights) * 10_000) / 10_000
