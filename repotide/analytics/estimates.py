"""Approximate metrics from fixed-size sketches, for tables where exact results are too slow to refresh often."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    call_function,
    col,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    xxhash64,
)

from repotide.domain import CATEGORIES, MOMENTUM_WEIGHTS
from repotide.functions.constants import constant
from repotide.functions.scores import push_recency, weighted_sum
from repotide.functions.topics import category_code, category_name, topic_set
from repotide.operators.buckets import bucketise
from repotide.operators.joins import skew_join
from repotide.operators.lineage import checkpoint, checkpoint_and_count
from repotide.plans.scoring import RANKED_TERMS

# Maximum rank error of a quantile sketch, as a fraction of the row count.
_RANK_ERROR = 0.0005
_QUANTILES = 1_000

# 2^14 HyperLogLog registers take 16 KB and give distinct counts a standard error of 0.8%.
_HLL_PRECISION = 14

STAR_PERCENTILES = (50, 90, 99)

# Minimum share of all occurrences for a topic to be frequent. At this sketch size, the error in share is under 0.0003.
MIN_FREQUENT_SHARE = 0.0045
_MAX_TRACKED_TOPICS = 10_000

# Per-task topic sketches are first merged into this many groups, so that no single task has to read them all.
_MERGE_GROUPS = 128


def approx_momentum(repos: DataFrame) -> DataFrame:
    """Estimate momentum from 1,000 quantiles per signal, avoiding the three sorts that exact ranks require.

    A percentile rank is estimated as the fraction of quantiles at or below the value, so ties get the same rank.
    The estimate is within 0.002 of the exact percentile rank.
    """
    signals = {term: col(metric).cast("double") for term, _, metric in RANKED_TERMS}
    signals_df = checkpoint(
        repos.withColumns({**signals, "push": push_recency()}).select(
            "id", *signals, "push"
        )
    )
    probabilities = [(i + 0.5) / _QUANTILES for i in range(_QUANTILES)]
    quantiles = signals_df.approxQuantile(list(signals), probabilities, _RANK_ERROR)
    return (
        bucketise(signals_df, dict(zip(signals, quantiles)))
        .withColumns({term: col(term) / _QUANTILES for term in signals})
        .withColumn("momentum_estimate", weighted_sum(MOMENTUM_WEIGHTS))
    )


def contributor_reach(memberships: DataFrame, repos: DataFrame) -> DataFrame:
    """Estimate the distinct contributors in each category and in the union of each pair of categories.

    Builds one HyperLogLog sketch per category and unions them pairwise. Sketches ignore duplicates, so the
    memberships do not need to be deduplicated first.
    """
    codes, count = checkpoint_and_count(
        repos.select("id", category_code(col("category"))).toDF("repo_id", "code")
    )
    sketches = (
        skew_join(memberships, codes, ["repo_id"], other_at_most=count)
        .groupBy("code")
        .agg(hll_sketch_agg(xxhash64("login"), _HLL_PRECISION).alias("people"))
        .withColumn("category", category_name(col("code")))
    )
    return (
        sketches.withColumn("partner", explode(constant(CATEGORIES, "array<string>")))
        .selectExpr(
            "least(category, partner) AS category_a",
            "greatest(category, partner) AS category_b",
            "people",
        )
        .groupBy("category_a", "category_b")
        .agg(
            F.count("*").alias("sides"),
            hll_sketch_estimate(hll_union_agg("people")).alias("people_estimate"),
        )
        .filter("sides = 2 OR category_a = category_b")
        .drop("sides")
    )


def star_percentiles(repos: DataFrame) -> DataFrame:
    """Estimate the median and upper percentiles of stars per category and overall (``All``)."""
    estimates = percentile_approx(
        "stars", [p / 100 for p in STAR_PERCENTILES], round(1 / _RANK_ERROR)
    )
    return (
        repos.selectExpr("explode(array(category, 'All')) AS category", "stars")
        .groupBy("category")
        .agg(F.count("*").alias("repos"), estimates.alias("stars_estimate"))
        .withColumn("percentile", constant(STAR_PERCENTILES, "array<int>"))
        .select("category", "repos", inline(arrays_zip("percentile", "stars_estimate")))
        .select("category", "percentile", "repos", "stars_estimate")
    )


def frequent_topics(repos: DataFrame) -> DataFrame:
    """Return frequent topics with approximate repository counts, without shuffling the long tail."""
    sketch = call_function(
        "approx_top_k_accumulate", col("topic"), lit(_MAX_TRACKED_TOPICS)
    )
    merged = call_function(
        "approx_top_k_combine", col("sketch"), lit(_MAX_TRACKED_TOPICS)
    )
    top_k = call_function(
        "approx_top_k_estimate", col("sketch"), lit(int(1 / MIN_FREQUENT_SHARE) + 1)
    )
    return (
        repos.select(
            explode(topic_set()).alias("topic"),
            (spark_partition_id() % _MERGE_GROUPS).alias("group"),
        )
        .groupBy("group")
        .agg(F.count("*").alias("uses"), sketch.alias("sketch"))
        .groupBy(lit("all"))
        .agg(F.sum("uses").alias("uses"), merged.alias("sketch"))
        .select("uses", inline(top_k).alias("topic", "repos_estimate"))
        .filter(col("repos_estimate") >= MIN_FREQUENT_SHARE * col("uses"))
        .drop("uses")
    )
