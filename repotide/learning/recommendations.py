"""Recommend repositories to users with random walks from the repositories they already contribute to.

A walk goes from one of a user's repositories to another contributor, then to another of that contributor's
repositories. A repository's score is the probability that the walk ends there, summed exactly over all paths rather
than sampled. Paths through a *hub* (a high-degree repository or user) are computed once for all users who reach the
same set of hubs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    least,
    lit,
    sequence,
    sha2,
    sort_array,
    struct,
    to_json,
)

from repotide.operators.joins import salt_hot_keys, skew_join
from repotide.operators.lineage import checkpoint, checkpoint_and_count
from repotide.operators.ordering import descending_key, top_per_group, with_ranks

RECOMMENDATIONS = 10
ACTIVE_REPOS = 3

# Degree above which a repository or user is treated as a hub. Does not affect scores.
HUB_SIZE = 256

# Each user's candidate ranks are distributed across tasks in chunks of this size.
_STRETCH = 1_000


def _random_walk_probabilities(
    members: DataFrame, user_repos: DataFrame, count: int
) -> DataFrame:
    """Compute the walk probability of each candidate ``repo_id`` for every ``login`` in ``user_repos``."""
    user_degrees = (
        members.groupBy("login").agg(F.count("*").alias("repos")).filter("repos > 1")
    )
    links = skew_join(members, user_degrees, ["login"], at_most=count)
    repo_degrees = links.groupBy("repo_id").agg(F.count("*").alias("people"))
    links = checkpoint(
        skew_join(links, repo_degrees, ["repo_id"], at_most=count, like=members)
    )
    transitions = links.filter("people > 1").selectExpr(
        "repo_id AS start",
        "login",
        "people",
        "repos",
        "1 / (people - 1) / (repos - 1) AS chance",
    )
    starts = links.join(user_repos, ["login", "repo_id"], "left_semi")
    starts = starts.selectExpr("login AS walker", "repo_id AS start", "people")

    is_hub_repo = col("people") > HUB_SIZE
    is_hub_user = col("repos") > HUB_SIZE
    total = F.sum("chance").alias("chance")
    peers = (
        starts.filter(~is_hub_repo)
        .join(transitions.filter(~is_hub_repo), "start")
        .filter("walker != login")
    )
    peers = checkpoint(peers.groupBy("walker", "login", "repos").agg(total))
    probs = (
        peers.filter(~is_hub_user)
        .join(links.filter(~is_hub_user), "login")
        .groupBy("walker", "repo_id")
        .agg(total)
    )
    hub_peers = peers.filter(is_hub_user).drop("repos")
    hubs = starts.filter(is_hub_repo).unionByName(hub_peers, allowMissingColumns=True)
    hubs = hubs.groupBy("walker").agg(
        sort_array(collect_list(struct("start", "login"))).alias("hubs")
    )
    hub_sets, num_walkers = checkpoint_and_count(
        hubs.withColumn("circle", sha2(to_json("hubs"), 256))
    )
    if num_walkers:
        ranked = _candidates_via_hubs(
            hub_sets,
            transitions.filter(is_hub_repo),
            links.select("login", "repo_id"),
            count,
        )
        probs = _with_hub_paths(
            checkpoint(probs),
            hub_sets.drop("hubs"),
            ranked,
            hub_peers,
            user_repos,
            count,
        )
    probs = probs.groupBy(col("walker").alias("login"), "repo_id").agg(total)
    # Round to single precision so that equal sums tie regardless of summation order.
    score = "double(float(chance / repos)) AS score"
    return skew_join(
        checkpoint(probs), user_degrees, ["login"], at_most=count
    ).selectExpr("login", "repo_id", score)


def _candidates_via_hubs(
    hub_sets: DataFrame, transitions: DataFrame, links: DataFrame, count: int
) -> DataFrame:
    """Rank the repositories reachable from each distinct set of hubs (``circle``).

    ``chance`` is the probability contributed by hub repositories, and ``logins`` lists the hub users that lead to the
    candidate. Candidates reached through the same hub users have the same rank (``place``) for every user who shares
    the hub set.
    """

    def salted_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
        return salt_hot_keys(df, [key], at_most=count).spread().join(other)

    hubs = hub_sets.select("circle", "hubs").distinct().select("circle", inline("hubs"))
    probs = (
        salted_join(links, transitions, "login")
        .groupBy("start", "repo_id")
        .agg(F.sum("chance").alias("chance"))
    )
    via_hub_repos = salted_join(checkpoint(probs), hubs.drop("login"), "start")
    candidates = (
        via_hub_repos.unionByName(
            salted_join(links, hubs.drop("start"), "login"), allowMissingColumns=True
        )
        .groupBy("circle", "repo_id")
        .agg(
            expr("coalesce(sum(chance), 0) AS chance"),
            sort_array(collect_list("login")).alias("logins"),
        )
        .withColumn("through", to_json("logins"))
    )
    order = {"place": [descending_key("chance").cast("float"), "repo_id"]}
    return checkpoint(
        with_ranks(candidates, order, within=["circle", "through"]).drop("through")
    )


def _with_hub_paths(
    probs: DataFrame,
    hub_sets: DataFrame,
    ranked: DataFrame,
    hub_peers: DataFrame,
    user_repos: DataFrame,
    count: int,
) -> DataFrame:
    """Add hub path probabilities for the repositories already in ``probs`` and the top candidates in ``ranked``.

    Any other repository can be pruned, because a full list of recommendations scores at least as high.
    """
    ranks = _candidate_positions(user_repos).withColumnRenamed("login", "walker")
    ranks = skew_join(
        ranks,
        hub_sets,
        ["walker"],
        at_most=count,
        like=user_repos.selectExpr("login AS walker"),
    )
    top = skew_join(ranks, ranked, ["circle", "place"], at_most=count)
    existing = skew_join(probs.drop("chance"), hub_sets, ["walker"], at_most=count)
    existing = skew_join(existing, ranked, ["circle", "repo_id"], at_most=count)
    candidates = checkpoint(
        top.unionByName(existing)
        .select("walker", "repo_id", "chance", "logins")
        .distinct()
    )
    via_hub_users = candidates.select(
        "walker", "repo_id", explode("logins").alias("login")
    )
    via_hub_users = skew_join(
        via_hub_users, hub_peers, ["walker", "login"], at_most=count
    )
    return probs.unionByName(candidates.drop("logins")).unionByName(
        via_hub_users.drop("login")
    )


def recommend(members: DataFrame, count: int, people: DataFrame) -> DataFrame:
    """Recommend to each user in ``people`` ten repositories that they do not contribute to yet.

    ``members`` must be checkpointed and have ``count`` rows. If a user's walks reach fewer than ten repositories, or
    the user has only one, the list is padded with the most popular repositories, which get negative scores.
    """
    user_repos, num_rows = checkpoint_and_count(
        skew_join(members, people, ["login"], "left_semi", at_most=count)
    )
    similar = _random_walk_probabilities(members, user_repos, count).join(
        user_repos, ["login", "repo_id"], "left_anti"
    )
    by_score = [desc("score"), "repo_id"]
    similar = checkpoint(top_per_group(similar, ["login"], by_score, RECOMMENDATIONS))
    users_with_full_list = similar.filter(col("position") == RECOMMENDATIONS).select(
        "login"
    )
    needs_fallback = skew_join(
        user_repos, users_with_full_list, ["login"], "left_anti", at_most=num_rows
    )
    candidates = similar.drop("position").unionByName(
        _popular_fallback_repos(members, needs_fallback, num_rows)
    )
    deduplicated = candidates.groupBy("login", "repo_id").agg(
        F.max("score").alias("score")
    )
    return top_per_group(deduplicated, ["login"], by_score, RECOMMENDATIONS)


def _candidate_positions(user_repos: DataFrame) -> DataFrame:
    """Generate enough ranks (``place``) per ``login`` to fill a list after excluding the user's own repositories."""
    start = col("start")
    max_rank = col("count") + RECOMMENDATIONS
    return (
        user_repos.groupBy("login")
        .count()
        .withColumn("start", explode(sequence(lit(1), max_rank, lit(_STRETCH))))
        .repartition("login", "start")
        .select(
            "login",
            explode(sequence(start, least(start + _STRETCH - 1, max_rank))).alias(
                "place"
            ),
        )
    )


def _popular_fallback_repos(
    members: DataFrame, user_repos: DataFrame, at_most: int
) -> DataFrame:
    """Return the most popular repositories for each user in ``user_repos``, excluding their own."""
    popularity = with_ranks(
        members.groupBy("repo_id").count(),
        {"place": [descending_key("count"), "repo_id"]},
    )
    return (
        skew_join(
            _candidate_positions(user_repos), popularity, ["place"], at_most=at_most
        )
        .selectExpr("login", "repo_id", "-1 / count AS score")
        .join(user_repos, ["login", "repo_id"], "left_anti")
    )


def recommend_and_evaluate(members: DataFrame) -> DataFrame:
    """Hold out one repository per active user, recommend from the rest, and flag the held-out one in the results."""
    members = checkpoint(members.distinct())
    user_stats = members.groupBy("login").agg(
        F.count("*").alias("repos"), F.max("repo_id").alias("repo_id")
    )
    held_out = checkpoint(
        user_stats.filter(col("repos") >= ACTIVE_REPOS).select("login", "repo_id")
    )
    training, count = checkpoint_and_count(
        members.join(held_out, ["login", "repo_id"], "left_anti")
    )
    return (
        recommend(training, count, held_out.select("login"))
        .join(held_out.selectExpr("login", "repo_id AS hidden_id"), "login")
        .selectExpr(
            "login", "position", "repo_id", "score", "repo_id = hidden_id AS is_hidden"
        )
    )
