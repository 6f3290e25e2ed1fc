"""Exact top-k repository similarity by shared contributors, without a full self-join on high-degree contributors.

Among repositories that share the same contributors with a given one, the smallest (by contributor count) have the
highest Jaccard similarity. The higher a contributor's degree, the more this property is used to prune candidates:

* Most contributors have a low degree, so their repository pairs are enumerated and counted directly. This fully
  resolves every repository that has only low-degree contributors.
* The rest are *hubs*. Repositories with the same hubs form an equivalence *class*, and only the smallest in each class
  are candidates. A cheap first pass gives each repository a lower bound (``floor``) on its k-th best similarity. A
  prefix filter on its rarest hubs then finds better matches, keeping a running top k so these pairs are never stored.
* The few highest-degree hubs are *top hubs* (``giants``) and are never probed. Each is one bit in a bitmask, and each
  combination of bits yields only its smallest repositories as candidates.

A candidate pair may undercount its overlap, but only if it is also counted exactly elsewhere or cannot reach the top k.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_or,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    expr,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    when,
    xxhash64,
)

from repotide.operators.joins import salt_hot_keys, skew_join
from repotide.operators.lineage import checkpoint, checkpoint_and_measure
from repotide.operators.ordering import top_per_group

MAX_RELATED_REPOS = 5
MIN_SHARED = 2

# Tuning parameters that do not affect the result: the degree above which a contributor is a hub, the number of top
# hubs, and the maximum number of remaining hubs per repository to collect into an array.
HUB_DEGREE = 32
TOP_HUBS = 10
LISTED_HUBS = 256

# Salting threshold for a hub's probe rows, since each probe fans out to many candidates in the join.
_PROBES_PER_TASK = 1_000

_PAIR_COLUMNS = ("repo_id", "size", "other_repo_id", "other_size")
_SMALLEST_FIRST = ("other_size", "other_repo_id")
_SHARED_TOP_HUBS = "coalesce(bit_count(giants & other_giants), 0)"
_MAY_SHARE_LESSER_HUBS = "(has_lesser_hubs AND other_has_lesser_hubs) IS TRUE"


def related_repos(
    memberships: DataFrame,
    count: int,
    top_k: int = MAX_RELATED_REPOS,
    min_shared: int = MIN_SHARED,
    *,
    hub_degree: int = HUB_DEGREE,
    giants: int = TOP_HUBS,
    listed_hubs: int = LISTED_HUBS,
) -> DataFrame:
    """Return each repository's ``top_k`` matches by Jaccard ``similarity`` of contributors.

    Matches must share at least ``min_shared`` contributors. ``memberships`` must contain ``count`` distinct rows. It is
    read several times, so checkpoint it first.
    """
    sizes = (
        memberships.groupBy("repo_id")
        .agg(F.count("*").alias("size"))
        .filter(col("size") >= min_shared)
    )
    edges = salt_hot_keys(
        memberships.filter("login IS NOT NULL"), ["login"], at_most=count
    ).with_key_count("degree")
    is_hub = col("degree") > hub_degree
    edges, metrics = checkpoint_and_measure(
        edges.filter("degree > 1"), hub_links=count_if(is_hub)
    )

    non_hub_edges = edges.filter(~is_hub).drop("degree")
    if metrics["hub_links"]:
        search = _HubSearch(
            _with_top_hub_bit(edges.filter(is_hub), giants),
            sizes,
            count,
            top_k,
            min_shared,
            listed_hubs,
        )
        top_pairs = search.best_partners(non_hub_edges)
    else:
        edges_with_size = skew_join(
            non_hub_edges, sizes, ["repo_id"], at_most=count, other_at_most=count
        )
        top_pairs = _top_pairs(_count_non_hub_pairs(edges_with_size), top_k, min_shared)
    return top_pairs.selectExpr(
        "repo_id",
        "position",
        "other_repo_id AS related_id",
        "shared AS shared_people",
        "similarity",
    )


def _top_pairs(pairs: DataFrame, top_k: int, min_shared: int) -> DataFrame:
    """Return the ``top_k`` pairs per repository, with ``similarity`` and ``position``. Input pairs must be unique."""
    scored = pairs.filter(col("shared") >= min_shared).select(
        *_PAIR_COLUMNS, "shared", _similarity().alias("similarity")
    )
    return top_per_group(
        scored,
        ["repo_id"],
        [desc("similarity"), desc("shared"), "other_repo_id"],
        top_k,
    )


def _similarity() -> Column:
    return expr("shared / (size + other_size - shared)")


def _in_both_directions(pairs: DataFrame, cols: list[str]) -> DataFrame:
    other_cols = [f"other_{name}" for name in cols]
    swapped = struct(
        *(
            col(source).alias(name)
            for source, name in zip(other_cols + cols, cols + other_cols)
        )
    )
    return pairs.select(inline(array(struct(*cols, *other_cols), swapped)), "shared")


def _with_other_prefix(df: DataFrame, *exclude: str) -> DataFrame:
    return df.withColumnsRenamed(
        {name: f"other_{name}" for name in df.columns if name not in exclude}
    )


def _count_non_hub_pairs(edges: DataFrame) -> DataFrame:
    """Count the ``shared`` non-hub contributors for each pair of repositories.

    Each pair is counted once and returned in both directions, with the second repository's columns as ``other_<name>``.
    """
    cols = [name for name in edges.columns if name != "login"]
    other_cols = [f"other_{name}" for name in cols]
    pair_counts = (
        edges.groupBy("login")
        .agg(collect_list(struct(*cols)).alias("repos"))
        .select("repos", inline("repos"))
        .select(*cols, inline("repos").alias(*other_cols))
        .filter("repo_id < other_repo_id")
        .groupBy(*cols, *other_cols)
        .agg(F.count("*").alias("shared"))
    )
    return _in_both_directions(pair_counts, cols)


def _with_top_hub_bit(hub_links: DataFrame, giants: int) -> DataFrame:
    """Add a ``bit`` column with the bitmask flag of each edge's hub, or 0 if it is not a top hub."""
    top_hubs = (
        hub_links.select("login", "degree")
        .distinct()
        .orderBy(desc("degree"), "login")
        .take(giants)
    )
    bits = (
        when(col("login") == hub.login, 1 << index)
        for index, hub in enumerate(top_hubs)
    )
    return hub_links.withColumn("bit", coalesce(*bits, lit(0)))


class _HubSearch:
    """Top-k similarity search over hub edges. A *lesser* hub is any hub that is not a top hub.

    ``teams`` holds every repository in ``sizes``, with null ``giants`` if it has no hubs. ``repos`` holds only those
    with at least one hub.
    """

    def __init__(
        self,
        hub_links: DataFrame,
        sizes: DataFrame,
        at_most: int,
        top_k: int,
        min_shared: int,
        listed_hubs: int,
    ):
        self.at_most = at_most
        self.partners = top_k
        self.min_shared = min_shared
        # Identify each class by a 128-bit hash of its hubs to avoid collecting them into an array.
        fingerprint = struct(
            *(bit_xor(xxhash64(lit(seed), "login")) for seed in ("high", "low"))
        )
        lesser_hub_count = count_if(col("bit") == 0)
        hub_stats = hub_links.groupBy("repo_id").agg(
            fingerprint.alias("class"),
            bit_or("bit").alias("giants"),
            (lesser_hub_count > 0).alias("has_lesser_hubs"),
            (lesser_hub_count > listed_hubs).alias("is_crowded"),
        )
        self.teams = checkpoint(sizes.join(hub_stats, "repo_id", "left"))
        repos = self.teams.filter("giants IS NOT NULL").drop("has_lesser_hubs")
        candidates = self._smallest(
            _with_other_prefix(repos), "other_class"
        ).selectExpr("other_repo_id", "true")
        self.repos = checkpoint(
            repos.join(
                candidates.toDF("repo_id", "is_offered"), "repo_id", "left"
            ).drop("class")
        )
        lesser_hub_edges = hub_links.filter("bit = 0").select(
            "repo_id", "login", "degree"
        )
        self.links = checkpoint(self._join(lesser_hub_edges, self.repos, "repo_id"))

    def best_partners(self, non_hub_edges: DataFrame) -> DataFrame:
        """Return the equivalent of :func:`_top_pairs` over all pairs, combining hub and non-hub edges."""
        hubs_by_degree = sort_array(collect_list(struct("degree", "login")))[
            "login"
        ].alias("hubs")
        cols = ["repo_id", "size", "giants", "is_offered"]
        hub_lists = checkpoint(
            self.links.filter("NOT is_crowded").groupBy(cols).agg(hubs_by_degree)
        )
        hub_index = _with_other_prefix(hub_lists.filter("is_offered")).withColumn(
            "login", explode("other_hubs")
        )

        rarest_hub_probes = hub_lists.withColumn("login", get("hubs", 0))
        seed_pairs = self._compared(
            self._join(rarest_hub_probes, self._smallest(hub_index, "login"), "login")
        )
        non_hub_pairs = self._contenders(non_hub_edges)
        initial = checkpoint(
            self._merged(
                self._in_full(non_hub_pairs),
                self._by_giants(),
                self._with_crowded(),
                seed_pairs,
            )
        )
        refined = self._merged(
            initial,
            _top_pairs(
                self._above_floor(hub_lists, hub_index, initial),
                self.partners,
                self.min_shared,
            ),
        )
        without_hubs = _in_both_directions(
            non_hub_pairs, ["repo_id", "size", "giants"]
        ).filter("giants IS NULL")
        return refined.union(_top_pairs(without_hubs, self.partners, self.min_shared))

    def _join(self, left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        return skew_join(left, right, [key], at_most=self.at_most)

    def _smallest(self, df: DataFrame, group_key: str) -> DataFrame:
        # Keep one extra candidate, since a repository may match itself.
        return top_per_group(df, [group_key], _SMALLEST_FIRST, self.partners + 1).drop(
            "position"
        )

    def _merged(self, *candidate_dfs: DataFrame) -> DataFrame:
        pairs = reduce(
            DataFrame.union,
            (df.select(*_PAIR_COLUMNS, "shared") for df in candidate_dfs),
        )
        pairs = pairs.filter(
            f"repo_id != other_repo_id AND shared >= {self.min_shared}"
        )
        return _top_pairs(
            pairs.groupBy(*_PAIR_COLUMNS).agg(F.max("shared").alias("shared")),
            self.partners,
            self.min_shared,
        )

    @staticmethod
    def _compared(pairs: DataFrame) -> DataFrame:
        with_common_hubs = pairs.withColumn(
            "common", array_intersect("hubs", "other_hubs")
        )
        return with_common_hubs.withColumn(
            "shared", expr(f"size(common) + {_SHARED_TOP_HUBS}")
        )

    def _above_floor(
        self, hub_lists: DataFrame, hub_index: DataFrame, initial: DataFrame
    ) -> DataFrame:
        """Find pairs that share a hub in ``hub_lists`` and meet the similarity lower bound.

        Each pair is emitted only for its rarest shared hub to avoid duplicates.
        """
        lower_bounds = initial.filter(col("position") == self.partners).selectExpr(
            "repo_id", "similarity AS floor"
        )
        probes = (
            hub_lists.join(lower_bounds, "repo_id", "left")
            .fillna(0.0, ["floor"])
            .select("*", posexplode("hubs").alias("rarer", "login"))
            .withColumn("at_best", expr("size(hubs) - rarer + bit_count(giants)"))
            .filter(f"at_best >= {self.min_shared} AND at_best / size >= floor")
        )
        joined = (
            salt_hot_keys(probes, ["login"], hot_above=_PROBES_PER_TASK)
            .spread()
            .join(hub_index)
        )
        pruned = joined.filter(
            "least(at_best, other_size) / (size + other_size - least(at_best, other_size)) >= floor"
        )
        pair_counts = self._compared(pruned.filter("repo_id != other_repo_id"))
        return pair_counts.filter(
            (_similarity() >= col("floor")) & (get("common", 0) == col("login"))
        )

    def _contenders(self, non_hub_edges: DataFrame) -> DataFrame:
        """Return non-hub pairs that can reach ``min_shared``, smaller repository first. ``shared`` includes top hubs."""
        edges = self._join(
            non_hub_edges,
            self.teams.select("repo_id", "size", "giants", "has_lesser_hubs"),
            "repo_id",
        )
        pairs = _count_non_hub_pairs(edges).filter(
            "(size, repo_id) < (other_size, other_repo_id)"
        )
        pairs = pairs.withColumn("shared", expr(f"shared + {_SHARED_TOP_HUBS}"))
        return checkpoint(
            pairs.filter(f"shared >= {self.min_shared} OR {_MAY_SHARE_LESSER_HUBS}")
        )

    def _in_full(self, pairs: DataFrame) -> DataFrame:
        """Add shared lesser hubs to each pair's count and return the pairs of repositories that have hubs.

        If both repositories have lesser hubs, the smaller repository's hubs are looked up in the larger one.
        """
        partial = pairs.filter(_MAY_SHARE_LESSER_HUBS)
        complete = pairs.filter(f"NOT {_MAY_SHARE_LESSER_HUBS}")
        keys = ["repo_id", "other_repo_id"]
        hubs = self.links.select("repo_id", "login")
        common = self._join(partial.select(keys), hubs, "repo_id").join(
            _with_other_prefix(hubs, "login"), [keys[1], "login"]
        )
        pair_counts = partial.join(common.groupBy(keys).count(), keys, "left")
        pair_counts = pair_counts.withColumn(
            "shared", expr("shared + coalesce(count, 0)")
        ).drop("count")
        candidates = _in_both_directions(
            complete.unionByName(pair_counts), ["repo_id", "size", "giants"]
        )
        return candidates.filter("giants IS NOT NULL")

    def _with_crowded(self) -> DataFrame:
        """Count shared hubs with an edge join for the few repositories with too many hubs to collect into an array."""
        cols = ["repo_id", "size", "giants"]
        overflow_edges = _with_other_prefix(
            self.links.filter("is_crowded").select("login", *cols), "login"
        )
        counts = (
            self._join(self.links, overflow_edges, "login")
            .groupBy(*cols, *overflow_edges.columns[1:])
            .count()
        )
        return _in_both_directions(
            counts.withColumn("shared", expr(f"count + {_SHARED_TOP_HUBS}")), cols
        )

    def _by_giants(self) -> DataFrame:
        """Return the smallest candidates for each repository and number of ``shared`` top hubs."""

        def explode_submasks(df: DataFrame, mask_col: str) -> DataFrame:
            exploded = df.selectExpr("*", f"explode(sequence(0, {mask_col})) AS bits")
            return exploded.filter(f"bits > 0 AND bits & {mask_col} = bits")

        repos = self.repos.select("repo_id", "size", "giants")
        by_mask = self._smallest(_with_other_prefix(repos), "other_giants")
        by_submask = self._smallest(explode_submasks(by_mask, "other_giants"), "bits")
        candidates = explode_submasks(repos.select("giants").distinct(), "giants").join(
            by_submask, "bits"
        )
        candidates = candidates.selectExpr(
            f"struct(giants, {_SHARED_TOP_HUBS} AS shared) AS terms", *_SMALLEST_FIRST
        ).distinct()
        return self._join(
            repos,
            self._smallest(candidates, "terms").select("terms.*", *_SMALLEST_FIRST),
            "giants",
        )
