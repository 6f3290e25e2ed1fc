"""Tests that models beat their baselines on held-out rows, avoid data leakage and handle small datasets."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import permutations
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, expr

from repotide.learning import (
    forecasts,
    profiles,
    queries,
    recommendations,
    text,
    themes,
)
from repotide.plans import cleaning
from repotide.plans.sql import (
    CATEGORIZED_REPOS,
    CURRENT_RELEASES,
    MEMBERSHIPS,
    SCORED_REPOS,
)
from repotide.schemas import (
    PACKAGE_DOWNLOADS,
    RAW_RELEASES,
    RAW_REPOS,
    REPO_SNAPSHOTS,
    REPOS,
)
from repotide.sources.inputs import Inputs
from tests.compare import assert_same_rows, by, column, collect_records, run_sql
from tests.rows import (
    ago,
    make_repo_fetch,
    frame,
    append_rows,
    make_release,
    make_daily_snapshots,
)


@pytest.fixture(params=["sf0.01", "sf0.1", "odd", "empty"])
def source(request, datasets):
    return datasets[request.param]


def test_text_classifier_beats_majority_class_baseline(source):
    labels = by(
        run_sql(f"SELECT id, category FROM ({CATEGORIZED_REPOS})", source[1]),
        "id",
        "category",
    )
    train_counts = Counter(
        category
        for repo_id, category in labels.items()
        if repo_id % 5 and category != "Other AI"
    )
    predictions = by(queries.learn_category_from_text(*source), "id")
    assert predictions.keys() == {
        repo_id
        for repo_id, category in labels.items()
        if repo_id % 5 == 0 or category == "Other AI"
    }
    assert all(
        row["predicted_category"] in train_counts and 0 <= row["confidence"] <= 1
        for row in predictions.values()
    )
    held_out = [row for row in predictions.values() if row["role"] == "held_out"]
    if len(held_out) >= 150:
        accuracy = np.mean(
            [row["predicted_category"] == labels[row["id"]] for row in held_out]
        )
        baseline = np.mean(
            [
                labels[row["id"]] == max(train_counts, key=train_counts.get)
                for row in held_out
            ]
        )
        assert accuracy - baseline >= (0.35 if len(held_out) >= 1_000 else 0.1)


def test_held_out_labels_do_not_leak_into_predictions(datasets):
    repos = cleaning.categorised_repos(Inputs(*datasets["sf0.001"]).raw_repos)
    relabelled = repos.withColumn("category", expr("if(id % 5 = 0, 'NLP', category)"))
    assert_same_rows(
        *(
            text.categories_from_text(df).drop("role", "known_category")
            for df in (repos, relabelled)
        )
    )


def test_tokenizer_strips_markup_and_keeps_text_between_angle_brackets(spark):
    readme = 'Latency < 5 ms\n> quote <b and c> <img src="x.png" width=3 /> </p> ![plot](out/y.png "a title")'
    [tokens] = column(
        frame(spark, RAW_REPOS, [make_repo_fetch(1, readme_content=readme)]).select(
            text.words()
        ),
        "words",
    )
    assert tokens == ["latency", "5", "ms", "quote", "b", "and", "c", "plot"]


def test_rare_token_is_retained_in_large_vocabulary(spark):
    common_readmes = [
        " ".join(f"w{block}x{word}" for word in range(3_000)) for block in range(90)
    ]
    rows = [
        (5 * i + 1, "NLP", "", readme) for i, readme in enumerate(common_readmes * 2)
    ]
    rows += [
        (2, "AI Agents", "rarest", ""),
        (5, "NLP", "rarest", ""),
        (10, "NLP", "unseen", ""),
    ]
    repos = spark.createDataFrame(
        rows, "id long, category string, description string, readme_content string"
    )
    confidence = by(text.categories_from_text(repos), "id", "confidence")
    assert confidence[5] < confidence[10] == pytest.approx(180 / 181)


def test_forecast_fits_on_small_training_set(spark):
    exponential_stars = [int(100 * 1.1**day) for day in range(50)]

    def predict_gain(repo_count: int) -> float:
        history = frame(
            spark,
            REPO_SNAPSHOTS,
            [
                row
                for repo_id in range(repo_count)
                for row in make_daily_snapshots(repo_id, exponential_stars)
            ],
        )
        return (
            forecasts.forecast_star_gain(history, ago(1).date()).first().predicted_gain
        )

    assert predict_gain(20) > 1.5 * predict_gain(1)


def test_star_forecast_beats_median_baseline(source):
    outcomes_sql = """
        SELECT repo_id, now.stars,
            CASE WHEN later.stars IS NOT NULL THEN greatest(later.stars::BIGINT - now.stars, 0) END AS gain
        FROM (FROM repo_snapshots WHERE snapshot_date = '2025-06-15' AND stars IS NOT NULL) AS now
        LEFT JOIN (FROM repo_snapshots WHERE snapshot_date = '2025-06-29') AS later USING (repo_id)"""
    predictions = queries.forecast_star_gain(*source).toArrow()
    expected = by(run_sql(outcomes_sql, source[1]), "repo_id", "stars", "gain")
    assert by(predictions, "repo_id", "stars_at_cutoff", "actual_gain") == expected
    assert all(
        0 <= row["predicted_gain"] < math.inf for row in collect_records(predictions)
    )
    labelled = predictions.drop_null()
    if len(labelled) >= 50:
        predicted, actual = (
            np.log1p(labelled[name].to_numpy())
            for name in ("predicted_gain", "actual_gain")
        )
        assert (
            np.abs(predicted - actual).mean()
            <= 0.7 * np.abs(np.median(actual) - actual).mean()
        )


def test_snapshots_after_cutoff_do_not_leak_into_forecast(datasets):
    history = Inputs(*datasets["sf0.1"]).repo_snapshots
    cutoff = date(2025, 6, 15)
    variants = history, history.where(col("snapshot_date") <= cutoff)
    assert_same_rows(
        *(
            forecasts.forecast_star_gain(df, cutoff).drop("actual_gain")
            for df in variants
        )
    )


def test_next_release_model_beats_base_rate(source):
    outcomes_sql = f"""
        SELECT repo_id, bool_or(published_at >= '2025-04-01' AND published_at < '2025-06-30') AS released
        FROM ({CURRENT_RELEASES}) GROUP BY repo_id HAVING min(published_at) < '2025-04-01'"""
    released = by(run_sql(outcomes_sql, source[1]), "repo_id", "released")
    predictions = queries.predict_next_release(*source).toArrow()
    assert by(predictions, "repo_id", "released") == {
        repo_id: value for repo_id, value in released.items() if repo_id % 5 == 0
    }
    probabilities = predictions["probability"].to_numpy()
    labels = predictions["released"].to_numpy()
    assert ((probabilities >= 0) & (probabilities <= 1)).all()
    if len(predictions) >= 50:
        assert (
            np.sign(probabilities[labels, None] - probabilities[~labels]).mean() + 1
        ) / 2 >= 0.8
        base_rate = np.mean(
            [value for repo_id, value in released.items() if repo_id % 5]
        )
        assert ((probabilities - labels) ** 2).mean() < (
            (base_rate - labels) ** 2
        ).mean()


def test_held_out_outcomes_do_not_leak_into_release_probabilities(datasets):
    releases = cleaning.current_releases(Inputs(*datasets["sf0.01"]).raw_releases)
    cutoff = datetime(2025, 4, 1)
    variants = releases, releases.where(
        "repo_id % 5 != 0 OR published_at < '2025-04-01'"
    )
    with_outcomes, without_outcomes = (
        forecasts.predict_next_release(df, cutoff) for df in variants
    )
    assert by(with_outcomes, "repo_id", "probability") == pytest.approx(
        by(without_outcomes, "repo_id", "probability")
    )


@pytest.mark.parametrize("dataset", ["sf0.001", "sf0.1", "odd"])
def test_health_clusters_are_compact(datasets, dataset):
    repos = run_sql(SCORED_REPOS, datasets[dataset][1]).to_pandas().set_index("id")
    assignments = (
        queries.cluster_repo_health(*datasets[dataset])
        .toPandas()
        .set_index("id")
        .loc[repos.index]
    )
    features = np.log1p(
        repos[["stars", "stars_per_day", "contributor_count", "release_count"]].clip(
            lower=0
        )
    )
    features["push"] = repos.days_since_push.clip(0, 365)
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(assignments.profile).mean()
    distances = np.linalg.norm(
        features.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == list(range(6))
    assert np.allclose(
        assignments.distance,
        distances[np.arange(len(assignments)), assignments.profile],
    )
    assert (distances.argmin(axis=1) == assignments.profile).mean() >= 0.95
    assert (assignments.distance**2).sum() <= 0.45 * (features**2).sum().sum()


@pytest.mark.parametrize(
    "size, different", [(0, 0), (1, 1), (40, 1), (120, 3), (240, 6)]
)
def test_low_cardinality_input_gets_one_cluster_per_distinct_point(
    spark, size, different
):
    rows = [
        {"id": repo_id, "stars": min(repo_id, different - 1)} for repo_id in range(size)
    ]
    assignments = collect_records(profiles.health_profiles(frame(spark, REPOS, rows)))
    assert (
        len(assignments) == len(rows)
        and len({row["profile"] for row in assignments}) == different
    )
    assert all(row["distance"] < 1e-9 for row in assignments)


def test_recommendations_are_valid_and_meet_minimum_hit_rate(source):
    repos_by_login = defaultdict(set)
    for row in run_sql(MEMBERSHIPS, source[1]).to_pylist():
        repos_by_login[row["login"]].add(row["repo_id"])
    held_out = {
        login: max(repos) for login, repos in repos_by_login.items() if len(repos) >= 3
    }
    train_repos = {
        login: repos - {held_out.get(login)} for login, repos in repos_by_login.items()
    }
    candidate_repos = set().union(*train_repos.values())
    recs_by_login = defaultdict(list)
    for row in sorted(
        collect_records(queries.recommend_repos(*source)),
        key=lambda row: row["position"],
    ):
        recs_by_login[row["login"]].append(row)
        assert row["position"] == len(recs_by_login[row["login"]])
        assert (
            row["repo_id"] in candidate_repos
            and row["repo_id"] not in train_repos[row["login"]]
        )
        assert row["is_hidden"] == (row["repo_id"] == held_out[row["login"]])
    assert recs_by_login.keys() == held_out.keys()
    for rows in recs_by_login.values():
        scores = [row["score"] for row in rows]
        assert len({row["repo_id"] for row in rows}) == len(
            rows
        ) == 10 and scores == sorted(scores, reverse=True)
    if len(held_out) >= 200:
        assert sum(
            row["is_hidden"] for rows in recs_by_login.values() for row in rows
        ) >= 0.1 * len(held_out)


def compute_walk_probabilities(edges):
    """Return each user's two-step random walk probabilities for repositories they have not contributed to."""
    repos_by_login = defaultdict(set)
    logins_by_repo = defaultdict(set)
    probabilities = defaultdict(Counter)
    for repo_id, login in edges:
        repos_by_login[login].add(repo_id)
    for repo_id, login in edges:
        if len(repos_by_login[login]) > 1:
            logins_by_repo[repo_id].add(login)
    for logins in logins_by_repo.values():
        for login, collaborator in permutations(logins, 2):
            for target_id in repos_by_login[collaborator] - repos_by_login[login]:
                probabilities[login][target_id] += (
                    1
                    / len(repos_by_login[login])
                    / (len(logins) - 1)
                    / (len(repos_by_login[collaborator]) - 1)
                )
    return probabilities


@pytest.mark.parametrize("hub_size", [12, 256])
def test_recommendation_scores_match_top_random_walk_probabilities(
    spark, monkeypatch, hub_size
):
    monkeypatch.setattr(recommendations, "HUB_SIZE", hub_size)
    rng = Random(2)
    scores_by_login = defaultdict(list)
    edges = {
        (repo_id, f"p{user_id}")
        for user_id in range(150)
        for repo_id in rng.sample(range(200), rng.randint(1, 6))
    }
    edges |= {
        (repo_id, f"p{user_id}")
        for repo_id in range(3)
        for user_id in rng.sample(range(150), 60)
    }
    edges |= {
        (repo_id, f"p{user_id}")
        for user_id in range(3)
        for repo_id in rng.sample(range(200), 70)
    }
    memberships = spark.createDataFrame(sorted(edges), "repo_id bigint, login string")
    probabilities = compute_walk_probabilities(edges)
    for row in (
        recommendations.recommend(memberships, len(edges), memberships.select("login"))
        .where("score > 0")
        .collect()
    ):
        assert row.score == pytest.approx(probabilities[row.login][row.repo_id])
        scores_by_login[row.login].append(row.score)
    for login, repo_probabilities in probabilities.items():
        assert sorted(scores_by_login[login]) == pytest.approx(
            sorted(repo_probabilities.values())[-10:]
        )


def test_contributor_to_most_repos_is_recommended_all_remaining_repos(spark):
    edges = [(repo_id, "busy") for repo_id in range(30)] + [
        (repo_id, f"p{repo_id}") for repo_id in (29, 40, 41)
    ]
    actual = recommendations.recommend_and_evaluate(
        spark.createDataFrame(edges, "repo_id bigint, login string")
    )
    assert by(actual, "repo_id", "is_hidden") == {29: True, 40: False, 41: False}


def test_theme_of_uncategorised_repos_is_flagged_as_missed(spark):
    # Eight synthetic vocabularies; only the last is used by repositories without a known topic.
    rng = Random(4)
    rows = [
        make_repo_fetch(
            repo_id,
            topics=[] if repo_id % 8 == 7 else ["nlp"],
            description="The tool",
            readme_content=" ".join(
                f"w{repo_id % 8}x{word}" for word in rng.sample(range(10), 8)
            ),
        )
        for repo_id in range(160)
    ]
    actual = by(
        themes.text_themes(cleaning.categorised_repos(frame(spark, RAW_REPOS, rows))),
        "id",
    )
    assert {repo_id for repo_id, row in actual.items() if row["is_missed"]} == set(
        range(7, 160, 8)
    )
    assert {row["theme_repos"] for row in actual.values()} == {20}
    assert sorted(actual[7]["theme_words"]) == [f"w7x{word}" for word in range(10)]


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_uncategorised_audio_repos_form_single_missed_theme(datasets, dataset):
    actual = collect_records(
        queries.readme_themes(*datasets[dataset])
        .select("theme_words", "is_missed")
        .dropna()
        .distinct()
    )
    assert [
        row["is_missed"]
        for row in actual
        if {"audio", "music", "voice"} & set(row["theme_words"])
    ] == [True]
    assert not {"png", "title", "plot", "img", "src", "out"} & {
        word for row in actual for word in row["theme_words"]
    }


@pytest.mark.parametrize("dataset", ["odd", "empty"])
def test_themes_handle_sparse_text(datasets, dataset):
    actual = by(queries.readme_themes(*datasets[dataset]), "id")
    assert (
        actual.keys()
        == by(run_sql(CATEGORIZED_REPOS, datasets[dataset][1]), "id").keys()
    )
    theme_sizes = Counter(
        row["theme"] for row in actual.values() if row["theme"] is not None
    )
    assert all(
        row["theme_repos"] == theme_sizes.get(row["theme"]) for row in actual.values()
    )


def test_inflated_repos_are_flagged_and_excluded_from_rising_stars(spark, tmp_path):
    def write_history(repo_id, gains, forks_track_stars=True, initial_stars=1_000):
        stars = (initial_stars + np.cumsum(gains)).tolist()
        append_rows(
            tmp_path,
            REPO_SNAPSHOTS,
            make_daily_snapshots(
                repo_id, stars, [n // 10 if forks_track_stars else 100 for n in stars]
            ),
        )
        append_rows(
            tmp_path,
            RAW_REPOS,
            [make_repo_fetch(repo_id, stars=stars[-1], created_at=ago(60))],
        )

    baseline_gains = [2] * 15
    write_history(1, [*baseline_gains, 800, *baseline_gains], forks_track_stars=False)
    write_history(2, [*baseline_gains, 400, 200, 90, 40, 18, 9, *baseline_gains])
    write_history(3, [40] * 30)
    write_history(4, [*baseline_gains, -300, *baseline_gains])
    for small_repo_id in (5, 6):
        write_history(
            small_repo_id,
            [*baseline_gains, 400, 200, 90, 40, 18, 9, *baseline_gains],
            initial_stars=150,
        )
    append_rows(
        tmp_path,
        RAW_RELEASES,
        [
            make_release(1, 2, ago(22)),
            make_release(2, 1, ago(50)),
            make_release(3, 6, ago(50)),
        ],
    )
    data_dir = append_rows(tmp_path, PACKAGE_DOWNLOADS, [])
    actual = queries.detect_inflated_stars(spark, data_dir)
    assert by(
        actual, "repo_id", "is_inflated", "suspect_stars", "purged_stars", "signs"
    ) == {
        1: (True, 800, 0, ["no_release", "forks_flat", "abrupt_end"]),
        2: (False, 0, 0, []),
        4: (True, 0, 300, []),
        5: (False, 0, 0, ["stars_doubled"]),
        6: (False, 0, 0, ["no_release", "stars_doubled"]),
    }
    assert column(queries.earned_rising_stars(spark, data_dir), "id") == [2, 3, 5, 6]


def test_detected_bursts_and_purges_match_reference_sql(source):
    reference_sql = """
        WITH gains AS (
            SELECT *, stars::BIGINT - lag(stars) OVER days AS gain,
                gain / (snapshot_date - lag(snapshot_date) OVER days) AS rate
            FROM repo_snapshots WHERE stars IS NOT NULL WINDOW days AS (PARTITION BY repo_id ORDER BY snapshot_date)),
        marked AS (SELECT *, rate >= greatest(20, 5 * median(rate) OVER (PARTITION BY repo_id)) AS fast FROM gains),
        runs AS (
            SELECT *, fast AND (lag(fast) OVER (PARTITION BY repo_id ORDER BY snapshot_date)) IS NOT TRUE AS starts
            FROM marked)
        SELECT repo_id, count(*) FILTER (starts) AS bursts,
            coalesce(sum(-gain) FILTER (-gain >= greatest(20, (stars - gain) / 20)), 0)::BIGINT AS purged_stars
        FROM runs GROUP BY repo_id HAVING bursts + purged_stars > 0"""
    actual = queries.detect_inflated_stars(*source).select(
        "repo_id", "bursts", "purged_stars"
    )
    assert_same_rows(actual, run_sql(reference_sql, source[1]))
