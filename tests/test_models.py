"""Test each model against a simple baseline on held-out data, and on edge-case and empty datasets."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from footfall.functions.times import (
    DAY,
    FIRST_MS,
    HOUR,
    LAST_MS,
    MINUTE,
    WEEK,
    epoch_ms,
)
from footfall.models import (
    forecast,
    next_click,
    recommendations,
    unusual_sessions,
    user_return,
)
from footfall.plans import models
from footfall.sources.dataset import SCHEMAS, Dataset
from tests.compare import collect_rows
from tests.records import NOON_MS

CUTOFF_MS = epoch_ms(models.CUTOFF_DATE)


def read_site_events(data_dir: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/site_events.parquet")


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (~labels).sum()
    )


def log_loss(probabilities: pd.Series, labels: pd.Series) -> float:
    return -np.log(np.where(labels, probabilities, 1 - probabilities)).mean()


def squared_distances(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_segmentation_cost_is_close_to_best_kmeans_restart(spark, site):
    users = models.segment_users(spark, site).toPandas().set_index("user")
    actions = read_site_events(site).drop_duplicates().groupby("user").action
    assert users.events.to_dict() == actions.size().to_dict()
    assert users.scroll_share.to_dict() == pytest.approx(
        actions.agg(lambda s: (s == "scroll").mean()).to_dict()
    )
    points = np.c_[np.log(users.events), users.click_share, users.scroll_share]
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    costs = []
    for seed in range(30):
        initial_centroids = np.random.default_rng(seed).choice(points, 4, replace=False)
        labels = ((points[:, None] - initial_centroids) ** 2).sum(axis=2).argmin(axis=1)
        for _ in range(100):
            labels = squared_distances(points, labels).argmin(axis=1)
        costs.append(squared_distances(points, labels).min(axis=1).sum())
    distances = squared_distances(points, users.segment.to_numpy())
    assert set(users.segment) == {0, 1, 2, 3}
    assert (distances.argmin(axis=1) == users.segment).mean() >= 0.97
    assert distances[np.arange(len(users)), users.segment].sum() <= 1.1 * min(costs)


def test_return_prediction_beats_recency_baseline(spark, site):
    users = (
        models.predict_user_return(spark, site)
        .toPandas()
        .set_index("user")
        .sort_index()
    )
    events = read_site_events(site)
    last_seen = (
        events[events.timestamp.between(CUTOFF_MS - 2 * WEEK, CUTOFF_MS - 1)]
        .groupby("user")
        .timestamp.max()
    )
    assert list(users.index) == list(last_seen.index)
    next_week_users = events[
        events.timestamp.between(CUTOFF_MS, CUTOFF_MS + WEEK - 1)
    ].user
    assert list(users.returned) == list(users.index.isin(next_week_users))
    assert area_under_curve(users.probability, users.returned) > area_under_curve(
        last_seen, users.returned
    )
    assert ((users.probability - users.returned) ** 2).mean() < 0.23


def test_next_click_prediction_beats_per_action_rate_baseline(spark, site):
    predicted = (
        models.predict_next_click(spark, site)
        .toPandas()
        .set_index("event_id")
        .sort_index()
    )
    events = (
        read_site_events(site)
        .drop_duplicates()
        .dropna(subset="user")
        .fillna({"action": "unknown"})
    )
    events = events[events.timestamp.between(FIRST_MS, LAST_MS)].sort_values(
        ["timestamp", "event_id"]
    )
    next_events = events.groupby("user")[["action", "timestamp"]].shift(-1)
    events["clicks"] = (next_events.action == "click") & (
        next_events.timestamp - events.timestamp <= 30 * MINUTE
    )
    rates = (
        events[events.timestamp < CUTOFF_MS]
        .groupby("action")
        .clicks.agg(lambda s: (s.sum() + 1) / (len(s) + 2))
    )
    held_out = events[events.timestamp >= CUTOFF_MS].set_index("event_id").sort_index()
    assert predicted.next_click.to_dict() == held_out.clicks.to_dict()
    baseline = log_loss(held_out.action.map(rates).fillna(0.5), held_out.clicks)
    assert log_loss(predicted.probability, held_out.clicks) < 0.97 * baseline


def count_item_views(data_dir: str) -> tuple[dict[str, Counter], dict[str, set]]:
    """Return each user's item page view counts before the cutoff, and the item pages viewed at or after it."""
    train_views = defaultdict(Counter)
    held_out_pages = defaultdict(set)
    for event in (
        read_site_events(data_dir).dropna(subset=["user", "page"]).itertuples()
    ):
        if event.action == "view" and event.page.startswith("/item/"):
            (train_views if event.timestamp < CUTOFF_MS else held_out_pages)[
                event.user
            ].update([event.page])
    return train_views, held_out_pages


def propagate_preference_labels(views: dict[str, Counter]) -> dict[str, str]:
    """Run two iterations of label propagation in plain Python, as a reference implementation."""

    def weighted_vote(votes) -> str:
        totals = Counter()
        for label, weight in votes:
            totals[label] += weight
        return max(totals, key=lambda label: (totals[label], label))

    viewers = {
        page: [user for user in views if page in views[user]]
        for page in set().union(*views.values())
    }
    weights = {
        user: {
            page: count * (3 * len(viewers[page]) <= len(views))
            for page, count in pages.items()
        }
        for user, pages in views.items()
    }
    labels = {
        user: weighted_vote(
            (page, n * len(viewers[page])) for page, n in weights[user].items()
        )
        for user in views
    }
    for _ in range(2):
        page_labels = {
            page: weighted_vote((labels[user], 1) for user in users)
            for page, users in viewers.items()
        }
        labels = {
            user: weighted_vote(
                (page_labels[page], n) for page, n in weights[user].items()
            )
            for user in views
        }
    return labels


@pytest.mark.parametrize("dataset", ["site", "awkward"])
def test_recommendations_match_brute_force_ranking_of_unseen_pages(
    spark, request, dataset
):
    data_dir = request.getfixturevalue(dataset)
    if dataset == "awkward":
        request.getfixturevalue("tiny_slices")
    views, _ = count_item_views(data_dir)
    labels = propagate_preference_labels(views)
    overall = Counter(page for pages in views.values() for page in pages)
    by_label = Counter(
        (labels[user], page) for user, pages in views.items() for page in pages
    )
    expected = []
    for user, label in labels.items():
        sort_keys = {
            page: (
                -by_label[label, page],
                0 if by_label[label, page] else -overall[page],
                page,
            )
            for page in overall
        }
        top_pages = sorted(set(overall) - set(views[user]), key=sort_keys.get)[:10]
        expected += [
            (user, position, page) for position, page in enumerate(top_pages, 1)
        ]
    assert expected and sorted(
        collect_rows(models.recommend_pages(spark, data_dir))
    ) == sorted(expected)


def test_recommendation_hit_rate_beats_popularity_baseline(spark, site):
    views, held_out = count_item_views(site)
    viewer_counts = Counter(page for pages in views.values() for page in pages)
    popular = sorted(viewer_counts, key=lambda page: (-viewer_counts[page], page))
    baseline = sum(
        bool(
            held_out[user]
            & set([page for page in popular if page not in views[user]][:10])
        )
        for user in views
    )
    hits = {
        user
        for user, _, page in collect_rows(models.recommend_pages(spark, site))
        if page in held_out[user]
    }
    assert len(hits) >= 1.5 * baseline


def test_clusters_are_recovered_from_co_views_despite_universally_viewed_page(spark):
    rng, num_clusters = random.Random(3), 6
    views = Counter({(f"u{user}", "/item/bestseller"): 20 for user in range(300)})
    for user in range(300):
        for rank in rng.choices(
            range(12), [1 / (1 + rank) for rank in range(12)], k=10
        ):
            cluster = (
                user % num_clusters
                if rng.random() < 0.85
                else rng.randrange(num_clusters)
            )
            views[f"u{user}", f"/item/{rank * num_clusters + cluster}"] += 1
    df = spark.createDataFrame(
        [(*pair, n) for pair, n in views.items()],
        "`user` STRING, page STRING, views BIGINT",
    )
    counts = Counter(
        (int(user[1:]) % num_clusters, label)
        for user, label in collect_rows(recommendations.cluster_users_by_taste(df, 2))
    )
    largest = dict(counts.most_common(num_clusters))
    assert (
        len({cluster for cluster, _ in largest})
        == len({label for _, label in largest})
        == num_clusters
    )
    assert sum(largest.values()) >= 0.95 * 300


def test_forecast_beats_three_week_mean_baseline(spark, site):
    hourly = models.forecast_hourly_traffic(spark, site).toPandas()
    events = read_site_events(site).dropna(subset="company")
    counts = Counter(zip(events.company, events.timestamp // HOUR * HOUR))
    companies = set(
        events[events.timestamp.between(CUTOFF_MS - 3 * WEEK, CUTOFF_MS - 1)].company
    )
    keys = list(zip(hourly.company, hourly.hour_ms))
    assert sorted(keys) == [
        (name, hour)
        for name in sorted(companies)
        for hour in range(CUTOFF_MS, CUTOFF_MS + WEEK, HOUR)
    ]
    assert list(hourly.actual) == [counts[key] for key in keys]
    hourly["baseline"] = [
        np.mean([counts[name, hour - lag * WEEK] for lag in (1, 2, 3)])
        for name, hour in keys
    ]
    for pdf in (hourly, hourly.groupby("hour_ms").sum(numeric_only=True)):
        assert ((pdf.forecast - pdf.actual) ** 2).sum() < 0.95 * (
            (pdf.baseline - pdf.actual) ** 2
        ).sum()


def test_scraper_and_click_farm_are_flagged_as_unusual(spark, site):
    # Both users are synthetic.
    scraper = [
        (f"s{n}", "scraper", "view", NOON_MS + 200 * n, "acme", f"/item/{n}")
        for n in range(300)
    ]
    click_farm = [
        (f"f{n}", "farm", "click", NOON_MS + 20_000 * n, "acme", "/ad")
        for n in range(80)
    ]
    events = (
        Dataset(spark, site)
        .site_events()
        .union(spark.createDataFrame(scraper + click_farm, SCHEMAS["site_events"]))
    )
    sessions = unusual_sessions.score_sessions(events).toPandas()
    assert {"scraper", "farm"} <= set(sessions[sessions.unusual].user)
    assert sessions.unusual.mean() == pytest.approx(0.01, abs=0.002)


@pytest.mark.parametrize(
    ("model", "columns", "known_until"),
    [
        (user_return.predict_return, ["user", "probability"], CUTOFF_MS),
        (next_click.predict_next_click, ["event_id", "probability"], CUTOFF_MS + DAY),
        (recommendations.recommend_pages, ["user", "page", "position"], CUTOFF_MS),
        (forecast.forecast_traffic, ["company", "hour_ms", "forecast"], CUTOFF_MS),
    ],
    ids=["return", "next_click", "recommendations", "forecast"],
)
def test_future_events_do_not_leak_into_predictions(
    spark, site, model, columns, known_until
):
    events = Dataset(spark, site).site_events()
    with_future, without_future = (
        {
            row[:-1]: row[-1]
            for row in collect_rows(model(input_df, CUTOFF_MS).select(*columns))
        }
        for input_df in (events, events.where(F.col("timestamp") < known_until))
    )
    assert without_future and without_future == pytest.approx(
        {key: with_future[key] for key in without_future}, rel=1e-7
    )


@pytest.mark.parametrize(
    ("plan", "valid"),
    [
        (models.segment_users, "segment BETWEEN 0 AND 3"),
        (models.predict_user_return, "probability BETWEEN 0 AND 1"),
        (models.predict_next_click, "probability > 0 AND probability < 1"),
        (models.recommend_pages, "position BETWEEN 1 AND 10"),
        (models.forecast_hourly_traffic, "forecast BETWEEN 0 AND 1e6"),
        (models.detect_unusual_sessions, "score BETWEEN 0 AND 1e6"),
    ],
    ids=lambda value: getattr(value, "__name__", "valid"),
)
def test_models_handle_edge_case_and_empty_data(spark, awkward, empty, plan, valid):
    assert set(collect_rows(plan(spark, awkward).selectExpr(valid))) == {(True,)}
    assert plan(spark, empty).collect() == []
