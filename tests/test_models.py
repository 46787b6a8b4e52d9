"""Evaluate each model against a simple baseline on held-out data."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from clickledger import DEFAULTS, Settings
from clickledger.models import (
    forecast,
    lapse,
    logistic,
    lookalikes,
    recommendations,
    segments,
)
from clickledger.operators.cleanse import cleanse_events
from clickledger.plans import predictions
from clickledger.plans.common_sql import CLEAN, LATEST_DAY, ACTIVITY_COUNTS
from tests.awkward import generate_edge_case_tables
from tests.helpers import (
    assert_same_rows,
    to_datetime,
    click,
    make_events_df,
    make_df,
    make_log_df,
    rows,
    sql_rows,
)

EVENT_AGE_CTE = (
    f"WITH {CLEAN}, aged AS (SELECT *, {LATEST_DAY} - day AS age FROM attributed)"
)


def area_under_roc(labels, scores):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def assert_beats_the_base_rate(labels, probabilities):
    assert probabilities.between(0, 1).all()
    assert ((probabilities - labels) ** 2).mean() < (
        (labels.mean() - labels) ** 2
    ).mean()


def assert_matches_sql(pdf, source, query):
    assert_same_rows(
        pdf.itertuples(index=False), sql_rows(source, f"{EVENT_AGE_CTE} {query}")
    )


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_segments_converge_with_inertia_no_worse_than_activity_quartiles(
    spark, request, tables
):
    source = request.getfixturevalue(tables)
    users = predictions.user_segments(spark, source).toPandas()
    reference_sql = (
        f"SELECT username, company, {ACTIVITY_COUNTS} FROM aged GROUP BY ALL"
    )
    assert_matches_sql(users.drop(columns="segment"), source, reference_sql)

    points = np.log1p(users[["amount_of_signin", "amount_of_submitted", "all_events"]])
    centroids = points.groupby(users.segment).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4]
        and centroids.all_events.is_monotonic_increasing
    )
    distances = ((points.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == users.segment).mean() >= 0.95

    def compute_inertia(groups):
        return (
            ((points - points.groupby(groups).transform("mean")) ** 2).to_numpy().sum()
        )

    quartiles = users.all_events.quantile([0.25, 0.5, 0.75])
    assert compute_inertia(users.segment) <= compute_inertia(
        np.searchsorted(quartiles, users.all_events)
    )


@pytest.mark.parametrize(
    ("events_per_user", "expected"),
    [
        ([3], [1]),
        ([1, 1, 1, 9], [1, 1, 1, 2]),
        ([1] * 20 + [2, 5, 30], [1] * 20 + [2, 3, 4]),
    ],
)
def test_creates_four_segments_unless_fewer_distinct_points(
    spark, events_per_user, expected
):
    log = [
        click(f"u{user:02d}@x.example", "2024-01-01")
        for user, event_count in enumerate(events_per_user)
        for _ in range(event_count)
    ]
    actual = rows(
        segments.segment_users(make_events_df(spark, log)), "username", "segment"
    )
    assert [segment for _, segment in actual] == expected


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_lapse_auc_is_at_least_event_count_baseline(spark, request, tables):
    source = request.getfixturevalue(tables)
    users = predictions.user_lapse_model(spark, source).toPandas()
    reference_sql = """
        SELECT username, company, count(*) FILTER (age BETWEEN 14 AND 41) AS prior, min(age) >= 14
        FROM aged GROUP BY ALL HAVING prior > 0"""
    assert_matches_sql(users.drop(columns="lapse_probability"), source, reference_sql)
    assert_beats_the_base_rate(users.lapsed, users.lapse_probability)
    baseline_auc = area_under_roc(users.lapsed, -users.prior_events)
    assert area_under_roc(users.lapsed, users.lapse_probability) >= baseline_auc


def test_forecast_beats_previous_week_baseline(spark, large_sample):
    companies = predictions.company_usage_forecast(spark, large_sample).toPandas()
    reference_sql = """
        SELECT company, count(*) FILTER (age BETWEEN 7 AND 13), count(*) FILTER (age < 7)
        FROM aged GROUP BY ALL HAVING max(age) >= 7"""
    assert_matches_sql(
        companies.drop(columns="forecast_events"), large_sample, reference_sql
    )
    assert (companies.forecast_events >= 0).all()
    errors = companies[["forecast_events", "previous_events"]].sub(
        companies.actual_events, axis=0
    )
    assert errors.forecast_events.abs().sum() < errors.previous_events.abs().sum()


def test_twenty_week_old_events_affect_forecast_and_lapse_predictions(spark):
    def build_events(old_events):
        user_days = [
            (user, 7 * week) for week in range(22) for user in range(1 + week % 3)
        ]
        user_times = [
            (f"u{u}@x.example", to_datetime("2024-01-01") + timedelta(d))
            for u, d in user_days + old_events
        ]
        return make_events_df(spark, [click(*row) for row in user_times])

    baseline_df = build_events([])
    burst_df = build_events([(9, 7)] * 50)
    for model in (forecast.forecast_last_week, lapse.predict_lapses):
        assert rows(model(baseline_df)) != rows(model(burst_df))


def test_recommendations_beat_popularity_baseline(spark, sample):
    train_modules = defaultdict(set)
    test_modules = defaultdict(set)
    for company, name, age in sql_rows(
        sample, f"{EVENT_AGE_CTE} SELECT company, event_name, age FROM aged"
    ):
        (train_modules if age >= 14 else test_modules)[company].add(name)
    popularity = Counter(name for names in train_modules.values() for name in names)
    popular_modules = sorted(popularity, key=lambda name: (-popularity[name], name))

    recs_by_company = defaultdict(list)
    for company, *entry in rows(predictions.module_recommendations(spark, sample)):
        recs_by_company[company].append(entry)
    assert recs_by_company.keys() == train_modules.keys()

    hits = baseline_hits = 0
    for company, entries in recs_by_company.items():
        candidates = [
            name for name in popular_modules if name not in train_modules[company]
        ]
        assert [position for position, *_ in entries] == list(range(1, 11))
        assert entries == sorted(entries, key=lambda entry: (-entry[2], entry[1]))
        assert all(
            n in candidates and hit == (n in test_modules[company])
            for _, n, _, hit in entries
        )
        hits += sum(hit for *_, hit in entries)
        baseline_hits += len(test_modules[company].intersection(candidates[:10]))
    assert hits > 1.5 * baseline_hits


def test_recommendation_scores_match_per_module_ridge_regression(spark):
    usage = np.random.default_rng(1).random((700, 6)) < 0.4
    usage = usage[usage.any(axis=1)].astype(float)
    ridge = recommendations.PENALTY * len(usage) ** 0.5 * np.eye(5)
    expected = {}
    for module, target in enumerate(usage.T):
        features = np.delete(usage, module, axis=1)
        scores = features @ np.linalg.solve(
            features.T @ features + ridge, features.T @ target
        )
        expected |= {
            (f"c{n}", f"m{module}"): scores[n] for n in np.flatnonzero(target == 0)
        }

    pairs = [
        (f"c{n}", f"m{m}", to_datetime("2024-01-01"), to_datetime("2024-03-01"))
        for n, m in np.argwhere(usage)
    ]
    schema = "company string, event_name string, first_used timestamp_ntz, last_used timestamp_ntz"
    actual = recommendations.recommend_modules(make_df(spark, pairs, schema)).collect()
    scores = {(row.company, row.event_name): row.score for row in actual}
    assert scores == pytest.approx(expected, abs=10**-logistic.DECIMALS)


@pytest.mark.parametrize(
    ("model", "test_days", "columns"),
    [
        (predictions.user_lapse_model, 14, ["username", "lapse_probability"]),
        (predictions.company_usage_forecast, 7, ["company", "forecast_events"]),
        (
            predictions.module_recommendations,
            14,
            ["company", "position", "event_name", "score"],
        ),
    ],
)
def test_holdout_period_does_not_leak_into_predictions(
    spark, awkward, source_with, model, test_days, columns
):
    ((last_day,),) = sql_rows(awkward, f"WITH {CLEAN} SELECT {LATEST_DAY}")
    cutoff = last_day - timedelta(test_days)
    log = [
        row
        for row in generate_edge_case_tables()["usage_log"]
        if row[2] and row[2].date() <= cutoff
    ]
    modified_source = source_with(
        usage_log=log + [click("u1@elm.example", str(last_day), "Novel")] * 99
    )
    assert rows(model(spark, modified_source), *columns) == rows(
        model(spark, awkward), *columns
    )


def test_lookalike_model_identifies_champions_from_behaviour(spark, large_sample):
    companies = predictions.champion_lookalikes(spark, large_sample).toPandas()
    reference_sql = "SELECT company, count(*), max(label) = 1 FROM aged GROUP BY ALL"
    assert_matches_sql(
        companies.drop(columns="champion_probability"), large_sample, reference_sql
    )
    assert_beats_the_base_rate(companies.is_champion, companies.champion_probability)
    baseline_auc = area_under_roc(companies.is_champion, companies.all_events)
    assert (
        area_under_roc(companies.is_champion, companies.champion_probability)
        >= baseline_auc - 0.03
    )


def test_cross_val_prediction_is_independent_of_own_label(spark):
    def predict_first_example(label):
        records = [(0.0, label)] + [(float(x), x % 7 < x / 6) for x in range(1, 40)]
        examples_df = make_df(spark, records, "x double, outcome boolean")
        return (
            logistic.cross_val_predict(examples_df, ["x"], folds=2)
            .where("x = 0")
            .first()
            .probability
        )

    assert predict_first_example(True) == predict_first_example(False)


def test_detects_staff_removed_from_exclusion_list(spark, large_sample):
    excluded_patterns = ("^[a-m].*@vendor.example", *DEFAULTS.excluded_patterns[1:])
    settings = Settings(excluded_patterns=excluded_patterns)
    accounts = predictions.suspected_test_accounts(
        spark, large_sample, settings
    ).toPandas()
    is_staff = accounts.username.str.contains("@vendor.example")
    assert accounts.suspected[is_staff].mean() >= 0.8
    assert is_staff[accounts.suspected].mean() >= 0.8


def test_flags_probe_account_missing_from_exclusion_list(spark, source_with):
    start = to_datetime("2024-01-01")
    probes = [f"probe{i}@vendor.example" for i in range(12)] + ["monitor@elm.example"]
    log = [
        click(user, start + timedelta(hours=5 * step), "Health probe")
        for i, user in enumerate(probes)
        for step in range(40 + i)
    ]
    log += [
        click(
            f"u{i}@elm.example",
            start + timedelta(days=step % 5, hours=9),
            f"Module {step}",
        )
        for i in range(60)
        for step in range(5 + i)
    ]
    accounts_df = predictions.suspected_test_accounts(spark, source_with(usage_log=log))
    assert accounts_df.count() == 61
    assert rows(accounts_df.where("suspected"), "username") == [
        ("monitor@elm.example",)
    ]


def test_free_mail_users_and_accidental_matches_are_not_staff_examples(spark):
    users = [
        "qa@vendor.example",
        "u@freemail.example",
        "isaaac@elm.example",
        "u@elm.example",
    ]
    raw_df = make_log_df(spark, [click(user, "2024-01-01") for user in users])
    scores_df = lookalikes.compute_exclusion_scores(
        cleanse_events(raw_df, Settings(excluded_patterns=()))
    )
    assert rows(scores_df, "username", "is_excluded") == [
        (users[0], True),
        (users[3], False),
    ]
