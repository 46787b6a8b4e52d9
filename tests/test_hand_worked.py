"""Boundary cases for each rule, with hand-computed expected results. All accounts are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta

import pytest

from clickledger.plans import (
    activity,
    adoption,
    engagement,
    journeys,
    quality,
    trends,
    upkeep,
)
from tests.helpers import assert_same_rows, to_datetime, click, write_tables

CONFIRM = "ยืนยัน"
MONDAY = to_datetime("2024-01-01")


def time_at_offset(days=0, **kwargs):
    return MONDAY + timedelta(days, **kwargs)


def day(days):
    return time_at_offset(days).date()


def make_clicks(user, days=0, event="Open", times=1, **kwargs):
    return [click(f"{user}.example", time_at_offset(days), event, **kwargs)] * times


def user_row(company, username, week, event_count, size=1, tier=1):
    return company, username, 0, 0, event_count, size, tier, week


def tier_row(report, company, week, event_count, size=1, tier=1):
    return report, company, week, 0, 0, event_count, size, tier


def make_high_activity_clicks(user, days):
    """Return clicks with more sign-ins, submissions and total events than a single plain event."""
    return make_clicks(user, days, f"Signin {CONFIRM}", times=2)


# In weeks 1, 2 and 4, u scores 12 and v scores 3. Week 3 is empty.
FOUR_WEEKS = [
    row
    for days in (0, 7, 21)
    for row in make_high_activity_clicks("u@x", days) + make_clicks("v@x", days)
]

CASES = {
    quality.arrival_delay_profile: (
        {
            "usage_log": make_clicks("u@x", 0, times=3)
            + make_clicks("u@x", 0, received=time_at_offset(2))
            + make_clicks("u@x", 13, received=time_at_offset(14))
        },
        [(day(0), 0, 3, 14, 0.75), (day(0), 1, 0, 14, 0.75), (day(0), 2, 1, 14, 1.0)]
        + [(day(0), delay_days, 0, 14, 1.0) for delay_days in range(3, 15)]
        + [(day(13), 0, 0, 1, None), (day(13), 1, 1, 1, None)],
    ),
    quality.exclusion_side_effects: (
        {
            "usage_log": make_clicks("qa@vendor", times=9)
            + make_clicks("qa@VENDOR")
            + make_clicks("isaaac@lost", times=2)
            + make_clicks("isaaac@x")
            + make_clicks("tester_vendor@x")
            + make_clicks("aaa@x")
            + make_clicks("u@x")
        },
        [("lost", "aaa", 1, 2, 0, 1.0), ("x", "aaa", 1, 1, 1, 0.25)],
    ),
    quality.champion_route_gaps: (
        {
            "usage_log": make_clicks("u@alder", times=2) + make_clicks("u@birch"),
            "champion_routes": [("birch", "metric_g1"), ("cedar", "metric_g2")],
            "champion_week_history": [tier_row("metric_g3", "birch", 1, 1)],
        },
        [
            ("alder", "unrouted", None, 2),
            ("cedar", "unused_route", "metric_g2", 0),
            ("birch", "stranded_history", "metric_g3", 1),
        ],
    ),
    quality.module_name_variants: (
        {
            "usage_log": make_clicks("u@x", 0, "Café") + make_clicks("u@x", 0, "Cafe"),
            "module_catalog": [("CA FÉ",)],
        },
        [("Café", 1, "Café", 2), ("CA FÉ", 0, "Café", 2)],
    ),
    quality.company_key_collisions: (
        {
            "usage_log": make_clicks("u@my-x", times=2)
            + make_clicks("u@MY-X")
            + make_clicks("u@my-y")
            + make_clicks("u@z")
        },
        [("my", "my-x.example", 2, 3, 2, 0.75), ("my", "my-y.example", 1, 1, 2, 0.25)],
    ),
    quality.window_coverage_gaps: (
        {
            "usage_log": make_clicks("u@x", 7)
            + make_clicks("u@x", 1)
            + make_clicks("v@x", 0.999)
            + make_clicks("w@x", 0, received=time_at_offset(seconds=1))
        },
        [("x", 2, 1, 1, 0.5, 2)],
    ),
    quality.history_validation: (
        {
            "user_week_history": [
                user_row("x", "u", 1, 1),
                user_row("x", "u", 1, 2, None),
                user_row("x", "u", 4, 1, 3, 1),
            ],
            "tier_week_history": [tier_row("g2", "x", None, 1)],
        },
        [
            ("user_week_history", "x", issue, 1)
            for issue in ("repeated_key", "null_size")
        ]
        + [
            ("user_week_history", "x", *issue_count)
            for issue_count in (("wrong_tier", 1), ("missing_week", 2))
        ]
        + [
            ("tier_week_history", "x", issue, 1)
            for issue in ("null_week", "wrong_report")
        ],
    ),
    quality.history_reconciliation: (
        {
            "user_week_history": [user_row("x", "u", week, 2) for week in (0, 1, 2, 3)],
            "tier_week_history": [
                tier_row("g1", "x", week, 4) for week in (1, 2, None)
            ],
        },
        [
            ("x", 2, "differs", 0, 0, 2),
            ("x", 3, "user_only", 0, 0, -2),
            ("x", None, "tier_only", 0, 0, 4),
        ],
    ),
    quality.anonymous_event_attribution: (
        {
            "usage_log": [
                click("early@x.example", time_at_offset(minutes=9), browser="b"),
                click(
                    None,
                    time_at_offset(minutes=10, microseconds=-1),
                    browser="b",
                    message=1,
                ),
                click(None, time_at_offset(minutes=10), None, browser="b", message=2),
                click("v@y.example", time_at_offset(minutes=40), browser="b"),
                click("u@x.example", time_at_offset(minutes=40), browser="b"),
                click(None, time_at_offset(), browser="c", message=3),
                click("qa@vendor.example", time_at_offset(), browser="c"),
                click(None, time_at_offset(), browser="", message=4),
                click("u@x.example", time_at_offset(), browser=""),
            ]
        },
        [
            (
                1,
                time_at_offset(minutes=10, microseconds=-1),
                "Open",
                "no_owner",
                None,
                None,
            ),
            (
                2,
                time_at_offset(minutes=10),
                "Loading_page",
                "credited",
                "u@x.example",
                "x",
            ),
            (3, time_at_offset(), "Open", "excluded", None, None),
            (4, time_at_offset(), "Open", "no_browser", None, None),
        ],
    ),
    upkeep.history_account_purge: (
        {
            "user_week_history": [
                user_row("x", "u", 0, 1, 3, 2),
                user_row("x", "v", 1, 2, 3, 2),
                user_row("x", "frontdesk@x", 2, 9),
                user_row("y", "u", 1, 1, 9, 3),
            ],
            "tier_week_history": [
                tier_row("g2", "x", week, 9, 3, 2) for week in (1, 2, 3)
            ],
        },
        [
            ("user_weeks", "x", "u", 0, 0, 0, 1, 1, 1),
            ("user_weeks", "x", "v", 1, 0, 0, 2, 2, 1),
            ("user_weeks", "y", "u", 1, 0, 0, 1, 9, 3),
            ("g1", "x", None, 1, 0, 0, 1, 1, 1),
            ("g1", "x", None, 1, 0, 0, 2, 2, 1),
            ("g2", "x", None, 3, 0, 0, 9, 3, 2),
        ],
    ),
    activity.company_run_status: (
        {
            "usage_log": make_clicks("u@idle", 0.999)
            + make_clicks("u@back", 1)
            + make_clicks("u@fresh", 7),
            "user_week_history": [
                user_row("idle", "0", 2, 0),
                user_row("back", "u", 5, 1, None),
                user_row("back", "v", 5, 1, 3, 2),
            ],
        },
        [
            ("idle", "idle", 0, 2, 1, 1),
            ("back", "returning", 1, 5, 3, 2),
            ("fresh", "new", 1, None, None, None),
        ],
    ),
    adoption.event_frequencies: (
        {
            "usage_log": make_clicks("u@x", times=2)
            + make_clicks("U@x")
            + make_clicks("opaque", 0, None)
        },
        [("Open", 3, 2, 1, 0.75), ("Loading_page", 1, 1, 0, 0.25)],
    ),
    adoption.company_catalog_coverage: (
        {
            "usage_log": make_clicks("u@x", 0.999, "A")
            + make_clicks("u@x", 7, "A")
            + make_clicks("u@x", 1, "B"),
            "module_catalog": [("C",), ("D",)],
        },
        [("x", 2, 2, 0.5, 1)],
    ),
    adoption.module_adoption_by_tier: (
        {
            "usage_log": make_clicks("u@x", 0.9)
            + make_clicks("u@x", 1.1, "A")
            + make_clicks("u@y", 5, "A"),
            "module_catalog": [("C",)],
        },
        [
            ("Open", 1, 2, 1, 0.5, 0.0),
            ("A", 1, 2, 2, 1.0, 0.5),
            ("C", 1, 2, 0, 0.0, None),
        ],
    ),
    adoption.unused_module_suggestions: (
        {
            "usage_log": [
                row
                for company, names in {"w": "AB", "x": "AB", "y": "A", "z": "C"}.items()
                for name in names
                for row in make_clicks(f"u@{company}", 0, name)
            ]
        },
        [("y", 1, "B", 2)],
    ),
    adoption.abandoned_modules: (
        {
            "usage_log": [
                row
                for name, days in {
                    "A": (0, 1, 2, 2),
                    "B": (0, 1, 3),
                    "C": (0, 1, 1),
                    "D": (30,),
                }.items()
                for n in days
                for row in make_clicks("u@x", n, name)
            ]
        },
        [("x", "A", 3, 4, day(2), 28)],
    ),
    adoption.top_values_per_module: (
        {
            "usage_log": [
                row
                for value in ("z 1", "z", "z", None, "42", "a", "b", "c")
                for row in make_clicks("u@x", value=value)
            ]
        },
        [("Open", 1, "z", 3, 0.375, 6)]
        + [
            ("Open", n, value, 1, 0.125, 6)
            for n, value in enumerate(("", "None", "a", "b"), 2)
        ],
    ),
    journeys.signin_confirm_funnel: (
        {
            "usage_log": [
                click("u@x.example", time_at_offset(microseconds=-1), "Signin"),
                click("u@x.example", time_at_offset(), "Signin"),
                click("v@x.example", time_at_offset(), "Signin"),
                click("u@x.example", time_at_offset(minutes=30), f"Signin {CONFIRM}"),
            ]
        },
        [("x", 4, 1, 0.25, 1800.0)],
    ),
    journeys.frequent_module_sets: (
        {
            "usage_log": [
                row
                for days, names in enumerate(("ABB", "ABC", "A", [None]))
                for name in names
                for row in make_clicks("u@x", days, name)
            ]
        },
        [("A", "B", None, 2, 0.5, 4 / 3)],
    ),
    engagement.engaged_streaks: (
        {"usage_log": FOUR_WEEKS},
        [
            ("x", "u@x.example", 1, 2, 2, 12.0, False),
            ("x", "u@x.example", 4, 4, 1, 12.0, True),
        ],
    ),
    engagement.engaged_week_totals: (
        {"usage_log": FOUR_WEEKS + make_clicks("u@y") + make_clicks("v@y")},
        [("x", week, 2, 1, 2, 2, 2, 2 / 3) for week in (1, 2, 4)]
        + [("x", 3, 0, 0, 0, 0, 0, None), ("y", 1, 2, 2, 0, 0, 2, 1.0)],
    ),
    engagement.engagement_score_transitions: (
        {"usage_log": FOUR_WEEKS},
        [(0, 12, 12, 1, 0.5), (0, 12, 0, 1, 0.5), (0, 3, 3, 1, 0.5), (0, 3, 0, 1, 0.5)],
    ),
    trends.champion_cohort_comparison: (
        {
            "usage_log": make_high_activity_clicks("u@x", 0)
            + make_clicks("v@x", 6.999)
            + make_clicks("alder@x", 7)
        },
        [(day(0), 0, 1, 2, 2, 2, 3, 1.5, 0.5), (day(7), 1, 1, 1, 0, 0, 1, 1.0, 0.0)],
    ),
    trends.company_tier_periods: (
        {
            "usage_log": make_clicks("u@x", 0)
            + make_clicks("u@x", 1)
            + [make_clicks(f"v{n}@x", 1)[0] for n in range(6)]
        },
        [
            ("x", 1, time_at_offset(0), time_at_offset(1), 1, 1),
            ("x", 3, time_at_offset(1), None, 7, 7),
        ],
    ),
    trends.company_week_trends: (
        {
            "tier_week_history": [
                tier_row("g1", "x", 1, 1),
                tier_row("g1", "x", 1, 3),
                tier_row("g1", "x", 2, 6),
                tier_row("g2", "x", 5, 2, 3, 2),
                tier_row("g1", "x", None, 9),
            ]
        },
        [
            ("x", 1, 4, 1, None, None, 4.0, 4, False),
            ("x", 2, 6, 1, 4, 0.5, 5.0, 10, False),
            ("x", 5, 2, 2, None, None, 4.0, 12, True),
        ],
    ),
    trends.usage_rollup: (
        {"usage_log": make_clicks("u@x", 30.999) + make_clicks("u@x", 31)},
        [("total", None, None, None, 1, 0, 0, 2)]
        + [
            (level, date(2024, month, 1), *keys, 1, 0, 0, 1)
            for level, *keys in (
                ("company", 1, "x"),
                ("tier", 1, None),
                ("month", None, None),
            )
            for month in (1, 2)
        ],
    ),
    trends.rolling_active_users: (
        {"usage_log": make_clicks("u@x", 0) + make_clicks("opaque", 28)},
        [("x", day(n), int(n < 1), int(n < 7), 1, float(n < 1)) for n in range(28)],
    ),
    trends.user_retention_cohorts: (
        {
            "usage_log": make_clicks("u@x", 0)
            + make_clicks("v@x", 6)
            + make_clicks("u@x", 14)
        },
        [
            (0, day(0), 0, 2, 2, 1.0),
            (0, day(0), 1, 2, 0, 0.0),
            (0, day(0), 2, 2, 1, 0.5),
        ],
    ),
    trends.user_lifecycle_weeks: (
        {"usage_log": FOUR_WEEKS},
        [
            ("x", 1, 2, 0, 0, 0),
            ("x", 2, 0, 2, 0, 0),
            ("x", 3, 0, 0, 0, 2),
            ("x", 4, 0, 0, 2, 0),
        ],
    ),
    # Both baselines have mean 2 and standard deviation 1, so 5 events is exactly at the threshold.
    trends.company_usage_anomalies: (
        {
            "usage_log": [
                row
                for company, last_count in (("x", 5), ("y", 6))
                for week, event_count in enumerate((1, 3, 1, 3, 1, 3, last_count))
                for row in make_clicks(f"u@{company}", 7 * week, times=event_count)
            ]
        },
        [("y", day(42), 6, 2.0, 1.0, 4.0)],
    ),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    def run_query(query, source):
        return query(spark, source).collect()

    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {
            query: pool.submit(
                run_query,
                query,
                write_tables(tmp_path_factory.mktemp("case"), **tables),
            )
            for query, (tables, _) in CASES.items()
        }


@pytest.mark.parametrize("query", CASES)
def test_query_matches_hand_computed_result(results, query):
    assert_same_rows(results[query].result(), CASES[query][1])
