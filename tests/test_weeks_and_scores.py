from datetime import date

import pytest

from clickledger import Settings
from clickledger.operators import engagement, sizing, weeks
from tests.helpers import click, make_events_df, make_df, rows

USER_WEEKS = """company string, week int, username string,
    amount_of_signin long, amount_of_submitted long, all_events long"""
TIMES = {
    "a": ["2021-09-01 12:00", "2021-09-07 23:59:59", "2021-09-08 06:00"],
    "b": ["2021-09-01 12:00", "2021-09-08 06:00", "2021-09-08 12:00"],
    "c": ["2021-09-03 09:00", "2021-09-25 10:00"],
}


@pytest.fixture
def events(spark):
    return make_events_df(
        spark, [click(f"u@{c}.example", t) for c in TIMES for t in TIMES[c]]
    )


def test_new_week_starts_at_midnight_once_168_hours_have_elapsed(events):
    assert rows(
        weeks.assign_relative_week(events), "company", "week", "week_start"
    ) == [
        *[("a", 1, date(2021, 9, 1))] * 3,
        ("b", 1, date(2021, 9, 1)),
        *[("b", 2, date(2021, 9, 8))] * 2,
        ("c", 1, date(2021, 9, 3)),
        ("c", 4, date(2021, 9, 24)),
    ]


def test_missing_weeks_are_filled_with_placeholders(events):
    filled = weeks.fill_missing_weeks(weeks.user_week_activity(events))
    assert rows(filled.filter("company = 'c'"), "week", "username", "all_events") == [
        (1, "u@c.example", 1),
        (2, "0", 0),
        (3, "0", 0),
        (4, "u@c.example", 1),
    ]


def test_event_is_counted_once_per_keyword(spark):
    names = ["Signin", "signin", "Signin Signin", "Signin ยืนยัน", None]
    events = make_events_df(
        spark, [click("u@x.example", "2021-09-01", name) for name in names]
    )
    assert rows(weeks.user_week_activity(events)) == [("x", 1, "u@x.example", 3, 1, 5)]


@pytest.fixture
def colleagues(spark):
    counts = {
        "a": {"u1": (1, 0, 1), "u2": (2, 0, 4), "u3": (3, 1, 6), "u4": (10, 5, 20)},
        "b": {"v1": (2, 0, 5), "v2": (0, 2, 5), "v3": (0, 0, 5)},
        "c": {"w1": (50, 50, 500)},
        "d": {"0": (0, 0, 0)},
        "e": {"x1": (1, 1, 3), "x2": (1, 1, 3)},
    }
    records = [
        (c, 1, user, *metrics)
        for c, users in counts.items()
        for user, metrics in users.items()
    ]
    return make_df(spark, records, USER_WEEKS)


def test_quartiles_are_interpolated(colleagues):
    quartiles = rows(engagement.quartiles_by_metric(colleagues))
    assert ("a", 1, "amount_of_signin", 4, 1.75, 2.5, 4.75) in quartiles
    assert ("c", 1, "all_events", 1, 500.0, 500.0, 500.0) in quartiles


def test_engaged_users_score_at_least_nine_or_fall_back_to_top_score(colleagues):
    engaged = engagement.select_engaged_users(engagement.score_users(colleagues))
    assert rows(engaged, "username", "rfm_group", "rfm_score", "interest") == [
        ("0", "111", 3, 0),
        ("u3", "333", 9, 1),
        ("u4", "444", 12, 1),
        ("v1", "411", 6, 0),
        ("v2", "141", 6, 0),
        ("w1", "111", 3, 0),
        ("x1", "111", 3, 0),
        ("x2", "111", 3, 0),
    ]


@pytest.mark.parametrize(("match", "users"), [("exact", 2), ("contains", 1)])
def test_placeholders_are_excluded_from_user_counts(spark, match, users):
    names = ["0", "u1@acme.example", "u10@acme.example", "u10@acme.example"]
    roster = make_df(
        spark, [("acme", name) for name in names], "company string, username string"
    )
    sizes = sizing.company_user_counts(sizing.drop_placeholder_users(roster, match))
    assert rows(sizes) == [("acme", users, 1)]


@pytest.mark.parametrize(("unmatched", "sizes"), [("raw", (7, None)), ("tier", (3, 7))])
def test_last_matching_override_takes_precedence(spark, unmatched, sizes):
    names = ["alderbirch", "birch", "dogwood", "fizzcedar"]
    companies = make_df(
        spark, [(name, 7) for name in names], "company string, active_users long"
    )
    result = sizing.override_company_size(
        companies, Settings(unmatched_sizes=unmatched)
    )
    assert rows(result.drop("active_users")) == [
        ("alderbirch", 1, 2),
        ("birch", 2, 3),
        ("dogwood", *sizes),
        ("fizzcedar", 4, 22),
    ]
