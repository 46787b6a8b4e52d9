from datetime import date

from clickledger import Settings
from clickledger.operators import cleanse, periods
from clickledger.operators.frames import sort_events
from tests.helpers import to_datetime, click, make_events_df, make_log_df, rows

NOON = "2021-09-01 12:00"
DROPPED_USERS = [
    None,
    "a",
    "qa@vendor.example",
    "qa@vendorXexample",
    "baaad@acme.example",
]
VALID_USERS = ["", "A", "ab", "qa@VENDOR.example"]


def test_drops_anonymous_users_test_accounts_and_null_timestamps(spark):
    log = [click(user, NOON) for user in DROPPED_USERS + VALID_USERS] + [
        click("ann@acme.example", None)
    ]
    assert rows(make_events_df(spark, log), "username") == [
        (user,) for user in VALID_USERS
    ]


def test_empty_settings_lists_do_not_exclude_or_flag_users(spark):
    settings = Settings(excluded_patterns=(), excluded_users=(), champion_patterns=())
    log = make_log_df(spark, [click("a", NOON), click("aaa@alder.example", NOON)])
    events = cleanse.cleanse_events(log, settings)
    assert rows(events, "username", "label") == [("a", 0), ("aaa@alder.example", 0)]


def test_maps_only_null_event_names_to_page_load_and_keeps_duplicates(spark):
    log = [click("walder@x.example", NOON, name) for name in (None, "", "")]
    assert rows(make_events_df(spark, log), "event_name", "label", "company") == [
        ("", 1, "x"),
        ("", 1, "x"),
        ("Loading_page", 1, "x"),
    ]


def test_cleansing_outcome_uses_first_matching_rule(spark):
    log = [
        click(None, None),
        click("a", None),
        click("a", NOON),
        click("aaa@freemail.example", NOON),
        click("ann@acme.example", NOON),
        click("opaque", NOON),
    ]
    outcomes = cleanse.with_cleansing_outcome(make_log_df(spark, log))
    assert [
        tuple(row) for row in outcomes.select("outcome", "matched_rule").collect()
    ] == [
        ("no_user", ""),
        ("no_time", ""),
        ("excluded_value", ""),
        ("excluded_pattern", "@freemail.example"),
        ("kept", ""),
        ("kept_no_company", ""),
    ]


def test_excluded_row_can_anchor_trailing_window_but_not_latest_day(spark):
    times = ["2021-09-01 11:59:59.999999", NOON, "2021-09-03 00:00", "2021-09-03 23:59"]
    log = make_log_df(
        spark,
        [click("u@x.example", t) for t in times] + [click("a", "2021-09-07 12:00")],
    )
    window_df = cleanse.cleanse_events(periods.trailing_window(log, days=6))
    assert rows(window_df, "event_time") == [(to_datetime(time),) for time in times[1:]]
    latest_day_df = periods.latest_day(cleanse.cleanse_events(log))
    assert rows(latest_day_df, "report_date") == [(date(2021, 9, 3),)] * 2


def test_events_are_ranked_and_sorted_by_time(spark):
    times = ["2021-09-02 00:00", NOON, "2021-09-01 12:00:01", NOON]
    ranked_df = periods.add_time_rank(
        make_events_df(spark, [click("u", time) for time in times])
    )
    assert [row.time_rank for row in sort_events(ranked_df).collect()] == [1, 1, 3, 4]
    assert [row.time_rank for row in sort_events(ranked_df, False).collect()] == [
        4,
        3,
        1,
        1,
    ]
