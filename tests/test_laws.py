"""Property-based tests for invariants that hold for any log."""

from collections import Counter
from datetime import timedelta
from itertools import pairwise

from hypothesis import given, settings
from hypothesis import strategies as st

from clickledger.operators import catalog, engagement, sessions, weeks
from tests.helpers import to_datetime, click, make_events_df, make_df, rows

USERS = [
    "u1@x.example",
    "u2@x.example",
    "U2@X.example",
    "u@y.example",
    "opaque",
    "a",
    None,
]
logs = st.lists(
    st.builds(
        lambda user, days, minutes, event_name: click(
            user,
            to_datetime("2024-01-01") + timedelta(days=days, minutes=minutes),
            event_name,
        ),
        st.sampled_from(USERS),
        st.sampled_from([0, 6, 7, 8, 29]),
        st.sampled_from([0, 29, 30, 31, 60, 61, 1439]),
        st.sampled_from(["Signin", "ยืนยัน", "Open", "", None]),
    ),
    min_size=12,
    max_size=60,
)
few_examples = settings(max_examples=5, deadline=None, derandomize=True, database=None)


@few_examples
@given(log=logs)
def test_used_and_unused_modules_cover_catalog_exactly(spark, log):
    used_df = make_events_df(spark, log).select("company", "event_name").distinct()
    catalog_df = catalog.update_event_catalog(
        used_df, make_df(spark, [("Old",)], "event_name string")
    )
    event_names = [name for (name,) in rows(catalog_df, "event_name")]
    used_pairs = rows(used_df.dropna())
    all_pairs = {(company, name) for company, _ in used_pairs for name in event_names}
    assert sorted(
        used_pairs + rows(catalog.find_unused_events(used_df, catalog_df))
    ) == sorted(all_pairs)


@few_examples
@given(log=logs)
def test_weeks_are_contiguous_preserve_event_count_and_have_engaged_users(spark, log):
    events_df = make_events_df(spark, log)
    user_weeks_df = weeks.fill_missing_weeks(weeks.user_week_activity(events_df))
    totals = rows(
        weeks.company_week_totals(user_weeks_df), "company", "week", "all_events"
    )
    week_counts = Counter(company for company, _, _ in totals)
    all_weeks = {
        (company, week + 1)
        for company, count in week_counts.items()
        for week in range(count)
    }
    assert {total[:2] for total in totals} == all_weeks
    assert (
        sum(total[2] for total in totals) == events_df.dropna(subset="company").count()
    )
    engaged_df = engagement.select_engaged_users(engagement.score_users(user_weeks_df))
    assert set(rows(engaged_df, "company", "week")) == all_weeks


@few_examples
@given(log=logs)
def test_sessions_are_separated_by_inactivity_gap_and_end_exactly_once(spark, log):
    events_df = make_events_df(spark, log).repartition(3)
    session_rows = rows(
        sessions.merge_partial_sessions(sessions.partial_sessions(events_df))
    )
    for (user, _, end, *_), (next_user, next_start, *_) in pairwise(session_rows):
        assert user != next_user or next_start - end > timedelta(minutes=30)
    next_events = rows(sessions.session_steps(events_df), "to_event")
    assert (
        len(next_events)
        == sum(session[-1] for session in session_rows)
        == events_df.count()
    )
    assert next_events.count((None,)) == len(session_rows)
