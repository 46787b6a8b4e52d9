from datetime import date
from functools import partial

from clickledger.plans import daily, rollout, weekly
from clickledger.plans.published import publish_tables, read_report_table
from clickledger.plans.roster import Roster
from clickledger.sources.histories import HistoryStore
from clickledger.streaming.companies import CompanySizes
from clickledger.streaming.modules import UnusedModules
from clickledger.streaming.replay import replay
from tests.helpers import click, run_with_injected_failure, rows, get_file_mtimes

FRONT_DESK_USER = "frontdesk@elm.example"
LOG = [
    click("u@elm.example", "2024-01-01"),
    click(FRONT_DESK_USER, "2024-01-02", "Kiosk"),
    click("opaque", "2024-01-02"),
    click("u@elm.example", "2024-01-03"),
    click(FRONT_DESK_USER, "2024-01-03"),
    click(FRONT_DESK_USER, "2024-01-04"),
]
HISTORY = [
    ("elm", FRONT_DESK_USER, 0, 0, 9, 2, 1, 5),
    *[("elm", "v@elm.example", 0, 0, 4, 2, 1, 5)] * 2,
]


def test_rollout_removes_account_from_all_tables_and_subsequent_runs(
    spark, source_with, destination, monkeypatch
):
    def get_report_dates(df):
        return {day for (day,) in rows(df, "report_date")}

    run_args = spark, source_with(usage_log=LOG, user_week_history=HISTORY), destination
    daily.daily_report_backfill(*run_args)
    unaffected_mtimes = get_file_mtimes(f"{destination}/daily/report_date=2024-01-01")
    run_rollout = partial(rollout.exclusion_list_rollout, *run_args)
    for step in ("withdraw_days", "user_roster_upsert"):
        run_with_injected_failure(monkeypatch, rollout, step, run_rollout)
    assert rows(run_rollout()) == [("elm", 2, 3, 1, 2, 6, 6, 6)]
    mtimes = get_file_mtimes(destination)
    run_rollout()
    assert (
        get_file_mtimes(destination) == mtimes
        and unaffected_mtimes.items() <= mtimes.items()
    )

    publish_tables(spark, destination, "rolled_out", ["daily"])
    assert get_report_dates(spark.table("rolled_out.daily")) == {
        date(2024, 1, day) for day in (1, 2, 3)
    }
    top_event_df = read_report_table(spark, destination, "top_event")
    assert get_report_dates(top_event_df) == {date(2024, 1, 1), date(2024, 1, 3)}

    next_week_log = [
        click(user, "2024-01-12") for user in (FRONT_DESK_USER, "w@elm.example")
    ]
    next_run_args = (
        spark,
        source_with(usage_log=next_week_log, user_week_history=HISTORY),
        destination,
    )
    assert rows(UnusedModules(*next_run_args).catalog(), "event_name") == [
        ("Kiosk",),
        ("Open",),
    ]
    assert rows(
        replay(CompanySizes(*next_run_args), 1), "stored_users", "number_of_user"
    ) == [(2, 3)]
    users = rows(weekly.weekly_user_history(*next_run_args), "username")
    assert users == [(f"{name}@elm.example",) for name in "uvw"]
    assert rows(Roster(HistoryStore(*next_run_args)).read(), "username") == users


def test_publishing_avoids_detail_shuffle_and_shuffles_each_aggregate_once(
    spark, source_with, plans_written_to
):
    rollout.exclusion_list_rollout(
        spark, source_with(usage_log=LOG, user_week_history=HISTORY)
    )
    detail_plans = [plan for plan in plans_written_to("/daily") if "username" in plan]
    assert len(detail_plans) == 3 and not any(
        "Exchange" in plan for plan in detail_plans
    )
    for table in ("/top_event", "/p_values"):
        assert [plan.count("Exchange") for plan in plans_written_to(table)] == [1, 1, 1]
