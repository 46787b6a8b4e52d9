"""Small input tables covering many edge cases. All data is synthetic.

Timestamps fall on a half-hour grid, plus or minus a microsecond, so they often land exactly on
session, day, window and week boundaries.
"""

import json
import random
from datetime import datetime, timedelta

from tests.helpers import click

LATEST_TIME = datetime(2024, 3, 15, 12)
TICK = timedelta(microseconds=1)
HALF_HOUR = timedelta(minutes=30)

COMPANY_USERS = {
    "alder": 2,
    "birchalder": 3,
    "cedar": 7,
    "dogwood": 14,
    "elm": 6,
    "fizz": 1,
}
EDGE_CASE_USERS = [
    None,
    "",
    "a",
    "A",
    "0",
    "opaque-alder",
    "no-domain@",
    "qa@vendor.example",
    "qa@vendorXexample",
    "qa@vendor\rexample",
    "qa@vendor\nexample",
    "baaad@freemail.example",
    "isaaac@elm.example",
    "U1@ELM.example",
    "ed@@elm.example",
    "walder@elm.other.example",
    "walder@fizz.example",
    "bo@my-firm.example",
    "cy@my-shop.example ",
    "di@ gap.example",
    "gus@café.example",
    "noi@ไทย.example",
]
EVENT_NAMES = [
    None,
    None,
    "",
    "Signin",
    "Signin",
    "signin",
    "Signin ยืนยัน",
    "ยืนยันใบ",
    "Open",
    "Open",
    "open ",
    "caf\u00e9",
    "cafe\u0301",
    "two\nlines",
    "～",
    "\U0001f600",
    *(f"Module {number}" for number in range(8)),
]
PROPERTY_VALUES = [
    None,
    None,
    "None",
    "",
    "123",
    "Plan A-1",
    "PlanA",
    "แบบฟอร์ม ๑",
    "฿50",
    "\U0001f44d",
]


def _generate_usage_log(rng):
    users = [
        f"u{i}@{name}.example"
        for name, size in COMPANY_USERS.items()
        for i in range(size)
    ]
    log = []
    for user in users + EDGE_CASE_USERS:
        min_days_ago, max_days_ago = rng.choice(
            [(1, 80), (1, 80), (1, 5), (20, 80), (1, 45)]
        )
        browsers = [None, "", f"own {user}", f"shared {rng.randrange(30)}"]
        for _ in range(rng.choice([2, 8, 30])):
            day = LATEST_TIME - timedelta(days=rng.randint(min_days_ago, max_days_ago))
            time = day + rng.choice([-24, -1, 0, 22]) * HALF_HOUR
            for _ in range(rng.randint(1, 7)):
                time += rng.choice(
                    [0 * TICK, TICK, HALF_HOUR / 7, HALF_HOUR, HALF_HOUR + TICK]
                )
                received = time + timedelta(days=rng.choice([0] * 8 + [-1, 1, 12]))
                event_time = None if rng.random() < 0.02 else time
                event_fields = map(rng.choice, (EVENT_NAMES, PROPERTY_VALUES, browsers))
                log.append(
                    click(
                        user, event_time, *event_fields, received, rng.randrange(3000)
                    )
                )
    redelivered = [
        (*row[:-1], row[-1] + timedelta(days=40)) for row in rng.sample(log, 40)
    ]
    boundary_events = [
        click("edge@birch.example", LATEST_TIME - timedelta(hours=hours) + ticks * TICK)
        for hours, ticks in [
            (144, 0),
            (144, -1),
            (168, 0),
            (168, 1),
            (336, 0),
            (504, -1),
        ]
    ]
    return [
        *log,
        *rng.sample(log, 40),
        *redelivered,
        *boundary_events,
        click("u0@cedar.example", "2024-03-10 02:30", "Module 0", "x7" * 15_000),
        click("opaque-alder", "2024-01-05", "Fired without a company"),
        click("qa@vendor.example", LATEST_TIME, "Fired by staff"),
    ]


def _generate_landing_lines(rng, log):
    payloads = [
        None,
        "",
        "[]",
        "null",
        "7",
        "timed out",
        "{}",
        '{"messageId":1} and more',
    ]
    for message, user, time, event, value, browser, received in rng.sample(log, 150):
        tz_suffix = rng.choice(["", "Z", "+07:00", "-03:30"])
        fields = {
            "messageId": rng.choice(
                [message, 2**40 + message % 40, 2**40 + message % 40, "7"]
            ),
            rng.choice(["userId", "userID"]): user,
            "originalTimestamp": time and time.isoformat(rng.choice("T ")) + tz_suffix,
            "event": event,
            "properties_value": rng.choice([value, True, 5, {"k": [1]}]),
            "anonymousId": browser,
            "receivedAt": rng.choice(
                [received.isoformat()] * 9 + [None, "2024-02-30T00:00:00"]
            ),
        }
        text = json.dumps(fields, ensure_ascii=rng.random() < 0.5)
        payloads.append(text[:-9] if rng.random() < 0.05 else text)
    payloads += rng.sample(payloads, 20)
    return [
        (line, f"hour-{line // 50}.json", payload)
        for line, payload in enumerate(payloads)
    ]


def _generate_histories(rng):
    users, tiers, champions = [], [], []
    for company in ("alder", "cedar", "dogwood", "elm", "gone", "my"):
        members = []
        for week in range(rng.randint(0, 1), 12):
            if rng.random() < 0.15:
                continue
            if not members or rng.random() < 0.6:
                user_ids = rng.choices(range(12), k=rng.randrange(4))
                usernames = [f"u{user_id}@{company}.example" for user_id in user_ids]
                members = [(name, rng.randrange(2), 1, 5) for name in usernames] or [
                    ("0", 0, 0, 0)
                ]
            size, tier = rng.choice([(2, 1), (3, 2), (3, 2), (13, 4), (7, 1)])
            size_and_tier = rng.choice(
                [(size, tier)] * 4 + [(None, tier), (size, None)]
            )
            users += [(company, *member, *size_and_tier, week) for member in members]
            totals = [sum(column) for column in list(zip(*members))[1:]]
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                week_number = rng.choice([max(week, 1)] * 8 + [None])
                report = rng.choice([f"g{tier}"] * 8 + ["g1", "../รายงาน " * 30])
                tiers.append((report, company, week_number, *totals, size, tier))
                report = rng.choice(["metric_g1", "metric_g1", "metric_g2", ""])
                champions.append(
                    (report, company, week_number, *totals, *size_and_tier[::-1])
                )
    users.append(("only placeholders", "0", 0, 0, 0, None, None, 3))
    champions.append(("metric_g3", "only null weeks", None, 1, 1, 1, 1, 1))
    for tied_sizes in [(4, None), (1, 3), (2, 3)]:
        champions.append(("metric_g2", "gone", 12, 0, 0, 1, *tied_sizes))
    return [list(dict.fromkeys(table)) for table in (users, tiers, champions)]


def generate_edge_case_tables(seed=7):
    rng = random.Random(seed)
    log = _generate_usage_log(rng)
    users, tiers, champions = _generate_histories(rng)
    return {
        "usage_log": log,
        "landing_lines": _generate_landing_lines(rng, log),
        "module_catalog": [("Signin",), ("Open",), ("Retired",), ("",)],
        "user_week_history": users,
        "tier_week_history": tiers,
        "champion_week_history": champions,
        "champion_routes": [
            ("alder", "metric_g1"),
            ("birch", "metric_g2"),
            ("birchalder", "metric_g2"),
            ("dogwood", "metric_g1"),
            ("fizz", "metric extra"),
            ("never seen", "metric_g4"),
        ],
    }
