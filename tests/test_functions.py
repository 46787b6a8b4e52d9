import pytest
from pyspark.sql import functions as F

from clickledger.functions import measures, text, times
from tests.helpers import to_datetime, make_df


def evaluate(spark, column_fn, inputs, data_type="string"):
    """Apply a column function and return a dict mapping each input to its result."""
    input_df = make_df(spark, [(value,) for value in inputs], f"value {data_type}")
    return dict(input_df.select("value", column_fn(F.col("value"))).collect())


COMPANIES = {
    "ann@Acme.example": "acme",
    "bo@My-firm.example": "my",
    "cy@mail.acme.example": "mail",
    "di@-x.example": "-x",
    "ed@@acme.example": "acme",
    "flo@ acme.example": " acme",
    "gus@CAFÉ_9.example": "café_9",
    "hal@\racme.example": "\racme",
    "ida@..@second.example": "second",
    "noi@บริษัท.example": "บร",
    "jo@\nacme.example": None,
    "fay@": None,
    "anon": None,
    "": None,
}


def test_extract_company_returns_first_word_of_domain(spark):
    assert evaluate(spark, text.extract_company, COMPANIES) == COMPANIES


def test_has_company_agrees_with_extract_company(spark):
    expected = {
        username: company is not None for username, company in COMPANIES.items()
    }
    assert evaluate(spark, text.has_company, COMPANIES) == expected


def test_values_keep_only_thai_and_ascii_letters(spark):
    expected = {
        "Plan A-1": "PlanA",
        "123": "",
        "แบบ ๑": "แบบ๑",
        "฿50": "฿",
        "café\U0001f44d": "caf",
    }
    assert evaluate(spark, text.keep_thai_latin, expected) == expected


@pytest.mark.parametrize(
    ("patterns", "matching"),
    [
        ([], set()),
        (["b.c"], {"ab.c", "bxc", "b\rc"}),
        ([r"b\.c"], {"ab.c"}),
        (["^b", "B"], {"bxc", "b\rc", "b\nc", "BXC"}),
        (["...."], {"ab.c"}),
    ],
)
def test_patterns_are_unanchored_case_sensitive_regexes(spark, patterns, matching):
    names = ["ab.c", "bxc", "b\rc", "b\nc", "BXC", ""]
    actual = evaluate(spark, lambda name: text.matches_any(name, patterns), names)
    assert actual == {name: name in matching for name in names}


def test_size_tier_boundaries(spark):
    tiers = {1: 1, 2: 1, 3: 2, 6: 2, 7: 3, 12: 3, 13: 4, None: None}
    assert evaluate(spark, measures.size_tier, tiers, "long") == tiers


def test_week_labels_round_trip(spark):
    assert evaluate(spark, times.week_label, [2, 10], "int") == {
        2: "week_2",
        10: "week_10",
    }
    week_numbers = {"week_2": 2, "week_10": 10, "w3 of 7": 3, "week_": None}
    assert evaluate(spark, times.week_number, week_numbers) == week_numbers


def test_parse_tracker_time_preserves_wall_clock_time(spark):
    expected = {
        "2024-03-10T02:30:00Z": to_datetime("2024-03-10 02:30"),
        "2024-02-29 23:59:59.5+07:00": to_datetime("2024-02-29 23:59:59.500"),
        "2024-01-01T00:00:00.000001-03:30": to_datetime("2024-01-01 00:00:00.000001"),
        "2023-02-29T00:00:00": None,
        "2024-01-01T24:00:00": None,
        "2024-01-01T00:00:60": None,
        "2024-01-01T00:00:00.1234567": None,
        "2024-01-01T00:00:00+0700": None,
        "2024-01-01T00:00:00\n": None,
        "0000-01-01T00:00:00": None,
        "2024-01-01": None,
        "": None,
    }
    assert evaluate(spark, times.parse_tracker_time, expected) == expected
