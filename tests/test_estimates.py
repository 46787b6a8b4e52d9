"""Check that each estimate matches the exact result within its documented error bound."""

from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickledger.operators import similarity, sketches
from clickledger.plans import estimates
from clickledger.plans.common_sql import CLEAN, LOG_SIZES, USER_WEEKS
from tests.helpers import click, make_df, rows, sql_rows


@pytest.fixture(params=["sample", "awkward"])
def source(request):
    return request.getfixturevalue(request.param)


def sets_by_key(source, select_sql):
    sets = defaultdict(set)
    for key, member in sql_rows(source, f"WITH {CLEAN} {select_sql}"):
        sets[key].add(member)
    return sets


def test_active_users(spark, source):
    event_counts, users = Counter(), defaultdict(set)
    for company, user, day in sql_rows(
        source, f"WITH {CLEAN} SELECT company, username, day FROM attributed"
    ):
        starts = {
            "week": day - timedelta(day.weekday()),
            "month": day.replace(day=1),
            "all": None,
        }
        for key in (
            (*period, scope) for period in starts.items() for scope in (company, None)
        ):
            event_counts[key] += 1
            users[key].add(user)
    actual = rows(estimates.approx_active_users(spark, source))
    assert (
        len(actual) == len(event_counts)
        and {row[:3]: row[3] for row in actual} == event_counts
    )
    for *key, _, estimate in actual:
        assert estimate == pytest.approx(len(users[tuple(key)]), rel=0.05, abs=1)


def test_stored_sketches_retain_days_removed_from_log(spark, source_with, destination):
    for day, names in (
        ("2024-01-01", "uv"),
        ("2024-01-02", "vw"),
        ("2024-01-02", "vw"),
    ):
        source = source_with(
            usage_log=[click(f"{name}@x.example", day) for name in names]
        )
        result_df = estimates.approx_active_users(spark, source, destination)
    assert set(rows(result_df, "events", "approx_users")) == {(4, 3)}


def test_audience_overlap(spark, source):
    audiences = sets_by_key(source, "SELECT event_name, username FROM clean")
    actual = rows(estimates.approx_module_audience_overlap(spark, source))
    assert actual == [
        (a, b, len(audiences[a] | audiences[b]), len(audiences[a] & audiences[b]))
        for a, b in combinations(sorted(audiences), 2)
    ]


def test_user_estimates_when_cardinality_exceeds_sketch_capacity(spark):
    audiences = {
        "a": range(120_000),
        "b": range(80_000, 200_000),
        "c": range(199_000, 201_000),
    }
    modules = F.array(
        *(F.when(F.col("id").between(r[0], r[-1]), m) for m, r in audiences.items())
    )
    events = spark.range(201_000).select(
        F.concat(F.col("id").cast("string"), F.lit("@x.example")).alias("username"),
        F.explode(F.array_compact(modules)).alias("event_name"),
        F.date_add(F.lit("2024-01-01"), (F.col("id") % 5).cast("int")).alias(
            "event_time"
        ),
    )
    for a, b, approx_union, approx_intersection in rows(
        sketches.audience_overlap(events)
    ):
        exact_union = len({*audiences[a], *audiences[b]})
        assert approx_union == pytest.approx(exact_union, rel=0.05)
        assert approx_intersection == pytest.approx(
            len({*audiences[a]} & {*audiences[b]}), abs=0.05 * exact_union
        )
    user_counts = rows(
        sketches.users_per_period(sketches.daily_user_sketches(events)), "approx_users"
    )
    assert user_counts == [(pytest.approx(201_000, rel=0.05),)] * 6


def test_activity_quartiles(spark, source):
    statement = f"""
        WITH {USER_WEEKS}, {LOG_SIZES}
        SELECT group_size, week, metric, list(amount)
        FROM (UNPIVOT active_weeks ON COLUMNS('^a') INTO NAME metric VALUE amount)
        JOIN log_sizes USING (company) GROUP BY ALL"""
    groups = {row[:3]: np.array(row[3]) for row in sql_rows(source, statement)}
    actual = rows(estimates.approx_activity_quartiles(spark, source))
    assert [row[:4] for row in actual] == sorted(
        (*key, len(groups[key])) for key in groups
    )
    for row in actual:
        values = groups[row[:3]]
        for quantile, estimate in zip((0.25, 0.5, 0.75), row[4:]):
            assert estimate in values
            assert (
                (values < estimate).mean() - 0.01
                <= quantile
                <= (values <= estimate).mean() + 0.01
            )


def assert_frequent_values(actual, counts):
    total = sum(counts.values())
    assert {value for value, n in counts.items() if n >= 0.002 * total} <= {
        r[0] for r in actual
    }
    for value, estimate, reported_total in actual:
        assert reported_total == total and counts[value] >= 0.001 * total
        assert estimate == pytest.approx(counts[value], abs=0.001 * total)


def test_frequent_values(spark, source):
    statement = f"WITH {CLEAN} SELECT properties_value FROM clean"
    counts = Counter(
        value for (value,) in sql_rows(source, statement) if value is not None
    )
    assert_frequent_values(
        rows(estimates.approx_frequent_values(spark, source)), counts
    )


def test_frequent_values_when_long_tail_exceeds_sketch_capacity(spark):
    row_id = F.col("id")
    value = F.when(row_id % 4 == 0, -F.floor(F.log2(row_id + 1))).otherwise(row_id)
    events = spark.range(400_000, numPartitions=5).select(value.cast("string"))
    counts = Counter(events.toArrow().column(0).to_pylist())
    assert_frequent_values(
        rows(sketches.frequent_values(events.toDF("properties_value"))), counts
    )


@pytest.mark.parametrize("per_block", [similarity.COMPANIES_PER_BLOCK, 4])
def test_similar_companies_returns_qualifying_peers_up_to_limit(
    spark, source, monkeypatch, per_block
):
    monkeypatch.setattr(similarity, "COMPANIES_PER_BLOCK", per_block)
    modules_by_company = sets_by_key(
        source, "SELECT company, event_name FROM attributed"
    )
    qualifying = {
        (company, peer, len(left & right), len(left & right) / len(left | right))
        for company, left in modules_by_company.items()
        for peer, right in modules_by_company.items()
        if peer != company and 2 * len(left & right) >= len(left | right)
    }
    actual = rows(estimates.approx_similar_companies(spark, source))
    assert actual and set(actual) <= qualifying and len(set(actual)) == len(actual)
    peer_counts = Counter(pair[0] for pair in qualifying)
    assert Counter(pair[0] for pair in actual) == {
        name: min(n, 5) for name, n in peer_counts.items()
    }


@pytest.mark.parametrize("per_block", [similarity.COMPANIES_PER_BLOCK, 200])
def test_many_identical_companies_get_five_peers_each(spark, monkeypatch, per_block):
    monkeypatch.setattr(similarity, "COMPANIES_PER_BLOCK", per_block)
    usage = [(f"company {i}", module) for i in range(2500) for module in "xy"]
    peers = similarity.similar_companies(
        make_df(spark, usage, "company string, event_name string")
    )
    exact_matches = peers.filter("peer != company AND jaccard = 1").distinct()
    assert rows(exact_matches.groupBy("company").count(), "count") == [(5,)] * 2500


def test_candidate_pairs_scale_linearly_when_peers_are_rare(spark):
    def count_candidate_pairs(num_companies):
        rng = np.random.default_rng(0)
        usage = [
            (f"company {i}", f"module {module}")
            for i in range(num_companies)
            for module in ["home", "menu", *rng.choice(num_companies, 6, replace=False)]
        ]
        sets_df = similarity.module_sets(
            make_df(spark, usage, "company string, event_name string")
        )
        probe_df, index_df = similarity.prefix_buckets(sets_df, sets_df, 0.5)
        return (
            probe_df.select(similarity.BUCKET_KEYS)
            .join(index_df, similarity.BUCKET_KEYS)
            .count()
        )

    assert count_candidate_pairs(4000) < 5 * count_candidate_pairs(1000) < 1000**2 / 4


def generate_random_usage(spark, sizes, catalog_size):
    """Return random module sets of the given sizes as a dict keyed by company and a DataFrame."""
    rng = np.random.default_rng(0)
    modules_by_company = {
        f"company {i}": {
            f"module {n}" for n in rng.choice(catalog_size, size, replace=False)
        }
        for i, size in enumerate(sizes)
    }
    usage = [
        (company, module)
        for company, modules in modules_by_company.items()
        for module in modules
    ]
    return modules_by_company, make_df(
        spark, usage, "company string, event_name string"
    )


def test_candidate_pairs_scale_linearly_with_fixed_catalog(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COMPANIES_PER_BLOCK", 8)

    def count_candidate_pairs(num_companies):
        sets_df = similarity.module_sets(
            generate_random_usage(spark, [6] * num_companies, 300)[1]
        )
        probe_df, index_df = similarity.split_oversized_buckets(
            *similarity.prefix_buckets(sets_df, sets_df, 0.5)
        )
        return (
            probe_df.select(similarity.BUCKET_KEYS)
            .join(index_df, similarity.BUCKET_KEYS)
            .count()
        )

    assert count_candidate_pairs(4000) < 5 * count_candidate_pairs(1000) < 1000**2 / 4


def test_splitting_oversized_buckets_preserves_qualifying_pairs(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COMPANIES_PER_BLOCK", 4)
    modules_by_company, usage_df = generate_random_usage(
        spark, [1, 2, 3, 4, 5, 6, 8] * 200, 40
    )
    sets_df = similarity.module_sets(usage_df)
    buckets = similarity.prefix_buckets(sets_df, sets_df, 0.5)

    def get_candidate_pairs(probe_df, index_df):
        pairs_df = probe_df.join(
            index_df.selectExpr("company AS peer", "bucket"), "bucket"
        )
        return set(rows(pairs_df, "company", "peer"))

    qualifying = {
        (company, peer)
        for company, left in modules_by_company.items()
        for peer, right in modules_by_company.items()
        if 2 * len(left & right) >= len(left | right)
    }
    split_pairs = get_candidate_pairs(*similarity.split_oversized_buckets(*buckets))
    assert qualifying <= split_pairs and 3 * len(split_pairs) < len(
        get_candidate_pairs(*buckets)
    )


def test_similar_companies_finds_all_peers_with_split_buckets(spark, monkeypatch):
    monkeypatch.setattr(similarity, "COMPANIES_PER_BLOCK", 12)
    modules_by_company, usage_df = generate_random_usage(spark, [1, 3, 4, 4] * 100, 30)
    qualifying = [
        (company, peer, len(left & right))
        for company, left in modules_by_company.items()
        for peer, right in modules_by_company.items()
        if peer != company and 2 * len(left & right) >= len(left | right)
    ]
    result_df = similarity.similar_companies(usage_df, top=len(modules_by_company))
    assert Counter(rows(result_df, "company", "peer", "shared_modules")) == Counter(
        qualifying
    )
