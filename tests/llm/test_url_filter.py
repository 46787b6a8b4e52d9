"""Tests for URL filtering. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations, product

import pytest
from pyspark.sql import functions as F

from clickledger.llm import queries, url_filter
from clickledger.operators import skew
from tests.llm.corpus import write_source

EXAMPLES = "url string, blocked boolean"


def mine_rules(examples, **options):
    rules = url_filter.mine_block_rules(examples, **options).collect()
    unique_rules = {frozenset(rule.tokens) for rule in rules}
    assert len(unique_rules) == len(rules)
    return unique_rules


def reference_rules(examples):
    baskets = examples.select(
        url_filter.tokenize_url(F.col("url")), "blocked"
    ).collect()
    counts = Counter(
        (frozenset(subset), blocked)
        for tokens, blocked in baskets
        for size in range(1, len(tokens) + 1)
        for subset in combinations(tokens, size)
    )
    qualifying = {
        s for s, _ in counts if counts[s, True] >= max(10, 9 * counts[s, False])
    }
    return {
        rule for rule in qualifying if not any(other < rule for other in qualifying)
    }


def test_classify_urls_uses_longest_match_and_falls_back_to_mined_rules(spark):
    examples = [
        (f"http://casino.{s}.example/{n}", True) for s in "abcdef" for n in range(3)
    ]
    examples += [(f"http://{s}.example/{n}", False) for s in "abcdef" for n in range(9)]
    examples += [(None, True), ("http://casino.example/", None)]
    mined_rules = url_filter.mine_block_rules(spark.createDataFrame(examples, EXAMPLES))
    cases = [
        (
            "x://WWW.Example.com/en/?a#b",
            "www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        (
            "http://casino.example.com/EN/",
            "casino.example.com",
            "/EN/",
            "com/",
            "allow",
        ),
        (
            "x://É.example.net/es/a://b",
            "É.example.net",
            "/es/a://b",
            "net/es/",
            "block",
        ),
        ("http://example.com?a=/en/", "example.com", "", None, "allow"),
        ("http://intranet/es/", "intranet", "/es/", None, "allow"),
        ("http://new-casino7.example", "new-casino7.example", "", None, "block"),
        ("example.com/en/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = spark.createDataFrame(
        [(None, case[0], "extra", "extra") for case in cases],
        "page_id long, url string, host string, mined string",
    )
    actual = url_filter.classify_urls(pages, queries.URL_LIST, mined_rules).collect()
    assert Counter(row[1:5] for row in actual) == Counter(case[1:] for case in cases)


def test_mined_rules_are_minimal_high_confidence_itemsets(spark):
    urls = [
        (
            f"x://{site}.example/{topic}/{n}?{key}",
            site == "spam" or (topic, key) == ("ads", "ref"),
        )
        for site, topic, key in product(
            ("spam", "news", "shop"), ("ads", "art"), ("ref", "page")
        )
        for n in range(5)
    ]
    examples = spark.createDataFrame(urls, EXAMPLES)
    rules = mine_rules(examples)
    assert rules == reference_rules(examples)
    assert rules == {frozenset({"host:spam"}), frozenset({"path:ads", "query:ref"})}


@pytest.mark.parametrize("basket_tokens", [2, 10])
def test_mines_all_rules_when_urls_exceed_basket_size(spark, basket_tokens):
    rng = random.Random(0)
    paths = [rng.sample("abcdefgh", rng.randint(1, 6)) for _ in range(400)]
    urls = [
        (f"x://site/{'/'.join(path)}/{n}", {*"abc"} <= {*path} or {*"gh"} <= {*path})
        for n, path in enumerate(paths)
    ]
    examples = spark.createDataFrame(urls, EXAMPLES)
    rules = mine_rules(examples, basket_tokens=basket_tokens)
    assert rules == reference_rules(examples)
    assert frozenset({"path:a", "path:b", "path:c"}) in rules


def test_mines_rule_among_many_tokens_with_higher_block_rates(spark):
    path = "/".join(map("".join, product("abcdef", repeat=2)))
    cases = [
        (f"{path}/ads/ref", True),
        (path, False),
        *[("ads", False), ("ref", False)] * 2,
    ]
    urls = [
        (f"x://site/{prefix}/{n}", blocked)
        for n, (prefix, blocked) in enumerate(cases * 12)
    ]
    rules = mine_rules(spark.createDataFrame(urls, EXAMPLES))
    assert frozenset({"path:ads", "path:ref"}) in rules
    assert Counter(map(len, rules)) == {2: 1 + 2 * 36}


def test_long_urls_do_not_cause_combinatorial_explosion(spark):
    path = "/".join(map("".join, product("abcdefghij", repeat=2)))
    urls = [(f"http://x.example/{path}/{n}", True) for n in range(12)]
    examples = spark.createDataFrame(urls, EXAMPLES)
    assert {
        len(rule.tokens) for rule in url_filter.mine_block_rules(examples).collect()
    } == {1}


def test_block_rules_are_mined_from_labels_not_url_list(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", -1)
    hosts = (
        ["blog.example.com"] * 400
        + ["blog.example.org"] * 20
        + ["casino.example.org"] * 40
    )
    pages = [(n, f"http://{host}/en/{n}") for n, host in enumerate(hosts)]
    pages.append((len(hosts), "http://casino.example.org/" + "long/" * 20_000))
    pages_df = spark.createDataFrame(pages, "page_id long, url string")
    pages_df.write.parquet(f"{tmp_path}/pages.parquet")
    labels = [(n, int("casino" not in host), 0) for n, host in enumerate(hosts)]
    result_df = queries.url_verdicts(spark, write_source(tmp_path, [], labels))
    assert Counter(
        result_df.select("host", "verdict", "held_out_precision").collect()
    ) == {
        ("blog.example.com", "block", None): 400,
        ("blog.example.org", "allow", None): 20,
        ("casino.example.org", "block", 1.0): 41,
    }


def test_each_page_is_classified_exactly_once(spark, sample):
    rows = queries.url_verdicts(spark, sample).collect()
    pages = queries.read_table(spark, sample, "pages").select("page_id").collect()
    assert sorted(row[:1] for row in rows) == sorted(pages)
    verdict_by_rule = {rule.host + rule.path: rule.verdict for rule in queries.URL_LIST}
    for row in rows:
        assert row.verdict == verdict_by_rule.get(
            row.rule, "block" if row.mined_rule else "allow"
        )
