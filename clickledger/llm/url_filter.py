"""Allow or block URLs with curated and mined rules, using only built-in Spark functions.

FP-growth finds the URL token itemsets that occur mostly in blocked examples. The curated list
always takes precedence; mined rules decide the URLs that it does not cover.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clickledger.operators.skew import materialize_lookup, join_lookup
from clickledger.sources.schemas import empty_table
from clickledger.sources.scratch import materialize

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "tokens array<string>, anchor string, confidence double, support double"
_URL_PARTS_PATTERN = r"://([^/?#]*+)([^?#]*+)([^#]*+)"


class ListedRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def extract_host(url: Column) -> Column:
    """Return the host after the first ``://`` with ASCII letters lowercased; empty if absent."""
    host = F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 1), F.lit(""))
    return F.translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, 2), F.lit(""))


def tokenize_url(url: Column) -> Column:
    """Return a URL's distinct alphabetic tokens, prefixed by component, such as ``host:casino``."""

    def tokenize_component(component: str, group: int) -> Column:
        text = F.lower(
            F.coalesce(F.regexp_extract(url, _URL_PARTS_PATTERN, group), F.lit(""))
        )
        words = F.regexp_extract_all(text, F.lit(r"\p{L}++"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{component}:"), word))

    return F.array_distinct(
        F.concat(
            tokenize_component("host", 1),
            tokenize_component("path", 2),
            tokenize_component("query", 3),
        )
    )


def apply_listed_rules(
    pages: DataFrame, listed_rules: Sequence[ListedRule]
) -> DataFrame:
    """Return page_id, url, host, path, and the longest matching ``rule`` with its ``verdict``.

    Ties on rule length go to the longer host, then to the blocking rule.
    """
    host, path = F.col("host"), F.col("path")
    best_match = F.when(F.lit(False), F.array(F.lit(""), F.lit("")))
    sorted_rules = sorted(
        listed_rules, key=lambda r: (len(r.host + r.path), len(r.host), r.verdict)
    )
    for rule in reversed(sorted_rules):
        is_match = (
            (host == rule.host) | host.endswith(f".{rule.host}")
        ) & path.startswith(rule.path)
        best_match = best_match.when(
            is_match, F.lit([rule.host + rule.path, rule.verdict])
        )
    url = F.col("url")
    parsed = pages.select(
        "page_id",
        "url",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
    )
    return parsed.withColumns({"rule": best_match[0], "verdict": best_match[1]})


def _join_matching_rules(rows: DataFrame, rules: DataFrame) -> DataFrame:
    """Join each row to every ``mined`` rule whose tokens are a subset of the row's ``tokens``.

    The inverted index keys each rule on just one of its tokens, the ``anchor``.
    """
    index = rules.select(
        "anchor", F.struct(*rules.drop("anchor").columns).alias("mined")
    )
    probes = rows.withColumn("anchor", F.explode_outer("tokens"))
    is_subset = F.size(F.array_except("mined.tokens", "tokens")) == 0
    return join_lookup(probes, index, ["anchor"]).filter(is_subset)


def _with_anchor_token(itemsets: DataFrame, frequent_tokens: DataFrame) -> DataFrame:
    """Anchor each distinct itemset on its rarest token to limit join fan-out on common tokens."""
    exploded_tokens = itemsets.select("*", F.explode("tokens").alias("token"))
    rarest_token = F.min(F.struct("urls", "token"))["token"].alias("anchor")
    return (
        join_lookup(exploded_tokens, frequent_tokens, ["token"])
        .groupBy(itemsets.columns)
        .agg(rarest_token)
    )


def _aggregate_block_stats(examples: DataFrame, *keys: str) -> DataFrame:
    """Count total ``urls`` and blocked ``hits`` per key; ``confidence`` is the fraction blocked."""
    return (
        examples.groupBy(*keys)
        .agg(F.count("*").alias("urls"), F.count_if("blocked").alias("hits"))
        .withColumn("confidence", F.col("hits") / F.col("urls"))
    )


def _grow_itemsets(
    examples: DataFrame, seed_stats: DataFrame, min_hits: float, min_confidence: float
) -> DataFrame:
    """Find high-confidence itemsets of the tokens in ``seed_stats``, including all minimal ones.

    Itemsets are extended one token at a time while they are frequent but below ``min_confidence``.
    A token that excludes no allowed example cannot raise confidence at this or any later level, so
    it is pruned. This avoids a combinatorial explosion from tokens that always co-occur.
    """
    token = F.col("token")
    is_confident = F.col("confidence") >= min_confidence
    n_allowed = F.col("urls") - F.col("hits")
    seed_stats = materialize_lookup(seed_stats)
    level = seed_stats.withColumn("tokens", F.array(token))
    confident_itemsets = level.filter(is_confident).select("tokens")
    while not level.filter(~is_confident).isEmpty():
        prefixes = _with_anchor_token(
            level.filter(~is_confident).select("tokens", n_allowed.alias("allowed")),
            seed_stats,
        )
        extensions = (
            _join_matching_rules(examples, prefixes)
            .select("mined", "blocked", F.explode("tokens").alias("token"))
            .filter(token > F.array_max("mined.tokens"))
        )
        level = materialize(
            _aggregate_block_stats(
                join_lookup(extensions, seed_stats, ["token"], "left_semi"),
                "mined",
                "token",
            )
            .filter((F.col("hits") >= min_hits) & (n_allowed < F.col("mined.allowed")))
            .withColumn("tokens", F.array_append("mined.tokens", token))
        )
        confident_itemsets = confident_itemsets.union(
            level.filter(is_confident).select("tokens")
        )
    return confident_itemsets


def mine_block_rules(
    examples: DataFrame,
    min_support: float = 0.002,
    min_examples: int = 10,
    min_confidence: float = 0.9,
    basket_tokens: int = 10,
) -> DataFrame:
    """Mine rules with schema ``RULE_SCHEMA`` from rows of ``url`` and boolean ``blocked``.

    The blocked examples that a rule matches must number at least ``min_examples`` and make up at
    least ``min_support`` of all distinct examples. A rule that is a superset of another is dropped.
    Examples with nulls are ignored, and empty input produces no rules.

    A basket of n tokens has 2^n subsets, so FP-growth gets at most ``basket_tokens`` per URL.
    Itemsets in longer URLs are mined level by level, and every candidate is evaluated on all
    tokens of all examples. The result is therefore independent of ``basket_tokens``.
    """
    tokens = F.col("tokens")
    # URLs are small but expensive to match, so Spark must not coalesce their partitions by size.
    n_partitions = int(examples.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    examples = (
        examples.select("url", "blocked")
        .dropna()
        .distinct()
        .repartition(n_partitions, "url")
    )
    examples = materialize(examples.withColumn("tokens", tokenize_url(F.col("url"))))
    n_examples = examples.count()
    min_hits = max(min_support * n_examples, min_examples)
    exploded_tokens = examples.select(
        "url", "blocked", F.explode(tokens).alias("token")
    )
    frequent_tokens = materialize_lookup(
        _aggregate_block_stats(exploded_tokens, "token").filter(
            F.col("hits") >= min_hits
        )
    )
    tokens_by_confidence = F.sort_array(
        F.collect_list(F.struct("confidence", "token")), asc=False
    )
    baskets = materialize(
        join_lookup(exploded_tokens.filter("blocked"), frequent_tokens, ["token"])
        .groupBy("url")
        .agg(tokens_by_confidence["token"].alias("tokens"))
        .drop("url")
    )
    n_baskets = baskets.count()
    if not n_baskets:
        return empty_table(examples.sparkSession, StructType.fromDDL(RULE_SCHEMA))

    items = baskets.select(F.slice(tokens, 1, basket_tokens).alias("items"))
    itemsets = (
        FPGrowth(minSupport=(min_hits - 1e-6) / n_baskets).fit(items).freqItemsets
    )
    large_basket_tokens = baskets.filter(F.size(tokens) > basket_tokens).select(
        F.explode(tokens).alias("token")
    )
    grown_itemsets = _grow_itemsets(
        examples,
        frequent_tokens.join(large_basket_tokens.distinct(), "token"),
        min_hits,
        min_confidence,
    )
    candidate_rules = _with_anchor_token(
        grown_itemsets.union(itemsets.select(F.sort_array("items"))), frequent_tokens
    )
    confident_rules = materialize(
        _aggregate_block_stats(
            _join_matching_rules(examples, candidate_rules), "mined", "anchor"
        )
        .filter(F.col("confidence") >= min_confidence)
        .select(
            "mined.tokens",
            "anchor",
            "confidence",
            (F.col("hits") / n_examples).alias("support"),
        )
    )
    redundant_rules = _join_matching_rules(
        confident_rules.select("tokens"), confident_rules
    )
    redundant_rules = redundant_rules.filter(
        F.size("mined.tokens") < F.size(tokens)
    ).select("tokens")
    return confident_rules.join(redundant_rules.distinct(), "tokens", "left_anti")


def with_precision(rules: DataFrame, held_out: DataFrame) -> DataFrame:
    """Add each rule's ``held_out_precision``, which is null if it matches no held-out example."""
    examples = held_out.select("url", "blocked").dropna().distinct()
    matches = _join_matching_rules(
        examples.withColumn("tokens", tokenize_url(F.col("url"))), rules
    )
    rule_precision = _aggregate_block_stats(matches, "mined").selectExpr(
        "mined.tokens", "confidence AS held_out_precision"
    )
    return rules.join(rule_precision, "tokens", "left")


def classify_urls(
    pages: DataFrame, listed_rules: Sequence[ListedRule], mined_rules: DataFrame
) -> DataFrame:
    """Return page_id, host, path, rule, verdict, mined_rule and confidence for every row.

    ``mined_rule`` is the highest-confidence matching mined rule, with ties broken by higher support
    and then by the tokens that sort last. It blocks the page unless a listed ``rule`` matches. A URL
    that is null or has no ``://`` gets an empty host and path and is allowed. Verdicts depend only
    on the URL, so null ids and duplicate rows need no special handling. URLs are never truncated,
    and empty input produces no rows. Rule columns beyond ``RULE_SCHEMA`` are appended.
    """
    page_key = F.struct("page_id", "url").alias("page")
    tokenized_pages = pages.select(
        "page_id", "url", tokenize_url(F.col("url")).alias("tokens")
    )
    extra_columns = mined_rules.drop(*StructType.fromDDL(RULE_SCHEMA).names).columns
    sortable_rules = mined_rules.select(
        "confidence", "support", "tokens", "anchor", *extra_columns
    )
    best_matches = (
        _join_matching_rules(tokenized_pages, sortable_rules)
        .groupBy(page_key)
        .agg(F.max("mined").alias("mined"))
    )
    mined_verdict = F.when(F.col("mined").isNull(), ALLOW).otherwise(BLOCK)
    return (
        apply_listed_rules(pages, listed_rules)
        .select("*", page_key)
        .join(best_matches, "page", "left")
        .select(
            "page_id",
            "host",
            "path",
            "rule",
            F.coalesce("verdict", mined_verdict).alias("verdict"),
            F.array_join(F.sort_array("mined.tokens"), " ").alias("mined_rule"),
            F.col("mined.confidence").alias("confidence"),
            *(f"mined.{name}" for name in extra_columns),
        )
    )
