"""Identity resolution for accounts that have used the same browser."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickledger.functions.text import extract_company
from clickledger.operators import kernels
from clickledger.operators.skew import join_lookup
from clickledger.sources.scratch import materialize


def connected_components(
    edges: DataFrame, max_partitions: int | None = None
) -> DataFrame:
    """Rewrite edges from ``high`` to a smaller ``low`` to point at each component's minimum node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). They shorten paths geometrically and never add edges.
    If ``max_partitions`` is given, each step's output has at most that many partitions and files.
    """
    high = F.col("high")
    low = F.col("low")
    lowest = F.col("lowest")

    def with_min_neighbour(join_key: str) -> DataFrame:
        neighbours = edges.groupBy(high.alias(join_key)).agg(F.min(low).alias("lowest"))
        return join_lookup(
            edges, _maybe_coalesce(neighbours, max_partitions), [join_key], "left"
        )

    edges = materialize(_maybe_coalesce(edges.distinct(), max_partitions))
    while not _has_converged(edges, max_partitions):
        large_star = with_min_neighbour("low").select(
            high, F.coalesce(lowest, low).alias("low")
        )
        edges = materialize(_maybe_coalesce(large_star.distinct(), max_partitions))
        other_end = F.when(low == lowest, high).otherwise(low).alias("high")
        small_star = with_min_neighbour("high").select(other_end, lowest.alias("low"))
        edges = materialize(_maybe_coalesce(small_star.distinct(), max_partitions))
    return edges


def _maybe_coalesce(df: DataFrame, max_partitions: int | None) -> DataFrame:
    return df if max_partitions is None else df.coalesce(max_partitions)


def _has_converged(edges: DataFrame, max_partitions: int | None) -> bool:
    """Return whether every node that appears as ``high`` has exactly one edge."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "name")
    )
    nodes = endpoints.groupBy("name").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("links")
    )
    unconverged = nodes.filter((F.col("is_high") == 1) & (F.col("links") > 1))
    return _maybe_coalesce(unconverged, max_partitions).isEmpty()


def _browser_links(visits: DataFrame) -> DataFrame:
    """Link accounts to each shared browser's minimum username, giving O(n) edges, not O(n^2)."""
    visits = visits.filter(F.col("anonymousid") != "")
    shared_browsers = (
        visits.groupBy("anonymousid")
        .agg(F.min("username").alias("low"), F.count("*").alias("accounts"))
        .filter(F.col("accounts") > 1)
    )
    edges = (
        join_lookup(visits, shared_browsers, ["anonymousid"])
        .select(F.col("username").alias("high"), "low")
        .filter(F.col("high") != F.col("low"))
    )
    # Browsers are mostly shared within a company. Co-locating each company's edges lets most
    # components resolve within one batch, without a join.
    company = extract_company(F.col("low"))
    return (
        edges.withColumn(
            "home", F.coalesce(company, extract_company(F.col("high")), "low")
        )
        .hint("rebalance", "home")
        .sortWithinPartitions("home")
        .drop("home")
        .mapInArrow(kernels.shorten_links, "high string, low string")
    )


def stitch_identities(events: DataFrame) -> DataFrame:
    """Return each username with its component's minimum username and size, and resolved company.

    An account without a company inherits its component's company, if there is exactly one.
    """
    visits = materialize(events.select("username", "anonymousid").distinct())
    roots = connected_components(_browser_links(visits)).toDF("username", "root")
    accounts = materialize(
        visits.select("username")
        .distinct()
        .join(roots, "username", "left")
        .select(
            "username",
            F.coalesce("root", "username").alias("identity"),
            extract_company(F.col("username")).alias("company"),
        )
    )
    components = accounts.groupBy("identity").agg(
        F.count("*").alias("accounts"),
        F.when(F.min("company") == F.max("company"), F.min("company")).alias(
            "only_company"
        ),
    )
    resolved_company = F.coalesce("company", "only_company").alias("resolved_company")
    with_component = join_lookup(accounts, components, ["identity"])
    return with_component.select("username", "identity", "accounts", resolved_company)
