"""Random walks on the module transition graph.

Counting transitions dominates the cost and yields graphs bounded by the catalog size squared.
PageRank picks a strategy by graph size: small graphs are iterated within a single task, and larger
ones with distributed joins. Both give the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickledger.functions.text import matches
from clickledger.operators import kernels
from clickledger.operators.matrices import SparseMatrix
from clickledger.operators.skew import bucket_count, hash_bucket, join_lookup
from clickledger.sources.scratch import materialize

STEPS_PER_TASK = 250_000

_NODE_KEYS = ["company", "event_name"]


def page_rank(
    transitions: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank of each company's modules from its transition counts.

    Self-loops and session exits are not treated as edges. Dangling nodes distribute their score
    uniformly, so each company's scores sum to 1.
    """
    transitions = materialize(transitions)
    graph_sizes = transitions.groupBy("company").count()
    total_size, max_size = graph_sizes.agg(F.sum("count"), F.max("count")).first()

    def rank_in_memory(graphs: DataFrame) -> DataFrame:
        block = hash_bucket(bucket_count(total_size or 0, STEPS_PER_TASK), "company")
        return (
            graphs.withColumn("block", block)
            .groupBy("block")
            .applyInArrow(
                lambda table: kernels.page_ranks(table, iterations, damping),
                "company string, event_name string, score double",
            )
        )

    if (max_size or 0) <= STEPS_PER_TASK:
        return rank_in_memory(transitions)
    oversized = materialize(graph_sizes.filter(F.col("count") > STEPS_PER_TASK))
    small = join_lookup(transitions, oversized, ["company"], "left_anti")
    large = join_lookup(transitions, oversized, ["company"], "left_semi")
    return rank_in_memory(small).unionByName(
        _page_rank_by_joins(large, iterations, damping)
    )


def _page_rank_by_joins(
    transitions: DataFrame, iterations: int, damping: float
) -> DataFrame:
    transitions = transitions.withColumnRenamed("from_event", "event_name")
    nodes = materialize(transitions.select(_NODE_KEYS).distinct())
    out_weight = F.sum("transitions").over(Window.partitionBy(_NODE_KEYS))
    edges = materialize(
        transitions.filter(F.col("to_event") != F.col("event_name")).select(
            *_NODE_KEYS, "to_event", (F.col("transitions") / out_weight).alias("share")
        )
    )
    zero_inflows = nodes.withColumn("inflow", F.lit(0.0))

    def redistribute_residual(inflows: DataFrame) -> DataFrame:
        residuals = inflows.groupBy("company").agg(
            ((1 - F.sum("inflow")) / F.count("*")).alias("rest")
        )
        score = (F.col("inflow") + F.col("rest")).alias("score")
        return join_lookup(inflows, residuals, ["company"]).select(*_NODE_KEYS, score)

    scores = redistribute_residual(zero_inflows)
    for _ in range(iterations):
        flow = damping * F.col("score") * F.col("share")
        flows = zero_inflows.union(
            edges.join(scores, _NODE_KEYS).select("company", "to_event", flow)
        )
        inflows = flows.groupBy(_NODE_KEYS).agg(F.sum("inflow").alias("inflow"))
        scores = redistribute_residual(materialize(inflows))
    return scores


def reach_probability(transitions: DataFrame, goal_pattern: str) -> DataFrame:
    """Compute the probability of reaching a goal before the session ends, per label and module.

    ``transitions`` holds transition probabilities by label; goals are the events that match
    ``goal_pattern``. The probabilities x solve (I - Q) x = g, where Q holds the transitions from
    non-goal nodes and g is 1 at each goal. The solution is unique because every session ends.
    """

    def node_id(event_column: str) -> Column:
        return F.concat_ws(" ", "label", event_column)

    is_goal = matches(F.col("from_event"), goal_pattern)
    transitions = materialize(transitions)
    nodes = transitions.select("label", "from_event").distinct()
    nodes = materialize(nodes.withColumn("row", node_id("from_event")))
    num_nodes = nodes.count()
    identity = nodes.select(
        "row", F.col("row").alias("column"), F.lit(1.0).alias("value")
    )
    non_goal_edges = transitions.filter(~is_goal & F.col("to_event").isNotNull())
    negated_q = non_goal_edges.select(
        node_id("from_event"), node_id("to_event"), -F.col("probability")
    )
    goals = (
        nodes.filter(is_goal)
        .select("row", F.lit("goal"), F.lit(1.0))
        .toDF(*identity.columns)
    )
    system = SparseMatrix(identity, num_nodes, num_nodes).plus(negated_q)
    solution = system.solve(SparseMatrix(goals, num_nodes, 1)).entries
    return nodes.join(solution, "row", "left").select(
        "label",
        F.col("from_event").alias("event_name"),
        F.least(F.coalesce("value", F.lit(0.0)), F.lit(1.0)).alias("probability"),
    )
