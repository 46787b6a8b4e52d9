"""Segment users with k-means on the three log-transformed event counts.

Centroids are initialized from the users' activity quartiles rather than randomly, as in MLlib.
The result is therefore deterministic, never worse than those quartiles, and does not waste a
segment on a single outlier account.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickledger.functions.measures import (
    COUNTS,
    QUARTILES,
    quartile_score,
    event_count_aggs,
)
from clickledger.operators.cleanse import aggregate_per_user, filter_has_company
from clickledger.settings import DEFAULTS, Settings
from clickledger.sources.scratch import materialize

NUM_SEGMENTS = len(QUARTILES) + 1
# Stop iterating when at most this share of users would be reassigned to another segment.
CONVERGENCE_THRESHOLD = 0.01

Point = Sequence[float]


def _log_count_features() -> list[Column]:
    return [F.log1p(name) for name in COUNTS]


def _squared_distances(centres: Sequence[Point]) -> Column:
    """Return an array of the squared distances from a row to each centre."""
    point = _log_count_features()
    return F.array(
        *(
            reduce(operator.add, ((x - c) ** 2 for x, c in zip(point, centre)))
            for centre in centres
        )
    )


def _nearest_centre(centres: Sequence[Point]) -> Column:
    distances = _squared_distances(centres)
    return F.array_position(distances, F.array_min(distances)).cast("int")


def _update_centres(
    points: DataFrame, segment: Column, prev_segment: Column
) -> tuple[dict[int, Point], float]:
    """Return each segment's centre and the share of users reassigned from ``prev_segment``."""
    weight = F.col("count")
    rows = (
        points.withColumn("segment", segment)
        .groupBy("segment")
        .agg(
            F.array(
                *(F.sum(x * weight) / F.sum(weight) for x in _log_count_features())
            ).alias("mean"),
            F.sum(weight).alias("users"),
            F.sum(F.when(F.col("segment") != prev_segment, weight).otherwise(0)).alias(
                "moved"
            ),
        )
        .collect()
    )
    reassigned_share = sum(row.moved for row in rows) / sum(row.users for row in rows)
    return {row.segment: row.mean for row in sorted(rows)}, reassigned_share


def _reseed_empty_segments(
    points: DataFrame, centres: list[Point], k: int
) -> list[Point]:
    """Reseed empty segments with the points farthest from their nearest centre."""
    while len(centres) < k:
        by_distance = points.orderBy(
            F.array_min(_squared_distances(centres)).desc(), *COUNTS
        )
        centres = [*centres, list(by_distance.select(_log_count_features()).first())]
    return centres


def segment_users(events: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the event counts and ``segment`` (1 = least active) of each user with a company."""
    users = aggregate_per_user(
        filter_has_company(events), [], event_count_aggs(settings)
    )
    users = materialize(users.select("username", "company", *COUNTS))
    points = materialize(users.groupBy(*COUNTS).count())
    num_points, quartiles = points.agg(
        F.count("*"), F.percentile("all_events", QUARTILES, F.col("count"))
    ).first()
    if not num_points:
        return users.withColumn("segment", F.lit(1))

    k = min(num_points, NUM_SEGMENTS)
    segment = quartile_score(F.col("all_events"), F.lit(quartiles))
    centres, _ = _update_centres(points, segment, segment)
    while True:
        new_segment = _nearest_centre(
            _reseed_empty_segments(points, list(centres.values()), k)
        )
        new_centres, reassigned_share = _update_centres(points, new_segment, segment)
        if len(centres) == k and reassigned_share <= CONVERGENCE_THRESHOLD:
            break
        segment, centres = new_segment, new_centres

    ids_by_activity = F.lit(
        sorted(centres, key=lambda segment_id: centres[segment_id][::-1])
    )
    return users.withColumn(
        "segment", F.array_position(ids_by_activity, segment).cast("int")
    )
