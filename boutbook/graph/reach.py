"""Connected components and reachability in the bout graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.graph.bouts import filter_decided_bouts
from boutbook.graph.components import compute_component_labels, relabel
from boutbook.operators.levels import (
    TraversalProgress,
    expand_levels,
    plan_visited_buckets,
)
from boutbook.operators.skew import skew_join
from boutbook.sources.scratch import materialize
from boutbook.sources.store import TableStore


def assign_group_ids(members: DataFrame, prefix: str) -> DataFrame:
    """Replace ``label`` with ``<prefix>_id`` (its minimum ``athlete_id``) and ``<prefix>_size``."""
    members = materialize(members)
    groups = members.groupBy("label").agg(
        F.min("athlete_id").alias(f"{prefix}_id"), F.count("*").alias(f"{prefix}_size")
    )
    return skew_join(members, groups, "label").drop("label")


def connected_components(athletes: DataFrame, bouts: DataFrame) -> DataFrame:
    """Return each athlete's connected component. Athletes with no bouts are singletons."""
    initial_labels = athletes.selectExpr("id AS athlete_id", "id AS label")
    labels = compute_component_labels(materialize(bouts.select("a_id", "b_id")))
    return assign_group_ids(relabel(initial_labels, "label", labels), "component")


def find_win_chains(bouts: DataFrame, state_store: TableStore) -> DataFrame:
    """Run a breadth-first search over winner-to-loser edges from the athlete with the most wins.

    ``hops`` is the shortest path length, and ``via_id`` is the smallest predecessor id on any
    shortest path.
    """
    win_edges = materialize(
        filter_decided_bouts(bouts).groupBy("winner_id", "loser_id").count()
    )
    source = (
        win_edges.groupBy("winner_id")
        .agg(F.sum("count").alias("wins"))
        .orderBy(F.desc("wins"), "winner_id")
        .limit(1)
        .selectExpr("winner_id AS athlete_id", "0 AS hops", "bigint(NULL) AS via_id")
    )

    def expand_frontier(progress: TraversalProgress) -> DataFrame:
        winners = progress.frontier.selectExpr("athlete_id AS winner_id")
        return (
            skew_join(win_edges, winners, "winner_id", "left_semi")
            .groupBy(F.expr("loser_id AS athlete_id"))
            .agg(
                F.expr(f"{progress.next_level} AS hops"),
                F.expr("min(winner_id) AS via_id"),
            )
        )

    def prune_edges(visited: DataFrame) -> None:
        nonlocal win_edges
        visited_ids = visited.selectExpr("athlete_id AS loser_id")
        win_edges = materialize(
            skew_join(win_edges, visited_ids, "loser_id", "left_anti")
        )

    return expand_levels(
        state_store,
        source,
        plan_visited_buckets(["athlete_id"], win_edges),
        expand_frontier,
        prune_edges,
    )
