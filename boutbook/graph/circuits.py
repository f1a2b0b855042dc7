"""Community detection for circuits: groups of athletes who mostly compete among themselves.

Implements the parallel Louvain method. In each sweep, vertices move simultaneously to the
neighbouring community with the highest modularity gain. Once modularity stops improving, each
community is contracted into one vertex and the process repeats.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boutbook.graph.bouts import symmetrize_pairs
from boutbook.graph.components import compose_labels, relabel
from boutbook.graph.edges import PartitionedEdges, laid_out
from boutbook.graph.reach import assign_group_ids
from boutbook.operators.skew import skew_join
from boutbook.sources.scratch import materialize, materialize_with_metrics

# If all vertices moved in every sweep, neighbours could oscillate between communities.
MOVING_PERCENT = 85
MIN_SWEEPS = 2


def _run_sweep(
    edges: PartitionedEdges, assignments: DataFrame, total_degree: int, seed: str
) -> DataFrame:
    """Run one local-moving sweep. Summed ``inside`` and ``expected`` give the prior modularity."""
    communities = assignments.groupBy("label").agg(
        F.expr("sum(degree) AS volume"), F.expr("count(*) = 1 AS single")
    )
    vertex_communities = skew_join(
        assignments.select("id", "label"), communities, "label"
    )
    candidates = (
        edges.with_source(vertex_communities)
        .groupBy(F.expr("dst AS id"), "degree", "label", "volume", "single")
        .agg(
            F.expr("sum(weight) AS weight"),
            F.expr("sum(IF(src = dst, 0, weight)) AS links"),
            F.expr("bool_or(src = dst) AS own"),
        )
    )
    gain = f"links - degree * ((volume - IF(own, degree, 0)) / {total_degree})"
    best_moves = candidates.groupBy("id", "degree").agg(
        F.expr(f"max(struct({gain}, own, ~label, label, single)) AS best"),
        F.expr("max(IF(own, struct(label, single, weight, volume), NULL)) AS present"),
    )
    # When two singleton communities choose each other, only the one with the greater label moves.
    keep_label = f"""pmod(xxhash64(id, '{seed}'), 100) >= {MOVING_PERCENT}
                OR present.single AND best.single AND best.label > present.label"""
    return best_moves.selectExpr(
        "id",
        "degree",
        f"IF({keep_label}, present.label, best.label) AS label",
        "best.label <> present.label AS restless",
        "present.weight AS inside",
        "CAST(degree AS decimal(18)) * CAST(present.volume AS decimal(18)) AS expected",
    )


def _optimize_modularity(graph: DataFrame, level: int) -> tuple[DataFrame, bool]:
    """Return the best community assignment found by local moves and whether modularity improved.

    ``graph`` has each edge in both directions with its ``weight``, and a self-loop at every vertex.
    """
    degrees = graph.groupBy(F.expr("src AS id")).agg(F.sum("weight").alias("degree"))
    singletons = degrees.selectExpr("*", "id AS label")
    assignments, graph_metrics = materialize_with_metrics(
        singletons, ends=F.sum("degree")
    )
    total_degree = graph_metrics["ends"]
    if not total_degree:
        return assignments, False
    history: list[tuple[Fraction, DataFrame]] = []
    with laid_out(
        skew_join(graph, assignments.selectExpr("id AS dst", "degree"), "dst")
    ) as edges:
        for sweep in count():
            next_assignments, metrics = materialize_with_metrics(
                _run_sweep(
                    edges, assignments, total_degree, f"level {level} sweep {sweep}"
                ),
                inside=F.sum("inside"),
                expected=F.sum("expected").cast("string"),
                restless=F.count_if("restless"),
            )
            modularity = Fraction(
                metrics["inside"] * total_degree - int(metrics["expected"]),
                total_degree**2,
            )
            stalled = sweep >= MIN_SWEEPS and modularity <= history[-1][0]
            history.append((modularity, assignments))
            if stalled or not metrics["restless"]:
                break
            assignments = next_assignments
    modularity, best_assignments = max(history, key=lambda entry: entry[0])
    return best_assignments.select("id", "degree", "label"), modularity > history[0][0]


def find_circuits(bouts: DataFrame) -> DataFrame:
    """Return the circuit and number of ``opponents`` of each athlete with at least one bout.

    Sweeps and levels continue while modularity improves by any amount. Sampling is hash-based and
    the sums are exact, so the result is deterministic.
    """
    edges = symmetrize_pairs(bouts).selectExpr(
        "athlete_id AS src",
        "stack(2, opponent_id, 1L, athlete_id, 0L) AS (dst, weight)",
    )
    graph, levels = edges.distinct(), []
    while True:
        graph = materialize(graph)
        labels, improved = _optimize_modularity(graph, len(levels))
        levels.append(labels)
        if not improved:
            break
        community_edges = relabel(relabel(graph, "src", labels), "dst", labels)
        graph = community_edges.groupBy("src", "dst").agg(
            F.sum("weight").alias("weight")
        )
    assignments = compose_labels(levels).selectExpr(
        "id AS athlete_id", "degree AS opponents", "label"
    )
    return assign_group_ids(assignments, "circuit")
