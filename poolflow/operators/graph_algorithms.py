"""Connected components, shortest paths and PageRank on undirected graphs, using iterative joins.

A graph is a materialized edge list of `source` and `target` with every edge in both directions.
Each algorithm runs to convergence, with no iteration limit. The edges of high-degree nodes are
only aggregated or joined, never collected into a list. State is checkpointed to the shared
directory every few iterations, which truncates lineage and bounds recomputation after an executor
is lost. Each checkpoint releases the previous one.
"""

from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    least,
    lit,
    stack,
    struct,
    when,
)

from poolflow.operators.joins import skew_aware_join
from poolflow.sources.scratch import (
    IterationCheckpoint,
    materialize,
    materialize_with_metrics,
    observe_metrics,
)

CHECKPOINT_INTERVAL = 6
DAMPING_FACTOR = 0.85
PAGERANK_TOLERANCE = 1e-3


def explode_bidirectional_edges(node_a: Column | str, node_b: Column | str) -> Column:
    """Return a generator expression that emits a `source`, `target` row for each edge direction."""
    return stack(lit(2), node_a, node_b, node_b, node_a).alias("source", "target")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("source").agg(
        F.min(least("source", "target")).alias("least")
    )
    return skew_aware_join(edges, min_neighbours, ["source"])


def _contract_stars(descending_edges: DataFrame) -> DataFrame:
    """Run one large-star and one small-star step on edges directed from larger to smaller nodes."""
    source = col("source")
    target = col("target")
    min_neighbour = col("least")
    large_star = (
        _with_min_neighbour(
            descending_edges.select(explode_bidirectional_edges(source, target))
        )
        .filter(target > source)
        .select(target.alias("source"), min_neighbour.alias("target"))
        .distinct()
    )
    new_source = when(target == min_neighbour, source).otherwise(target)
    small_star = _with_min_neighbour(large_star).select(new_source, min_neighbour)
    return small_star.toDF("source", "target").distinct()


def _is_star_forest(descending_edges: DataFrame) -> bool:
    edges_by_node = descending_edges.select(
        explode_bidirectional_edges("source", "target")
    ).groupBy("source")
    needs_contraction = bool_or(col("target") < col("source")) & (count("*") > 1)
    return (
        edges_by_node.agg(needs_contraction.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )


def build_star_forest(edges: DataFrame) -> DataFrame:
    """Return each `node` that can reach a smaller node, with the smallest one as its `component`.

    Only edges from a larger to a smaller node are read, and they must be distinct. Alternating
    star contraction (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) never
    increases the edge count, and its iteration count grows logarithmically with path length.
    """
    descending_edges = edges.filter(col("source") > col("target")).select(
        "source", "target"
    )
    checkpoint = IterationCheckpoint()
    while not _is_star_forest(descending_edges):
        descending_edges = checkpoint.replace(_contract_stars(descending_edges))
    return descending_edges.toDF("node", "component")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each `node` with its `component` (the smallest node in it) and `component_size`."""
    leaves = build_star_forest(edges)
    component_sizes = leaves.groupBy("component").agg(
        (count("*") + 1).alias("component_size")
    )
    roots = component_sizes.select(
        col("component").alias("node"), *component_sizes.columns
    )
    return roots.unionByName(skew_aware_join(leaves, component_sizes, ["component"]))


def _is_self_loop() -> Column:
    return col("source") == col("target")


def _with_self_loops(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add a self-loop to each node to propagate its state to the next iteration.

    Each iteration then reads the state only once, so the query plan grows linearly.
    """
    self_loops = nodes.withColumn("target", col("source"))
    return edges.unionByName(self_loops, allowMissingColumns=True)


def _join_source_state(
    edges: DataFrame, state: DataFrame, how: str = "inner"
) -> DataFrame:
    return skew_aware_join(
        edges, state.withColumnRenamed("node", "source"), ["source"], how
    )


def _aggregate_messages(messages: DataFrame, *aggregates: Column) -> DataFrame:
    return messages.groupBy(col("target").alias("node")).agg(*aggregates)


def shortest_paths(
    edges: DataFrame,
    root: DataFrame,
    prefer: Sequence[Column],
    carry: Mapping[str, Column],
) -> DataFrame:
    """Return each `node` reachable from the root, with its `hops` and the `carry` columns.

    `root` must have a `node` column and the columns named in `carry`. The search is breadth-first,
    and ties between edges from the previous level are broken by sorting on `prefer`. A node's
    values are the `carry` expressions evaluated on the chosen edge and its source node's values.
    """
    hops = col("hops")
    is_self_loop = _is_self_loop()
    message = struct(
        when(is_self_loop, hops).otherwise(hops + 1).alias("hops"),
        *(sort_key.alias(f"order{i}") for i, sort_key in enumerate(prefer)),
        (~is_self_loop).alias("is_frontier"),
        *(
            when(is_self_loop, col(name)).otherwise(expr).alias(name)
            for name, expr in carry.items()
        ),
    )
    best_message = F.min(message).alias("best")
    state_columns = [f"best.{name}" for name in ("hops", "is_frontier", *carry)]

    active_edges = _with_self_loops(
        edges, materialize(edges.select("source").distinct())
    )
    state = root.select(
        "node", lit(0).alias("hops"), lit(True).alias("is_frontier"), *carry
    )
    visited_dfs, level = [state], 0
    state_checkpoint = IterationCheckpoint()
    edge_checkpoint = IterationCheckpoint()
    while True:
        for _ in range(CHECKPOINT_INTERVAL):
            messages = _join_source_state(active_edges, state).filter(
                is_self_loop | col("is_frontier")
            )
            state = _aggregate_messages(messages, best_message).select(
                "node", *state_columns
            )
        state, observation = observe_metrics(state, frontier=count_if("is_frontier"))
        state = state_checkpoint.replace(state)
        newly_visited = state.filter(hops > level)
        if not observation.get["frontier"]:
            return reduce(DataFrame.union, [*visited_dfs, newly_visited]).drop(
                "is_frontier"
            )
        visited_dfs.append(materialize(newly_visited))

        # In an undirected graph, the frontier's neighbours are in the same or an adjacent level.
        # Prune earlier nodes and their edges so that iterations along a long path stay cheap.
        level += CHECKPOINT_INTERVAL
        is_prunable = hops < level - 1
        remaining_edges = _join_source_state(
            active_edges, state.filter(is_prunable), "left_anti"
        )
        active_edges = edge_checkpoint.replace(remaining_edges)
        state = state.filter(~is_prunable)


def _chebyshev_weights(spectral_radius: float) -> Iterator[float]:
    yield 1.0
    weight = 2.0
    while True:
        weight = 1 / (1 - spectral_radius**2 * weight / 4)
        yield round(
            weight, 2
        )  # Soon becomes constant, so later iterations hit the codegen cache


def page_rank(
    edges: DataFrame,
    damping: float = DAMPING_FACTOR,
    tolerance: float = PAGERANK_TOLERANCE,
) -> DataFrame:
    """Return each `node` with its `neighbours`, `strength` (sum of edge `weight`s) and `score`.

    Every score is within the relative `tolerance` of the weighted PageRank. The iteration solves
    for each node's `share`, its score divided by its strength. An unaccelerated step shrinks the
    maximum share error by the damping factor, so the maximum change in such a step bounds all
    errors and serves as the convergence criterion. An undirected graph has a real spectrum, which
    allows Chebyshev acceleration (Golub and Varga, 1961) and cuts the iterations to under a third.
    """
    edges = edges.select("source", "target", "weight")
    degree_aggs = count("*").alias("neighbours"), F.sum("weight").alias("strength")
    nodes, node_metrics = materialize_with_metrics(
        edges.groupBy("source").agg(*degree_aggs), n=count("*")
    )
    uniform_score = 1 / max(node_metrics["n"], 1)
    share = col("share")
    strength = col("strength")
    unaccelerated_share = col("plain")

    contribution_sum = F.sum(col("weight") * share)
    message_aggs = [
        (
            ((1 - damping) * uniform_score + damping * contribution_sum)
            / F.max(strength)
        ).alias("plain"),
        *(F.max(name).alias(name) for name in ("neighbours", "strength")),
        *(
            F.max(when(_is_self_loop(), col(name))).alias(name)
            for name in ("share", "last_share")
        ),
    ]

    initial_shares = dict.fromkeys(("share", "last_share"), uniform_score / strength)
    state = nodes.withColumns(initial_shares).select(
        col("source").alias("node"), *initial_shares
    )
    edges_with_loops = _with_self_loops(edges, nodes)
    weights = _chebyshev_weights(damping)
    checkpoint = IterationCheckpoint()
    while True:
        for step, weight in enumerate(islice(weights, CHECKPOINT_INTERVAL), start=1):
            updated_state = _aggregate_messages(
                _join_source_state(edges_with_loops, state), *message_aggs
            )
            if step == CHECKPOINT_INTERVAL:
                max_change = F.max(F.abs(unaccelerated_share - share))
                min_share = F.min(unaccelerated_share)
                updated_state, observation = observe_metrics(
                    updated_state, change=max_change, least=min_share
                )
                updated_state = checkpoint.replace(updated_state)
                convergence_metrics = observation.get
            accelerated_share = weight * unaccelerated_share + (1 - weight) * col(
                "last_share"
            )
            state = updated_state.select(
                "node", accelerated_share.alias("share"), share.alias("last_share")
            )

        error_bound = (convergence_metrics["change"] or 0) * damping / (1 - damping)
        if error_bound <= tolerance * (
            (convergence_metrics["least"] or 0) - error_bound
        ):
            return updated_state.select(
                "node",
                "neighbours",
                strength,
                (unaccelerated_share * strength).alias("score"),
            )
