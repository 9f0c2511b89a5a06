"""Hierarchy and connected-component algorithms whose iteration count is logarithmic in the longest path.

Every iteration is materialized in the shared scratch directory. This truncates the lineage and makes each join read
plain tables, so adaptive query execution can split the skewed partitions caused by high-degree nodes.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from macropanel.storage.scratch import materialize


def find_cycle_nodes(edges: DataFrame) -> DataFrame:
    """Return the nodes on a cycle of (``node``, ``parent``) edges. Each node must have at most one outgoing edge.

    The set of nodes reachable by a walk of n edges shrinks as n grows, until only cycle nodes remain. The walk length
    doubles each iteration until that set converges.
    """
    walks = edges.select("node", "parent")
    previous_count = None
    while True:
        reachable = walks.select(col("parent").alias("node")).distinct()
        reachable_count = reachable.count()
        if reachable_count in (0, previous_count):
            return reachable
        next_hops = walks.select(
            col("node").alias("parent"), col("parent").alias("further")
        )
        walks = materialize(
            walks.join(next_hops, "parent").select(
                "node", col("further").alias("parent")
            ),
            "walks",
        )
        previous_count = reachable_count


def roll_up_forest(nodes: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Return each ``node`` of a forest with its ``root``, its ``depth`` and ``amount_cols`` summed over its subtree.

    ``parent`` is null for roots. Uses pointer jumping: after iteration n, a node holds the sum over its descendants
    fewer than 2**n edges away and points to the ancestor exactly 2**n edges up, which receives that sum next. No
    iteration has more rows than there are nodes, whereas a transitive closure would be quadratic in a long chain.
    """
    has_parent = isnotnull("parent")
    initial_state = nodes.select(
        "node",
        coalesce("parent", "node").alias("root"),
        has_parent.cast("int").alias("depth"),
        has_parent.alias("climbing"),
        *amount_cols,
    )
    state = materialize(initial_state, "forest")
    while not state.where("climbing").isEmpty():
        ancestors = state.select(
            col("node").alias("root"),
            struct("root", "depth", "climbing").alias("ancestor"),
        )
        descendant_sums = state.where("climbing").groupBy(col("root").alias("node"))
        descendant_sums = descendant_sums.agg(
            struct(*[F.sum(name).alias(name) for name in amount_cols]).alias("below")
        )
        next_state = (
            state.join(ancestors, "root")
            .join(descendant_sums, "node", "left")
            .select(
                "node",
                "ancestor.root",
                (col("depth") + col("ancestor.depth")).alias("depth"),
                "ancestor.climbing",
                *[
                    (col(name) + zeroifnull(col("below")[name])).alias(name)
                    for name in amount_cols
                ],
            )
        )
        state = materialize(next_state, "forest")
    return state.drop("climbing")


def connected_components(undirected_edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected (``a``, ``b``) edges with its ``component``, the minimum connected node.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond"
    (2014), which never increase the edge count, until every component is a star centred on its minimum node.
    """
    oriented_edges = undirected_edges.where("a != b").select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges = materialize(oriented_edges.distinct(), "edges")
    while True:
        endpoints = edges.select(
            col("high").alias("node"), col("low").alias("lower")
        ).union(edges.select("low", lit(None)))
        neighbourhoods = endpoints.groupBy("node").agg(
            F.min("lower").alias("least"), count("*").alias("degree")
        )
        min_neighbours = materialize(neighbourhoods.where(isnotnull("least")), "least")
        # Convergence check: in a star, every node with a smaller neighbour has degree 1.
        if min_neighbours.where("degree > 1").isEmpty():
            leaves = min_neighbours.select("node", col("least").alias("component"))
            return leaves.union(leaves.select("component", "component").distinct())
        edges = _small_star(_large_star(edges, min_neighbours))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = edges.join(
        min_neighbours.select(col("node").alias("low"), "least"), "low", "left"
    )
    return materialize(
        joined.select("high", coalesce("least", "low").alias("low")), "edges"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    min_neighbours = materialize(
        edges.groupBy("high").agg(F.min("low").alias("least")), "least"
    )
    other_endpoint = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    new_edges = edges.join(min_neighbours, "high").select(
        other_endpoint.alias("high"), col("least").alias("low")
    )
    return materialize(new_edges.distinct(), "edges")
