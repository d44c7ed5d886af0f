"""Edge construction and connected components for undirected graphs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelterlake.operators.joins import join_null_safe
from shelterlake.sources.scratch import materialize


def build_edges_by_shared_key(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Build edges ``(a, b)`` that connect all nodes with the same non-null key.

    Each node links only to the minimum node in its group. This gives the same connectivity as
    linking all pairs, with one edge per member.
    """
    keyed_df = df.filter(F.col(key).isNotNull()).select(key, F.col(node_col).alias("a"))
    groups_df = keyed_df.groupBy(key).agg(
        F.min("a").alias("b"), F.max("a").alias("greatest")
    )
    hubs_df = groups_df.filter("b != greatest").drop("greatest")
    return (
        join_null_safe(keyed_df, hubs_df, [key])
        .select("a", "b")
        .filter("a != b")
        .distinct()
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for every endpoint of the undirected edges ``(a, b)``.

    Each component is identified by one of its nodes. The algorithm is randomized contraction
    (Bögeholz, Brand and Todor, 2020): each iteration assigns every node to the highest-priority
    node in its neighbourhood, and the edges between the resulting clusters form the next, smaller
    graph. The number of iterations is logarithmic in the graph size, even for one long path.
    Each iteration is materialized to the shared scratch directory, so losing an executor
    recomputes at most one.
    """
    edges_df = materialize(edges_df.select("a", "b"))
    leader_mappings = []
    while True:
        leaders_df = materialize(_elect_leaders(edges_df, seed=len(leader_mappings)))
        leader_mappings.append(leaders_df)
        edges_df = materialize(_contract_edges(edges_df, leaders_df))
        if edges_df.isEmpty():
            break

    components_df = leader_mappings.pop().withColumnRenamed("leader", "component")
    for leaders_df in reversed(leader_mappings):
        joined_df = leaders_df.join(
            components_df.withColumnRenamed("node", "leader"), "leader", "left"
        )
        components_df = joined_df.select(
            "node", F.coalesce("component", "leader").alias("component")
        )
    return materialize(components_df) if leader_mappings else components_df


def symmetrize_edges(edges_df: DataFrame) -> DataFrame:
    """Return two ``(node, neighbour)`` rows per edge, one for each direction."""
    return edges_df.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")


def _elect_leaders(edges_df: DataFrame, seed: int) -> DataFrame:
    """Assign each node a leader: the node within two hops with the lowest seeded hash."""

    def hash_priority(name: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), name).alias("draw"), F.col(name).alias("id")
        )

    adjacency_df = symmetrize_edges(edges_df)
    one_hop_min_df = adjacency_df.groupBy("neighbour").agg(
        F.min(F.least(hash_priority("node"), hash_priority("neighbour"))).alias("best")
    )
    candidates_df = join_null_safe(adjacency_df, one_hop_min_df, ["neighbour"])
    return candidates_df.groupBy("node").agg(F.min("best")["id"].alias("leader"))


def _contract_edges(edges_df: DataFrame, leaders_df: DataFrame) -> DataFrame:
    return (
        edges_df.join(leaders_df.toDF("a", "a_leader"), "a")
        .join(leaders_df.toDF("b", "b_leader"), "b")
        .filter("a_leader != b_leader")
        .selectExpr(
            "least(a_leader, b_leader) AS a", "greatest(a_leader, b_leader) AS b"
        )
        .distinct()
    )
