"""Connected components by randomized contraction (Bögeholz, Brand and Todor, 2020)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import MIN_ROWS_PER_SALT, lookup_join
from tillhouse.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected edges (a, b) with a member ID as its ``component``.

    Each iteration assigns every node a leader, the lowest-hash node among itself and its neighbours,
    and contracts the graph onto those leaders. The graph shrinks by a constant factor, so a chain
    of n nodes takes about log n iterations, and the total cost is a small multiple of the first.

    Iterations are materialized to the shared work directory, so executor loss reruns at most one.
    """
    contractions = [_Contraction(materialize(edges.select("a", "b"), "edges"), seed=0)]
    while not (edges := contractions[-1].remaining_edges()).isEmpty():
        contractions.append(_Contraction(edges, seed=len(contractions)))

    components = contractions.pop().leaders.withColumnRenamed("leader", "component")
    for contraction in reversed(contractions):
        components = contraction.expand(components)
    return materialize(components, "components")


class _Contraction:
    """A single contraction iteration, mapping each ``node`` to its ``leader``."""

    def __init__(self, edges: DataFrame, seed: int):
        def sort_key(node_col: str) -> Column:
            return F.struct(
                F.xxhash64(F.lit(seed), node_col).alias("hash"),
                F.col(node_col).alias("node"),
            )

        endpoints = edges.select(
            F.explode(F.array("a", "b")).alias("node"),
            F.least(sort_key("a"), sort_key("b")).alias("best"),
        )
        nodes = materialize(
            endpoints.groupBy("node").agg(
                F.min("best")["node"].alias("leader"), F.count("*").alias("degree")
            ),
            "leaders",
        )
        self.edges = edges
        self.leaders = nodes.drop("degree")
        self.has_hot_node = not nodes.where(
            F.col("degree") > MIN_ROWS_PER_SALT
        ).isEmpty()

    def remaining_edges(self) -> DataFrame:
        """Return the distinct edges between leaders, excluding self-loops."""
        edges = self._lookup(
            self.edges, self.leaders.toDF("a", "from"), "a", spread_by="b"
        )
        edges = self._lookup(edges, self.leaders.toDF("b", "to"), "b", spread_by="a")
        leader_edges = edges.select(
            F.least("from", "to"), F.greatest("from", "to")
        ).toDF("a", "b")
        return materialize(leader_edges.where("a != b").distinct(), "edges")

    def expand(self, components: DataFrame) -> DataFrame:
        """Propagate component labels from the leaders to all nodes."""
        leader_components = components.withColumnRenamed("node", "leader")
        nodes = self._lookup(
            self.leaders, leader_components, "leader", spread_by="node"
        )
        return nodes.select(
            "node", F.coalesce("component", "leader").alias("component")
        )

    def _lookup(
        self, df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
    ) -> DataFrame:
        if self.has_hot_node:
            return lookup_join(df, lookup_df, join_key, spread_by)
        return df.join(lookup_df, join_key, "left")
