"""Connected components by iterative graph contraction.

Implements the algorithm from Bögeholz, Brand and Todor, "In-database connected component analysis"
(ICDE 2020). The graph shrinks by a constant factor per iteration in expectation, so a chain of any
length takes a logarithmic number of iterations, and no task ever holds an entire component.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    xxhash64,
)

from reeltally.operators.keyed import ROWS_PER_SLICE, join_skewed
from reeltally.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return a ``component`` label for every ``node`` that is connected to another node.

    ``edges`` has endpoint columns ``a`` and ``b``. The label is one of the component's nodes.
    """
    edges = _simplify_edges(edges)
    contractions: list[_Contraction] = []
    while not contractions or not edges.isEmpty():
        contractions.append(_Contraction.choose(edges, seed=len(contractions) // 2))
        edges = _simplify_edges(
            contractions[-1].apply(contractions[-1].apply(edges, "a"), "b")
        )

    # Later contractions are smaller, so compose them first.
    composed = contractions.pop()
    while contractions:
        composed = contractions.pop().followed_by(composed)
    return composed.leaders.selectExpr("node", "leader AS component")


@dataclass(frozen=True)
class _Contraction:
    """A mapping from each ``node`` to its representative, the ``leader``.

    ``has_hubs`` is true if any node's degree is high enough to skew a join.
    """

    leaders: DataFrame
    has_hubs: bool

    @classmethod
    def choose(cls, edges: DataFrame, seed: int) -> "_Contraction":
        """Choose each node's leader as the minimum of the node and its neighbors.

        Seed 0 orders by value, which contracts a star centered on its smallest node in one
        iteration. Other seeds order by hash, since an ascending chain would otherwise lose only
        one node per iteration. Two iterations with the same seed fully contract any star.
        """

        def sort_key(node_col: str) -> Column:
            priority = xxhash64(node_col, lit(seed)) if seed else lit(0)
            return struct(priority.alias("priority"), col(node_col).alias("node"))

        observation = Observation()
        leaders = (
            edges.unionByName(edges.selectExpr("b AS a", "a AS b"))
            .groupBy(col("a").alias("node"))
            .agg(
                F.min(least(sort_key("a"), sort_key("b")))["node"].alias("leader"),
                count("*").alias("degree"),
            )
            .observe(
                observation, count_if(col("degree") > ROWS_PER_SLICE).alias("hubs")
            )
        )
        return cls(
            materialize(leaders.drop("degree"), "leaders"), observation.get["hubs"] > 0
        )

    def apply(self, rows: DataFrame, column: str, salted: bool = False) -> DataFrame:
        """Replace the nodes in ``column`` with their leaders, leaving unmapped values unchanged."""
        leaders = self.leaders.selectExpr(f"node AS {column}", "leader AS _leader")
        if self.has_hubs or salted:
            joined = join_skewed(rows, leaders, [column], spread_by=rows.columns)
        else:
            joined = rows.join(leaders, column, "left")
        return joined.withColumn(column, coalesce("_leader", column)).select(
            rows.columns
        )

    def followed_by(self, later: "_Contraction") -> "_Contraction":
        """Compose this contraction with a later one."""
        leaders = later.apply(self.leaders, "leader", salted=self.has_hubs)
        return _Contraction(materialize(leaders, "leaders"), has_hubs=False)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter("a != b").selectExpr(
        "least(a, b) AS a", "greatest(a, b) AS b"
    )
    return materialize(normalized.distinct(), "edges")
