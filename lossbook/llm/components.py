"""Connected components using the alternating large-star/small-star algorithm.

Both steps preserve connectivity and never increase the edge count. Together they converge in a few
iterations to one star per component, centred on its minimum node. (Kiveris et al., "Connected
Components in MapReduce and Beyond", 2014.) Adjacency lists are never collected: the minimum
neighbour is aggregated and joined back, with high-degree nodes split across tasks to handle skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from lossbook.operators.lookup import join_lookup
from lossbook.sources.scratch import materialize


def star_components(raw_edges: DataFrame) -> DataFrame:
    """Return each non-isolated ``node`` with its minimum reachable node as ``component``.

    ``raw_edges`` has columns ``node`` and ``target``. Edge direction, duplicates, self-loops and
    nulls are ignored.
    """
    # From here on every edge points from the larger node to the smaller.
    edges = materialize(
        raw_edges.filter("node != target")
        .selectExpr("greatest(node, target) AS node", "least(node, target) AS target")
        .distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    roots = edges.select("target", "target").toDF("node", "target").distinct()
    return edges.unionByName(roots).toDF("node", "component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_lookup(
        edges, _min_neighbours(edges).toDF("target", "smallest"), ["target"]
    )
    return joined.selectExpr("node", "coalesce(smallest, target) AS target").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = join_lookup(edges, _min_neighbours(edges), ["node"])
    return joined.selectExpr(
        "if(target = smallest, node, target) AS node", "smallest AS target"
    ).distinct()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("target").alias("smallest"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.selectExpr("stack(2, node, true, target, false) AS (end, points)")
    has_extra_edges = expr("any(points) AND count(*) > 1").alias("has_more")
    return endpoints.groupBy("end").agg(has_extra_edges).filter("has_more").isEmpty()
