"""Link traversal and connected components in a logarithmic number of passes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, struct, when, xxhash64

from lossbook.operators.lookup import join_lookup, join_materialized
from lossbook.sources.scratch import materialize, materialize_result


def follow_links(links: DataFrame) -> DataFrame:
    """Follow the single ``target`` of each ``node`` until reaching an id with no outgoing link.

    Returns ``node``, the ``end`` of its path and the number of ``hops``; the last two are null if
    the path enters a cycle. Each pass doubles the distance covered (pointer jumping).
    """
    return materialize_result(links.sparkSession, lambda: _jump_pointers(links))


def _jump_pointers(links: DataFrame) -> DataFrame:
    paths = materialize(
        links.selectExpr(
            "node", "target", "CAST(1 AS BIGINT) AS hops", "false AS ended"
        )
    )
    ended = col("ended")
    active_count = paths.count()
    while active_count:
        successors = paths.selectExpr(
            "node AS target", "struct(target, hops, ended) AS onward"
        )
        extended = join_materialized(
            paths.filter(~ended), successors, ["target"]
        ).selectExpr(
            "node",
            "coalesce(onward.target, target) AS target",
            "hops + coalesce(onward.hops, 0) AS hops",
            "coalesce(onward.ended, true) AS ended",
        )
        paths = materialize(paths.filter(ended).unionByName(extended))
        previous_count = active_count
        active_count = paths.filter(~ended).count()
        # Each pass resolves at least one remaining acyclic path, so no progress means none is left.
        if active_count == previous_count:
            break
    return paths.select(
        "node",
        when(ended, col("target")).alias("end"),
        when(ended, col("hops")).alias("hops"),
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Label every ``node`` that is linked to another node with its connected ``component``.

    ``links`` has the columns ``node`` and ``target``; direction, duplicates and self-loops are
    ignored. Each pass assigns every node to the lowest-hash node in its neighbourhood and contracts
    those groups. The graph shrinks by a constant factor regardless of its shape, so the total cost
    is a small multiple of the first pass (randomized contraction, Bögeholz et al. 2020).
    """
    return materialize_result(
        links.sparkSession, lambda: _contract_to_components(links)
    )


def _contract_to_components(links: DataFrame) -> DataFrame:
    edges = _normalize_edges(links)
    contractions = []
    while not edges.isEmpty():
        leaders = materialize(_choose_leaders(edges, pass_no=len(contractions)))
        contractions.append(leaders)
        partly_relabelled = materialize(_relabel(edges, "node", leaders).distinct())
        edges = _normalize_edges(_relabel(partly_relabelled, "target", leaders))
    if not contractions:
        return edges.toDF("node", "component")

    labels = contractions.pop()
    for leaders in reversed(contractions):
        labels = join_lookup(
            leaders, labels.toDF("leader", "final"), ["leader"]
        ).selectExpr("node", "coalesce(final, leader) AS leader")
    return labels.toDF("node", "component")


def _normalize_edges(links: DataFrame) -> DataFrame:
    return materialize(
        links.filter("node != target")
        .selectExpr("least(node, target) AS node", "greatest(node, target) AS target")
        .distinct()
    )


def _choose_leaders(edges: DataFrame, pass_no: int) -> DataFrame:
    """Choose each node's leader: the node with the lowest hash among itself and its neighbours.

    On odd passes, a node with a single neighbour always picks that neighbour, which collapses a
    star in one step. Doing so on every pass would swap the endpoints of an isolated edge forever.
    """

    def sort_key(column: str) -> Column:
        node_hash = xxhash64(lit(pass_no), column)
        return struct(node_hash.alias("draw"), col(column).alias("holder"))

    leader = least(sort_key("node"), F.min(sort_key("neighbour")))
    if pass_no % 2:
        leader = when(count("*") == 1, F.min(sort_key("neighbour"))).otherwise(leader)
    symmetric_edges = edges.selectExpr(
        "stack(2, node, target, target, node) AS (node, neighbour)"
    )
    return symmetric_edges.groupBy("node").agg(leader["holder"].alias("leader"))


def _relabel(edges: DataFrame, end: str, leaders: DataFrame) -> DataFrame:
    joined = join_materialized(edges, leaders.toDF(end, "leader"), [end], "inner")
    return joined.drop(end).withColumnRenamed("leader", end)
