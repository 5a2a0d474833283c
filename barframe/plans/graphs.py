"""Connected components and spanning forests of graphs that are too large for one task."""

import itertools
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, expr

from barframe.plans.top import first_per_key
from barframe.sinks.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every ``node`` of the edges ``(a, b)`` with a ``component``; the labels are arbitrary.

    Each iteration relabels every node with the minimum of itself and its neighbours, then drops
    self-loops. Iterations alternate between node ID order, which contracts dense clusters at once,
    and a new pseudo-random order. The latter shrinks any graph by a constant factor, so even a long
    chain takes a logarithmic number of iterations (Bögeholz, Brand and Todor, "In-database
    connected component analysis", 2020). Neighbours are aggregated rather than collected into
    lists, so high-degree nodes are not a bottleneck.
    """
    label_mappings = []
    edges = materialize(edges.select("a", "b"), "edges")
    for iteration in itertools.count():
        adjacency = edges.selectExpr(
            "inline(array(struct(a AS node, b AS other), struct(b AS node, a AS other)))"
        )
        node_key, neighbour_key = (
            f"struct({iteration % 2} * xxhash64({iteration}, {endpoint}) AS turn, {endpoint} AS name)"
            for endpoint in ("node", "other")
        )
        mapping = adjacency.groupBy("node").agg(
            expr(f"least({node_key}, min({neighbour_key})).name AS component")
        )
        label_mappings.append(materialize(mapping, "renaming"))
        edges = materialize(
            _contract_edges(edges, label_mappings[-1]).distinct(), "edges"
        )
        if edges.isEmpty():
            return materialize(_compose_label_mappings(label_mappings), "components")


def minimum_spanning_forest(
    edges: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the minimum spanning forest of the edges ``(a, b, ...)``, ranked by ``order_by``.

    The result has all columns except ``a`` and ``b``. These must uniquely identify an edge, and
    ``order_by`` must have no ties within a component. Uses Borůvka's algorithm: each iteration selects
    every tree's minimum outgoing edge and merges the connected trees, at least halving their number.
    """
    attribute_cols = [name for name in edges.columns if name not in ("a", "b")]
    forest = [edges.select(attribute_cols).limit(0)]
    while not edges.isEmpty():
        candidates = edges.withColumn("_tree", explode(array("a", "b")))
        min_edges = materialize(
            first_per_key(candidates, ["_tree"], order_by).drop("_tree").distinct(),
            "forest",
        )
        forest.append(min_edges.select(attribute_cols))
        edges = materialize(
            _contract_edges(edges, connected_components(min_edges)), "edges"
        )
    return reduce(DataFrame.unionByName, forest)


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace both endpoints of every edge with their component labels and drop the resulting self-loops."""
    for endpoint in ("a", "b"):
        labelled = edges.join(labels.withColumnRenamed("node", endpoint), endpoint)
        edges = labelled.drop(endpoint).withColumnRenamed("component", endpoint)
    return edges.filter("a <> b")


def _compose_label_mappings(label_mappings: list[DataFrame]) -> DataFrame:
    """Resolve each node's final label by composing the mappings, starting from the last and smallest."""
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        final_labels = labels.selectExpr("node AS component", "component AS _final")
        labels = mapping.join(final_labels, "component", "left").selectExpr(
            "node", "coalesce(_final, component) AS component"
        )
    return labels
