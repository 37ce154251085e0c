"""Connected components by iterative contraction; no task collects a node's adjacency list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from waferlytics.llm.frames import coalesce_by_row_count, materialize_as_parquet
from waferlytics.operators.joins import join_lookup
from waferlytics.sources.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, component)`` for edges ``(one, other)``, labelled by the smallest node id.

    Each iteration maps every node to the minimum of itself and its neighbours, then relabels the
    edges. The first iteration orders nodes by id, which resolves star graphs immediately. Later
    ones each use a new pseudorandom order, so any graph, even a long chain, converges in a
    logarithmic number of iterations.
    """
    edges, edge_count = materialize_as_parquet(edges.filter("one != other"))
    initial_edge_count, mappings = edge_count, []
    while edge_count:
        endpoints = edges.select(
            explode(array("one", "other")).alias("node"), "one", "other"
        )
        min_key = least(
            _node_order_key("one", len(mappings)),
            _node_order_key("other", len(mappings)),
        )
        mapping = endpoints.groupBy("node").agg(
            F.min(min_key)["node"].alias("component")
        )
        mappings.append(materialize(coalesce_by_row_count(mapping, edge_count)))
        contracted = relabel(relabel(edges, "one", mappings[-1]), "other", mappings[-1])
        canonical_edges = contracted.filter("one != other").select(
            least("one", "other").alias("one"), greatest("one", "other").alias("other")
        )
        edges, edge_count = materialize_as_parquet(
            coalesce_by_row_count(canonical_edges.distinct(), edge_count)
        )
    if not mappings:
        return edges.select("one", "other").toDF("node", "component")
    labels = mappings.pop()
    while mappings:
        labels = relabel(mappings.pop(), "component", labels)
    min_nodes = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return relabel(
        labels, "component", coalesce_by_row_count(min_nodes, initial_edge_count)
    )


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with its component, leaving unmatched nodes unchanged."""
    lookup = components.select(
        col("node").alias(node_col), col("component").alias("_label")
    )
    labelled = join_lookup(df, lookup, [node_col], "left")
    return labelled.withColumn(node_col, coalesce("_label", node_col)).select(
        *df.columns
    )


def _node_order_key(node_col: str, iteration: int) -> Column:
    priority = xxhash64(node_col, lit(iteration)) if iteration else lit(0)
    return struct(priority.alias("lot"), col(node_col).alias("node"))
