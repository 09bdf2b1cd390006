"""Connected components by hooking and contraction. The number of passes is logarithmic in component size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from landfall.llm.documents import stage, materialize_and_count


def connected_components(
    edges: DataFrame, initial_roots: DataFrame | None = None
) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component, given edges between ``a`` and ``b``.

    Roots have no row of their own. Pass a previous result as ``initial_roots`` to add edges incrementally. Every step
    uses partial aggregation or a splittable join, so no task has to hold all edges of a node.
    """
    roots = (
        initial_roots
        if initial_roots is not None
        else edges.select(col("a").alias("node"), col("a").alias("root")).limit(0)
    )
    while True:
        edges = with_roots(with_roots(edges, roots, "a", "a"), roots, "b", "b").filter(
            col("a") != col("b")
        )
        edges, edge_count = materialize_and_count(
            edges.select("a", "b").distinct(), "links"
        )
        if not edge_count:
            return roots
        parents = edges.groupBy(greatest("a", "b").alias("node")).agg(
            F.min(least("a", "b")).alias("root")
        )
        new_roots = _compress_paths(parents)
        roots = stage(
            new_roots.unionByName(with_roots(roots, new_roots, "root", "root")), "roots"
        )


def with_roots(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Look up the root of ``node_col`` and store it in ``output_col``, defaulting to the node itself."""
    joined_df = df.join(
        roots.select(col("node").alias(node_col), col("root").alias("__root")),
        node_col,
        "left",
    )
    return joined_df.withColumn(output_col, coalesce("__root", node_col)).drop("__root")


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Apply pointer jumping until every node in the forest points directly to its root."""
    while True:
        grandparents = stage(with_roots(parents, parents, "root", "next"), "parents")
        parents = grandparents.select("node", col("next").alias("root"))
        if grandparents.filter(col("next") != col("root")).isEmpty():
            return parents
