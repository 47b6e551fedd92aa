"""Connected components using the alternating large-star/small-star algorithm of Kiveris et al. (2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.operators.joins import balanced_join
from smeltery.runtime import materialize


def link_by_shared_key(df: DataFrame, node_col: str, key: str) -> DataFrame:
    """Connect each node to the minimum node with the same key, producing one edge per node instead of one per pair."""
    node_keys = df.select(node_col, key).dropna()
    node_bounds = node_keys.groupBy(key).agg(
        F.min(node_col).alias("_least"), F.max(node_col).alias("_greatest")
    )
    shared_keys = node_bounds.filter(F.col("_least") < F.col("_greatest")).drop(
        "_greatest"
    )
    edges = balanced_join(node_keys, shared_keys, [key]).filter(
        F.col(node_col) != F.col("_least")
    )
    return edges.select(
        F.col("_least").alias("node_a"), F.col(node_col).alias("node_b")
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map every non-root node (``child``) to the minimum node of its component (``parent``).

    ``edges`` has the columns ``node_a`` and ``node_b``. The iteration count is logarithmic in the longest path
    length. Only nodes with edges are processed, and each iteration is materialized to shared storage.
    """
    endpoint_cols = ("node_a", "node_b")
    parent_edges = _materialize_edges(
        edges.select(
            F.greatest(*endpoint_cols).alias("child"),
            F.least(*endpoint_cols).alias("parent"),
        )
    )
    while not _has_converged(parent_edges):
        parent_edges = _materialize_edges(
            _small_star(materialize(_large_star(parent_edges)))
        )
    return parent_edges


def connected_components(
    nodes: DataFrame, node_col: str, edges: DataFrame, root: str, size: str
) -> DataFrame:
    """Label each node with its component's minimum node (``root``) and node count (``size``)."""
    root_edges = find_component_roots(edges)
    with_roots = nodes.join(
        root_edges.withColumnRenamed("child", node_col), node_col, "left"
    )
    with_roots = with_roots.withColumn(root, F.coalesce("parent", node_col)).drop(
        "parent"
    )
    sizes = root_edges.groupBy(F.col("parent").alias(root)).agg(
        (F.count("*") + 1).alias(size)
    )
    roots = root_edges.withColumnRenamed("parent", root)
    return balanced_join(
        with_roots, sizes, [root], "left", key_source=roots, right_is_unique=True
    ).fillna(1, size)


def _materialize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, deduplicate and materialize edges, each from a larger ``child`` to a smaller ``parent``."""
    return materialize(edges.filter(F.col("child") != F.col("parent")).distinct())


def _get_min_parents(edges: DataFrame, as_node: str) -> DataFrame:
    return edges.groupBy(F.col("child").alias(as_node)).agg(
        F.min("parent").alias("_least")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each child to its parent's minimum parent, if there is one."""
    joined = balanced_join(
        edges,
        _get_min_parents(edges, as_node="parent"),
        ["parent"],
        "left",
        right_is_unique=True,
    )
    return joined.select("child", F.coalesce("_least", "parent").alias("parent"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each child's minimum parent, and attach its other parents to that node."""
    joined = balanced_join(edges, _get_min_parents(edges, as_node="child"), ["child"])
    child = F.when(F.col("parent") == F.col("_least"), F.col("child")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("child"), F.col("_least").alias("parent"))


def _has_converged(edges: DataFrame) -> bool:
    """Return whether every child appears in exactly one edge, meaning it points directly to its component's root."""
    endpoints = edges.unpivot([], ["child", "parent"], "role", "node")
    not_converged = F.bool_or(F.col("role") == "child") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(not_converged.alias("unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
