"""Connected components using a distributed union-find with parent pointers in a DataFrame."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiflow.llm.rows import bounded_lookup
from cardiflow.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return (item, root) for each non-root node; the root is the smallest node in its component.

    `links` is an edge list with two integer columns. Duplicate edges, self-loops and edges with a
    null endpoint are ignored.

    In each iteration, a node's parent is its smallest neighbour. The edge to the parent is
    redirected to the grandparent (path halving), and every other edge is redirected to the parents
    of its endpoints, which merges their trees. The number of iterations is logarithmic in the
    component size. The edge table never grows, and no component is collected on a single machine.
    """
    src, dst = (F.col(name) for name in links.columns)
    edges = _orient_edges(links, src, dst, F.lit(True))
    n_edges = edges.count()
    while n_edges and not edges.filter("moved").isEmpty():
        parents = bounded_lookup(edges.groupBy("item").agg(F.min("root")), n_edges)
        edges_with_parents = edges.join(parents.toDF("item", "parent"), "item").join(
            parents.toDF("root", "onward"), "root", "left"
        )
        is_parent_edge = F.col("root") == F.col("parent")
        edges = _orient_edges(
            edges_with_parents,
            F.when(is_parent_edge, F.col("item")).otherwise(F.col("parent")),
            F.coalesce("onward", "root"),
            ~is_parent_edge | F.col("onward").isNotNull(),
        )
    return edges.select("item", "root")


def _orient_edges(
    df: DataFrame, src: Column, dst: Column, changed: Column
) -> DataFrame:
    endpoints = F.greatest(src, dst).alias("item"), F.least(src, dst).alias("root")
    edges = df.filter(src != dst).select(*endpoints, changed.alias("moved"))
    return materialize(edges.groupBy("item", "root").agg(F.max("moved").alias("moved")))
