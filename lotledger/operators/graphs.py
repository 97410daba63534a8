"""Find tree roots and connected components in a logarithmic number of iterations."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lotledger.operators.skew import Groups
from lotledger.sources.scratch import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the `root` and depth (`steps`) of each non-root node in a forest of (`node`, `parent`) edges.

    Uses pointer jumping: each iteration replaces a node's ancestor pointer with that ancestor's
    own pointer. Nodes whose root is resolved are not materialized again.
    """
    pending = materialize(
        edges.select(
            "node",
            F.col("parent").alias("root"),
            F.lit(1).alias("steps"),
            F.lit(False).alias("arrived"),
        )
    )
    resolved = pending.limit(0)
    while num_pending := pending.count():
        pointers = resolved.unionByName(pending).select(
            F.col("node").alias("root"),
            F.struct("root", "steps", "arrived").alias("jump"),
        )
        joined = Groups.measure(pending, ["root"], num_pending).join(
            pending, pointers, "left"
        )
        updated = materialize(
            joined.select(
                "node",
                F.coalesce("jump.root", "root").alias("root"),
                (F.col("steps") + F.coalesce("jump.steps", F.lit(0))).alias("steps"),
                F.coalesce("jump.arrived", F.lit(True)).alias("arrived"),
            )
        )
        resolved = resolved.unionByName(updated.filter("arrived"))
        pending = updated.filter(~F.col("arrived"))
    return resolved.drop("arrived")


def connected_components(edges: DataFrame) -> DataFrame:
    """Given undirected (`a`, `b`) edges, label each `node` with the smallest node in its component as `root`.

    Root nodes are omitted from the output. Each iteration links every node to its smallest neighbour, if smaller
    than itself, and contracts the resulting trees. This at least halves the node count every two iterations.
    """
    edges = _deduplicate_edges(edges)
    forests = []
    while (num_edges := edges.count()) or not forests:
        roots = find_roots(
            edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("parent"))
        )
        forests.append(roots.select("node", F.col("root").alias("parent")))
        for endpoint in ("a", "b"):
            labels = roots.select(F.col("node").alias(endpoint), "root")
            relabelled = Groups.measure(edges, [endpoint], num_edges).join(
                edges, labels, "left"
            )
            edges = relabelled.withColumn(endpoint, F.coalesce("root", endpoint)).drop(
                "root"
            )
        edges = _deduplicate_edges(edges)
    if len(forests) > 1:
        roots = find_roots(reduce(DataFrame.unionByName, forests))
    return roots.select("node", "root")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    without_self_loops = edges.filter(F.col("a") != F.col("b"))
    return materialize(
        without_self_loops.select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
        ).distinct()
    )
