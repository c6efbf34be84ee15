"""Graph traversal in a number of iterations logarithmic in the path length.

Each iteration is materialized to scratch storage, replacing the previous one. This truncates the lineage
and lets a job survive executor loss. The convergence metric is computed during the same write.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattshed.operators.lookups import lookup
from wattshed.session import IterationMaterializer

# Each iteration multiplies the pointer-jumping distance by this factor. More joins per iteration mean fewer writes.
_GROWTH_FACTOR = 8


def find_roots(edges_df: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` that has a ``parent``.

    `edges_df` must have one row per node; a root is a parent with no row of its own. Root and depth are
    null for nodes that lead into a cycle.
    """
    materializer = IterationMaterializer("roots")
    pending_count_expr = F.count_if(~F.col("done"))
    initial_df = edges_df.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("done"),
    )
    pointers_df, pending_count = materializer.store(initial_df, pending_count_expr)
    prev_pending_count = None
    # Each iteration resolves at least the pending node nearest a root, so no progress means only cycles remain.
    while pending_count not in (0, prev_pending_count):
        ancestors_df = pointers_df.select(
            F.col("node").alias("root"),
            F.struct("root", "depth", "done").alias("above"),
        )
        pending_df = pointers_df.where(~F.col("done"))
        for _ in range(_GROWTH_FACTOR - 1):
            pending_df = lookup(pending_df, ancestors_df, "root").selectExpr(
                "node",
                "coalesce(above.root, root) AS root",
                "depth + coalesce(above.depth, 0) AS depth",
                "coalesce(above.done, true) AS done",
            )
        prev_pending_count = pending_count
        pointers_df, pending_count = materializer.store(
            pointers_df.where("done").unionByName(pending_df), pending_count_expr
        )
    return pointers_df.select(
        "node",
        *(F.when(F.col("done"), F.col(name)).alias(name) for name in ("root", "depth")),
    )


def walk(nodes_df: DataFrame) -> DataFrame:
    """Find the nodes reachable via ``successor`` from those marked ``is_start``.

    `nodes_df` must have one row per ``node``, and each successor must be one of those nodes or null. Returns
    ``node`` and ``step``, the minimum hop count from a start node. Nodes in a cycle are returned once.
    """
    initial_df = nodes_df.select(
        "node",
        F.col("successor").alias("ahead"),
        F.when(F.col("is_start"), 0).cast("bigint").alias("step"),
    )
    materializer = IterationMaterializer("walk")
    state_df, max_step = materializer.store(initial_df, F.max("step"))
    # Invariant: `step` is set for all nodes fewer than `stride` hops from a start, and `ahead` is `stride` hops away.
    stride = 1
    while max_step == stride - 1:
        hops_df = state_df.withColumnRenamed("ahead", "hop1")
        for hop in range(1, _GROWTH_FACTOR):
            hops_df = lookup(
                hops_df,
                state_df.selectExpr(f"node AS hop{hop}", f"ahead AS hop{hop + 1}"),
                f"hop{hop}",
            )
        visited = F.array(
            "node",
            *(
                F.when(F.col("step") >= 0, F.col(f"hop{hop}"))
                for hop in range(1, _GROWTH_FACTOR)
            ),
        )
        next_state_df = (
            hops_df.select(
                F.posexplode(visited).alias("hop", "node"),
                "step",
                F.col(f"hop{_GROWTH_FACTOR}").alias("ahead"),
            )
            .where(F.col("node").isNotNull())
            .groupBy("node")
            .agg(
                F.max(F.when(F.col("hop") == 0, F.col("ahead"))).alias("ahead"),
                F.min(F.col("step") + F.col("hop").cast("bigint") * stride).alias(
                    "step"
                ),
            )
        )
        state_df, max_step = materializer.store(next_state_df, F.max("step"))
        stride *= _GROWTH_FACTOR
    return state_df.where(F.col("step").isNotNull()).select("node", "step")


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy(F.col("high").alias(node_col)).agg(
        F.min("low").alias("lowest")
    )


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Label each node with the minimum node of its connected component, given undirected edges ``a``, ``b``.

    Returns ``node`` and ``component`` for every node except each component's minimum. Implements the
    alternating large-star and small-star algorithm of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). It never increases the edge count or collects a node's neighbours.
    """
    oriented_df = edges_df.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")
    )
    materializer = IterationMaterializer("components")
    edges_df, changed_count = materializer.store(oriented_df, F.count("*"))
    while changed_count:
        large_star_df = lookup(
            edges_df, _min_neighbours(edges_df, "low"), "low"
        ).select(
            "high",
            F.coalesce("lowest", "low").alias("low"),
            F.col("lowest").isNotNull().alias("moved"),
        )
        needs_relink = F.col("low") != F.col("lowest")
        small_star_df = lookup(
            large_star_df, _min_neighbours(large_star_df, "high"), "high", "inner"
        ).select(
            F.when(needs_relink, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("lowest").alias("low"),
            (F.col("moved") | needs_relink).alias("moved"),
        )
        deduplicated_df = small_star_df.groupBy("high", "low").agg(
            F.max("moved").alias("moved")
        )
        edges_df, changed_count = materializer.store(
            deduplicated_df, F.count_if("moved")
        )
    return edges_df.select(F.col("high").alias("node"), F.col("low").alias("component"))
