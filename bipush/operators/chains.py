"""Resolve parent-child hierarchies of any depth, which a dashboard cannot traverse itself."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from bipush.storage import Folder, materialize

_RESOLVED = "resolved=true"
_OPEN = "resolved=false"


def find_roots(links_df: DataFrame, workspace: Folder) -> DataFrame:
    """Return each descendant ``node`` with its ``root`` and its ``depth`` below that root.

    ``links_df`` has one row per ``node``, with its ``parent``. A root is a node whose parent is
    null or missing. Roots and nodes that lead into a cycle are excluded from the result.

    Uses pointer jumping: each pass points every unresolved node at its ancestor's ancestor, so a
    chain of depth d takes about log2(d) passes. A pass reads only the previous pass's output in
    ``workspace``, so passes shrink as nodes are resolved and a lost executor costs at most one
    pass. Each join feeds a write directly, which lets Spark split skewed partitions caused by
    parents with many children.
    """
    spark = links_df.sparkSession
    nodes_df = links_df.select(col("node").alias("parent"))
    edges_df = materialize(
        links_df.join(nodes_df, "parent", "left_semi"), workspace / "edges"
    )
    non_roots_df = edges_df.select(
        col("node").alias("parent"), lit(True).alias("has_parent")
    )
    pointers_df = edges_df.join(non_roots_df, "parent", "left").select(
        "node",
        col("parent").alias("ancestor"),
        lit(1).cast("bigint").alias("depth"),
        col("node").alias("via"),
        lit(1).cast("bigint").alias("via_depth"),
        col("has_parent").isNull().alias("resolved"),
    )
    reader = spark.read.schema(pointers_df.drop("resolved").schema)
    resolved_uris = []
    for pass_no in itertools.count():
        folder = workspace / f"pass-{pass_no}"
        pointers_df.write.partitionBy("resolved").parquet(folder.uri)
        # Each pass resolves every chain's shallowest unresolved node, so only cycles can stall.
        if not folder.has(_RESOLVED):
            break
        resolved_uris.append((folder / _RESOLVED).uri)
        if not folder.has(_OPEN):
            break
        pointers_df = _advance_pointers(
            reader.parquet((folder / _OPEN).uri), reader.parquet(resolved_uris[-1])
        )
    return reader.parquet(*resolved_uris).select(
        "node", col("ancestor").alias("root"), "depth"
    )


def _advance_pointers(
    unresolved_df: DataFrame, newly_resolved_df: DataFrame
) -> DataFrame:
    """Run one pointer-jumping pass over the unresolved nodes.

    An unresolved node's ancestor is either unresolved, newly resolved, or resolved in an earlier
    pass. In the last case, the node halfway between them was newly resolved ``via`` that ancestor.
    """
    pointer_cols = ["node", "ancestor", "depth"]
    previously_resolved_df = newly_resolved_df.select("via", "ancestor", "via_depth")
    resolved_df = (
        newly_resolved_df.select(pointer_cols).union(previously_resolved_df).distinct()
    )
    descendants_df = unresolved_df.alias("below")
    ancestors_df = (
        unresolved_df.select(*pointer_cols, lit(False).alias("resolved"))
        .union(resolved_df.withColumn("resolved", lit(True)))
        .alias("above")
    )
    return descendants_df.join(
        ancestors_df, col("below.ancestor") == col("above.node")
    ).select(
        "below.node",
        "above.ancestor",
        (col("below.depth") + col("above.depth")).alias("depth"),
        col("above.node").alias("via"),
        col("above.depth").alias("via_depth"),
        "above.resolved",
    )
