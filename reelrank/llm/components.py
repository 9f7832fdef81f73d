"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelrank.llm.groups import GroupSizes, compact_checkpoint


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``pairs_df`` has two columns of the same orderable type. The edge count never grows, high-degree
    nodes are split across tasks, and the number of iterations is logarithmic in the longest path.
    """
    node = F.col("node")
    neighbour = F.col("other")
    min_neighbour = F.col("lowest")
    min_neighbour_agg = F.min("other").alias("lowest")
    edges_df = compact_checkpoint(
        pairs_df.select(F.greatest(*pairs_df.columns), F.least(*pairs_df.columns))
        .toDF("node", "other")
        .filter(node != neighbour)
        .distinct()
    )
    while True:
        bidirectional_df = edges_df.union(edges_df.select("other", "node"))
        node_stats = GroupSizes.of(bidirectional_df, ["node"], min_neighbour_agg)
        if node_stats.table.filter(
            (F.col("n_rows") > 1) & (min_neighbour < node)
        ).isEmpty():
            return edges_df.toDF("node", "root")
        # Large-star: connect each larger neighbour to the smallest node in the neighbourhood.
        edges_df = compact_checkpoint(
            node_stats.join(bidirectional_df.filter(neighbour > node), "other")
            .select(neighbour, F.least(node, min_neighbour))
            .toDF("node", "other")
        )
        # Small-star: connect each node and its smaller neighbours to the smallest of them.
        edges_df = compact_checkpoint(
            GroupSizes.of(edges_df, ["node"], min_neighbour_agg)
            .join(edges_df, "other")
            .select(
                F.when(neighbour == min_neighbour, node).otherwise(neighbour),
                min_neighbour,
            )
            .toDF("node", "other")
            .distinct()
        )
