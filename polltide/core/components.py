"""Connected components using alternating large-star and small-star contractions.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows logarithmically with component size, the edge count never grows, and a node's
neighbours are only aggregated to their minimum, so no task has to hold a whole component in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode

from polltide.core.joins import join_lookup
from polltide.core.scratch import IterationTable


def connected_components(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Map every node to the smallest node in its component. The smallest node has no row of its own.

    Input and output have the columns ``group_cols``, ``high`` and ``low``, with ``high >= low``. Each group
    is treated as a separate graph.
    """
    table = IterationTable()
    edges = table.advance(edges.filter("high != low").distinct())
    while not _has_converged(edges, *group_cols):
        edges = table.advance(_small_star(_large_star(edges, *group_cols), *group_cols))
    return edges


def _large_star(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Replace each edge's lower endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = edges.groupBy(*group_cols, col("high").alias("low")).agg(
        F.min("low").alias("smallest")
    )
    joined_df = join_lookup(edges, min_neighbours, [*group_cols, "low"], "left")
    return joined_df.select(
        *group_cols, "high", coalesce("smallest", "low").alias("low")
    )


def _small_star(edges: DataFrame, *group_cols: str) -> DataFrame:
    """Keep each node's edge to its smallest neighbour, and reconnect its other lower neighbours to that one."""
    min_neighbours = edges.groupBy(*group_cols, "high").agg(
        F.min("low").alias("smallest")
    )
    joined_df = join_lookup(edges, min_neighbours, [*group_cols, "high"])
    return joined_df.selectExpr(
        *group_cols, "if(low = smallest, high, low) AS high", "smallest AS low"
    ).distinct()


def _has_converged(edges: DataFrame, *group_cols: str) -> bool:
    """Return whether every node with a lower neighbour has exactly one edge."""
    endpoints = edges.select(
        *group_cols, posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes = endpoints.groupBy(*group_cols, "node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n_links")
    )
    return nodes.filter("is_high = 1 AND n_links > 1").isEmpty()
