"""Connected components with the large-star / small-star algorithm.

Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014):
alternating large-star and small-star rounds turn any graph into one star
per component, centred on the component's smallest node, in O(log^2 n)
rounds. Every round is a grouped minimum and a join on the node id, so no
node's neighbourhood is ever gathered in one task and no pairs of
neighbours are emitted. Edges are checkpointed each round to cut lineage, and
the minima before they are joined, so that the join can split a hot node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelhouse.session import checkpoint_dir


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.where(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    centre = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m")).checkpoint(eager=True)
    out = both.join(centre, "u").where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _canonical(out)


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    centre = down.groupBy("u").agg(F.min("v").alias("m")).checkpoint(eager=True)
    members = down.join(centre, "u").select("v", "m").unionByName(centre.select(F.col("u").alias("v"), "m"))
    return _canonical(members.select(F.col("v").alias("u"), F.col("m").alias("v")))


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node with an edge to the smallest node of its component.

    ``edges`` has long columns ``u`` and ``v``. Returns ``node, component``
    for every node that appears in an edge (the centre included).
    """
    checkpoint_dir(edges.sparkSession)
    current = _canonical(edges.select(F.col("u").cast("long"), F.col("v").cast("long"))).checkpoint(eager=True)
    while True:
        nxt = _small_star(_large_star(current)).checkpoint(eager=True)
        changed = nxt.exceptAll(current).limit(1).count() + current.exceptAll(nxt).limit(1).count()
        current = nxt
        if changed == 0:
            break
    # Converged: every edge is (member, centre) with the centre the component minimum.
    star = current.select(F.greatest("u", "v").alias("node"), F.least("u", "v").alias("component"))
    centres = star.select(F.col("component").alias("node"), "component").distinct()
    return star.unionByName(centres).distinct()
