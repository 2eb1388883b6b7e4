"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from critiq.session import shared_dir


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """The component of every node that has a link, as ``(node, component)``.

    ``component`` is the smallest node reachable. Links are undirected; repeated
    links, links of a node to itself and NULL ends change nothing, and a table
    without links gives no rows.

    Every node keeps a pointer to a smaller node of its component. In a round,
    each link offers the pointer of either end to the other end and to the node
    that end points at, and each node also looks up where its pointer points.
    Long chains therefore fold up in a logarithmic number of rounds. Rounds run
    until no pointer changes; pointers are checkpointed each round, so the plan
    stays short and a lost executor costs one round at most. Smallest offers
    are aggregated before the shuffle, and both sides of each join are plain
    tables, so that Spark can split a node with very many links.
    """
    shared_dir(links.sparkSession)  # checkpoints need the shared folder
    edges = (
        links.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v"))
        .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
        .distinct()
        .checkpoint()
    )
    ends = edges.select("u", F.col("u").alias("to")).unionAll(edges.select(F.col("v"), F.col("u")))
    pointers = ends.groupBy(F.col("u").alias("node")).agg(F.min("to").alias("to")).checkpoint()
    while True:
        of_u = pointers.select(F.col("node").alias("u"), F.col("to").alias("to_u"))
        of_v = pointers.select(F.col("node").alias("v"), F.col("to").alias("to_v"))
        ahead = pointers.select(F.col("node").alias("to"), F.col("to").alias("next"))
        offers = (
            edges.join(of_u, "u")
            .join(of_v, "v")
            .where(F.col("to_u") != F.col("to_v"))
            .select(F.least("to_u", "to_v").alias("to"), F.explode(F.array("u", "v", "to_u", "to_v")).alias("node"))
        )
        jumps = pointers.join(ahead, "to").select("node", F.col("next").alias("to"), F.col("to").alias("old"))
        moved = (
            jumps.unionByName(offers, allowMissingColumns=True)
            .groupBy("node")
            .agg(F.min("to").alias("to"), F.max("old").alias("old"))
            .checkpoint()
        )
        pointers = moved.select("node", "to")
        if moved.where(F.col("to") != F.col("old")).isEmpty():
            return pointers.withColumnRenamed("to", "component")
