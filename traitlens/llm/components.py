"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from traitlens.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each node of ``links`` (a, b) the smallest node it is connected to.

    Returns (node, root). Each round every node takes the smallest root among its
    neighbours and then that root's own root, until no root changes. Rounds are
    written out, so a lost executor does not repeat them.
    """
    both = stored(
        links.filter("a <> b").select("a", "b").union(links.filter("a <> b").select("b", "a")),
        "links",
    )
    roots = stored(both.groupBy(F.col("a").alias("node")).agg(F.min(F.least("a", "b")).alias("root")), "roots")
    while True:
        seen = both.join(roots, both.b == roots.node).groupBy("a").agg(F.min("root").alias("near"))
        nearer = roots.join(seen, roots.node == seen.a).select(
            "node", "root", F.least("root", "near").alias("near")
        )
        further = roots.select(F.col("node").alias("near"), F.col("root").alias("far"))
        following = stored(
            nearer.join(further, "near", "left").select(
                "node", F.least("near", "far").alias("root"), F.col("root").alias("before")
            ),
            "roots",
        )
        roots = following.select("node", "root")
        if following.filter("root <> before").isEmpty():
            return roots
