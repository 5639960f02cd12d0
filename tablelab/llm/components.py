"""Connected components of a link table, without bringing links to one place."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tablelab.session import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach.

    ``links`` has two columns of one type. Returns ``node`` and ``root`` for every node that
    can reach a smaller one; all others are roots themselves. Nulls and links from a node to
    itself are ignored.

    Every round links each node's larger neighbours to the smallest node it knows of, then
    each node's smaller neighbours, until only links to roots are left. The rounds grow with
    the logarithm of the longest path. Each is saved in the shared checkpoint folder.
    """
    a, b = (F.col(f"`{c}`") for c in links.columns)
    stars = checkpointed(
        links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
        .where(a.isNotNull() & b.isNotNull() & (a != b))
        .distinct()
    )
    state = None
    while True:
        both = stars.union(stars.select("root", "node")).toDF("node", "near")
        lowest = both.groupBy("node").agg(F.least("node", F.min("near")).alias("root"))
        large = (
            both.where("near > node")
            .join(lowest, "node")
            .select(F.col("near").alias("node"), "root")
            .distinct()
        )
        lowest = large.groupBy("node").agg(F.min("root").alias("low"))
        small = (
            large.join(lowest, "node")
            .select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")), "low")
            .toDF("node", "root")
            .distinct()
        )
        stars = checkpointed(small)
        before, state = state, stars.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
        ).first()
        if state == before:
            return stars
