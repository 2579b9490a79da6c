"""Connected components of a link table, without collecting links anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import saved


def _hooked(links: DataFrame, upwards: bool) -> DataFrame:
    """One hooking step: neighbours of a node move to its smallest neighbour.

    ``upwards`` moves the neighbours above the node, else the ones below it
    and the node itself. The smallest neighbour comes from an aggregate that
    combines before the shuffle, and the join back can be split by Spark, so a
    node with very many neighbours is no bottleneck.
    """
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) if upwards else links
    least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = both.join(least, "a")
    if upwards:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            least.select("a", F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node that has a link: root is the smallest node of its component.

    ``links`` has integer columns ``a`` and ``b``. Alternates two hooking
    steps until nothing changes; the number of rounds grows with the logarithm
    of a component's size. No links give no rows.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a > b").distinct(), "links")
    state = None
    while True:
        links = saved(_hooked(_hooked(links, upwards=True), upwards=False), "links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
        links.select("b", "b").distinct())
