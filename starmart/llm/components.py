"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the component's smallest node) for links ``a``-``b``.

    Alternates two steps until nothing changes: every node's larger
    neighbours are linked to its smallest neighbour, then its smaller ones.
    Each step keeps components intact and never has more links than before;
    a chain of n nodes takes about log n rounds. Nodes without a link to
    another node are not returned.
    """
    high, low = F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")
    now = stored(links.where("a <> b").select(high, low).distinct(), "links")
    seen = None
    while (state := _state(now)) != seen:
        seen = state
        now = stored(_link_smaller(_link_larger(now)), "links")
    return now.select(F.col("u").alias("node"), F.col("v").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def _link_larger(links: DataFrame) -> DataFrame:
    both = links.select("u", "v").union(links.select("v", "u"))
    lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()


def _link_smaller(links: DataFrame) -> DataFrame:
    lowest = links.groupBy("u").agg(F.min("v").alias("m"))
    moved = links.join(lowest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return moved.union(lowest).distinct()
