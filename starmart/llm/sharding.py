"""Placing documents on shards by descending a weighted tree.

Shards hang below racks, racks below regions. Every shard draws a number from
the hash of the document's id and its own, scaled by its weight. A rack stands
for the best draw of its shards and a region for that of its racks, so the
chance of each is its part of the weight. A document goes down the tree, at
each level to the child with the largest draw. A draw depends on no other
shard, so a changed weight moves documents only to or from the changed
subtree, and a new shard takes documents only to itself, wherever it hangs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored, width


SHARDS_PER_RACK, RACKS_PER_REGION = 2, 2


@dataclass(frozen=True)
class Shard:
    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(n_shards: int) -> list[Shard]:
    """Shards 0 to n_shards - 1 of equal weight, as growing one by one makes them."""
    tree: list[Shard] = []
    for _ in range(n_shards):
        tree = grow(tree)
    return tree


def grow(tree: list[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard; racks are filled one after another, and so are regions."""
    number = max((s.number for s in tree), default=-1) + 1
    rack = number // SHARDS_PER_RACK
    return [*tree, Shard(number, f"region-{rack // RACKS_PER_REGION}", f"rack-{rack}", weight)]


def place(tree: list[Shard], key: Column) -> Column:
    """The number of the shard that ``key`` belongs to; NULL keys share one shard."""
    regions: dict[str, dict[str, list[Column]]] = {}
    for s in tree:
        draw = (F.log(_uniform(F.xxhash64(key, F.lit(s.number)))) / s.weight).alias("draw")
        regions.setdefault(s.region, {}).setdefault(s.rack, []).append(F.struct(draw, F.lit(s.number).alias("shard")))
    # The largest draw of each node, with the shard that it leads to.
    best = lambda draws: F.array_max(F.array(*draws))
    return best([best([best(shards) for shards in racks.values()]) for racks in regions.values()])["shard"]


def _uniform(number: Column) -> Column:
    """A 64-bit hash as a number between 0 and 1, both excluded."""
    return (F.shiftrightunsigned(number, 11) + 0.5) / float(1 << 53)


def shard_documents(docs: DataFrame, tree: list[Shard]) -> DataFrame:
    """Every document's shard and its slot there.

    Returns ``doc_id``, ``size`` (bytes of the text plus one; a NULL has
    none), ``text_crc32``, ``shard``, ``slot`` (0, 1, ... in each shard) and
    ``grown_shard``, its shard once the tree has one more. Rows with equal ids
    share a shard and get slots of their own.
    """
    text = F.coalesce("text", F.lit(""))
    placed = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            place(tree, F.col("doc_id")).alias("shard"),
            place(grow(tree), F.col("doc_id")).alias("grown_shard"),
        ),
        "placed-documents",
    )
    # A shard is numbered in parts: rows before the part, plus the place in it.
    n_parts = width(docs.sparkSession)
    parts = placed.withColumn("part", F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(n_parts)))
    counts = parts.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    upto = Window.partitionBy("shard").orderBy("part")
    starts = counts.select("shard", "part", (F.sum("n").over(upto) - F.col("n")).alias("start"))
    in_part = Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32", "size")
    return (
        parts.withColumn("at", F.row_number().over(in_part) - 1)
        .join(starts, ["shard", "part"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("at")).alias("slot"), "grown_shard")
    )
