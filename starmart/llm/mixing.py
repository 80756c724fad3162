"""Mixing sources to target weights without repeating any of them too often.

A mix of a given number of words is shared among sources by weight. A source
is repeated at most ``max_epochs`` times: one whose share is larger is held
there, and what it leaves over goes to the other sources by weight, until no
share is too large. A share of 2.4 times a source takes each of its documents
twice, and a seeded choice of them, worth 0.4 of its words, once more.

That choice is the documents whose hash lies below a bound; the bound is
found from sums over ranges of the hash, so no source has to be sorted in one
place, and whether a document is taken depends on nothing but its source's
row in the plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.llm.tables import stored
from starmart.operators.keys import sequential_keys

SMALL_PLAN = 100_000  # sources up to which the plan is broadcast
_RANGE_BITS = 12  # 4096 ranges of the hash for each source


def word_count(text: Column) -> Column:
    """Words between ASCII white space; a NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def draw(seed: int) -> Column:
    """The seeded hash that decides which documents get an extra repetition."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_key(source: Column) -> Column:
    """A source as a non-NULL key that sorts in code point order, NULL last."""
    return F.coalesce(F.concat(F.lit("a"), source), F.lit("b"))


def cyclic_weights(keys: DataFrame, weights: list[float]) -> DataFrame:
    """``key`` and ``weight``: the weights in turn to the distinct keys in their order."""
    numbered = sequential_keys(keys.select("key").distinct(), "key", "number")
    at = F.pmod(F.col("number") - 1, F.lit(len(weights))).cast("int") + 1
    return numbered.select("key", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), at).alias("weight"))


def water_level(sources: DataFrame, total: int) -> float:
    """Words per unit of weight at which the shares, each held at its ``most``, add up to ``total``."""
    level, before = 0.0, -1.0
    while level != before:
        before = level
        held = F.col("weight") * before > F.col("most")
        row = sources.agg(
            F.sum(F.when(held, F.col("most")).otherwise(0.0)).alias("held"),
            F.sum(F.when(held, 0.0).otherwise(F.col("weight"))).alias("weight"),
        ).first()
        if not row.weight:
            break  # every source is held
        level = max(before, (total - row.held) / row.weight)
    return level


def plan_mix(sized: DataFrame, weights: DataFrame, max_epochs: float, total: int | None = None) -> DataFrame:
    """What to take of each source.

    ``sized`` has ``key`` (see ``source_key``), ``size`` and ``draw`` of every
    document, ``weights`` a positive weight for each key; ``total`` is the
    length of the mix, by default that of all documents. Returns ``key``,
    ``source_size``, ``target``, ``whole`` (repetitions of every document)
    and ``bound`` (documents with a draw up to it are taken once more).
    """
    sums = sized.groupBy("key").agg(F.sum("size").alias("source_size"))
    most = F.col("source_size") * F.lit(float(max_epochs))
    sources = stored(sums.join(weights, "key").withColumn("most", most), "sources")
    if total is None:
        total = sources.agg(F.sum("source_size")).first()[0] or 0
    target = F.least("most", F.col("weight") * F.lit(water_level(sources, total)))
    whole = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0))
    targets = (
        sources.withColumn("target", target)
        .withColumn("whole", whole.cast("long"))
        .withColumn("extra", F.col("target") - F.col("whole") * F.col("source_size"))
        .drop("weight", "most")
    )
    # The range of the hash in which the extra words of a source are reached ...
    hash_range = F.shiftright("draw", 64 - _RANGE_BITS)
    ranges = sized.groupBy("key", hash_range.alias("range")).agg(F.sum("size").alias("words"))
    upto = F.sum("words").over(Window.partitionBy("key").orderBy("range"))
    reached = (
        ranges.withColumn("upto", upto)
        .join(targets.where("extra > 0").select("key", "extra"), "key")
        .where("upto >= extra")
        .groupBy("key", "extra")
        .agg(F.min_by(F.struct("range", (F.col("upto") - F.col("words")).alias("before")), "range").alias("r"))
        .select("key", "extra", "r.range", "r.before")
    )
    reached = stored(reached, "mix-ranges")
    # ... and the last document of that range that brings them nearer.
    inside = sized.withColumn("range", hash_range).join(reached, ["key", "range"])
    middle = F.col("before") + F.sum("size").over(Window.partitionBy("key").orderBy("draw")) - F.col("size") / 2
    last = inside.withColumn("middle", middle).where("middle <= extra").groupBy("key").agg(F.max("draw").alias("last"))
    first_range = -(1 << _RANGE_BITS - 1)
    before_range = F.when(
        F.col("range") > first_range, F.shiftleft(F.col("range").cast("long"), 64 - _RANGE_BITS) - 1
    )
    bounds = reached.join(last, "key", "left").select("key", F.coalesce("last", before_range).alias("bound"))
    return targets.join(bounds, "key", "left").select("key", "source_size", "target", "whole", "bound")


def with_plan(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """``rows`` (with ``key``) joined to the plan of their source."""
    return rows.join(F.broadcast(plan) if plan.count() <= SMALL_PLAN else plan, "key")


def repetitions(draw: Column) -> Column:
    """How often the mix has a document of a source with ``whole`` and ``bound``."""
    return F.col("whole") + F.coalesce((draw <= F.col("bound")).cast("long"), F.lit(0))


def _size_documents(docs: DataFrame, seed: int) -> DataFrame:
    key, size = source_key(F.col("source")), word_count(F.col("text"))
    return stored(
        docs.select("doc_id", key.alias("key"), size.alias("size"), draw(seed).alias("draw")), "sized-documents"
    )


def mix_report(docs: DataFrame, weights: list[float], max_epochs: float, seed: int) -> DataFrame:
    """How much of every document a mix as long as all documents takes.

    Returns ``doc_id``, ``size`` in words, ``source_size``, ``target`` (its
    source's) and ``taken``. NULL sources form one source, which comes last;
    documents without words take part with size 0. Rows equal in id and text
    are drawn alike.
    """
    sized = _size_documents(docs, seed)
    plan = stored(plan_mix(sized, cyclic_weights(sized, weights), max_epochs), "mix-plan")
    taken = F.col("size") * repetitions(F.col("draw"))
    return with_plan(sized, plan).select("doc_id", "size", "source_size", "target", taken.alias("taken"))


def mix_documents(docs: DataFrame, weights: list[float], max_epochs: float, seed: int) -> DataFrame:
    """The mix itself: ``docs`` with each row as often as the mix takes it."""
    sized = _size_documents(docs, seed)
    plan = stored(plan_mix(sized, cyclic_weights(sized, weights), max_epochs), "mix-plan")
    packed = docs.select(source_key(F.col("source")).alias("key"), draw(seed).alias("draw"), F.struct("*").alias("row"))
    times = F.array_repeat(F.lit(0), repetitions(F.col("draw")).cast("int"))
    rows = with_plan(packed, plan).select("row", F.explode(times).alias("time"))
    return rows.select("row.*")
