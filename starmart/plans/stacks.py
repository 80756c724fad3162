"""Technology stacks: languages and tools that many respondents use together."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.text import split_list
from starmart.operators.olap import group_medians
from starmart.operators.quantiles import counts_around_medians
from starmart.plans.warehouse import Warehouse
from starmart.runtime import stored
from starmart.sources.tables import RawSources

TECHNOLOGY_COLUMNS = ("LanguageHaveWorkedWith", "ToolsTechHaveWorkedWith")
SETS_AT_ONCE = 4_096  # sets that are looked up in a batch of baskets together


def technologies(wh: Warehouse, src: RawSources) -> DataFrame:
    """The analysable facts: ``response_id``, ``comp_adjusted`` and the distinct ``items`` each one lists."""
    none = F.array().cast("array<string>")
    listed = [F.coalesce(split_list(c), none) for c in TECHNOLOGY_COLUMNS]
    paid = src.survey.where(F.col("ConvertedCompYearly").isNotNull())  # the others are no facts
    answers = paid.select(F.col("ResponseId").alias("response_id"), F.array_distinct(F.concat(*listed)).alias("items"))
    facts = wh.fact.where(F.col("comp_adjusted").isNotNull()).select("response_id", "comp_adjusted")
    # Answers that share an id are copies.
    return facts.join(answers.where(F.size("items") > 0).dropDuplicates(["response_id"]), "response_id")


def marks_of(names: list[str]):
    """A column function: an array of items to one bit for each of ``names``, set if the array holds it."""

    def of(items: pa.Array) -> pa.Array:
        places = pc.index_in(items.flatten(), value_set=pa.array(names, pa.string()))
        rows = np.repeat(np.arange(len(items)), pc.fill_null(pc.list_value_length(items), 0).to_numpy(zero_copy_only=False))
        named = places.is_valid().to_numpy(zero_copy_only=False)
        held = np.zeros((len(items), len(names)), bool)
        held[rows[named], places.drop_null().to_numpy()] = True
        return pa.array([row.tobytes() for row in np.packbits(held, axis=1)], pa.binary())

    return F.arrow_udf(of, "binary")


def _holders_of(sets: np.ndarray, n_names: int) -> Callable[[pa.Array], Iterator[np.ndarray]]:
    """A function of some baskets' marks: for some sets at a time, which baskets hold each, as packed bits.

    It is made here so that it travels to the workers with what calls it.
    """

    def holders(marks: pa.Array) -> Iterator[np.ndarray]:
        packed = np.frombuffer(b"".join(marks.to_pylist()), np.uint8).reshape(len(marks), -1)
        by_name = np.packbits(np.unpackbits(packed, axis=1, count=n_names).T, axis=1)
        for at in range(0, len(sets), SETS_AT_ONCE):
            some = sets[at : at + SETS_AT_ONCE]
            held = by_name[some[:, 0]]
            for column in some.T[1:]:
                held &= by_name[column]
            yield held

    return holders


def _count_holders(marked: DataFrame, n_names: int, sets: list[tuple[int, ...]]) -> dict[tuple[int, ...], int]:
    """How many baskets hold each set of names; the sets have one size."""
    holders = _holders_of(np.array(sets), n_names)
    n_sets = len(sets)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(n_sets, np.int64)
        for batch in batches:
            if len(batch):
                n += np.concatenate([np.bitwise_count(h).sum(axis=1, dtype=np.int64) for h in holders(batch.column(0))])
        yield pa.RecordBatch.from_pydict({"number": np.arange(len(n)), "n": n})

    counted = marked.select("marks").mapInArrow(count, "number long, n long").groupBy("number").agg(F.sum("n").alias("n"))
    return {sets[r["number"]]: r["n"] for r in counted.collect()}  # a row for each set, however many baskets


def _joined(sets: Iterable[tuple[int, ...]]) -> list[tuple[int, ...]]:
    """The sets with one more member whose every part of the given size is among ``sets``."""
    known, by_start = set(sets), {}
    for s in sorted(known):
        by_start.setdefault(s[:-1], []).append(s[-1])
    larger = [(*start, *pair) for start, ends in by_start.items() for pair in combinations(ends, 2)]
    return [s for s in larger if all(part in known for part in combinations(s, len(s) - 1))]


def frequent_sets(baskets: DataFrame, least: int) -> tuple[list[str], dict[tuple[int, ...], int], DataFrame]:
    """Every set of items that at least ``least`` baskets hold.

    Returns the items that are frequent on their own, in order, how many
    baskets hold each frequent set of their numbers, and the baskets with
    their ``marks``, a bit for each of these items. Sets are counted by size:
    one can only be frequent if all its parts are. A task keeps one number
    for each set, so its memory does not grow with the baskets.
    """
    single = baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count(F.lit(1)).alias("freq"))
    frequent = {r["item"]: r["freq"] for r in single.where(F.col("freq") >= max(least, 1)).collect()}
    names = sorted(frequent)
    marked = stored(baskets.withColumn("marks", marks_of(names)("items")).drop("items"), "marked-baskets")
    found = level = {(i,): frequent[name] for i, name in enumerate(names)}
    while larger := _joined(level):
        level = {s: n for s, n in _count_holders(marked, len(names), larger).items() if n >= max(least, 1)}
        found = found | level
    return names, found, marked


def sets_held(n_names: int, sets: list[tuple[int, ...]]):
    """A column function: the marks of a basket to the numbers of the sets that it holds."""
    # Sets of different sizes have one width when their last member is repeated.
    width = max(map(len, sets))
    holders = _holders_of(np.array([s + s[-1:] * (width - len(s)) for s in sets]), n_names)

    def of(marks: pa.Array) -> pa.Array:
        if not len(marks):
            return pa.array([], pa.list_(pa.int32()))
        held = np.concatenate(list(holders(marks)))
        rows, numbers = np.nonzero(np.unpackbits(held, axis=1, count=len(marks)).T)
        ends = np.searchsorted(rows, np.arange(len(marks) + 1))
        return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(numbers, pa.int32()))

    return F.arrow_udf(of, "array<int>")


def tech_stacks(wh: Warehouse, src: RawSources, min_share: str = "0.05") -> DataFrame:
    """Sets of two or more technologies that ``min_share`` of the analysable facts list, and their users' pay.

    Facts that list no technology count in the share too. The share is a
    decimal text, so that a set at exactly the limit is in.
    """
    total = wh.fact.where(F.col("comp_adjusted").isNotNull()).count()
    facts = stored(technologies(wh, src).select("comp_adjusted", "items"), "technologies")
    names, found, marked = frequent_sets(facts, math.ceil(Fraction(min_share) * total))
    stacks = [s for s in found if len(s) > 1]
    members = [(i, ";".join(names[m] for m in s), len(s)) for i, s in enumerate(stacks)]
    named = wh.fact.sparkSession.createDataFrame(members, "number int, stack string, n_technologies int")

    def users(rows: DataFrame) -> DataFrame:
        held: Column = sets_held(len(names), stacks)("marks") if stacks else F.array().cast("array<int>")
        return rows.select("*", F.explode(held).alias("number"))

    counts = counts_around_medians(marked, users, "number", "comp_adjusted", "times").join(F.broadcast(named), "number")
    medians = group_medians(counts, ["stack", "n_technologies"], {"med_adj": "comp_adjusted"}, frequency="times")
    return medians.select("stack", "n_technologies", F.col("n").cast("long").alias("n_users"), "med_adj")
