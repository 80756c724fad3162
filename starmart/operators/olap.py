"""General OLAP operators over DataFrames.

The salary analyses are configurations of these: joins of a fact to its
dimensions and through a bridge, counts and exact medians per group with a
sample-size threshold, conditional (cohort) aggregates, roll-ups with
subtotal labels, ranks and rank shifts over aggregated rows, sorts, top-k,
unions and default members. None of them runs Python per row; ranks use
windows over aggregated rows only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import round_whole
from starmart.operators.quantiles import Quantile, counted_quantiles, exact_quantiles


def project_rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select, rename and order columns: ``{old: new}`` in the wanted order."""
    return df.select(*[F.col(old).alias(new) for old, new in mapping.items()])


def star_join(fact: DataFrame, dims: Sequence[tuple[DataFrame, str]], how: str = "inner") -> DataFrame:
    """Join a fact to dimensions by their keys: ``[(dimension, key column), ...]``.

    Dimensions are small stored tables; the planner broadcasts them from
    their file size (or adaptive execution does, from the runtime size).
    """
    out = fact
    for dim, key in dims:
        out = out.join(dim, key, how)
    return out


def bridge_join(fact: DataFrame, bridge: DataFrame, dim: DataFrame, fact_key: str, dim_key: str) -> DataFrame:
    """Fact rows once per bridge member (many-to-many); groups overlap, never add them up."""
    return fact.join(bridge, fact_key, "inner").join(dim, dim_key, "inner")


def group_count(df: DataFrame, keys: Sequence[str] = (), name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(name))


def group_medians(
    df: DataFrame,
    keys: Sequence[str],
    measures: Mapping[str, str],
    count_name: str | None = "n",
    frequency: str | None = None,
) -> DataFrame:
    """Exact medians per group: ``<out>_raw`` unrounded, ``<out>`` rounded half away from zero.

    With ``frequency``, the rows are counts of decimal values.
    """
    wanted = [Quantile(f"{name}_raw", col, 0.5) for name, col in measures.items()]
    if frequency is None:
        q = exact_quantiles(df, keys, wanted, count_name=count_name)
    else:
        q = counted_quantiles(df, keys, wanted, frequency, count_name=count_name)
    for name in measures:
        q = q.withColumn(name, round_whole(F.col(f"{name}_raw")))
    return q


def min_support(df: DataFrame, k: int, count_col: str = "n") -> DataFrame:
    """Keep groups with at least ``k`` rows (applied after aggregation, never in the load)."""
    return df.where(F.col(count_col) >= F.lit(k))


def cohort_medians(
    df: DataFrame,
    keys: Sequence[str],
    label: str,
    cohorts: Mapping[str, str],
    measure: str,
    frequency: str | None = None,
) -> DataFrame:
    """Filtered aggregates: per group, count and exact median of each cohort side by side.

    The cohort label becomes a grouping key (so each (group, cohort) median
    is one exact quantile group) and is pivoted into ``n_<cohort>``,
    ``med_<cohort>`` and ``med_<cohort>_raw``. Every group of ``df`` gets a
    row; an empty cohort has n 0 and a NULL median.
    """
    sliced = df.where(F.col(label).isin(*cohorts.values())).withColumnRenamed(label, "_cohort")
    m = group_medians(sliced, [*keys, "_cohort"], {"med": measure}, frequency=frequency)
    aggs = []
    for name, value in cohorts.items():
        is_c = F.col("_cohort") == F.lit(value)
        aggs += [
            F.max(F.when(is_c, F.col("n"))).alias(f"n_{name}"),
            F.max(F.when(is_c, F.col("med_raw"))).alias(f"med_{name}_raw"),
            F.max(F.when(is_c, F.col("med"))).alias(f"med_{name}"),
        ]
    groups = df.select(*keys).distinct()
    pivoted = groups.join(m.groupBy(*keys).agg(*aggs), list(keys), "left")
    return pivoted.select(
        *keys,
        *[F.coalesce(F.col(f"n_{name}"), F.lit(0)).cast("long").alias(f"n_{name}") for name in cohorts],
        *[F.col(f"med_{name}_raw") for name in cohorts],
        *[F.col(f"med_{name}") for name in cohorts],
    )


def rollup_medians(
    df: DataFrame, levels: Sequence[str], measure: str, out: str = "med", frequency: str | None = None
) -> DataFrame:
    """ROLLUP over ``levels`` with exact medians at every level, grand total included.

    Values are counted once, for the lowest level; the counts of each higher
    level are sums of those below. So no row is copied for each level, and no
    median is taken from medians. ``measure`` is a decimal; ``frequency``
    says how often a row counts (once by default). ``_level`` is the number of
    rolled-up columns (the ``grouping`` flags, summed). The grand total always
    has a row: an empty input gives n 0 and a NULL median.
    """
    times = F.lit(1) if frequency is None else F.col(frequency)
    levels = list(levels)
    counts = df.groupBy(*levels, measure).agg(F.sum(times).alias("_times"))
    variants = [
        F.struct(
            F.lit(rolled).alias("_level"),
            *[(F.col(c) if i < len(levels) - rolled else F.lit(None).cast("string")).alias(c) for i, c in enumerate(levels)],
        )
        for rolled in range(len(levels) + 1)
    ]
    summed = counts.select(measure, "_times", F.inline(F.array(*variants))).groupBy("_level", *levels, measure).agg(
        F.sum("_times").alias("_times")
    )
    # A row that counts 0 times keeps the grand total's group when there is nothing to count.
    total = df.sparkSession.range(1).select(
        F.lit(len(levels)).alias("_level"),
        *[F.lit(None).cast("string").alias(c) for c in levels],
        F.lit(None).cast(df.schema[measure].dataType).alias(measure),
        F.lit(0).cast("long").alias("_times"),
    )
    return group_medians(summed.unionByName(total), ["_level", *levels], {out: measure}, frequency="_times")


def grouping_label(column: str, level_col: str, rolled_from: int, label: str) -> Column:
    """A subtotal label for ``column`` on rows rolled up at ``rolled_from`` levels or more."""
    return F.when(F.col(level_col) >= F.lit(rolled_from), F.lit(label)).otherwise(F.col(column)).alias(column)


def rank_groups(column: str, partition_by: Sequence[str] = ()) -> Column:
    """1 + the number of rows with a strictly higher value (ties share, gaps follow).

    Use on aggregated rows (one per group): without ``partition_by`` the
    window is a single partition.
    """
    order = F.col(column).desc_nulls_last()
    w = Window.partitionBy(*partition_by).orderBy(order) if partition_by else Window.orderBy(order)
    return F.rank().over(w).cast("int")


def rank_shift(before: str, after: str) -> Column:
    """Places gained: rank before minus rank after (positive means climbing)."""
    return (F.col(before) - F.col(after)).cast("int")


def top_k(df: DataFrame, k: int, order: Sequence[Column]) -> DataFrame:
    """First ``k`` rows of a total order (planned as TakeOrderedAndProject)."""
    return df.orderBy(*order).limit(k)


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack results by column name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def add_default_member(members: DataFrame, column: str, default: str) -> DataFrame:
    """The member list with ``default`` present exactly once."""
    row = members.sparkSession.range(1).select(F.lit(default).alias(column))
    others = members.where(~F.col(column).eqNullSafe(F.lit(default))).select(column)
    return others.unionByName(row).distinct()


def drop_incomplete(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Rows that have every required column."""
    return df.dropna(subset=list(columns))
