"""Exact quantiles that never gather a whole group into one task.

One plan serves every input size:

1. Rows are counted per group and distinct value. The counting starts in
   every task, so a group that holds a third of all rows, or a value that
   is repeated a million times, reaches the shuffle as few rows.
2. Values fall into steps of about a thousandth of their size. Running
   counts over a group's steps tell in which step a wanted rank lies.
3. Only the values of those steps are put in order, and running counts over
   them give the value at the rank.

Quantiles interpolate linearly at position ``p * (n - 1)`` (the median of an
even number of values is the mean of the two middle ones).
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.runtime import stored


@dataclass(frozen=True)
class Quantile:
    """One requested output: ``name`` is the p-quantile of column ``column``."""

    name: str
    column: str
    p: float


def median(name: str, column: str) -> Quantile:
    return Quantile(name, column, 0.5)


STEPS_PER_E = 1024  # steps in which values grow by a factor of e
WIDE_STEPS_PER_E = 64  # where the steps themselves are many: for each replicate of a resampled group
HALF_TOLERANCE = 1e-9  # share of a group's weight that rounding may take from its half
NOISE_FREE_DIGITS = 4  # digits kept below the last one of a decimal column


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[Quantile],
    *,
    count_name: str | None = "n",
    frequency: str | None = None,
) -> DataFrame:
    """Exact linear-interpolation quantiles per group, as doubles.

    Returns one row per group of ``df`` (NULL keys form their own group):
    the keys, ``count_name`` (rows in the group, if given) and one column per
    requested quantile, NULL when the group's column has no non-NULL value.
    Without keys there is one row, also for an empty input. ``frequency``
    names a column that says how often each row counts (once by default).
    """
    keys, quantiles = list(keys), list(quantiles)
    if not quantiles:
        raise ValueError("at least one quantile is required")
    for q in quantiles:
        if not 0.0 <= q.p <= 1.0:
            raise ValueError(f"probability out of range: {q.p}")
    columns = list(dict.fromkeys(q.column for q in quantiles))
    counted = _count_values(df, keys, columns, frequency)
    steps = _running_steps(counted, keys)
    at_ranks = _values_at_ranks(counted, _wanted_steps(steps, keys, columns, quantiles), keys)
    types = [df.schema[q.column].dataType for q in quantiles]
    return _interpolated(steps, at_ranks, keys, columns, quantiles, types, count_name)


def _interpolated(
    steps: DataFrame,
    at_ranks: DataFrame,
    keys: list[str],
    columns: list[str],
    quantiles: list[Quantile],
    types: list[T.DataType],
    count_name: str | None,
) -> DataFrame:
    """The quantiles of every group, from its totals (``steps``) and the values at the wanted ranks."""
    # A group's totals and the values at its ranks meet in one row.
    totals = steps.select(*keys, "_column", "_total", "_rows")
    both = totals.unionByName(at_ranks, allowMissingColumns=True)
    of_column = [F.max(F.when(F.col("_column") == i, F.col("_total"))).alias(f"_total{i}") for i in range(len(columns))]
    ends = [F.max(F.when(F.col("_end") == e, F.col("_value"))).alias(f"_end{e}") for e in range(2 * len(quantiles))]
    groups = both.groupBy(*keys).agg(F.coalesce(F.max("_rows"), F.lit(0)).alias("_n"), *of_column, *ends)
    found = []
    for k, q in enumerate(quantiles):
        position = _position(q, F.col(f"_total{columns.index(q.column)}"))
        low, high = F.col(f"_end{2 * k}"), F.col(f"_end{2 * k + 1}")
        value = low + (high - low) * (position - F.floor(position))
        found.append(_without_noise(value, types[k]).alias(q.name))
    return groups.select(*keys, *([F.col("_n").alias(count_name)] if count_name else []), *found)


def _position(q: Quantile, total: Column) -> Column:
    return F.lit(float(q.p)) * (total - 1)


def _without_noise(value: Column, of: T.DataType) -> Column:
    """A quantile of a decimal column, rounded well below the column's last digit.

    Interpolating in doubles leaves noise that would tell equal quantiles apart.
    """
    return F.round(value, of.scale + NOISE_FREE_DIGITS) if isinstance(of, T.DecimalType) else value


def _count_values(df: DataFrame, keys: list[str], columns: list[str], frequency: str | None) -> DataFrame:
    """``_n``: how often each group has each value (``_value``) of each column (``_column``, by number)."""
    values = [F.struct(F.lit(i).alias("_column"), F.col(c).cast("double").alias("_value")) for i, c in enumerate(columns)]
    times = F.lit(1) if frequency is None else F.col(frequency)
    each = df.select(*keys, times.cast("long").alias("_times"), F.inline(F.array(*values)))
    counted = each.groupBy(*keys, "_column", "_value").agg(F.sum("_times").alias("_n"))
    return counted.withColumn("_step", _step_of(F.col("_value"), STEPS_PER_E))


def _step_of(value: Column, steps_per_e: int) -> Column:
    size = F.floor(F.log1p(F.abs(value)) * steps_per_e)
    return F.when(value < 0, -size).otherwise(size)


def _running_steps(counted: DataFrame, keys: list[str]) -> DataFrame:
    """Per group, column and step: values before and up to its end, all values, and all rows."""
    steps = counted.groupBy(*keys, "_column", "_step").agg(F.sum("_n").alias("_n"))
    group = Window.partitionBy(*keys, "_column")
    values = F.when(F.col("_step").isNotNull(), F.col("_n")).otherwise(0)
    return steps.select(
        *keys,
        "_column",
        "_step",
        (F.sum(values).over(group.orderBy("_step")) - values).alias("_before"),
        F.sum(values).over(group.orderBy("_step")).alias("_upto"),
        F.sum(values).over(group).alias("_total"),
        F.sum("_n").over(group).alias("_rows"),
    )


def _wanted_steps(steps: DataFrame, keys: list[str], columns: list[str], quantiles: list[Quantile]) -> DataFrame:
    """The steps that hold a wanted rank, with the rank counted from the step's start (``_rank``).

    Every quantile lies between two ranks; ``_end`` numbers these.
    """
    wanted = []
    for k, q in enumerate(quantiles):
        for end, rank in enumerate((F.floor(_position(q, F.col("_total"))), F.ceil(_position(q, F.col("_total"))))):
            here = (F.col("_column") == columns.index(q.column)) & (rank >= F.col("_before")) & (rank < F.col("_upto"))
            at = F.struct(F.lit(2 * k + end).alias("_end"), (rank - F.col("_before")).alias("_rank"))
            wanted.append(F.when(here, at))
    return steps.select(*keys, "_column", "_step", F.inline(F.array_compact(F.array(*wanted))))


def _values_at_ranks(counted: DataFrame, wanted: DataFrame, keys: list[str]) -> DataFrame:
    """The value (``_value``) at each wanted rank of a group (``_end``)."""
    on = [*keys, "_column", "_step"]
    steps = wanted.select(*[F.col(c).alias(f"_wanted{i}") for i, c in enumerate(on)], "_end", "_rank")
    same = [F.col(c).eqNullSafe(F.col(f"_wanted{i}")) for i, c in enumerate(on)]
    upto = F.sum("_n").over(Window.partitionBy(*keys, "_end").orderBy("_value"))
    ranked = counted.join(steps, same).withColumn("_upto", upto)
    here = (F.col("_rank") < F.col("_upto")) & (F.col("_rank") >= F.col("_upto") - F.col("_n"))
    return ranked.where(here).select(*keys, "_end", "_value")


def resampled_medians(
    df: DataFrame, keys: Sequence[str], column: str, resample: Callable[[DataFrame], DataFrame], replicate: str, frequency: str, name: str
) -> DataFrame:
    """Exact median of ``column`` per group and replicate, where the replicates are many times the rows of ``df``.

    ``resample`` gives every row once for each ``replicate``, with how often
    it counts there (``frequency``); it has to draw the same each time. All
    resampled rows are only counted, by wide steps of values. A group's
    medians lie in few of these steps, and only the rows there are resampled
    again to find the values. Returns the keys, ``replicate`` and ``name``.
    """
    groups, wanted = [*keys, replicate], [median(name, column)]
    rows = df.where(F.col(column).isNotNull()).withColumn("_step", _step_of(F.col(column).cast("double"), WIDE_STEPS_PER_E))
    counted = resample(rows).groupBy(*groups, "_step").agg(F.sum(frequency).alias("_n")).where("_n > 0")
    steps = stored(_running_steps(counted.withColumn("_column", F.lit(0)), groups), "resampled-steps")
    at = stored(_wanted_steps(steps, groups, [column], wanted), "median-steps")
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, "_step"]]
    near = rows.join(at.select(*[F.col(c).alias(f"_of_{c}") for c in [*keys, "_step"]]).distinct(), same, "left_semi")
    values = resample(near).groupBy(*groups, "_step", F.col(column).cast("double").alias("_value")).agg(F.sum(frequency).alias("_n"))
    at_ranks = _values_at_ranks(values.withColumn("_column", F.lit(0)), at, groups)
    return _interpolated(steps, at_ranks, groups, [column], wanted, [df.schema[column].dataType], None)


def counts_around_medians(
    df: DataFrame, spread: Callable[[DataFrame], DataFrame], group: str, column: str, frequency: str
) -> DataFrame:
    """Few counts of ``column`` per group that have the same medians as all its rows, where groups overlap much.

    ``spread`` gives every row once for each ``group`` that it belongs to.
    Rows are counted by steps of values. Only in the steps that hold a group's
    median every value is counted; of another step all rows count as its
    lowest value. Returns ``group``, ``column`` and how often it counts (``frequency``).
    """
    rows = df.where(F.col(column).isNotNull()).withColumn("_step", _step_of(F.col(column).cast("double"), WIDE_STEPS_PER_E))
    counted = spread(rows).groupBy(group, "_step").agg(F.count(F.lit(1)).alias(frequency), F.min(column).alias(column))
    of_group = Window.partitionBy(group)
    upto, total = F.sum(frequency).over(of_group.orderBy("_step")), F.sum(frequency).over(of_group)
    at_median = (upto > F.floor((total - 1) / 2)) & (upto - F.col(frequency) <= F.floor(total / 2))
    steps = stored(counted.withColumn("_at_median", at_median), "steps-of-groups")
    middle = steps.where("_at_median").select(group, "_step")
    near = spread(rows.join(middle.select("_step").distinct(), "_step", "left_semi")).join(middle, [group, "_step"])
    values = near.groupBy(group, column).agg(F.count(F.lit(1)).alias(frequency))
    return steps.where("NOT _at_median").select(group, column, frequency).unionByName(values)


def counted_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[Quantile],
    frequency: str,
    *,
    count_name: str | None = "n",
) -> DataFrame:
    """``exact_quantiles`` of decimal columns whose values have been counted before.

    ``frequency`` says how often a row's values occur. A first aggregation
    finds the step of each wanted rank, a second one the value in that step.
    Both hold a bounded number of entries for a group, however many rows were
    counted: there are some thousand steps, and a step has few decimals.
    """
    keys, quantiles = list(keys), list(quantiles)
    columns = list(dict.fromkeys(q.column for q in quantiles))
    for c in columns:
        if not isinstance(counts.schema[c].dataType, T.DecimalType):
            raise TypeError(f"not a decimal column: {c}")
    named_keys = [f"`{k}`" for k in keys]

    # Texts of expressions: Spark takes them in one call each.
    step = "CAST(sign(`{0}`) * floor(ln(1 + abs(CAST(`{0}` AS DOUBLE))) * {1}) AS INT) AS _step{2}"
    stepped = counts.selectExpr(
        *named_keys, *[f"`{c}`" for c in columns], f"`{frequency}` AS _times", *[step.format(c, STEPS_PER_E, i) for i, c in enumerate(columns)]
    )
    at_rank = [f"percentile(_step{columns.index(q.column)}, {q.p!r}D, _times) AS _at{k}" for k, q in enumerate(quantiles)]
    totals = [f"sum(_times) FILTER (WHERE `{c}` IS NOT NULL) AS _total{i}" for i, c in enumerate(columns)]
    groups = _aggregate(stepped, keys, ["coalesce(sum(_times), 0) AS _n", *totals, *at_rank])
    named = groups.withColumnsRenamed({k: f"_of{i}" for i, k in enumerate(keys)})
    same = F.expr(" AND ".join(f"`{k}` <=> _of{i}" for i, k in enumerate(keys)) or "true")
    # Without keys there is one group, so the join has one row on its right.
    near = stepped.join(named if keys else F.broadcast(named), same, "inner" if keys else "right")

    found = [f"first({c}) AS {c}" for c in ("_n", *[f"_total{i}" for i in range(len(columns))])]
    out = []
    for k, q in enumerate(quantiles):
        i, value = columns.index(q.column), f"`{q.column}`"
        found += [
            f"coalesce(sum(_times) FILTER (WHERE _step{i} < _at{k}), 0) AS _before{k}",
            f"max({value}) FILTER (WHERE _step{i} < _at{k}) AS _lower{k}",
            f"min({value}) FILTER (WHERE _step{i} > _at{k}) AS _higher{k}",
            f"array_sort(collect_list(struct({value} AS value, _times AS n)) FILTER (WHERE _step{i} = _at{k})) AS _in{k}",
        ]
        position = f"({q.p!r}D * (_total{i} - 1))"
        kind = counts.schema[q.column].dataType
        # Walks over the sorted values of the step until the rank is used up.
        at = (
            "aggregate(_in{0}, struct({1}({2}) - _before{0} AS left, CAST(NULL AS {3}) AS value), (at, e) -> "
            "struct(at.left - e.n AS left, if(at.left >= 0 AND at.left < e.n, e.value, at.value) AS value)).value"
        )
        low = f"CAST(coalesce({at.format(k, 'floor', position, kind.simpleString())}, _lower{k}) AS DOUBLE)"
        high = f"CAST(coalesce({at.format(k, 'ceil', position, kind.simpleString())}, _higher{k}) AS DOUBLE)"
        value = f"{low} + ({high} - {low}) * ({position} - floor({position}))"
        out.append(f"round({value}, {kind.scale + NOISE_FREE_DIGITS}) AS `{q.name}`")
    return _aggregate(near, keys, found).selectExpr(*named_keys, *([f"_n AS `{count_name}`"] if count_name else []), *out)


def _aggregate(df: DataFrame, keys: list[str], expressions: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*[F.expr(e) for e in expressions])


def weighted_medians(df: DataFrame, keys: Sequence[str], column: str, weight: str, name: str) -> DataFrame:
    """Per group, the lowest value up to which the rows hold half of the group's weight.

    Returns the keys and ``name``, in the type of ``column``. Rows without a
    value don't count. Weights add up over steps of values first and over the
    values of one step after that, so no task holds all values of a large
    group. Sums of doubles are rounded, so a billionth below the half is enough.
    """
    keys = list(keys)
    valued = df.where(F.col(column).isNotNull())
    values = valued.groupBy(*keys, F.col(column).alias("_value")).agg(F.sum(weight).alias("_weight"))
    size = F.floor(F.log1p(F.abs(F.col("_value").cast("double"))) * STEPS_PER_E)
    values = values.withColumn("_step", F.when(F.col("_value") < 0, -size).otherwise(size))

    group = Window.partitionBy(*keys)
    steps = values.groupBy(*keys, "_step").agg(F.sum("_weight").alias("_of_step"))
    steps = steps.withColumn("_upto", F.sum("_of_step").over(group.orderBy("_step")))
    steps = steps.withColumn("_half", F.sum("_of_step").over(group) * (0.5 - HALF_TOLERANCE))
    reached = steps.where(F.col("_upto") >= F.col("_half"))
    left = F.col("_half") - (F.col("_upto") - F.col("_of_step"))
    at = reached.groupBy(*[F.col(k).alias(f"_of_{k}") for k in keys]).agg(
        F.min("_step").alias("_of__step"), F.min_by(left, "_step").alias("_left")
    )

    same = [F.col(k).eqNullSafe(F.col(f"_of_{k}")) for k in [*keys, "_step"]]
    near = values.join(at, same).withColumn("_within", F.sum("_weight").over(group.orderBy("_value")))
    # Where rounding leaves the step's last value just short, that value is meant.
    first = F.min(F.when(F.col("_within") >= F.col("_left"), F.col("_value")))
    return near.groupBy(*keys).agg(F.coalesce(first, F.max("_value")).alias(name))


def counts_below(df: DataFrame, keys: Sequence[str], column: str, frequency: str | None = None) -> DataFrame:
    """For each group and distinct value (``value``, a double): how many of the group's rows have a lower one.

    Returns the keys, ``value`` and ``n_below``. Counts run over steps of
    values first and over the values of a step after that, so no task holds
    all values of a large group. A row whose ``frequency`` is 0 gets an answer
    without being counted.
    """
    keys = list(keys)
    counted = _count_values(df, keys, [column], frequency)
    steps = counted.groupBy(*keys, "_step").agg(F.sum("_n").alias("_all"))
    over_steps = Window.partitionBy(*keys).orderBy("_step")
    before = steps.select(
        *[F.col(c).alias(f"_of_{c}") for c in [*keys, "_step"]], (F.sum("_all").over(over_steps) - F.col("_all")).alias("_before")
    )
    over_values = Window.partitionBy(*keys, "_step").orderBy("_value")
    within = counted.withColumn("_within", F.sum("_n").over(over_values) - F.col("_n"))
    same = [F.col(c).eqNullSafe(F.col(f"_of_{c}")) for c in [*keys, "_step"]]
    return within.join(before, same).select(
        *keys, F.col("_value").alias("value"), (F.col("_before") + F.col("_within")).alias("n_below")
    )


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    quantiles: Sequence[Quantile],
    *,
    count_name: str | None = "n",
    relative_error: float = 0.001,
) -> DataFrame:
    """Approximate quantiles per group in one mergeable aggregation.

    Each result's rank is within ``relative_error * n`` of the exact rank.
    Opt-in: use it where a bounded rank error is acceptable.
    """
    accuracy = int(math.ceil(1.0 / relative_error))
    aggs = []
    if count_name:
        aggs.append(F.count(F.lit(1)).alias(count_name))
    for q in quantiles:
        aggs.append(F.percentile_approx(F.col(q.column).cast("double"), float(q.p), accuracy).alias(q.name))
    return df.groupBy(*keys).agg(*aggs)


def complement_medians(
    values: DataFrame, members: DataFrame, id_col: str, value_col: str, group_col: str
) -> DataFrame:
    """Exact median of the values *not* in each group, without building the complements.

    ``values`` holds one value per id; ``members`` lists (group, id) pairs.
    For each group: n_members, n_others and med_others, the exact median
    (mean of the two middle values) over the ids outside the group.

    Values are counted, over all ids and over the members of each group. What
    a group leaves of the counts over all are the counts of its others. This
    is worked out for steps of values first, and for single values only in
    the steps that hold a median. So no value is sorted, and no (group,
    non-member) pair is made.
    """
    keys, wanted = ["_group"], [median("med_others", value_col)]
    vals = values.select(F.col(id_col).alias("_id"), F.col(value_col).cast("double").alias("_value")).where("_value IS NOT NULL")
    pairs = members.select(F.col(group_col).alias("_group"), F.col(id_col).alias("_id")).distinct()
    step, column = _step_of(F.col("_value"), STEPS_PER_E).alias("_step"), F.lit(0).alias("_column")
    of_all = vals.groupBy(column, step, "_value").agg(F.count(F.lit(1)).alias("_n"))
    of_members = pairs.join(vals, "_id").groupBy("_group", column, step, "_value").agg(F.count(F.lit(1)).alias("_n"))
    of_all, of_members = stored(of_all, "counted-values"), stored(of_members, "counted-members")
    groups = of_members.groupBy("_group").agg(F.sum("_n").alias("n_members"))
    taken = of_members.withColumn("_n", -F.col("_n"))

    all_steps = of_all.groupBy("_column", "_step").agg(F.sum("_n").alias("_n"))
    left = groups.select("_group").crossJoin(all_steps).unionByName(taken.drop("_value"))
    steps = stored(_running_steps(left, keys), "steps-of-others")
    at = _wanted_steps(steps, keys, [value_col], wanted)
    near = of_all.join(at.select("_group", "_step").distinct(), "_step").unionByName(taken)
    counted = near.groupBy("_group", "_column", "_step", "_value").agg(F.sum("_n").alias("_n"))
    at_ranks = _values_at_ranks(counted, at, keys)
    others = _interpolated(steps, at_ranks, keys, [value_col], wanted, [values.schema[value_col].dataType], "n_others")
    return groups.join(others, "_group").select(F.col("_group").alias(group_col), "n_members", "n_others", "med_others")
