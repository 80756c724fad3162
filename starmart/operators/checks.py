"""Declared-constraint checks over DataFrames.

Parquet tables do not enforce keys, uniqueness, NOT NULL or references, so
the warehouse declares them as ``TableSpec`` objects and checks them before
any write. Every check is an aggregation (map-side combined) or a join to
a small parent key set, and all checks of all tables form one lazy
DataFrame, so a whole validation runs as a single job.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass
class Reference:
    """``columns`` of the child must exist among ``parent_columns`` of ``parent``."""

    columns: Sequence[str]
    parent: DataFrame
    parent_columns: Sequence[str]
    name: str


@dataclass
class TableSpec:
    table: str
    df: DataFrame
    key: Sequence[str]
    unique: Sequence[Sequence[str]] = ()
    required: Sequence[str] = ()
    row_checks: dict[str, Column] = field(default_factory=dict)
    references: Sequence[Reference] = ()
    # Several logical tables stored as one frame: the column that tells
    # them apart and the table name of each of its values.
    split_by: str | None = None
    split_tables: dict[str, str] = field(default_factory=dict)
    # A large table: rows are put in order to count repeated keys only if ``has_repeats``.
    large: bool = False
    # A key column that should hold exactly the numbers from 1 to ``n_rows``.
    numbered: str | None = None
    n_rows: int = 0
    # For a table that was spread from lists, with the list's number and the entry as its key:
    # the lists, as ``numbered`` (from 1 to ``n_rows``) and ``listed``.
    lists: DataFrame | None = None

    def table_name(self) -> Column:
        if not self.split_by:
            return F.lit(self.table)
        expr = None
        for value, name in self.split_tables.items():
            cond = F.col(self.split_by) == F.lit(value)
            expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
        return expr.otherwise(F.concat(F.lit(self.table + ":"), F.col(self.split_by)))


def _flagged(spec: TableSpec) -> tuple[DataFrame, list[tuple[str, str]]]:
    """The table with one boolean column per row-level check (True = violated).

    Returns the frame and ``(flag column, check name)`` pairs. Reference
    checks join each parent's distinct keys (small dimension key sets);
    all flags are then added in a single projection.
    """
    df = spec.df
    checks: list[tuple[str, Column]] = []
    for c in dict.fromkeys([*spec.key, *spec.required]):
        checks.append((f"not_null({c})", F.col(c).isNull()))
    checks.extend(spec.row_checks.items())
    for i, ref in enumerate(spec.references):
        marker = f"_ref{i}"
        # Parent keys are checked unique by the parent's own spec; a duplicate
        # there fails validation anyway, so no de-duplication shuffle here.
        parent = ref.parent.select(
            *[F.col(p).alias(f"{marker}_{j}") for j, p in enumerate(ref.parent_columns)], F.lit(True).alias(marker)
        )
        cond = [df[c] == parent[f"{marker}_{j}"] for j, c in enumerate(ref.columns)]
        df = df.join(parent, cond, "left")
        present = F.coalesce(F.col(marker), F.lit(False))
        any_null = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in ref.columns])
        checks.append((f"references({ref.name})", ~any_null & ~present))
    flags = [(f"_flag{i}", name) for i, (name, _) in enumerate(checks)]
    exprs = [F.coalesce(violated, F.lit(False)).alias(f"_flag{i}") for i, (_, violated) in enumerate(checks)]
    bad = reduce(lambda a, b: a | b, [e for _, e in checks]) if checks else F.lit(False)
    unique = [c for columns in spec.unique for c in columns]
    keep = list(dict.fromkeys([*([spec.split_by] if spec.split_by else []), *spec.key, *unique]))
    out = df.select(*keep, *exprs, F.coalesce(bad, F.lit(False)).alias("_bad"))
    return out, flags


def has_repeats(spec: TableSpec) -> bool:
    """Whether any key or unique value of a table occurs more than once.

    Values are counted by hash aggregation, without a sort. Numbered keys are
    compared in one pass, by a sum of hashes, with the numbers they should be.
    Entries of numbered lists repeat only within a list or with its number.
    """
    found = []
    for columns in [spec.key, *spec.unique]:
        if spec.lists is not None and columns is spec.key:
            found.append(_misnumbered(spec, spec.lists))
            found.append(spec.lists.select((F.size("listed") - F.size(F.array_distinct("listed")) + 1).alias("times")))
        elif list(columns) == [spec.numbered]:
            found.append(_misnumbered(spec, spec.df))
        else:
            there = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
            found.append(spec.df.where(there).groupBy(*columns).agg(F.count(F.lit(1)).alias("times")).select("times"))
    return not reduce(lambda a, b: a.unionByName(b), found).where("times > 1").isEmpty()


def _misnumbered(spec: TableSpec, df: DataFrame) -> DataFrame:
    """One row: ``times`` is above 1 unless the numbers of ``df`` are those from 1 to ``n_rows``."""
    marks = F.struct(F.count("id"), F.sum(F.xxhash64("id").cast("decimal(38,0)"))).alias("marks")
    here = df.select(F.col(spec.numbered).cast("long").alias("id")).agg(marks)
    wanted = df.sparkSession.range(1, spec.n_rows + 1).agg(marks)
    return here.unionByName(wanted).agg(F.count_distinct("marks").alias("times"))


def check_report(specs: Sequence[TableSpec]) -> DataFrame:
    """One row per (logical) table: table_name, n_rows, n_violations, checks.

    ``checks`` is an array of (check, n_violations) for every check of the
    table. ``n_violations`` counts the rows breaking any check, each once. Of
    rows with the same key or unique value every one beyond the first breaks
    it; the first is a row that passes the other checks when there is one.

    All tables form one small union, so a validation is a single job.
    """
    return reduce(lambda a, b: a.unionByName(b), map(_report_of, specs))


def _report_of(spec: TableSpec) -> DataFrame:
    split = [spec.split_by] if spec.split_by else []
    rows, flags = _flagged(spec)
    # The row number settles which of several equal rows is the first, for all constraints alike.
    rows = rows.withColumn("_row", F.monotonically_increasing_id())
    unordered = spec.large and not has_repeats(spec)
    for i, columns in enumerate([spec.key, *spec.unique]):
        same = Window.partitionBy(*dict.fromkeys([*split, *columns])).orderBy("_bad", "_row")
        repeated = F.lit(False) if unordered else F.row_number().over(same) > 1
        if i:  # a missing value is not a repeated one
            repeated &= reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])
        kind = "unique" if i else "unique_key"
        flags.append((f"_repeated{i}", f"{kind}({', '.join(columns)})"))
        rows = rows.withColumn(f"_repeated{i}", repeated)
    counted = rows.groupBy(*split).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(reduce(lambda a, b: a | b, [F.col(f) for f, _ in flags])).alias("n_violations"),
        F.array(
            *[F.struct(F.lit(name).alias("check"), F.count_if(F.col(f)).alias("n_violations")) for f, name in flags]
        ).alias("checks"),
    )
    return counted.select(spec.table_name().alias("table_name"), "n_rows", "n_violations", "checks")


def check_details(report: DataFrame) -> DataFrame:
    """table_name, check, n_violations: one row per check of a report."""
    return report.select("table_name", F.explode("checks").alias("_c")).select(
        "table_name", F.col("_c.check").alias("check"), F.col("_c.n_violations").alias("n_violations")
    )


def check_summary(report: DataFrame) -> DataFrame:
    """table_name, n_violations, n_rows: one row per table of a report."""
    return report.select("table_name", "n_violations", "n_rows")
