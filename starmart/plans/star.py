"""Outputs of the stored star schema: its tables decoded, inventoried and profiled."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions.numeric import UNKNOWN
from starmart.operators.quantiles import Quantile, exact_quantiles
from starmart.plans.views import FACT_BUILD_COLUMNS, decoded_facts, fact_build_rows
from starmart.plans.warehouse import FLAT_DIMENSIONS, Warehouse

# Short descriptions of the main tables, for the inventory.
TABLE_ROLES = {
    "fact_survey_response": "fact: one row per cleaned survey response, two non-additive pay measures",
    "bridge_response_language": "bridge: one row per response and language it lists (many-to-many)",
    "dim_geography": "dimension: country, sub-region, region hierarchy with cost-of-living indices",
    "dim_experience": "dimension: years of professional coding rolled up into experience bands",
    "dim_language": "dimension: programming languages named in the multi-valued answer",
}


def categorical_dimensions(wh: Warehouse) -> DataFrame:
    """The seven flat dimensions as (dimension, member_key, label)."""
    parts = [
        wh[table].select(F.lit(name).alias("dimension"), F.col(key).alias("member_key"), F.col(label).alias("label"))
        for name, _, table, key, label in FLAT_DIMENSIONS
    ]
    return reduce(lambda a, b: a.unionByName(b), parts)


def bridge_pairs(wh: Warehouse) -> DataFrame:
    """The bridge decoded to (response_id, language_name)."""
    return (
        wh.bridge.join(wh.fact.select("fact_key", "response_id"), "fact_key", "inner")
        .join(wh["dim_language"], "language_key", "inner")
        .select("response_id", "language_name")
    )


def fact_key_numbering(wh: Warehouse) -> DataFrame:
    return wh.fact.select("response_id", "fact_key")


def warehouse_inventory(wh: Warehouse) -> DataFrame:
    parts = [
        wh[name].agg(F.count(F.lit(1)).cast("long").alias("n_rows")).select(
            F.lit(name).alias("table_name"), "n_rows", F.lit(role).alias("role")
        )
        for name, role in TABLE_ROLES.items()
    ]
    return reduce(lambda a, b: a.unionByName(b), parts).orderBy(F.col("n_rows").desc())


def quality_report(wh: Warehouse) -> DataFrame:
    """Facts, facts without adjusted pay, countries, bridge rows and languages per fact."""
    fact = wh.fact.agg(
        F.count(F.lit(1)).alias("facts"),
        F.count_if(F.col("comp_adjusted").isNull()).alias("facts_null_adjusted"),
        F.count_distinct("geography_key").alias("countries"),
    )
    bridge = wh.bridge.agg(F.count(F.lit(1)).alias("bridge_rows"))
    # Both sides are global aggregates of exactly one row.
    both = fact.withColumn("_one", F.lit(1)).join(F.broadcast(bridge.withColumn("_one", F.lit(1))), "_one")
    ratio = F.round(F.try_divide(F.col("bridge_rows").cast("decimal(20,0)"), F.col("facts").cast("decimal(20,0)")), 2)
    metrics = [
        ("facts", F.col("facts")),
        ("facts_null_adjusted", F.col("facts_null_adjusted")),
        ("countries", F.col("countries")),
        ("bridge_rows", F.col("bridge_rows")),
        ("languages_per_fact", ratio),
    ]
    return both.select(
        F.explode(
            F.array(*[F.struct(F.lit(m).alias("metric"), v.cast("decimal(20,2)").alias("value")) for m, v in metrics])
        ).alias("_m")
    ).select("_m.metric", "_m.value")


def unknown_member_rates(wh: Warehouse) -> DataFrame:
    labels = [d[4] for d in FLAT_DIMENSIONS] + ["experience_band"]
    names = [d[0] for d in FLAT_DIMENSIONS] + ["experience"]
    facts = decoded_facts(wh, labels=labels, geo=())
    counts = facts.agg(
        F.count(F.lit(1)).alias("_n"), *[F.count_if(F.col(c) == F.lit(UNKNOWN)).alias(f"_u{i}") for i, c in enumerate(labels)]
    )
    entries = [
        F.struct(
            F.lit(n).alias("dimension"),
            F.col("_n").cast("long").alias("n_facts"),
            F.col(f"_u{i}").cast("long").alias("n_unknown"),
            F.try_divide(F.col(f"_u{i}"), F.col("_n")).cast("double").alias("share_unknown"),
        )
        for i, n in enumerate(names)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def language_usage_by_country(wh: Warehouse) -> DataFrame:
    facts = decoded_facts(wh, geo=("country_name",), keep_fact_key=True)
    totals = facts.groupBy("country_name").agg(F.count(F.lit(1)).alias("n_facts"))
    bridge = wh.bridge.join(wh["dim_language"], "language_key", "inner").select("fact_key", "language_name")
    users = facts.select("fact_key", "country_name").join(bridge, "fact_key", "inner").groupBy(
        "country_name", "language_name"
    ).agg(F.count(F.lit(1)).alias("n_users"))
    return users.join(totals, "country_name", "inner").select(
        "country_name",
        "language_name",
        F.col("n_users").cast("long").alias("n_users"),
        F.col("n_facts").cast("long").alias("n_facts"),
        (F.col("n_users") / F.col("n_facts")).alias("share"),
    )


def compensation_quantiles(wh: Warehouse, probabilities: Sequence[float] = (0.1, 0.25, 0.5, 0.75, 0.9)) -> DataFrame:
    """Exact global quantiles of both measures over all facts (NULL adjusted values left out)."""
    wanted = []
    for i, p in enumerate(probabilities):
        wanted += [Quantile(f"u{i}", "comp_usd", float(p)), Quantile(f"a{i}", "comp_adjusted", float(p))]
    q = exact_quantiles(wh.fact.select("comp_usd", "comp_adjusted"), [], wanted, count_name=None)
    entries = [
        F.struct(F.lit(float(p)).alias("p"), F.col(f"u{i}").alias("q_usd"), F.col(f"a{i}").alias("q_adj"))
        for i, p in enumerate(probabilities)
    ]
    return q.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*")


def cost_index_coverage(wh: Warehouse) -> DataFrame:
    per_geo = wh.fact.groupBy("geography_key").agg(
        F.count(F.lit(1)).cast("long").alias("n_facts"), F.count("comp_adjusted").cast("long").alias("n_adjusted")
    )
    return per_geo.join(wh.geography.select("geography_key", "country_name", "col_index"), "geography_key").select(
        "country_name", "n_facts", "n_adjusted", "col_index"
    )


def fact_denormalized(wh: Warehouse) -> DataFrame:
    """One wide row per fact: every decoded attribute and its sorted language list."""
    labels = ["years_code_pro", "experience_band", *[d[4] for d in FLAT_DIMENSIONS]]
    facts = decoded_facts(
        wh, labels=labels, geo=("country_name", "alpha3", "sub_region", "region", "col_index"), keep_fact_key=True
    )
    # A fact lists at most the language dimension's members, so each group is small.
    langs = (
        wh.bridge.join(wh["dim_language"], "language_key", "inner")
        .groupBy("fact_key")
        .agg(F.sort_array(F.collect_list("language_name")).alias("languages"))
    )
    out = facts.join(langs, "fact_key", "left")
    return out.select(
        *FACT_BUILD_COLUMNS,
        "alpha3",
        "sub_region",
        "region",
        "col_index",
        F.coalesce(F.col("languages"), F.array().cast("array<string>")).alias("languages"),
    )


# Operators of fact_slice predicates.
SLICE_OPERATORS = ("=", "<>", "in", "is null", "is not null")
DEFAULT_SLICE = (("work_mode", "=", "Remote"), ("experience_band", "<>", UNKNOWN))


def predicate(column: str, op: str, value=None) -> Column:
    """One slice condition; a NULL column value fails '=', '<>' and 'in'."""
    c = F.col(column)
    if op == "=":
        return c.isNotNull() & (c == F.lit(value))
    if op == "<>":
        return c.isNotNull() & (c != F.lit(value))
    if op == "in":
        return c.isNotNull() & c.isin(*list(value))
    if op == "is null":
        return c.isNull()
    if op == "is not null":
        return c.isNotNull()
    raise ValueError(f"unknown operator {op!r}; expected one of {SLICE_OPERATORS}")


def fact_slice(wh: Warehouse, predicates: Sequence[tuple] = DEFAULT_SLICE) -> DataFrame:
    """Facts (fact-build columns) satisfying every predicate."""
    rows = fact_build_rows(wh)
    for p in predicates:
        rows = rows.where(predicate(*p))
    return rows


def hierarchy_consistency(geography: DataFrame) -> DataFrame:
    return geography.groupBy("sub_region").agg(
        F.count(F.lit(1)).cast("long").alias("n_countries"),
        F.count_distinct("region").cast("long").alias("n_regions"),
    )


def language_dimension(wh: Warehouse) -> DataFrame:
    return wh["dim_language"]


def experience_dimension(wh: Warehouse) -> DataFrame:
    return wh["dim_experience"]
