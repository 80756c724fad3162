"""Views over the stored warehouse: decoded facts and the analysable facts.

Analyses join the fact only to the dimensions they need, so column pruning
keeps every scan narrow, and the dimension side of each join is a small
stored table that the planner broadcasts from its file size.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.olap import bridge_join, star_join
from starmart.plans.warehouse import FLAT_DIMENSIONS, Warehouse
from starmart.sources.store import open_table

# Decoded column -> (dimension table, key column).
LABEL_SOURCES = {
    **{label: (table, key) for _, _, table, key, label in FLAT_DIMENSIONS},
    "experience_band": ("dim_experience", "experience_key"),
    "years_code_pro": ("dim_experience", "experience_key"),
}

FACT_BUILD_COLUMNS = (
    "response_id", "country_name", "years_code_pro", "experience_band",
    *[d[4] for d in FLAT_DIMENSIONS], "comp_usd", "comp_adjusted",
)


def decoded_facts(
    wh: Warehouse,
    labels: Sequence[str] = (),
    geo: Sequence[str] = ("country_name",),
    analysable_only: bool = False,
    keep_fact_key: bool = False,
) -> DataFrame:
    """Facts with response_id, both measures, the requested labels and geography columns."""
    fact = wh.fact
    if analysable_only:
        fact = fact.where(F.col("comp_adjusted").isNotNull())
    dims = []
    joined_tables = set()
    for label in labels:
        table, key = LABEL_SOURCES[label]
        if table in joined_tables:
            continue
        dim_cols = [c for c in wh[table].columns if c != key and c in LABEL_SOURCES and c in labels]
        dims.append((wh[table].select(key, *dim_cols), key))
        joined_tables.add(table)
    if geo:
        dims.append((wh.geography.select("geography_key", *geo), "geography_key"))
    out = star_join(fact, dims)
    cols = ["response_id", *(["fact_key"] if keep_fact_key else []), *geo, *labels, "comp_usd", "comp_adjusted"]
    return out.select(*dict.fromkeys(cols))


def fact_geo_view(wh: Warehouse, labels: Sequence[str] = (), keep_fact_key: bool = False) -> DataFrame:
    """The analysable facts: a cost-adjusted measure exists; with geography attached."""
    return decoded_facts(
        wh,
        labels=labels,
        geo=("country_name", "sub_region", "region", "col_index"),
        analysable_only=True,
        keep_fact_key=keep_fact_key,
    )


def fact_build_rows(wh: Warehouse) -> DataFrame:
    """Every fact with its decoded labels, in the fact-build column order."""
    labels = ["years_code_pro", "experience_band", *[d[4] for d in FLAT_DIMENSIONS]]
    return decoded_facts(wh, labels=labels).select(*FACT_BUILD_COLUMNS)


def language_facts(wh: Warehouse, base: DataFrame) -> DataFrame:
    """``base`` (with fact_key) once per language each fact lists, with language_name."""
    names = wh["dim_language"].select("language_key", "language_name")
    return bridge_join(base, wh.bridge, names, "fact_key", "language_key").drop("language_key")


def analyst_view(wh: Warehouse) -> DataFrame:
    """The analysable facts with every stored column, followed by their geography."""
    geo = wh.geography.select("geography_key", "country_name", "sub_region", "region", "col_index")
    facts = star_join(wh.fact.where(F.col("comp_adjusted").isNotNull()), [(geo, "geography_key")])
    return facts.select(*wh.fact.columns, "country_name", "sub_region", "region", "col_index")


def sql_session(wh: Warehouse) -> SparkSession:
    """A session of its own with the stored tables and the analyst's view (``v_fact_geo``) by name.

    The caller's session keeps its own views and tables. Settings are the same in both.
    """
    own = wh.fact.sparkSession
    session = own.newSession()
    for key, value in own.conf.getAll.items():
        if key.startswith("spark.sql.") and own.conf.isModifiable(key):
            session.conf.set(key, value)
    tables = {name: open_table(session, wh.entries[name], df.schema) for name, df in wh.tables.items()}
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    analyst_view(replace(wh, tables=tables)).createOrReplaceTempView("v_fact_geo")
    return session


def warehouse_sql(wh: Warehouse, text: str | None = None, **values) -> DataFrame:
    """Run SQL over the stored tables, with values for its named parameters (``:name``).

    Without a text, the scorecard of countries with at least ``thr`` (30)
    analysable facts. Values are bound, never pasted into the text.
    """
    if text is None:
        text = resources.files("starmart.plans").joinpath("scorecard.sql").read_text(encoding="utf-8")
        values = {"thr": 30, **values}
    return sql_session(wh).sql(text, args=values or None)


def changed_facts(before: Warehouse, after: Warehouse) -> DataFrame:
    """The facts that only one of two states of a warehouse has, and which (``added`` or ``removed``)."""
    columns = ["country_name", "comp_usd", "comp_adjusted"]

    def rows(wh: Warehouse, name: str) -> DataFrame:
        return decoded_facts(wh).select("response_id", F.struct(*columns).alias(name))

    both = rows(before, "old").join(rows(after, "new"), "response_id", "full")
    changed = both.where(F.col("old").isNull() | F.col("new").isNull())
    return changed.select(
        "response_id",
        F.when(F.col("old").isNull(), "added").otherwise("removed").alias("change"),
        F.coalesce("new", "old").alias("fact"),
    ).select("response_id", "change", *[f"fact.{c}" for c in columns])
