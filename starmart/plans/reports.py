"""Analysis batches: run a set of analyses and store each result as a table.

A batch writes its results as one new versioned build below a root folder
(see ``sources.store``), so a rerun replaces what readers see without
deleting earlier results, and returns one row per analysis with its row
count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.plans import analyses as A
from starmart.plans import star as S
from starmart.plans.kept import kept_counts
from starmart.plans.warehouse import Warehouse
from starmart.sources.store import write_tables

# The standing analyses, in their published order.
OLAP_ANALYSES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "top_countries": A.top_countries,
    "nominal_vs_real_rank": A.nominal_vs_real_rank,
    "geo_rollup": A.geo_rollup,
    "experience_by_region": A.experience_by_region,
    "devtype_drilldown": A.devtype_drilldown,
    "remote_vs_inperson": A.remote_vs_inperson,
    "language_ranking": A.language_ranking,
    "fulltime_robustness": A.fulltime_robustness,
}

# The walkthrough, in presentation order.
DEMO_ANALYSES: dict[str, Callable[[Warehouse], DataFrame]] = {
    "warehouse_inventory": S.warehouse_inventory,
    "star_detail": lambda wh: A.star_detail(wh, country="Varenland"),
    "top10_countries": lambda wh: A.top_countries(wh, k=10),
    "region_rollup": A.region_rollup,
    "top10_languages": lambda wh: A.language_ranking(wh, k=10),
    "cohort_medians": A.cohort_medians,
    "reconciliation_lookup": A.reconciliation_lookup,
    "rank_climbers": A.rank_climbers,
}


def report_root(wh: Warehouse, name: str) -> str:
    """The stored results of a batch sit beside the warehouse they were computed from.

    Reruns write a newer build below the same root, which readers then see
    instead of the earlier results.
    """
    return f"{wh.root.rstrip('/')}-{name}"


def run_batch(
    spark: SparkSession, wh: Warehouse, analyses: dict[str, Callable[[Warehouse], DataFrame]], root: str
) -> DataFrame:
    """Store every analysis result below ``root``; one row per analysis with its row count.

    The counts of the analysable facts, which the analyses read, come first.
    """
    kept_counts(wh)
    results = {name: fn(wh) for name, fn in analyses.items()}
    manifest = write_tables(spark, results, root)
    return manifest.orderBy("position").select(F.col("table_name").alias("analysis"), "n_rows")
