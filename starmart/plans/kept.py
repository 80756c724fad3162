"""Results that are computed once for a build of the warehouse and kept beside it.

They belong to one build, so a new build never answers from old results. A
later application finds them again.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.olap import star_join
from starmart.plans.views import warehouse_sql
from starmart.plans.warehouse import FLAT_DIMENSIONS, Warehouse, bucket_count
from starmart.sources.store import read_tables, write_tables

EVERYONE, EXPERIENCE, LANGUAGE = "everyone", "experience", "language"


def kept(wh: Warehouse, name: str, compute: Callable[[], DataFrame], partition_by: Sequence[str] = ()) -> DataFrame:
    """The result called ``name`` of this build, computed and stored when it is first asked for."""
    if name not in wh.kept:
        spark = wh.fact.sparkSession
        root = f"{wh.root.rstrip('/')}-kept/{wh.build_id}/{name}"
        try:
            tables, _ = read_tables(spark, root)
        except FileNotFoundError:
            write_tables(spark, {"result": compute()}, root, source_version=wh.source_version, partition_by=partition_by)
            tables, _ = read_tables(spark, root)
        wh.kept[name] = tables["result"]
    return wh.kept[name]


def count_pay(wh: Warehouse) -> DataFrame:
    """How many analysable facts each country, attribute and pay has.

    ``dimension`` and ``member`` name the attribute: a flat dimension, the
    experience band, a language that the fact lists, or everyone. Pay has
    whole cents within the trim bounds, so the counts stop growing with the
    answers. They can be summed over countries, but not over languages.

    Facts of equal pay in a country meet in one task before their attributes
    are spread over rows, so every fact is moved once and not once for each
    attribute.
    """
    labels = {name: (table, key, label) for name, _, table, key, label in FLAT_DIMENSIONS}
    labels[EXPERIENCE] = ("dim_experience", "experience_key", "experience_band")
    pay = ["geography_key", "comp_usd", "comp_adjusted"]
    analysable = wh.fact.where(F.col("comp_adjusted").isNotNull())
    keyed = analysable.select(*pay, *[key for _, key, _ in labels.values()])
    met = keyed.repartition(bucket_count(wh.counts["fact_survey_response"]), *pay)
    facts = star_join(met, [(wh[table].select(key, label), key) for table, key, label in labels.values()])
    members = [F.struct(F.lit(EVERYONE).alias("dimension"), F.lit("").alias("member"))]
    members += [F.struct(F.lit(name).alias("dimension"), F.col(label).alias("member")) for name, (_, _, label) in labels.items()]
    times = F.count(F.lit(1)).alias("times")
    by_attribute = facts.select(*pay, F.inline(F.array(*members))).groupBy("dimension", "member", *pay).agg(times)
    # Languages are counted by key; only the counts get the names.
    listed = analysable.select("fact_key", *pay).join(wh.bridge, "fact_key").groupBy("language_key", *pay).agg(times)
    by_language = listed.join(wh["dim_language"], "language_key").select(
        F.lit(LANGUAGE).alias("dimension"), F.col("language_name").alias("member"), *pay, "times"
    )
    return by_attribute.unionByName(by_language)


def kept_counts(wh: Warehouse) -> DataFrame:
    """The counts of ``count_pay``, stored with the build; every dimension has a folder of its own."""
    return kept(wh, "pay-counts", lambda: count_pay(wh), partition_by=["dimension"])


def pay_counts(wh: Warehouse, dimension: str = EVERYONE, geo: Sequence[str] = ("country_name",)) -> DataFrame:
    """The counts of one dimension: ``member``, the ``geo`` columns, both measures and ``times``."""
    counts = kept_counts(wh).where(F.col("dimension") == dimension)
    if geo:
        counts = counts.join(wh.geography.select("geography_key", *geo), "geography_key")
    return counts.select("member", *geo, "comp_usd", "comp_adjusted", "times")


def answer(wh: Warehouse, text: str | None = None, **values) -> DataFrame:
    """``warehouse_sql``, answered from the stored result if this build was asked the same before.

    The same means an equal text and equal values. Rows come in no order.
    """
    asked = json.dumps([text, sorted(values.items())], default=repr)
    name = f"answer-{hashlib.sha256(asked.encode()).hexdigest()[:24]}"
    return kept(wh, name, lambda: warehouse_sql(wh, text, **values))
