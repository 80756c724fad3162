"""Yearly pay in US dollars for answers that state local pay which nobody converted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.olap import min_support
from starmart.operators.quantiles import exact_quantiles, median
from starmart.operators.reconcile import exclude_values, rules_of
from starmart.plans.warehouse import distinct_survey, entering_trim, reconciled, trim_bounds
from starmart.sources.tables import RawSources

PAY_COLUMNS = ("ResponseId", "Country", "Currency", "CompTotal", "ConvertedCompYearly")


def currency_rates(pay: DataFrame, min_n: int = 30) -> DataFrame:
    """``Currency`` and ``rate``: the median units paid per converted dollar, where ``min_n`` answers state both."""
    both = pay.where((F.col("CompTotal") > 0) & (F.col("ConvertedCompYearly") > 0) & F.col("Currency").isNotNull())
    per_dollar = both.select("Currency", (F.col("CompTotal") / F.col("ConvertedCompYearly")).alias("_per_dollar"))
    return min_support(exact_quantiles(per_dollar, ["Currency"], [median("rate", "_per_dollar")]), min_n).drop("n")


def pay_recovery(src: RawSources, geography: DataFrame, min_n: int = 30) -> DataFrame:
    """Answers with local pay only, converted at the rate that other answers in the same currency imply.

    They pass the same country rules and pay bounds as the warehouse's facts,
    and don't move these bounds. Answers in a currency with fewer than
    ``min_n`` converted ones stay out.
    """
    pay = distinct_survey(src.survey, PAY_COLUMNS)
    unconverted = pay.where(F.col("ConvertedCompYearly").isNull() & (F.col("CompTotal") > 0))
    unconverted = exclude_values(unconverted, "Country", rules_of(src.rules, "survey", "deny"))
    converted = reconciled(unconverted, src, geography).join(currency_rates(pay, min_n), "Currency")
    converted = converted.withColumn("comp_usd", F.col("CompTotal") / F.col("rate"))
    bounds = F.broadcast(trim_bounds(entering_trim(src, geography)))  # one row
    return converted.join(bounds, F.col("comp_usd").between(F.col("lo_bound"), F.col("hi_bound"))).select(
        F.col("ResponseId").alias("response_id"),
        "country_name",
        F.col("Currency").alias("currency"),
        "rate",
        "comp_usd",
        F.try_divide(F.col("comp_usd"), F.col("_col_index") / 100).alias("comp_adjusted"),
    )
