"""Audits of the raw inputs and of the cleaning steps.

These answer "what happened to my data": how many values are missing or
padded, which answers were delivered twice, how every country spelling and
cost row was reconciled, how many answers survive each cleaning step, and
when answers arrived. Each is one or two aggregations over the inputs.

A fully repeated row counts once. The source promises that rows sharing a
ResponseId are copies, so de-duplication projects to the columns an audit
needs before the shuffle instead of shuffling whole rows.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.numeric import experience_band, years_from_text
from starmart.functions.text import is_missing, split_list, strip_ws
from starmart.operators.reconcile import canonicalize, flag_denied, rules_of
from starmart.plans.warehouse import (
    TRIM_HIGH,
    TRIM_LOW,
    Warehouse,
    entering_trim,
    repaired_master,
    trim_bounds,
)
from starmart.runtime import stored
from starmart.sources.tables import RawSources

SURVEY_CLOSE = _dt.datetime(2026, 6, 15, tzinfo=_dt.timezone.utc)
_MICROS_PER_DAY = 86_400_000_000


def _epoch_micros(ts: _dt.datetime) -> int:
    return int((ts - _dt.datetime(1970, 1, 1, tzinfo=_dt.timezone.utc)).total_seconds() * 1_000_000)


def utc_day(ts: Column) -> Column:
    """Calendar day (UTC) of a timestamp, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def raw_missing_profile(raw_survey: DataFrame) -> DataFrame:
    """Per column: rows, missing values (NULL or a missing token) and padded text values."""
    aggs = []
    text = {f.name for f in raw_survey.schema.fields if isinstance(f.dataType, T.StringType)}
    for f in raw_survey.schema.fields:
        c = F.col(f.name)
        missing = is_missing(c) if f.name in text else c.isNull()
        aggs.append(F.count_if(missing).alias(f"m_{f.name}"))
        if f.name in text:
            aggs.append(F.count_if(~is_missing(c) & (strip_ws(c) != c)).alias(f"p_{f.name}"))
    aggs.append(F.count(F.lit(1)).alias("_rows"))
    counts = raw_survey.agg(*aggs)
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i).alias("_pos"),
            F.col("_rows").cast("long").alias("n_rows"),
            F.col(f"m_{f.name}").cast("long").alias("n_missing"),
            (F.col(f"p_{f.name}") if f.name in text else F.lit(0)).cast("long").alias("n_padded"),
        )
        for i, f in enumerate(raw_survey.schema.fields)
    ]
    return counts.select(F.explode(F.array(*entries)).alias("_e")).select("_e.*").orderBy("_pos").drop("_pos")


def repeated_responses(raw_survey: DataFrame) -> DataFrame:
    """Ids delivered more than once, with their copy count and whether all copies agree."""
    copies = raw_survey.groupBy(F.col("ResponseId").alias("response_id")).agg(F.count(F.lit(1)).alias("n_copies"))
    # Whole rows are compared, and moved, only where an id repeats.
    repeated = stored(copies.where(F.col("n_copies") > 1), "repeated-ids")
    row = F.struct(*[F.col(c) for c in raw_survey.columns])
    rows = raw_survey.join(repeated, F.col("ResponseId").eqNullSafe(F.col("response_id")))
    per_id = rows.groupBy("response_id", "n_copies").agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return per_id.select("response_id", "n_copies", F.col("_lo").eqNullSafe(F.col("_hi")).alias("identical"))


def country_canonicalization(src: RawSources, geography: DataFrame) -> DataFrame:
    """Every raw survey country spelling, its canonical name and its fate."""
    responses = src.survey.select("ResponseId", "Country").dropDuplicates()
    per_value = responses.groupBy(F.col("Country").alias("raw_country")).agg(
        F.count(F.lit(1)).cast("long").alias("n_responses")
    )
    canon = canonicalize(per_value, "raw_country", rules_of(src.rules, "survey", "alias"), "canonical_country")
    canon = flag_denied(canon, "raw_country", rules_of(src.rules, "survey", "deny"), "_denied")
    known = geography.select(F.col("country_name").alias("_known"), F.lit(True).alias("_in_master"))
    canon = canon.join(known, canon["canonical_country"] == known["_known"], "left")
    status = (
        F.when(F.col("raw_country").isNull(), F.lit("missing"))
        .when(F.col("_denied"), F.lit("denied"))
        .when(F.col("_in_master").isNotNull(), F.lit("matched"))
        .otherwise(F.lit("unmatched"))
    )
    return canon.select("raw_country", "canonical_country", status.alias("status"), "n_responses")


def cost_match_report(src: RawSources, geography: DataFrame) -> DataFrame:
    """Every cost row: canonical name, whether it matched, was denied or was lost."""
    cost = canonicalize(src.cost, "Country", rules_of(src.rules, "cost", "alias"), "canonical_country")
    cost = flag_denied(cost, "Country", rules_of(src.rules, "cost", "deny"), "_denied")
    geo = geography.select(F.col("country_name").alias("_known"), F.col("alpha3").alias("_alpha3"))
    cost = cost.join(geo, cost["canonical_country"] == geo["_known"], "left")
    status = (
        F.when(F.col("_denied"), F.lit("denied"))
        .when(F.col("_known").isNotNull(), F.lit("matched"))
        .otherwise(F.lit("unmatched"))
    )
    return cost.select(
        F.col("Country").alias("cost_country"),
        "canonical_country",
        status.alias("status"),
        F.when(status == F.lit("matched"), F.col("_alpha3")).alias("alpha3"),
    )


def master_repair_audit(src: RawSources) -> DataFrame:
    """Every master row: repaired name and whether it was patched, trimmed, kept or dropped."""
    m = repaired_master(src)
    status = (
        F.when(F.col("region").isNull() | F.col("sub_region").isNull(), F.lit("dropped"))
        .when(F.col("patched"), F.lit("patched"))
        .when(strip_ws(F.col("name")) != F.col("name"), F.lit("trimmed"))
        .otherwise(F.lit("kept"))
    )
    return m.select(
        F.col("alpha_3").alias("alpha3"), F.col("name").alias("raw_name"), "country_name", status.alias("status")
    )


def years_parse(src: RawSources) -> DataFrame:
    """Every distinct raw years answer with its whole years, band and frequency."""
    responses = src.survey.select("ResponseId", "YearsCodePro").dropDuplicates()
    per_value = responses.groupBy(F.col("YearsCodePro").alias("raw_years")).agg(
        F.count(F.lit(1)).cast("long").alias("n_responses")
    )
    years = years_from_text(F.col("raw_years"))
    return per_value.select(
        "raw_years",
        years.cast("short").alias("years_code_pro"),
        experience_band(years).alias("experience_band"),
        "n_responses",
    )


def daily_submissions(src: RawSources, close: _dt.datetime = SURVEY_CLOSE) -> DataFrame:
    """Answers per UTC day, with compensation counts and the after-close flag."""
    responses = src.survey.select("ResponseId", "submitted_at", "ConvertedCompYearly").dropDuplicates()
    close_day = _dt.date(close.year, close.month, close.day)
    days = responses.groupBy(utc_day(F.col("submitted_at")).alias("day")).agg(
        F.count(F.lit(1)).cast("long").alias("n_responses"),
        F.count("ConvertedCompYearly").cast("long").alias("n_with_compensation"),
    )
    return days.withColumn("after_close", F.col("day") >= F.lit(close_day)).orderBy("day")


def post_close_responses(src: RawSources, wh: Warehouse, close: _dt.datetime = SURVEY_CLOSE) -> DataFrame:
    """Answers submitted at or after the close, and whether each became a fact."""
    late = (
        src.survey.where(F.unix_micros(F.col("submitted_at")) >= F.lit(_epoch_micros(close)))
        .select(F.col("ResponseId").alias("response_id"), "submitted_at")
        .dropDuplicates()
    )
    facts = wh.fact.select("response_id", F.lit(True).alias("_fact"))
    return late.join(facts, "response_id", "left").select(
        "response_id", "submitted_at", F.coalesce(F.col("_fact"), F.lit(False)).alias("is_fact")
    )


def response_funnel(src: RawSources, geography: DataFrame) -> DataFrame:
    """How many answers survive each cleaning step, delivered rows to analysable facts.

    The fully de-duplicated answers are persisted once; steps 2-4 are one
    aggregation over them, steps 5-7 one aggregation over the trim input
    after the bounds (two scalars) come back. The seven counts form the
    result.
    """
    from pyspark import StorageLevel

    comp = F.col("ConvertedCompYearly")
    delivered = src.survey.agg(F.count(F.lit(1)).alias("n")).collect()[0]["n"]
    # Fully repeated rows share the id and a 64-bit hash of every column, so
    # the de-duplication shuffles four columns instead of whole rows.
    row_hash = F.xxhash64(*[F.col(c) for c in src.survey.columns]).alias("_row_hash")
    narrow = src.survey.select("ResponseId", row_hash, "Country", "ConvertedCompYearly")
    distinct = narrow.dropDuplicates(["ResponseId", "_row_hash"]).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        flagged = flag_denied(distinct, "Country", rules_of(src.rules, "survey", "deny"), "_denied")
        early = flagged.agg(
            F.count(F.lit(1)).alias("distinct"),
            F.count_if(comp.isNotNull()).alias("with_compensation"),
            F.count_if(comp.isNotNull() & ~F.col("_denied")).alias("not_denied"),
        ).collect()[0]
        kept = flagged.where(comp.isNotNull() & ~F.col("_denied"))
        kept = canonicalize(kept, "Country", rules_of(src.rules, "survey", "alias"), "country_name")
        geo = geography.select("country_name", F.col("col_index").cast("double").alias("_col_index"))
        entering = kept.join(geo, "country_name", "inner")
        bounds = trim_bounds(entering).collect()[0]
        lo, hi = bounds["lo_bound"], bounds["hi_bound"]
        inside = (comp >= F.lit(lo)) & (comp <= F.lit(hi)) if lo is not None else F.lit(False)
        usable = F.col("_col_index").isNotNull() & (F.col("_col_index") != F.lit(0.0))
        late = entering.agg(
            F.count(F.lit(1)).alias("in_master"),
            F.count_if(inside).alias("after_trim"),
            F.count_if(inside & usable).alias("with_adjusted"),
        ).collect()[0]
    finally:
        distinct.unpersist()
    counts = [
        (1, "delivered", delivered),
        (2, "distinct", early["distinct"]),
        (3, "with_compensation", early["with_compensation"]),
        (4, "not_denied", early["not_denied"]),
        (5, "in_master", late["in_master"]),
        (6, "after_trim", late["after_trim"]),
        (7, "with_adjusted", late["with_adjusted"]),
    ]
    return src.survey.sparkSession.createDataFrame(
        [(s, name, int(n)) for s, name, n in counts], "step int, stage string, n_responses long"
    )


def trim_audit(src: RawSources, geography: DataFrame) -> DataFrame:
    """The trim bounds with the answer counts before and after the trim."""
    # Only the pay is needed of the answers that enter the trim.
    entering = stored(entering_trim(src, geography).select("ConvertedCompYearly"), "trim-input")
    bounds = trim_bounds(entering).collect()[0]
    lo, hi = bounds["lo_bound"], bounds["hi_bound"]
    comp = F.col("ConvertedCompYearly")
    inside = (comp >= F.lit(lo)) & (comp <= F.lit(hi)) if lo is not None else F.lit(False)
    counted = entering.agg(
        F.count(F.lit(1)).cast("long").alias("n_before"), F.count_if(inside).cast("long").alias("n_after")
    )
    return counted.select(
        F.lit(lo).cast("double").alias("lo_bound"), F.lit(hi).cast("double").alias("hi_bound"), "n_before", "n_after"
    )



def approx_trim_bounds(src: RawSources, geography: DataFrame, relative_error: float = 0.0001) -> DataFrame:
    """Trim bounds from one mergeable sketch (rank error within ``relative_error * n``), exact counts."""
    entering = stored(entering_trim(src, geography).select("ConvertedCompYearly"), "trim-input")
    accuracy = int(round(1.0 / relative_error))
    comp = F.col("ConvertedCompYearly")
    sketch = entering.agg(
        F.percentile_approx(comp, [TRIM_LOW, TRIM_HIGH], accuracy).alias("_b"), F.count(F.lit(1)).alias("n_before")
    ).collect()[0]
    lo, hi = (sketch["_b"] or [None, None])
    inside = (comp >= F.lit(lo)) & (comp <= F.lit(hi)) if lo is not None else F.lit(False)
    counted = entering.agg(F.count_if(inside).cast("long").alias("n_after"), F.count(F.lit(1)).cast("long").alias("n_before"))
    return counted.select(
        F.lit(lo).cast("double").alias("lo_bound"), F.lit(hi).cast("double").alias("hi_bound"), "n_before", "n_after"
    )


def approx_language_reach(src: RawSources, relative_sd: float = 0.01) -> DataFrame:
    """Distinct respondents per language over every delivered row, by HyperLogLog++."""
    pairs = src.survey.select("ResponseId", F.explode(F.array_distinct(split_list("LanguageHaveWorkedWith"))).alias("language_name"))
    return pairs.groupBy("language_name").agg(
        F.approx_count_distinct("ResponseId", relative_sd).cast("long").alias("n_approx")
    )


def alias_suggestions(src: RawSources, geography: DataFrame) -> DataFrame:
    """The closest country name for every spelling that reaches no master country.

    Distance counts inserted, deleted and substituted characters between the
    lower-cased spelling and a lower-cased country name or known alias.
    """
    answers = country_canonicalization(src, geography).where(F.col("status") == "unmatched")
    costs = cost_match_report(src, geography).where(F.col("status") == "unmatched")
    lost = answers.select(F.lit("survey").alias("source"), F.col("raw_country").alias("raw"), F.col("n_responses").alias("n"))
    lost = lost.unionByName(costs.select(F.lit("cost").alias("source"), F.col("cost_country").alias("raw"), F.lit(1).alias("n")))
    spellings = lost.groupBy("source", strip_ws("raw").alias("spelling")).agg(F.sum("n").alias("n_rows"))

    names = geography.select("country_name")
    sources = F.explode(F.array(F.lit("survey"), F.lit("cost")))
    targets = names.select(sources.alias("source"), F.col("country_name").alias("target"), "country_name")
    aliases = src.rules.where((F.col("kind") == "alias") & F.col("source").isin("survey", "cost")).select(
        "source", F.col("match_value").alias("target"), F.col("replacement").alias("country_name")
    )
    targets = targets.unionByName(aliases.join(names, "country_name", "left_semi"))
    # One row per source: the country master and the rules bound the length of its list.
    listed = targets.groupBy("source").agg(F.collect_list(F.struct(F.lower("target").alias("target"), "country_name")).alias("targets"))
    distances = F.transform(
        "targets",
        lambda t: F.struct(
            F.levenshtein(F.lower("spelling"), t["target"]).alias("distance"), t["country_name"].alias("suggested_name")
        ),
    )
    closest = spellings.join(listed, "source").withColumn("closest", F.array_min(distances))
    return closest.select("source", "spelling", "n_rows", "closest.suggested_name", "closest.distance")


def language_outlook(src: RawSources) -> DataFrame:
    """Per language: who has worked with it, who wants to, and which of its users want to keep it."""
    answers = src.survey.select("ResponseId", "LanguageHaveWorkedWith", "LanguageWantToWorkWith").dropDuplicates()
    none = F.array().cast("array<string>")
    lists = answers.select(
        F.coalesce(split_list("LanguageHaveWorkedWith"), none).alias("have"),
        F.coalesce(split_list("LanguageWantToWorkWith"), none).alias("want"),
    ).where(F.size("have") + F.size("want") > 0)
    # The entry without a name counts the respondents who list anything.
    every = F.concat(F.array_union("have", "want"), F.array(F.lit(None).cast("string")))
    each = lists.select("have", "want", F.explode(every).alias("language_name")).select(
        "language_name",
        F.coalesce(F.array_contains("have", F.col("language_name")), F.lit(False)).alias("has"),
        F.coalesce(F.array_contains("want", F.col("language_name")), F.lit(False)).alias("wants"),
    )
    counts = each.groupBy("language_name").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if("has").alias("n_have"),
        F.count_if("wants").alias("n_want"),
        F.count_if(F.col("has") & F.col("wants")).alias("n_keep"),
    )
    # One row per language.
    everyone = F.max(F.when(F.col("language_name").isNull(), F.col("n"))).over(Window.partitionBy())
    return counts.withColumn("everyone", everyone).where(F.col("language_name").isNotNull()).select(
        "language_name",
        "n_have",
        "n_want",
        "n_keep",
        F.try_divide("n_keep", "n_have").alias("admired"),
        (F.col("n_want") / F.col("everyone")).alias("desired"),
    )
