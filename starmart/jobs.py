"""Runnable jobs: one function per question, each taking ``(spark, folder)``.

``folder`` holds the raw input tables (``survey_responses``,
``country_master``, ``cost_indices``, ``name_rules``, ``source_files``) as
Parquet. Jobs over the star schema share one lasting warehouse per folder,
which is rebuilt when the input has changed (``warehouse_for``); jobs over
the raw inputs read them directly. Every job returns a lazy DataFrame with
default parameters; the functions in ``starmart.plans`` take the parameters.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analyses as A
from starmart.plans import audits as Q
from starmart.plans import kept as K
from starmart.plans import models as M
from starmart.plans import reports as R
from starmart.plans import star as S
from starmart.plans import views as V
from starmart.plans.nightly import load_drops
from starmart.plans.recovery import pay_recovery as _pay_recovery
from starmart.plans.stacks import tech_stacks as _tech_stacks
from starmart.plans.warehouse import (
    Warehouse,
    default_root,
    geography_dimension as _geography_dimension,
    public_geography,
    rebuild_warehouse,
    validation_for,
    warehouse_for,
)
from starmart.runtime import scratch_path, stored
from starmart.sources import landing
from starmart.sources.csv_io import read_typed_csv, write_csv
from starmart.sources.schemas import SURVEY_SCHEMA
from starmart.sources.store import write_tables
from starmart.sources.tables import (
    RawSources,
    arriving,
    read_deliveries,
    read_source_files,
    read_survey,
    source_version,
    typed_survey,
)
from starmart.streaming import survey as T

LOG = logging.getLogger("starmart")
Job = Callable[[SparkSession, str], DataFrame]


def _of_warehouse(query: Callable[..., DataFrame], **parameters) -> Job:
    """A job that asks ``query`` of the folder's warehouse."""
    return lambda spark, folder: query(warehouse_for(spark, folder), **parameters)


def _of_sources(query: Callable[..., DataFrame]) -> Job:
    """A job that asks ``query`` of the raw tables."""
    return lambda spark, folder: query(RawSources.load(spark, folder))


def _of_geography(query: Callable[..., DataFrame]) -> Job:
    """A job that asks ``query`` of the raw tables and their geography, which is derived once."""

    def job(spark: SparkSession, folder: str) -> DataFrame:
        src = RawSources.load(spark, folder)
        return query(src, stored(_geography_dimension(src), "geography"))

    return job


# Standing analyses
top_countries = _of_warehouse(A.top_countries)
nominal_vs_real_rank = _of_warehouse(A.nominal_vs_real_rank)
geo_rollup = _of_warehouse(A.geo_rollup)
experience_by_region = _of_warehouse(A.experience_by_region)
devtype_drilldown = _of_warehouse(A.devtype_drilldown)
remote_vs_inperson = _of_warehouse(A.remote_vs_inperson)
language_ranking = _of_warehouse(A.language_ranking)
fulltime_robustness = _of_warehouse(A.fulltime_robustness)

# Walkthrough
star_detail = _of_warehouse(A.star_detail, country="Varenland")
top10_countries = _of_warehouse(A.top_countries, k=10)
region_rollup = _of_warehouse(A.region_rollup)
cohort_medians = _of_warehouse(A.cohort_medians)
reconciliation_lookup = _of_warehouse(A.reconciliation_lookup)
rank_climbers = _of_warehouse(A.rank_climbers)
top10_languages = _of_warehouse(A.language_ranking, k=10)
warehouse_inventory = _of_warehouse(S.warehouse_inventory)

# Dashboard
country_scorecard = _of_warehouse(A.country_scorecard)
scorecard_top = _of_warehouse(A.scorecard_top)
country_focus = _of_warehouse(A.country_focus, country="Varenland")
countries_above_threshold = _of_warehouse(A.countries_above_threshold)
threshold_sweep = _of_warehouse(A.threshold_sweep)
warehouse_sql = _of_warehouse(K.answer)
dashboard_answers = _of_warehouse(A.dashboard_answers)

# More comparisons
approx_country_medians = _of_warehouse(A.approx_country_medians)
country_profile = _of_warehouse(A.country_profile)
remote_premium_by_region = _of_warehouse(A.remote_premium_by_region)
experience_region_matrix = _of_warehouse(A.experience_region_matrix)
subregion_ranking = _of_warehouse(A.subregion_ranking)
language_by_region = _of_warehouse(A.language_by_region)
attribute_medians = _of_warehouse(A.attribute_medians)
country_quartiles = _of_warehouse(A.country_quartiles)
experience_premium_by_region = _of_warehouse(A.experience_premium_by_region)
devtype_country_medians = _of_warehouse(A.devtype_country_medians)
alternative_index_ranking = _of_warehouse(A.alternative_index_ranking)
employment_mix_by_country = _of_warehouse(A.employment_mix_by_country)
language_premium = _of_warehouse(A.language_premium)
country_remote_premium = _of_warehouse(A.country_remote_premium)
age_band_by_region = _of_warehouse(A.age_band_by_region)
pay_benchmark = _of_warehouse(A.pay_benchmark)
relocation_pay = _of_warehouse(A.relocation_pay)
same_mix_ranking = _of_warehouse(A.same_mix_ranking)
median_bootstrap_intervals = _of_warehouse(M.median_bootstrap_intervals)
pay_model = _of_warehouse(M.pay_model)



def tech_stacks(spark: SparkSession, folder: str) -> DataFrame:
    """Technologies that many respondents use together, and what their users earn."""
    return _tech_stacks(warehouse_for(spark, folder), RawSources.load(spark, folder))


# Star schema
fact_build = _of_warehouse(V.fact_build_rows)
fact_geo_view = _of_warehouse(V.fact_geo_view)
analyst_view = _of_warehouse(V.analyst_view)
bridge_build = _of_warehouse(S.bridge_pairs)
categorical_dimensions = _of_warehouse(S.categorical_dimensions)
experience_dimension = _of_warehouse(S.experience_dimension)
language_dimension = _of_warehouse(S.language_dimension)
fact_key_numbering = _of_warehouse(S.fact_key_numbering)
fact_denormalized = _of_warehouse(S.fact_denormalized)
fact_slice = _of_warehouse(S.fact_slice)


def geography_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """The geography dimension, straight from the raw tables."""
    return public_geography(_geography_dimension(RawSources.load(spark, folder)))


def warehouse_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """A fresh, full rebuild of the folder's warehouse; one row per written table.

    The quality metrics and the smoke ranking of the new build are stored
    beside it.
    """
    root = default_root(spark, folder)
    result = rebuild_warehouse(spark, RawSources.load(spark, folder), root, source_version(spark, folder))
    checks = {"quality_report": S.quality_report(result.warehouse), "smoke_ranking": A.smoke_ranking(result.warehouse)}
    for row in write_tables(spark, checks, f"{root}-after-load").collect():
        LOG.warning("%s of the new build: %s", row["table_name"], row["path"])
    return result.manifest.orderBy("position").select("table_name", "n_rows")


def warehouse_validation(spark: SparkSession, folder: str) -> DataFrame:
    """How many rows of each table break a declared constraint; above zero, the build was refused."""
    return validation_for(spark, folder).select("table_name", "n_violations")


def nightly_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the drops of answers that have not been loaded yet; the log of all drops."""
    root = f"{default_root(spark, folder)}-nightly"
    log, _ = load_drops(spark, RawSources.load(spark, folder), read_deliveries(spark, folder), root)
    return log


# Quality
quality_report = _of_warehouse(S.quality_report)
unknown_member_rates = _of_warehouse(S.unknown_member_rates)
language_usage_by_country = _of_warehouse(S.language_usage_by_country)
compensation_quantiles = _of_warehouse(S.compensation_quantiles)
cost_index_coverage = _of_warehouse(S.cost_index_coverage)
smoke_ranking = _of_warehouse(A.smoke_ranking)
trim_audit = _of_geography(Q.trim_audit)
country_canonicalization = _of_geography(Q.country_canonicalization)
response_funnel = _of_geography(Q.response_funnel)
cost_match_report = _of_geography(Q.cost_match_report)
approx_trim_bounds = _of_geography(Q.approx_trim_bounds)
alias_suggestions = _of_geography(Q.alias_suggestions)
pay_recovery = _of_geography(_pay_recovery)
master_repair_audit = _of_sources(Q.master_repair_audit)
years_parse = _of_sources(Q.years_parse)
daily_submissions = _of_sources(Q.daily_submissions)
approx_language_reach = _of_sources(Q.approx_language_reach)
language_outlook = _of_sources(Q.language_outlook)
hierarchy_consistency = _of_geography(lambda src, geography: S.hierarchy_consistency(geography))
survey_typed_read = typed_survey


def raw_missing_profile(spark: SparkSession, folder: str) -> DataFrame:
    return Q.raw_missing_profile(read_survey(spark, folder))


def repeated_responses(spark: SparkSession, folder: str) -> DataFrame:
    return Q.repeated_responses(read_survey(spark, folder))


def post_close_responses(spark: SparkSession, folder: str) -> DataFrame:
    return Q.post_close_responses(RawSources.load(spark, folder), warehouse_for(spark, folder))


def source_file_selection(spark: SparkSession, folder: str) -> DataFrame:
    """The export to load per landing folder; folders without a CSV are reported as errors."""
    listing = read_source_files(spark, folder)
    errors = landing.folders_without_csv(listing)
    if n_errors := errors.count():
        path = scratch_path(spark, "folders-without-csv")
        errors.write.parquet(path)
        LOG.error("%d landing folders hold no .csv file; all are listed in %s", n_errors, path)
    return landing.select_sources(listing, keyword="public")


def survey_csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the raw survey as CSV to a new folder and read it back typed."""
    path = scratch_path(spark, "survey-csv")
    write_csv(read_survey(spark, folder), path)
    return read_typed_csv(spark, path, SURVEY_SCHEMA)


def olap_report(spark: SparkSession, folder: str) -> DataFrame:
    """The eight standing analyses over the warehouse, each stored as a table."""
    wh = warehouse_for(spark, folder)
    return R.run_batch(spark, wh, R.OLAP_ANALYSES, R.report_root(wh, "olap-report"))


def demo_report(spark: SparkSession, folder: str) -> DataFrame:
    """The walkthrough analyses over the same warehouse, each stored as a table."""
    wh = warehouse_for(spark, folder)
    return R.run_batch(spark, wh, R.DEMO_ANALYSES, R.report_root(wh, "demo-report"))


# Streams: each reads the survey table as a stream, keeps its progress and results
# in new folders, and returns what it has after all answers have arrived.


def stream_survey_ingest(spark: SparkSession, folder: str) -> DataFrame:
    table = scratch_path(spark, "ingest")
    T.ingest_survey(spark, arriving(folder, "survey_responses"), table, f"{table}-progress")
    return T.read_ingested(spark, table)


def stream_country_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "country-counts")
    T.country_counts(spark, RawSources.load(spark, folder), arriving(folder, "survey_responses"), out, f"{out}-progress")
    return T.read_country_counts(spark, out)


def stream_daily_counts(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "daily-counts")
    T.daily_counts(spark, arriving(folder, "survey_responses"), out, f"{out}-progress")
    return T.read_daily_counts(spark, out)


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    out = scratch_path(spark, "late-arrivals")
    T.flag_late_arrivals(spark, arriving(folder, "answer_deliveries"), out, f"{out}-progress")
    return T.read_late_arrivals(spark, out)


def stream_fact_refresh(spark: SparkSession, folder: str) -> DataFrame:
    root = scratch_path(spark, "refreshed")
    src = RawSources.load(spark, folder)
    T.refresh_facts(spark, src, arriving(folder, "survey_responses"), f"{root}-answers", root, f"{root}-progress")
    return V.fact_build_rows(Warehouse.read(spark, root))
