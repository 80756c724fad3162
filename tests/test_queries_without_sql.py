"""Queries whose answer SQL cannot state exactly: checked against brute force,
exact round trips, stated error bounds or held-out accuracy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.text import split_list
from starmart.plans.views import fact_geo_view
from starmart.plans.warehouse import warehouse_for
from starmart.sources.tables import typed_survey


def test_csv_round_trip_is_exact(spark, sf001):
    back = jobs.survey_csv_roundtrip(spark, sf001)
    want = typed_survey(spark, sf001)
    assert back.count() == want.count()
    assert back.exceptAll(want).count() == 0 and want.exceptAll(back).count() == 0


def test_approx_medians_meet_their_rank_bound(spark, sf001):
    wh = warehouse_for(spark, sf001)
    approx = {r.country_name: (r.n, r.med_adj_approx) for r in jobs.approx_country_medians(spark, sf001).collect()}
    facts = fact_geo_view(wh).select("country_name", F.col("comp_adjusted").cast("double").alias("x"))
    values = {}
    for r in facts.collect():
        values.setdefault(r.country_name, []).append(r.x)
    assert approx
    for country, (n, v) in approx.items():
        xs = values[country]
        assert n == len(xs)
        assert sum(x < v for x in xs) <= 0.51 * n and sum(x > v for x in xs) <= 0.51 * n


def test_approx_trim_bounds_meet_their_rank_bound(spark, sf001):
    row = jobs.approx_trim_bounds(spark, sf001).collect()[0]
    exact = jobs.trim_audit(spark, sf001).collect()[0]
    assert row.n_before == exact.n_before
    from starmart.plans.warehouse import entering_trim, geography_dimension
    from starmart.sources.tables import RawSources

    src = RawSources.load(spark, sf001)
    xs = [r[0] for r in entering_trim(src, geography_dimension(src)).select("ConvertedCompYearly").collect()]
    n = len(xs)
    assert sum(x < row.lo_bound for x in xs) <= 0.011 * n and sum(x > row.lo_bound for x in xs) <= 0.991 * n
    assert sum(x < row.hi_bound for x in xs) <= 0.991 * n and sum(x > row.hi_bound for x in xs) <= 0.011 * n
    assert row.n_after == sum(row.lo_bound <= x <= row.hi_bound for x in xs)


def test_approx_language_reach_within_five_percent(spark, sf001):
    approx = {r.language_name: r.n_approx for r in jobs.approx_language_reach(spark, sf001).collect()}
    pairs = typed_survey(spark, sf001).select("ResponseId", F.explode(split_list("LanguageHaveWorkedWith")).alias("l"))
    exact = {r.l: r.n for r in pairs.groupBy("l").agg(F.count_distinct("ResponseId").alias("n")).collect()}
    assert set(approx) == set(exact)
    for lang, n in exact.items():
        assert abs(approx[lang] - n) <= 0.05 * n


def test_bootstrap_intervals_are_deterministic_and_cover_the_median(spark, sf001):
    a = {r.country_name: r for r in jobs.median_bootstrap_intervals(spark, sf001).collect()}
    b = {r.country_name: r for r in jobs.median_bootstrap_intervals(spark, sf001).collect()}
    assert a == b
    scorecard = {r.country_name: r for r in jobs.country_scorecard(spark, sf001).collect()}
    assert set(a) == set(scorecard)
    for c, r in a.items():
        assert r.med_adj == scorecard[c].med_adj and r.rank_real == scorecard[c].rank_real
        assert r.ci_low <= r.ci_high and r.rank_low <= r.rank_high
        assert r.ci_low - 1 <= r.med_adj <= r.ci_high + 1 or r.n < 60


def test_pay_model_beats_the_country_baseline_on_held_out_facts(spark, sf001):
    rows = jobs.pay_model(spark, sf001).collect()
    assert rows
    r = rows[0]
    assert r.r2_test > r.baseline_r2_test
    assert r.rmse_log_test < r.baseline_rmse_log_test
    assert all(x.estimated_adj_pay > 0 for x in rows)


@pytest.mark.parametrize("name", ["olap_report", "demo_report"])
def test_report_batches_store_every_analysis(spark, sf001, name):
    rows = {r.analysis: r.n_rows for r in getattr(jobs, name)(spark, sf001).collect()}
    assert len(rows) == 8
    assert rows.get("top_countries", rows.get("top10_countries")) in (10, 15)


def test_a_rerun_replaces_the_stored_report(spark, sf001):
    from starmart.plans import reports as R
    from starmart.sources.store import latest_manifest

    wh = warehouse_for(spark, sf001)
    first = jobs.olap_report(spark, sf001).collect()
    root = R.report_root(wh, "olap-report")
    build_one = latest_manifest(spark, root).select("build_id").first()[0]
    second = jobs.olap_report(spark, sf001).collect()
    build_two = latest_manifest(spark, root).select("build_id").first()[0]
    assert sorted(first) == sorted(second)
    assert build_two > build_one
