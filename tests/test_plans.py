"""Plan checks: analyses stay JVM-side, scans are pruned, filters reach the scan."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans.audits import repeated_responses
from starmart.plans.kept import count_pay
from starmart.plans.views import warehouse_sql
from starmart.plans.warehouse import bucket_count, warehouse_for


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["top_countries", "geo_rollup", "language_ranking", "remote_vs_inperson", "country_scorecard", "fact_denormalized"],
)
def test_no_python_in_analysis_plans(spark, sf0001, name):
    plan = _plan(getattr(jobs, name)(spark, sf0001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fact_scan_reads_only_needed_columns(spark, sf0001):
    wh = warehouse_for(spark, sf0001)
    plan = _plan(jobs.cost_index_coverage(spark, sf0001))
    assert "ReadSchema" in plan
    fact_cols = set(wh.fact.columns)
    for line in plan.splitlines():
        if "fact_survey_response" in line and "ReadSchema" in line:
            read = line.split("ReadSchema: struct<")[1].split(">")[0]
            names = {part.split(":")[0] for part in read.split(",")}
            assert names <= {"geography_key", "comp_usd", "comp_adjusted"}
            assert names < fact_cols


def test_slice_filter_is_pushed_to_the_scan(spark, sf0001):
    plan = _plan(jobs.fact_geo_view(spark, sf0001))
    assert "PushedFilters: [IsNotNull(comp_adjusted)" in plan


def test_whole_answers_are_compared_only_where_an_id_repeats(spark):
    rows = [(1, "a"), (2, "a"), (2, "a"), (3, "a"), (3, None), (None, "b"), (None, "b"), (4, "c")]
    found = repeated_responses(spark.createDataFrame(rows, "ResponseId long, Country string"))
    assert {tuple(r) for r in found.collect()} == {(2, 2, True), (3, 2, False), (None, 2, True)}
    assert "Join" in _plan(found)


def test_country_medians_read_the_counts_of_one_dimension(spark, sf0001):
    plan = _plan(jobs.top_countries(spark, sf0001))
    assert "fact_survey_response" not in plan
    assert "(dimension#" in plan.split("PartitionFilters: [", 1)[1].split("]", 1)[0] and "= everyone)" in plan


def test_facts_are_moved_before_their_attributes_are_spread(spark, sf0001):
    above = _plan(count_pay(warehouse_for(spark, sf0001))).split("Generate", 1)[0]
    assert "HashAggregate" in above and "Exchange" not in above


def test_buckets_do_not_grow_with_the_facts():
    for n_facts in (1_000, 5_000_000, 900_000_000):
        assert n_facts / bucket_count(n_facts) <= 250_000


def test_facts_meet_their_languages_without_a_shuffle(spark, sf0001):
    wh = warehouse_for(spark, sf0001)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        joined = wh.fact.join(wh.bridge, "fact_key")
        plan = _plan(joined)
        assert "SortMergeJoin" in plan and "Exchange" not in plan
        assert joined.count() == wh.counts["bridge_response_language"]
        again = warehouse_sql(wh, "SELECT * FROM fact_survey_response JOIN bridge_response_language USING (fact_key)")
        assert "Exchange" not in _plan(again)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert not [t.name for t in spark.catalog.listTables() if not t.isTemporary]
