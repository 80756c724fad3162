"""The standing analyses over a small warehouse whose answers are worked out by hand.

All countries, answers and pays are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from starmart.plans import analyses as A
from starmart.plans import audits, kept, star
from starmart.plans.recovery import pay_recovery
from starmart.plans.stacks import frequent_sets, tech_stacks
from starmart.plans.views import sql_session, warehouse_sql
from starmart.plans.warehouse import geography_dimension, rebuild_warehouse
from starmart.runtime import scratch_path
from starmart.sources.schemas import COST_SCHEMA, MASTER_SCHEMA, RULES_SCHEMA, SURVEY_SCHEMA
from starmart.sources.tables import RawSources

# Living costs half as much in Bland and twice as much in Cland as in Aland; Dland has no index.
MASTER = [
    ("Aland", "AA", "XAA", "001", "West", "Coast", None),
    ("Bland", "BB", "XBB", "002", "West", "Hills", None),
    ("Cland", "CC", "XCC", "003", "East", "Plain", None),
    ("Dland", "DD", "XDD", "004", "East", "Plain", None),
]
COST = [(1, "Aland", 100.0, *[1.0] * 5), (2, "Bland", 50.0, *[1.0] * 5), (3, "Cland", 200.0, *[1.0] * 5)]
# Country, pay, work mode, years, role, employment, languages. The lowest and the highest pay are trimmed.
ANSWERS = [
    ("Aland", 1.0, "Remote", "1", "dev", "full", "Go"),
    ("Aland", 100.0, "Remote", "1", "dev", "full", "Go"),
    ("Aland", 300.0, "In-person", "20", "dev", "full", "Go;C"),
    ("Aland", 500.0, "Remote", "20", "ops", "part", "C"),
    ("Bland", 100.0, "Remote", "1", "dev", "full", "Go"),
    ("Bland", 150.0, "In-person", "20", "ops", "full", None),
    ("Cland", 400.0, "In-person", "1", "dev", "part", "Rust"),
    ("Cland", 601.0, "In-person", None, "dev", "full", "Rust"),
    ("Dland", 700.0, "Remote", "1", "dev", "full", "Go"),
    ("Dland", 9000.0, "Remote", "1", "dev", "full", "Go"),
]


@pytest.fixture(scope="module")
def src(spark):
    at = dt.datetime(2026, 5, 10, 12)
    survey = [
        (i, at, "Developer", "25-34", job, mode, "Bachelor", years, role, "10 to 19", "Software", country, "EUR", pay, pay, langs, None, None)
        for i, (country, pay, mode, years, role, job, langs) in enumerate(ANSWERS, 1)
    ]
    tables = [(survey, SURVEY_SCHEMA), (MASTER, MASTER_SCHEMA), (COST, COST_SCHEMA), ([], RULES_SCHEMA)]
    return RawSources(*[spark.createDataFrame(rows, schema) for rows, schema in tables])


@pytest.fixture(scope="module")
def wh(spark, src):
    return rebuild_warehouse(spark, src, scratch_path(spark, "answers")).warehouse


def rows(df, *columns):
    return [tuple(r) for r in (df.select(*columns) if columns else df).collect()]


# Adjusted pay: Aland 100, 300, 500; Bland 200, 300; Cland 200, 300.5.


def test_country_rankings(wh):
    best = [("Aland", 3, 300, 300), ("Cland", 2, 501, 250), ("Bland", 2, 125, 250)]
    # Cland's 250.25 is above Bland's 250 before rounding; ties by rounded pay are listed by name.
    by_name = [best[0], best[2], best[1]]
    assert rows(A.top_countries(wh, min_n=1)) == by_name
    assert rows(A.top_countries(wh, min_n=3)) == best[:1]
    assert rows(A.top_countries(wh, min_n=1, k=2)) == by_name[:2]
    assert rows(A.smoke_ranking(wh, min_n=1), "country_name", "med_adj") == [("Aland", 300), ("Bland", 250), ("Cland", 250)]
    assert rows(A.nominal_vs_real_rank(wh, min_n=1), "country_name", "rank_nominal", "rank_real", "places_gained") == [
        ("Aland", 2, 1, 1),
        ("Bland", 3, 3, 0),
        ("Cland", 1, 2, -1),
    ]
    assert rows(A.rank_climbers(wh, min_n=1, k=1)) == [("Aland", 3, 2, 1, 1)]
    assert rows(A.country_focus(wh, "Cland", min_n=1)) == [("Cland", "XCC", "East", 2, 501, 250, 1, 2, -1)]
    assert rows(A.countries_above_threshold(wh, min_n=2)) == [(3,)]
    assert rows(A.threshold_sweep(wh, [2, 3, 4])) == [(2, 3, "Aland", 300), (3, 1, "Aland", 300), (4, 0, None, None)]


def test_scorecard_and_its_stored_answers(wh):
    card = [("Aland", "XAA", "West", 3, 300, 300, 2, 1), ("Bland", "XBB", "West", 2, 125, 250, 3, 3), ("Cland", "XCC", "East", 2, 501, 250, 1, 2)]
    assert rows(A.country_scorecard(wh, min_n=1)) == card
    assert rows(A.scorecard_top(wh, min_n=1, k=2)) == card[1::-1]
    stored = A.dashboard_answers(wh, thresholds=[2, 3])
    assert sorted(rows(stored)) == sorted([(2, *c) for c in card] + [(3, *card[0][:6], 1, 1)])
    assert rows(A.dashboard_answer(wh, 10)) == []
    with pytest.raises(ValueError, match="no stored answer"):
        A.dashboard_answer(wh, 11)


def test_rollups_count_every_value_at_each_level(wh):
    assert rows(A.geo_rollup(wh)) == [
        ("East", "Plain", 2, 250),
        ("East", "(tutte)", 2, 250),
        ("West", "Coast", 3, 300),
        ("West", "Hills", 2, 250),
        ("West", "(tutte)", 5, 300),
        ("** MONDO **", "(tutte)", 7, 300),
    ]
    assert rows(A.region_rollup(wh, "West", "total")) == [("Coast", 3, 300), ("Hills", 2, 250), ("total", 5, 300)]
    assert sorted(rows(A.subregion_ranking(wh, min_n=2))) == [("East", "Plain", 2, 250, 2), ("West", "Coast", 3, 300, 1), ("West", "Hills", 2, 250, 3)]


def test_slices_by_attribute(wh):
    assert rows(A.experience_by_region(wh, min_n=1)) == [
        ("Expert (11+)", "West", 3, 300),
        ("Junior (0-2)", "East", 1, 200),
        ("Junior (0-2)", "West", 2, 150),
    ]
    assert rows(A.devtype_drilldown(wh, "dev", min_n=1)) == [("Cland", 2, 250), ("Aland", 2, 200), ("Bland", 1, 200)]
    assert rows(A.fulltime_robustness(wh, "full", min_n=1)) == [("Cland", 1, 301), ("Bland", 2, 250), ("Aland", 2, 200)]
    assert rows(A.remote_vs_inperson(wh, min_n=1)) == [("West", 3, 2, 200, 300)]
    assert rows(A.cohort_medians(wh)) == [("East", None, 250), ("West", 200, 300)]
    assert rows(A.remote_premium_by_region(wh, min_n=1)) == [("West", 3, 2, pytest.approx(200 / 300 - 1))]
    by_country = dict(rows(A.country_remote_premium(wh, min_n=1), "country_name", "premium"))
    assert by_country == {"Aland": pytest.approx(0), "Bland": pytest.approx(200 / 300 - 1)}


def test_languages(wh):
    # Go: 100, 300, 200; C: 300, 500; Rust: 200, 300.5.
    assert rows(A.language_ranking(wh, min_n=1)) == [("C", 2, 400), ("Rust", 2, 250), ("Go", 3, 200)]
    assert rows(A.language_ranking(wh, min_n=1, k=1)) == [("C", 2, 400)]
    plan = A.language_ranking(wh)._jdf.queryExecution().toString()
    assert "bridge_response_language" not in plan


def test_inventory_and_quality(wh, src):
    sizes = {r.table_name: r.n_rows for r in star.warehouse_inventory(wh).collect()}
    assert sizes["fact_survey_response"] == 8 and sizes["bridge_response_language"] == 8 and sizes["dim_geography"] == 4
    assert {r.metric: float(r.value) for r in star.quality_report(wh).collect()} == {
        "facts": 8,
        "facts_null_adjusted": 1,
        "countries": 4,
        "bridge_rows": 8,
        "languages_per_fact": 1,
    }
    bounds = audits.trim_audit(src, geography_dimension(src)).first()
    assert (bounds.n_before, bounds.n_after) == (10, 8)
    assert bounds.lo_bound == pytest.approx(1 + 0.09 * 99) and bounds.hi_bound == pytest.approx(700 + 0.91 * 8300)
    assert [r.country_name for r in A.reconciliation_lookup(wh, ["XCC", "XAA"]).collect()] == ["Aland", "Cland"]
    assert rows(A.star_detail(wh, "Aland", k=1), "response_id", "experience_band", "comp_adjusted") == [(4, "Expert (11+)", 500)]


def test_sql_over_the_view_joins_by_key_and_spares_the_callers_views(spark, wh):
    spark.range(3).createOrReplaceTempView("v_fact_geo")
    text = """SELECT devtype_name, language_name, count(*) AS n FROM v_fact_geo JOIN dim_devtype USING (devtype_key)
              JOIN bridge_response_language USING (fact_key) JOIN dim_language USING (language_key)
              WHERE country_name = :country GROUP BY ALL"""
    assert sorted(rows(warehouse_sql(wh, text, country="Aland"))) == [("dev", "C", 1), ("dev", "Go", 2), ("ops", "C", 1)]
    assert spark.table("v_fact_geo").count() == 3
    columns = sql_session(wh).table("v_fact_geo").columns
    assert columns == [*wh.fact.columns, "country_name", "sub_region", "region", "col_index"]


def test_answers_are_kept_for_their_build_only(spark, src, wh, monkeypatch):
    text = "SELECT count(*) AS n FROM fact_survey_response WHERE comp_usd > :least"
    assert rows(kept.answer(wh, text, least=200)) == [(5,)]
    again = type(wh).read(spark, wh.root)
    with monkeypatch.context() as patch:
        patch.setattr(kept, "warehouse_sql", None)  # only a stored answer can help now
        assert rows(kept.answer(again, text, least=200)) == [(5,)]
    assert rows(kept.answer(again, text, least=400)) == [(3,)]
    fewer = src.with_survey(src.survey.where("ResponseId <> 9"))
    assert rows(kept.answer(rebuild_warehouse(spark, fewer, wh.root).warehouse, text, least=200)) == [(4,)]


def test_stacks_of_languages_and_tools(wh, src):
    # Only answer 3 lists two languages: one of seven analysable facts.
    assert rows(tech_stacks(wh, src, "0.1428")) == [("C;Go", 2, 1, 300)]
    assert rows(tech_stacks(wh, src, "0.1429")) == []
    everyone = src.with_survey(src.survey.withColumn("ToolsTechHaveWorkedWith", F.lit(" Git ;Go;;Git")))
    stacks = rows(tech_stacks(wh, everyone, "0.2857"))
    with_c = [("C;Git", 2, 2, 400), ("C;Git;Go", 3, 2, 400), ("C;Go", 2, 2, 400)]
    with_rust = [("Git;Go;Rust", 3, 2, 250), ("Git;Rust", 2, 2, 250), ("Go;Rust", 2, 2, 250)]
    assert sorted(stacks) == sorted([*with_c, *with_rust, ("Git;Go", 2, 7, 300)])
    nobody = src.with_survey(src.survey.withColumn("LanguageHaveWorkedWith", F.lit(None).cast("string")))
    assert rows(tech_stacks(wh, nobody)) == []


def test_frequent_sets_of_many_items(spark):
    items = [f"i{n:02d}" for n in range(70)]
    baskets = [(items[:3],), (items[:3],), (items[1:4],), (items,), ([],), (["rare"],)]
    names, found, _ = frequent_sets(spark.createDataFrame(baskets, "items array<string>"), 2)
    sets = {tuple(names[i] for i in s): n for s, n in found.items()}
    assert sets == {
        ("i00",): 3, ("i01",): 4, ("i02",): 4, ("i03",): 2, ("i00", "i01"): 3, ("i00", "i02"): 3, ("i01", "i02"): 4,
        ("i01", "i03"): 2, ("i02", "i03"): 2, ("i00", "i01", "i02"): 3, ("i01", "i02", "i03"): 2,
    }


def test_local_pay_is_converted_at_the_rate_of_others(spark, src):
    doubled = src.survey.withColumn("CompTotal", F.col("CompTotal") * 2)
    local = [
        (11, "Aland", "EUR", 500.0),
        (11, "Aland", "EUR", 500.0),  # delivered twice
        (12, "Bland", "EUR", 600.0),
        (13, "Dland", "EUR", 600.0),
        (14, "Aland", "GBP", 500.0),  # nobody else has this currency
        (15, "Aland", "EUR", 90000.0),  # beyond the bounds of pay
        (16, "Nowhere", "EUR", 500.0),
        (17, "Aland", None, 500.0),
        (18, "Aland", "EUR", 0.0),
    ]
    more = spark.createDataFrame(local, "ResponseId long, Country string, Currency string, CompTotal double")
    both = src.with_survey(doubled.unionByName(more, allowMissingColumns=True))
    found = sorted(rows(pay_recovery(both, geography_dimension(src), min_n=10)))
    assert found == [
        (11, "Aland", "EUR", 2.0, 250.0, 250.0),
        (12, "Bland", "EUR", 2.0, 300.0, 600.0),
        (13, "Dland", "EUR", 2.0, 300.0, None),
    ]
    assert rows(pay_recovery(both, geography_dimension(src), min_n=11)) == []


def test_the_same_mix_of_experience_in_every_country(spark, monkeypatch):
    cells = [
        *[("Aland", A.JUNIOR, 100, 1), ("Aland", A.MID, 200, 1), ("Aland", A.SENIOR, 300, 1), ("Aland", A.EXPERT, 400, 3)],
        *[("Bland", A.JUNIOR, 150, 3), ("Bland", A.MID, 210, 1), ("Bland", A.SENIOR, 250, 1), ("Bland", A.EXPERT, 390, 1)],
        ("Bland", "Unknown", 9999, 50),
    ]

    def ranking(cells, min_n=6):
        rows_of = "country_name string, member string, pay long, times long"
        counts = spark.createDataFrame(cells, rows_of).withColumn("comp_adjusted", F.col("pay").cast("decimal(12,2)"))
        monkeypatch.setattr(A, "pay_counts", lambda wh, dimension: counts)
        return sorted(rows(A.same_mix_ranking(None, min_n)))

    # Juniors are a third of all and mids a sixth: half of the weight is reached at the mids' pay.
    assert ranking(cells) == [("Aland", 6, 350, 200, 1, 2), ("Bland", 6, 180, 210, 2, 1)]
    # A country without all bands isn't ranked, but its juniors count in the mix.
    assert ranking([*cells, ("Cland", A.JUNIOR, 10, 12)]) == [("Aland", 6, 350, 100, 1, 2), ("Bland", 6, 180, 150, 2, 1)]
    assert ranking(cells, min_n=7) == []
