"""The warehouse built from small, made-up raw tables with known answers.

All names, codes and values below are invented for the test.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from starmart.operators.checks import Reference, TableSpec, check_details, check_report, check_summary, has_repeats
from starmart.plans import analyses as A
from starmart.plans import warehouse as warehouse_module
from starmart.plans.audits import alias_suggestions
from starmart.plans.views import changed_facts, fact_build_rows, warehouse_sql
from starmart.plans.warehouse import (
    FLAT_DIMENSIONS,
    DuplicateNameError,
    WarehouseValidationError,
    build_tables,
    distinct_answers,
    distinct_survey,
    geography_dimension,
    rebuild_warehouse,
    validation_for,
    warehouse_for,
)
from starmart.runtime import scratch_path
from starmart.sources.csv_io import write_csv
from starmart.sources.landing import load_exports
from starmart.sources.schemas import COST_SCHEMA, MASTER_SCHEMA, RULES_SCHEMA, SURVEY_SCHEMA
from starmart.sources.store import all_manifests, latest_manifest, superseded_builds
from starmart.sources.tables import RawSources

MASTER = [
    ("Aland", "AA", "XAA", "001", "Europe", "North Europe", None),
    ("  Bland ", "BB", "XBB", "002", "Europe", "South Europe", None),
    ("Wrongname", "CC", "XCC", "003", "Asia", "East Asia", None),
    ("Dland", "DD", "XDD", "004", "Oceania", None, None),
    ("Eland", "EE", "XEE", "005", "Africa", "West Africa", None),
]
COST = [
    (1, "Aland", 100.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    (2, "Bland (alt)", 50.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    (3, "Cland", 0.0, 1.0, 1.0, 1.0, 1.0, 1.0),
    (4, "Disputed", 40.0, 1.0, 1.0, 1.0, 1.0, 1.0),
]
RULES = [
    (1, "survey", "alias", "Republic of Aland", "Aland"),
    (2, "survey", "deny", "Nomadic", None),
    (3, "cost", "alias", "Bland (alt)", "Bland"),
    (4, "cost", "deny", "Disputed", None),
    (5, "master", "patch", "XCC", "Cland"),
]
COUNTRIES = ["Aland", "Republic of Aland", " Bland\t", "Cland", "Eland", "Nomadic", None, "Nowhere"]
DEVTYPES = ["b", "Z", None, "Unknown", " "]
YEARS = ["10", "2", None]
LANGS = ["Go; Go;;C", None, "Rust"]


def _survey_rows():
    rows = []
    base = dt.datetime(2026, 5, 10, 12, 0, 0)
    for i in range(1, 241):
        comp = None if i % 17 == 0 else float(1000 * i)
        rows.append(
            (
                i, base + dt.timedelta(hours=i), "Developer", "25-34", "Employed, full-time",
                "Remote" if i % 2 else "In-person", "Bachelor", YEARS[i % 3], DEVTYPES[i % 5], "10 to 19",
                "Software", COUNTRIES[i % 8], "EUR", comp, comp, LANGS[i % 3], None, None,
            )
        )
    return rows


@pytest.fixture(scope="module")
def raw_folder(spark):
    folder = tempfile.mkdtemp(prefix="starmart-raw-")
    spark.createDataFrame(_survey_rows(), SURVEY_SCHEMA).write.parquet(os.path.join(folder, "survey_responses.parquet"))
    spark.createDataFrame(MASTER, MASTER_SCHEMA).write.parquet(os.path.join(folder, "country_master.parquet"))
    spark.createDataFrame(COST, COST_SCHEMA).write.parquet(os.path.join(folder, "cost_indices.parquet"))
    spark.createDataFrame(RULES, RULES_SCHEMA).write.parquet(os.path.join(folder, "name_rules.parquet"))
    return folder


@pytest.fixture(scope="module")
def built(spark, raw_folder):
    return rebuild_warehouse(spark, RawSources.load(spark, raw_folder), scratch_path(spark, "test-wh"))


def _expected_facts():
    kept = {"Aland": "Aland", "Republic of Aland": "Aland", " Bland\t": "Bland", "Cland": "Cland", "Eland": "Eland"}
    entering = [r for r in _survey_rows() if r[14] is not None and r[11] in kept]
    comps = sorted(r[14] for r in entering)

    def q(p):
        pos = p * (len(comps) - 1)
        lo = int(pos)
        return comps[lo] + (comps[min(lo + 1, len(comps) - 1)] - comps[lo]) * (pos - lo)

    lo, hi = q(0.01), q(0.99)
    return [r for r in entering if lo <= r[14] <= hi], lo, hi


def test_geography_repairs_and_indices(built):
    geo = {r.alpha3: r for r in built.warehouse.geography.collect()}
    assert set(geo) == {"XAA", "XBB", "XCC", "XEE"}
    assert geo["XBB"].country_name == "Bland" and float(geo["XBB"].col_index) == 50.0
    assert geo["XCC"].country_name == "Cland" and float(geo["XCC"].col_index) == 0.0
    assert geo["XEE"].col_index is None
    assert sorted(r.geography_key for r in geo.values()) == [1, 2, 3, 4]


def test_facts_are_put_in_order_without_their_labels(spark, raw_folder):
    fact = build_tables(RawSources.load(spark, raw_folder)).fact
    labels = {label for _, _, _, _, label in FLAT_DIMENSIONS} | {"country_name", "experience_band"}
    assert not labels & set(fact.columns)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_facts_follow_the_trim_and_measures(spark, built):
    expected, lo, hi = _expected_facts()
    assert built.bounds["lo_bound"] == pytest.approx(lo) and built.bounds["hi_bound"] == pytest.approx(hi)
    facts = {r.response_id: r for r in fact_build_rows(built.warehouse).collect()}
    assert set(facts) == {r[0] for r in expected}
    for r in expected:
        f = facts[r[0]]
        assert float(f.comp_usd) == r[14]
        if f.country_name == "Aland":
            assert float(f.comp_adjusted) == r[14]
        elif f.country_name == "Bland":
            assert float(f.comp_adjusted) == r[14] * 2
        else:
            assert f.comp_adjusted is None
    keys = sorted(r.fact_key for r in built.warehouse.fact.collect())
    assert keys == list(range(1, len(expected) + 1))


def test_unknown_members_and_labels(built):
    devtype = {r.devtype_name: r.devtype_key for r in built.warehouse["dim_devtype"].collect()}
    assert devtype == {"Unknown": 0, "": 1, "Z": 2, "b": 3}
    age = {r.age_band: r.age_key for r in built.warehouse["dim_age"].collect()}
    assert age == {"Unknown": 0, "25-34": 1}


def test_experience_keys(built):
    exp = sorted((r.experience_key, r.years_code_pro, r.experience_band) for r in built.warehouse["dim_experience"].collect())
    assert exp == [(0, None, "Unknown"), (1, 2, "Junior (0-2)"), (2, 10, "Senior (6-10)")]


def test_bridge_dedups_languages_per_fact(built):
    wh = built.warehouse
    expected, _, _ = _expected_facts()
    n_pairs = sum({"Go; Go;;C": 2, None: 0, "Rust": 1}[r[15]] for r in expected)
    assert wh.bridge.count() == n_pairs
    assert wh.bridge.select("fact_key", "language_key").distinct().count() == n_pairs
    assert sorted(r.language_name for r in wh["dim_language"].collect()) == ["C", "Go", "Rust"]


def test_star_detail_puts_null_adjusted_first(built):
    rows = A.star_detail(built.warehouse, country="Eland", k=5).collect()
    eland = sorted(r[0] for r in _expected_facts()[0] if r[11] == "Eland")
    assert [r.response_id for r in rows] == eland[:5]
    assert all(r.comp_adjusted is None for r in rows)


def test_rollup_of_a_region_without_facts_is_one_total_row(built):
    rows = A.region_rollup(built.warehouse, region="Nowhere", label="TOTAL").collect()
    assert [(r.sub_region, r.n, r.med_adj) for r in rows] == [("TOTAL", 0, None)]


def test_rollup_total_is_not_a_median_of_medians(built):
    rows = {(r.region, r.sub_region): r for r in A.geo_rollup(built.warehouse).collect()}
    world = rows[("** MONDO **", "(tutte)")]
    facts = sorted(float(r.comp_adjusted) for r in fact_build_rows(built.warehouse).collect() if r.comp_adjusted is not None)
    n = len(facts)
    assert world.n == n
    assert world.med_adj == int((facts[(n - 1) // 2] + facts[n // 2]) / 2 + 0.5)


def test_cohorts_need_both_sizes(built):
    wh = built.warehouse
    both = A.remote_vs_inperson(wh, min_n=1).collect()
    assert both and all(r.n_remote >= 1 and r.n_inperson >= 1 for r in both)
    assert A.remote_vs_inperson(wh, min_n=10**6).count() == 0
    assert A.cohort_medians(wh).count() == len({r.region for r in both})


def test_ranks_share_ties_and_leave_gaps(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 10.0), ("c", 5.0), ("d", 10.4), ("e", 10.2)], "k string, m double")
    got = {r.k: r.r for r in df.withColumn("r", A.rank_desc("m")).collect()}
    assert got == {"d": 1, "e": 2, "a": 3, "b": 3, "c": 5}


def test_constraint_checks_count_each_violation(spark):
    dim = spark.createDataFrame([(1, "x", "ABC"), (1, "y", "ABC"), (2, None, "ABCD")], "k int, label string, code string")
    fact = spark.createDataFrame([(1, 1), (2, 2), (3, 9)], "id int, k int")
    specs = [
        TableSpec("dim", dim, key=["k"], required=["label"], row_checks={"len3": F.length("code") != 3}),
        TableSpec("fact", fact, key=["id"], references=[Reference(["k"], dim.select("k").distinct(), ["k"], "dim")]),
    ]
    report = check_report(specs)
    d = {(r.table_name, r.check): r.n_violations for r in check_details(report).collect()}
    assert d[("dim", "unique_key(k)")] == 1
    assert d[("dim", "not_null(label)")] == 1
    assert d[("dim", "len3")] == 1
    assert d[("fact", "references(dim)")] == 1
    s = {r.table_name: r.n_violations for r in check_summary(report).collect()}
    assert s == {"dim": 2, "fact": 1}


def test_a_build_that_breaks_a_key_writes_nothing(spark, raw_folder):
    src = RawSources.load(spark, raw_folder)
    # The same response id with different content: the fact key would repeat.
    clash = src.survey.where(F.col("ResponseId") == 9).withColumn("Age", F.lit("35-44"))
    root = scratch_path(spark, "refused")
    with pytest.raises(WarehouseValidationError):
        rebuild_warehouse(spark, src.with_survey(src.survey.unionByName(clash)), root)
    assert not os.path.exists(root.replace("file:", ""))


def _write_raw(spark, folder, survey, cost=COST):
    for name, rows, schema in (
        ("survey_responses", survey, SURVEY_SCHEMA),
        ("country_master", MASTER, MASTER_SCHEMA),
        ("cost_indices", cost, COST_SCHEMA),
        ("name_rules", RULES, RULES_SCHEMA),
    ):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(os.path.join(folder, f"{name}.parquet"))


def test_a_lasting_warehouse_is_reused_until_its_input_changes(spark):
    folder, root = tempfile.mkdtemp(prefix="starmart-raw-"), scratch_path(spark, "lasting")
    rows = _survey_rows()
    _write_raw(spark, folder, rows[:200])
    first = warehouse_for(spark, folder, root)
    # What a later application does: nothing is open yet.
    warehouse_module._OPENED.clear()
    again = warehouse_for(spark, folder, root)
    assert latest_manifest(spark, root).select("path").distinct().count() == 12
    assert all_manifests(spark, root).select("build_id").distinct().count() == 1
    spark.createDataFrame(rows[200:], SURVEY_SCHEMA).write.mode("append").parquet(f"{folder}/survey_responses.parquet")
    after = warehouse_for(spark, folder, root)
    assert superseded_builds(spark, root).select("build_id").distinct().count() == 1
    assert changed_facts(first, again).count() == 0
    old, new = ({r.response_id for r in wh.fact.collect()} for wh in (first, after))
    changes = {r.response_id: r.change for r in changed_facts(first, after).collect()}
    assert changes == {**dict.fromkeys(new - old, "added"), **dict.fromkeys(old - new, "removed")}
    assert new == {r[0] for r in _expected_facts()[0]}


def test_a_refused_build_reports_every_bad_row_once(spark):
    folder, root = tempfile.mkdtemp(prefix="starmart-raw-"), scratch_path(spark, "refused")
    rows = _survey_rows()
    clash = list(rows[8])
    clash[3] = "35-44"  # the same response id with another age
    _write_raw(spark, folder, [*rows, tuple(clash)])
    found = {r.table_name: r.n_violations for r in validation_for(spark, folder, root).collect()}
    assert len(found) == 12
    assert {t: n for t, n in found.items() if n} == {"fact_survey_response": 1}
    with pytest.raises(FileNotFoundError):
        latest_manifest(spark, root)


def test_one_row_that_repeats_two_unique_values_counts_once(spark):
    rows = spark.createDataFrame([(1, "x", "a"), (2, "x", "a"), (3, "y", None), (4, "z", None)], "k int, u string, v string")
    report = check_report([TableSpec("t", rows, key=["k"], unique=[["u"], ["v"]])])
    assert [r.n_violations for r in check_summary(report).collect()] == [1]


@pytest.mark.parametrize("ids", [[1, 2, 3], [1, 2, 2], [1, 3, 3], [2, 3, 4], [1, 2, None]])
def test_large_tables_report_the_same_without_a_sort(spark, ids):
    rows = spark.createDataFrame([(i, n) for n, i in enumerate(ids)], "id int, other int")
    plain = TableSpec("t", rows, key=["id"], unique=[["other"]])
    large = TableSpec("t", rows, key=["id"], unique=[["other"]], large=True, numbered="id", n_rows=3)
    assert check_report([large]).collect() == check_report([plain]).collect()
    if ids == [1, 2, 3]:
        plan = check_report([large])._jdf.queryExecution().toString()
        assert "Window" not in plan and "Sort" not in plan


@pytest.mark.parametrize("lists", [[(1, ["a", "b"]), (2, ["a"]), (3, None)], [(1, ["a", "a"]), (2, ["b"])], [(1, ["a"]), (1, ["a"])]])
def test_entries_of_numbered_lists_are_compared_within_their_list(spark, lists):
    listed = spark.createDataFrame(lists, "id int, listed array<string>")
    pairs = listed.select("id", F.explode("listed").alias("entry"))
    plain = TableSpec("t", pairs, key=["id", "entry"])
    large = TableSpec("t", pairs, key=["id", "entry"], large=True, numbered="id", n_rows=len(lists), lists=listed)
    assert check_report([large]).collect() == check_report([plain]).collect()
    assert has_repeats(large) == (len(lists) == 2)


def test_only_answers_with_a_repeated_id_are_compared(spark):
    rows = _survey_rows()[:20]
    other_pay = (*rows[3][:14], 5.0, *rows[3][15:])
    nameless = (None, *rows[4][1:])
    survey = spark.createDataFrame([*rows, rows[2], rows[2], other_pay, nameless, nameless], SURVEY_SCHEMA)
    got = distinct_answers(survey)
    assert sorted(map(repr, got.collect())) == sorted(map(repr, distinct_survey(survey).collect()))
    # Columns that nobody asks for are not read for answers that occur once.
    pay = got.select("ConvertedCompYearly")._jdf.queryExecution().optimizedPlan().toString()
    assert pay.count("Aggregate") == 1 and got.count() == 22


def test_exports_are_parsed_once_for_a_build(spark, raw_folder):
    src, zone = RawSources.load(spark, raw_folder), scratch_path(spark, "zone")
    for name, table in {"public": src.survey, "continent": src.master, "cost": src.cost}.items():
        write_csv(table, f"{zone}/{name}/{name}.csv")
    got = load_exports(spark, f"{zone}/public", f"{zone}/continent", f"{zone}/cost", src.rules).survey
    assert all(not path.endswith(".csv") for path in got.inputFiles())
    assert sorted(map(repr, got.collect())) == sorted(map(repr, src.survey.select(*got.columns).collect()))


def test_a_repeated_cost_name_without_a_country_fails_the_build(spark, raw_folder):
    src = RawSources.load(spark, raw_folder)
    twice = spark.createDataFrame([(8, "Zland", *[1.0] * 6), (9, "Zland ", *[2.0] * 6)], COST_SCHEMA)
    broken = RawSources(src.survey, src.master, src.cost.unionByName(twice), src.rules)
    with pytest.raises(DuplicateNameError, match="Zland"):
        rebuild_warehouse(spark, broken, scratch_path(spark, "repeated-cost"))


def test_sql_values_are_bound_not_pasted(built):
    text = "SELECT count(*) AS n FROM dim_geography WHERE country_name = :name"
    counts = [warehouse_sql(built.warehouse, text, name=n).first().n for n in ("Bland", "x' OR '1'='1")]
    assert counts == [1, 0]


def test_pay_benchmark_widens_the_peers_of_small_groups(built):
    facts = fact_build_rows(built.warehouse).collect()
    got = {r.response_id: r for r in A.pay_benchmark(built.warehouse, min_peers=10).collect()}
    assert set(got) == {f.response_id for f in facts}
    for f in facts:
        for level, columns in A.PEER_LEVELS.items():
            pay = sorted(float(p.comp_usd) for p in facts if all(p[c] == f[c] for c in columns))
            if len(pay) >= 10 or level == "country":
                break
        r = got[f.response_id]
        assert (r.peer_level, r.n_peers) == (level, len(pay))
        assert r.share_below == sum(p < float(f.comp_usd) for p in pay) / len(pay)
        assert r.peer_median == (pay[(len(pay) - 1) // 2] + pay[len(pay) // 2]) / 2


def test_relocation_scales_the_median_by_the_indices(built):
    facts = [f for f in fact_build_rows(built.warehouse).collect() if f.comp_adjusted is not None]
    pay = {c: sorted(float(f.comp_usd) for f in facts if f.country_name == c) for c in ("Aland", "Bland")}
    middle = (pay["Aland"][(len(pay["Aland"]) - 1) // 2] + pay["Aland"][len(pay["Aland"]) // 2]) / 2
    got = {(r.origin, r.destination): r for r in A.relocation_pay(built.warehouse, min_n=1).collect()}
    assert set(got) == {("Aland", "Bland"), ("Bland", "Aland")}
    move = got["Aland", "Bland"]  # half as dear
    assert move.needed_usd == int(middle / 2 + 0.5)
    assert move.share_reaching == sum(p >= move.needed_usd for p in pay["Bland"]) / len(pay["Bland"])


def test_lost_spellings_get_the_closest_country(spark, raw_folder):
    src = RawSources.load(spark, raw_folder)
    typos = [(*r[:11], name, *r[12:]) for r, name in zip(_survey_rows(), ["BLAND", " Republik of Aland", "Elan"], strict=False)]
    src = src.with_survey(spark.createDataFrame([*typos, typos[0]], SURVEY_SCHEMA))
    got = {(r.source, r.spelling): (r.n_rows, r.suggested_name, r.distance) for r in alias_suggestions(src, geography_dimension(src)).collect()}
    assert got == {
        ("survey", "BLAND"): (1, "Bland", 0),
        ("survey", "Republik of Aland"): (1, "Aland", 1),
        ("survey", "Elan"): (1, "Eland", 1),
    }
