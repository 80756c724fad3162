"""Column functions and reconciliation operators on hand-computed edge cases."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from starmart.functions.numeric import experience_band, round_cents, round_whole, years_from_text
from starmart.functions.text import null_missing, split_list, strip_ws
from starmart.operators.reconcile import canonicalize, exclude_values, patch_values


def _one_col(spark, values, ddl="v string"):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_strip_removes_unicode_whitespace(spark):
    df = _one_col(spark, ["\t  Italy 　\n", "   ", "a b"])
    assert [r[0] for r in df.select(strip_ws("v")).collect()] == ["Italy", "", "a b"]


def test_trimming_knows_all_spaces_without_a_regular_expression(spark):
    codes = [c for c in range(1, 0x10000) if not 0xD800 <= c < 0xE000]
    df = _one_col(spark, [f"{chr(c)}a b{chr(c)}" for c in codes])
    assert df.where(strip_ws("v") != F.regexp_replace("v", r"(?U)^\s+|\s+$", "")).isEmpty()
    plan = df.select(strip_ws("v"), split_list("v"))._jdf.queryExecution().optimizedPlan().toString()
    assert "regexp" not in plan


def test_missing_tokens_are_exact_matches(spark):
    df = _one_col(spark, ["NA", " NA", "N/A", "", "nan", "Nan", None, "value"])
    got = [r[0] for r in df.select(null_missing("v")).collect()]
    assert got == [None, " NA", None, None, None, "Nan", None, "value"]


def test_years_parse_and_bands(spark):
    df = _one_col(spark, ["Less than 1 year", "More than 50 years", "2.7", None, "18.5", "3"])
    rows = df.select(years_from_text("v").alias("y")).select("y", experience_band("y").alias("b")).collect()
    assert [(r.y, r.b) for r in rows] == [
        (0, "Junior (0-2)"),
        (51, "Expert (11+)"),
        (2, "Junior (0-2)"),
        (None, "Unknown"),
        (18, "Expert (11+)"),
        (3, "Mid (3-5)"),
    ]


def test_band_boundaries(spark):
    df = spark.createDataFrame([(v,) for v in [2, 3, 5, 6, 10, 11, None]], "y int")
    assert [r[0] for r in df.select(experience_band("y")).collect()] == [
        "Junior (0-2)", "Mid (3-5)", "Mid (3-5)", "Senior (6-10)", "Senior (6-10)", "Expert (11+)", "Unknown",
    ]


def test_years_junk_fails_the_job(spark):
    for junk in ["abc", "5d", "5f", "0x1p3", "NaN", ""]:
        with pytest.raises(PySparkException):
            _one_col(spark, [junk]).select(years_from_text("v")).collect()


def test_cents_rounding_is_half_even_on_the_scaled_double(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (51234.125,), (1.015,)], "x double")
    got = [r[0] for r in df.select(round_cents("x")).collect()]
    assert got == [Decimal("0.12"), Decimal("0.38"), Decimal("51234.12"), Decimal("1.01")]


def test_whole_rounding_is_half_away_from_zero(spark):
    df = spark.createDataFrame([(100.5,), (101.5,), (100.49999999999999,), (2.4,)], "x double")
    assert [r[0] for r in df.select(round_whole("x")).collect()] == [101, 102, 101, 2]


def test_adjusted_measure(spark):
    df = spark.createDataFrame([(50000.0, 50.0), (50000.0, None), (50000.0, 0.0)], "x double, idx double")
    adj = round_cents(F.try_divide(F.col("x"), F.col("idx") / F.lit(100.0)))
    assert [r[0] for r in df.select(adj).collect()] == [Decimal("100000.00"), None, None]


def test_split_list_strips_and_drops_empty_entries(spark):
    df = _one_col(spark, ["Go; Go;;C", None, " ; ", "Rust"])
    got = [r[0] for r in df.select(F.array_distinct(split_list("v"))).collect()]
    assert got == [["Go", "C"], None, [], ["Rust"]]


def _rules(spark, rows):
    return spark.createDataFrame(rows, "match_value string, replacement string")


def test_canonicalize_is_exact_and_one_hop(spark):
    df = _one_col(spark, [" Viet Nam ", "viet nam", "Italy", None, "A"])
    aliases = _rules(spark, [("Viet Nam", "Vietnam"), ("A", "B"), ("B", "C")])
    got = {r.v: r.c for r in canonicalize(df, "v", aliases, "c").collect()}
    assert got == {" Viet Nam ": "Vietnam", "viet nam": "viet nam", "Italy": "Italy", None: None, "A": "B"}


def test_deny_list_uses_the_raw_value_and_keeps_nulls(spark):
    df = _one_col(spark, ["Nomadic", " Nomadic", None, "Italy"])
    kept = exclude_values(df, "v", _rules(spark, [("Nomadic", None)]))
    assert sorted(kept.collect(), key=lambda r: str(r.v)) == sorted(
        [r for r in df.collect() if r.v != "Nomadic"], key=lambda r: str(r.v)
    )


def test_patch_changes_only_the_matching_code(spark):
    df = spark.createDataFrame([("South Korea", "PRK"), ("Korea, Republic of", "KOR")], "name string, code string")
    out = patch_values(df, "code", "name", _rules(spark, [("PRK", "North Korea")]), flag="patched")
    got = {r.code: (r.name, r.patched) for r in out.collect()}
    assert got == {"PRK": ("North Korea", True), "KOR": ("Korea, Republic of", False)}
