"""Exact quantiles against a brute-force answer on small, awkward inputs."""

from __future__ import annotations

import random
from decimal import Decimal

from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.quantiles import (
    Quantile,
    counts_around_medians,
    exact_quantiles,
    median,
    resampled_medians,
    weighted_medians,
)


def _brute(values, p):
    vals = sorted(v for v in values if v is not None)
    if not vals:
        return None
    pos = p * (len(vals) - 1)
    lo = int(pos // 1)
    hi = -int(-pos // 1)
    frac = pos - lo
    if frac == 0:
        return vals[lo]
    return vals[lo] + (vals[hi] - vals[lo]) * frac


def test_median_of_two_is_their_mean(spark):
    df = spark.createDataFrame([("a", Decimal("100.00")), ("a", Decimal("101.00"))], "g string, x decimal(12,2)")
    row = exact_quantiles(df, ["g"], [median("m", "x")]).collect()[0]
    assert row["n"] == 2
    assert row["m"] == 100.5


def test_skewed_groups_with_ties_match_brute_force(spark):
    rng = random.Random(7)
    rows = []
    # One hot group with heavy ties, several small ones, one all-NULL group.
    for _ in range(20000):
        rows.append(("hot", float(rng.choice([100, 100, 100, 250, 999])) + rng.random() * (rng.random() < 0.3)))
    for g in range(30):
        for _ in range(rng.randint(1, 40)):
            rows.append((f"g{g}", rng.uniform(-5, 5)))
    rows.append(("empty", None))
    rows.append((None, 3.0))
    rows.append((None, 4.0))
    df = spark.createDataFrame(rows, "g string, x double").repartition(7)
    probs = [0.0, 0.01, 0.25, 0.5, 0.99, 1.0]
    qs = [Quantile(f"q{i}", "x", p) for i, p in enumerate(probs)]
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], qs).collect()}
    groups = {}
    for g, x in rows:
        groups.setdefault(g, []).append(x)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == len(vals)
        for i, p in enumerate(probs):
            want, have = _brute(vals, p), got[g][f"q{i}"]
            if want is None:
                assert have is None
            else:
                assert abs(have - want) <= 1e-9 * max(1.0, abs(want)), (g, p, have, want)


def test_rows_count_as_often_as_their_frequency_says(spark):
    rows = [("a", 1.0, 3), ("a", 2.0, 1), ("a", 10.0, 3), ("a", 7.0, 0), ("b", -4.0, 1), ("b", -2.0, 1)]
    df = spark.createDataFrame(rows, "g string, x double, times int")
    got = {r.g: (r.n, r.m) for r in exact_quantiles(df, ["g"], [median("m", "x")], frequency="times").collect()}
    assert got == {"a": (7, 2.0), "b": (2, -3.0)}


def test_global_quantiles_and_spark_percentile_agree(spark):
    rng = random.Random(3)
    vals = [rng.lognormvariate(10, 1) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], T.StructType([T.StructField("x", T.DoubleType())]))
    qs = [Quantile("lo", "x", 0.01), Quantile("hi", "x", 0.99)]
    got = exact_quantiles(df, [], qs).collect()[0]
    ref = df.select(F.percentile("x", 0.01).alias("lo"), F.percentile("x", 0.99).alias("hi")).collect()[0]
    assert abs(got["lo"] - ref["lo"]) < 1e-6
    assert abs(got["hi"] - ref["hi"]) < 1e-6
    assert got["n"] == 5000


def test_global_quantile_of_no_rows_is_null(spark):
    df = spark.createDataFrame([], "x double")
    row = exact_quantiles(df, [], [median("m", "x")]).collect()[0]
    assert row["n"] == 0 and row["m"] is None


def test_quantiles_of_two_columns_equal_spark_percentile_on_real_facts(spark, sf001):
    from starmart.plans.views import fact_geo_view
    from starmart.plans.warehouse import warehouse_for

    facts = fact_geo_view(warehouse_for(spark, sf001), labels=["work_mode"])
    qs = [Quantile("m_adj", "comp_adjusted", 0.5), Quantile("m_usd", "comp_usd", 0.5), Quantile("q1", "comp_adjusted", 0.25)]
    keys = ["region", "work_mode"]
    plain = facts.groupBy(*keys).agg(
        F.count("*").alias("n"), *[F.percentile(F.col(q.column).cast("double"), q.p).alias(q.name) for q in qs]
    )
    want = {(r.region, r.work_mode): r for r in plain.collect()}
    got = {(r.region, r.work_mode): r for r in exact_quantiles(facts, keys, qs).collect()}
    assert set(got) == set(want)
    for k, row in want.items():
        assert got[k].n == row.n
        for q in qs:
            assert abs(got[k][q.name] - row[q.name]) < 1e-5


def test_equal_medians_tie(spark):
    # Made-up pay: each pair of groups has the same mean of its two values, split differently.
    rows = []
    for i in range(60):
        middle = 50_000_00 + 7_919 * i
        rows += [(2 * i, Decimal(middle - 1) / 100), (2 * i, Decimal(middle + 2) / 100)]
        rows += [(2 * i + 1, Decimal(middle - 33_333) / 100), (2 * i + 1, Decimal(middle + 33_334) / 100)]
    df = spark.createDataFrame(rows, "g int, v decimal(14,2)")
    got = {r.g: r.m for r in exact_quantiles(df, ["g"], [median("m", "v")]).collect()}
    assert all(got[2 * i] == got[2 * i + 1] for i in range(60))


def test_weighted_medians_match_brute_force(spark):
    rng = random.Random(11)
    # Weights are eighths, so that halves are met exactly; some values lie in one step, some are negative.
    rows = [("hot", rng.choice([1000.0, 1000.1, 1000.2, 5.0, -7.0]), rng.randint(0, 8) / 8) for _ in range(3000)]
    rows += [(f"g{g}", rng.uniform(-5, 5), rng.randint(1, 8) / 8) for g in range(20) for _ in range(rng.randint(1, 9))]
    rows += [(None, 3.0, 0.5), (None, 4.0, 0.5), ("hot", None, 900.0)]
    df = spark.createDataFrame(rows, "g string, x double, w double").repartition(5)
    got = {r.g: r.m for r in weighted_medians(df, ["g"], "x", "w", "m").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        mine = sorted((x, w) for of, x, w in rows if of == g and x is not None)
        upto, half = 0.0, sum(w for _, w in mine) / 2
        for x, w in mine:
            upto += w
            if upto >= half:
                want[g] = x
                break
    assert got == want


def test_resampled_medians_equal_those_of_all_resampled_rows(spark):
    rows = spark.range(4000).selectExpr("id", "if(id % 3 = 0, 'a', 'b') AS g", "CAST(exp(id % 997 / 100) AS DECIMAL(12,2)) AS v")
    resampled = []

    def resample(df):
        resampled.append(df)
        return df.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(6)))).withColumn("w", F.pmod(F.xxhash64("id", "rep"), F.lit(3)))

    got = resampled_medians(rows, ["g"], "v", resample, "rep", "w", "med").collect()
    want = exact_quantiles(resample(rows), ["g", "rep"], [median("med", "v")], count_name=None, frequency="w").collect()
    assert len(got) == 14 and sorted(got) == sorted(want)
    assert resampled[1].count() < 400  # values are looked up near the medians only


def test_overlapping_groups_keep_their_medians_in_few_counts(spark):
    df = spark.range(1, 20_001).select((F.col("id") * 7).cast("decimal(12,2)").alias("x"))

    def spread(rows):  # group g holds the rows whose number is a multiple of g, so group 1 holds all
        number = (F.col("x") / 7).cast("long")
        return rows.select("*", F.explode(F.array(*[F.lit(g) for g in range(1, 6)])).alias("g")).where(number % F.col("g") == 0)

    counts = counts_around_medians(df, spread, "g", "x", "times")
    assert counts.count() < spread(df).count() / 20
    assert {r.g: r.times for r in counts.groupBy("g").agg(F.sum("times").alias("times")).collect()} == {g: 20_000 // g for g in range(1, 6)}
    found = {r.g: r.m for r in exact_quantiles(counts, ["g"], [median("m", "x")], frequency="times").collect()}
    assert found == {g: _brute([7 * i for i in range(g, 20_001, g)], 0.5) for g in range(1, 6)}
