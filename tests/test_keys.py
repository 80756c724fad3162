"""Surrogate keys: gap-free, ordered, independent of partitioning."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from starmart.operators.keys import dense_keys, sequential_keys
from starmart.operators.quantiles import complement_medians


def test_sequential_keys_follow_order_and_survive_repartitioning(spark):
    rng = random.Random(5)
    ids = rng.sample(range(10**12), 3000)
    df = spark.createDataFrame([(i,) for i in ids], "rid long")
    expected = {rid: k + 1 for k, rid in enumerate(sorted(ids))}
    for parts in (1, 7, 23):
        keyed = sequential_keys(df.repartition(parts), "rid", "key")
        got = {r.rid: r.key for r in keyed.collect()}
        assert got == expected


def test_grouped_sequential_keys_restart_per_group(spark):
    rows = [("hot", i) for i in range(0, 5000, 2)] + [("a", 7), ("a", 3), ("b", 1)]
    df = spark.createDataFrame(rows, "g string, v long").repartition(5)
    got = {(r.g, r.v): r.k for r in sequential_keys(df, "v", "k", partition_by=["g"]).collect()}
    for g in ("hot", "a", "b"):
        values = sorted(v for gg, v in rows if gg == g)
        assert [got[(g, v)] for v in values] == list(range(1, len(values) + 1))


def test_dense_keys_per_partition(spark):
    df = spark.createDataFrame([("d", "b"), ("d", "Z"), ("e", "x")], "dim string, label string")
    got = {(r.dim, r.label): r.k for r in dense_keys(df, [F.col("label")], "k", start=1, partition_by=["dim"]).collect()}
    assert got == {("d", "Z"): 1, ("d", "b"): 2, ("e", "x"): 1}


def _median(vals):
    vals = sorted(vals)
    n = len(vals)
    if n == 0:
        return None
    return (vals[(n - 1) // 2] + vals[n // 2]) / 2


def test_complement_medians_match_brute_force(spark):
    rng = random.Random(11)
    values = {i: float(rng.choice([10, 20, 20, 30]) + rng.randint(0, 50)) for i in range(400)}
    members = set()
    for i in values:
        for g in ("hot", "cold", "mid"):
            p = {"hot": 0.8, "cold": 0.05, "mid": 0.5}[g]
            if rng.random() < p:
                members.add((g, i))
    members.add(("all", 0))
    members.update(("everyone", i) for i in values)
    vdf = spark.createDataFrame(list(values.items()), "id long, v double")
    mdf = spark.createDataFrame(sorted(members), "g string, id long")
    got = {r.g: r for r in complement_medians(vdf, mdf, "id", "v", "g").collect()}
    for g in {g for g, _ in members}:
        ids = {i for gg, i in members if gg == g}
        others = [v for i, v in values.items() if i not in ids]
        assert got[g].n_members == len(ids)
        assert got[g].n_others == len(others)
        want = _median(others)
        if want is None:
            assert got[g].med_others is None
        else:
            assert abs(got[g].med_others - want) < 1e-9, g
