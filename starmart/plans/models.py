"""Inference over the warehouse: bootstrap intervals and a pay model.

Both run as Spark jobs over the analysable facts. Resampling weights come
from a hash of (response id, replicate, seed), so a rerun or a re-run task
draws the same sample; the pay model trains with Spark MLlib, whose
optimiser aggregates across partitions.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import round_whole
from starmart.operators.quantiles import Quantile, exact_quantiles, resampled_medians
from starmart.plans.views import fact_geo_view, language_facts
from starmart.plans.warehouse import Warehouse


def poisson_weight(u: F.Column) -> F.Column:
    """A Poisson(1) draw from a uniform value: how many values of its distribution function ``u`` reaches."""
    below, term, k = [], math.exp(-1.0), 0
    total = term
    while total + term > total:  # up to the last draw that a double can tell from 1
        below.append(total)
        k += 1
        term /= k
        total += term
    return sum(((u >= x).cast("int") for x in below), F.lit(0))


def _uniform(*cols: F.Column) -> F.Column:
    """A uniform value in [0, 1) from a 64-bit hash of the columns."""
    bits = F.xxhash64(*cols).bitwiseAND(F.lit((1 << 53) - 1))
    return bits.cast("double") / F.lit(float(1 << 53))


def median_bootstrap_intervals(
    wh: Warehouse, replicates: int = 40, min_n: int = 30, level: float = 0.9, seed: int = 20260615
) -> DataFrame:
    """Per country: exact median, its bootstrap interval, and the rank with its interval.

    Each replicate reweights every fact by a Poisson(1) draw; the replicate
    median is exact over the reweighted facts, and countries are ranked
    within each replicate.
    """
    facts = fact_geo_view(wh).select("response_id", "country_name", "comp_adjusted")
    point = exact_quantiles(facts, ["country_name"], [Quantile("med", "comp_adjusted", 0.5)])
    point = point.where(F.col("n") >= min_n)
    kept = facts.join(point.select("country_name"), "country_name", "inner")

    def resample(rows: DataFrame) -> DataFrame:
        reps = rows.withColumn("replicate", F.explode(F.sequence(F.lit(0), F.lit(replicates - 1))))
        drawn = reps.withColumn("_u", _uniform(F.col("response_id"), F.col("replicate"), F.lit(seed)))
        return drawn.withColumn("_w", poisson_weight(F.col("_u")))

    rep_med = resampled_medians(kept, ["country_name"], "comp_adjusted", resample, "replicate", "_w", "med")
    w = Window.partitionBy("replicate").orderBy(F.col("med").desc())
    rep_med = rep_med.withColumn("rank", F.rank().over(w).cast("double"))
    lo_p, hi_p = (1.0 - level) / 2.0, (1.0 + level) / 2.0
    # Each country has one row per replicate, so these groups are small.
    intervals = rep_med.groupBy("country_name").agg(
        F.percentile("med", F.lit(lo_p)).alias("ci_low"),
        F.percentile("med", F.lit(hi_p)).alias("ci_high"),
        F.percentile("rank", F.lit(lo_p)).alias("rank_low"),
        F.percentile("rank", F.lit(hi_p)).alias("rank_high"),
        F.count(F.lit(1)).alias("replicates"),
    )
    ranked = point.withColumn("rank_real", F.rank().over(Window.orderBy(F.col("med").desc())).cast("int"))
    return ranked.join(intervals, "country_name", "left").select(
        "country_name",
        F.col("n").cast("long").alias("n"),
        round_whole(F.col("med")).alias("med_adj"),
        "ci_low",
        "ci_high",
        "rank_real",
        "rank_low",
        "rank_high",
        F.col("replicates").cast("long").alias("replicates"),
    )


def _model_frame(wh: Warehouse) -> DataFrame:
    labels = ["experience_band", "devtype_name", "work_mode"]
    facts = fact_geo_view(wh, labels=labels, keep_fact_key=True)
    # One list per fact, at most the language dimension's size.
    langs = language_facts(wh, facts.select("fact_key")).groupBy("fact_key").agg(
        F.sort_array(F.collect_list("language_name")).alias("languages")
    )
    data = facts.join(langs, "fact_key", "left").withColumn(
        "languages", F.coalesce(F.col("languages"), F.array().cast("array<string>"))
    )
    return data.withColumn("label", F.log(F.col("comp_adjusted").cast("double")))


def pay_model(wh: Warehouse, test_percent: int = 20, seed: int = 7, reg: float = 0.01) -> DataFrame:
    """Fit log adjusted pay on country, experience, role, work mode and languages.

    Returns one row per country: the estimated pay of the most common
    profile (experience band, role, work mode, no language), with the
    held-out R² and log-scale RMSE of the model and of a per-country-median
    baseline, so its accuracy can be judged.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.evaluation import RegressionEvaluator
    from pyspark.ml.feature import CountVectorizer, OneHotEncoder, StringIndexer, VectorAssembler
    from pyspark.ml.regression import LinearRegression

    data = _model_frame(wh)
    is_test = F.pmod(F.xxhash64(F.col("response_id"), F.lit(seed)), F.lit(100)) < F.lit(test_percent)
    train, test = data.where(~is_test), data.where(is_test)
    cats = ["country_name", "experience_band", "devtype_name", "work_mode"]
    stages = [StringIndexer(inputCol=c, outputCol=f"{c}_ix", handleInvalid="keep") for c in cats]
    stages.append(OneHotEncoder(inputCols=[f"{c}_ix" for c in cats], outputCols=[f"{c}_oh" for c in cats], handleInvalid="keep"))
    stages.append(CountVectorizer(inputCol="languages", outputCol="lang_vec", binary=True))
    stages.append(VectorAssembler(inputCols=[f"{c}_oh" for c in cats] + ["lang_vec"], outputCol="features"))
    stages.append(LinearRegression(featuresCol="features", labelCol="label", regParam=reg, elasticNetParam=0.0))
    model = Pipeline(stages=stages).fit(train)

    scored = model.transform(test)
    r2 = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="r2").evaluate(scored)
    rmse = RegressionEvaluator(labelCol="label", predictionCol="prediction", metricName="rmse").evaluate(scored)
    base = train.groupBy("country_name").agg(F.percentile("label", F.lit(0.5)).alias("baseline"))
    base_scored = test.join(base, "country_name", "inner")
    base_r2 = RegressionEvaluator(labelCol="label", predictionCol="baseline", metricName="r2").evaluate(base_scored)
    base_rmse = RegressionEvaluator(labelCol="label", predictionCol="baseline", metricName="rmse").evaluate(base_scored)

    def mode(col: str) -> str:
        return train.groupBy(col).count().orderBy(F.col("count").desc(), F.col(col)).first()[col]

    profile = {c: mode(c) for c in ("experience_band", "devtype_name", "work_mode")}
    countries = train.select("country_name").distinct()
    grid = countries.select(
        "country_name",
        *[F.lit(v).alias(c) for c, v in profile.items()],
        F.array().cast("array<string>").alias("languages"),
    )
    estimates = model.transform(grid)
    return estimates.select(
        "country_name",
        *profile.keys(),
        F.exp(F.col("prediction")).alias("estimated_adj_pay"),
        F.lit(r2).alias("r2_test"),
        F.lit(rmse).alias("rmse_log_test"),
        F.lit(base_r2).alias("baseline_r2_test"),
        F.lit(base_rmse).alias("baseline_rmse_log_test"),
    )
