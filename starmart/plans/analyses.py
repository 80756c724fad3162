"""OLAP analyses of the salary warehouse.

Every analysis takes a ``Warehouse`` and parameters and returns a lazy
DataFrame. Medians are exact (see ``operators.quantiles``); ``n`` counts
facts; rounded medians (``med_*``) are whole numbers rounded half away
from zero, while ranks and premiums use the unrounded values. Sample-size
thresholds are query parameters, never part of the load.

Ranking windows run over aggregated rows (one per country, region or
language), never over facts.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions.numeric import UNKNOWN, round_whole
from starmart.operators import olap
from starmart.operators.olap import group_medians
from starmart.operators.quantiles import (
    Quantile,
    approx_quantiles,
    counted_quantiles,
    counts_below,
    exact_quantiles,
    median,
    weighted_medians,
)
from starmart.plans.kept import EVERYONE, EXPERIENCE, LANGUAGE, kept, kept_counts, pay_counts
from starmart.plans.views import decoded_facts, fact_geo_view, language_facts
from starmart.plans.warehouse import Warehouse
from starmart.runtime import stored

WORLD_LABEL = "** MONDO **"
ALL_LABEL = "(tutte)"
REMOTE = "Remote"
IN_PERSON = "In-person"
FULL_STACK = "Developer, full-stack"
FULL_TIME = "Employed, full-time"
JUNIOR = "Junior (0-2)"
MID = "Mid (3-5)"
SENIOR = "Senior (6-10)"
EXPERT = "Expert (11+)"
BANDS = (JUNIOR, MID, SENIOR, EXPERT)
DASHBOARD_THRESHOLDS = tuple(range(10, 201, 5))


rank_desc = olap.rank_groups
top_k = olap.top_k


def pay_medians(
    wh: Warehouse, keys: Sequence[str], measures: Mapping[str, str], dimension: str = EVERYONE, members: Sequence[str] | None = None
) -> DataFrame:
    """Exact medians over the counts of pay that are kept with the build (``plans.kept``).

    ``keys`` are geography columns and ``member``, the attribute's label.
    """
    counts = pay_counts(wh, dimension, [k for k in keys if k != "member"])
    if members is not None:
        counts = counts.where(F.col("member").isin(*members))
    return group_medians(counts, keys, measures, frequency="times")


def country_medians(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """Per country: n, unrounded and rounded medians of both measures, threshold applied."""
    return olap.min_support(pay_medians(wh, ["country_name"], {"med_usd": "comp_usd", "med_adj": "comp_adjusted"}), min_n)


def top_countries(wh: Warehouse, min_n: int = 30, k: int = 15) -> DataFrame:
    """Countries whose median cost-adjusted pay is highest."""
    m = country_medians(wh, min_n)
    return top_k(m, k, [F.col("med_adj").desc(), F.col("country_name").asc()]).select(
        "country_name", "n", "med_usd", "med_adj"
    )


def ranked_countries(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """Kept countries with both ranks (nominal and real) and places gained."""
    m = country_medians(wh, min_n)
    return (
        m.withColumn("rank_nominal", rank_desc("med_usd_raw"))
        .withColumn("rank_real", rank_desc("med_adj_raw"))
        .withColumn("places_gained", olap.rank_shift("rank_nominal", "rank_real"))
    )


def nominal_vs_real_rank(wh: Warehouse, min_n: int = 30, k: int = 20) -> DataFrame:
    r = ranked_countries(wh, min_n)
    order = [F.col("places_gained").desc(), F.col("med_adj").desc(), F.col("country_name").asc()]
    return top_k(r, k, order).select(
        "country_name", "n", "med_usd", "med_adj", "rank_nominal", "rank_real", "places_gained"
    )


def rank_climbers(wh: Warehouse, min_n: int = 30, k: int = 8) -> DataFrame:
    r = ranked_countries(wh, min_n)
    order = [F.col("places_gained").desc(), F.col("country_name").asc()]
    return top_k(r, k, order).select("country_name", "n", "rank_nominal", "rank_real", "places_gained")


def _rollup(counts: DataFrame, levels: Sequence[str]) -> DataFrame:
    """Exact adjusted-pay medians at every level of ``levels`` (see ``olap.rollup_medians``)."""
    return olap.rollup_medians(counts, levels, "comp_adjusted", out="med_adj", frequency="times")


def geo_rollup(wh: Warehouse) -> DataFrame:
    """Sub-regions, region subtotals and a world total of median adjusted pay."""
    r = _rollup(pay_counts(wh, geo=["region", "sub_region"]), ["region", "sub_region"])
    return r.select(
        olap.grouping_label("region", "_level", 2, WORLD_LABEL),
        olap.grouping_label("sub_region", "_level", 1, ALL_LABEL),
        "n",
        "med_adj",
        F.col("_level"),
    ).orderBy(
        (F.col("_level") == 2).asc(), "region", (F.col("_level") == 1).asc(), F.col("med_adj").desc()
    ).drop("_level")


def region_rollup(wh: Warehouse, region: str = "Europe", label: str = "** TOTALE EUROPA **") -> DataFrame:
    """One region's sub-regions and their total; the slice comes before the roll-up."""
    counts = pay_counts(wh, geo=["region", "sub_region"]).where(F.col("region") == F.lit(region))
    r = _rollup(counts, ["sub_region"])
    return r.select(
        olap.grouping_label("sub_region", "_level", 1, label),
        "n",
        "med_adj",
        "_level",
    ).orderBy("_level", F.col("med_adj").desc()).drop("_level")


def experience_by_region(wh: Warehouse, min_n: int = 30) -> DataFrame:
    m = pay_medians(wh, ["member", "region"], {"med_adj": "comp_adjusted"}, EXPERIENCE).where(F.col("member") != UNKNOWN)
    return m.where(F.col("n") >= min_n).select(F.col("member").alias("experience_band"), "region", "n", "med_adj").orderBy(
        "experience_band", F.col("med_adj").desc()
    )


def _slice_ranking(wh: Warehouse, dimension: str, value: str, min_n: int, k: int) -> DataFrame:
    m = pay_medians(wh, ["country_name"], {"med_adj": "comp_adjusted"}, dimension, [value]).where(F.col("n") >= min_n)
    return top_k(m, k, [F.col("med_adj").desc(), F.col("country_name").asc()]).select("country_name", "n", "med_adj")


def devtype_drilldown(wh: Warehouse, devtype: str = FULL_STACK, min_n: int = 30, k: int = 10) -> DataFrame:
    return _slice_ranking(wh, "devtype", devtype, min_n, k)


def fulltime_robustness(wh: Warehouse, status: str = FULL_TIME, min_n: int = 30, k: int = 10) -> DataFrame:
    return _slice_ranking(wh, "employment", status, min_n, k)


def smoke_ranking(wh: Warehouse, min_n: int = 30, k: int = 10) -> DataFrame:
    m = pay_medians(wh, ["country_name"], {"med_adj": "comp_adjusted"}).where(F.col("n") >= min_n)
    return top_k(m, k, [F.col("med_adj").desc(), F.col("country_name").asc()]).select("country_name", "n", "med_adj")


def _cohorts(wh: Warehouse, dimension: str, cohorts: dict[str, str], keys: Sequence[str]) -> DataFrame:
    """Per group of ``keys``: count and exact median of each cohort (see ``olap.cohort_medians``)."""
    return olap.cohort_medians(pay_counts(wh, dimension, keys), keys, "member", cohorts, "comp_adjusted", frequency="times")


def remote_vs_inperson(wh: Warehouse, a: str = REMOTE, b: str = IN_PERSON, min_n: int = 30) -> DataFrame:
    c = _cohorts(wh, "remotework", {"remote": a, "inperson": b}, ["region"])
    c = c.where((F.col("n_remote") >= min_n) & (F.col("n_inperson") >= min_n))
    return c.select("region", "n_remote", "n_inperson", "med_remote", "med_inperson").orderBy(
        F.col("med_remote").desc()
    )


def cohort_medians(wh: Warehouse, a: str = REMOTE, b: str = IN_PERSON) -> DataFrame:
    c = _cohorts(wh, "remotework", {"remote": a, "inperson": b}, ["region"])
    return c.select("region", "med_remote", "med_inperson").orderBy(F.col("med_remote").desc_nulls_first())


def remote_premium_by_region(wh: Warehouse, min_n: int = 30) -> DataFrame:
    c = _cohorts(wh, "remotework", {"remote": REMOTE, "inperson": IN_PERSON}, ["region"])
    c = c.where((F.col("n_remote") >= min_n) & (F.col("n_inperson") >= min_n))
    return c.select(
        "region",
        "n_remote",
        "n_inperson",
        (F.try_divide(F.col("med_remote_raw"), F.col("med_inperson_raw")) - F.lit(1.0)).alias("premium"),
    )


def experience_premium_by_region(wh: Warehouse, min_n: int = 30) -> DataFrame:
    c = _cohorts(wh, EXPERIENCE, {"junior": JUNIOR, "expert": EXPERT}, ["region"])
    c = c.where((F.col("n_junior") >= min_n) & (F.col("n_expert") >= min_n))
    return c.select(
        "region",
        "n_junior",
        "n_expert",
        "med_junior",
        "med_expert",
        (F.try_divide(F.col("med_expert_raw"), F.col("med_junior_raw")) - F.lit(1.0)).alias("expert_premium"),
    )


def experience_region_matrix(wh: Warehouse, min_n: int = 30) -> DataFrame:
    bands = {"junior": JUNIOR, "mid": MID, "senior": SENIOR, "expert": EXPERT}
    c = _cohorts(wh, EXPERIENCE, bands, ["region"])
    return c.select(
        "region",
        *[F.when(F.col(f"n_{b}") >= min_n, F.col(f"med_{b}")).alias(f"med_{b}") for b in bands],
    )


def language_medians(wh: Warehouse, min_n: int = 200, keys: Sequence[str] = ()) -> DataFrame:
    """Per language (and ``keys``): facts listing it and their exact median adjusted pay."""
    m = pay_medians(wh, ["member", *keys], {"med_adj": "comp_adjusted"}, LANGUAGE).where(F.col("n") >= min_n)
    return m.withColumnRenamed("member", "language_name")


def language_ranking(wh: Warehouse, min_n: int = 200, k: int = 15) -> DataFrame:
    m = language_medians(wh, min_n)
    return top_k(m, k, [F.col("med_adj").desc(), F.col("language_name").asc()]).select(
        "language_name", "n", "med_adj"
    )


def language_by_region(wh: Warehouse, min_n: int = 30) -> DataFrame:
    return language_medians(wh, min_n, keys=["region"]).select("language_name", "region", "n", "med_adj")


def scorecard(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """Every country over the threshold, with medians and both ranks (unrounded inside)."""
    m = country_medians(wh, min_n)
    geo = wh.geography.select("country_name", "alpha3", "region")
    m = m.join(geo, "country_name", "inner")
    return m.withColumn("rank_nominal", rank_desc("med_usd_raw")).withColumn("rank_real", rank_desc("med_adj_raw"))


SCORECARD_COLUMNS = ("country_name", "alpha3", "region", "n", "med_usd", "med_adj", "rank_nominal", "rank_real")


def country_scorecard(wh: Warehouse, min_n: int = 30) -> DataFrame:
    return scorecard(wh, min_n).select(*SCORECARD_COLUMNS).orderBy(F.col("med_adj").desc(), "country_name")


def scorecard_top(wh: Warehouse, min_n: int = 30, k: int = 15) -> DataFrame:
    top = top_k(scorecard(wh, min_n), k, [F.col("med_adj").desc(), F.col("country_name").asc()])
    return top.select(*SCORECARD_COLUMNS).orderBy(F.col("med_adj").asc(), F.col("country_name").desc())


def country_focus(wh: Warehouse, country: str = "Varenland", min_n: int = 30) -> DataFrame:
    s = scorecard(wh, min_n).withColumn("places_gained", (F.col("rank_nominal") - F.col("rank_real")).cast("int"))
    return s.where(F.col("country_name") == F.lit(country)).select(*SCORECARD_COLUMNS, "places_gained")


def countries_above_threshold(wh: Warehouse, min_n: int = 30) -> DataFrame:
    sizes = pay_counts(wh).groupBy("country_name").agg(F.sum("times").alias("n"))
    return sizes.agg(F.count_if(F.col("n") >= F.lit(min_n)).cast("long").alias("n_countries"))


def threshold_sweep(wh: Warehouse, thresholds: Sequence[int] = DASHBOARD_THRESHOLDS) -> DataFrame:
    """Per threshold: qualifying countries and the leader by unrounded median.

    The per-country medians do not depend on the threshold, so they are
    computed once; the thresholds form a small literal table that is
    broadcast against them.
    """
    m = pay_medians(wh, ["country_name"], {"med_adj": "comp_adjusted"})
    t = m.sparkSession.createDataFrame([(int(x),) for x in thresholds], "min_n int")
    pairs = m.join(F.broadcast(t), F.col("n") >= F.col("min_n"), "inner")
    # Leader: highest median, ties by the smallest name.
    order = F.struct((F.lit(0.0) - F.col("med_adj_raw")).alias("neg"), F.col("country_name"))
    agg = pairs.groupBy("min_n").agg(
        F.count(F.lit(1)).cast("long").alias("n_countries"),
        F.min_by("country_name", order).alias("top_country"),
        F.min_by("med_adj_raw", order).alias("_top_raw"),
    )
    return t.join(agg, "min_n", "left").select(
        "min_n",
        F.coalesce(F.col("n_countries"), F.lit(0)).cast("long").alias("n_countries"),
        "top_country",
        round_whole(F.col("_top_raw")).alias("top_med_adj"),
    ).orderBy("min_n")


def dashboard_answers(wh: Warehouse, thresholds: Sequence[int] = DASHBOARD_THRESHOLDS) -> DataFrame:
    """The scorecard at every threshold (``min_n``) that the dashboard offers, kept with the build.

    Medians don't depend on the threshold; ranks count the countries that are
    left at it. Ask ``dashboard_answer`` for one threshold.
    """

    def compute() -> DataFrame:
        offered = wh.fact.sparkSession.createDataFrame([(int(n),) for n in thresholds], "min_n int")
        countries = scorecard(wh, min(thresholds)).drop("rank_nominal", "rank_real")
        rows = countries.join(F.broadcast(offered), F.col("n") >= F.col("min_n"))
        return (
            rows.withColumn("rank_nominal", olap.rank_groups("med_usd_raw", ["min_n"]))
            .withColumn("rank_real", olap.rank_groups("med_adj_raw", ["min_n"]))
            .select("min_n", *SCORECARD_COLUMNS)
        )

    return kept(wh, f"dashboard-{'-'.join(map(str, thresholds))}" if thresholds != DASHBOARD_THRESHOLDS else "dashboard", compute)


def dashboard_answer(wh: Warehouse, min_n: int) -> DataFrame:
    """The stored scorecard of one threshold, highest adjusted pay first; empty if no country reaches it."""
    if min_n not in DASHBOARD_THRESHOLDS:
        raise ValueError(f"no stored answer for {min_n}; there is one for each of {DASHBOARD_THRESHOLDS}")
    rows = dashboard_answers(wh).where(F.col("min_n") == min_n)
    return rows.select(*SCORECARD_COLUMNS).orderBy(F.col("med_adj").desc(), "country_name")


def star_detail(wh: Warehouse, country: str = "Varenland", k: int = 5) -> DataFrame:
    """Single facts of one country, decoded, highest adjusted pay first (NULL first)."""
    from starmart.plans.views import decoded_facts

    facts = decoded_facts(
        wh,
        labels=["experience_band", "devtype_name", "work_mode"],
        geo=("country_name", "sub_region", "col_index"),
    ).where(F.col("country_name") == F.lit(country))
    top = top_k(facts, k, [F.col("comp_adjusted").desc_nulls_first(), F.col("response_id").asc()])
    return top.select(
        "response_id", "country_name", "sub_region", "experience_band", "devtype_name", "work_mode",
        "comp_usd", "col_index", "comp_adjusted",
    )


def reconciliation_lookup(
    wh: Warehouse, codes: Sequence[str] = ("XCR", "XNC", "XVL", "XOS", "XCA")
) -> DataFrame:
    return (
        wh.geography.where(F.col("alpha3").isin(*codes))
        .select("country_name", "alpha3", "sub_region", "region", "col_index")
        .orderBy("country_name")
    )


def subregion_ranking(wh: Warehouse, min_n: int = 30) -> DataFrame:
    m = pay_medians(wh, ["region", "sub_region"], {"med_adj": "comp_adjusted"})
    m = m.where(F.col("n") >= min_n)
    return m.withColumn("rank_real", rank_desc("med_adj_raw")).select(
        "region", "sub_region", "n", "med_adj", "rank_real"
    )


def attribute_medians(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """Medians per member of every flat dimension and experience band."""
    counts = kept_counts(wh).where(~F.col("dimension").isin(EVERYONE, LANGUAGE))
    measures = {"med_usd": "comp_usd", "med_adj": "comp_adjusted"}
    m = group_medians(counts, ["dimension", "member"], measures, frequency="times")
    return m.where(F.col("n") >= min_n).select("dimension", F.col("member").alias("label"), "n", "med_usd", "med_adj")


def country_quartiles(wh: Warehouse, min_n: int = 30) -> DataFrame:
    quartiles = [Quantile("p25", "comp_adjusted", 0.25), Quantile("p50", "comp_adjusted", 0.5), Quantile("p75", "comp_adjusted", 0.75)]
    q = counted_quantiles(pay_counts(wh), ["country_name"], quartiles, "times")
    return q.where(F.col("n") >= min_n).select(
        "country_name", "n", "p25", "p50", "p75", (F.col("p75") - F.col("p25")).alias("iqr")
    )


def devtype_country_medians(wh: Warehouse, min_n: int = 30) -> DataFrame:
    m = pay_medians(wh, ["country_name", "member"], {"med_adj": "comp_adjusted"}, "devtype")
    m = m.where(F.col("n") >= min_n).withColumnRenamed("member", "devtype_name")
    return m.withColumn("rank_in_country", olap.rank_groups("med_adj_raw", ["country_name"])).select(
        "country_name", "devtype_name", "n", "med_adj", "rank_in_country"
    )


def alternative_index_ranking(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """Countries re-ranked by pay adjusted with the cost-of-living-plus-rent index."""
    facts = fact_geo_view(wh).join(
        wh.geography.select("country_name", F.col("col_rent_index").cast("double").alias("_cri")), "country_name"
    )
    facts = facts.where(F.col("_cri").isNotNull() & (F.col("_cri") != F.lit(0.0)))
    facts = facts.withColumn("rent_adjusted", F.col("comp_usd").cast("double") / (F.col("_cri") / F.lit(100.0)))
    m = group_medians(facts, ["country_name"], {"med_adj": "comp_adjusted", "med_rent": "rent_adjusted"})
    m = m.where(F.col("n") >= min_n)
    return m.withColumn("rank_real", rank_desc("med_adj_raw")).withColumn("rank_rent", rank_desc("med_rent_raw")).select(
        "country_name", "n", "med_adj", "med_rent", "rank_real", "rank_rent"
    )


def approx_country_medians(wh: Warehouse, min_n: int = 30, relative_error: float = 0.001) -> DataFrame:
    """Approximate medians in one mergeable aggregation; rank error within ``relative_error * n``."""
    m = approx_quantiles(
        fact_geo_view(wh), ["country_name"], [Quantile("med_adj_approx", "comp_adjusted", 0.5)],
        relative_error=relative_error,
    )
    return olap.min_support(m, min_n).select("country_name", F.col("n").cast("long").alias("n"), "med_adj_approx")


def country_profile(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """Per country: sample size, median, remote share and most listed language."""
    m = pay_medians(wh, ["country_name"], {"med_adj": "comp_adjusted"}).where(F.col("n") >= min_n)
    times = F.coalesce(F.sum(F.when(F.col("member") == REMOTE, F.col("times"))), F.lit(0))
    remote = pay_counts(wh, "remotework").groupBy("country_name").agg(times.alias("_remote"))
    users = pay_counts(wh, LANGUAGE).groupBy("country_name", "member").agg(F.sum("times").alias("_users"))
    most = F.struct(F.col("_users"), -F.row_number().over(Window.partitionBy("country_name").orderBy("member")))
    top = users.withColumn("_order", most).groupBy("country_name").agg(
        F.max_by("member", "_order").alias("top_language"), F.max("_users").alias("_users")
    )
    out = m.join(remote, "country_name", "left").join(top, "country_name", "left")
    return out.select(
        "country_name",
        "n",
        "med_adj",
        (F.col("_remote") / F.col("n")).alias("remote_share"),
        "top_language",
        (F.col("_users") / F.col("n")).alias("top_language_share"),
    )


def employment_mix_by_country(wh: Warehouse) -> DataFrame:
    from starmart.plans.views import decoded_facts

    facts = decoded_facts(wh, labels=["employment_status"])
    counts = facts.groupBy("country_name", "employment_status").agg(F.count(F.lit(1)).alias("n"))
    w = Window.partitionBy("country_name")
    return counts.withColumn("share", F.col("n") / F.sum("n").over(w)).select(
        "country_name", "employment_status", "n", "share"
    )


def language_premium(wh: Warehouse, min_n: int = 200) -> DataFrame:
    """Per language: users' and non-users' exact medians and the users' premium.

    Non-users are all other analysable facts, including those that list no
    language; their median comes from counts of pay (``complement_medians``),
    never from a facts-by-languages expansion.
    """
    from starmart.operators.quantiles import complement_medians

    facts = fact_geo_view(wh, keep_fact_key=True).select("fact_key", "comp_adjusted")
    listed = language_facts(wh, facts.select("fact_key")).select("fact_key", "language_name")
    others = complement_medians(facts, listed, "fact_key", "comp_adjusted", "language_name")
    users = group_medians(
        language_facts(wh, facts), ["language_name"], {"med_users": "comp_adjusted"}
    )
    out = users.join(others, "language_name", "inner").where(
        (F.col("n") >= min_n) & (F.col("n_others") >= min_n)
    )
    return out.select(
        "language_name",
        F.col("n").cast("long").alias("n_users"),
        F.col("n_others").cast("long").alias("n_non_users"),
        "med_users",
        round_whole(F.col("med_others")).alias("med_non_users"),
        (F.try_divide(F.col("med_users_raw"), F.col("med_others")) - F.lit(1.0)).alias("premium"),
    )


def country_remote_premium(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """Per country: remote and in-person cohorts and the remote premium in real terms."""
    c = _cohorts(wh, "remotework", {"remote": REMOTE, "inperson": IN_PERSON}, ["country_name"])
    c = c.where((F.col("n_remote") >= min_n) & (F.col("n_inperson") >= min_n))
    return c.select(
        "country_name",
        "n_remote",
        "n_inperson",
        "med_remote",
        "med_inperson",
        (F.try_divide(F.col("med_remote_raw"), F.col("med_inperson_raw")) - F.lit(1.0)).alias("premium"),
    )


def age_band_by_region(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """Median adjusted pay per age band and region, cells with enough facts."""
    m = pay_medians(wh, ["member", "region"], {"med_adj": "comp_adjusted"}, "age")
    return m.where(F.col("n") >= min_n).select(F.col("member").alias("age_band"), "region", "n", "med_adj")


# Whom a respondent is compared with: the closest level with enough facts.
PEER_LEVELS = {
    "role": ["country_name", "experience_band", "devtype_name"],
    "experience": ["country_name", "experience_band"],
    "country": ["country_name"],
}


def pay_benchmark(wh: Warehouse, min_peers: int = 30) -> DataFrame:
    """Where every respondent's pay stands among comparable colleagues in the same country.

    Peers share country, experience band and role; where they are fewer than
    ``min_peers``, country and band; and where these are too few as well, the
    country. ``share_below`` is the share of peers with strictly lower pay.
    """
    closest = PEER_LEVELS["role"]
    facts = decoded_facts(wh, labels=["experience_band", "devtype_name"])
    # Equal pay in equal groups is counted once; all levels start from these counts.
    counted = facts.groupBy(*closest, "comp_usd").agg(F.count(F.lit(1)).alias("times"))
    levels = [
        F.struct(F.lit(level).alias("peer_level"), *[(F.col(c) if c in keys else F.lit(None)).alias(f"of_{c}") for c in closest])
        for level, keys in PEER_LEVELS.items()
    ]
    group = ["peer_level", *[f"of_{c}" for c in closest]]
    by_level = counted.select("comp_usd", "times", F.inline(F.array(*levels)))
    medians = exact_quantiles(
        by_level, group, [Quantile("peer_median", "comp_usd", 0.5)], count_name=None, frequency="times"
    )
    sizes = by_level.groupBy(*group).agg(F.sum("times").alias("n_peers"))
    peers = sizes.join(medians, [sizes[c].eqNullSafe(medians[c]) for c in group]).select(
        *[sizes[c] for c in group], "n_peers", "peer_median"
    )
    below = counts_below(by_level, group, "comp_usd", "times")

    # The level of a fact depends on its groups' sizes: one row per group, not per fact.
    def size_of(level: str) -> DataFrame:
        keys = PEER_LEVELS[level]
        return sizes.where(F.col("peer_level") == level).select(
            *[F.col(f"of_{c}").alias(c) for c in keys], F.col("n_peers").alias(f"n_{level}")
        )

    chosen = size_of("role").join(size_of("experience"), PEER_LEVELS["experience"]).select(
        *closest,
        F.when(F.col("n_role") >= min_peers, "role")
        .when(F.col("n_experience") >= min_peers, "experience")
        .otherwise("country")
        .alias("level"),
    )
    groups = chosen.select(
        *closest,
        F.col("level").alias("peer_level"),
        F.col("country_name").alias("of_country_name"),
        F.when(F.col("level") != "country", F.col("experience_band")).alias("of_experience_band"),
        F.when(F.col("level") == "role", F.col("devtype_name")).alias("of_devtype_name"),
    )
    compared = groups.join(peers, [groups[c].eqNullSafe(peers[c]) for c in group]).select(
        *closest, *[groups[c] for c in group], "n_peers", "peer_median"
    )
    compared = facts.join(compared, closest).withColumn("paid", F.col("comp_usd").cast("double"))
    same_pay = [compared[c].eqNullSafe(below[c]) for c in group] + [F.col("paid") == F.col("value")]
    return compared.join(below, same_pay).select(
        "response_id",
        compared["peer_level"],
        "n_peers",
        (F.col("n_below") / F.col("n_peers")).alias("share_below"),
        "peer_median",
    )


def relocation_pay(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """For a move between two countries: the pay that keeps the typical purchasing power, and who earns it there.

    ``needed_usd`` is the origin's median pay scaled by the two cost indices;
    ``share_reaching`` the share of the destination's facts with at least that
    pay. The result is every ordered pair of countries, so it is bounded by
    the country master, not by the answers.
    """
    facts = fact_geo_view(wh).select("country_name", "comp_usd")
    medians = olap.min_support(exact_quantiles(facts, ["country_name"], [Quantile("median", "comp_usd", 0.5)]), min_n)
    index = wh.geography.select("country_name", F.col("col_index").cast("double").alias("cost"))
    known = stored(medians.join(index, "country_name"), "country-medians")
    origin = known.select(F.col("country_name").alias("origin"), "median", F.col("cost").alias("origin_cost"))
    destination = known.select(F.col("country_name").alias("destination"), "n", "cost")
    pairs = origin.join(destination, F.col("origin") != F.col("destination")).select(
        "origin", "destination", "n", round_whole(F.col("median") * F.col("cost") / F.col("origin_cost")).alias("needed_usd")
    )
    # The needed amounts stand among the pay of the destination without being counted.
    paid = facts.select(F.col("country_name").alias("destination"), F.col("comp_usd").cast("double").alias("usd"), F.lit(1).alias("times"))
    asked = pairs.select("destination", F.col("needed_usd").cast("double").alias("usd"), F.lit(0).alias("times"))
    below = counts_below(paid.unionByName(asked), ["destination"], "usd", "times")
    return pairs.withColumn("value", F.col("needed_usd").cast("double")).join(below, ["destination", "value"]).select(
        "origin", "destination", "needed_usd", ((F.col("n") - F.col("n_below")) / F.col("n")).alias("share_reaching")
    )


def same_mix_ranking(wh: Warehouse, min_n: int = 30) -> DataFrame:
    """Countries ranked by median adjusted pay, as they are and as if all had the same mix of experience.

    A country that leads only because its respondents are more senior falls
    back in the second ranking. There, each band weighs in every country what
    it weighs among all respondents. Countries without respondents in one of
    the bands can't be weighted and are left out.
    """
    counts = pay_counts(wh, EXPERIENCE).where(F.col("member").isin(*BANDS))
    cells = counts.groupBy("country_name", "member").agg(F.sum("times").alias("_n"))
    countries = cells.groupBy("country_name").agg(F.sum("_n").alias("n"), F.count(F.lit(1)).alias("_bands"))
    countries = countries.where((F.col("n") >= min_n) & (F.col("_bands") == len(BANDS))).select("country_name")
    bands = counts.groupBy("member").agg(F.sum("times").alias("_of_band"))
    # One row per band, so its window is small.
    bands = bands.withColumn("_share", F.col("_of_band") / F.sum("_of_band").over(Window.partitionBy()))

    kept_cells = cells.join(countries, "country_name").join(bands, "member")
    weights = kept_cells.select("country_name", "member", (F.col("_share") / F.col("_n")).alias("_each"))
    weighted = counts.join(weights, ["country_name", "member"]).withColumn("_weight", F.col("times") * F.col("_each"))
    plain = counted_quantiles(weighted, ["country_name"], [median("med_adj", "comp_adjusted")], "times")
    same_mix = weighted_medians(weighted, ["country_name"], "comp_adjusted", "_weight", "same_mix_adj")
    return plain.join(same_mix, "country_name").select(
        "country_name",
        F.col("n").cast("long").alias("n"),
        "med_adj",
        F.col("same_mix_adj").cast("double").alias("same_mix_adj"),
        rank_desc("med_adj").alias("rank_real"),
        rank_desc("same_mix_adj").alias("rank_same_mix"),
    )
