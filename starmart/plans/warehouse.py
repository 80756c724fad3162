"""The salary star schema: reconcile, clean, trim, key, validate, store.

Build order (each step a DataFrame plan; actions only where noted):

1. ``geography_dimension``: the master repaired (trim, patch rule), rows
   without a full hierarchy dropped, the six cost indices attached by
   reconciled name (deny list, alias rules), keyed 1..n by alpha-3 code.
2. ``entering_trim``: survey answers with a compensation, not deny-listed,
   whose reconciled country is in the geography dimension, a fully
   repeated row counted once. Only answers whose id occurs again are
   compared in full; the others are not shuffled.
3. ``trim_bounds``: the exact 1st and 99th percentiles of compensation over
   those rows (distributed exact quantiles); facts keep the rows between.
4. Labels, years, bands and both measures are derived per row. Seven flat
   dimensions, experience and language come from the facts as distinct-member
   aggregations, and the fact looks its keys up by label.
5. Facts get a gap-free ``fact_key`` in response-id order (a stored range
   sort); the bridge explodes each fact's de-duplicated language list.
6. All twelve tables are checked against their declared constraints in one
   job; only a clean build is written, dimensions first, then the fact,
   then the bridge, as a new versioned build.
"""

from __future__ import annotations

import hashlib
import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from starmart.functions.numeric import (
    UNKNOWN,
    cents_double,
    experience_band,
    round_cents,
    years_from_text,
)
from starmart.functions.text import split_list, strip_ws
from starmart.operators.checks import Reference, TableSpec, check_report
from starmart.operators.keys import dense_keys, sequential_keys
from starmart.operators.olap import add_default_member, drop_incomplete, project_rename, union_all
from starmart.operators.quantiles import Quantile, exact_quantiles
from starmart.operators.reconcile import (
    canonicalize,
    exclude_values,
    patch_values,
    rules_of,
)
from starmart.runtime import lasting_path, stored
from starmart.sources.schemas import COST_INDEX_COLUMNS
from starmart.sources.store import all_manifests, newest_build, open_table, write_tables
from starmart.sources.tables import RawSources, source_version

LOG = logging.getLogger("starmart")

# The seven flat dimensions: name, survey column, table, key column, label column.
FLAT_DIMENSIONS = (
    ("devtype", "DevType", "dim_devtype", "devtype_key", "devtype_name"),
    ("education", "EdLevel", "dim_education", "education_key", "education_level"),
    ("orgsize", "OrgSize", "dim_orgsize", "orgsize_key", "org_size"),
    ("remotework", "RemoteWork", "dim_remotework", "remotework_key", "work_mode"),
    ("employment", "Employment", "dim_employment", "employment_key", "employment_status"),
    ("industry", "Industry", "dim_industry", "industry_key", "industry_name"),
    ("age", "Age", "dim_age", "age_key", "age_band"),
)

FACT_COLUMNS = (
    "fact_key", "response_id", "geography_key", "experience_key",
    *[d[3] for d in FLAT_DIMENSIONS], "comp_usd", "comp_adjusted",
)

# Survey columns the warehouse reads.
USED_SURVEY_COLUMNS = (
    "ResponseId", "Country", "ConvertedCompYearly", "YearsCodePro",
    *[d[1] for d in FLAT_DIMENSIONS], "LanguageHaveWorkedWith",
)

TRIM_LOW = 0.01
TRIM_HIGH = 0.99

# Facts and bridge lie in buckets by fact key, so that they are joined without a shuffle.
# One task joins a whole bucket, so its size bounds the task's memory.
FACTS_PER_BUCKET = 250_000
LEAST_BUCKETS, MOST_BUCKETS = 16, 100_000  # Spark takes no more


class WarehouseValidationError(RuntimeError):
    """Raised when a built table breaks a declared constraint; nothing is written."""


class DuplicateNameError(ValueError):
    """Raised when reconciliation would make a country name ambiguous."""


# ---------------------------------------------------------------- geography


def repaired_master(src: RawSources) -> DataFrame:
    """Every master row with its repaired name and a ``patched`` flag."""
    m = src.master.withColumn("country_name", strip_ws(F.col("name")))
    return patch_values(m, "alpha_3", "country_name", rules_of(src.rules, "master", "patch"), flag="patched")


def reconciled_cost(src: RawSources) -> DataFrame:
    """Cost rows that are not deny-listed, with their canonical country name."""
    cost = exclude_values(src.cost, "Country", rules_of(src.rules, "cost", "deny"))
    return canonicalize(cost, "Country", rules_of(src.rules, "cost", "alias"), "canonical")


def geography_dimension(src: RawSources, check_master: bool = True) -> DataFrame:
    """One row per master country with a full hierarchy, indices attached by name.

    A cost name that occurs twice after reconciliation is an error, and so is
    a master name unless ``check_master`` is off.
    """
    master = drop_incomplete(repaired_master(src), ["region", "sub_region"])
    cost = reconciled_cost(src)
    if check_master:
        _require_unique(master, "country_name", "master name after repair")
    _require_unique(cost, "canonical", "cost country after reconciliation")
    indices = cost.select(
        F.col("canonical").alias("country_name"),
        *[F.col(raw).alias(f"_src_{name}") for raw, name in COST_INDEX_COLUMNS],
    )
    geo = master.join(indices, "country_name", "left").select(
        "country_name",
        F.col("alpha_3").alias("alpha3"),
        "sub_region",
        "region",
        *[F.col(f"_src_{name}").try_cast("decimal(6,1)").alias(name) for _, name in COST_INDEX_COLUMNS],
        *[F.col(f"_src_{name}") for _, name in COST_INDEX_COLUMNS],
    )
    geo = dense_keys(geo, [F.col("alpha3")], "geography_key")
    return geo.select("geography_key", *[c for c in geo.columns if c != "geography_key"])


def _require_unique(df: DataFrame, column: str, what: str) -> None:
    # Names of countries: few, however many answers there are.
    dupes = df.groupBy(column).count().where(F.col("count") > 1).orderBy(column).collect()
    if dupes:
        names = ", ".join(repr(r[column]) for r in dupes)
        raise DuplicateNameError(f"{what} occurs more than once: {names}")


def public_geography(geo: DataFrame) -> DataFrame:
    return geo.select(
        "geography_key", "country_name", "alpha3", "sub_region", "region", *[n for _, n in COST_INDEX_COLUMNS]
    )


# ------------------------------------------------------------------ survey


def distinct_survey(survey: DataFrame, columns=USED_SURVEY_COLUMNS) -> DataFrame:
    """Survey rows projected to ``columns``, a fully repeated row counted once."""
    return survey.select(*columns).dropDuplicates()


def distinct_answers(survey: DataFrame) -> DataFrame:
    """``distinct_survey`` for answers whose ids mostly occur once.

    Equal rows have equal ids. So the ids are counted first, and only rows
    whose id occurs again are moved and compared.
    """
    ids = survey.groupBy(F.col("ResponseId").alias("_id")).agg(F.count(F.lit(1)).alias("_times"))
    again = stored(ids.where("_times > 1").select("_id"), "repeated-ids")
    rows, same = survey.select(*USED_SURVEY_COLUMNS), F.col("ResponseId").eqNullSafe(F.col("_id"))
    return rows.join(again, same, "left_anti").unionByName(distinct_survey(rows.join(again, same, "left_semi")))


def entering_trim(src: RawSources, geography: DataFrame) -> DataFrame:
    """Answers that enter the outlier trim, with their geography attributes."""
    s = src.survey.where(F.col("ConvertedCompYearly").isNotNull())
    s = exclude_values(s, "Country", rules_of(src.rules, "survey", "deny"))
    return reconciled(distinct_answers(s), src, geography)


def reconciled(rows: DataFrame, src: RawSources, geography: DataFrame) -> DataFrame:
    """Rows whose ``Country`` names a country of the geography dimension, with its attributes."""
    s = canonicalize(rows, "Country", rules_of(src.rules, "survey", "alias"), "country_name")
    geo = geography.select("country_name", "geography_key", F.col("_src_col_index").alias("_col_index"))
    return s.join(geo, "country_name", "inner")


def trim_bounds(entering: DataFrame) -> DataFrame:
    """One row: lo_bound, hi_bound (exact interpolated percentiles) and n_before."""
    q = exact_quantiles(
        entering,
        [],
        [Quantile("lo_bound", "ConvertedCompYearly", TRIM_LOW), Quantile("hi_bound", "ConvertedCompYearly", TRIM_HIGH)],
        count_name="n_before",
    )
    return q.select("lo_bound", "hi_bound", F.col("n_before").cast("long"))


def apply_trim(entering: DataFrame, lo_bound: float | None, hi_bound: float | None) -> DataFrame:
    """Rows of ``entering`` between the bounds, both ends inclusive (none without bounds)."""
    if lo_bound is None or hi_bound is None:
        return entering.where(F.lit(False))
    comp = F.col("ConvertedCompYearly")
    return entering.where((comp >= F.lit(float(lo_bound))) & (comp <= F.lit(float(hi_bound))))


LANGUAGES = "_languages"


def listed_languages() -> F.Column:
    """The distinct, stripped, non-empty languages of an answer, joined again so that a later split needs no cleaning."""
    return F.array_join(F.array_distinct(split_list("LanguageHaveWorkedWith")), ";")


def language_names() -> F.Column:
    """The languages of a fact as an array; NULL if it has none."""
    return F.when(F.col(LANGUAGES) != "", F.split(LANGUAGES, ";"))


def derive_fact_rows(trimmed: DataFrame) -> DataFrame:
    """Labels, years, band and the two measures of every surviving answer."""
    comp = F.col("ConvertedCompYearly")
    adjusted = F.try_divide(comp, F.col("_col_index") / F.lit(100.0))
    years = years_from_text(F.col("YearsCodePro"))
    return trimmed.select(
        F.col("ResponseId").alias("response_id"),
        "country_name",
        "geography_key",
        years.alias("_years"),
        *[strip_ws(F.coalesce(F.col(src), F.lit(UNKNOWN))).alias(label) for _, src, _, _, label in FLAT_DIMENSIONS],
        round_cents(comp).alias("comp_usd"),
        round_cents(adjusted).alias("comp_adjusted"),
        cents_double(comp).alias("_src_comp_usd"),
        cents_double(adjusted).alias("_src_comp_adjusted"),
        listed_languages().alias(LANGUAGES),
    ).withColumn("experience_band", experience_band(F.col("_years")))


# -------------------------------------------------------------- dimensions


_YEARS = "_years"
_LANGUAGE = "_language"


def observed_members(facts: DataFrame) -> DataFrame:
    """Every distinct (dimension, label) the facts use.

    Covers the seven flat dimensions, the observed years (as text) and the
    languages of the multi-valued answer. The result is small: one row per
    member, whatever the number of facts.
    """
    flat = [F.struct(F.lit(d).alias("dimension"), F.col(label).alias("label")) for d, _, _, _, label in FLAT_DIMENSIONS]
    years = F.struct(F.lit(_YEARS).alias("dimension"), F.col("_years").cast("string").alias("label"))
    languages = facts.select(F.lit(_LANGUAGE).alias("dimension"), F.explode(language_names()).alias("label"))
    stacked = facts.select(F.inline(F.array(*flat, years))).unionByName(languages)
    return stacked.where(F.col("label").isNotNull()).distinct()


def categorical_members(observed: DataFrame) -> DataFrame:
    """dimension, member_key, label for the seven flat dimensions (Unknown always at 0)."""
    members = union_all(
        [
            add_default_member(observed.where(F.col("dimension") == F.lit(d)), "label", UNKNOWN).select(
                F.lit(d).alias("dimension"), "label"
            )
            for d, _, _, _, _ in FLAT_DIMENSIONS
        ]
    )
    keyed = dense_keys(
        members,
        [(F.col("label") != F.lit(UNKNOWN)).asc(), F.col("label").asc()],
        "member_key",
        start=0,
        partition_by=["dimension"],
    )
    return keyed.select("dimension", "member_key", "label")


def flat_dimension_table(members: DataFrame, dimension: str) -> DataFrame:
    _, _, _, key, label = next(d for d in FLAT_DIMENSIONS if d[0] == dimension)
    return project_rename(members.where(F.col("dimension") == dimension), {"member_key": key, "label": label})


def experience_dimension(observed_years: DataFrame) -> DataFrame:
    """(NULL, Unknown) at key 0, then the observed years ascending from key 1."""
    years = observed_years.select(F.col("label").cast("int").alias("_y")).distinct()
    keyed = dense_keys(years, [F.col("_y").asc()], "experience_key", start=1)
    observed = keyed.select(
        "experience_key",
        F.col("_y").alias("_src_years"),
        experience_band(F.col("_y")).alias("experience_band"),
    )
    unknown = observed_years.sparkSession.createDataFrame(
        [(0, None, UNKNOWN)], "experience_key int, _src_years int, experience_band string"
    )
    dim = unknown.unionByName(observed)
    return dim.select(
        "experience_key",
        F.col("_src_years").try_cast("short").alias("years_code_pro"),
        "experience_band",
        "_src_years",
    )


def language_dimension(observed_languages: DataFrame) -> DataFrame:
    """Languages keyed 1..n in code-point order; no Unknown member."""
    names = observed_languages.select(F.col("label").alias("language_name")).distinct()
    keyed = dense_keys(names, [F.col("language_name").asc()], "language_key", start=1)
    return keyed.select("language_key", "language_name")


# ------------------------------------------------------------------ build


@dataclass
class BuiltTables:
    """All twelve tables of one build, before validation (with check-only columns)."""

    geography: DataFrame
    experience: DataFrame
    members: DataFrame
    language: DataFrame
    fact: DataFrame
    bridge: DataFrame
    bounds: DataFrame

    def public(self) -> dict[str, DataFrame]:
        """Tables in write order, with only their declared columns."""
        out = {
            "dim_geography": public_geography(self.geography),
            "dim_experience": self.experience.select("experience_key", "years_code_pro", "experience_band"),
        }
        for d in FLAT_DIMENSIONS:
            out[d[2]] = flat_dimension_table(self.members, d[0])
        out["dim_language"] = self.language
        out["fact_survey_response"] = self.fact.select(*FACT_COLUMNS)
        out["bridge_response_language"] = self.bridge
        return out

    def specs(self) -> list[TableSpec]:
        return warehouse_specs(self)


def build_tables(src: RawSources) -> BuiltTables:
    """Plan every warehouse table from the raw sources.

    Runs the jobs that fix intermediate results: the de-duplicated trim input
    (it feeds the bounds and the facts), the labelled facts, the dimensions,
    and the keyed facts. All are stored as files, where a column that a later
    step does not need costs nothing.
    """
    spark = src.survey.sparkSession
    # Small tables are stored once: later plans see files of a known size, so
    # joins to them are planned as broadcasts. Master names that repeat after
    # repair surface as unique(country_name) violations.
    geography = stored(geography_dimension(src, check_master=False), "geography")
    entering = stored(entering_trim(src, geography), "trim-input")
    # Two scalars come back to the driver and filter the facts as literals.
    bound_row = trim_bounds(entering).collect()[0]
    bounds = spark.createDataFrame([bound_row], "lo_bound double, hi_bound double, n_before long")
    fact = stored(derive_fact_rows(apply_trim(entering, bound_row["lo_bound"], bound_row["hi_bound"])), "labelled-facts")
    observed = stored(observed_members(fact), "observed-members")
    flat = observed.where(F.col("dimension").isin(*[d[0] for d in FLAT_DIMENSIONS]))
    members = stored(categorical_members(flat), "members")
    experience = stored(experience_dimension(observed.where(F.col("dimension") == F.lit(_YEARS))), "experience")
    language = stored(language_dimension(observed.where(F.col("dimension") == F.lit(_LANGUAGE))), "languages")

    for d, _, _, key, label in FLAT_DIMENSIONS:
        fact = fact.join(flat_dimension_table(members, d), label, "left")
    exp_keys = experience.select("experience_key", F.col("_src_years").alias("_exp_years"))
    fact = fact.join(exp_keys, fact["_years"].eqNullSafe(exp_keys["_exp_years"]), "left")
    # The sort moves every fact, so it comes after the labels have become keys.
    coded = [c for c in FACT_COLUMNS if c != "fact_key"]
    fact = fact.select(*coded, "_src_comp_usd", "_src_comp_adjusted", LANGUAGES)
    fact = sequential_keys(fact, "response_id", "fact_key")

    exploded = fact.select("fact_key", F.explode(language_names()).alias("language_name"))
    bridge = exploded.join(language, "language_name", "inner").select("fact_key", "language_key")
    return BuiltTables(
        geography=geography,
        experience=experience,
        members=members,
        language=language,
        fact=fact,
        bridge=bridge,
        bounds=bounds,
    )


def _fits(src: str, typed: str) -> F.Column:
    """Violated when a source value exists but does not fit its stored type."""
    return F.col(src).isNotNull() & F.col(typed).isNull()


def warehouse_specs(b: BuiltTables) -> list[TableSpec]:
    """Declared constraints of the twelve tables."""
    pub = b.public()
    geo = b.geography
    specs = [
        TableSpec(
            "dim_geography",
            geo,
            key=["geography_key"],
            unique=[["country_name"], ["alpha3"]],
            required=["country_name", "alpha3", "sub_region", "region"],
            row_checks={
                "length(alpha3) = 3": F.length("alpha3") != F.lit(3),
                **{f"fits_decimal_6_1({n})": _fits(f"_src_{n}", n) for _, n in COST_INDEX_COLUMNS},
            },
        ),
        TableSpec(
            "dim_experience",
            b.experience,
            key=["experience_key"],
            required=["experience_band"],
            row_checks={"fits_smallint(years_code_pro)": _fits("_src_years", "years_code_pro")},
        ),
    ]
    specs.append(
        TableSpec(
            "flat_dimensions",
            b.members,
            key=["dimension", "member_key"],
            unique=[["dimension", "label"]],
            required=["label"],
            split_by="dimension",
            split_tables={d[0]: d[2] for d in FLAT_DIMENSIONS},
        )
    )
    specs.append(
        TableSpec("dim_language", b.language, key=["language_key"], unique=[["language_name"]], required=["language_name"])
    )
    fact = b.fact
    n_rows = fact.count()
    n_facts = F.lit(n_rows)
    refs = [Reference(["geography_key"], pub["dim_geography"], ["geography_key"], "dim_geography")]
    refs.append(Reference(["experience_key"], pub["dim_experience"], ["experience_key"], "dim_experience"))
    for d in FLAT_DIMENSIONS:
        refs.append(Reference([d[3]], pub[d[2]], [d[3]], d[2]))
    specs.append(
        TableSpec(
            "fact_survey_response",
            fact,
            key=["fact_key"],
            unique=[["response_id"]],
            required=[c for c in FACT_COLUMNS if c != "comp_adjusted"],
            row_checks={
                "fact_key in 1..n": ~F.col("fact_key").between(F.lit(1), n_facts),
                "fits_decimal_12_2(comp_usd)": _fits("_src_comp_usd", "comp_usd"),
                "fits_decimal_12_2(comp_adjusted)": _fits("_src_comp_adjusted", "comp_adjusted"),
            },
            references=refs,
            large=True,
            numbered="fact_key",
            n_rows=n_rows,
        )
    )
    specs.append(
        TableSpec(
            "bridge_response_language",
            b.bridge,
            key=["fact_key", "language_key"],
            required=["fact_key", "language_key"],
            # Fact keys are proven unique, non-NULL and within 1..n above,
            # so they are exactly 1..n and a range test replaces a join.
            row_checks={"references(fact_survey_response)": ~F.col("fact_key").between(F.lit(1), n_facts)},
            references=[Reference(["language_key"], pub["dim_language"], ["language_key"], "dim_language")],
            large=True,
            numbered="fact_key",
            n_rows=n_rows,
            # Names of languages are proven unique above, so each name stands for one key.
            lists=fact.select("fact_key", language_names().alias("listed")),
        )
    )
    return specs


def validation_report(b: BuiltTables) -> DataFrame:
    """One row per table of a build: n_rows, n_violations and every check's count."""
    return check_report(b.specs())


@dataclass
class Warehouse:
    """The stored tables of one complete build, with their row counts."""

    root: str
    tables: dict[str, DataFrame]
    counts: dict[str, int]
    source_version: str | None = None
    build_id: str = ""
    entries: dict[str, Row] = field(default_factory=dict)  # what the manifest says of each table
    # Results that were computed for this build or opened again (see ``plans.kept``).
    kept: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        return self.tables[name]

    @property
    def fact(self) -> DataFrame:
        return self.tables["fact_survey_response"]

    @property
    def bridge(self) -> DataFrame:
        return self.tables["bridge_response_language"]

    @property
    def geography(self) -> DataFrame:
        return self.tables["dim_geography"]

    @classmethod
    def read(cls, spark: SparkSession, root: str) -> "Warehouse":
        """The newest complete build below ``root``, whichever application made it."""
        entries = newest_build(spark, root)
        return cls(
            root=root,
            tables={e["table_name"]: open_table(spark, e) for e in entries},
            counts={e["table_name"]: int(e["n_rows"]) for e in entries},
            source_version=entries[0]["source_version"],
            build_id=entries[0]["build_id"],
            entries={e["table_name"]: e for e in entries},
        )


@dataclass
class BuildResult:
    warehouse: Warehouse
    manifest: DataFrame
    bounds: dict


def validation_root(root: str) -> str:
    """Where the validation reports of a warehouse's builds are, refused ones included."""
    return f"{root.rstrip('/')}-validation"


def bucket_count(n_facts: int) -> int:
    """How many parts facts are dealt into, so that one task can hold its part with all languages and attributes."""
    return min(max(LEAST_BUCKETS, -(-n_facts // FACTS_PER_BUCKET)), MOST_BUCKETS)


def rebuild_warehouse(spark: SparkSession, src: RawSources, root: str, version: str | None = None) -> BuildResult:
    """Full, idempotent rebuild: plan, validate, then write a new build below ``root``.

    The validation report is stored in any case (``validation_root``). When
    any constraint is broken, ``WarehouseValidationError`` names each failing
    check with its count and no table is written. ``version`` says which
    state of the input the build is made from.
    """
    built = build_tables(src)
    # One job computes every check of every table; a row per table comes back.
    report = stored(validation_report(built), "validation")
    rows = report.collect()
    write_tables(spark, {"validation": report}, validation_root(root), source_version=version)
    if any(r["n_violations"] > 0 for r in rows):
        failing = [f"{r['table_name']}: {c['check']} = {c['n_violations']}" for r in rows for c in r["checks"] if c["n_violations"]]
        raise WarehouseValidationError(f"warehouse not written, constraint violations: {'; '.join(failing)}")
    tables = built.public()
    dims = [n for n in tables if n.startswith("dim_")]
    counts = {r["table_name"]: r["n_rows"] for r in rows}
    n_buckets = bucket_count(counts["fact_survey_response"])
    manifest = write_tables(
        spark,
        tables,
        root,
        row_counts=counts,
        stages=[dims, ["fact_survey_response"], ["bridge_response_language"]],
        source_version=version,
        buckets={name: ("fact_key", n_buckets) for name in ("fact_survey_response", "bridge_response_language")},
    )
    return BuildResult(Warehouse.read(spark, root), manifest, built.bounds.collect()[0].asDict())


def refresh_warehouse(spark: SparkSession, src: RawSources, root: str, version: str) -> Warehouse:
    """The warehouse below ``root``, rebuilt first unless its newest build is of this ``version``."""
    try:
        held = Warehouse.read(spark, root)
    except FileNotFoundError:
        held = None
    if held is not None and held.source_version == version:
        return held
    return rebuild_warehouse(spark, src, root, version).warehouse


def default_root(spark: SparkSession, folder: str) -> str:
    """Where the warehouse of an input folder lies when the caller names no place."""
    return lasting_path(spark, f"warehouse-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:12]}")


# Warehouses opened by this process: application and root to the open tables.
_OPENED: dict[tuple[str, str], Warehouse] = {}


def warehouse_for(spark: SparkSession, folder: str, root: str | None = None) -> Warehouse:
    """The up-to-date warehouse of the raw tables in ``folder``, stored below ``root``.

    An earlier build is used, also one of another application, as long as
    the input files have not changed since.
    """
    root = root or default_root(spark, folder)
    version = source_version(spark, folder)
    key = (spark.sparkContext.applicationId, root)
    if key not in _OPENED or _OPENED[key].source_version != version:
        _OPENED[key] = refresh_warehouse(spark, RawSources.load(spark, folder), root, version)
    return _OPENED[key]


def validation_for(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """``table_name``, ``n_rows``, ``n_violations`` and ``checks`` of the warehouse of ``folder``, refused or not."""
    root = root or default_root(spark, folder)
    try:
        warehouse_for(spark, folder, root)
    except WarehouseValidationError as refused:
        LOG.error("%s", refused)
    version = source_version(spark, folder)
    reports = all_manifests(spark, validation_root(root)).where(F.col("source_version") == version)
    newest = reports.orderBy(F.desc("build_id")).first()
    return spark.read.parquet(newest["path"])
