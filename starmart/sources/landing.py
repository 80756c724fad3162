"""Choosing the export to load from each landing folder.

A landing folder holds one download: CSV exports beside licences and notes.
The export to load is the CSV whose lower-cased name contains a keyword,
else the largest CSV; ties go to the smallest file name. The choice works
on a file listing (a table of folder, file_name, size_bytes), so thousands
of folders are decided in one aggregation, and on a real folder through
Spark's ``binaryFile`` listing, which reads no file content.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.plans.warehouse import USED_SURVEY_COLUMNS
from starmart.runtime import stored
from starmart.sources.csv_io import read_typed_csv
from starmart.sources.schemas import COST_SCHEMA, MASTER_SCHEMA, SURVEY_SCHEMA
from starmart.sources.tables import RawSources

CSV_SUFFIX = ".csv"


def is_csv(name: Column) -> Column:
    """Case-sensitive: ``.CSV`` is not a candidate."""
    return name.endswith(CSV_SUFFIX)


def _preference(keyword: str) -> Column:
    """Smaller is better: keyword match first, then larger size, then smaller name."""
    match = F.lower(F.col("file_name")).contains(keyword.lower())
    return F.struct(
        F.when(match, F.lit(0)).otherwise(F.lit(1)).alias("no_match"),
        (F.lit(0) - F.col("size_bytes")).alias("neg_size"),
        F.col("file_name").alias("name"),
    )


def select_sources(listing: DataFrame, keyword: str = "public") -> DataFrame:
    """One row per folder that holds a CSV: the file to load."""
    candidates = listing.where(is_csv(F.col("file_name")))
    chosen = candidates.groupBy("folder").agg(
        F.min_by(F.struct("file_id", "file_name", "size_bytes"), _preference(keyword)).alias("_f")
    )
    return chosen.select("folder", "_f.file_id", "_f.file_name", "_f.size_bytes")


def folders_without_csv(listing: DataFrame) -> DataFrame:
    """Folders that hold no CSV candidate, with an error message each."""
    per_folder = listing.groupBy("folder").agg(F.count_if(is_csv(F.col("file_name"))).alias("_csv"))
    return per_folder.where(F.col("_csv") == 0).select(
        "folder", F.concat(F.lit("no .csv file in "), F.col("folder")).alias("error")
    )


def list_csv_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """The ``*.csv`` exports directly inside ``folder`` as a listing (no content read).

    The glob is case-sensitive and matches one level only, so subfolders
    and ``.CSV`` files are not candidates. An export written in parts is a
    folder of its own whose name ends in ``.csv``; its parts add up.
    """
    folder = folder.rstrip("/")
    files = spark.read.format("binaryFile").load(f"{folder}/*{CSV_SUFFIX}").select("path", "length")
    inside = rf"/\Q{folder.rsplit('/', 1)[-1]}\E/([^/]+\.csv)(/[^/]+)?$"
    exports = files.groupBy(F.regexp_extract("path", inside, 1).alias("file_name")).agg(F.sum("length").alias("size_bytes"))
    return exports.select(
        F.lit(folder).alias("folder"), F.monotonically_increasing_id().alias("file_id"), "file_name", "size_bytes"
    )


def choose_export(spark: SparkSession, folder: str, keyword: str = "public") -> str:
    """Path of the export to load from one folder; an error when it holds no CSV."""
    try:
        rows = select_sources(list_csv_candidates(spark, folder), keyword).collect()
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = []
    if not rows:
        raise FileNotFoundError(f"no .csv file in {folder}")
    return f"{folder.rstrip('/')}/{rows[0]['file_name']}"


def scan_export(spark: SparkSession, folder: str, schema, keyword: str = "public") -> DataFrame:
    """Choose a folder's export and read it as typed CSV (declared schema, tokens NULL)."""
    return read_typed_csv(spark, choose_export(spark, folder, keyword), schema)


def load_exports(spark: SparkSession, survey: str, master: str, cost: str, rules: DataFrame) -> RawSources:
    """The warehouse's inputs from the landing folders of the three exports, and the name rules.

    A build reads the answers several times, so the columns it uses are parsed once and stored.
    """
    return RawSources(
        survey=stored(scan_export(spark, survey, SURVEY_SCHEMA, "public").select(*USED_SURVEY_COLUMNS), "exported-answers"),
        master=scan_export(spark, master, MASTER_SCHEMA, "continent"),
        cost=scan_export(spark, cost, COST_SCHEMA, "cost"),
        rules=rules,
    )
