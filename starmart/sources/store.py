"""Versioned table store for the warehouse and stored reports.

A build writes every table into a new folder ``<root>/<build_id>/<table>``
and writes ``<root>/<build_id>/_manifest`` last. Readers take the newest
build that has a manifest, so a rebuild replaces what readers see in one
step, a failed build is never visible, and no earlier build is deleted.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

MANIFEST = "_manifest"
MANIFEST_SCHEMA = (
    "build_id string, position int, table_name string, n_rows long, path string, source_version string, "
    "bucket_column string, n_buckets int"
)


def new_build_id() -> str:
    now = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")
    return f"build-{now}-{uuid.uuid4().hex[:8]}"


def write_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    build_id: str | None = None,
    row_counts: Mapping[str, int] | None = None,
    stages: Sequence[Sequence[str]] | None = None,
    source_version: str | None = None,
    partition_by: Sequence[str] = (),
    buckets: Mapping[str, tuple[str, int]] | None = None,
) -> DataFrame:
    """Write ``tables`` as one new build; return its manifest.

    ``stages`` orders the writes: the tables of one stage are written
    concurrently (Spark runs jobs from several threads), stages one after
    another; by default every table is its own stage, in the given order.
    The manifest has one row per table: build_id, table_name, n_rows, path,
    and the ``source_version`` of the input that the build was made from.
    ``row_counts`` gives counts already known (for example from validation);
    other tables are counted from the written files. ``partition_by`` names
    columns whose values get folders of their own. ``buckets`` gives tables
    that are joined to each other a key column and a number of buckets, the
    same for all of them; ``open_table`` reads them so that Spark joins them
    by that key without a shuffle.
    """
    buckets = buckets or {}
    build_id = build_id or new_build_id()
    base = f"{root.rstrip('/')}/{build_id}"
    names = list(tables)
    stages = [list(st) for st in stages] if stages else [[n] for n in names]
    if sorted(n for st in stages for n in st) != sorted(names):
        raise ValueError("stages must name every table exactly once")

    def write(name: str) -> None:
        if name in buckets:
            _write_bucketed(tables[name], f"{base}/{name}", *buckets[name])
        else:
            tables[name].write.mode("errorifexists").partitionBy(*partition_by).parquet(f"{base}/{name}")

    for stage in stages:
        if len(stage) == 1:
            write(stage[0])
        else:
            with ThreadPoolExecutor(max_workers=min(8, len(stage))) as pool:
                list(pool.map(write, stage))
    rows = []
    for position, name in enumerate(names):
        path = f"{base}/{name}"
        if row_counts is not None and name in row_counts:
            n = row_counts[name]
        else:
            n = spark.read.parquet(path).count()
        rows.append((build_id, position, name, int(n), path, source_version, *buckets.get(name, (None, None))))
    manifest = spark.createDataFrame(rows, MANIFEST_SCHEMA)
    manifest.coalesce(1).write.mode("errorifexists").json(f"{base}/{MANIFEST}")
    return manifest


def _catalog_name() -> str:
    return f"starmart_{uuid.uuid4().hex}"


def _write_bucketed(df: DataFrame, path: str, column: str, number: int) -> None:
    # Spark buckets tables of the catalog only. The entry goes again, the files stay.
    name = _catalog_name()
    dealt = df.repartition(number, column)  # so that each bucket is one file
    dealt.write.bucketBy(number, column).sortBy(column).option("path", path).saveAsTable(name)
    df.sparkSession.sql(f"DROP TABLE {name}")


def open_table(spark: SparkSession, entry: Row, schema: T.StructType | None = None) -> DataFrame:
    """The stored table that a row of a manifest names, with its buckets if it has any."""
    schema = schema or spark.read.parquet(entry["path"]).schema
    if entry["n_buckets"] is None:
        return spark.read.schema(schema).parquet(entry["path"])
    name, key = _catalog_name(), entry["bucket_column"]
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    path = entry["path"].replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE TABLE {name} ({columns}) USING parquet OPTIONS (path '{path}') "
        f"CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {entry['n_buckets']} BUCKETS"
    )
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")  # the table is resolved; only its name goes
    return table


def all_manifests(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of every complete build below ``root``."""
    try:
        return spark.read.schema(MANIFEST_SCHEMA).json(f"{root.rstrip('/')}/*/{MANIFEST}")
    except AnalysisException as exc:
        raise FileNotFoundError(f"no complete build below {root}") from exc


def latest_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest rows of the newest complete build below ``root``."""
    builds = all_manifests(spark, root)
    return builds.join(builds.agg(F.max("build_id").alias("build_id")), "build_id", "inner")


def superseded_builds(spark: SparkSession, root: str) -> DataFrame:
    """``build_id`` and ``path`` of every table of older builds, which no new reader opens.

    They are listed, not removed: only their owner knows whether a running
    job still reads them.
    """
    builds = all_manifests(spark, root)
    newest = builds.agg(F.max("build_id").alias("build_id"))
    return builds.join(newest, "build_id", "left_anti").select("build_id", "path")


def newest_build(spark: SparkSession, root: str) -> list[Row]:
    """The manifest rows of the newest complete build, in written order."""
    entries = latest_manifest(spark, root).orderBy("position").collect()
    if not entries:
        raise FileNotFoundError(f"no complete build below {root}")
    return entries


def read_tables(spark: SparkSession, root: str) -> tuple[dict[str, DataFrame], dict[str, int]]:
    """The tables of the newest complete build, in written order, and their row counts."""
    entries = newest_build(spark, root)
    tables = {e["table_name"]: open_table(spark, e) for e in entries}
    return tables, {e["table_name"]: int(e["n_rows"]) for e in entries}


def append_table(df: DataFrame, path: str, schema) -> None:
    """Append rows to a Parquet table, cast by name to its declared schema.

    Columns missing from ``df`` fail the append; extra columns are dropped.
    Spark writes the new files in parallel, so there is no batch size to tune.
    """
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    typed.write.mode("append").parquet(path)


def append_batch(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, batch: str) -> bool:
    """Append rows to the tables below ``root``, once for each ``batch``.

    The batch counts from the moment its manifest is there. If it is already,
    nothing is written and the result is False. Readers use ``appended``.
    """
    try:
        if not all_manifests(spark, root).where(F.col("source_version") == batch).isEmpty():
            return False
    except FileNotFoundError:
        pass
    write_tables(spark, tables, root, source_version=batch)
    return True


def appended(spark: SparkSession, root: str, table: str, schema: T.StructType | str) -> DataFrame:
    """All rows that committed batches have appended to a table; none before the first one.

    Of a batch that two writers committed at the same time, the first counts.
    """
    try:
        parts = all_manifests(spark, root).where(F.col("table_name") == table)
        first = parts.groupBy("source_version").agg(F.min_by("path", "build_id").alias("path")).orderBy("path")
        paths = [r.path for r in first.collect()]  # one for each batch
    except FileNotFoundError:
        paths = []
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)
