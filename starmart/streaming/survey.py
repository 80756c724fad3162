"""Structured Streaming jobs over survey answers landing as files.

Answers arrive as Parquet files in a landing folder, in any order and in
any number of files; late answers (older submission times than answers
already seen) and re-deliveries are normal. Every job keeps its progress
in a checkpoint folder, so a stopped job restarted on the same folders
resumes where it stopped without losing or repeating answers:

* ``ingest_survey``: schema applied, missing tokens nulled, fully repeated
  rows dropped across micro-batches (state keyed by id and row hash), the
  accepted rows appended to a Parquet table by the exactly-once file sink.
* ``country_counts`` and ``daily_counts``: running aggregates. No watermark
  closes them, so a late answer still counts in its own day; each
  micro-batch appends the updated rows with its batch id, and readers take
  the newest row per key (a replayed batch writes the same values again).
* ``flag_late_arrivals``: reads the log of deliveries; answers submitted
  before the watermark (the latest submission time of all earlier arrivals
  minus a delay) are flagged, not dropped.
* ``refresh_facts``: each micro-batch appends its accepted answers to a
  clean raw table and rebuilds the warehouse from it as a new validated
  build, because the global trim bounds can move every fact.

Jobs run with ``availableNow`` by default (process what has landed, then
stop); pass ``trigger={"processingTime": "1 minute"}`` to keep running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from starmart.operators.reconcile import canonicalize, exclude_values, rules_of
from starmart.plans.warehouse import geography_dimension, rebuild_warehouse
from starmart.runtime import stored
from starmart.sources.schemas import DELIVERIES_SCHEMA, SURVEY_COLUMNS, SURVEY_SCHEMA
from starmart.sources.store import new_build_id
from starmart.sources.tables import RawSources, null_missing_text
from starmart.plans.audits import utc_day

ROW_HASH = "_row_hash"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb_state(spark: SparkSession) -> None:
    """Keep large de-duplication state on disk unless the session chose a provider."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def survey_stream(spark: SparkSession, landing: str, files_per_batch: int | None = None) -> DataFrame:
    """Answers landing in ``landing`` as a typed stream (declared schema, tokens NULL)."""
    reader = spark.readStream.schema(SURVEY_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return null_missing_text(reader.parquet(landing))


def distinct_answers(stream: DataFrame) -> DataFrame:
    """Drop fully repeated rows, also across micro-batches and restarts.

    The state holds only (ResponseId, 64-bit row hash) per accepted row.
    """
    hashed = stream.withColumn(ROW_HASH, F.xxhash64(*[F.col(c) for c in SURVEY_COLUMNS]))
    return hashed.dropDuplicates(["ResponseId", ROW_HASH]).drop(ROW_HASH)


def _start(writer, trigger: dict | None):
    trigger = trigger or {"availableNow": True}
    return writer.trigger(**trigger).start()


def ingest_survey(
    spark: SparkSession,
    landing: str,
    table: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Append accepted answers to the Parquet table ``table``; returns the query."""
    _use_rocksdb_state(spark)
    accepted = distinct_answers(survey_stream(spark, landing, files_per_batch))
    writer = accepted.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    query = _start(writer.option("path", table), trigger)
    if wait:
        query.awaitTermination()
    return query


def read_ingested(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(SURVEY_SCHEMA).parquet(table)


def _append_updates(path: str):
    """foreachBatch writer: append the batch's updated rows tagged with its id."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(path)

    return write


def latest_per_key(spark: SparkSession, path: str, keys: list[str]) -> DataFrame:
    """The newest row of each key in an update log written by ``_append_updates``."""
    log = spark.read.parquet(path)
    values = [c for c in log.columns if c not in keys and c != "batch_id"]
    newest = log.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
    return newest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def country_counts(
    spark: SparkSession,
    src: RawSources,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Running answers per reconciled country (matched countries only)."""
    _use_rocksdb_state(spark)
    answers = distinct_answers(survey_stream(spark, landing, files_per_batch))
    answers = exclude_values(answers, "Country", rules_of(src.rules, "survey", "deny"))
    answers = canonicalize(answers, "Country", rules_of(src.rules, "survey", "alias"), "country_name")
    # Stored, so that its size is known and it is the side that is broadcast.
    known = stored(geography_dimension(src, check_master=False).select("country_name"), "countries")
    matched = answers.join(known, "country_name", "inner")
    counts = matched.groupBy("country_name").agg(
        F.count(F.lit(1)).cast("long").alias("n_responses"),
        F.count("ConvertedCompYearly").cast("long").alias("n_with_compensation"),
    )
    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    query = _start(writer.foreachBatch(_append_updates(output)), trigger)
    if wait:
        query.awaitTermination()
    return query


def read_country_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, ["country_name"])


def daily_counts(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Answers per UTC submission day (one-day event-time windows, kept open)."""
    _use_rocksdb_state(spark)
    answers = distinct_answers(survey_stream(spark, landing, files_per_batch))
    per_day = answers.groupBy(F.window("submitted_at", "1 day")).agg(F.count(F.lit(1)).cast("long").alias("n_responses"))
    per_day = per_day.select(utc_day(F.col("window.start")).alias("day"), "n_responses")
    writer = per_day.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
    query = _start(writer.foreachBatch(_append_updates(output)), trigger)
    if wait:
        query.awaitTermination()
    return query


def read_daily_counts(spark: SparkSession, output: str) -> DataFrame:
    return latest_per_key(spark, output, ["day"])


def flag_late_arrivals(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    delay: str = "24 hours",
    files_per_batch: int | None = None,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Every delivery with the watermark it met and whether it was late.

    The watermark is the latest submission time among all deliveries that
    arrived earlier, less ``delay``. Deliveries of one drop share their arrival
    time, so a small table holds the latest submission of each drop; it is
    kept from batch to batch.
    """
    drops_log = f"{output}-drops"

    def flag(batch: DataFrame, batch_id: int) -> None:
        # A batch that runs again after a failure is a newer attempt, and the readers take its newest.
        attempt = new_build_id()
        drops = batch.groupBy("arrived_at").agg(F.max("submitted_at").alias("latest"))
        drops = stored(drops, "drops")
        earlier = _finished(spark, drops_log)
        known = drops if earlier is None else drops.unionByName(
            earlier.where(F.col("batch_id") < batch_id).select("arrived_at", "latest")
        )
        before = Window.orderBy("arrived_at").rowsBetween(Window.unboundedPreceding, -1)
        marks = (
            known.groupBy("arrived_at")
            .agg(F.max("latest").alias("latest"))
            .select("arrived_at", (F.max("latest").over(before) - F.expr(f"INTERVAL {delay}")).alias("watermark"))
        )
        flagged = batch.join(marks, "arrived_at").select(
            "delivery_id",
            F.col("ResponseId").alias("response_id"),
            "submitted_at",
            "arrived_at",
            "watermark",
            F.coalesce(F.col("submitted_at") < F.col("watermark"), F.lit(False)).alias("is_late"),
        )
        mark = {"batch_id": F.lit(batch_id).cast("long"), "attempt": F.lit(attempt)}
        flagged.withColumns(mark).write.mode("append").parquet(output)
        # Written last: an attempt without its drops did not finish.
        drops.withColumns(mark).write.mode("append").parquet(drops_log)

    reader = spark.readStream.schema(DELIVERIES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(landing).writeStream.option("checkpointLocation", checkpoint).foreachBatch(flag)
    query = _start(writer, trigger)
    if wait:
        query.awaitTermination()
    return query


def _finished(spark: SparkSession, drops_log: str) -> DataFrame | None:
    """The drops of the newest finished attempt of every batch; None before the first."""
    try:
        log = spark.read.parquet(drops_log)
    except AnalysisException:
        return None
    newest = log.groupBy("batch_id").agg(F.max("attempt").alias("attempt"))
    return log.join(newest, ["batch_id", "attempt"], "left_semi")


def read_late_arrivals(spark: SparkSession, output: str) -> DataFrame:
    attempts = _finished(spark, f"{output}-drops").select("batch_id", "attempt").distinct()
    flagged = spark.read.parquet(output)
    return flagged.join(attempts, ["batch_id", "attempt"], "left_semi").drop("batch_id", "attempt")


def refresh_facts(
    spark: SparkSession,
    src: RawSources,
    landing: str,
    clean_table: str,
    warehouse_root: str,
    checkpoint: str,
    files_per_batch: int | None = None,
    trigger: dict | None = None,
    wait: bool = True,
):
    """Keep the warehouse current: after each micro-batch, a new validated build.

    A replayed micro-batch may append its rows to the clean table twice;
    the build counts fully repeated rows once, so the facts are unchanged.
    """
    _use_rocksdb_state(spark)
    answers = distinct_answers(survey_stream(spark, landing, files_per_batch))

    def refresh(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(clean_table)
        clean = null_missing_text(spark.read.schema(SURVEY_SCHEMA).parquet(clean_table))
        rebuild_warehouse(spark, src.with_survey(clean), warehouse_root)

    writer = answers.writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    query = _start(writer.foreachBatch(refresh), trigger)
    if wait:
        query.awaitTermination()
    return query
