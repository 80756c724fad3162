"""Readers of the raw input tables.

Every reader takes a folder and declares the schema. ``typed`` variants
apply the missing-token rule to text columns, which is how the load job
receives the exports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions.text import null_missing
from starmart.sources.schemas import (
    COST_SCHEMA,
    DELIVERIES_SCHEMA,
    MASTER_SCHEMA,
    RULES_SCHEMA,
    SOURCE_FILES_SCHEMA,
    SURVEY_SCHEMA,
)


def _table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def arriving(folder: str, name: str) -> str:
    """The files of a table as a stream source takes them, whether the table is one file or a folder.

    A stream's plain path must be a folder, so this is a pattern that only the table matches.
    """
    return f"{folder.rstrip('/')}/{name}[.]parquet"


def read_table(spark: SparkSession, folder: str, name: str, schema: T.StructType) -> DataFrame:
    """Read one Parquet table of a folder with a declared schema."""
    return spark.read.schema(schema).parquet(_table_path(folder, name))


def null_missing_text(df: DataFrame) -> DataFrame:
    """Apply the missing-token rule to every string column, keeping column order."""
    return df.select(
        *[
            null_missing(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_survey(spark: SparkSession, folder: str) -> DataFrame:
    """The survey export as delivered: declared schema, values untouched."""
    return read_table(spark, folder, "survey_responses", SURVEY_SCHEMA)


def typed_survey(spark: SparkSession, folder: str) -> DataFrame:
    """The survey as the load job receives it: declared schema, missing tokens NULL."""
    return null_missing_text(read_survey(spark, folder))


def typed_master(spark: SparkSession, folder: str) -> DataFrame:
    return null_missing_text(read_table(spark, folder, "country_master", MASTER_SCHEMA))


def typed_cost(spark: SparkSession, folder: str) -> DataFrame:
    return null_missing_text(read_table(spark, folder, "cost_indices", COST_SCHEMA))


def read_rules(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "name_rules", RULES_SCHEMA)


def read_source_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "source_files", SOURCE_FILES_SCHEMA)


def read_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "answer_deliveries", DELIVERIES_SCHEMA)


WAREHOUSE_INPUTS = ("survey_responses", "country_master", "cost_indices", "name_rules")


def source_version(spark: SparkSession, folder: str) -> str:
    """A text that changes whenever a file of the warehouse's inputs does.

    It comes from the files' paths, sizes and times; no content is read.
    """
    files = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", "true")
        .load([_table_path(folder, name) for name in WAREHOUSE_INPUTS])
        .select("path", "length", "modificationTime")
    )
    marks = F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")
    found = files.agg(F.count(F.lit(1)).alias("n"), F.sum(marks).alias("marks")).collect()[0]
    return f"{found['n']} files {found['marks']}"


@dataclass(frozen=True)
class RawSources:
    """The four inputs of the warehouse build, already typed."""

    survey: DataFrame
    master: DataFrame
    cost: DataFrame
    rules: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "RawSources":
        return cls(
            survey=typed_survey(spark, folder),
            master=typed_master(spark, folder),
            cost=typed_cost(spark, folder),
            rules=read_rules(spark, folder),
        )

    def with_survey(self, survey: DataFrame) -> "RawSources":
        return RawSources(survey=survey, master=self.master, cost=self.cost, rules=self.rules)
