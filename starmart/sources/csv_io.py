"""Headed CSV export and import of the survey with a declared schema.

Export quotes fields that hold the separator, quotes or line breaks,
doubles inner quotes, writes NULL as an empty field, keeps surrounding
whitespace, timestamps to the microsecond and doubles with all digits.
Import reads with the declared schema and ``multiLine`` so quoted records
with line breaks stay whole, then applies the missing-token rule. Each file is
then read by one task, so exports are written as files of a bounded number of
records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starmart.sources.tables import null_missing_text

TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

RECORDS_PER_FILE = 100_000

_COMMON = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "timestampFormat": TIMESTAMP_FORMAT,
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, compression: str = "none") -> None:
    """Write ``df`` as headed CSV files into a new folder ``path``; ``read_csv`` takes them compressed as well."""
    (
        df.write.mode("errorifexists")
        .options(**_COMMON)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("lineSep", "\n")
        .option("maxRecordsPerFile", RECORDS_PER_FILE)
        .option("compression", compression)
        .csv(path)
    )


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read headed CSV files with a declared schema; quoted line breaks are kept."""
    return (
        spark.read.schema(schema)
        .options(**_COMMON)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("nullValue", "")
        .option("emptyValue", "")
        .csv(path)
    )


def read_typed_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """CSV read with the declared schema and missing tokens turned into NULL."""
    return null_missing_text(read_csv(spark, path, schema))
