"""Reading inputs, storing intermediate tables and picking rows of a document table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.runtime import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later plans start from the files, so a lost executor costs no earlier
    work, and Spark knows the table's true size when it plans joins.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def width(spark: SparkSession) -> int:
    """How many partitions a shuffle of this session has."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def row_key():
    """A hash that tells documents apart by id and text; a NULL counts as absent."""
    return F.xxhash64("doc_id", "text")


def keep_rows(docs: DataFrame, chosen: DataFrame) -> DataFrame:
    """The rows of ``docs`` named by ``chosen`` (``doc_id``, ``row_key``, ``n_rows``).

    ``n_rows`` says how many rows share that id and text; of such repeated
    rows one stays. The columns of ``docs`` come back unchanged.
    """
    key = free_name(docs, "row_key")
    keyed = docs.withColumn(key, row_key())
    picked = chosen.select(F.col("doc_id").alias("_id"), F.col("row_key").alias("_key"))
    same = (keyed[key] == picked["_key"]) & keyed["doc_id"].eqNullSafe(picked["_id"])
    kept = keyed.join(picked, same, "left_semi")
    if not chosen.where("n_rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", key])
    return kept.drop(key)
