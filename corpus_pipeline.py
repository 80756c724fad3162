"""From raw documents to token ids: the stages of a training corpus.

Each stage takes the documents that the one before it kept and returns
documents with the same columns; the last returns their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.llm.exact_dedup import drop_copies
from starmart.llm.language import language_of, learn_profiles
from starmart.llm.mixing import mix_documents
from starmart.llm.pieces import encode_documents
from starmart.llm.queries import (
    MAX_BITS,
    MAX_EPOCHS,
    MIX_SEED,
    SHINGLE_WORDS,
    SOURCE_WEIGHTS,
    held_out,
    vocabulary,
)
from starmart.llm.simhash import drop_near_duplicates
from starmart.llm.tables import stored


def identify_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a known language.

    Those without a letter go, and those that share nothing with the profile
    of any language. If no document has a language label, nothing is known
    about languages and all documents stay.
    """
    profiles = learn_profiles(docs.where(~held_out()))
    return docs.where(language_of(profiles)("text")["score"] > 0) if profiles.languages else docs


def drop_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs, SHINGLE_WORDS, MAX_BITS)


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as often as the weighted mix of their sources takes them."""
    return mix_documents(docs, SOURCE_WEIGHTS, MAX_EPOCHS, MIX_SEED)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document."""
    return encode_documents(docs, vocabulary())


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("mix", mix_sources),
    ("encode", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents of a folder; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
