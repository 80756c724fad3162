"""The corpus operators with their standing parameters, over the tables of a folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.divergence import source_divergence
from starmart.llm.exact_dedup import find_copies
from starmart.llm.hidden_markov import score_texts
from starmart.llm.language import language_of, learn_profiles
from starmart.llm.lexical_search import rank_documents
from starmart.llm.mixing import mix_report
from starmart.llm.personal_data import personal_data_report
from starmart.llm.pieces import encode_documents
from starmart.llm.secrets import secrets_report
from starmart.llm.sharding import even_tree, shard_documents
from starmart.llm.simhash import near_duplicates
from starmart.llm.tables import read_table
from starmart.llm.urls import ALLOW, BLOCK, Rule, judge_urls

VOCABULARY = "piece_bpe_32k.model"
URL_RULES = [
    Rule(ALLOW, "com", "/"),
    Rule(BLOCK, "example.com", "/en/"),
    Rule(ALLOW, "www.example.com", "/en/"),
    Rule(BLOCK, "net", "/es/"),
    Rule(BLOCK, "net", "/fr/"),
]
N_SHARDS = 8
SHINGLE_WORDS, MAX_BITS = 4, 4
SOURCE_WEIGHTS, MAX_EPOCHS, MIX_SEED = [5, 2, 1], 3, 20_240


def vocabulary() -> bytes:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return find_copies(read_table(spark, folder, "documents")).drop("row_key")


def simhash_components(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    docs = read_table(spark, folder, "documents")
    return near_duplicates(docs, SHINGLE_WORDS, MAX_BITS).drop("root", "row_key")


def shard_placement(spark: SparkSession, folder: str) -> DataFrame:
    """Every document on one of eight shards, placed by its key."""
    placed = shard_documents(read_table(spark, folder, "documents"), even_tree(N_SHARDS))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document the weighted mix of sources takes."""
    return mix_report(read_table(spark, folder, "documents"), SOURCE_WEIGHTS, MAX_EPOCHS, MIX_SEED)


def held_out(doc_id: str = "doc_id"):
    """A third of the documents, by id, that language profiles never learn from."""
    return F.pmod(F.crc32(F.col(doc_id).cast("string")), F.lit(3)) == 1


def predicted_language(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from those that are not held out."""
    docs = read_table(spark, folder, "documents")
    profiles = learn_profiles(docs.where(~held_out()))
    guessed = docs.select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), language_of(profiles)("text").alias("guess")
    )
    return guessed.select("doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score")


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The piece ids of every document, and whether they decode to its text."""
    return encode_documents(read_table(spark, folder, "documents"), vocabulary())


def judged_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page's url is allowed or blocked, and by which rule."""
    return judge_urls(read_table(spark, folder, "pages"), URL_RULES)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data_report(read_table(spark, folder, "documents"))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document."""
    return secrets_report(read_table(spark, folder, "documents"))


def source_audit(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ from each other and from the language."""
    return source_divergence(read_table(spark, folder, "documents"))


def text_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely a language model finds every document; a tenth of them, by id, it never learned from."""
    apart = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(10)) == 0
    scored = score_texts(read_table(spark, folder, "documents"), ~apart)
    return scored.withColumn("held_out", F.coalesce(apart, F.lit(False))).select(
        "doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"
    )


def benchmark_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
