"""From raw documents to token ids: five stages, each over everything that the one before it kept.

Each stage takes the session, the documents and the folder of the input tables, and returns documents with the same
columns; the last returns token ids. Stages are stored as Parquet tables, so a lost executor never costs more than
the stage at work.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firelens.llm import byte_bpe, decontamination, language_id, ngram_join, secret_scan
from firelens.llm.texts import store
from firelens.session import run_folder, table_path


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Rows written once and read again; Spark then knows their size and sends small tables to every task."""
    return store(rows, run_folder(rows.sparkSession, name))


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents without text in any of the languages that the labelled documents have."""
    return language_id.keep_languages(docs, language_id.learn_profiles(docs))


def _keyed(docs: DataFrame) -> DataFrame:
    """Ids and texts with a key for each different row (``row_key``), as ids may be missing or shared."""
    return docs.select(F.xxhash64("doc_id", "text").alias("row_key"), "doc_id", "text")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near duplicates; a missing id counts as the highest."""
    keyed = _keyed(docs)
    groups = _stored(ngram_join.near_duplicates(keyed.select(F.col("row_key").alias("doc_id"), "text")).distinct(), "near-duplicates")
    ids = keyed.select("row_key", "doc_id").join(groups.selectExpr("doc_id as row_key", "component_id"), "row_key")
    lowest = F.min_by("row_key", F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("row_key")
    kept = _stored(ids.groupBy("component_id").agg(lowest).select("row_key"), "kept-keys")
    found = docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(kept, "row_key", "left_semi")
    return found.dropDuplicates(["row_key"]).select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that hold a passage of the table ``benchmark``."""
    keyed = _keyed(docs).select(F.col("row_key").alias("doc_id"), "text")
    leaks = decontamination.find_leaks(keyed, spark.read.parquet(table_path(sf_dir, "benchmark")))
    leaking = _stored(leaks.select(F.col("doc_id").alias("row_key")).distinct(), "leaking-keys")
    return docs.withColumn("row_key", F.xxhash64("doc_id", "text")).join(leaking, "row_key", "left_anti").select(*docs.columns)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace passwords, keys and tokens in the texts, and bring ``n_chars`` up to date."""
    masked = secret_scan.mask_secrets(docs, secret_scan.learn_field(docs))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast(docs.schema["n_chars"].dataType), "n_chars"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text (four bytes each), their number, and the text as it comes back from them."""
    encoded = byte_bpe.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), decode=True)
    return encoded.select("doc_id", "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.col("decoded").cast("string").alias("text"))


STAGES = [
    ("language identification", keep_known_languages),
    ("n-gram join", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scan", mask_secrets),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = _stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
