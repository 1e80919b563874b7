"""From raw documents to training tokens: drop poor texts and near copies, remove
credentials, mix the sources and encode the result.

Every stage takes the documents that the one before it kept, and returns documents;
the last one returns their tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodestar.llm.bpe import VOCABULARY, read_ranks, round_trip
from lodestar.llm.mixing import block_count, mix_documents
from lodestar.llm.quality_trees import fit_quality, score_quality
from lodestar.llm.secrets import scan_secrets
from lodestar.llm.similarity import compare_documents, text_hash
from lodestar.session import run_dir

MIN_QUALITY = 0.3


def packed(docs: DataFrame, needed: list[str]) -> DataFrame:
    """The columns ``needed`` and, out of the way of any new names, all others in one."""
    rest = [F.col(f"`{c}`") for c in docs.columns if c not in needed]
    return docs.select(*needed, F.struct(F.lit(True).alias("__any"), *rest).alias("__rest"))


def unpacked(rows: DataFrame, names: list[str], needed: list[str]) -> DataFrame:
    """The columns ``names`` as they were before ``packed``."""
    return rows.select(*(c if c in needed else F.col("__rest")[c].alias(c) for c in names))


def drop_poor_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality trees, trained on the labels table, don't reject."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = score_quality(packed(docs, ["text"]), model, ["text", "__rest"])
    return unpacked(scored.where(F.col("score") >= MIN_QUALITY), docs.columns, ["text"])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each class of near copies.

    Rows that repeat an id with another text are documents of their own; of rows
    that repeat both one stays. Rows without an id stay.
    """
    extra = compare_documents(docs).where("not first").selectExpr("doc_id as __id", "text_hash as __hash").distinct()
    kept = docs.join(extra, (F.col("doc_id") == F.col("__id")) & (text_hash() == F.col("__hash")), "left_anti")
    return kept.where("doc_id is not null").dropDuplicates(["doc_id", "text"]).union(kept.where("doc_id is null"))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their credentials cut out of the text."""
    clean = scan_secrets(packed(docs, ["text"]), ["__rest"]).withColumnRenamed("redacted", "text")
    return unpacked(clean, docs.columns, ["text"]).withColumn("n_chars", F.char_length("text").cast("long"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, as often as the mix takes them."""
    needed = ["doc_id", "source", "text"]
    return unpacked(mix_documents(packed(docs, needed), block_count(docs)), docs.columns, needed)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document, and whether they decode to its text."""
    ranks = read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
    keep = ["doc_id", "lang", "source", "digest"]
    rows = docs.withColumn("digest", F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256))
    return round_trip(rows, ranks, keep).select(
        "doc_id", "lang", "source", F.size("token_ids").alias("n_tokens"), "token_ids",
        (F.sha2("decoded", 256) == F.col("digest")).alias("intact"))


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near copies", drop_near_copies),
    ("secrets", remove_secrets),
    ("source mix", mix_sources),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each one's result is stored and read again."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
