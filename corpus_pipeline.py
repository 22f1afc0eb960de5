"""Prepares a corpus of documents for training, in five stages.

Quality rules drop poor documents, shared lines go, one document of each group of
near-duplicates stays, sources are interleaved at their target weights, and the
documents are packed into sequences. Each stage takes (spark, docs, tables
folder); its result is written and read again as the next one's documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import jobs, line_dedup, mixing, near_duplicates, packing, quality
from chainlens.llm.tables import Workspace


def good_documents(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that pass the quality rules; their other columns may have any name, also those of the rules' results."""
    others = [c for c in docs.columns if c not in ("doc_id", "text")]
    packed = docs.select("doc_id", "text", F.struct(F.lit(0).alias("_"), *others).alias("_others"))
    judged = quality.quality_rules(packed, spark.read.parquet(f"{tables}/labels.parquet")).filter("kept")
    return judged.select(*[F.col("_others")[c].alias(c) if c in others else c for c in docs.columns])


def without_shared_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without lines that five or more of them share."""
    return line_dedup.drop_repeated_lines(docs).select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return near_duplicates.remove_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, in an order that keeps each source at its target weight."""
    return mixing.mix_sources(docs)


def packed(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of each document's tokens in sequences of 4096."""
    return packing.pack_documents(docs, jobs.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", good_documents),
    ("line dedup", without_shared_lines),
    ("near-duplicates", without_near_duplicates),
    ("mixing", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of the tables folder; returns the last one's result."""
    work = Workspace(spark, "corpus-pipeline")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = work.write(stage(spark, docs, sf_dir))
    return docs
