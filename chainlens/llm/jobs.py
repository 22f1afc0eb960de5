"""Runnable corpus jobs over a folder of tables.

Each function takes a SparkSession and the folder holding the tables as
`<name>.parquet` (documents, labels, pages, embeddings) and returns one row for each input
row, or for each of its parts: offsets, counts and checksums that sum up what the
operator made. For the texts, spans and files themselves call the operators.
Tokenizer files are taken from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainlens.llm import (
    line_dedup,
    main_text,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    quality,
    repeated_passages,
    secret_scan,
    token_counts,
    token_files,
)
from chainlens.sources.storage import new_run_dir


def _read(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_file(name: str) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _sha256(text: str):
    return F.sha2(F.col(text).cast("binary"), 256)


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Documents packed into as few sequences of 4096 tokens as possible."""
    return packing.pack_documents(_read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = main_text.extract_main_text(_read(spark, root, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("bigint").alias("n_chars"))


def secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and random strings in every document, as counts and spans."""
    found = secret_scan.find_secrets(_read(spark, root, "documents").select("doc_id", "text")).select("doc_id", "secrets")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    base = listed(F.filter("secrets", lambda s: s["kind"] != "random"))
    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(base, 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"), count("random"),
    )


def near_duplicates_by_word_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each document's group of near-duplicates by pairs of words."""
    return near_duplicates.near_duplicate_groups(_read(spark, root, "documents"), words=2).drop("text_key")


def token_file_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Writes every document's token ids to binary files and reads them back through their index."""
    docs, folder = _read(spark, root, "documents"), new_run_dir(spark, "token-files")
    token_files.write_token_files(docs, folder, tokenizer_file("byte_bpe_50k.json"))
    back = token_files.read_tokens(spark, folder, docs.select("doc_id"))
    return back.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """The documents in an order that keeps each source at its target weight."""
    return mixing.mix_sources(_read(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality counts of every document, and whether it is kept."""
    docs = _read(spark, root, "documents").select("doc_id", "text")
    return quality.quality_rules(docs, _read(spark, root, "labels")).drop("text")


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The ten nearest vectors found for every hundredth vector."""
    vectors = _read(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 100 = 0"))


def passages_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the 100-byte strings that occurred earlier."""
    rest = repeated_passages.remove_repeated_passages(_read(spark, root, "documents"))
    return rest.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def lines_removed(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without lines that five or more documents share."""
    rest = line_dedup.drop_repeated_lines(_read(spark, root, "documents").select("doc_id", "text"))
    return rest.select("doc_id", "n_lines", "n_dropped", _sha256("text").alias("kept_sha256"))


def document_tokens(spark: SparkSession, root: str, limit: int = 2048) -> DataFrame:
    """Every document's length in bytes and tokens, and whether it has more than `limit` tokens."""
    counts = token_counts.count_tokens(_read(spark, root, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
