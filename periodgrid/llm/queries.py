"""Queries that apply the corpus operators, with production settings, to full tables in a source directory."""

from __future__ import annotations

import os
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, size

from periodgrid.errors import require_settings
from periodgrid.llm import byte_bpe, compression_classifier, urls
from periodgrid.llm.line_dedup import drop_boilerplate, extract_visible_text
from periodgrid.llm.minhash import find_near_duplicates
from periodgrid.llm.mixing import round_robin_weights, plan_mix
from periodgrid.llm.quality_rules import evaluate_quality
from periodgrid.llm.range_join import find_embedding_duplicates
from periodgrid.llm.sketches import Similarity
from periodgrid.llm.token_counts import count_tokens
from periodgrid.llm.transducer import PieceModel
from periodgrid.llm.warc import WarcCollection, resolve_revisits
from periodgrid.storage import create_scratch_path, stage

GOOD_SCORE_THRESHOLD = 0.3
CONTEXT_TOKENS = 4096
SOURCE_WEIGHTS = round_robin_weights([5, 2, 1])
# Fixed because pages have no capture timestamp and jobs never read the system clock.
CAPTURED_AT = datetime(2025, 3, 15)
PIECE_MODEL_FILE = "piece_bpe_32k.model"
BYTE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def resolve_tokenizer_path(name: str, folder: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    require_settings(TOKENIZER_DIR=folder)
    return Path(folder) / name


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being good, holding out 20% of ids from training for evaluation."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = compression_classifier.fit(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= GOOD_SCORE_THRESHOLD).cast("int")
    return compression_classifier.score(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        predicted.alias("predicted"),
        "margin",
    )


def archived_pages(
    spark: SparkSession,
    sf_dir: str,
    target: str | None = None,
    captured_at: datetime = CAPTURED_AT,
) -> DataFrame:
    """Archive all pages as WARC in ``target``, then look up each URL in the index and return the record details."""
    pages = read_table(spark, sf_dir, "pages")
    collection = WarcCollection(spark, target or create_scratch_path(spark, "warc"))
    collection.write(pages, captured_at)
    return resolve_revisits(collection.read(collection.index.find(pages)))


def embedding_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each vector's link count and component, linking same-label vectors with cosine similarity >= 0.98."""
    return find_embedding_duplicates(read_table(spark, sf_dir, "embeddings"))


def document_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's component, linking documents that share at least 85% of their 3-word shingles."""
    return find_near_duplicates(
        read_table(spark, sf_dir, "documents"), Similarity(shingle_words=3, percent=85)
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's counts and filter result, bounding the cutoff's false rejections at 5% per language."""
    results = evaluate_quality(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return results.drop("text_hash")


def token_counts(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    model = PieceModel.load(resolve_tokenizer_path(PIECE_MODEL_FILE, tokenizer_dir))
    counts = count_tokens(read_table(spark, sf_dir, "documents"), model)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def token_digests(
    spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Round-trip each document through the tokenizer and return digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.load(
        resolve_tokenizer_path(BYTE_RANKS_FILE, tokenizer_dir)
    )
    return byte_bpe.encode(read_table(spark, sf_dir, "documents"), vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2("packed_ids", 256).alias("ids_sha256"),
        sha2(byte_bpe.decode(col("token_ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's sampled word count for a mix of 150% of the corpus, capped at two epochs per source."""
    return plan_mix(read_table(spark, sf_dir, "documents"), SOURCE_WEIGHTS)


def pages_without_boilerplate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's visible text, dropping lines found on over 2% (and at least three) of its host's pages."""
    pages = read_table(spark, sf_dir, "pages").select(
        "page_id",
        urls.extract_host(col("url")).alias("host"),
        extract_visible_text(col("html")).alias("text"),
    )
    return drop_boilerplate(
        stage(pages, "page_texts"), col("host"), ratio=0.02, min_pages=3
    )
