"""Convert raw documents to token ids: filter, clean, deduplicate, mix and encode.

Each stage writes its output to shared storage for the next stage to read, so losing an executor retries a task
instead of the whole run. All stages process texts of any length without truncation and return empty output for
empty input. All but the last pass through extra columns, regardless of their names.

To run standalone: ``spark-submit corpus_pipeline.py SOURCE OUTPUT``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, sha2, size

from periodgrid.llm import byte_bpe
from periodgrid.llm.columns import WORD_REGEX
from periodgrid.llm.line_dedup import drop_boilerplate
from periodgrid.llm.minhash import drop_near_duplicates
from periodgrid.llm.mixing import mix
from periodgrid.llm.quality_rules import filter_by_quality
from periodgrid.llm.queries import (
    BYTE_RANKS_FILE,
    SOURCE_WEIGHTS,
    read_table,
    resolve_tokenizer_path,
)
from periodgrid.llm.sketches import Similarity
from periodgrid.session import build_session
from periodgrid.storage import stage


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, using per-language thresholds validated against the labels.

    Null and empty texts are dropped, and documents exactly at a threshold are kept. Null languages form their
    own group. Rows with null or duplicate ids are evaluated independently on their own text.
    """
    return filter_by_quality(docs, read_table(spark, sf_dir, "labels"))


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines per source, and drop documents that contain only boilerplate.

    A line is removed if it appears in more than 1% of its source's documents and in at least five. The ratio is
    low because a source has many different footers and notices, each appearing in few of its documents.

    The source is used as the host. ``n_chars`` is recomputed, and any ``n_dropped_lines`` column is dropped.
    Null and empty texts, rows without a source and lines exactly at the ratio are kept. Duplicate texts count once
    per source, so a heavily duplicated document is not treated as boilerplate and the next stage can keep one copy.
    """
    cleaned = drop_boilerplate(
        docs, col("source"), ratio=0.01, min_pages=5, copies_once=True
    )
    cleaned = cleaned.withColumn("n_chars", length("text").cast("long"))
    return cleaned.filter(
        (col("n_dropped_lines") == 0) | col("text").rlike(WORD_REGEX)
    ).drop("n_dropped_lines")


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, at 80% similarity on 5-word shingles.

    The threshold is inclusive. Null texts, texts with no words and rows with a null id are kept. Rows that
    share an id are deduplicated to one.
    """
    return drop_near_duplicates(docs, Similarity(shingle_words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target weight. Upsampled documents keep their ids.

    Null sources form their own group, and null and empty texts have zero weight. Rows with the same id and
    text are sampled together.
    """
    return mix(docs, SOURCE_WEIGHTS)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each row and return doc_id, n_tokens, token_ids and the SHA-256 digest of the decoded bytes.

    Null and empty texts produce no tokens, tied merges apply left to right, and duplicate rows are preserved.
    """
    vocabulary = byte_bpe.Vocabulary.load(resolve_tokenizer_path(BYTE_RANKS_FILE))
    return byte_bpe.encode(docs, vocabulary).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        "token_ids",
        sha2(byte_bpe.decode(col("token_ids"), vocabulary), 256).alias(
            "decoded_sha256"
        ),
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", remove_boilerplate),
    ("minhash_near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("byte_bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. See each operator for its null and duplicate handling."""
    docs = read_table(spark, sf_dir, "documents")
    for stage_name, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir), stage_name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__)
    parser.add_argument(
        "source", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus_pipeline"), args.source).write.parquet(args.output)


if __name__ == "__main__":
    main()
