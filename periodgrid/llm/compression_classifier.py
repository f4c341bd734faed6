"""A quality classifier based on which of two zstandard dictionaries compresses a text better.

One dictionary is trained on good texts and one on bad. A text's *margin* is the difference between its two
compressed sizes, divided by the square root of its length because random variation grows at that rate. Platt
scaling converts the margin into the probability of "good".
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    broadcast,
    col,
    first,
    octet_length,
    xxhash64,
)

from periodgrid.llm.columns import text_or_empty
from periodgrid.llm.workers import map_rows

COMPRESSION_LEVEL = 3
DICTIONARY_BYTES = 110 << 10
# Dictionary training parameters: the segment size (k) and the size of the substrings used to score segments (d).
SEGMENT_BYTES, SUBSTRING_BYTES = 200, 8
NUM_FOLDS = 5
# Margins beyond this magnitude are scaled logarithmically, so that outliers do not flatten the calibration curve.
MARGIN_SCALE = 0.25


@dataclass(frozen=True)
class CompressionModel:
    good: bytes
    bad: bytes
    slope: float = 0.0
    intercept: float = 0.0

    def margin_function(self) -> Callable[[bytes], float]:
        """Return a function that computes a text's margin. Compressors are created here as they cannot be pickled."""
        good_compressor = _create_compressor(self.good)
        bad_compressor = _create_compressor(self.bad)

        def compute_margin(text: bytes) -> float:
            good_size = len(good_compressor.compress(text))
            bad_size = len(bad_compressor.compress(text))
            return (bad_size - good_size) / math.sqrt(max(len(text), 1))

        return compute_margin

    def probability(self, margin: float) -> float:
        return float(_sigmoid(self.slope * _arcsinh_transform(margin) + self.intercept))


def fit(
    docs_df: DataFrame,
    labels_df: DataFrame,
    sample_rows: int = 10_000,
    sample_bytes: int = 48 << 20,
) -> CompressionModel:
    """Train a model on ``docs_df`` (doc_id, text) and ``labels_df`` (doc_id, quality: 1 for good, 0 for bad).

    Training uses a random sample of untruncated labelled texts, capped at ``sample_rows`` texts and ``sample_bytes``
    in total. Calibration uses out-of-fold margins, with folds assigned by text hash so duplicates cannot leak.

    Other label values, null IDs and IDs with conflicting labels are ignored; duplicate rows count once. A class
    without texts gets an empty dictionary, and with no labels at all every score is 0.5.
    """
    sample = _collect_training_sample(docs_df, labels_df, sample_rows, sample_bytes)
    margins, labels = [], []
    for fold in range(NUM_FOLDS):
        compute_margin = _train_dictionaries(
            [row for row in sample if row.text_hash % NUM_FOLDS != fold]
        ).margin_function()
        holdout_rows = [row for row in sample if row.text_hash % NUM_FOLDS == fold]
        margins += [compute_margin(row.text) for row in holdout_rows]
        labels += [row.good for row in holdout_rows]
    slope, intercept = fit_platt_scaling(
        _arcsinh_transform(np.array(margins)), np.array(labels, bool)
    )
    return replace(_train_dictionaries(sample), slope=slope, intercept=intercept)


def score(docs_df: DataFrame, model: CompressionModel) -> DataFrame:
    """Return (doc_id, score, margin) for each row of ``docs_df`` (doc_id, text), based only on its full text.

    Null and empty texts have margin 0. Identical texts get identical scores, rows with null or duplicate IDs are
    scored like any other, other columns are ignored, and empty input produces empty output.
    """

    def score_partition(rows: Iterator[tuple]) -> Iterator[tuple]:
        compute_margin = model.margin_function()
        for doc_id, text in rows:
            margin = compute_margin(text)
            yield doc_id, model.probability(margin), margin

    texts_df = docs_df.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary")
    )
    return map_rows(
        texts_df, score_partition, "doc_id long, score double, margin double"
    )


def fit_platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit. Label smoothing keeps them finite for separable classes."""
    n_good, n_bad = is_good.sum(), (~is_good).sum()
    targets = np.where(is_good, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    features = np.column_stack([margins, np.ones(len(margins))])

    def log_loss(weights: np.ndarray) -> float:
        logits = features @ weights
        return float(np.sum(np.logaddexp(0, logits) - targets * logits))

    weights = np.zeros(2)
    while True:
        probs = _sigmoid(features @ weights)
        newton_step = np.linalg.pinv((features.T * probs * (1 - probs)) @ features) @ (
            features.T @ (probs - targets)
        )
        next_weights = min(
            (weights - newton_step / 2**n_halvings for n_halvings in range(12)),
            key=log_loss,
        )
        if log_loss(weights) - log_loss(next_weights) < 1e-9:
            return float(weights[0]), float(weights[1])
        weights = next_weights


def _collect_training_sample(
    docs_df: DataFrame, labels_df: DataFrame, sample_rows: int, sample_bytes: int
) -> list:
    """Collect (text_hash, good, text) rows to the driver, checking sizes first to stay within ``sample_bytes``."""
    valid_labels_df = (
        labels_df.filter(col("doc_id").isNotNull() & col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(
            bool_and(col("quality") == 1).alias("good"),
            bool_and(col("quality") == 0).alias("bad"),
        )
        .filter(col("good") | col("bad"))
        .join(docs_df.select("doc_id"), "doc_id", "left_semi")
    )
    sampled_labels_df = (
        valid_labels_df.orderBy(xxhash64("doc_id"), "doc_id")
        .limit(sample_rows)
        .select("doc_id", "good")
    )
    sampled_labels_df = docs_df.sparkSession.createDataFrame(
        sampled_labels_df.toArrow()
    )
    text = text_or_empty().cast("binary")
    texts_df = docs_df.select(
        "doc_id", xxhash64(text).alias("text_hash"), text.alias("text")
    )
    texts_df = texts_df.join(broadcast(sampled_labels_df), "doc_id")
    sizes_df = texts_df.select(
        "text_hash", octet_length("text").alias("size")
    ).distinct()
    selected_hashes = []
    for text_hash, size in sizes_df.orderBy("text_hash").limit(sample_rows).collect():
        if size <= sample_bytes:
            selected_hashes.append((text_hash,))
            sample_bytes -= size
    sample_df = texts_df.join(
        broadcast(
            docs_df.sparkSession.createDataFrame(selected_hashes, "text_hash long")
        ),
        "text_hash",
    )
    return sorted(
        sample_df.groupBy("text_hash")
        .agg(F.max("good").alias("good"), first("text").alias("text"))
        .collect()
    )


def _train_dictionaries(sample: Sequence) -> CompressionModel:
    return CompressionModel(
        *(
            _train_dictionary([row.text for row in sample if row.good == label])
            for label in (True, False)
        )
    )


def _train_dictionary(texts: Sequence[bytes]) -> bytes:
    """Train a zstandard dictionary, falling back to the raw texts if there are too few to train on."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES,
            list(texts),
            k=SEGMENT_BYTES,
            d=SUBSTRING_BYTES,
            level=COMPRESSION_LEVEL,
        )
    except zstandard.ZstdError:
        return b"".join(texts)[-DICTIONARY_BYTES:]
    return dictionary.as_bytes()


def _create_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=COMPRESSION_LEVEL, dict_data=dict_data, write_dict_id=False
    )


def _arcsinh_transform(margins: np.ndarray | float) -> np.ndarray:
    return np.arcsinh(margins / MARGIN_SCALE)


def _sigmoid(logits: np.ndarray | float) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
