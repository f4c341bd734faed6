import random
import re
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import length

from periodgrid.llm import minhash
from periodgrid.llm.minhash import drop_near_duplicates, find_near_duplicates
from periodgrid.llm.queries import document_groups
from periodgrid.llm.sketches import Similarity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_connected_components,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_folder, make_df, collect_sorted_rows


def brute_force_near_dedup(texts, shingle_size, threshold_pct):
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
        shingles[doc_id] = {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = (
        (left_id, right_id)
        for left_id, right_id in combinations(shingles, 2)
        if (n_shared := len(shingles[left_id] & shingles[right_id]))
        and 100 * n_shared
        >= threshold_pct * len(shingles[left_id] | shingles[right_id])
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), component_id, component_id == doc_id)
        for doc_id, component_id in reference_connected_components(
            shingles, edges
        ).items()
    )


def apply_random_edits(text, n_edits, rng):
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def test_clusters_chains_and_shared_passages_near_threshold_match_brute_force(
    spark, no_broadcasts
):
    rng = random.Random(1)
    chain_words = generate_text(1, 400).split()
    texts = [
        apply_random_edits(generate_text(seed, 200), rng.randint(1, 5), rng)
        for seed in (2, 3)
        for _ in range(70)
    ]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 9)]
    texts += [
        f"{generate_text(4, 80)} {generate_text(100 + seed, rng.randint(5, 40))}"
        for seed in range(80)
    ]
    texts += [
        apply_random_edits(generate_text(200 + seed // 2, 30), seed % 2, rng)
        for seed in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "Two  WORDS",
        "two\nwords",
        "ÉTÉ",
        "été",
    ]
    rng.shuffle(texts)
    actual_df = find_near_duplicates(
        make_documents(spark, texts), Similarity(5, 80), block_shingles=3000
    )
    assert collect_sorted_rows(actual_df) == brute_force_near_dedup(
        dict(enumerate(texts)), 5, 80
    )


def test_near_duplicate_cluster_needs_one_comparison_per_document(spark, monkeypatch):
    comparison_counts = []
    original_compare = minhash._compare
    monkeypatch.setattr(
        minhash,
        "_compare",
        lambda df, *args: comparison_counts.append(df.count())
        or original_compare(df, *args),
    )
    base_text = generate_text(1, 200)
    actual_df = find_near_duplicates(
        make_documents(spark, [f"{base_text} {i}" for i in range(3000)])
    )
    assert collect_sorted_rows(actual_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(comparison_counts) < 3100


def test_handles_ties_duplicate_rows_and_very_long_texts(spark):
    long_text = generate_text(1, 100_000)
    rows = [
        (1, "a b c d"),
        (2, "a b c d e"),
        (3, "a b c x y z"),
        (4, f"{long_text} end"),
        (5, long_text),
        (6, f"{long_text[:300_000]} {generate_text(2, 50_000)}"),
    ]
    rows += [
        (7, "twice"),
        (7, "twice"),
        (8, "short"),
        (8, "the longer one"),
        (None, "a b c d"),
        (9, None),
        (10, None),
    ]
    docs_df = with_conflicting_columns(make_df(spark, "doc_id long, text string", rows))
    deduped_df = drop_near_duplicates(docs_df, Similarity(1, 80))
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_rows(deduped_df.select("doc_id", length("text"))) == [
        (1, 7),
        (3, 11),
        (4, len(rows[3][1])),
        (6, len(rows[5][1])),
        (7, 5),
        (8, 14),
        (9, None),
        (10, None),
        (None, 7),
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents(spark, [])).count() == 0


def test_similarity_estimate_accepts_pairs_at_threshold_and_rejects_dissimilar_pairs():
    similarity = Similarity(1, 80)
    for seed in range(200):
        words = [f"{seed}-{i}" for i in range(900)]
        base_sketch, similar_sketch, dissimilar_sketch = (
            similarity.shingles(" ".join(words[start : start + 450]).encode())[:64]
            for start in (0, 50, 350)
        )
        assert similarity.estimates_pass(
            base_sketch, np.array([similar_sketch, dissimilar_sketch])
        ).tolist() == [True, False]
    with pytest.raises(ValueError, match="large enough"):
        Similarity(percent=10)


def test_sample_corpus_matches_brute_force(spark):
    texts = {
        doc["doc_id"]: doc["text"] for doc in read_sample_rows("documents", "sf0.01")
    }
    assert collect_sorted_rows(
        document_groups(spark, data_folder("sf0.01"))
    ) == brute_force_near_dedup(texts, 3, 85)
