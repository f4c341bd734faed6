from collections import Counter, defaultdict
from itertools import cycle

import pytest

from periodgrid.llm.mixing import (
    round_robin_weights,
    fixed_weights,
    mix,
    plan_mix,
    water_fill,
)
from periodgrid.llm.queries import source_mix
from tests.llm.support import read_sample_rows, with_conflicting_columns, split_words
from tests.support import data_folder, make_df, collect_sorted_rows

DOCS_SCHEMA = "doc_id long, source string, text string"
SOURCES_SCHEMA = "source string, source_size long, weight double"


def brute_force_targets(source_sizes):
    weights = dict(
        zip(
            sorted(source_sizes, key=lambda source: (source is None, source)),
            cycle([5, 2, 1]),
        )
    )
    targets, remaining_budget = {}, 1.5 * sum(source_sizes.values())
    while capped_sources := [
        source
        for source, weight in weights.items()
        if remaining_budget * weight / sum(weights.values()) > 2 * source_sizes[source]
    ]:
        for source in capped_sources:
            targets[source] = 2 * source_sizes[source]
            remaining_budget -= targets[source]
            del weights[source]
    return targets | {
        source: remaining_budget * weight / sum(weights.values())
        for source, weight in weights.items()
    }


def assert_plan_matches_targets(plan, docs):
    source_sizes = Counter()
    rows_by_source = defaultdict(list)
    for _, source, text in docs:
        source_sizes[source] += len(split_words(text))
    for row in plan:
        rows_by_source[row.source].append(row)
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (doc[0], len(split_words(doc[2]))) for doc in docs
    )
    for source, target in brute_force_targets(source_sizes).items():
        rows = rows_by_source[source]
        assert all(
            row.target == pytest.approx(target)
            and row.source_size == source_sizes[source]
            for row in rows
        )
        assert all(row.taken == row.copies * row.size <= 2 * row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - target)
            <= max(row.size for row in rows) / 2
        )


@pytest.mark.parametrize(
    ("share", "expected"),
    [
        (0.05, [6, 3, 1.5, 0]),
        (1, [20, 100, 90, 0]),
        (5, [20, 100, 200, 0]),
        (0, [0, 0, 0, 0]),
    ],
)
def test_water_fill_redistributes_excess_from_capped_sources(spark, share, expected):
    sources_df = make_df(
        spark,
        SOURCES_SCHEMA,
        [("a", 10, 4.0), ("b", 50, 2.0), ("c", 100, 1.0), ("d", 50, None)],
    )
    assert [
        row[1]
        for row in collect_sorted_rows(
            water_fill(sources_df, share, 2), "source", "target"
        )
    ] == pytest.approx(expected)


def test_handles_edge_case_rows_and_source_skew(spark, no_broadcasts):
    docs = [
        (
            i,
            "hot" if i % 2 else ["B", "a", "é", "😀", "￮", None, ""][i % 7],
            "w " * (i % 23),
        )
        for i in range(6000)
    ]
    docs += [
        (None, "a", "no id"),
        (7, "hot", None),
        (8, "a", "twice"),
        (8, "a", "twice"),
        (9, "mute", ""),
        (10, "B", "w " * 10**5),
    ]
    docs_df = with_conflicting_columns(make_df(spark, DOCS_SCHEMA, docs))
    plan = plan_mix(docs_df, round_robin_weights([5, 2, 1])).collect()
    assert_plan_matches_targets(plan, docs)
    mixed_df = mix(docs_df.repartition(5), round_robin_weights([5, 2, 1]))
    assert mixed_df.columns == docs_df.columns
    assert Counter(
        row.doc_id for row in mixed_df.select("doc_id").collect()
    ) == Counter(row.doc_id for row in plan for _ in range(row.copies))


def test_different_seeds_sample_different_documents(spark):
    docs_df = make_df(
        spark, DOCS_SCHEMA, [(i, "ab"[i % 2], "word") for i in range(400)]
    )
    sample_a, sample_b = (
        collect_sorted_rows(
            mix(docs_df, fixed_weights({"a": 1}), 0.25, seed=seed), "doc_id", "source"
        )
        for seed in (1, 2)
    )
    assert (
        len(sample_a) == len(sample_b) == 100
        and sample_a != sample_b
        and {source for _, source in sample_a} == {"a"}
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        plan_mix(make_df(spark, DOCS_SCHEMA, []), round_robin_weights([1])).count() == 0
    )


def test_sample_corpus_matches_brute_force_targets(spark):
    docs = [
        (doc["doc_id"], doc["source"], doc["text"])
        for doc in read_sample_rows("documents")
    ]
    assert_plan_matches_targets(
        source_mix(spark, data_folder("sf0.001")).collect(), docs
    )
