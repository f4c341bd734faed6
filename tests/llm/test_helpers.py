import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    lit,
    lpad,
    nullif,
    spark_partition_id,
)

from periodgrid.llm import hot_keys, workers
from periodgrid.llm.components import connected_components
from periodgrid.llm.hot_keys import join_null_safe, lookup, with_group_totals
from tests.llm.support import reference_connected_components
from tests.support import make_df, collect_sorted_rows, session_settings


def test_group_totals_match_window_aggregation_including_null_keys(spark):
    df = make_df(
        spark,
        "key string, id long",
        [("a", 1), ("a", 2), ("a", 2), (None, 3), (None, None), ("b", 5)],
    )
    totals_df = with_group_totals(
        df, ["key"], "id", having=col("n") > 1, n=count("*"), least=F.min("id")
    )
    assert collect_sorted_rows(totals_df) == [
        ("a", 1, 3, 1),
        ("a", 2, 3, 1),
        ("a", 2, 3, 1),
        (None, 3, 2, 3),
        (None, None, 2, 3),
    ]


@pytest.mark.parametrize("way", ["totals", "lookup"])
def test_hot_key_in_single_partition_is_redistributed(spark, no_broadcasts, way):
    skewed_df = (
        spark.range(40_000, numPartitions=2)
        .filter("id < 20000")
        .withColumn("key", col("id") % 1)
    )
    with session_settings(
        spark, {"spark.sql.adaptive.enabled": False, "spark.sql.shuffle.partitions": 8}
    ):
        if way == "totals":
            joined_df = with_group_totals(skewed_df, ["key"], "id", n=count("*"))
        else:
            joined_df = lookup(
                skewed_df,
                make_df(spark, "key long, n long", [(0, 20_000)]),
                ["key"],
                "id",
            )
        partition_sizes = [
            row[1]
            for row in joined_df.groupBy(spark_partition_id()).agg(count("n")).collect()
        ]
    assert sum(partition_sizes) == 20_000 and max(partition_sizes) < 6_000


@pytest.mark.parametrize(
    "limits",
    [{}, {"FILTER_WORDS": 1}, {"FILTER_KEYS": 0}],
    ids=["filter", "flooded", "none"],
)
def test_large_lookup_matches_null_safe_join_regardless_of_prefilter(
    spark, no_broadcasts, monkeypatch, limits
):
    for name, value in limits.items():
        monkeypatch.setattr(hot_keys, name, value)
    df = spark.range(300).select(
        "id", nullif(col("id") % 200, lit(7)).cast("int").alias("key")
    )
    lookup_df = spark.range(0, 250, 7).select(
        nullif("id", lit(14)).alias("key"), array("id").alias("value")
    )
    for how in ("inner", "left", "left_semi", "left_anti"):
        actual_df = lookup(df, lookup_df, ["key"], "id", how)
        expected_df = join_null_safe(df, lookup_df, ["key"], how)
        assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
            actual_df
        ) == collect_sorted_rows(expected_df)


def test_large_lookup_avoids_shuffling_most_unmatched_rows(
    spark, no_broadcasts, monkeypatch
):
    shuffled_counts = []
    original_join = hot_keys._salted_join
    monkeypatch.setattr(
        hot_keys,
        "_salted_join",
        lambda df, *args: shuffled_counts.append(df.count())
        or original_join(df, *args),
    )
    monkeypatch.setattr(hot_keys, "FILTER_WORDS", 2048)
    assert (
        lookup(
            spark.range(100_000), spark.range(0, 100_000, 10), ["id"], "id", "left_anti"
        ).count()
        == 90_000
    )
    assert 10_000 <= shuffled_counts[0] < 12_000


def test_map_batches_limits_batch_size_for_long_texts(spark):
    def get_batch_sizes(batches):
        return (
            pa.record_batch({"n_rows": [batch.num_rows], "n_bytes": [batch.nbytes]})
            for batch in batches
        )

    texts_df = spark.range(400, numPartitions=1).select(
        lpad(col("id").cast("string"), 50_000, "x").alias("text")
    )
    n_rows, n_bytes = zip(
        *collect_sorted_rows(
            workers.map_batches(texts_df, get_batch_sizes, "n_rows long, n_bytes long")
        )
    )
    assert sum(n_rows) == 400 and max(n_bytes) < workers.BATCH_BYTES + 100_000


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = rng.sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((900, leaf) for leaf in range(500, 700)),
        (7, 7),
        (-3, 1000),
        (1000, -3),
    ]
    edges += [(rng.randrange(200, 400), rng.randrange(200, 400)) for _ in range(120)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual_df = connected_components(make_df(spark, "a long, b long", edges))
    assert collect_sorted_rows(actual_df) == sorted(
        (node, component_id)
        for node, component_id in expected.items()
        if node != component_id
    )
