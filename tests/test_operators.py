"""Test the generic operators against brute-force Python implementations."""

import random
from datetime import date
from itertools import product
from statistics import median_high, median_low

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from periodgrid.functions.dates import DateFormat, parse_iso_moment
from periodgrid.operators import columns, ordered
from periodgrid.operators.aggregates import keep_first, sum_by
from periodgrid.operators.balancing import rake_to_margins
from periodgrid.operators.grid import cross_join_date_range, for_each_member
from periodgrid.operators.hierarchy import trace_roots
from periodgrid.operators.joins import lookup, salted_lookup
from periodgrid.operators.kmeans import kmeans
from periodgrid.operators.medians import find_middle_values
from periodgrid.periods import Period
from tests.support import make_df, collect_sorted_rows, session_settings

NAN = float("nan")
NO_BROADCAST_OR_COALESCING = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


def max_partition_size(df):
    return df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]


def sort_prepartitioned(df, by_serial):
    """Repartition by key to simulate the output of a join, then order the rows."""
    df = df.repartition("key")
    if by_serial:
        return ordered.order_by_serial(df, ["key"], "serial")
    return ordered.order_by(df, ["key"], ["serial"])


def test_rename_handles_swaps_dotted_names_and_missing_columns(spark):
    df = make_df(spark, "a int, b int, `c.amount` int", [(1, 2, 3)])
    renamed_df = columns.rename_columns(
        df, {"a": "b", "b": "a", "c.amount": "c", "absent": "x"}
    )
    assert renamed_df.first().asDict() == {"b": 1, "a": 2, "c": 3}
    assert columns.project_columns(
        df, {"c.amount": "c", "a": "z"}
    ).first().asDict() == {"c": 3, "z": 1}


@pytest.mark.parametrize(
    ("parse", "readable", "unreadable"),
    [
        (
            parse_iso_moment,
            ["2024-01-01", "2024-01-01 23:59", "2024-01-01T00:00:00.5+10:00"],
            [
                "2024-01-019",
                "2024-01-01 x",
                "2024-01-01 25:00",
                "2024-01-01\n",
                "2024-1-1",
                "",
                None,
            ],
        ),
        (
            DateFormat(("dd.MM.yyyy",)),
            ["01.01.2024"],
            ["31.11.2024", "1.1.2024", " 01.01.2024", "01x01x2024", "01.01.0000"],
        ),
        (
            DateFormat(("M/d/yyyy HH:mm", "yyyyMMdd"), trim=True),
            [" 1/1/2024 18:30", "20240101"],
            ["13/1/2024 18:30"],
        ),
    ],
)
def test_date_parsing_requires_full_format_match(spark, parse, readable, unreadable):
    df = make_df(
        spark,
        "text string, date string",
        [(text, text) for text in readable + unreadable],
    )
    expected = dict.fromkeys(readable, "2024-01-01") | dict.fromkeys(unreadable)
    assert dict(collect_sorted_rows(columns.coerce_date(df, parse=parse))) == expected


def test_nan_and_null_handling(spark):
    df = make_df(
        spark, "name string, value double", [("a", NAN), ("a", 1.5), (None, None)]
    )
    assert collect_sorted_rows(columns.nan_to_null(df)) == [
        ("a", 1.5),
        ("a", None),
        (None, None),
    ]
    assert collect_sorted_rows(columns.fill_zero(df, df.columns)) == [
        ("a", 0),
        ("a", 1.5),
        (None, 0),
    ]
    assert collect_sorted_rows(sum_by(df, ["name"], ["value"])) == [
        ("a", 1.5),
        (None, 0),
    ]


def test_keep_first_sorts_nulls_last_and_groups_null_keys(spark):
    df = make_df(
        spark,
        "key string, a int, b int",
        [(None, None, 1), (None, 2, None), (None, 2, 9), ("k", None, None)],
    )
    assert collect_sorted_rows(keep_first(df, ["key"], ["a", "b"])) == [
        ("k", None, None, 0),
        (None, 2, 9, 2),
    ]


@pytest.mark.parametrize("join", [lookup, salted_lookup])
def test_lookup_matches_null_safe_left_join_with_duplicate_keys(
    spark, always_skewed, join
):
    left = [("hot", 1), ("hot", 2), (None, 3), ("lonely", 4), ("once", 5)]
    right = [("hot", 7)] * 30 + [(None, 8)] * 3 + [("once", 9), ("unused", 0)]
    joined_df = join(
        make_df(spark, "key string, l int", left),
        make_df(spark, "key string, r int", right),
        ["key"],
    )
    expected = [
        (key, value, match)
        for key, value in left
        for match in [r for k, r in right if k == key] or [None]
    ]
    assert sorted(collect_sorted_rows(joined_df), key=repr) == sorted(
        expected, key=repr
    )


@pytest.mark.parametrize(
    "span", [8000, 64_000], ids=["arriving in eight partitions", "arriving in one"]
)
def test_salted_lookup_distributes_hot_key_across_partitions(
    spark, always_skewed, span
):
    skewed_df = (
        spark.range(span, numPartitions=8)
        .filter("id < 8000")
        .select((col("id") * 0).alias("key"))
    )
    with session_settings(spark, NO_BROADCAST_OR_COALESCING):
        assert (
            max_partition_size(lookup(spark.range(5).toDF("key"), skewed_df, ["key"]))
            >= 8000
        )
        assert (
            max_partition_size(
                salted_lookup(spark.range(5).toDF("key"), skewed_df, ["key"])
            )
            < 4000
        )


def test_salts_are_independent_of_row_order_within_partitions(spark, always_skewed):
    def get_partition_assignments(values):
        lookup_df = make_df(
            spark, "key long, value long", [(0, value) for value in values]
        )
        return collect_sorted_rows(
            salted_lookup(spark.range(5).toDF("key"), lookup_df, ["key"]).select(
                "value", spark_partition_id()
            )
        )

    with session_settings(
        spark, NO_BROADCAST_OR_COALESCING | {"spark.sql.leafNodeDefaultParallelism": 2}
    ):
        assert get_partition_assignments(range(200)) == get_partition_assignments(
            [*range(99, -1, -1), *range(199, 99, -1)]
        )


def test_for_each_member_returns_cartesian_product(spark):
    names = ["a", "a", "b", None]
    numbers = [1, 1, None]
    df = make_df(spark, "name string", zip(names))
    members_df = make_df(spark, "number int", zip(numbers))
    grid_df = for_each_member(df, members_df)
    assert sorted(collect_sorted_rows(grid_df), key=repr) == sorted(
        product(names, numbers), key=repr
    )


def test_date_grid_is_distributed_across_partitions(spark):
    grid_df = cross_join_date_range(
        spark.range(80, numPartitions=1), Period(date(2024, 1, 1), date(2024, 1, 10))
    )
    assert max_partition_size(grid_df) == 100


@pytest.mark.parametrize("by_serial", [True, False], ids=["serial blocks", "ranges"])
def test_blocked_scans_match_sequential_reference(spark, always_skewed, by_serial):
    rng = random.Random(3)
    serials = sorted(
        {
            rng.randrange(-(2**bits), 2**bits)
            for bits in (8, 16, 42, 63)
            for _ in range(60)
        }
    )
    data = [
        (rng.choice("aaab"), serial, rng.choice([None, None, -2, 1, 5]))
        for serial in serials
    ]
    df = make_df(
        spark, "key string, serial long, value long", rng.sample(data, len(data))
    )
    df, ordering = sort_prepartitioned(df, by_serial)
    assert ordering.blocks

    expected = {
        ordered.sum_before: [],
        ordered.value_before: [],
        ordered.value_after: [],
    }
    for key, serial, _ in data:
        preceding = [
            value
            for k, s, value in data
            if k == key and s < serial and value is not None
        ]
        following = [
            value
            for k, s, value in data
            if k == key and s > serial and value is not None
        ]
        expected[ordered.sum_before].append((serial, sum(preceding)))
        expected[ordered.value_before].append(
            (serial, preceding[-1] if preceding else None)
        )
        expected[ordered.value_after].append(
            (serial, following[0] if following else None)
        )
    for scan, expected_rows in expected.items():
        assert (
            collect_sorted_rows(
                scan(df, ordering, col("value"), "result"), "serial", "result"
            )
            == expected_rows
        )


@pytest.mark.parametrize("by_serial", [True, False], ids=["serial blocks", "ranges"])
def test_scan_distributes_skewed_group_across_partitions(spark, by_serial):
    num_rows = 600_000
    key = when(col("id") % 2 == 0, -1).otherwise(col("id") % 1000)
    with session_settings(spark, NO_BROADCAST_OR_COALESCING):
        df, ordering = sort_prepartitioned(
            spark.range(num_rows).select(key.alias("key"), col("id").alias("serial")),
            by_serial,
        )
        assert (
            max_partition_size(
                ordered.sum_before(df, ordering, lit(1), "place").filter("place >= 0")
            )
            < num_rows / 3
        )


def test_low_and_high_medians_are_exact(spark):
    rng = random.Random(4)
    groups = {
        "single": [3.0],
        "far apart": [-1e9, 1e9],
        "all equal": [7.0] * 10,
        "one band": [1000 + rng.random() / 100 for _ in range(50)],
        "around zero": [float(rng.randint(-5, 5)) for _ in range(101)],
    }
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    result_df = find_middle_values(
        make_df(spark, "key string, value double", data), ["key"], "value"
    )
    assert collect_sorted_rows(result_df) == sorted(
        (key, len(v), median_low(v), median_high(v)) for key, v in groups.items()
    )


def test_trace_roots_handles_deep_hierarchies_and_excludes_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 300))]
    orphan_with_child = [(500, 999), (501, 500)]
    cycles = [(600, 600), (601, 600), (700, 701), (701, 702), (702, 700), (703, 702)]
    roots_df = trace_roots(
        make_df(spark, "id long, parent long", chain + orphan_with_child + cycles),
        "id",
        "parent",
    )
    assert collect_sorted_rows(roots_df) == [
        *((node, 0, node) for node in range(1, 300)),
        (501, 500, 1),
    ]


def test_kmeans_forms_one_cluster_per_distinct_point_when_fewer_than_k(spark):
    points_df = make_df(
        spark, "vector array<double>", [([0.0, 1.0],)] * 5 + [([1.0, 0.0],)]
    )
    assigned_df = kmeans(points_df, "vector", k=4).assign(points_df, "vector")
    assert collect_sorted_rows(
        assigned_df.groupBy("cluster", "distance").count(), "count", "distance"
    ) == [(1, 0), (5, 0)]


def test_kmeans_assigns_outliers_to_separate_clusters(spark):
    rng = random.Random(7)
    inliers = [[0.3 + rng.random() / 1000 for _ in range(3)] for _ in range(5000)]
    points_df = make_df(
        spark,
        "vector array<double>",
        zip([*inliers, [1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, 0.0, 1.0]]),
    )
    assigned_df = kmeans(points_df, "vector", k=4, starts=4).assign(points_df, "vector")
    assert collect_sorted_rows(assigned_df.groupBy("cluster").count(), "count") == [
        (1,),
        (1,),
        (1,),
        (5000,),
    ]


def test_raking_handles_wide_matrices(spark):
    cells_df = spark.range(24_000).selectExpr(
        "id % 2 AS r", "id div 2 AS c", "1 + id % 7 AS seed", "1 + id % 5 AS target"
    )
    totals_df = sum_by(
        rake_to_margins(cells_df, "r", "c", "seed", "target", sweeps=2),
        ["c"],
        ["balanced", "target"],
    )
    assert totals_df.filter("abs(balanced - target) < 1e-9").count() == 12_000
