from __future__ import annotations

from collections.abc import Iterator

import pytest
from pyspark.sql import SparkSession

from periodgrid.llm import hot_keys
from tests.support import session_settings


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark: SparkSession) -> Iterator[None]:
    with session_settings(
        spark,
        {"spark.sql.shuffle.partitions": 3, "spark.sql.leafNodeDefaultParallelism": 2},
    ):
        yield


@pytest.fixture
def no_broadcasts(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch
) -> Iterator[None]:
    """Disable broadcast joins so that every lookup uses the code path for large tables."""
    monkeypatch.setattr(hot_keys, "BROADCAST_BYTES", -1)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        yield
