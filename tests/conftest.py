from __future__ import annotations

import uuid

import pytest
from pyspark.sql import SparkSession

from periodgrid.operators import skew
from periodgrid.session import build_session
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_source


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    base_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.buffer.pageSize": "1m",
        "spark.checkpoint.dir": str(base_dir / "shared"),
        "spark.driver.memory": "4g",
        # Tests run many short queries, which finish faster with only the C1 JIT compiler.
        "spark.driver.extraJavaOptions": (
            f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.stream.error.file={base_dir}/derby.log"
        ),
        # Checksum files would double the number of small files that tests write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.log.level": "ERROR",
        "spark.sql.shuffle.partitions": "8",
        # Use a zone with daylight saving time to expose any dependence on the session time zone.
        "spark.sql.session.timeZone": "Australia/Sydney",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(base_dir / "warehouse"),
        "spark.ui.showConsoleProgress": "false",
    }
    return build_session("tests", "local[*]", spark_conf)


@pytest.fixture(scope="session")
def odd_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("odd"), **generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_source(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_source(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def always_skewed(monkeypatch: pytest.MonkeyPatch) -> None:
    """Force operators to use the skew-handling code path regardless of input size or distribution."""
    monkeypatch.setattr(skew, "OVERLOAD_FACTOR", 0)
    monkeypatch.setattr(skew, "TRIVIAL_ROWS", 0)
