"""Tests for the database, catalog and CSV sinks."""

import random
import uuid
from csv import reader
from datetime import date

import pytest

from periodgrid.errors import PublishError
from periodgrid.sinks.catalog import CatalogTable
from periodgrid.sinks.csv_files import export_csv, read_csv
from periodgrid.sinks.definition import Field, TableDefinition
from periodgrid.storage import store
from tests.support import make_df, collect_sorted_rows

DEFINITION = TableDefinition(
    [
        Field("date", "date", required=True),
        Field("code", "string", 3),
        Field("amount", "double"),
    ]
)
SCHEMA = "date date, code string, amount double"
DAY = date(2025, 1, 1)
ROWS = [
    (DAY, " ö ", 0.1),
    (DAY, " ö ", 0.1),
    (DAY, "", None),
    (DAY, None, -2.0),
    (DAY, "🦴🦴🦴", 1e300),
]


@pytest.fixture
def rows(spark):
    return make_df(spark, SCHEMA, ROWS)


def test_does_not_overwrite_catalog_table_at_different_location(spark, tmp_path, rows):
    table_name = f"figures_{uuid.uuid4().hex}"
    CatalogTable(spark, table_name, DEFINITION, str(tmp_path / "theirs")).replace(rows)
    with pytest.raises(PublishError, match="already exists"):
        CatalogTable(spark, table_name, DEFINITION, str(tmp_path / "ours")).replace(
            rows.limit(1)
        )
    assert spark.table(table_name).count() == len(ROWS)


def test_csv_export_round_trips_arbitrary_text_with_spark_and_stdlib_readers(
    spark, tmp_path
):
    rng = random.Random(5)
    tokens = [
        ",",
        '"',
        "\\",
        "\n",
        "\r",
        "\r\n",
        " ",
        "\t",
        "#",
        "'",
        "ö",
        "🦴",
        "a",
        "null",
    ]
    texts = [
        *tokens,
        *("".join(rng.choices(tokens, k=rng.randint(2, 6))) for _ in range(500)),
        "long, " * 50_000,
    ]
    df = make_df(
        spark,
        "text string, date date, tail string",
        [(text, DAY, text) for text in [*texts, None]],
    )

    export_csv(df.limit(3), str(tmp_path), "export")
    path = export_csv(df, str(tmp_path), "export")
    assert collect_sorted_rows(read_csv(spark, path, df.schema)) == collect_sorted_rows(
        df
    )

    path = export_csv(
        df.filter("length(text) < 100").coalesce(1), str(tmp_path), "export"
    )
    with next((tmp_path / "export").glob("*.csv")).open(
        newline="", encoding="utf-8"
    ) as file:
        header, *records = reader(file)
    assert header == df.columns
    assert sorted(records) == sorted([text, "2025-01-01", text] for text in texts[:-1])


def test_sinks_do_not_overwrite_unrelated_files(spark, rows, tmp_path):
    (tmp_path / "taken").mkdir()
    (tmp_path / "taken" / "notes.txt").write_text("keep me")
    for write in (export_csv, store):
        with pytest.raises(PublishError, match="holds other files"):
            write(rows, str(tmp_path), "taken")
    with pytest.raises(PublishError, match="holds other files"):
        CatalogTable(spark, "taken", DEFINITION, str(tmp_path / "taken")).replace(rows)
    assert (tmp_path / "taken" / "notes.txt").exists()
