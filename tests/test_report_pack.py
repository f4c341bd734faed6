"""Check that reports built from materialized daily totals match those built from the source lines."""

from periodgrid.cli import main
from periodgrid.crosscheck import load_sql
from periodgrid.plans.figures import DAILY_TOTALS, with_daily_totals
from periodgrid.report_pack import REPORT_JOBS
from tests.support import assert_matches_sql


def test_report_pack_matches_reference_sql(spark, odd_source, tmp_path):
    assert (
        main(
            [
                "pack",
                "--source",
                odd_source,
                "--target",
                str(tmp_path),
                "--as-of",
                "2025-03-15",
            ]
        )
        == 0
    )
    for job in REPORT_JOBS:
        assert_matches_sql(
            spark.read.parquet(str(tmp_path / job.__name__)),
            load_sql(job.__name__),
            odd_source,
        )


def test_reports_build_from_daily_totals_without_ledger_tables(spark, odd_source):
    tables = with_daily_totals(spark, odd_source)
    required_table_names = [
        DAILY_TOTALS,
        "budget",
        "calendar",
        "clinics",
        "modalities",
        "public_holidays",
    ]
    tables_without_ledger = {name: tables[name] for name in required_table_names}
    for job in REPORT_JOBS:
        assert job(spark, tables_without_ledger).columns
