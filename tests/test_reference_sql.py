"""Every query against its independently written DuckDB SQL.

On the sf0.01 tables, on the odd ones where no spec sheet is needed, and for the
processor also on the sf0.1 tables, which hold several measurement files.
"""

import pytest

import plateqc.plans.tables as T
from helpers import data_dir, diff, duckdb_rows, spark_rows
from plateqc.plans.reference_sql import REFERENCE_SQL

PROCESSOR_QUERIES = [
    "file_quarantine", "clean_readings", "well_verdicts", "sensor_catalog", "sensor_performance",
    "sensor_uniformity", "sensor_channel_means", "sensor_centre_means", "sensor_verdict_summary",
    "batch_catalog", "batch_performance", "batch_uniformity", "batch_disposition", "batch_release_run",
    "batch_centre_means", "sentinel_report", "system_pass_rates", "channel_failure_pareto",
    "batch_retest_history", "daily_qc_summary", "archive_backfill", "results_write_status", "hot_batch_profile",
    "superseded_readings", "annotated_readings", "late_files", "batch_retest_drift", "spec_revision_impact",
    "results_lot_release",
]


def check(spark, name, tables_dir):
    df = getattr(T, name)(spark, tables_dir)
    got = spark_rows(df)
    want = duckdb_rows(REFERENCE_SQL[name], tables_dir, df.columns)
    assert got == want, diff(got, want)


LIBRARY_QUERIES = sorted(n for n in REFERENCE_SQL if hasattr(T, n))


@pytest.mark.parametrize("name", LIBRARY_QUERIES)
def test_given_tables(spark, name):
    check(spark, name, data_dir("sf0.01"))


@pytest.mark.parametrize("name", PROCESSOR_QUERIES)
def test_many_files(spark, name):
    check(spark, name, data_dir("sf0.1"))


def test_given_files_are_judged(spark):
    assert {r["disposition"] for r in T.batch_release_run(spark, data_dir("sf0.1")).collect()} == {"PASS", "FAIL"}


SHEET_FREE = sorted(
    n for n in LIBRARY_QUERIES
    if n not in PROCESSOR_QUERIES and n not in ("channel_names", "parsed_specs", "rollup_limits", "spec_labels")
)


@pytest.mark.parametrize("name", SHEET_FREE)
def test_odd_tables(spark, name):
    check(spark, name, data_dir("odd"))


def test_odd_sheet_is_rejected_by_processor_queries(spark):
    from plateqc.operators.specs import SpecSheetError

    for name in ("batch_release_run", "parsed_specs", "clean_readings"):
        with pytest.raises(SpecSheetError):
            getattr(T, name)(spark, data_dir("odd")).collect()
