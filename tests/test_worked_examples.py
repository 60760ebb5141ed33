"""Queries over a few made-up plates whose answers were worked out by hand.

Batch 20250101B passes in file a and fails in file b, where one of five wells is below its limit; batch 20250102J of the
other analyte passes in file c; file d carries the error marker.
"""

import pytest
from pyspark.sql import functions as F

from plateqc.plans import tables as T
from plates import Plate, frame, specs_df

A, B, C, D = (f"/mnt/plates/qc/{name}_proc.csv" for name in "abcd")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    a = Plate(A).sensor(wells=4).add(well="D6", g=20.0).add(well="D7", g=26.0)
    b = Plate(B).sensor(wells=4, failing=1).add(well="D6", g=30.0)
    c = Plate(C)
    for well in ("A1", "A2"):
        c.add(batch_id="20250102J", analyte="NH3", spot="33.39.0", well=well, g=-25.0, r=-25.0)
    rows = frame(spark, a.rows + b.rows + c.rows + Plate(D).add(g_diff=-1000000.0).rows)
    later = F.col("source_file").isin(B, D)
    rows = rows.withColumn("run_date", F.when(later, "20250201").otherwise(F.col("run_date")))
    rows = rows.withColumn("arrived_at", F.when(later, F.col("arrived_at") + F.expr("INTERVAL 30 DAYS")).otherwise(F.col("arrived_at")))
    rows.write.parquet(f"{path}/measurements.parquet")
    specs_df(spark).write.parquet(f"{path}/channel_specs.parquet")
    return path


def rows_of(df, *columns):
    return sorted(tuple(r) for r in df.select(*columns).collect())


def test_means(spark, folder):
    green = F.col("channel") == "51.9 G"
    assert rows_of(T.sensor_channel_means(spark, folder).where(green), "source_file", "mean_value") == [(A, 21.0), (B, 18.2)]
    assert rows_of(T.batch_centre_means(spark, folder).where(green & F.col("readings").cast("boolean")), "source_file", "readings", "centre_mean") == [(A, 2, 23.0), (B, 1, 30.0)]
    annotated = T.annotated_readings(spark, folder).where(green & (F.col("well") == "A1"))
    assert rows_of(annotated, "source_file", "value", "sensor_mean", "centre_mean", "cv", "cv_pass") == [(A, 20.0, 21.0, 23.0, 0.0, True), (B, 1.0, 18.2, 30.0, 0.0, True)]


def test_batches_over_time(spark, folder):
    assert rows_of(T.system_pass_rates(spark, folder), "system", "month", "batches", "passed", "pass_share") == [
        ("Colosseum", "202501", 1, 1, 1.0), ("Stonehenge", "202501", 1, 1, 1.0), ("Stonehenge", "202502", 1, 0, 0.0)]
    assert rows_of(T.batch_retest_history(spark, folder), "batch_id", "files", "dispositions", "latest_file", "latest_disposition", "ever_passed") == [
        ("20250101B", 2, ["PASS", "FAIL"], B, "FAIL", True)]
    drift = T.batch_retest_drift(spark, folder).where("channel = '51.9 G'")
    assert rows_of(drift.na.fill(0.0), "test_no", "source_file", "centre_mean", "change", "from_first") == [(1, A, 23.0, 0.0, 0.0), (2, B, 30.0, 7.0, 7.0)]
    assert rows_of(T.daily_qc_summary(spark, folder), "run_date", "files", "quarantined", "sensors", "batches", "passed_batches") == [
        ("20250108", 2, 0, 2, 2, 2), ("20250201", 2, 1, 1, 1, 0)]
    assert rows_of(T.hot_batch_profile(spark, folder), "source_file", "sensors", "perf_rate", "unif_rate", "disposition") == [
        (A, 1, 100.0, 100.0, "PASS"), (B, 1, 0.0, 100.0, "FAIL")]


def test_failures_and_releases(spark, folder):
    assert rows_of(T.channel_failure_pareto(spark, folder), "sensor_analyte", "channel", "readings", "failed", "rank") == [
        ("NH3", "33.39 G", 2, 0, 1), ("NH3", "33.39 R", 2, 0, 1), ("SO2", "51.9 G", 11, 1, 1), ("SO2", "51.9 R", 11, 1, 1)]
    lots = {r.source_file: (r.failed_channels, r.lot_disposition, r.batch_disposition) for r in T.results_lot_release(spark, folder).collect()}
    leaks, nh3, so2 = ["51.9 LD G", "51.9 LD R"], ["33.39 G", "33.39 R"], ["51.9 G", "51.9 R"]
    assert lots == {A: (nh3 + leaks, "FAIL", "PASS"), B: (sorted(nh3 + so2 + leaks), "FAIL", "FAIL"), C: (sorted(so2 + leaks), "FAIL", "PASS")}
    assert rows_of(T.results_write_status(spark, folder), "source_file", "status") == [(A, "created"), (B, "created"), (C, "created")]
    existing = spark.createDataFrame([(B,), (D,)], "source_file string")
    assert rows_of(T.results_write_status(spark, folder, existing), "status") == [("created",), ("created",), ("exists_kept",)]


def test_a_stricter_sheet_changes_one_verdict(spark, folder):
    sheet = specs_df(spark).withColumn("well_performance_specification_value", F.when(F.col("spot_id_and_channel") == "33.39 G", "-26%").otherwise(F.col("well_performance_specification_value")))
    changed = T.spec_revision_impact(spark, folder, sheet).where("old_disposition != new_disposition")
    assert rows_of(changed, "source_file", "old_disposition", "new_disposition", "sensors_lost", "sensors_gained") == [(C, "PASS", "FAIL", 1, 0)]


def test_channels_of_each_analyte(spark, folder):
    informational = {"NH3": ["33.52 G", "33.52 R", "70.13 G", "70.13 R"], "SO2": ["51.12 G", "51.12 R", "91.1 G", "91.1 R", "91.19 G", "91.19 R"]}
    gating = {"NH3": ["33.39 G", "33.39 R"], "SO2": ["51.9 G", "51.9 LD G", "51.9 LD R", "51.9 R"]}
    assert rows_of(T.analyte_channels(spark, folder), "analyte", "channels", "gating_channels", "informational_channels") == [
        (a, sorted(gating[a] + informational[a]), gating[a], informational[a]) for a in ("NH3", "SO2")]
