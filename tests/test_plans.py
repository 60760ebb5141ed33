"""Shape of the physical plans where results alone cannot show a regression.

Repeated rows must be combined before they travel: the partial aggregate that
deduplicates readings sits below the first exchange over the measurement scan,
and the sensor-key partitioning comes after the deduplication.
"""

import os

from helpers import data_dir
from pyspark.sql import functions as F

from plateqc.operators import readings as R
from plateqc.operators import sensors as S
from plateqc.operators.lots import catalog_release
from plateqc.operators.monitoring import file_facts
from plateqc.operators.specs import load_spec_sheet
from plateqc.plans.processor import PlateJudgement
from plates import Plate, frame, specs_df


def plan_lines(df):
    return df._jdf.queryExecution().executedPlan().toString().splitlines()


def first_index(lines, *parts):
    return next(i for i, line in enumerate(lines) if all(p in line for p in parts))


def test_readings_combine_copies_before_the_first_shuffle(spark):
    tables = data_dir("sf0.001")
    measurements = spark.read.parquet(os.path.join(tables, "measurements.parquet"))
    sheet = load_spec_sheet(spark.read.parquet(os.path.join(tables, "channel_specs.parquet")))
    lines = plan_lines(R.judged_readings(spark, measurements, sheet))
    # Printed top-down: a larger index is further from the output, closer to the scan.
    sensor_exchange = first_index(lines, "Exchange hashpartitioning(source_file", "REPARTITION_BY_NUM")
    row_exchange = first_index(lines, "Exchange hashpartitioning(source_file", "ink")
    partial = first_index(lines, "partial_max(g")
    scan = first_index(lines, "FileScan parquet")
    assert sensor_exchange < row_exchange < partial < scan
    assert not any("Exchange" in line for line in lines[partial:scan])


def test_file_screen_is_a_hash_aggregate_over_rows(spark):
    tables = data_dir("sf0.001")
    measurements = spark.read.parquet(os.path.join(tables, "measurements.parquet"))
    sheet = load_spec_sheet(spark.read.parquet(os.path.join(tables, "channel_specs.parquet")))
    from plateqc.operators.quarantine import file_quarantine

    lines = plan_lines(file_quarantine(measurements, sheet))
    scan = first_index(lines, "FileScan parquet")
    assert "HashAggregate" in lines[scan - 1] or "HashAggregate" in lines[scan - 2]
    assert not any("SortAggregate" in line for line in lines)


def test_variance_summary_reads_its_table_twice_at_most(spark):
    from plateqc.plans.tables import variance_summary_run

    lines = plan_lines(variance_summary_run(spark, data_dir("sf0.001")))
    assert 1 <= sum("FileScan parquet" in line for line in lines) <= 2


def test_wells_are_only_joined_by_sensor_for_the_export(spark):
    """Else whole wide rows would be shuffled for each batch column."""
    plan = plan_lines(PlateJudgement(spark, frame(spark, Plate().sensor(wells=2).rows), specs_df(spark)).wide_results)
    assert "frame" in next(line for line in plan if "Join" in line)


def test_partitions_of_readings_grow_with_the_measurements(spark):
    rows = frame(spark, Plate().sensor(wells=2).rows)
    assert R.partition_by_sensor(rows, 50 * R.ROWS_PER_PARTITION).rdd.getNumPartitions() == 50


def test_tasks_that_store_readings_get_no_more_rows_as_tables_grow(spark, scratch):
    """Else the tasks that drop copies would sort ever more rows each."""
    judgement = PlateJudgement(spark, frame(spark, Plate().sensor(wells=2).rows), specs_df(spark), materialize=True)
    counted = spark.range(1000).groupBy(F.col("id") % 7).count()
    assert judgement._cut(counted, 50 * R.ROWS_PER_PARTITION).rdd.getNumPartitions() == 50
    # Random numbers cannot be compressed: 8 bytes each, in row groups of 1 MB.
    spark.range(0, 8_000_000, 1, 1).select(F.rand(1)).write.option("parquet.block.size", 1 << 20).parquet(f"{scratch}/numbers")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert spark.read.parquet(f"{scratch}/numbers").rdd.getNumPartitions() == 1
        assert judgement._cut(spark.read.parquet(f"{scratch}/numbers")).rdd.getNumPartitions() >= 4
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == before


def test_stored_readings_are_not_shuffled_again(spark):
    judgement = PlateJudgement(spark, frame(spark, Plate().sensor(wells=2).rows), specs_df(spark), materialize=True)
    assert not any("Exchange" in line for line in plan_lines(judgement.readings_all_files.groupBy(*R.WELL_KEY).count()))


def test_wells_of_a_sensor_are_counted_before_they_are_shuffled(spark):
    """Else one task would hold the wells of many lots, as their rows are small when compressed."""
    lots = spark.read.parquet(f"{data_dir('sf0.001')}/lot_results.parquet")
    lines = plan_lines(catalog_release(lots)[1].sensor_rows)
    scan = next(i for i, line in enumerate(lines) if "FileScan" in line and "sensor_cv" in line)
    first = next(line for line in reversed(lines[:scan]) if "Aggregate" in line or "Exchange" in line)
    assert "partial_count" in first and "collect_set" not in first


def test_sensors_are_judged_without_sorting_their_readings(spark):
    judgement = PlateJudgement(spark, frame(spark, Plate().sensor(wells=3, failing=1).rows), specs_df(spark), materialize=True)
    summary = S.sensor_summary(judgement.readings_all_files, judgement.sheet)
    assert not any("Window" in line or "Exchange" in line for line in plan_lines(summary))
    assert [(r.regular_wells, r.regular_passing, r.leak_wells) for r in summary.collect()] == [(3, 2, 0)]


def test_facts_of_files_are_reduced_without_sorting_rows(spark):
    rows = spark.read.parquet(os.path.join(data_dir("sf0.001"), "measurements.parquet"))
    lines = plan_lines(file_facts(rows))
    assert "HashAggregate" in lines[first_index(lines, "partial_min(arrived_at")]


def test_exported_wells_need_no_windows_over_readings(spark):
    judgement = PlateJudgement(spark, frame(spark, Plate().sensor(wells=3).rows), specs_df(spark), materialize=True)
    assert not any("Window" in line for line in plan_lines(judgement.export_rows))
