"""Operational views on data with known answers."""

from pyspark.sql import functions as F

from plateqc.operators import monitoring as M
from plateqc.operators.quarantine import sentinel_report
from plates import Plate, frame


def test_quantiles_lie_near_their_rank(spark):
    n = 50_000
    values = spark.range(n).select(F.lit("SO2").alias("sensor_analyte"), F.lit("51.9 G").alias("channel"),
                                   ((F.col("id") * 7919) % n).cast("double").alias("value"))
    row = M.approx_channel_quantiles(values.union(values.limit(5).withColumn("value", F.lit(None)))).first()
    assert row.n == n
    for got, share in ((row.p05, 0.05), (row.p50, 0.5), (row.p95, 0.95)):
        assert abs(got - share * n) <= 0.01 * n and got == int(got)


def test_distinct_sensors_are_close(spark):
    readings = spark.range(60_000).select(
        F.concat(F.lit("/f"), F.col("id") % 3).alias("source_file"), F.lit("20250108").alias("run_date"),
        (F.col("id") % 20_000).cast("string").alias("run_name"), F.lit("Frame-1").alias("frame"),
        (F.col("id") % 500).cast("string").alias("batch_id"),
    )
    landed = spark.createDataFrame([("/f0", "QC"), ("/f0", "QC"), ("/f1", "QC")], "path string, area string")
    row, = M.approx_distinct_sensors(readings, landed).collect()
    assert (row.area, row.month) == ("QC", "202501")
    exact = readings.where("source_file != '/f2'").select("source_file", "run_name").distinct().count()
    assert abs(row.sensors / exact - 1) < 0.05 and abs(row.batches / 500 - 1) < 0.05


def test_late_files_and_marked_runs(spark):
    late = Plate("/mnt/plates/qc/late_proc.csv").add(run_num=2, g_diff=-1000000.0).add(run_num=1, g_diff=-1000000.0)
    late.add(run_num=1, well="A2", g_diff=-1000000.0).add(run_num=3)
    rows = frame(spark, late.rows)
    soon = frame(spark, Plate("/mnt/plates/qc/soon_proc.csv").add().rows).withColumn("run_date", F.lit("20250110"))
    assert [(r.source_file, r.delay_days) for r in M.late_files(rows.union(soon), 2.0).collect()] == [(late.source_file, 2.5)]
    report = sentinel_report(rows.union(soon)).orderBy("n").collect()
    assert [(r.n, r.run_num, r.rows) for r in report] == [(1, 1, 2), (2, 2, 1)]
