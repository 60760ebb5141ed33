"""Batch roll-ups: performance, uniformity, disposition and centre means.

Batch-level groupings read the sensor summary (one row per plate image), so
their shuffles carry one small row per sensor however hot a batch id is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateqc.functions.expressions import is_centre, percent_rate_sql, round4, strictly_sql
from plateqc.operators.readings import SENSOR_KEY
from plateqc.operators.specs import SpecSheet

BATCH_KEY = ["source_file", "batch_id"]


def batch_measures(sensors: DataFrame) -> DataFrame:
    """Per batch: sensor counts by analyte, sensors passing performance, uniform sensors."""
    return sensors.groupBy(*BATCH_KEY).agg(
        F.expr("count(1)").alias("sensors"),
        F.expr("count_if(analyte = 'SO2')").alias("so2_sensors"),
        F.expr("count_if(analyte = 'NH3')").alias("nh3_sensors"),
        F.expr("count_if(sensor_pass)").alias("passing"),
        F.expr("count_if(uniform)").alias("uniform"),
    )


def batch_table(flagged_screen: DataFrame, measures: DataFrame, sheet: SpecSheet) -> DataFrame:
    """Every batch of every judged file with its counts, rates and verdicts.

    Membership comes from the screen, so a batch that has only ``run`` images
    is listed with zero sensors and fails both checks.
    """
    perf = sheet.rollup("Batch Performance")
    unif = sheet.rollup("Batch Uniformity")
    members = flagged_screen.where("member AND NOT quarantined").select(*BATCH_KEY, "batch")
    counts = ["sensors", "so2_sensors", "nh3_sensors", "passing", "uniform"]
    out = members.join(measures, BATCH_KEY, "left").selectExpr(
        *BATCH_KEY, "batch", *[f"CAST(coalesce({c}, 0) AS BIGINT) AS {c}" for c in counts]
    )
    perf_rate = percent_rate_sql("passing", "sensors")
    unif_rate = percent_rate_sql("uniform", "sensors")
    perf_pass = strictly_sql(perf_rate, perf.op, perf.limit)
    unif_pass = strictly_sql(unif_rate, unif.op, unif.limit)
    return out.selectExpr(
        "*",
        f"{perf_rate} AS perf_rate",
        f"{unif_rate} AS unif_rate",
        f"{perf_pass} AS perf_pass",
        f"{unif_pass} AS unif_pass",
        f"CASE WHEN {perf_pass} AND {unif_pass} THEN 'PASS' ELSE 'FAIL' END AS disposition",
        f"CASE WHEN {perf_pass} AND {unif_pass} THEN NULL WHEN NOT {perf_pass} AND NOT {unif_pass} THEN 'both' "
        f"WHEN NOT {perf_pass} THEN 'performance' ELSE 'uniformity' END AS failed_on",
    )


def batch_centre_means(catalog: DataFrame, readings: DataFrame, sheet: SpecSheet) -> DataFrame:
    """Pooled centre mean per batch and gating channel (a mean of readings, not of sensor means)."""
    gating = [c.channel for c in sheet.gating_channels]
    centre = readings.where(
        F.col("gating") & F.col("channel").isin(*gating) & is_centre(F.col("well"), F.col("channel"))
    )
    # Sensor-level partial sums first, so the batch shuffle carries one row per sensor and channel.
    per_sensor = centre.groupBy(*SENSOR_KEY, "channel").agg(
        F.count("*").alias("n"), F.count("value").alias("n_valid"), F.sum("value").alias("total")
    )
    per_batch = per_sensor.groupBy(*BATCH_KEY, "channel").agg(
        F.sum("n").alias("n"), F.sum("n_valid").alias("n_valid"), F.sum("total").alias("total")
    )
    grid = catalog.select(*BATCH_KEY, F.explode(F.array(*[F.lit(c) for c in gating])).alias("channel"))
    out = grid.join(per_batch, BATCH_KEY + ["channel"], "left")
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    mean = F.when((n > 0) & (F.col("n_valid") == n), round4(F.col("total") / F.col("n")))
    return out.select(*BATCH_KEY, "channel", n.alias("readings"), mean.alias("centre_mean"))
