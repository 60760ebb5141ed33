"""Per-well and per-sensor judgements.

All groupings here contain the sensor key, so they run inside the sensor-key
partitions made by ``judged_readings`` without a further shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateqc.functions.expressions import (
    CENTRE_CHANNELS_ANY_ANALYTE,
    WELL_SPOT,
    is_centre,
    is_leak_channel,
    percent_rate_sql,
    round4,
    round4_sql,
    is_centre_sql,
    sql_list,
    strictly,
    strictly_sql,
)
from plateqc.operators.readings import SENSOR_ATTRIBUTES, SENSOR_KEY, WELL_KEY
from plateqc.operators.specs import SpecSheet

_KEY = ", ".join(SENSOR_KEY)


def well_verdicts(readings: DataFrame) -> DataFrame:
    """A well passes if every gating reading present in it passes."""
    return (
        readings.where("gating")
        .groupBy(*WELL_KEY)
        .agg(
            F.min("spot_type").alias("spot_type"),
            F.count("*").alias("gating_readings"),
            F.bool_and(F.coalesce("passes", F.lit(False))).alias("passes"),
        )
    )


def _cv(n: F.Column, n_valid: F.Column, mean: F.Column, sd: F.Column) -> F.Column:
    """Rounded CV in percent; 0.0 for a zero mean, null if any intensity is missing."""
    raw = F.when(mean == 0, F.lit(0.0)).otherwise(F.lit(100.0) * sd / mean)
    return F.when(n_valid == n, round4(raw))


def sensor_summary(readings: DataFrame, sheet: SpecSheet) -> DataFrame:
    """One row per sensor with its attributes and every count its verdicts need.

    Each reading counts once for its well and once for its channel. Both are small groups with numbers and flags only,
    which are added up without sorting the readings, and then folded into one row per sensor: one pass, no shuffle.
    """
    cv_limit = sheet.rollup("Sensor Uniformity CV")
    parts = readings.selectExpr(
        *SENSOR_KEY,
        "sensor_first",
        "gating",
        "coalesce(passes, false) AS passes",
        f"spot_type = '{WELL_SPOT}' AS regular",
        "intensity",
        "inline(array(named_struct('is_well', true, 'part', well), named_struct('is_well', false, 'part', channel)))",
    ).groupBy(*SENSOR_KEY, "sensor_first", "is_well", "part").agg(
        F.expr("bool_or(gating)").alias("gating"),
        F.expr("bool_and(NOT gating OR passes)").alias("passes"),
        F.expr("bool_or(regular)").alias("regular"),
        F.count("*").alias("n"),
        F.count("intensity").alias("n_valid"),
        F.avg("intensity").alias("mean"),
        F.stddev_pop("intensity").alias("sd"),
    )
    cv = _cv(F.col("n"), F.col("n_valid"), F.col("mean"), F.col("sd"))
    judged = parts.withColumn("cv_pass", strictly(cv, cv_limit.op, cv_limit.limit))
    return judged.groupBy(*SENSOR_KEY).agg(
        F.expr("min(sensor_first)").alias("sensor_first"),
        F.expr("count_if(is_well AND gating AND regular)").alias("regular_wells"),
        F.expr("count_if(is_well AND gating AND regular AND passes)").alias("regular_passing"),
        F.expr("count_if(is_well AND gating AND NOT regular)").alias("leak_wells"),
        F.expr("count_if(is_well AND gating AND NOT regular AND passes)").alias("leak_passing"),
        F.expr("array_sort(collect_list(CASE WHEN NOT is_well AND gating AND part NOT LIKE '% LD %' AND NOT cv_pass "
               "THEN part END))").alias("failed_cv_channels"),
    ).selectExpr(
        *SENSOR_KEY,
        *[f"sensor_first.{a} AS {a}" for a in SENSOR_ATTRIBUTES],
        "regular_wells",
        "regular_passing",
        "leak_wells",
        "leak_passing",
        "failed_cv_channels",
        "size(failed_cv_channels) = 0 AS uniform",
    )


def label_sensors(sensors: DataFrame) -> DataFrame:
    """``<analyte>_<n>`` labels, n counting per file, batch and analyte in text order of (run_name, frame)."""
    return sensors.selectExpr(
        "*",
        "concat(analyte, '_', CAST(row_number() OVER (PARTITION BY source_file, batch_id, analyte "
        "ORDER BY run_name, frame) AS STRING)) AS sensor_num",
    )


def with_sensor_verdicts(summary: DataFrame, sheet: SpecSheet) -> DataFrame:
    """Adds the rounded pass rates and the performance verdicts to a sensor summary."""
    limit = sheet.rollup("Sensor Performance")
    regular_rate = percent_rate_sql("regular_passing", "regular_wells")
    leak_rate = f"CASE WHEN leak_wells > 0 THEN {percent_rate_sql('leak_passing', 'leak_wells')} END"
    regular_pass = strictly_sql(regular_rate, limit.op, limit.limit)
    leak_pass = f"CASE WHEN leak_wells > 0 THEN {strictly_sql(leak_rate, limit.op, limit.limit)} END"
    return summary.selectExpr(
        "*",
        f"{regular_rate} AS regular_rate",
        f"{leak_rate} AS leak_rate",
        f"{regular_pass} AS regular_pass",
        f"{leak_pass} AS leak_pass",
        f"{regular_pass} AND coalesce({leak_pass}, true) AS sensor_pass",
    )


def sensor_uniformity(readings: DataFrame, sheet: SpecSheet) -> DataFrame:
    """Coefficient of variation of corrected intensity per sensor and channel."""
    limit = sheet.rollup("Sensor Uniformity CV")
    grouped = (
        readings.where(F.col("mapped") & ~is_leak_channel(F.col("channel")))
        .groupBy(*SENSOR_KEY, "channel")
        .agg(
            F.bool_and("gating").alias("gating"),
            F.count("*").alias("n"),
            F.count("intensity").alias("n_valid"),
            F.avg("intensity").alias("mean"),
            F.stddev_pop("intensity").alias("sd"),
        )
    )
    raw = F.when(F.col("mean") == 0, F.lit(0.0)).otherwise(F.lit(100.0) * F.col("sd") / F.col("mean"))
    cv = F.when(F.col("n_valid") == F.col("n"), round4(raw))
    return grouped.select(
        *SENSOR_KEY,
        "channel",
        "gating",
        cv.alias("cv"),
        strictly(cv, limit.op, limit.limit).alias("cv_pass"),
    )


def sensor_channel_means(readings: DataFrame) -> DataFrame:
    """Mean percent change per sensor and mapped channel; null if any value is missing."""
    return (
        readings.where("mapped")
        .groupBy(*SENSOR_KEY, "channel")
        .agg(
            F.when(F.count("value") == F.count("*"), round4(F.avg("value"))).alias("mean_value"),
        )
    )


def centre_readings(readings: DataFrame) -> DataFrame:
    """Readings in the plate centre that enter a sensor centre mean."""
    eligible = F.col("mapped") | F.col("channel").isin(*CENTRE_CHANNELS_ANY_ANALYTE)
    return readings.where(is_centre(F.col("well"), F.col("channel")) & eligible)


def sensor_centre_means(readings: DataFrame) -> DataFrame:
    """Mean percent change over the centre wells per sensor and channel."""
    return (
        centre_readings(readings)
        .groupBy(*SENSOR_KEY, "channel")
        .agg(F.when(F.count("value") == F.count("*"), round4(F.avg("value"))).alias("centre_mean"))
    )


def channel_results(readings: DataFrame, sheet: SpecSheet) -> DataFrame:
    """One row per sensor and channel with what ``annotated_readings`` tells of them: ``sensor_mean``, ``centre_mean``,
    ``cv`` and ``cv_pass``."""
    limit = sheet.rollup("Sensor Uniformity CV")
    at_centre = is_centre(F.col("well"), F.col("channel"))
    grouped = readings.groupBy(*SENSOR_KEY, "channel").agg(
        F.bool_and("mapped").alias("mapped"),
        F.count("*").alias("n"),
        F.count("value").alias("n_values"),
        F.avg("value").alias("mean_value"),
        F.count_if(at_centre).alias("n_centre"),
        F.count(F.when(at_centre, F.col("value"))).alias("n_centre_values"),
        F.avg(F.when(at_centre, F.col("value"))).alias("mean_centre"),
        F.count("intensity").alias("n_valid"),
        F.avg("intensity").alias("mean"),
        F.stddev_pop("intensity").alias("sd"),
    )
    centre = (F.col("mapped") | F.col("channel").isin(*CENTRE_CHANNELS_ANY_ANALYTE)) & (F.col("n_centre") > 0)
    has_cv = F.col("mapped") & ~is_leak_channel(F.col("channel"))
    cv = _cv(F.col("n"), F.col("n_valid"), F.col("mean"), F.col("sd"))
    return grouped.select(
        *SENSOR_KEY,
        "channel",
        F.when(F.col("mapped") & (F.col("n_values") == F.col("n")), round4(F.col("mean_value"))).alias("sensor_mean"),
        F.when(centre & (F.col("n_centre_values") == F.col("n_centre")), round4(F.col("mean_centre"))).alias("centre_mean"),
        F.when(has_cv, cv).alias("cv"),
        F.when(has_cv, strictly(cv, limit.op, limit.limit)).alias("cv_pass"),
    )


def annotated_readings(readings: DataFrame, sheet: SpecSheet) -> DataFrame:
    """Each reading with its sensor's channel mean, centre mean, CV and CV verdict.

    All four are windows over (sensor, channel) on the sensor-partitioned
    readings, so no join and no shuffle is needed.
    """
    limit = sheet.rollup("Sensor Uniformity CV")
    w = f"OVER (PARTITION BY {_KEY}, channel)"
    centre = is_centre_sql("well", "channel")
    centre_ok = f"(mapped OR channel IN ({sql_list(CENTRE_CHANNELS_ANY_ANALYTE)}))"
    n = f"count(1) {w}"
    mean_value = f"CASE WHEN count(value) {w} = {n} THEN {round4_sql(f'avg(value) {w}')} END"
    n_centre = f"count(CASE WHEN {centre} THEN 1 END) {w}"
    centre_mean = (f"CASE WHEN {n_centre} > 0 AND count(CASE WHEN {centre} THEN value END) {w} = {n_centre} "
                   f"THEN {round4_sql(f'avg(CASE WHEN {centre} THEN value END) {w}')} END")
    mean_i = f"avg(intensity) {w}"
    cv = (f"CASE WHEN count(intensity) {w} = {n} THEN "
          + round4_sql(f"CASE WHEN {mean_i} = 0 THEN 0.0D ELSE 100.0D * stddev_pop(intensity) {w} / {mean_i} END")
          + " END")
    cv_row = "(mapped AND channel NOT LIKE '% LD %')"
    return readings.selectExpr(
        *SENSOR_KEY,
        "well",
        "channel",
        "value",
        "passes",
        f"CASE WHEN mapped THEN {mean_value} END AS sensor_mean",
        f"CASE WHEN {centre_ok} AND {n_centre} > 0 THEN {centre_mean} END AS centre_mean",
        f"CASE WHEN {cv_row} THEN {cv} END AS cv",
        f"CASE WHEN {cv_row} THEN {strictly_sql(cv, limit.op, limit.limit)} END AS cv_pass",
    )
