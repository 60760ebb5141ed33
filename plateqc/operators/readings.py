"""From measurement rows to long, deduplicated readings.

The processor's core table holds one reading per sensor, well and channel.
Both readings of a spot row (green and red) belong to the same ink, so copies
are first collapsed per (sensor, well, ink) with an aggregate that Spark
combines map-side: a group of repeated rows, however large, leaves each map
task as one row. The deduplicated rows are then hash-partitioned on the sensor
key once, and every later grouping (well, sensor, sensor x channel) runs
inside those partitions without another shuffle. After deduplication a sensor
is one imaged plate, bounded by the plate format (96 wells x 9 spots plus leak
spots), while a hot batch id or a large file is spread over its many sensors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateqc.functions.expressions import (
    IGNORED_SPOT_IDS,
    channel_base,
    channel_name,
    ink_sql,
    nan_to_null_sql,
    strictly_sql,
)
from plateqc.operators.quarantine import is_analysed_row
from plateqc.operators.specs import SpecSheet, spec_frame

SENSOR_KEY = ["source_file", "batch_id", "run_name", "frame"]
WELL_KEY = SENSOR_KEY + ["well"]
READING_KEY = WELL_KEY + ["channel"]

ROW_COLUMNS = [
    "source_file", "row_ord", "run_name", "run_date", "batch_id", "sensor_print_date", "batch",
    "analyte", "run_num", "frame", "img_type", "spot_type", "Well", "SpotID", "Gc", "Rc",
    "G_diff_perc", "R_diff_perc",
]


def analysed_rows(measurements: DataFrame) -> DataFrame:
    """Rows the judgement reads (before any quarantine), pruned to the needed columns."""
    return measurements.where(is_analysed_row()).select(*ROW_COLUMNS)


SENSOR_ATTRIBUTES = ["run_date", "sensor_print_date", "analyte", "run_num", "img_type"]

_KEY_SQL = ", ".join(SENSOR_KEY)


# Measurement rows for each partition of readings, at most; a task sorts the readings of one.
ROWS_PER_PARTITION = 100_000


def partition_by_sensor(rows: DataFrame, measured: int = 0) -> DataFrame:
    """Hash-partition rows on the sensor key; every later per-sensor step reuses it.

    The partition count is the session's shuffle partition count, or more if
    ``measured`` rows, where their number is known, need them. It is set explicitly so adaptive execution does not merge these CPU-heavy partitions
    (windows and sensor roll-ups all run in them).
    """
    return rows.repartition(partitions_for(rows.sparkSession, measured), *SENSOR_KEY)


def partitions_for(spark: SparkSession, measured: int) -> int:
    """The session's shuffle partitions, or more if so many measurement rows need them."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-measured // ROWS_PER_PARTITION))


def deduplicated_rows(measurements: DataFrame) -> DataFrame:
    """One row per (sensor, well, ink): the last copy of each colour and the first row's attributes.

    ``g`` and ``r`` keep the highest-row_ord value and intensity of each colour
    (ties broken by the larger value, then intensity, nulls last); ``first`` is
    the lowest-row_ord row's spot type and sensor attributes. The aggregate is
    combined map-side, so repeated rows collapse before the shuffle.
    """
    attrs = ", ".join(SENSOR_ATTRIBUTES)
    g = f"struct(row_ord, {nan_to_null_sql('G_diff_perc')} AS value, {nan_to_null_sql('Gc')} AS intensity)"
    r = f"struct(row_ord, {nan_to_null_sql('R_diff_perc')} AS value, {nan_to_null_sql('Rc')} AS intensity)"
    return (
        analysed_rows(measurements)
        .selectExpr(*SENSOR_KEY, "Well AS well", f"{ink_sql('SpotID', 'spot_type')} AS ink", f"{g} AS g",
                    f"{r} AS r", f"struct(row_ord, spot_type, {attrs}) AS first")
        .groupBy(*SENSOR_KEY, "well", "ink")
        .agg(F.expr("max(g)").alias("g"), F.expr("max(r)").alias("r"), F.expr("min(first)").alias("first"))
    )


def judged_readings(spark: SparkSession, measurements: DataFrame, sheet: SpecSheet, measured: int = 0) -> DataFrame:
    """Deduplicated readings of all files with their spec check, partitioned by sensor.

    Besides the reading itself each row carries ``sensor_first``, the
    attributes of the sensor's lowest-row_ord row, so sensor tables need no
    second pass over the measurements, and ``first_row``, where its well first
    appears in the file. Quarantined files are still present
    here; callers drop them at the grain of their output (each file is judged
    alone, so this changes nothing for the other files).
    """
    rows = partition_by_sensor(deduplicated_rows(measurements), measured)
    specs = spec_frame(spark, sheet).selectExpr(
        "channel", "analyte AS spec_analyte", "gating AS spec_gating", "op", "`limit` AS spec_limit"
    )
    first = f"min(first) OVER (PARTITION BY {_KEY_SQL})"
    out = rows.selectExpr(
        *WELL_KEY,
        f"min(first) OVER (PARTITION BY {_KEY_SQL}, well).spot_type AS spot_type",
        f"min(first) OVER (PARTITION BY {_KEY_SQL}, well).row_ord AS first_row",
        f"struct({', '.join(f'{first}.{a} AS {a}' for a in SENSOR_ATTRIBUTES)}) AS sensor_first",
        "inline(array(named_struct('channel', concat(ink, ' G'), 'value', g.value, 'intensity', g.intensity), "
        "named_struct('channel', concat(ink, ' R'), 'value', r.value, 'intensity', r.intensity)))",
    ).join(specs, "channel", "left")
    mapped = "coalesce(spec_analyte = sensor_first.analyte, false)"
    gating = f"({mapped} AND coalesce(spec_gating, false))"
    return out.selectExpr(
        *SENSOR_KEY,
        "well",
        "spot_type",
        "channel",
        "sensor_first.analyte AS sensor_analyte",
        "value",
        "intensity",
        f"{mapped} AS mapped",
        f"{gating} AS gating",
        f"CASE WHEN {gating} THEN {strictly_sql('value', 'op', 'spec_limit')} END AS passes",
        "sensor_first",
        "first_row",
    )


CLEAN_COLUMNS = [
    "source_file", "batch_id", "run_name", "frame", "well", "spot_type", "channel",
    "sensor_analyte", "value", "intensity", "mapped", "gating", "passes",
]


def drop_files(df: DataFrame, files: DataFrame) -> DataFrame:
    """Remove the rows of the listed files (a left anti join on the file path)."""
    return df.join(files, "source_file", "left_anti")


def superseded_readings(measurements: DataFrame, quarantined: DataFrame) -> DataFrame:
    """Readings measured more than once in a file: the kept value and the replaced ones.

    Copies are first reduced to one row per (sensor, well, ink, row_ord),
    combined map-side so exact duplicates never travel; only the distinct
    copies of a reading are listed, which is what the report shows.
    """
    g = f"struct({nan_to_null_sql('G_diff_perc')} AS value, {nan_to_null_sql('Gc')} AS intensity)"
    r = f"struct({nan_to_null_sql('R_diff_perc')} AS value, {nan_to_null_sql('Rc')} AS intensity)"
    per_copy = (
        analysed_rows(measurements)
        .selectExpr(*SENSOR_KEY, "Well AS well", f"{ink_sql('SpotID', 'spot_type')} AS ink", "row_ord",
                    f"{g} AS g", f"{r} AS r")
        .groupBy(*SENSOR_KEY, "well", "ink", "row_ord")
        .agg(F.expr("max(g).value").alias("g"), F.expr("max(r).value").alias("r"))
    )
    copies = (
        per_copy.groupBy(*SENSOR_KEY, "well", "ink")
        .agg(F.count("*").alias("copies"), F.expr("array_sort(collect_list(struct(row_ord, g, r)))").alias("history"))
        .where(F.col("copies") > 1)
    )
    out = copies.selectExpr(
        *WELL_KEY,
        "copies",
        "inline(array("
        "named_struct('channel', concat(ink, ' G'), 'kept_value', element_at(history, -1).g, "
        "'replaced_values', transform(slice(history, 1, size(history) - 1), s -> s.g)), "
        "named_struct('channel', concat(ink, ' R'), 'kept_value', element_at(history, -1).r, "
        "'replaced_values', transform(slice(history, 1, size(history) - 1), s -> s.r))))",
    ).select(*READING_KEY, "copies", "kept_value", "replaced_values")
    return drop_files(out, quarantined)


def channel_names(measurements: DataFrame, sheet: SpecSheet) -> DataFrame:
    """Channel names produced by each (spot id, spot type) seen in the measurements."""
    pairs = (
        measurements.where(F.col("SpotID").isNotNull() & ~F.col("SpotID").isin(*IGNORED_SPOT_IDS)
                           & F.col("spot_type").isNotNull())
        .select(F.col("SpotID").alias("spot_id"), "spot_type")
        .distinct()
    )
    green = channel_name(F.col("spot_id"), F.col("spot_type"), F.lit("G"))
    red = channel_name(F.col("spot_id"), F.col("spot_type"), F.lit("R"))
    names = list(sheet.channel_names)
    return pairs.select(
        "spot_id",
        "spot_type",
        green.alias("green"),
        red.alias("red"),
        (green.isin(*names) & red.isin(*names)).alias("known"),
    )


__all__ = [
    "SENSOR_KEY", "WELL_KEY", "READING_KEY", "CLEAN_COLUMNS", "analysed_rows",
    "deduplicated_rows", "judged_readings", "drop_files", "superseded_readings", "channel_names", "channel_base",
]
