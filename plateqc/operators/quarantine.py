"""Screening of measurement files: which files must not be judged, and why.

A file is judged alone, so one bad file is set aside with its reasons while the
others go on. All checks are aggregates keyed by file (and batch id), which
Spark combines map-side before the small shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateqc.functions.expressions import (
    IGNORED_SPOT_IDS,
    INCUBATION,
    SENTINEL_COLUMNS,
    channel_name_sql,
    sql_list,
)
from plateqc.operators.specs import SpecSheet

REASONS = ("sentinel", "unknown_analyte", "unknown_channel", "missing_run_num", "batch_letter_conflict")


SENTINEL_SQL = " OR ".join(f"coalesce({c} = -1000000.0D, false)" for c in SENTINEL_COLUMNS)
KEPT_SPOT_SQL = f"(SpotID IS NOT NULL AND SpotID NOT IN ({sql_list(IGNORED_SPOT_IDS)}))"
ANALYSED_SQL = (f"{KEPT_SPOT_SQL} AND coalesce(img_type = '{INCUBATION}', false) AND run_name IS NOT NULL "
                "AND frame IS NOT NULL AND batch_id IS NOT NULL AND batch IS NOT NULL")


def is_sentinel_row() -> F.Column:
    """Rows carrying the error marker in any of the four diff columns."""
    return F.expr(SENTINEL_SQL)


def kept_spot() -> F.Column:
    """Rows of real spots: neither a calibration spot nor without a spot id."""
    return F.expr(KEPT_SPOT_SQL)


def is_analysed_row() -> F.Column:
    """Rows the judgement reads: incubation images of real spots with a full sensor key."""
    return F.expr(ANALYSED_SQL)


def file_batch_screen(measurements: DataFrame, sheet: SpecSheet) -> DataFrame:
    """One row per (source_file, batch_id) with every screening flag and the batch letter.

    ``member`` marks a batch that exists for the processor: some non-calibration
    row with a batch id and letter, whatever its image type. The rows are first
    reduced per (file, batch id, letter) with boolean flags only, a hash
    aggregate combined map-side; the second step runs over those few rows and
    counts the letters that carry analysed rows (more than one is a conflict).
    """
    channels = sql_list(sheet.channel_names)
    green = channel_name_sql("SpotID", "spot_type", "'G'")
    red = channel_name_sql("SpotID", "spot_type", "'R'")
    known_channel = f"coalesce({green} IN ({channels}) AND {red} IN ({channels}), false)"
    known_analyte = f"coalesce(analyte IN ({sql_list(sheet.analytes)}), false)"
    member = f"({KEPT_SPOT_SQL} AND batch_id IS NOT NULL AND batch IS NOT NULL)"
    a = f"({ANALYSED_SQL})"
    per_letter = measurements.groupBy("source_file", "batch_id", "batch").agg(
        F.expr(f"max({SENTINEL_SQL})").alias("sentinel"),
        F.expr(f"max({a} AND NOT {known_analyte})").alias("unknown_analyte"),
        F.expr(f"max({a} AND NOT {known_channel})").alias("unknown_channel"),
        F.expr(f"max({a} AND run_num IS NULL)").alias("missing_run_num"),
        F.expr(f"max({a})").alias("analysed"),
        F.expr(f"max({member})").alias("member"),
        F.count("*").alias("rows"),
    )
    return per_letter.groupBy("source_file", "batch_id").agg(
        *[F.max(c).alias(c) for c in ("sentinel", "unknown_analyte", "unknown_channel", "missing_run_num")],
        F.count_if("analysed").alias("analysed_letters"),
        F.max("member").alias("member"),
        F.expr("max(CASE WHEN member THEN batch END)").alias("batch"),
        F.sum("rows").alias("rows"),
    )


def _batch_reasons() -> F.Column:
    flags = [F.col(r) for r in REASONS[:-1]] + [F.col("analysed_letters") > 1]
    return F.array_compact(F.array(*[F.when(f, F.lit(r)) for f, r in zip(flags, REASONS)]))


def file_quarantine_from_screen(screen: DataFrame) -> DataFrame:
    """(source_file, reason) pairs from the per-batch screening flags."""
    return screen.select("source_file", F.explode(_batch_reasons()).alias("reason")).distinct()


def flag_quarantined_files(screen: DataFrame) -> DataFrame:
    """Screen rows with ``quarantined``: whether any batch of the same file raised a reason.

    The window is keyed by file over the screen (one row per file and batch id),
    so it shuffles a handful of rows per file however large the file is.
    """
    w = Window.partitionBy("source_file")
    return screen.withColumn("quarantined", F.max(F.size(_batch_reasons()) > 0).over(w))


def file_quarantine(measurements: DataFrame, sheet: SpecSheet) -> DataFrame:
    """Files that must not be judged, one row per reason that applies."""
    return file_quarantine_from_screen(file_batch_screen(measurements, sheet))


def quarantined_files(quarantine: DataFrame) -> DataFrame:
    return quarantine.select("source_file").distinct()


def sentinel_report(measurements: DataFrame) -> DataFrame:
    """Runs hit by the -1000000 marker, numbered per file for the operator."""
    keys = ["source_file", "batch_id", "analyte", "run_num", "frame"]
    hits = measurements.where(is_sentinel_row()).groupBy(*keys).agg(F.count("*").alias("rows"))
    order = Window.partitionBy("source_file").orderBy(
        F.col("batch_id").asc_nulls_first(),
        F.col("analyte").asc_nulls_first(),
        F.col("run_num").asc_nulls_first(),
        F.col("frame").asc_nulls_first(),
    )
    return hits.select(
        "source_file",
        F.row_number().over(order).cast("long").alias("n"),
        "batch_id",
        "analyte",
        "run_num",
        "frame",
        "rows",
    )
