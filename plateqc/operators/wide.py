"""The per-well results table in its exported wide layout, and back to long readings.

The long readings stay the core model; the wide table is an export view of
one row per well with every reading, sensor and batch result spread over
named columns. It is built last (a pivot at the well grain inside the sensor
partitions), because whole-stage code generation stops above a hundred fields.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateqc.operators.readings import SENSOR_KEY, WELL_KEY
from plateqc.operators.specs import SpecSheet

# Channel order of the sixteen-column families, green before red.
WIDE_CHANNELS = (
    "33.39 G", "33.39 R", "33.52 G", "33.52 R", "51.12 G", "51.12 R", "70.13 G", "70.13 R",
    "51.9 LD G", "51.9 LD R", "91.19 G", "91.19 R", "91.1 G", "91.1 R", "51.9 G", "51.9 R",
)
# Channel order of the six-column families (the gating channels).
GATING_ORDER = ("51.9 G", "51.9 R", "51.9 LD G", "51.9 LD R", "33.39 G", "33.39 R")

ID_COLUMNS = (
    "run_name", "run_date", "batch_id", "True Batch", "System", "sensor_print_date", "batch", "analyte",
    "run_num", "frame", "img_type", "spot_type", "sensor_num", "Well",
)


def _verdict(flag: F.Column) -> F.Column:
    return F.when(flag, F.lit("PASS")).when(~flag, F.lit("FAIL"))


def well_rows(
    readings: DataFrame,
    channels: DataFrame,
    sensors: DataFrame,
    batches: DataFrame,
    centre_means: DataFrame,
) -> DataFrame:
    """One row per judged well with all that the exported layout shows: for each channel a struct of its reading, and
    one of its sensor's results.

    ``readings`` are the judged readings; ``channels`` each sensor's results per channel, ``sensors`` the sensor
    table with labels and verdicts, ``batches`` the batch table and ``centre_means`` the pooled
    batch centre means. A well's readings are collected once and then picked by channel. Wells are grouped and joined
    by keys that the sensor-key partitioning of the readings already satisfies. Batch columns are
    joined to the few sensors first, so wells are not shuffled for them.
    """
    shown = F.col("channel").isin(*WIDE_CHANNELS)
    cell = F.struct("value", "intensity", "passes", "gating", "spot_type", "first_row")
    per_well = readings.groupBy(*WELL_KEY).agg(F.collect_list(F.when(shown, F.struct("channel", cell.alias("cell")))).alias("cells"))
    per_well = per_well.select(
        *WELL_KEY, F.get("cells", F.lit(0))["cell"].alias("any_cell"), F.map_from_entries("cells").alias("by_channel")
    ).select(
        *WELL_KEY, "any_cell.spot_type", "any_cell.first_row", *[F.col("by_channel")[ch].alias(ch) for ch in WIDE_CHANNELS]
    )
    result = F.struct("sensor_mean", "centre_mean", "cv", "cv_pass")
    results = channels.groupBy(*SENSOR_KEY).pivot("channel", list(WIDE_CHANNELS)).agg(F.first(result))
    results = results.select(*SENSOR_KEY, *[F.col(f"`{ch}`").alias(f"{ch} sensor") for ch in WIDE_CHANNELS])
    sensor_cols = sensors.select(
        *SENSOR_KEY, "run_date", "sensor_print_date", "analyte", "run_num", "img_type", "sensor_num",
        "regular_rate", "regular_pass", "leak_rate", "leak_pass",
    )
    batch_cols = batches.select(
        "source_file", "batch_id", "batch", "perf_rate", "perf_pass", "unif_rate", "unif_pass", "disposition",
    )
    centre = centre_means.groupBy("source_file", "batch_id").pivot("channel", list(GATING_ORDER)).agg(
        F.first("centre_mean")
    )
    centre = centre.select(
        "source_file", "batch_id", *[F.col(f"`{c}`").alias(f"bc_{i}") for i, c in enumerate(GATING_ORDER)]
    )
    batch_key = ["source_file", "batch_id"]
    return per_well.join(results, SENSOR_KEY).join(
        sensor_cols.join(batch_cols.join(centre, batch_key, "left"), batch_key), SENSOR_KEY
    )


def export_columns(sheet: SpecSheet) -> list[str]:
    """The exported column layout (plus ``source_file``) as SQL expressions over ``well_rows``.

    Wells are best shuffled and sorted before these columns are made: they take several times the memory."""
    specs = {c.channel: c for c in sheet.channels}

    def q(text: str) -> str:
        return "'" + text.replace("'", "''") + "'"

    def gates(ch: str) -> str:
        s = specs.get(ch)
        if s is None or not s.gating:
            return "false"
        return f"coalesce(analyte = {q(s.analyte)}, false)"

    def c(ch: str, field: str) -> str:
        return f"`{ch}`.{field}"

    def of_sensor(ch: str, field: str) -> str:
        return f"CASE WHEN `{ch}` IS NOT NULL THEN `{ch} sensor`.{field} END"

    def verdict(flag: str) -> str:
        return f"CASE WHEN {flag} THEN 'PASS' WHEN NOT {flag} THEN 'FAIL' END"

    def family(suffix: str, expr) -> list[str]:
        return [f"{expr(ch)} AS `{ch} {suffix}`" for ch in WIDE_CHANNELS]

    def leak(ch: str) -> bool:
        return " LD " in ch

    def well_label(ch: str) -> str:
        s = specs.get(ch)
        return q(f"{s.op} {s.limit_text}") if s else "CAST(NULL AS STRING)"

    sp, bp = sheet.rollup("Sensor Performance"), sheet.rollup("Batch Performance")
    cv, bu = sheet.rollup("Sensor Uniformity CV"), sheet.rollup("Batch Uniformity")
    true_batch_sql = ("CASE WHEN length(batch_id) < 9 THEN batch_id ELSE concat(substring(batch_id, 1, 8), "
                      "translate(substring(batch_id, 9, 1), 'JKLMNSTUVW', 'ABCDEABCDE')) END")
    system_sql = ("CASE WHEN substring(batch_id, 9, 1) IN ('A', 'B', 'C', 'D', 'E') THEN 'Stonehenge' "
                  "WHEN substring(batch_id, 9, 1) IN ('J', 'K', 'L', 'M', 'N') THEN 'Colosseum' "
                  "WHEN substring(batch_id, 9, 1) IN ('S', 'T', 'U', 'V', 'W') THEN 'Acropolis' ELSE '' END")
    return [
        "source_file", "run_name", "run_date", "batch_id",
        f"{true_batch_sql} AS `True Batch`", f"{system_sql} AS `System`",
        "sensor_print_date", "batch", "analyte", "run_num", "frame", "img_type", "spot_type", "sensor_num",
        "well AS `Well`",
        *family("Diff Perc Val", lambda ch: c(ch, "value")),
        *family("Well Performance Specification", well_label),
        *family("Well Performance Result", lambda ch: f"CASE WHEN {c(ch, 'gating')} THEN {verdict(c(ch, 'passes'))} END"),
        *family("Well Pass Rate", lambda ch: f"CASE WHEN {gates(ch)} THEN {'leak_rate' if leak(ch) else 'regular_rate'} END"),
        f"{q(sp.op)} AS `Sensor Performance Logical Operator`",
        f"{q(sp.text)} AS `Sensor Performance Specification Value`",
        *family("Sensor Performance Result", lambda ch: (
            f"CASE WHEN {gates(ch)} THEN {verdict('leak_pass' if leak(ch) else 'regular_pass')} END")),
        *family("Sensor Pass Rate", lambda ch: f"CASE WHEN {gates(ch)} THEN perf_rate END"),
        f"{q(bp.op)} AS `Batch Performance Logical Operator`",
        f"{q(bp.text)} AS `Batch Performance Specification Value`",
        *family("Batch Performance Result", lambda ch: f"CASE WHEN {gates(ch)} THEN {verdict('perf_pass')} END"),
        *family("Corrected Val", lambda ch: c(ch, "intensity")),
        *family("Sensor CV", lambda ch: of_sensor(ch, "cv")),
        f"{q(cv.op)} AS `Sensor Uniformity CV Logical Operator`",
        f"{q(cv.text)} AS `Sensor Uniformity CV Specification Value`",
        *family("Sensor Uniformity Result", lambda ch: verdict(f"({of_sensor(ch, 'cv_pass')})")),
        *family("Batch Uniformity Pass Rate", lambda ch: "unif_rate"),
        f"{q(bu.op)} AS `Batch Uniformity Logical Operator`",
        f"{q(bu.text)} AS `Batch Uniformity Specification Value`",
        f"{verdict('unif_pass')} AS `Batch Uniformity Result`",
        "disposition AS `Batch Disposition`",
        *[f"{of_sensor(ch, 'sensor_mean')} AS `{ch} Diff Perc Sensor Mean`" for ch in GATING_ORDER],
        *[f"{of_sensor(ch, 'centre_mean')} AS `{ch} Diff Perc Center 4 mean`" for ch in GATING_ORDER],
        *[f"bc_{i} AS `Batch Center 4 Mean {ch}`" for i, ch in enumerate(GATING_ORDER)],
    ]


def unpivot_results(wide: DataFrame) -> DataFrame:
    """Wide per-well rows back to long readings: value, corrected value, sensor mean and centre mean.

    A gating reading without any number is kept: its verdict shows that it was there."""
    gating = set(GATING_ORDER)

    def opt(name: str, dtype: str = "DOUBLE") -> str:
        return f"CAST(`{name}` AS {dtype})" if name in wide.columns else f"CAST(NULL AS {dtype})"

    entries = ", ".join(
        f"named_struct('channel', '{ch}', 'value', {opt(f'{ch} Diff Perc Val')}, "
        f"'intensity', {opt(f'{ch} Corrected Val')}, "
        f"'sensor_mean', {opt(f'{ch} Diff Perc Sensor Mean') if ch in gating else 'CAST(NULL AS DOUBLE)'}, "
        f"'centre_mean', {opt(f'{ch} Diff Perc Center 4 mean') if ch in gating else 'CAST(NULL AS DOUBLE)'}, "
        f"'result', {opt(f'{ch} Well Performance Result', 'STRING')})"
        for ch in WIDE_CHANNELS
    )
    keys = [c for c in ("source_file", "batch_id", "System", "run_name", "frame", "analyte", "sensor_num", "Well") if c in wide.columns]
    long = wide.selectExpr(*[f"`{k}`" for k in keys], f"inline(array({entries}))")
    return long.where(
        "coalesce(value, intensity, sensor_mean, centre_mean) IS NOT NULL OR result IS NOT NULL"
    ).drop("result")
