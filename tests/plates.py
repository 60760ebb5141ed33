"""Small hand-built measurement and spec tables for the tests.

Every value here is made up for the tests; the spec sheet copies the layout
and limits of the shipped sheet.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

SPEC_COLUMNS = [
    "spot_id_and_channel", "analyte", "well_performance_result_type", "well_performance_logical_operator",
    "well_performance_specification_value", "sensor_performance_logical_operator",
    "sensor_performance_specification_value", "batch_performance_logical_operator",
    "batch_performance_specification_value", "sensor_uniformity_cv_logical_operator",
    "sensor_uniformity_cv_specification_value", "batch_uniformity_logical_operator",
    "batch_uniformity_specification_value",
]

# (channel, analyte, type, op, limit text) of the shipped sheet.
SHEET = [
    ("33.39 G", "NH3", "pass/fail", "<", "-20%"), ("33.39 R", "NH3", "pass/fail", "<", "-20%"),
    ("33.52 G", "NH3", "reference", "<", "-9.48%"), ("33.52 R", "NH3", "reference", "<", "-9.86%"),
    ("51.12 G", "SO2", "reference", ">", "10%"), ("51.12 R", "SO2", "reference", ">", "5.46%"),
    ("70.13 G", "NH3", "reference", "<", "-4.45%"), ("70.13 R", "NH3", "reference", "<", "-7.50%"),
    ("51.9 LD G", "SO2", "pass/fail", ">", "10%"), ("51.9 LD R", "SO2", "pass/fail", ">", "5.49%"),
    ("91.19 G", "SO2", "reference", ">", "23.73%"), ("91.19 R", "SO2", "reference", ">", "7.78%"),
    ("91.1 G", "SO2", "reference", ">", "9.84%"), ("91.1 R", "SO2", "reference", ">", "3.34%"),
    ("51.9 G", "SO2", "pass/fail", ">", "10%"), ("51.9 R", "SO2", "pass/fail", ">", "5.46%"),
]


def spec_rows(sheet=SHEET):
    return [(c, a, t, o, v, ">", "95%", ">", "80%", "<", "1%", ">", "80%") for c, a, t, o, v in sheet]


def specs_df(spark, sheet=SHEET):
    return spark.createDataFrame(spec_rows(sheet), ", ".join(f"{c} string" for c in SPEC_COLUMNS))


MEASUREMENT_SCHEMA = T.StructType(
    [T.StructField("source_file", T.StringType()), T.StructField("row_ord", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("run_name", "run_date", "batch_id", "sensor_print_date",
                                                  "batch", "analyte")]
    + [T.StructField("run_num", T.LongType())]
    + [T.StructField(c, T.StringType()) for c in ("frame", "img_type", "spot_type", "Well", "SpotID")]
    + [T.StructField(c, T.DoubleType()) for c in ("Gc", "Rc", "G_diff", "R_diff", "G_diff_perc", "R_diff_perc")]
    + [T.StructField("arrived_at", T.TimestampType())]
)

ARRIVAL = dt.datetime(2025, 1, 10, 12, 0, 0)


class Plate:
    """Builder of measurement rows for one file."""

    def __init__(self, source_file: str = "/mnt/plates/qc/2025-01-08_results/a_proc.csv"):
        self.source_file = source_file
        self.rows = []

    def add(self, *, batch_id="20250101B", analyte="SO2", run_num=8, frame="Frame-1", well="A1",
            spot="51.9.0", spot_type="well_spot", g=20.0, r=20.0, gc=3000.0, rc=3000.0, img_type="incubation",
            run_name=None, g_diff=None, row_ord=None, batch=None):
        run_name = run_name if run_name is not None else f"20250108_{batch_id}_{analyte}_{run_num}"
        ord_ = row_ord if row_ord is not None else len(self.rows)
        self.rows.append((
            self.source_file, ord_, run_name, "20250108", batch_id, batch_id[:8] if batch_id else None,
            batch if batch is not None else (batch_id[8:9] if batch_id else None), analyte, run_num, frame,
            img_type, spot_type, well, spot, gc, rc, g_diff if g_diff is not None else g * 32, r * 32, g, r,
            ARRIVAL,
        ))
        return self

    def sensor(self, *, wells=96, failing=0, **kw):
        """A regular SO2 sensor: ``wells`` wells with the 51.9 spot, ``failing`` of them below the limit."""
        for i in range(wells):
            well = f"{'ABCDEFGH'[i // 12]}{i % 12 + 1}"
            value = 1.0 if i < failing else 20.0
            self.add(well=well, g=value, r=value, **kw)
        return self


def frame(spark, rows):
    return spark.createDataFrame(rows, MEASUREMENT_SCHEMA)
