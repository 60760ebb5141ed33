"""The batch processor: every batch of every measurement file judged against the spec sheet.

``PlateJudgement`` wires the operators into one lazily built plan. Each
DataFrame is created once per instance, so outputs that share a stage share
the same logical subtree. The plan reads the measurements twice: once for the
per-file screen (aggregated map-side into one row per file and batch id) and
once for the readings, which are shuffled once to drop copies and once on the
sensor key.
Quarantined files are removed at the grain of each output.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateqc.operators import batches as B
from plateqc.operators import quarantine as Q
from plateqc.operators import readings as R
from plateqc.operators import sensors as S
from plateqc.operators import wide as W
from plateqc.operators.specs import SpecSheet, load_spec_sheet
from plateqc.sources.tables import only_files

SENSOR_CATALOG_COLUMNS = R.SENSOR_KEY + ["run_date", "sensor_print_date", "analyte", "run_num", "sensor_num"]

# Bytes of files that one task reads for stored steps, some 300,000 measurement rows.
SCANNED_AT_ONCE = "16m"


class PlateJudgement:
    """All processor tables for one measurement table and one validated spec sheet."""

    def __init__(
        self,
        spark: SparkSession,
        measurements: DataFrame,
        sheet: SpecSheet | DataFrame,
        materialize: bool = False,
    ):
        """``materialize`` writes the judged readings and the sensor table once to the session's
        checkpoint folder (``spark.checkpoint.dir``), for jobs that derive several outputs from
        them; without a checkpoint folder each output recomputes them."""
        self.spark = spark
        self.measurements = measurements
        self.sheet = sheet if isinstance(sheet, SpecSheet) else load_spec_sheet(sheet)
        self.materialize = materialize and spark.sparkContext.getCheckpointDir() is not None

    def _cut(self, df: DataFrame, measured: int = 0) -> DataFrame:
        # Eager checkpoint: computed once, stored in the shared checkpoint folder, lineage cut. Only a plan that is
        # not adaptive tells how its rows are partitioned, so that later steps per sensor need no further shuffle.
        # Tasks that drop copies sort their rows, so neither scans nor shuffles give them more as the table grows.
        if not self.materialize:
            return df
        settings = {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.shuffle.partitions": str(R.partitions_for(self.spark, measured)),
            "spark.sql.files.maxPartitionBytes": SCANNED_AT_ONCE,
        }
        before = {name: self.spark.conf.get(name) for name in settings}
        try:
            for name, value in settings.items():
                self.spark.conf.set(name, value)
            return df.checkpoint(eager=True)
        finally:
            for name, value in before.items():
                self.spark.conf.set(name, value)

    # screening
    @cached_property
    def screen(self) -> DataFrame:
        return Q.flag_quarantined_files(Q.file_batch_screen(self.measurements, self.sheet))

    @cached_property
    def file_quarantine(self) -> DataFrame:
        return Q.file_quarantine_from_screen(Q.file_batch_screen(self.measurements, self.sheet))

    @cached_property
    def quarantined(self) -> DataFrame:
        return self.screen.where("quarantined").select("source_file").distinct()

    def judged(self, df: DataFrame) -> DataFrame:
        """Rows of ``df`` that belong to files that are not quarantined. Stored readings have no others."""
        return df if self.materialize else R.drop_files(df, self.quarantined)

    # readings
    @cached_property
    def readable(self) -> DataFrame:
        """The measurements, in jobs that store their readings without those of quarantined files.

        The screen, a row per batch of a file, is stored first, and so are the files to leave out."""
        if not self.materialize:
            return self.measurements
        self.screen = self._cut(self.screen)
        self.quarantined = self._cut(self.quarantined)
        return only_files(self.measurements, self.quarantined, drop=True)

    @cached_property
    def readings_all_files(self) -> DataFrame:
        readable, measured = self.readable, self.measured()
        return self._cut(R.judged_readings(self.spark, readable, self.sheet, measured), measured)

    def measured(self) -> int:
        """Measurement rows, in jobs that know them from a stored screen; else 0."""
        return self.screen.agg(F.sum("rows")).first()[0] or 0 if self.materialize else 0

    @cached_property
    def clean_readings(self) -> DataFrame:
        return self.judged(self.readings_all_files.select(*R.CLEAN_COLUMNS))

    @cached_property
    def well_verdicts(self) -> DataFrame:
        return self.judged(S.well_verdicts(self.readings_all_files)).select(
            *R.WELL_KEY, "spot_type", "gating_readings", "passes"
        )

    # sensors
    @cached_property
    def sensors_all_files(self) -> DataFrame:
        summary = S.sensor_summary(self.readings_all_files, self.sheet)
        return self._cut(S.with_sensor_verdicts(S.label_sensors(summary), self.sheet))

    @cached_property
    def sensors(self) -> DataFrame:
        return self.judged(self.sensors_all_files)

    @cached_property
    def sensor_catalog(self) -> DataFrame:
        return self.sensors.select(*SENSOR_CATALOG_COLUMNS)

    @cached_property
    def sensor_performance(self) -> DataFrame:
        return self.sensors.select(
            *R.SENSOR_KEY, "regular_rate", "regular_pass", "leak_rate", "leak_pass", "sensor_pass"
        )

    @cached_property
    def sensor_verdict_summary(self) -> DataFrame:
        verdict = F.when(F.col("sensor_pass") & F.col("uniform"), F.lit("PASS")).otherwise(F.lit("FAIL"))
        return self.sensors.select(
            *R.SENSOR_KEY,
            "sensor_num",
            "regular_rate",
            "leak_rate",
            "sensor_pass",
            "uniform",
            "failed_cv_channels",
            verdict.alias("verdict"),
        )

    @cached_property
    def sensor_uniformity(self) -> DataFrame:
        return self.judged(S.sensor_uniformity(self.readings_all_files, self.sheet))

    @cached_property
    def sensor_channel_means(self) -> DataFrame:
        return self.judged(S.sensor_channel_means(self.readings_all_files))

    @cached_property
    def sensor_centre_means(self) -> DataFrame:
        return self.judged(S.sensor_centre_means(self.readings_all_files))

    @cached_property
    def annotated_readings(self) -> DataFrame:
        return self.judged(S.annotated_readings(self.readings_all_files, self.sheet))

    # batches
    @cached_property
    def batches(self) -> DataFrame:
        return B.batch_table(self.screen, B.batch_measures(self.sensors_all_files), self.sheet)

    @cached_property
    def batch_catalog(self) -> DataFrame:
        return self.batches.select(*B.BATCH_KEY, "batch", "sensors", "so2_sensors", "nh3_sensors")

    @cached_property
    def batch_performance(self) -> DataFrame:
        return self.batches.select(*B.BATCH_KEY, "sensors", "passing", "perf_rate", "perf_pass")

    @cached_property
    def batch_uniformity(self) -> DataFrame:
        return self.batches.select(*B.BATCH_KEY, "sensors", "uniform", "unif_rate", "unif_pass")

    @cached_property
    def batch_release(self) -> DataFrame:
        return self.batches.select(
            *B.BATCH_KEY, "perf_rate", "unif_rate", "perf_pass", "unif_pass", "disposition"
        )

    @cached_property
    def batch_disposition(self) -> DataFrame:
        return self.batches.select(*B.BATCH_KEY, "disposition", "failed_on")

    @cached_property
    def batch_centre_means(self) -> DataFrame:
        catalog = self.screen.where(F.col("member") & ~F.col("quarantined")).select(*B.BATCH_KEY)
        return B.batch_centre_means(catalog, self.readings_all_files, self.sheet)

    @cached_property
    def well_results(self) -> DataFrame:
        """One row per well of a judged sensor with its own, its sensor's and its batch's verdict.

        ``well_pass`` is null for a well without gating readings."""
        gate = F.when(F.col("gating"), F.coalesce("passes", F.lit(False)))
        wells = self.judged(self.readings_all_files.groupBy(*R.WELL_KEY).agg(F.bool_and(gate).alias("well_pass")))
        sensors = self.sensors_all_files.select(*R.SENSOR_KEY, "sensor_num", "sensor_pass", "uniform").join(
            self.batches.select(*B.BATCH_KEY, "disposition"), B.BATCH_KEY, "left"
        )
        return wells.join(sensors, R.SENSOR_KEY).select(*R.WELL_KEY, "sensor_num", "well_pass", "sensor_pass", "uniform", "disposition")

    # export
    @cached_property
    def wide_results(self) -> DataFrame:
        """The per-well results table in its exported column layout."""
        return self.export_rows.selectExpr(*self.export_columns)

    @cached_property
    def export_columns(self) -> list[str]:
        """The exported columns, as SQL expressions over ``export_rows``."""
        return W.export_columns(self.sheet)

    @cached_property
    def export_rows(self) -> DataFrame:
        """What the exported table shows of each well, and ``first_row``, which puts a sensor's wells in the order of
        their file."""
        channels = S.channel_results(self.readings_all_files, self.sheet)
        return W.well_rows(self.judged(self.readings_all_files), channels, self.sensors, self.batches, self.batch_centre_means)

    # other views of the same measurements
    @cached_property
    def superseded_readings(self) -> DataFrame:
        return R.superseded_readings(self.measurements, self.quarantined)

    @cached_property
    def sentinel_report(self) -> DataFrame:
        return Q.sentinel_report(self.measurements)

    @cached_property
    def channel_names(self) -> DataFrame:
        return R.channel_names(self.measurements, self.sheet)
