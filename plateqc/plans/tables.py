"""Every query of the library over a folder of the workload's Parquet tables.

Each function takes a ``SparkSession`` and the folder that holds
``measurements.parquet``, ``channel_specs.parquet`` and the other tables, and
returns a lazy DataFrame over the whole tables.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateqc.operators import landing as L
from plateqc.operators import lots as LO
from plateqc.operators import monitoring as M
from plateqc.operators import planning as PL
from plateqc.operators import specs as SP
from plateqc.operators.quarantine import is_analysed_row
from plateqc.operators.variance import VarianceStudy, study_family_counts as _family_counts, system_offsets
from plateqc.functions.expressions import system_name, true_batch
from plateqc.plans.jobs import release_fresh_lots, study_fresh_results
from plateqc.plans.processor import PlateJudgement
from plateqc.sources.results_store import new_run_folder
from plateqc.sources.tables import read_table


# 2025-01-01 00:00 UTC in microseconds.
FIRST_ARRIVAL_OF_RUN = 1_735_689_600_000_000


def judgement(spark: SparkSession, tables_dir: str, materialize: bool = False) -> PlateJudgement:
    return PlateJudgement(
        spark,
        read_table(spark, tables_dir, "measurements"),
        read_table(spark, tables_dir, "channel_specs"),
        materialize,
    )


# spec sheet


def parsed_specs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.parsed_specs(spark, read_table(spark, tables_dir, "channel_specs"))


def rollup_limits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.rollup_limits(spark, read_table(spark, tables_dir, "channel_specs"))


def analyte_channels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.analyte_channels(read_table(spark, tables_dir, "channel_specs"))


def spec_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return SP.spec_labels(read_table(spark, tables_dir, "channel_specs"))


# processor


def file_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).file_quarantine


def sentinel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).sentinel_report


def channel_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).channel_names


def clean_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).clean_readings


def superseded_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).superseded_readings


def well_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).well_verdicts


def sensor_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).sensor_catalog


def sensor_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).sensor_performance


def sensor_uniformity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).sensor_uniformity


def sensor_channel_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).sensor_channel_means


def sensor_centre_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).sensor_centre_means


def annotated_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).annotated_readings


def sensor_verdict_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).sensor_verdict_summary


def batch_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).batch_catalog


def batch_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).batch_performance


def batch_uniformity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).batch_uniformity


def batch_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).batch_disposition


def batch_centre_means(spark: SparkSession, tables_dir: str) -> DataFrame:
    return judgement(spark, tables_dir).batch_centre_means


def batch_release_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The processor's verdict table: one row per batch of every judged file."""
    return judgement(spark, tables_dir).batch_release


def batch_system_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    ids = (
        read_table(spark, tables_dir, "measurements").select("batch_id")
        .union(read_table(spark, tables_dir, "study_readings").select("batch_id"))
        .where(F.col("batch_id").isNotNull())
        .distinct()
    )
    return ids.select("batch_id", true_batch(F.col("batch_id")).alias("true_batch"),
                      system_name(F.col("batch_id")).alias("system"))


def wide_results_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-well results table: one row per judged well, 218 named columns plus the source file."""
    return judgement(spark, tables_dir, materialize=True).wide_results


def unpivot_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide results turned back into long readings per channel."""
    from plateqc.operators.wide import unpivot_results as unpivot

    return unpivot(judgement(spark, tables_dir, materialize=True).wide_results)


def spec_revision_impact(
    spark: SparkSession, tables_dir: str, revised_specs: DataFrame | None = None
) -> DataFrame:
    """Which batch verdicts a revised spec sheet would change; by default informational channels gate too."""
    current = read_table(spark, tables_dir, "channel_specs")
    if revised_specs is None:
        kind = F.col("well_performance_result_type")
        revised_specs = current.withColumn(
            "well_performance_result_type", F.when(kind == SP.INFORMATIONAL_TYPE, SP.GATING_TYPE).otherwise(kind)
        )
    measurements = read_table(spark, tables_dir, "measurements")
    old, new = (PlateJudgement(spark, measurements, sheet) for sheet in (current, revised_specs))
    return M.spec_revision_impact(
        old.batch_release, new.batch_release, old.sensor_verdict_summary, new.sensor_verdict_summary
    )


def spec_limit_margins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far each channel's limit is from turning a batch's performance verdict."""
    j = judgement(spark, tables_dir)
    return PL.spec_limit_margins(j.readings_all_files, j.sensors, j.batch_release, j.sheet)


def smaller_test_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often fewer sensors per batch would have given another verdict."""
    j = judgement(spark, tables_dir)
    return PL.smaller_test_risk(j.sensor_verdict_summary, j.batch_release, j.sheet)


def results_lot_release(spark: SparkSession, tables_dir: str, output_dir: str | None = None) -> DataFrame:
    """The lot rule on freshly written per-well results; ``output_dir`` takes them, by default a new shared folder."""
    return release_fresh_lots(
        spark, read_table(spark, tables_dir, "measurements"), read_table(spark, tables_dir, "channel_specs"),
        output_dir or new_run_folder(spark),
    )


# operations


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.file_facts(read_table(spark, tables_dir, "measurements"))


def late_files(spark: SparkSession, tables_dir: str, days: float = 7.0) -> DataFrame:
    return M.late_files(read_table(spark, tables_dir, "measurements"), days)


def system_pass_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = judgement(spark, tables_dir)
    first = M.batch_first_run_dates(j.measurements, is_analysed_row())
    return M.system_pass_rates(j.batch_disposition, first)


def channel_failure_pareto(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.channel_failure_pareto(judgement(spark, tables_dir).clean_readings)


def batch_retest_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = judgement(spark, tables_dir)
    return M.batch_retest_history(j.batch_disposition, M.file_facts(j.measurements))


def batch_retest_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = judgement(spark, tables_dir)
    return M.batch_retest_drift(j.batch_centre_means, M.file_facts(j.measurements))


def daily_qc_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    j = judgement(spark, tables_dir)
    return M.daily_qc_summary(M.file_facts(j.measurements), j.quarantined, j.sensor_catalog, j.batch_disposition)


def hot_batch_profile(spark: SparkSession, tables_dir: str, batch_id: str | None = None) -> DataFrame:
    """Profile of one batch id across all files; by default the batch id seen in the most files."""
    j = judgement(spark, tables_dir)
    if batch_id is None:
        batch = M.most_retested_batch(j.measurements)
    else:
        batch = spark.createDataFrame([(batch_id,)], "batch_id string")
    return M.hot_batch_profile(j.batch_release, j.batch_catalog, M.file_facts(j.measurements), batch)


def approx_channel_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_channel_quantiles(judgement(spark, tables_dir).clean_readings)


def approx_distinct_sensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return M.approx_distinct_sensors(
        read_table(spark, tables_dir, "measurements"), read_table(spark, tables_dir, "landed_files")
    )


# landing tree


def measurement_file_discovery(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.measurement_file_discovery(read_table(spark, tables_dir, "landed_files"))


def archive_file_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.archive_file_tags(read_table(spark, tables_dir, "landed_files"))


def results_destination(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.results_destination(read_table(spark, tables_dir, "landed_files"))


def file_inventory_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.file_inventory_reconcile(
        read_table(spark, tables_dir, "landed_files"), read_table(spark, tables_dir, "measurements")
    )


def archive_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch verdicts of every archive measurement file that is not a summary, tagged by top folder."""
    tags = L.archive_file_tags(read_table(spark, tables_dir, "landed_files")).where(~F.col("skipped"))
    release = judgement(spark, tables_dir).batch_release
    return release.join(tags.select(F.col("path").alias("source_file"), "tag").distinct(), "source_file").select(
        "source_file", "batch_id", "tag", "perf_rate", "unif_rate", "disposition"
    )


def results_write_status(
    spark: SparkSession, tables_dir: str, existing: DataFrame | None = None, overwrite: bool = False
) -> DataFrame:
    """Whether each judged file's results would be created, overwritten or kept.

    ``existing`` lists the ``source_file`` values whose results already exist, by default those of files that arrived
    before 2025, as if an earlier run had written them.
    """
    j = judgement(spark, tables_dir)
    files = j.measurements.select("source_file").distinct().join(j.quarantined, "source_file", "left_anti")
    if existing is None:
        arrived = j.measurements.groupBy("source_file").agg(F.min("arrived_at").alias("arrived_at"))
        existing = arrived.where(F.unix_micros("arrived_at") < FIRST_ARRIVAL_OF_RUN)
    marked = files.join(existing.select("source_file").distinct().withColumn("exists", F.lit(True)), "source_file", "left")
    status = (
        F.when(F.col("exists").isNull(), F.lit("created"))
        .when(F.lit(overwrite), F.lit("overridden"))
        .otherwise(F.lit("exists_kept"))
    )
    return marked.select("source_file", status.alias("status"))


# lot release


def _lot_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "lot_results")


def lot_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.lot_catalog(_lot_results(spark, tables_dir))


def lot_sensor_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.catalog_release(_lot_results(spark, tables_dir))[1].sensor_rows


def lot_sensor_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.catalog_release(_lot_results(spark, tables_dir))[1].sensor_counts


def lot_channel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.catalog_release(_lot_results(spark, tables_dir))[1].channel_counts


def lot_channel_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.catalog_release(_lot_results(spark, tables_dir))[1].channel_verdicts


def lot_disposition(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.catalog_release(_lot_results(spark, tables_dir))[1].disposition


def lot_ink_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.catalog_release(_lot_results(spark, tables_dir))[1].ink_matrix


def ordered_sensor_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.catalog_release(_lot_results(spark, tables_dir))[1].ordered_sensor_values


def lot_channel_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    labels = SP.spec_labels(read_table(spark, tables_dir, "channel_specs"))
    return LO.catalog_release(_lot_results(spark, tables_dir))[1].channel_detail(labels)


def printed_sensor_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.printed_sensor_lines(lot_sensor_rows(spark, tables_dir))


def lot_batch_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.lot_batch_disagreement(_lot_results(spark, tables_dir))


def well_position_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.well_position_failures(_lot_results(spark, tables_dir))


def selected_lot_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.selected_lot_rows(read_table(spark, tables_dir, "report_requests"), _lot_results(spark, tables_dir))


def missing_test_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.missing_test_dates(read_table(spark, tables_dir, "report_requests"), _lot_results(spark, tables_dir))


def request_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    requests = read_table(spark, tables_dir, "report_requests")
    return LO.request_coverage(requests, LO.selected_lot_rows(requests, _lot_results(spark, tables_dir)))


def lot_release_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    return LO.lot_release_run(read_table(spark, tables_dir, "report_requests"), _lot_results(spark, tables_dir))


def lot_report(spark: SparkSession, tables_dir: str, generated_at: str | None = None) -> DataFrame:
    """One nested report record per requested lot, with ink matrix, channel counts, verdicts and detail."""
    from plateqc import __version__

    stamp = generated_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    labels = SP.spec_labels(read_table(spark, tables_dir, "channel_specs"))
    return LO.lot_report(
        read_table(spark, tables_dir, "report_requests"), _lot_results(spark, tables_dir), labels, __version__, stamp
    )


# variance study


def _study(spark: SparkSession, tables_dir: str) -> VarianceStudy:
    return VarianceStudy(read_table(spark, tables_dir, "study_readings"))


def study_family_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _family_counts(read_table(spark, tables_dir, "study_readings"))


def study_gating_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).gating


def study_sensor_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).sensor_stats


def within_sensor_sigma(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).sigma


def study_batch_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).batch_stats.drop("sd_sum", "sd_count")


def study_batch_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).outliers


def production_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).production.drop("sigma_sensor")


def variance_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).components.drop("var_b")


def family_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).pairs


def family_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _study(spark, tables_dir).correlation


def variance_summary_run(spark: SparkSession, tables_dir: str, generated_at_utc: str | None = None) -> DataFrame:
    stamp = generated_at_utc or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return _study(spark, tables_dir).summary(stamp)


def release_risk_simulation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely a batch passes on each instrument family and on both, by the variance study."""
    sheet = SP.load_spec_sheet(read_table(spark, tables_dir, "channel_specs"))
    return PL.release_risk(variance_summary_run(spark, tables_dir), sheet)


def imaging_system_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much higher each imaging system reads than the reference system on the same true batches."""
    return system_offsets(read_table(spark, tables_dir, "study_readings"))


def results_variance_run(
    spark: SparkSession, tables_dir: str, generated_at_utc: str | None = None, output_dir: str | None = None
) -> DataFrame:
    """The variance summary of the processor's own results, which go to ``output_dir``, by default a new shared folder."""
    stamp = generated_at_utc or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    return study_fresh_results(
        spark, read_table(spark, tables_dir, "measurements"), read_table(spark, tables_dir, "channel_specs"),
        output_dir or new_run_folder(spark), stamp,
    )
