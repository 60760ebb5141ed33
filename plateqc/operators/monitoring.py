"""Operational views over the processor's judgements and the raw measurement files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plateqc.functions.expressions import system_name

SECONDS_PER_DAY = 86400.0


def file_facts(measurements: DataFrame) -> DataFrame:
    """Per measurement file: earliest arrival, run date of its first row, earliest parseable run day.

    Rows are first reduced to one per run date, with numbers only, which needs no sorting."""
    day = F.when(F.col("run_date").rlike(r"^[0-9]{8}$"), F.try_to_date(F.col("run_date"), "yyyyMMdd"))
    dates = measurements.groupBy("source_file", "run_date").agg(F.min("arrived_at").alias("arrival"), F.min("row_ord").alias("row_ord"))
    return dates.groupBy("source_file").agg(
        F.min("arrival").alias("arrival"),
        F.min(F.struct("row_ord", "run_date"))["run_date"].alias("first_run_date"),
        F.min(day).alias("run_day"),
    )


def late_files(measurements: DataFrame, days: float = 7.0) -> DataFrame:
    """Files that landed more than ``days`` days after their run day (00:00 UTC)."""
    facts = file_facts(measurements).where(F.col("run_day").isNotNull())
    delay = (F.unix_micros(F.col("arrival")) - F.unix_date(F.col("run_day")).cast("long") * 86400_000_000) / (
        SECONDS_PER_DAY * 1e6
    )
    return facts.select("source_file", "run_day", "arrival", delay.alias("delay_days")).where(
        F.col("delay_days") > F.lit(float(days))
    )


def batch_first_run_dates(measurements: DataFrame, analysed: F.Column) -> DataFrame:
    """Run date of each batch's lowest-row_ord analysed row, per file."""
    return (
        measurements.where(analysed)
        .groupBy("source_file", "batch_id")
        .agg(F.min(F.struct("row_ord", "run_date"))["run_date"].alias("run_date"))
    )


def system_pass_rates(dispositions: DataFrame, first_run_dates: DataFrame) -> DataFrame:
    """Batch judgements and pass share per imaging system and month."""
    joined = dispositions.join(first_run_dates, ["source_file", "batch_id"])
    return (
        joined.select(
            system_name(F.col("batch_id")).alias("system"),
            F.substring("run_date", 1, 6).alias("month"),
            "disposition",
        )
        .groupBy("system", "month")
        .agg(F.count("*").alias("batches"), F.count_if(F.col("disposition") == "PASS").alias("passed"))
        .withColumn("pass_share", F.col("passed") / F.col("batches"))
    )


def channel_failure_pareto(clean_readings: DataFrame) -> DataFrame:
    """Gating channels ranked per analyte by how many of their readings fail."""
    counts = (
        clean_readings.where("gating")
        .groupBy("sensor_analyte", "channel")
        .agg(F.count("*").alias("readings"), F.count_if(~F.coalesce("passes", F.lit(False))).alias("failed"))
    )
    rank = F.rank().over(Window.partitionBy("sensor_analyte").orderBy(F.col("failed").desc()))
    return counts.select(
        "sensor_analyte",
        "channel",
        "readings",
        "failed",
        (F.col("failed") / F.col("readings")).alias("fail_share"),
        rank.cast("long").alias("rank"),
    )


def batch_retest_history(dispositions: DataFrame, facts: DataFrame) -> DataFrame:
    """Batch ids judged in more than one file, with their verdicts in arrival order."""
    per_file = dispositions.join(facts.select("source_file", "arrival"), "source_file")
    entries = F.struct("arrival", "source_file", "disposition")
    grouped = per_file.groupBy("batch_id").agg(
        F.count("*").alias("files"),
        F.array_sort(F.collect_list(entries)).alias("history"),
        F.max(F.col("disposition") == "PASS").alias("ever_passed"),
    ).where(F.col("files") >= 2)
    last = F.element_at("history", -1)
    return grouped.select(
        "batch_id",
        "files",
        F.transform("history", lambda e: e["disposition"]).alias("dispositions"),
        last["source_file"].alias("latest_file"),
        last["disposition"].alias("latest_disposition"),
        "ever_passed",
    )


def batch_retest_drift(centre_means: DataFrame, facts: DataFrame) -> DataFrame:
    """Centre means of each retested batch from file to file, with the change since the last and the first test.

    Tests are ordered by run date, then file, whatever the order of arrival. Each series holds one row per file."""
    rows = centre_means.where(F.col("centre_mean").isNotNull()).join(
        facts.select("source_file", F.col("first_run_date").alias("run_date")), "source_file"
    )
    series = Window.partitionBy("batch_id", "channel").orderBy(F.col("run_date").asc_nulls_first(), "source_file")
    mean = F.col("centre_mean")
    numbered = rows.select(
        "batch_id", "channel", "source_file", "run_date", F.row_number().over(series).cast("long").alias("test_no"),
        "centre_mean", (mean - F.lag(mean).over(series)).alias("change"),
        (mean - F.first(mean).over(series)).alias("from_first"), F.lead(mean).over(series).alias("next"),
    )
    return numbered.where((F.col("test_no") > 1) | F.col("next").isNotNull()).drop("next")


def spec_revision_impact(
    old_release: DataFrame, new_release: DataFrame, old_sensors: DataFrame, new_sensors: DataFrame
) -> DataFrame:
    """Batch rates and verdicts under the current and a revised spec sheet, with the sensors that change sides.

    The releases have one row per batch, the sensors their PASS or FAIL verdict under each sheet."""
    batch = ["source_file", "batch_id"]
    sensor = [*batch, "run_name", "frame"]
    values = ["perf_rate", "unif_rate", "disposition"]

    def named(release: DataFrame, prefix: str) -> DataFrame:
        return release.select(*batch, *[F.col(v).alias(f"{prefix}_{v}") for v in values])

    both = old_sensors.select(*sensor, F.col("verdict").alias("old")).join(
        new_sensors.select(*sensor, F.col("verdict").alias("new")), sensor
    )
    moved = both.groupBy(*batch).agg(
        F.count_if((F.col("old") == "PASS") & (F.col("new") == "FAIL")).alias("lost"),
        F.count_if((F.col("old") == "FAIL") & (F.col("new") == "PASS")).alias("gained"),
    )
    return named(old_release, "old").join(named(new_release, "new"), batch, "left").join(moved, batch, "left").select(
        *batch, *[f"{side}_{v}" for v in values for side in ("old", "new")],
        F.coalesce("lost", F.lit(0)).cast("long").alias("sensors_lost"),
        F.coalesce("gained", F.lit(0)).cast("long").alias("sensors_gained"),
    )


def daily_qc_summary(
    facts: DataFrame, quarantined: DataFrame, sensors: DataFrame, dispositions: DataFrame
) -> DataFrame:
    """Files, quarantined files, sensors, batches and passing batches per run date."""
    files = facts.select("source_file", F.col("first_run_date").alias("run_date")).join(
        quarantined.withColumn("q", F.lit(True)), "source_file", "left"
    )
    sensor_counts = sensors.groupBy("source_file").agg(F.count("*").alias("sensors"))
    batch_counts = dispositions.groupBy("source_file").agg(
        F.count("*").alias("batches"), F.count_if(F.col("disposition") == "PASS").alias("passed_batches")
    )
    per_file = files.join(sensor_counts, "source_file", "left").join(batch_counts, "source_file", "left")
    return per_file.groupBy("run_date").agg(
        F.count("*").alias("files"),
        F.count_if(F.col("q").isNotNull()).alias("quarantined"),
        F.coalesce(F.sum("sensors"), F.lit(0)).cast("long").alias("sensors"),
        F.coalesce(F.sum("batches"), F.lit(0)).cast("long").alias("batches"),
        F.coalesce(F.sum("passed_batches"), F.lit(0)).cast("long").alias("passed_batches"),
    )


def most_retested_batch(measurements: DataFrame) -> DataFrame:
    """One-row table with the batch id seen in the most measurement files (ties: smallest id)."""
    per_batch = (
        measurements.where(F.col("batch_id").isNotNull())
        .groupBy("batch_id", "source_file")
        .agg(F.count("*").alias("rows"))
        .groupBy("batch_id")
        .agg(F.count("*").alias("files"), F.sum("rows").alias("rows"))
    )
    return per_batch.orderBy(F.col("files").desc(), F.col("rows").desc(), F.col("batch_id")).limit(1).select("batch_id")


def hot_batch_profile(release: DataFrame, catalog: DataFrame, facts: DataFrame, batch: DataFrame) -> DataFrame:
    """Every judgement of one batch id across all files, with sensors and arrival."""
    chosen = release.join(batch, "batch_id", "left_semi")
    return (
        chosen.join(catalog.select("source_file", "batch_id", "sensors"), ["source_file", "batch_id"])
        .join(facts.select("source_file", "arrival"), "source_file")
        .select("source_file", "sensors", "perf_rate", "unif_rate", "disposition", "arrival")
    )


def approx_channel_quantiles(clean_readings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 5th, 50th and 95th percentiles of percent change per analyte and channel.

    ``percentile_approx`` keeps a mergeable sketch per group, so the shuffle
    carries sketches, not readings; the rank error is at most ``1 / accuracy``.
    """
    q = F.percentile_approx("value", [0.05, 0.5, 0.95], accuracy)
    return (
        clean_readings.where(F.col("value").isNotNull())
        .groupBy("sensor_analyte", "channel")
        .agg(F.count("*").alias("n"), q.alias("q"))
        .select("sensor_analyte", "channel", "n", F.col("q")[0].alias("p05"), F.col("q")[1].alias("p50"),
                F.col("q")[2].alias("p95"))
    )


def approx_distinct_sensors(measurements: DataFrame, landed_files: DataFrame, lg_k: int = 12) -> DataFrame:
    """Approximate distinct sensors and batches per area and month, from mergeable HLL sketches.

    Sketches are built per file and month first, so the join with the file
    inventory and the final union see one row per file instead of every reading.
    """
    sensor_key = F.when(
        F.col("run_name").isNotNull() & F.col("frame").isNotNull(),
        F.concat_ws("\u0001", "source_file", "run_name", "frame"),
    )
    per_file = measurements.select(
        "source_file", F.substring("run_date", 1, 6).alias("month"), sensor_key.alias("sensor"), "batch_id"
    ).groupBy("source_file", "month").agg(
        F.hll_sketch_agg("sensor", lg_k).alias("sensors"), F.hll_sketch_agg("batch_id", lg_k).alias("batches")
    )
    areas = landed_files.select(F.col("path").alias("source_file"), "area").distinct()
    joined = per_file.join(areas, "source_file")
    return joined.groupBy("area", "month").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sensors")).alias("sensors"),
        F.hll_sketch_estimate(F.hll_union_agg("batches")).alias("batches"),
    )
