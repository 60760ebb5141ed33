"""Variance study: within-sensor, lot and production variation per gating channel and instrument family.

Readings are reduced step by step (reading -> sensor -> batch -> family), and
every step is a grouped aggregate with map-side partial aggregation, so only
one small row per group crosses the network at each level.
"""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateqc.functions.expressions import CENTRE_LEAK_SPOTS, CENTRE_WELLS, true_batch

LEGACY = "Legacy"
PILLARS = "Pillars"
# Imaging systems of each instrument family, lower-cased.
FAMILY_SYSTEMS = ((LEGACY, ("stonehenge",)), (PILLARS, ("acropolis", "colosseum")))

# Gating channels of the study with the analyte whose readings they take, canonical spelling.
STUDY_CHANNELS = (
    ("51.9 G", "SO2"),
    ("51.9 R", "SO2"),
    ("51.9 LD G", "SO2"),
    ("51.9 LD R", "SO2"),
    ("33.39 G", "NH3"),
    ("33.39 R", "NH3"),
)

# Design sizes of the variance model: wells per sensor by family, sensors per batch.
WELLS_PER_SENSOR = {LEGACY: 4, PILLARS: 96}
SENSORS_PER_BATCH = 6
LEGACY_THRESHOLD = 10.0


def family(system_name: F.Column) -> F.Column:
    s = F.lower(system_name)
    expr = F.lit("dropped")
    for name, systems in reversed(FAMILY_SYSTEMS):
        expr = F.when(s.isin(*systems), F.lit(name)).otherwise(expr)
    return expr


def harmonize_columns(readings: DataFrame, names: dict[str, str]) -> DataFrame:
    """Readings of any table as study readings: ``names`` gives the study's name of the caller's columns, in any case.

    All column names become lower case. A column that already has a study name given to another one is dropped."""
    lowered = readings.toDF(*[c.lower() for c in readings.columns])
    renamed = {old.lower(): new for old, new in names.items()}
    return lowered.drop(*(set(renamed.values()) - set(renamed))).withColumnsRenamed(renamed)


def study_family_counts(study_readings: DataFrame) -> DataFrame:
    return study_readings.groupBy(family(F.col("system_name")).alias("family")).agg(F.count("*").alias("rows"))


def study_gating_readings(study_readings: DataFrame, *more: F.Column) -> DataFrame:
    """Readings entering the variance model: gating channels of their analyte, centre wells for Legacy.

    ``more`` are further columns to keep."""
    canonical = F.lit(None).cast("string")
    ch = F.lower(F.col("channel"))
    an = F.upper(F.col("analyte"))
    for name, analyte in reversed(STUDY_CHANNELS):
        canonical = F.when((ch == name.lower()) & (an == analyte), F.lit(name)).otherwise(canonical)
    fam = family(F.col("system_name"))
    well = F.upper(F.col("well_id"))
    centre = F.when(canonical.contains(" LD "), well.isin(*CENTRE_LEAK_SPOTS)).otherwise(well.isin(*CENTRE_WELLS))
    keep = canonical.isNotNull() & F.col("sensor_id").isNotNull() & (
        (fam == PILLARS) | ((fam == LEGACY) & centre)
    )
    return study_readings.where(keep).select(
        canonical.alias("channel"),
        fam.alias("family"),
        "batch_id",
        "sensor_id",
        "well_id",
        "pct_change",
        *more,
    )


def system_offsets(study_readings: DataFrame, reference: str = "stonehenge") -> DataFrame:
    """Per channel and imaging system, how much higher it reads than the reference system on the same true batches.

    Each system's mean of a true batch is explained as a level of the batch plus an offset of the system, with least
    squares. The levels drop out of the equations, so only sums per pair of systems remain, which Spark adds up over all
    batches; there are as few of them as there are systems. Systems that no chain of shared batches links to the
    reference have no offset."""
    gating = study_gating_readings(study_readings, F.lower("system_name").alias("system"))
    sensors = gating.groupBy("channel", "system", "batch_id", "sensor_id").agg(F.avg("pct_change").alias("mean")).where("mean is not null")
    means = sensors.groupBy("channel", "system", true_batch(F.col("batch_id")).alias("true_batch")).agg(F.avg("mean").alias("y"))
    batches = means.groupBy("channel", "true_batch").agg(F.collect_list(F.struct("system", "y")).alias("read"), F.avg("y").alias("level"))
    pairs = batches.select("channel", "level", F.size("read").alias("n"), "read", F.explode("read").alias("one")).select("*", F.explode("read").alias("other"))
    same = F.col("one.system") == F.col("other.system")
    sums = pairs.groupBy("channel", F.col("one.system").alias("one"), F.col("other.system").alias("other")).agg(
        F.sum(F.when(same, 1.0).otherwise(0.0) - 1.0 / F.col("n")).alias("weight"),
        F.sum(F.when(same, F.col("one.y") - F.col("level"))).alias("above"), F.count("*").alias("shared"),
    )

    def solve(part: pd.DataFrame) -> pd.DataFrame:
        weight = part.pivot(index="one", columns="other", values="weight").fillna(0.0)
        own = part[part["one"] == part["other"]].set_index("one")
        linked, found = set(), {reference} & set(weight.index)
        while found - linked:
            linked |= found
            found = {s for s in weight.index if (weight.loc[s, sorted(linked)] != 0).any()} | linked
        free = sorted(linked - {reference})
        offsets = dict(zip(free, np.linalg.solve(weight.loc[free, free], own.loc[free, "above"]), strict=True)) if free else {}
        offsets |= {reference: 0.0} if linked else {}
        rows = [(part["channel"].iloc[0], s, int(own.loc[s, "shared"]), offsets.get(s)) for s in weight.index]
        return pd.DataFrame(rows, columns=["channel", "system", "true_batches", "offset"])

    return sums.groupBy("channel").applyInPandas(solve, "channel string, system string, true_batches long, offset double")


def study_sensor_stats(gating: DataFrame) -> DataFrame:
    return gating.groupBy("channel", "family", "batch_id", "sensor_id").agg(
        F.count("pct_change").alias("n"),
        F.avg("pct_change").alias("mean"),
        F.stddev_samp("pct_change").alias("sd"),
    )


def within_sensor_sigma(sensor_stats: DataFrame) -> DataFrame:
    """Plain mean of the sensors' standard deviations (not a pooled SD)."""
    return sensor_stats.groupBy("channel", "family").agg(
        F.count("*").alias("sensors"), F.avg("sd").alias("sigma_sensor")
    )


def study_batch_stats(sensor_stats: DataFrame) -> DataFrame:
    complete = (F.count("mean") == F.count("*")) & (F.count("*") >= 2)
    return sensor_stats.groupBy("channel", "family", "batch_id").agg(
        F.count("*").alias("sensors"),
        F.avg("mean").alias("batch_mean"),
        F.when(complete, F.var_samp("mean")).alias("batch_var"),
        F.sum("sd").alias("sd_sum"),
        F.count("sd").alias("sd_count"),
    )


def production_stats(batch_stats: DataFrame) -> DataFrame:
    """Spread between and within batches; ``sigma_sensor`` is the plain mean of the sensors' standard deviations."""
    return batch_stats.groupBy("channel", "family").agg(
        F.count("*").alias("n_batches"),
        F.avg("batch_mean").alias("mu"),
        F.var_samp("batch_mean").alias("var_b"),
        F.avg("batch_var").alias("var_s"),
        F.try_divide(F.sum("sd_sum"), F.sum("sd_count")).alias("sigma_sensor"),
    )


def study_batch_outliers(batch_stats: DataFrame, production: DataFrame, far: float = 2.0) -> DataFrame:
    """How far each batch mean lies from its family's production mean, in units of the between-batch spread.

    ``outlier`` marks batches more than ``far`` spreads away, to pick lots for re-test. Without a
    spread (one batch, or equal means) the deviation is null and no batch is an outlier."""
    spread = F.sqrt("var_b")
    deviation = F.when(spread > 0, (F.col("batch_mean") - F.col("mu")) / spread)
    return batch_stats.join(production.select("channel", "family", "mu", "var_b"), ["channel", "family"]).select(
        "channel", "family", "batch_id", "batch_mean", "mu", spread.alias("spread"), deviation.alias("deviation"),
        F.coalesce(F.abs(deviation) > far, F.lit(False)).alias("outlier"),
    )


def _clamped_sqrt(x: F.Column) -> F.Column:
    return F.when(x.isNotNull(), F.sqrt(F.greatest(x, F.lit(0.0))))


def variance_components(production: DataFrame) -> DataFrame:
    """Split variation into within-sensor, lot and production parts under fixed design sizes."""
    n_w = F.when(F.col("family") == LEGACY, F.lit(float(WELLS_PER_SENSOR[LEGACY]))).when(
        F.col("family") == PILLARS, F.lit(float(WELLS_PER_SENSOR[PILLARS]))
    )
    n_s = F.lit(float(SENSORS_PER_BATCH))
    s2 = F.col("sigma_sensor") * F.col("sigma_sensor")
    sigma_lot = _clamped_sqrt(F.col("var_s") - s2 / n_w)
    with_lot = production.withColumn("sigma_lot", sigma_lot)
    sigma_prod = _clamped_sqrt(
        F.col("var_b") - F.col("sigma_lot") * F.col("sigma_lot") / n_s - s2 / (n_w * n_s)
    )
    return with_lot.select(
        "channel", "family", "n_batches", "mu", "sigma_sensor", "sigma_lot", sigma_prod.alias("sigma_prod"),
        "var_b",
    )


def family_pairs(batch_stats: DataFrame) -> DataFrame:
    """Legacy and Pillars batch means of the same true batch, per channel."""
    keyed = batch_stats.where(F.col("family").isin(LEGACY, PILLARS)).withColumn(
        "pair_key", true_batch(F.col("batch_id"))
    )
    per_key = keyed.groupBy("channel", "pair_key").agg(
        F.avg(F.when(F.col("family") == LEGACY, F.col("batch_mean"))).alias("legacy_mean"),
        F.avg(F.when(F.col("family") == PILLARS, F.col("batch_mean"))).alias("pillars_mean"),
    )
    return per_key.where(F.col("legacy_mean").isNotNull() & F.col("pillars_mean").isNotNull())


def study_channel_grid(spark) -> DataFrame:
    """The six study channels as a tiny dimension, so every channel gets a row even without data."""
    return spark.createDataFrame([(c,) for c, _ in STUDY_CHANNELS], "channel string")


def family_correlation(pairs: DataFrame, grid: DataFrame) -> DataFrame:
    """Pearson correlation of paired batch means; null below two pairs or without variance."""
    stats = pairs.groupBy("channel").agg(
        F.count("*").alias("n_pairs"),
        F.covar_samp("legacy_mean", "pillars_mean").alias("cov"),
        F.stddev_samp("legacy_mean").alias("sx"),
        F.stddev_samp("pillars_mean").alias("sy"),
    )
    out = grid.join(stats, "channel", "left")
    n = F.coalesce(F.col("n_pairs"), F.lit(0)).cast("long")
    rho = F.when((n >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0), F.try_divide(F.col("cov"), F.col("sx") * F.col("sy")))
    return out.select("channel", n.alias("n_pairs"), rho.alias("rho"))


class VarianceStudy:
    """All variance-study tables for one study readings table."""

    def __init__(self, study_readings: DataFrame):
        self.readings = study_readings

    @cached_property
    def gating(self) -> DataFrame:
        return study_gating_readings(self.readings)

    @cached_property
    def sensor_stats(self) -> DataFrame:
        return study_sensor_stats(self.gating)

    @cached_property
    def sigma(self) -> DataFrame:
        return within_sensor_sigma(self.sensor_stats)

    @cached_property
    def batch_stats(self) -> DataFrame:
        return study_batch_stats(self.sensor_stats)

    @cached_property
    def production(self) -> DataFrame:
        return production_stats(self.batch_stats)

    @cached_property
    def outliers(self) -> DataFrame:
        return study_batch_outliers(self.batch_stats, self.production)

    @cached_property
    def components(self) -> DataFrame:
        return variance_components(self.production)

    @cached_property
    def pairs(self) -> DataFrame:
        return family_pairs(self.batch_stats)

    @cached_property
    def grid(self) -> DataFrame:
        return study_channel_grid(self.readings.sparkSession)

    @cached_property
    def correlation(self) -> DataFrame:
        return family_correlation(self.pairs, self.grid)

    def summary(self, generated_at_utc: str) -> DataFrame:
        """Six rows, one per gating channel, with both families side by side and their agreement."""

        def side(fam: str, suffix: str) -> list[F.Column]:
            def of(value: F.Column, name: str) -> F.Column:
                return F.max(F.when(F.col("family") == fam, value)).alias(name)

            return [
                of(F.col("sigma_sensor"), f"sigma_sensor_{suffix}"),
                of(F.col("mu"), f"mu_{suffix}"),
                of(F.sqrt("var_b"), f"sd_obs_{suffix}_batchmeans"),
                of(F.col("sigma_lot"), f"sigma_lot_true_{suffix}"),
                of(F.col("sigma_prod"), f"sigma_{suffix}_prod_true"),
                of(F.col("n_batches"), f"n_{suffix}"),
            ]

        families = self.components.groupBy("channel").agg(*side(LEGACY, "L"), *side(PILLARS, "P"))
        out = self.correlation.join(families, "channel", "left")
        return out.select(
            F.col("channel").alias("ink_channel"),
            "sigma_sensor_L",
            "mu_L",
            "sd_obs_L_batchmeans",
            "sigma_lot_true_L",
            "sigma_L_prod_true",
            F.col("mu_L").alias("mu_L_prod"),
            F.lit(LEGACY_THRESHOLD).alias("legacy_threshold"),
            F.coalesce("n_L", F.lit(0)).cast("long").alias("n_batches_legacy"),
            "sigma_sensor_P",
            "mu_P",
            "sigma_lot_true_P",
            "sigma_P_prod_true",
            F.col("mu_P").alias("mu_P_prod"),
            F.coalesce("n_P", F.lit(0)).cast("long").alias("n_batches_pillars"),
            F.coalesce("n_pairs", F.lit(0)).cast("long").alias("n_batches_paired"),
            F.col("rho").alias("rho_LP"),
            F.lit(generated_at_utc).alias("generated_at_utc"),
        )
