"""Views that help to set limits and test sizes: how close each batch is to another verdict, how many sensors must be
tested, and how likely a batch passes on each instrument family."""

from __future__ import annotations

from collections.abc import Iterator
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plateqc.functions.expressions import percent_rate, strictly
from plateqc.operators.readings import SENSOR_KEY, WELL_KEY
from plateqc.operators.specs import Rollup, SpecSheet
from plateqc.operators.variance import LEGACY, PILLARS, SENSORS_PER_BATCH, WELLS_PER_SENSOR

REGULAR_SPOT = "well_spot"
BATCH_KEY = ["source_file", "batch_id"]
ALWAYS, NEVER = float("inf"), float("-inf")


# How far a limit is from turning a verdict


def _needed(total: Column, limit: Rollup) -> Column:
    """The least number of passes out of ``total`` whose rounded share passes the limit; null if none does."""
    return F.get(F.filter(F.sequence(F.lit(0).cast("long"), total), lambda k: strictly(percent_rate(k, total), limit.op, limit.limit)), F.lit(0))


def _turning(values: Column, needed: Column) -> Column:
    """The limit from which on fewer than ``needed`` of the values lie above it. ``values`` fall from first to last."""
    return F.when(needed <= 0, ALWAYS).otherwise(F.coalesce(F.get(values, (needed - 1).cast("int")), F.lit(NEVER)))


def spec_limit_margins(readings: DataFrame, sensors: DataFrame, release: DataFrame, sheet: SpecSheet) -> DataFrame:
    """Per batch and gating channel: the limit at which the batch's performance verdict turns, and how far away it is.

    Only this channel's limit changes. A stricter limit fails more wells, so each sensor has one limit from which on it
    fails, and so has the batch. ``margin`` is positive if that limit is stricter than the sheet's; both are null where
    no limit changes the verdict. Values of channels with an upper limit are negated on the way, so that passing always
    means lying above. ``readings`` are the judged readings, ``sensors`` have analyte and sensor_pass."""
    performance, batch = sheet.rollup("Sensor Performance"), sheet.rollup("Batch Performance")
    if performance.op != ">" or batch.op != ">":
        raise ValueError("performance limits must be lower limits")
    channels = F.array(*[
        F.struct(F.lit(c.channel).alias("channel"), F.lit(c.analyte).alias("of"), F.lit(1.0 if c.op == ">" else -1.0).alias("sign"), F.lit(c.limit).alias("limit"))
        for c in sheet.gating_channels
    ])
    gate = F.when(F.col("gating"), F.struct("channel", F.struct("value", "passes")))
    wells = readings.where("gating").groupBy(*WELL_KEY).agg(
        F.first("spot_type").alias("spot_type"), F.first("sensor_analyte").alias("analyte"),
        F.count_if(~F.coalesce("passes", F.lit(False))).alias("fails"), F.map_from_entries(F.collect_list(gate)).alias("found"),
    ).select("*", F.inline(channels)).where("of = analyte")
    own = F.try_element_at("found", F.col("channel"))
    others_pass = F.col("fails") == F.when(own.isNotNull() & ~F.coalesce(own["passes"], F.lit(False)), 1).otherwise(0)
    parts = []
    for name, here in (("regular", F.col("spot_type") == REGULAR_SPOT), ("leak", F.col("spot_type") != REGULAR_SPOT)):
        parts += [
            F.count_if(here).alias(f"{name}_wells"), F.count_if(here & others_pass & own.isNull()).alias(f"{name}_fixed"),
            F.sort_array(F.collect_list(F.when(here & others_pass, own["value"] * F.col("sign"))), asc=False).alias(f"{name}_values"),
        ]

    def turning(name: str) -> Column:
        return _turning(F.col(f"{name}_values"), _needed(F.col(f"{name}_wells"), performance) - F.col(f"{name}_fixed"))

    leak = F.when(F.col("leak_wells") == 0, ALWAYS).otherwise(turning("leak"))
    judged = wells.groupBy(*SENSOR_KEY, "channel").agg(*parts).select(*SENSOR_KEY, "channel", F.least(turning("regular"), leak).alias("turn"))

    fixed = F.when(F.col("sensor_pass"), ALWAYS).otherwise(NEVER)
    turns = sensors.select(*SENSOR_KEY, "analyte", "sensor_pass", F.inline(channels)).join(judged, [*SENSOR_KEY, "channel"], "left")
    turn = F.when(F.col("analyte") == F.col("of"), F.coalesce("turn", F.lit(NEVER))).otherwise(fixed)
    batches = turns.groupBy(*BATCH_KEY, "channel", "sign", "limit").agg(
        F.count("*").alias("sensors"), F.sort_array(F.collect_list(turn), asc=False).alias("turns"), F.bool_or(F.col("analyte") == F.col("of")).alias("tested"),
    ).where("tested")
    at = _turning(F.col("turns"), _needed(F.col("sensors"), batch))
    found = batches.withColumn("turn", F.when(F.abs(at) < ALWAYS, at))
    return found.join(release.select(*BATCH_KEY, "perf_pass"), BATCH_KEY).select(
        *BATCH_KEY, "channel", "limit", "perf_pass", (F.col("turn") * F.col("sign")).alias("turning_limit"),
        (F.col("turn") - F.col("limit") * F.col("sign")).alias("margin"),
    )


# How many sensors must be tested


def _passing_shares(total: int, limit: Rollup) -> np.ndarray:
    """For 0 to ``total`` passes out of ``total``, whether the rounded share passes the limit."""
    rate = np.rint(100.0 * np.arange(total + 1) / total * 10000.0) / 10000.0
    return rate > limit.limit if limit.op == ">" else rate < limit.limit


def pass_probability(both: int, perform: int, uniform: int, neither: int, chosen: int, performance: Rollup, uniformity: Rollup) -> float:
    """The chance that a random choice of a batch's sensors passes. The batch has so many sensors that pass both checks,
    only performance, only uniformity, and none."""
    logs = np.concatenate(([0.0], np.cumsum(np.log(np.arange(1, both + perform + uniform + neither + 1)))))
    ways = lambda n, k: logs[n] - logs[k] - logs[n - k]
    j, u = np.ogrid[: perform + 1, : uniform + 1]
    performs, uniforms = _passing_shares(chosen, performance), _passing_shares(chosen, uniformity)
    total = 0.0
    for i in range(min(both, chosen) + 1):
        rest = chosen - i - j - u
        fits = (rest >= 0) & (rest <= neither)
        fits &= performs[np.minimum(i + j, chosen)] & uniforms[np.minimum(i + u, chosen)]
        left = np.where(fits, rest, 0)
        total += np.exp(np.where(fits, ways(both, i) + ways(perform, j) + ways(uniform, u) + ways(neither, left) - ways(len(logs) - 1, chosen), -np.inf)).sum()
    return min(total, 1.0)


def smaller_test_risk(sensors: DataFrame, release: DataFrame, sheet: SpecSheet) -> DataFrame:
    """For each number k of tested sensors: how often k sensors of a batch give another verdict than all of them.

    Batches with the same numbers of passing sensors are counted first, so the exact chances are worked out once for
    each such make-up, however many batches there are."""
    performance, uniformity = sheet.rollup("Batch Performance"), sheet.rollup("Batch Uniformity")
    good, even = F.col("sensor_pass"), F.col("uniform")
    makeup = ["both", "perform", "even", "neither", "disposition"]
    counts = sensors.groupBy(*BATCH_KEY).agg(
        F.count_if(good & even).alias("both"), F.count_if(good & ~even).alias("perform"),
        F.count_if(~good & even).alias("even"), F.count_if(~good & ~even).alias("neither"),
    ).join(release.select(*BATCH_KEY, "disposition"), BATCH_KEY).groupBy(*makeup).count()

    def chances(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            rows = [
                (k, row.disposition, row.count_, row.count_ * pass_probability(row.both, row.perform, row.even, row.neither, k, performance, uniformity))
                for row in part.itertuples() for k in range(1, row.both + row.perform + row.even + row.neither + 1)
            ]
            yield pd.DataFrame(rows, columns=["k", "disposition", "batches", "passing"])

    found = counts.withColumnRenamed("count", "count_").repartition(*makeup).mapInPandas(chances, "k long, disposition string, batches long, passing double")
    of = lambda verdict, value: F.sum(F.when(F.col("disposition") == verdict, value))
    return found.groupBy("k").agg(
        F.sum("batches").alias("batches"),
        (of("FAIL", F.col("passing")) / of("FAIL", F.col("batches"))).alias("false_pass"),
        (of("PASS", F.col("batches") - F.col("passing")) / of("PASS", F.col("batches"))).alias("false_fail"),
    )


# How likely a batch passes

# Points of a normal distribution that are equally likely, and steps of the tables between which chances are interpolated.
_POINTS = np.array([NormalDist().inv_cdf((i + 0.5) / 500) for i in range(500)])
_STEPS = np.linspace(-8, 8, 8001)
_NORMAL = np.array([NormalDist().cdf(x) for x in _STEPS])


def _share_passes(total: int, limit: Rollup, chance: np.ndarray) -> np.ndarray:
    """The chance that the share of passes among ``total`` passes the limit, if each passes with ``chance``."""
    out, ways = np.zeros_like(chance), 1.0
    for k, fits in enumerate(_passing_shares(total, limit)):
        out += fits * ways * chance**k * (1 - chance) ** (total - k)
        ways *= (total - k) / (k + 1)
    return out


def batch_pass_chance(means: np.ndarray, op: str, limit: float, between_sensors: float, within_sensor: float, wells: int, sheet: SpecSheet) -> np.ndarray:
    """The chance that a batch of each true mean passes: sensors scatter around it, and wells around their sensor."""
    above = (means[:, None] + between_sensors * _POINTS - limit) * (1 if op == ">" else -1)
    well = np.interp(above / within_sensor, _STEPS, _NORMAL) if within_sensor > 0 else (above > 0).astype(float)
    steps = np.linspace(0, 1, 20001)
    sensor = np.interp(well, steps, _share_passes(wells, sheet.rollup("Sensor Performance"), steps)).mean(axis=1)
    return _share_passes(SENSORS_PER_BATCH, sheet.rollup("Batch Performance"), sensor)


def release_risk(summary: DataFrame, sheet: SpecSheet) -> DataFrame:
    """Per gating channel, the chance that a batch passes on each instrument family and on both.

    ``summary`` is the variance study's. A batch's true means on the two families are normal and correlated; everything
    else scatters independently. Chances are averages over equally likely points, within 0.01 of the exact ones, and null
    where the study has no value that they need."""
    limits = {c.channel: (c.op, c.limit) for c in sheet.channels}

    def chances(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for row in part.to_dict("records"):
                tables, known = {}, row["ink_channel"] in limits
                for name, family in (("L", LEGACY), ("P", PILLARS)):
                    mean, spread, lot, sensor = (row[c] for c in (f"mu_{name}", f"sigma_{name}_prod_true", f"sigma_lot_true_{name}", f"sigma_sensor_{name}"))
                    if known and not pd.isna([mean, spread, lot, sensor]).any():
                        grid = np.linspace(-6, 6, 1201)
                        chance = batch_pass_chance(mean + spread * grid, *limits[row["ink_channel"]], lot, sensor, WELLS_PER_SENSOR[family], sheet)
                        tables[name] = lambda z, grid=grid, chance=chance: np.interp(z, grid, chance)
                alone = [float(tables[n](_POINTS).mean()) if n in tables else None for n in "LP"]
                both, rho = None, row["rho_LP"]
                if len(tables) == 2 and not pd.isna(rho):
                    other = rho * _POINTS[:, None] + np.sqrt(max(0.0, 1 - rho**2)) * _POINTS
                    both = float((tables["L"](_POINTS)[:, None] * tables["P"](other)).mean())
                rows.append((row["ink_channel"], *alone, both))
            yield pd.DataFrame(rows, columns=["ink_channel", "legacy_pass", "pillars_pass", "both_pass"])

    return summary.drop("generated_at_utc").mapInPandas(chances, "ink_channel string, legacy_pass double, pillars_pass double, both_pass double")
