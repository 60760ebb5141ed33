"""The spec sheet: per-channel limits and the four roll-up limits.

The sheet is a small dimension. Spark reduces it to one row per channel, which is
validated on the driver and then handed to the judging operators as a DataFrame
and as literal roll-up limits.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plateqc.functions.expressions import percent_value

# Sheets of up to this many channels are broadcast; larger ones are joined as Spark sees fit.
BROADCAST_CHANNELS = 10_000

GATING_TYPE = "pass/fail"
INFORMATIONAL_TYPE = "reference"
COMPARATORS = ("<", ">")

# Roll-up levels, as printed, and the column prefix each uses in the sheet.
ROLLUP_LEVELS = (
    ("Sensor Performance", "sensor_performance"),
    ("Batch Performance", "batch_performance"),
    ("Sensor Uniformity CV", "sensor_uniformity_cv"),
    ("Batch Uniformity", "batch_uniformity"),
)


class SpecSheetError(ValueError):
    """The spec sheet cannot be used to judge readings."""


@dataclass(frozen=True)
class ChannelSpec:
    channel: str
    analyte: str | None
    gating: bool
    op: str
    limit: float
    limit_text: str
    cv_eligible: bool


@dataclass(frozen=True)
class Rollup:
    level: str
    op: str
    limit: float
    text: str


@dataclass(frozen=True)
class SpecSheet:
    channels: tuple[ChannelSpec, ...]
    rollups: dict[str, Rollup] = field(default_factory=dict)

    @property
    def analytes(self) -> tuple[str, ...]:
        return tuple(sorted({c.analyte for c in self.channels if c.analyte is not None}))

    @property
    def channel_names(self) -> tuple[str, ...]:
        return tuple(c.channel for c in self.channels)

    @property
    def gating_channels(self) -> tuple[ChannelSpec, ...]:
        return tuple(c for c in self.channels if c.gating)

    def rollup(self, level: str) -> Rollup:
        return self.rollups[level]


_SPEC_SCHEMA = T.StructType(
    [
        T.StructField("channel", T.StringType(), False),
        T.StructField("analyte", T.StringType(), True),
        T.StructField("gating", T.BooleanType(), False),
        T.StructField("op", T.StringType(), False),
        T.StructField("limit", T.DoubleType(), False),
        T.StructField("limit_text", T.StringType(), False),
        T.StructField("cv_eligible", T.BooleanType(), False),
    ]
)


def _parse_percent(text: str | None) -> float | None:
    if text is None:
        return None
    number = re.fullmatch(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+))\s*%?\s*", text)
    return float(number[1]) if number else None


def load_spec_sheet(channel_specs: DataFrame) -> SpecSheet:
    """Validate a spec sheet table and return it typed.

    Rejects the sheet (``SpecSheetError``) when a channel repeats, a
    comparator is not '<' or '>', a percent does not parse, a result type is
    unknown, or the four roll-up limits differ between rows.
    """
    cols = ["spot_id_and_channel", "analyte", "well_performance_result_type",
            "well_performance_logical_operator", "well_performance_specification_value"]
    for _, prefix in ROLLUP_LEVELS:
        cols += [f"{prefix}_logical_operator", f"{prefix}_specification_value"]
    per_channel = channel_specs.groupBy("spot_id_and_channel").agg(
        F.count("*").alias("copies"), F.first(F.struct(*cols)).alias("row")
    ).orderBy("spot_id_and_channel").collect()
    if not per_channel:
        raise SpecSheetError("spec sheet is empty")

    channels = []
    rollup_sets: dict[str, set[tuple[str, str]]] = {level: set() for level, _ in ROLLUP_LEVELS}
    for copies, r in ((c["copies"], c["row"]) for c in per_channel):
        name = r["spot_id_and_channel"]
        if name is None:
            raise SpecSheetError("spec row without a channel")
        if copies > 1:
            raise SpecSheetError(f"channel {name!r} repeats")
        rtype = r["well_performance_result_type"]
        if rtype not in (GATING_TYPE, INFORMATIONAL_TYPE):
            raise SpecSheetError(f"channel {name!r}: unknown result type {rtype!r}")
        op = r["well_performance_logical_operator"]
        if op not in COMPARATORS:
            raise SpecSheetError(f"channel {name!r}: unknown comparator {op!r}")
        text = r["well_performance_specification_value"]
        limit = _parse_percent(text)
        if limit is None:
            raise SpecSheetError(f"channel {name!r}: limit {text!r} does not parse")
        channels.append(
            ChannelSpec(
                channel=name,
                analyte=r["analyte"],
                gating=rtype == GATING_TYPE,
                op=op,
                limit=limit,
                limit_text=text,
                cv_eligible=" LD " not in name,
            )
        )
        for level, prefix in ROLLUP_LEVELS:
            rollup_sets[level].add((r[f"{prefix}_logical_operator"], r[f"{prefix}_specification_value"]))

    rollups = {}
    for level, _ in ROLLUP_LEVELS:
        values = rollup_sets[level]
        if len(values) != 1:
            raise SpecSheetError(f"roll-up limit {level!r} differs between rows")
        (op, text), = values
        if op not in COMPARATORS:
            raise SpecSheetError(f"roll-up limit {level!r}: unknown comparator {op!r}")
        limit = _parse_percent(text)
        if limit is None:
            raise SpecSheetError(f"roll-up limit {level!r}: {text!r} does not parse")
        rollups[level] = Rollup(level=level, op=op, limit=limit, text=text)
    return SpecSheet(channels=tuple(channels), rollups=rollups)


def spec_frame(spark: SparkSession, sheet: SpecSheet) -> DataFrame:
    """Validated per-channel specs as a DataFrame, marked for broadcast if it is small."""
    data = [
        (c.channel, c.analyte, c.gating, c.op, c.limit, c.limit_text, c.cv_eligible)
        for c in sheet.channels
    ]
    frame = spark.createDataFrame(data, _SPEC_SCHEMA)
    return F.broadcast(frame) if len(data) <= BROADCAST_CHANNELS else frame


def parsed_specs(spark: SparkSession, channel_specs: DataFrame) -> DataFrame:
    """Typed per-channel limits; raises ``SpecSheetError`` for an inconsistent sheet."""
    return spec_frame(spark, load_spec_sheet(channel_specs))


def rollup_limits(spark: SparkSession, channel_specs: DataFrame) -> DataFrame:
    """The four roll-up limits as (level, op, limit)."""
    sheet = load_spec_sheet(channel_specs)
    data = [(r.level, r.op, r.limit) for r in (sheet.rollup(level) for level, _ in ROLLUP_LEVELS)]
    return spark.createDataFrame(data, "level string, op string, limit double")


def analyte_channels(channel_specs: DataFrame) -> DataFrame:
    """Each analyte's channels, its gating channels and its informational channels."""
    ch = F.col("spot_id_and_channel")
    rtype = F.col("well_performance_result_type")

    def sorted_set(c):
        return F.array_sort(F.collect_set(c))

    return (
        channel_specs.where(F.col("analyte").isNotNull())
        .groupBy("analyte")
        .agg(
            sorted_set(ch).alias("channels"),
            sorted_set(F.when(rtype == GATING_TYPE, ch)).alias("gating_channels"),
            sorted_set(F.when(rtype == INFORMATIONAL_TYPE, ch)).alias("informational_channels"),
        )
    )


def spec_labels(channel_specs: DataFrame) -> DataFrame:
    """Printed specification labels, built from the sheet's original text."""
    load_spec_sheet(channel_specs)
    return channel_specs.select(
        F.col("spot_id_and_channel").alias("channel"),
        F.concat_ws(" ", "well_performance_logical_operator", "well_performance_specification_value").alias("well_label"),
        F.concat(F.col("sensor_performance_specification_value"), F.lit(" of wells pass")).alias("sensor_label"),
        F.concat(F.col("batch_performance_specification_value"), F.lit(" of sensors")).alias("batch_label"),
        F.concat(F.col("sensor_uniformity_cv_specification_value"), F.lit(" (CV of Gci)")).alias("cv_label"),
    )


def typed_limit_column(text_col: str):
    """Percent text column of the sheet as a number (used by report views)."""
    return percent_value(F.col(text_col))
