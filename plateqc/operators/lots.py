"""Lot release from archived per-well results.

A lot is judged on the rows of one results file. ``LotRelease`` takes those
rows (``lot_rows``) with any lot key, so the same judgement serves the lot
catalog (key: area and lot, latest file) and operator requests (key: area, lot
and file, judged once however many requests name it). Well rows are first collapsed to one row per
sensor and channel, so every later shuffle carries per-sensor rows only.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plateqc.functions.expressions import iso_date_text, round4, sensor_label_prefix, trimmed_or_null

# The six gating channels a lot is released on, with the analyte whose sensors they judge.
LOT_CHANNELS = (
    ("51.9 G", "SO2"),
    ("51.9 R", "SO2"),
    ("51.9 LD G", "SO2"),
    ("51.9 LD R", "SO2"),
    ("33.39 G", "NH3"),
    ("33.39 R", "NH3"),
)
# Inks of the lot summary matrix, in report order.
LOT_INKS = ("51.9", "33.39", "51.9 LD")

LOT_KEY = ["area", "batch_id"]


def lot_channel_grid() -> F.Column:
    """The six lot channels as an array of (channel, analyte) structs, for ``inline``."""
    return F.array(*[F.struct(F.lit(c).alias("channel"), F.lit(a).alias("analyte")) for c, a in LOT_CHANNELS])


def is_ld_channel(channel: F.Column) -> F.Column:
    return channel.contains(" LD ")


def lot_catalog(lot_results: DataFrame) -> DataFrame:
    """Per (area, lot): number of results files, and the latest (test_date, results_file) that stands for it."""
    per_file = lot_results.groupBy("area", "batch_id", "results_file", "test_date").agg(F.count("*").alias("rows"))
    latest = F.max(F.struct("test_date", "results_file"))
    return per_file.groupBy(*LOT_KEY).agg(
        F.count_distinct("results_file").alias("files"), latest.alias("latest")
    ).select(
        *LOT_KEY,
        "files",
        F.col("latest.results_file").alias("chosen_file"),
        F.col("latest.test_date").alias("test_date"),
    )


def chosen_rows(lot_results: DataFrame, chosen: DataFrame) -> DataFrame:
    """Rows of the lot results that belong to each lot's chosen file.

    ``chosen`` has ``area``, ``batch_id`` and ``results_file``; it
    holds one row per lot, far fewer than the well rows it selects.
    """
    return lot_results.join(chosen.select(*LOT_FILE_KEY), LOT_FILE_KEY)


def _sensor_passes(channel: F.Column) -> F.Column:
    """Whether a sensor passes a lot channel: one performance verdict, PASS, and, but for leak detectors,
    one uniformity verdict, PASS. A missing or conflicting verdict fails."""
    check = F.try_element_at("checks", channel)

    def only_pass(verdicts: F.Column) -> F.Column:
        return F.coalesce((F.size(verdicts) == 1) & (verdicts[0] == "PASS"), F.lit(False))

    return only_pass(check["performance"]) & (is_ld_channel(channel) | only_pass(check["uniformity"]))


def _only_value(column: str) -> F.Column:
    """The value that all rows of a group with one agree on, else null."""
    return F.when(F.min(column) == F.max(column), F.max(column))


def alike_wells(lot_results: DataFrame, key: list[str]) -> DataFrame:
    """One row for the wells of a sensor and channel with the same verdicts, and their number.

    They are counted before they are shuffled, so later steps hold rows of sensors in memory, not of wells."""
    return lot_results.groupBy(
        *key, "sensor_num", "channel", "sensor_performance_result", "sensor_uniformity_result", "well_pass_rate", "sensor_cv"
    ).agg(F.count("*").alias("wells"))


class LotRelease:
    """Lot judgements for well rows restricted to each lot's chosen file.

    Well rows become one row per sensor, and those one row per lot, so all verdicts take a single pass."""

    def __init__(self, lot_rows: DataFrame, key: list[str], alike: DataFrame | None = None):
        """``alike`` are the ``alike_wells`` of the same rows, if they were counted before the files were chosen."""
        self.rows = lot_rows
        self.key = key
        self.alike = alike_wells(lot_rows, key) if alike is None else alike

    @classmethod
    def of_files(cls, lot_results: DataFrame, chosen: DataFrame, key: list[str]) -> LotRelease:
        """The judgement of the chosen files among all results."""
        return cls(chosen_rows(lot_results, chosen), key, chosen_rows(alike_wells(lot_results, LOT_FILE_KEY), chosen))

    @cached_property
    def sensor_rows(self) -> DataFrame:
        """One row per lot, sensor and channel with the distinct values of each verdict column."""

        def distinct_sorted(c: str) -> F.Column:
            return F.array_sort(F.collect_set(c))

        return self.alike.groupBy(*self.key, "sensor_num", "channel").agg(
            F.sum("wells").alias("wells"),
            distinct_sorted("sensor_performance_result").alias("performance"),
            distinct_sorted("sensor_uniformity_result").alias("uniformity"),
            distinct_sorted("well_pass_rate").alias("pass_rates"),
            distinct_sorted("sensor_cv").alias("cvs"),
        )

    @cached_property
    def sensors(self) -> DataFrame:
        """Distinct sensors of each lot with their label prefix (the analyte)."""
        return self.rows.select(*self.key, "sensor_num").distinct().withColumn(
            "prefix", sensor_label_prefix(F.col("sensor_num"))
        )

    @cached_property
    def sensor_counts(self) -> DataFrame:
        return self.sensors.groupBy(*self.key, "prefix").agg(F.count("*").alias("sensors"))

    @cached_property
    def sensor_checks(self) -> DataFrame:
        """One row per sensor of a lot: its label prefix and its verdict lists by lot channel."""
        checks = F.when(
            F.col("channel").isin(*[c for c, _ in LOT_CHANNELS]),
            F.struct("channel", F.struct("performance", "uniformity")),
        )
        return self.sensor_rows.groupBy(*self.key, "sensor_num").agg(
            F.map_from_entries(F.collect_list(checks)).alias("checks")
        ).withColumn("prefix", sensor_label_prefix(F.col("sensor_num")))

    @cached_property
    def sensor_channel_verdicts(self) -> DataFrame:
        """Each sensor of a lot against each lot channel of its analyte, with its verdicts."""
        grid = self.sensor_checks.select("*", F.inline(lot_channel_grid())).where(F.col("prefix") == F.col("analyte"))
        performance = F.try_element_at("checks", F.col("channel"))["performance"]
        shown = F.when(F.coalesce(F.size(performance), F.lit(0)) == 1, performance[0]).otherwise(F.lit("N/A"))
        return grid.select(
            *self.key, "sensor_num", "channel", _sensor_passes(F.col("channel")).alias("ok"),
            shown.alias("performance_shown"),
        )

    @cached_property
    def channel_counts(self) -> DataFrame:
        """Exactly six rows per lot: sensors of the channel's analyte, passing and failing."""
        totals, lines = [], []
        for i, (channel, analyte) in enumerate(LOT_CHANNELS):
            judged = F.col("prefix") == analyte
            totals += [
                F.count_if(judged).alias(f"sensors_{i}"),
                F.count_if(judged & _sensor_passes(F.lit(channel))).alias(f"passing_{i}"),
            ]
            sensors, passing = F.col(f"sensors_{i}"), F.col(f"passing_{i}")
            lines.append(F.struct(
                F.lit(channel).alias("channel"), sensors.alias("sensors"), passing.alias("passing"),
                (sensors - passing).alias("failing"),
            ))
        return self.sensor_checks.groupBy(*self.key).agg(*totals).select(*self.key, F.inline(F.array(*lines)))

    @cached_property
    def channel_results(self) -> DataFrame:
        """The channel counts with each channel's verdict."""
        ok = (F.col("sensors") > 0) & (F.col("passing") == F.col("sensors"))
        return self.channel_counts.withColumn("result", F.when(ok, F.lit("PASS")).otherwise(F.lit("FAIL")))

    @cached_property
    def channel_verdicts(self) -> DataFrame:
        return self.channel_results.select(*self.key, "channel", "result")

    @cached_property
    def disposition(self) -> DataFrame:
        return self.channel_verdicts.groupBy(*self.key).agg(
            F.count_if(F.col("result") == "PASS").alias("channels_passed"),
            F.count_if(F.col("result") != "PASS").alias("channels_failed"),
        ).withColumn(
            "disposition", F.when(F.col("channels_failed") == 0, F.lit("PASS")).otherwise(F.lit("FAIL"))
        )

    @cached_property
    def ink_matrix(self) -> DataFrame:
        verdicts = self.channel_verdicts
        colour = F.substring_index(F.col("channel"), " ", -1)
        ink = F.regexp_replace(F.col("channel"), " [GR]$", "")
        return (
            verdicts.withColumn("ink", ink)
            .where(F.col("ink").isin(*LOT_INKS))
            .groupBy(*self.key, "ink")
            .agg(
                F.max(F.when(colour == "G", F.col("result"))).alias("green"),
                F.max(F.when(colour == "R", F.col("result"))).alias("red"),
            )
        )

    @cached_property
    def ordered_sensor_values(self) -> DataFrame:
        """Per lot channel with sensors, ``<sensor>: <performance verdict>`` in label text order."""
        entries = self.sensor_channel_verdicts.select(
            *self.key,
            "channel",
            F.struct("sensor_num", F.concat(F.col("sensor_num"), F.lit(": "), F.col("performance_shown")).alias("text")).alias("e"),
        )
        return entries.groupBy(*self.key, "channel").agg(
            F.transform(F.array_sort(F.collect_list("e")), lambda e: e["text"]).alias("values")
        )

    def channel_detail(self, labels: DataFrame) -> DataFrame:
        """The report's seven-column table per lot channel.

        One analyte row (well spec, the rest ``N/A``), a ``Performance`` row and,
        except for leak-detector channels, a ``Uniformity`` row. Per-sensor values
        and verdicts are joined with newlines in label order; the batch columns
        come from the last sensor in that order. Where a sensor's rows conflict, the value
        is ``N/A``. ``labels`` holds the printed
        spec labels per channel (see ``spec_labels``).
        """
        na = F.lit("N/A")
        per_sensor = self.rows.groupBy(*self.key, "channel", "sensor_num").agg(
            _only_value("well_pass_rate").alias("pass_rate"),
            _only_value("sensor_performance_result").alias("performance"),
            _only_value("sensor_cv").alias("cv"),
            _only_value("sensor_uniformity_result").alias("uniformity"),
            _only_value("sensor_pass_rate").alias("batch_rate"),
            _only_value("batch_performance_result").alias("batch_performance"),
            _only_value("batch_uniformity_pass_rate").alias("batch_unif_rate"),
            _only_value("batch_uniformity_result").alias("batch_uniformity"),
        ).withColumn("prefix", sensor_label_prefix(F.col("sensor_num")))
        grid = F.array(*[F.struct(F.lit(c).alias("ch"), F.lit(a).alias("an")) for c, a in LOT_CHANNELS])
        per_sensor = per_sensor.select("*", F.inline(grid)).where(
            (F.col("ch") == F.col("channel")) & (F.col("an") == F.col("prefix"))
        ).drop("ch")

        def text(c: str) -> F.Column:
            return F.coalesce(F.col(c).cast("string"), na)

        entry = F.struct(
            "sensor_num",
            text("pass_rate").alias("pass_rate"),
            text("performance").alias("performance"),
            text("cv").alias("cv"),
            text("uniformity").alias("uniformity"),
            text("batch_rate").alias("batch_rate"),
            text("batch_performance").alias("batch_performance"),
            text("batch_unif_rate").alias("batch_unif_rate"),
            text("batch_uniformity").alias("batch_uniformity"),
        )
        grouped = per_sensor.groupBy(*self.key, "channel", F.col("an").alias("analyte")).agg(
            F.array_sort(F.collect_list(entry)).alias("s")
        )

        def joined(field: str) -> F.Column:
            return F.array_join(F.transform("s", lambda e: e[field]), "\n")

        last = F.element_at("s", -1)
        lab = labels.select(
            F.col("channel").alias("label_channel"), "well_label", "sensor_label", "batch_label", "cv_label"
        )
        rows = grouped.join(lab, F.col("channel") == F.col("label_channel"), "left")
        analyte_row = F.struct(
            F.lit(1).alias("row"), F.col("analyte").alias("parameter"), F.coalesce("well_label", na).alias("specification"),
            na.alias("value"), na.alias("result"), na.alias("batch_specification"), na.alias("batch_value"),
            na.alias("batch_result"),
        )
        perf_row = F.struct(
            F.lit(2).alias("row"), F.lit("Performance").alias("parameter"),
            F.coalesce("sensor_label", na).alias("specification"), joined("pass_rate").alias("value"),
            joined("performance").alias("result"), F.coalesce("batch_label", na).alias("batch_specification"),
            last["batch_rate"].alias("batch_value"), last["batch_performance"].alias("batch_result"),
        )
        unif_row = F.struct(
            F.lit(3).alias("row"), F.lit("Uniformity").alias("parameter"),
            F.coalesce("cv_label", na).alias("specification"), joined("cv").alias("value"),
            joined("uniformity").alias("result"), F.coalesce("batch_label", na).alias("batch_specification"),
            last["batch_unif_rate"].alias("batch_value"), last["batch_uniformity"].alias("batch_result"),
        )
        table = F.when(is_ld_channel(F.col("channel")), F.array(analyte_row, perf_row)).otherwise(
            F.array(analyte_row, perf_row, unif_row)
        )
        return rows.select(*self.key, "channel", F.inline(table))


def catalog_release(lot_results: DataFrame) -> tuple[DataFrame, LotRelease]:
    """Lot catalog and the judgement of each lot on its latest results file."""
    catalog = lot_catalog(lot_results)
    chosen = catalog.select(*LOT_KEY, F.col("chosen_file").alias("results_file"))
    return catalog, LotRelease.of_files(lot_results, chosen, LOT_KEY)


# A standard 96-well plate: rows A to H, columns 1 to 12; its outer ring is the plate edge.
PLATE_ROWS = "ABCDEFGH"
PLATE_COLUMNS = 12


def well_position_failures(lot_results: DataFrame) -> DataFrame:
    """Share of failing archived well verdicts per area, channel and plate well.

    Reads each lot's chosen results file, as the lot release does, so a retested
    lot is counted once. A well verdict is judged when its text is not blank and
    passes only as exactly 'PASS' (the lot release's rule), so any other text
    counts as a failure. A single well such as 'B7' gets its plate row and
    column, and ``edge`` marks the outer ring of the plate, where printing and
    imaging effects show first; leak-spot groups such as 'C5,C6,D5,D6' keep
    their text without a position. One aggregate keyed by area, channel and
    well, combined map-side, so a hot lot or well only adds partial counts.
    """
    _, release = catalog_release(lot_results)
    judged = F.col("well_result").isNotNull() & (F.trim(F.col("well_result")) != "")
    counts = release.rows.groupBy("area", "channel", F.col("Well").alias("well")).agg(
        F.count("*").alias("readings"),
        F.count_if(judged).alias("judged"),
        F.count_if(judged & (F.col("well_result") != "PASS")).alias("failed"),
    )
    parts = F.regexp_extract(F.col("well"), r"^([A-Za-z])([0-9]{1,2})$", 1)
    column = F.regexp_extract(F.col("well"), r"^([A-Za-z])([0-9]{1,2})$", 2)
    on_plate = F.upper(parts).isin(*PLATE_ROWS) & column.try_cast("int").between(1, PLATE_COLUMNS)
    plate_row = F.when(on_plate, F.upper(parts))
    plate_col = F.when(on_plate, column.try_cast("int"))
    edge = plate_row.isin(PLATE_ROWS[0], PLATE_ROWS[-1]) | plate_col.isin(1, PLATE_COLUMNS)
    rate = F.when(F.col("judged") > 0, round4(F.lit(100.0) * F.col("failed") / F.col("judged")))
    return counts.select(
        "area", "channel", "well", plate_row.alias("plate_row"), plate_col.alias("plate_col"),
        F.when(on_plate, edge).alias("edge"), "readings", "judged", "failed", rate.alias("fail_rate"),
    )


def lot_batch_disagreement(lot_results: DataFrame) -> DataFrame:
    """Lots whose stored batch disposition disagrees with the stricter lot release."""
    catalog, release = catalog_release(lot_results)
    stored = release.rows.groupBy(*LOT_KEY).agg(F.array_sort(F.collect_set("batch_disposition")).alias("stored"))
    out = catalog.select(*LOT_KEY).join(stored, LOT_KEY, "left").join(
        release.disposition.select(*LOT_KEY, F.col("disposition").alias("lot")), LOT_KEY
    )
    stored_col = F.coalesce(F.col("stored"), F.array().cast("array<string>"))
    only_pass = (F.size(stored_col) == 1) & (stored_col[0] == "PASS")
    disagree = (~only_pass & (F.col("lot") == "PASS")) | (only_pass & (F.col("lot") == "FAIL"))
    return out.where(disagree).select(*LOT_KEY, stored_col.alias("stored"), "lot")


# Operator requests


REQUEST_KEY = ["request_id", "batch_id"]
LOT_FILE_KEY = ["area", "batch_id", "results_file"]


def lot_files(lot_results: DataFrame) -> DataFrame:
    """One row per (area, test day, lot, results file) with its row count: the join side for requests."""
    return lot_results.groupBy("area", "test_date", "batch_id", "results_file").agg(
        F.count("*").alias("rows")
    ).withColumn("test_day", iso_date_text(F.col("test_date")))


def requested_files(requests: DataFrame, lot_results: DataFrame) -> DataFrame:
    """Results files of each requested lot in the request's area and on one of its dates.

    Lots meet their own files only; the dates of a request travel with it as a list.
    Dates may have a one- or two-digit month and day; other texts are ignored."""
    wanted = requests.select(
        "request_id", "area", "operator_name", F.transform("test_dates", iso_date_text).alias("days"),
        F.explode(F.array_distinct("lots")).alias("batch_id"),
    )
    return wanted.join(lot_files(lot_results), ["area", "batch_id"]).where(F.array_contains("days", F.col("test_day")))


def selected_lot_rows(requests: DataFrame, lot_results: DataFrame) -> DataFrame:
    """Results files and lots each request selects by area, test dates and chosen lots."""
    return requested_files(requests, lot_results).groupBy("request_id", "results_file", "batch_id").agg(
        F.sum("rows").cast("long").alias("rows")
    )


def missing_test_dates(requests: DataFrame, lot_results: DataFrame) -> DataFrame:
    """Requested dates that are malformed, repeated or have no results in the requested area."""
    texts = requests.select("request_id", "area", F.explode("test_dates").alias("date_text")).groupBy(
        "request_id", "area", "date_text"
    ).agg(F.count("*").alias("occurrences"))
    texts = texts.withColumn("parsed", iso_date_text(F.col("date_text")))
    days = lot_results.select("area", iso_date_text(F.col("test_date")).alias("parsed")).where(
        F.col("parsed").isNotNull()
    ).distinct().withColumn("has_data", F.lit(True))
    out = texts.join(days, ["area", "parsed"], "left")
    status = (
        F.when(F.col("parsed").isNull(), F.lit("malformed"))
        .when(F.col("has_data").isNull(), F.lit("no_data"))
        .otherwise(F.lit("ok"))
    )
    return out.select("request_id", "date_text", "occurrences", "parsed", status.alias("status"))


def request_coverage(requests: DataFrame, selected: DataFrame) -> DataFrame:
    """Per request: lots asked for, lots that can be reported, and the unknown ones."""
    found = selected.select("request_id", "batch_id").distinct().withColumn("found", F.lit(True))
    lots = requests.select("request_id", F.explode(F.array_distinct("lots")).alias("batch_id"))
    per_lot = lots.join(found, ["request_id", "batch_id"], "left")
    agg = per_lot.groupBy("request_id").agg(
        F.count("*").alias("lots_requested"),
        F.count_if(F.col("found").isNotNull()).alias("lots_found"),
        F.array_sort(F.collect_set(F.when(F.col("found").isNull(), F.col("batch_id")))).alias("unknown_lots"),
    )
    out = requests.select("request_id", "operator_name").join(agg, "request_id", "left")
    return out.select(
        "request_id",
        trimmed_or_null(F.col("operator_name")).alias("operator"),
        F.coalesce("lots_requested", F.lit(0)).cast("long").alias("lots_requested"),
        F.coalesce("lots_found", F.lit(0)).cast("long").alias("lots_found"),
        F.coalesce("unknown_lots", F.array().cast("array<string>")).alias("unknown_lots"),
    )


def request_release(requests: DataFrame, lot_results: DataFrame) -> tuple[DataFrame, LotRelease]:
    """The file that stands for each requested lot, the latest selected one, and the judgement of these files.

    A lot file is judged once, under LOT_FILE_KEY, however many requests name it."""
    chosen = requested_files(requests, lot_results).groupBy(*REQUEST_KEY).agg(
        F.max(F.struct("test_date", "results_file", "area", "operator_name")).alias("c")
    ).select(
        *REQUEST_KEY,
        F.col("c.results_file").alias("results_file"),
        F.col("c.test_date").alias("analysis_date"),
        F.col("c.area").alias("area"),
        trimmed_or_null(F.col("c.operator_name")).alias("operator"),
    )
    return chosen, LotRelease.of_files(lot_results, chosen.select(*LOT_FILE_KEY).distinct(), LOT_FILE_KEY)


def lot_release_run(requests: DataFrame, lot_results: DataFrame) -> DataFrame:
    chosen, release = request_release(requests, lot_results)
    return chosen.join(release.disposition, LOT_FILE_KEY).select(
        *REQUEST_KEY, "results_file", "analysis_date", "operator", "channels_passed", "channels_failed", "disposition"
    )


def lot_report(
    requests: DataFrame, lot_results: DataFrame, labels: DataFrame, software_version: str, generated_at: str
) -> DataFrame:
    """One nested report record per requested lot: the content of the printed lot report as data."""
    chosen, release = request_release(requests, lot_results)
    detail = release.channel_detail(labels).groupBy(*LOT_FILE_KEY, "channel").agg(
        F.array_sort(F.collect_list(F.struct(
            "row", "parameter", "specification", "value", "result", "batch_specification", "batch_value",
            "batch_result",
        ))).alias("detail")
    )
    lots = (
        release.channel_results.join(detail, [*LOT_FILE_KEY, "channel"], "left")
        .groupBy(*LOT_FILE_KEY)
        .agg(
            F.array_sort(F.collect_list(F.struct(
                "channel", "sensors", "passing", "failing", "result", "detail"
            ))).alias("channels"),
            F.count_if(F.col("result") == "PASS").alias("channels_passed"),
            F.count_if(F.col("result") != "PASS").alias("channels_failed"),
        )
    )

    def result(channel: str) -> F.Column:
        return F.filter("channels", lambda c: c["channel"] == channel)[0]["result"]

    matrix = F.array(*[
        F.struct(F.lit(ink).alias("ink"), result(f"{ink} G").alias("green"), result(f"{ink} R").alias("red"))
        for ink in sorted(LOT_INKS)
    ])
    return chosen.join(lots, LOT_FILE_KEY).select(
        *REQUEST_KEY,
        "results_file",
        "analysis_date",
        "operator",
        F.lit(software_version).alias("software_version"),
        F.lit(generated_at).alias("generated_at"),
        F.when(F.col("channels_failed") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("disposition"),
        "channels_passed",
        "channels_failed",
        matrix.alias("ink_matrix"),
        "channels",
    )


def printed_percent(number: F.Column) -> F.Column:
    """A number as percent text: four decimals, ties to even, without trailing zeros but for the first decimal."""
    text = round4(number).try_cast("decimal(38,4)").cast("string")
    return F.concat(F.regexp_replace(text, "0{1,3}$", ""), F.lit("%"))


def printed_sensor_lines(sensor_rows: DataFrame) -> DataFrame:
    """The sensor lines of the lot report as text: sensor key, ink, colour name, percents and verdicts.

    A value that is missing or on which the sensor's wells disagree is printed as ``N/A``."""

    def printed(column: str, show=lambda value: value) -> F.Column:
        value = F.when(F.size(column) == 1, show(F.col(column)[0]))
        return F.coalesce(value, F.lit("N/A"))

    colour = F.substring_index("channel", " ", -1)
    return sensor_rows.select(
        *LOT_KEY,
        "sensor_num",
        "channel",
        F.concat_ws("_", "batch_id", "sensor_num").alias("sensor_key"),
        F.regexp_replace("channel", " [^ ]*$", "").alias("ink"),
        F.when(colour.contains("G"), F.lit("Green")).otherwise(F.lit("Red")).alias("colour"),
        printed("pass_rates", printed_percent).alias("pass_rate"),
        printed("performance").alias("performance"),
        printed("cvs", printed_percent).alias("cv"),
        printed("uniformity").alias("uniformity"),
    )


# Where the per-well results layout keeps what a lot is judged on; {} stands for the channel.
RESULT_COLUMNS = {
    "well_result": ("{} Well Performance Result", "string"),
    "well_pass_rate": ("{} Well Pass Rate", "double"),
    "sensor_performance_result": ("{} Sensor Performance Result", "string"),
    "sensor_pass_rate": ("{} Sensor Pass Rate", "double"),
    "batch_performance_result": ("{} Batch Performance Result", "string"),
    "sensor_cv": ("{} Sensor CV", "double"),
    "sensor_uniformity_result": ("{} Sensor Uniformity Result", "string"),
    "batch_uniformity_pass_rate": ("{} Batch Uniformity Pass Rate", "double"),
}
LOT_COLUMNS = {"batch_id": "string", "sensor_num": "string", "Well": "string"}
BATCH_COLUMNS = {"batch_uniformity_result": "Batch Uniformity Result", "batch_disposition": "Batch Disposition"}


def results_layout() -> dict[str, str]:
    """The columns of a results file that the lot report reads, with their types."""
    judged = {name.format(channel): kind for channel, _ in LOT_CHANNELS for name, kind in RESULT_COLUMNS.values()}
    return LOT_COLUMNS | judged | {name: "string" for name in BATCH_COLUMNS.values()}


def rows_of_results(results: DataFrame) -> DataFrame:
    """Lot rows, one per well and gating channel, of wide per-well results with their area, test_date and results_file.

    Verdict text that only says that there is none (empty, 'nan', 'None') becomes null; other text stays as it is. A
    channel without any value gives no row, but a well without any channel keeps one, so that its sensor counts."""

    def value(name: str, kind: str) -> F.Column:
        column = F.col(f"`{name}`")
        return F.when(~column.isin("", "nan", "None"), column) if kind == "string" else column

    def entry(channel: str) -> F.Column:
        values = {field: value(name.format(channel), kind) for field, (name, kind) in RESULT_COLUMNS.items()}
        filled = F.coalesce(*[v.cast("string") for v in values.values()]).isNotNull()
        return F.when(filled, F.struct(F.lit(channel).alias("channel"), *[v.alias(field) for field, v in values.items()]))

    batch = [value(name, "string").alias(field) for field, name in BATCH_COLUMNS.items()]
    channels = F.array_compact(F.array(*[entry(channel) for channel, _ in LOT_CHANNELS]))
    return results.select("area", "test_date", "results_file", *LOT_COLUMNS, *batch, F.inline_outer(channels))


def lot_verdicts(lot_results: DataFrame) -> DataFrame:
    """One record per lot: the results file that stands for it, its sensors by analyte, the failed channels and the verdict."""
    catalog, release = catalog_release(lot_results)
    sensors = release.sensor_counts.groupBy(*LOT_KEY).agg(*[
        F.sum(F.when(F.col("prefix") == analyte, F.col("sensors"))).alias(f"{analyte.lower()}_sensors") for analyte in ("SO2", "NH3")
    ])
    failed = release.channel_verdicts.groupBy(*LOT_KEY).agg(
        F.array_sort(F.collect_list(F.when(F.col("result") == "FAIL", F.col("channel")))).alias("failed_channels")
    )
    count = lambda name: F.coalesce(name, F.lit(0)).cast("long").alias(name)
    return catalog.join(sensors, LOT_KEY, "left").join(failed, LOT_KEY).select(
        *LOT_KEY, F.col("chosen_file").alias("results_file"), F.col("test_date").alias("analysis_date"),
        count("so2_sensors"), count("nh3_sensors"), "failed_channels",
        F.when(F.size("failed_channels") == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("disposition"),
    )


def fresh_lot_release(results: DataFrame, release: DataFrame) -> DataFrame:
    """The lot rule on the processor's own per-well results, beside the batch verdict.

    ``results`` are wide per-well rows, ``release`` has one row per judged batch. A batch
    is the lot; a channel passes if its analyte has sensors and all of them pass. A batch
    without any judged sensor fails all channels."""
    key = ["source_file", "batch_id"]

    def passed(channel: str, check: str) -> F.Column:
        return F.coalesce(F.max(F.col(f"`{channel} {check} Result`") == "PASS"), F.lit(False))

    checks = [
        (passed(c, "Sensor Performance") if " LD " in c
         else passed(c, "Sensor Performance") & passed(c, "Sensor Uniformity")).alias(f"ok_{i}")
        for i, (c, _) in enumerate(LOT_CHANNELS)
    ]
    sensors = results.groupBy(*key, "run_name", "frame", "analyte").agg(*checks)
    lots = sensors.groupBy(*key).agg(*[
        F.min(F.when(F.col("analyte") == a, F.col(f"ok_{i}"))).alias(f"ok_{i}") for i, (_, a) in enumerate(LOT_CHANNELS)
    ])
    failed = F.array_sort(F.array_compact(F.array(*[
        F.when(~F.coalesce(F.col(f"ok_{i}"), F.lit(False)), F.lit(c)) for i, (c, _) in enumerate(LOT_CHANNELS)
    ])))
    return release.join(lots, key, "left").select(
        *key,
        failed.alias("failed_channels"),
        F.when(F.size(failed) == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("lot_disposition"),
        F.col("disposition").alias("batch_disposition"),
    )
