"""Lot release cases built by hand (all ids and verdicts are made up for the tests)."""

from plateqc.operators import lots as L

LOT_SCHEMA = (
    "results_file string, test_date string, area string, batch_id string, sensor_num string, Well string, "
    "channel string, well_result string, well_pass_rate double, sensor_performance_result string, "
    "sensor_pass_rate double, batch_performance_result string, sensor_cv double, sensor_uniformity_result string, "
    "batch_uniformity_pass_rate double, batch_uniformity_result string, batch_disposition string"
)
SO2 = ("51.9 G", "51.9 R", "51.9 LD G", "51.9 LD R")


def lot_rows(file, date, lot, sensors, fail_sensor=None, channels=SO2, verdict="PASS"):
    out = []
    for s in range(1, sensors + 1):
        for ch in channels:
            perf = "FAIL" if s == fail_sensor else verdict
            out.append((file, date, "QC", lot, f"SO2_{s}", "A1", ch, perf, 100.0, perf, 91.6667, "PASS", 0.5,
                        "PASS", 100.0, "PASS", "PASS"))
    return out


def test_batch_passes_but_lot_fails(spark):
    rows = lot_rows("2025-01-02-QC-1_results.csv", "2025-01-02", "20250101B", 12, fail_sensor=7)
    # An older file of the same lot that would pass is ignored: the latest test stands.
    rows += lot_rows("2025-01-01-QC-1_results.csv", "2025-01-01", "20250101B", 2)
    catalog, release = L.catalog_release(spark.createDataFrame(rows, LOT_SCHEMA))
    cat = catalog.collect()
    assert [(r["files"], r["chosen_file"]) for r in cat] == [(2, "2025-01-02-QC-1_results.csv")]
    counts = {r["channel"]: (r["sensors"], r["passing"], r["failing"]) for r in release.channel_counts.collect()}
    assert counts["51.9 G"] == (12, 11, 1)
    # Tested with SO2 only: both 33.39 channels have no sensors and fail.
    assert counts["33.39 G"] == (0, 0, 0)
    disp = release.disposition.first()
    assert (disp["channels_passed"], disp["channels_failed"], disp["disposition"]) == (0, 6, "FAIL")
    values = {r["channel"]: r["values"] for r in release.ordered_sensor_values.collect()}
    assert values["51.9 G"][:3] == ["SO2_1: PASS", "SO2_10: PASS", "SO2_11: PASS"]
    matrix = {r["ink"]: (r["green"], r["red"]) for r in release.ink_matrix.collect()}
    assert matrix == {"51.9": ("FAIL", "FAIL"), "33.39": ("FAIL", "FAIL"), "51.9 LD": ("FAIL", "FAIL")}
    dis = L.lot_batch_disagreement(spark.createDataFrame(rows, LOT_SCHEMA)).collect()
    assert [(r["stored"], r["lot"]) for r in dis] == [(["PASS"], "FAIL")]


def test_verdict_text_is_exact(spark):
    rows = lot_rows("2025-01-02-QC-1_results.csv", "2025-01-02", "20250101C", 2, verdict=" PASS")
    _, release = L.catalog_release(spark.createDataFrame(rows, LOT_SCHEMA))
    perf = {(r["sensor_num"], r["channel"]): r["performance"] for r in release.sensor_rows.collect()}
    assert perf[("SO2_1", "51.9 G")] == [" PASS"]
    counts = {r["channel"]: r["passing"] for r in release.channel_counts.collect()}
    assert counts["51.9 G"] == 0


def test_well_position_failures(spark):
    def row(file, date, well, verdict, channel="51.9 G", sensor="SO2_1"):
        return (file, date, "QC", "20250101D", sensor, well, channel, verdict, 100.0, "PASS", 91.6667, "PASS",
                0.5, "PASS", 100.0, "PASS", "PASS")

    new, old = ("2025-01-02-QC-1_results.csv", "2025-01-02"), ("2025-01-01-QC-1_results.csv", "2025-01-01")
    rows = [
        row(*new, "A1", "PASS"), row(*new, "A1", "FAIL", sensor="SO2_2"), row(*new, "A1", " PASS", sensor="SO2_3"),
        row(*new, "D6", "PASS"), row(*new, "D6", "", sensor="SO2_2"), row(*new, "D6", None, sensor="SO2_3"),
        row(*new, "a12", "pass"), row(*new, "Z3", "FAIL"), row(*new, "A13", "PASS"),
        row(*new, "C5,C6,D5,D6", "FAIL", channel="51.9 LD G"),
        # Rows of an older test of the same lot are not counted.
        row(*old, "A1", "FAIL"), row(*old, "H5", "FAIL"),
    ]
    got = {r["well"]: r.asDict() for r in L.well_position_failures(spark.createDataFrame(rows, LOT_SCHEMA)).collect()}
    assert set(got) == {"A1", "D6", "a12", "Z3", "A13", "C5,C6,D5,D6"}

    def summary(w):
        r = got[w]
        return r["plate_row"], r["plate_col"], r["edge"], r["readings"], r["judged"], r["failed"], r["fail_rate"]

    assert summary("A1") == ("A", 1, True, 3, 3, 2, 66.6667)
    assert summary("D6") == ("D", 6, False, 3, 1, 0, 0.0)
    assert summary("a12") == ("A", 12, True, 1, 1, 1, 100.0)
    assert summary("Z3") == (None, None, None, 1, 1, 1, 100.0)
    assert summary("A13") == (None, None, None, 1, 1, 0, 0.0)
    assert summary("C5,C6,D5,D6") == (None, None, None, 1, 1, 1, 100.0)
    assert got["C5,C6,D5,D6"]["channel"] == "51.9 LD G"


def test_well_position_failures_without_judged_rows(spark):
    rows = [("2025-01-02-QC-1_results.csv", "2025-01-02", "R&D", "20250101E", "NH3_1", "B2", "33.39 R", None,
             None, None, None, None, None, None, None, None, None)]
    (r,) = L.well_position_failures(spark.createDataFrame(rows, LOT_SCHEMA)).collect()
    assert (r["area"], r["plate_row"], r["plate_col"], r["edge"], r["judged"], r["fail_rate"]) == (
        "R&D", "B", 2, False, 0, None
    )


def test_lot_file_named_by_many_requests_is_judged_once(spark):
    lots = spark.createDataFrame(lot_rows("2025-01-02-QC-1_results.csv", "2025-01-02", "20250101B", 3), LOT_SCHEMA)
    requests = spark.createDataFrame(
        [(i, "QC", f"\top {i}\n", ["2025-1-2", "x"], ["20250101B", "20250101B"]) for i in range(40)],
        "request_id long, area string, operator_name string, test_dates array<string>, lots array<string>",
    )
    _, release = L.request_release(requests, lots)
    assert release.rows.count() == lots.count()
    out = L.lot_release_run(requests, lots)
    assert {(r["request_id"], r["operator"], r["channels_passed"]) for r in out.collect()} == {
        (i, f"op {i}", 4) for i in range(40)
    }


def test_percents_are_printed_with_one_to_four_decimals(spark):
    numbers = [100.0, 95.83333, 0.0001, 0.00005, 12.5, -3.0, 1e7, None]
    rows = spark.createDataFrame([(i, n) for i, n in enumerate(numbers)], "i int, n double")
    got = [r[0] for r in rows.orderBy("i").select(L.printed_percent(rows.n)).collect()]
    assert got == ["100.0%", "95.8333%", "0.0001%", "0.0%", "12.5%", "-3.0%", "10000000.0%", None]


def test_conflicting_verdicts_print_as_missing(spark):
    rows = lot_rows("2025-01-02-QC-1_results.csv", "2025-01-02", "20250101B", 1)
    rows += lot_rows("2025-01-02-QC-1_results.csv", "2025-01-02", "20250101B", 1, verdict="FAIL")
    _, release = L.catalog_release(spark.createDataFrame(rows, LOT_SCHEMA))
    assert all(r["performance"] == "N/A" for r in L.printed_sensor_lines(release.sensor_rows).collect())
    assert all(v.endswith(": N/A") for r in release.ordered_sensor_values.collect() for v in r["values"])
