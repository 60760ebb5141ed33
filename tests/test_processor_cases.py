"""Boundary cases of the processor, checked against hand-computed verdicts."""

import re

import pytest

from plateqc.plans.processor import PlateJudgement
from plates import Plate, frame, specs_df


def by_key(df, *key):
    return {tuple(r[k] for k in key): r.asDict() for r in df.collect()}


@pytest.fixture(scope="module")
def judged(spark):
    rates = Plate("/mnt/plates/qc/rates_proc.csv")
    # Six SO2 sensors of one batch; runs 8, 9, 10 in two frames. One fails 5 of 96 wells, one 4 of 96.
    for run in (8, 9, 10):
        for fr in ("Frame-1", "Frame-2"):
            failing = {(9, "Frame-1"): 5, (10, "Frame-2"): 4}.get((run, fr), 0)
            rates.sensor(run_num=run, frame=fr, failing=failing)

    five = Plate("/mnt/plates/qc/five_proc.csv")
    for run in range(5):
        five.sensor(batch_id="20250102C", run_num=run, failing=10 if run == 0 else 0)

    edge = Plate("/mnt/plates/qc/edge_proc.csv")
    # CV of 99 and 101 is exactly 1.0, which fails the strict '< 1' limit.
    for i in range(96):
        well = f"{'ABCDEFGH'[i // 12]}{i % 12 + 1}"
        edge.add(batch_id="20250103D", run_num=1, well=well, gc=99.0 if i % 2 else 101.0)
    # A reading exactly at the limit fails; an NH3 sensor has no verdict on the SO2 channel.
    edge.add(batch_id="20250103D", run_num=2, well="A1", g=10.0, r=20.0)
    edge.add(batch_id="20250103D", analyte="NH3", run_num=3, well="A1", g=1.0, r=1.0)
    # Re-measured reading: the later row wins.
    edge.add(batch_id="20250103D", run_num=4, well="B2", g=1.0, r=20.0)
    edge.add(batch_id="20250103D", run_num=4, well="B2", g=30.0, r=20.0)
    # A leak spot in the centre and one outside; the leak well outside fails.
    edge.add(batch_id="20250103D", run_num=4, well="C5,C6,D5,D6", spot_type="leak_spot", g=20.0, r=20.0)
    edge.add(batch_id="20250103D", run_num=4, well="A1,A2,B1,B2", spot_type="leak_spot", g=1.0, r=20.0)
    # A batch with only run images, and calibration spots that are ignored.
    edge.add(batch_id="20250103E", run_num=1, well="A1", img_type="run")
    edge.add(batch_id="20250103D", run_num=2, well="A2", spot="-1", g=-5.0)

    bad = Plate("/mnt/plates/qc/bad_proc.csv")
    bad.sensor(batch_id="20250104B", run_num=1)
    bad.add(batch_id="20250104B", run_num=1, well="A1", img_type="run", g_diff=-1000000.0)

    rows = rates.rows + five.rows + edge.rows + bad.rows
    return PlateJudgement(spark, frame(spark, rows), specs_df(spark))


def test_quarantine(judged):
    q = [tuple(r) for r in judged.file_quarantine.collect()]
    assert q == [("/mnt/plates/qc/bad_proc.csv", "sentinel")]
    files = {r["source_file"] for r in judged.batch_release.collect()}
    assert "/mnt/plates/qc/bad_proc.csv" not in files


def test_sensor_rates_and_labels(judged):
    perf = by_key(judged.sensor_performance, "source_file", "run_name", "frame")
    f = "/mnt/plates/qc/rates_proc.csv"
    assert perf[(f, "20250108_20250101B_SO2_10", "Frame-2")]["regular_rate"] == 95.8333
    assert perf[(f, "20250108_20250101B_SO2_10", "Frame-2")]["regular_pass"] is True
    assert perf[(f, "20250108_20250101B_SO2_9", "Frame-1")]["regular_rate"] == 94.7917
    assert perf[(f, "20250108_20250101B_SO2_9", "Frame-1")]["sensor_pass"] is False
    assert perf[(f, "20250108_20250101B_SO2_8", "Frame-1")]["leak_rate"] is None
    labels = by_key(judged.sensor_catalog, "source_file", "run_name", "frame")
    # Text order: run 10 sorts before run 8.
    assert labels[(f, "20250108_20250101B_SO2_10", "Frame-1")]["sensor_num"] == "SO2_1"
    assert labels[(f, "20250108_20250101B_SO2_8", "Frame-1")]["sensor_num"] == "SO2_3"
    assert labels[(f, "20250108_20250101B_SO2_9", "Frame-2")]["sensor_num"] == "SO2_6"


def test_batch_rates(judged):
    rel = by_key(judged.batch_release, "source_file", "batch_id")
    r = rel[("/mnt/plates/qc/rates_proc.csv", "20250101B")]
    assert (r["perf_rate"], r["perf_pass"], r["unif_rate"], r["disposition"]) == (83.3333, True, 100.0, "PASS")
    r = rel[("/mnt/plates/qc/five_proc.csv", "20250102C")]
    assert (r["perf_rate"], r["perf_pass"], r["disposition"]) == (80.0, False, "FAIL")
    disp = by_key(judged.batch_disposition, "source_file", "batch_id")
    assert disp[("/mnt/plates/qc/five_proc.csv", "20250102C")]["failed_on"] == "performance"
    only_run = rel[("/mnt/plates/qc/edge_proc.csv", "20250103E")]
    assert (only_run["perf_rate"], only_run["unif_rate"], only_run["disposition"]) == (0.0, 0.0, "FAIL")
    cat = by_key(judged.batch_catalog, "source_file", "batch_id")
    assert cat[("/mnt/plates/qc/edge_proc.csv", "20250103E")]["sensors"] == 0
    assert cat[("/mnt/plates/qc/edge_proc.csv", "20250103D")]["nh3_sensors"] == 1


def test_readings_cases(judged):
    f = "/mnt/plates/qc/edge_proc.csv"
    readings = by_key(judged.clean_readings, "source_file", "run_name", "well", "channel")
    at_limit = readings[(f, "20250108_20250103D_SO2_2", "A1", "51.9 G")]
    assert (at_limit["value"], at_limit["passes"]) == (10.0, False)
    nh3 = readings[(f, "20250108_20250103D_NH3_3", "A1", "51.9 G")]
    assert (nh3["mapped"], nh3["gating"], nh3["passes"]) == (False, False, None)
    remeasured = readings[(f, "20250108_20250103D_SO2_4", "B2", "51.9 G")]
    assert (remeasured["value"], remeasured["passes"]) == (30.0, True)
    assert (f, "20250108_20250103D_SO2_2", "A2", "51.9 G") not in readings
    sup = by_key(judged.superseded_readings, "run_name", "well", "channel")
    s = sup[("20250108_20250103D_SO2_4", "B2", "51.9 G")]
    assert (s["copies"], s["kept_value"], s["replaced_values"]) == (2, 30.0, [1.0])


def test_uniformity_and_leaks(judged):
    f = "/mnt/plates/qc/edge_proc.csv"
    cv = by_key(judged.sensor_uniformity, "source_file", "run_name", "channel")
    assert cv[(f, "20250108_20250103D_SO2_1", "51.9 G")]["cv"] == 1.0
    assert cv[(f, "20250108_20250103D_SO2_1", "51.9 G")]["cv_pass"] is False
    assert cv[(f, "20250108_20250103D_SO2_1", "51.9 R")]["cv"] == 0.0
    assert cv[(f, "20250108_20250103D_SO2_2", "51.9 G")]["cv"] == 0.0
    assert (f, "20250108_20250103D_SO2_4", "51.9 LD G") not in cv
    summary = by_key(judged.sensor_verdict_summary, "source_file", "run_name")
    assert summary[(f, "20250108_20250103D_SO2_1")]["failed_cv_channels"] == ["51.9 G"]
    assert summary[(f, "20250108_20250103D_NH3_3")]["regular_rate"] == 0.0
    assert summary[(f, "20250108_20250103D_NH3_3")]["uniform"] is True
    leak = summary[(f, "20250108_20250103D_SO2_4")]
    assert (leak["leak_rate"], leak["sensor_pass"]) == (50.0, False)
    centre = by_key(judged.sensor_centre_means, "source_file", "run_name", "channel")
    assert centre[(f, "20250108_20250103D_SO2_4", "51.9 LD G")]["centre_mean"] == 20.0
    wells = by_key(judged.well_verdicts, "source_file", "run_name", "well")
    assert wells[(f, "20250108_20250103D_SO2_4", "A1,A2,B1,B2")]["passes"] is False


def _ink(spot, spot_type):
    return re.sub(r"[.0]+$", "", spot) + (" LD" if spot_type == "leak_spot" else "")


def _brute_readings(rows):
    """Every reading copy by (sensor, well, channel), straight from the built rows."""
    copies = {}
    for r in rows:
        key = (r[0], r[4], r[2], r[9], r[12])
        for colour, value, intensity in (("G", r[18], r[14]), ("R", r[19], r[15])):
            copies.setdefault(key + (f"{_ink(r[13], r[11])} {colour}",), []).append((r[1], value, intensity))
    return copies


def _rank(copy):
    row_ord, value, intensity = copy
    return row_ord, value is not None, value or 0.0, intensity is not None, intensity or 0.0


def test_hot_group_of_copies_matches_brute_force(spark):
    hot = Plate("/mnt/plates/qc/copies_proc.csv")
    hot.sensor(batch_id="20250105B", run_num=1)
    # One reading copied 2000 times at the same row_ord, then re-measured out of order.
    for _ in range(2000):
        hot.add(batch_id="20250105B", run_num=1, well="A1", g=25.0, r=6.0, row_ord=5000)
    for i, g in enumerate([11.0, 3.0, 19.0, 27.0, 8.0]):
        hot.add(batch_id="20250105B", run_num=1, well="A1", g=g, r=g / 2, row_ord=5010 - 2 * i)
    # Two spellings of the same ink in one well are one channel.
    hot.add(batch_id="20250105B", run_num=1, well="C3", spot="51.9", g=2.0, r=2.0, row_ord=7000)
    # Two different rows at one row_ord: the larger value of each colour is kept.
    hot.add(batch_id="20250105B", run_num=1, well="B1", g=12.0, r=30.0, row_ord=6000)
    hot.add(batch_id="20250105B", run_num=1, well="B1", g=15.0, r=7.0, row_ord=6000)
    measurements = frame(spark, hot.rows).repartition(16)
    judged = PlateJudgement(spark, measurements, specs_df(spark))

    copies = _brute_readings(hot.rows)
    clean = by_key(judged.clean_readings, "source_file", "batch_id", "run_name", "frame", "well", "channel")
    assert set(clean) == set(copies)
    for key, found in copies.items():
        _, value, intensity = max(found, key=_rank)
        assert (clean[key]["value"], clean[key]["intensity"]) == (value, intensity), key
    assert clean[("/mnt/plates/qc/copies_proc.csv", "20250105B", "20250108_20250105B_SO2_1", "Frame-1", "B1",
                  "51.9 R")]["value"] == 30.0

    sup = by_key(judged.superseded_readings, "source_file", "batch_id", "run_name", "frame", "well", "channel")
    want = {}
    for key, found in copies.items():
        per_ord = {}
        for c in found:
            per_ord[c[0]] = max(per_ord.get(c[0], c), c, key=_rank)
        if len(per_ord) > 1:
            ords = sorted(per_ord)
            want[key] = (len(ords), per_ord[ords[-1]][1], [per_ord[o][1] for o in ords[:-1]])
    assert {k: (v["copies"], v["kept_value"], v["replaced_values"]) for k, v in sup.items()} == want
    a1 = want[("/mnt/plates/qc/copies_proc.csv", "20250105B", "20250108_20250105B_SO2_1", "Frame-1", "A1", "51.9 G")]
    assert a1 == (7, 11.0, [20.0, 25.0, 8.0, 27.0, 19.0, 3.0])


def test_batch_letter_conflict_counts_analysed_rows_only(spark):
    conflict = Plate("/mnt/plates/qc/conflict_proc.csv")
    conflict.sensor(batch_id="20250106B", run_num=1, wells=4)
    conflict.add(batch_id="20250106B", run_num=2, well="A1", batch="C")
    # A second letter on run images or calibration spots is not analysed and raises nothing.
    calm = Plate("/mnt/plates/qc/calm_proc.csv")
    calm.sensor(batch_id="20250106D", run_num=1, wells=4)
    calm.add(batch_id="20250106D", run_num=1, well="A1", batch="E", img_type="run")
    calm.add(batch_id="20250106D", run_num=1, well="A2", batch="F", spot="-1")
    judged = PlateJudgement(spark, frame(spark, conflict.rows + calm.rows), specs_df(spark))
    reasons = sorted((r["source_file"], r["reason"]) for r in judged.file_quarantine.collect())
    assert reasons == [("/mnt/plates/qc/conflict_proc.csv", "batch_letter_conflict")]
    batches = by_key(judged.batch_catalog, "source_file", "batch_id")
    assert set(batches) == {("/mnt/plates/qc/calm_proc.csv", "20250106D")}
    # The batch letter of a member batch is the largest letter among its non-calibration rows.
    assert batches[("/mnt/plates/qc/calm_proc.csv", "20250106D")]["batch"] == "E"


def test_row_without_spot_id_is_left_out_but_not_its_file(spark):
    plate = Plate().sensor(wells=4).add(well="H1", spot=None)
    judged = PlateJudgement(spark, frame(spark, plate.rows), specs_df(spark))
    assert judged.file_quarantine.count() == 0
    assert sorted({r["well"] for r in judged.clean_readings.collect()}) == ["A1", "A2", "A3", "A4"]
