"""Limits, test sizes, release risks, system offsets and copied files against other ways to work them out.

All readings are made up for the tests."""

import random
from itertools import combinations

import numpy as np
import pytest

from plateqc.operators import planning
from plateqc.operators.specs import load_spec_sheet
from plateqc.operators.variance import system_offsets
from plateqc.plans.processor import PlateJudgement
from plates import SHEET, Plate, frame, specs_df


def scattered_plates(spark):
    """Batches of sensors of both analytes whose readings scatter around the limits."""
    draw, rows = random.Random(3), []
    for number, batch in enumerate(("20250101B", "20250102B", "20250103J")):
        plate = Plate(f"/mnt/plates/qc/{batch}_proc.csv")
        for run in range(1, 7):
            so2 = run < 5
            for i in range(24):
                well = f"{'AB'[i // 12]}{i % 12 + 1}"
                r = None if number == 2 and i == 3 and run == 1 else draw.gauss(9.5 if so2 else -24, 1.2)
                plate.add(batch_id=batch, analyte="SO2" if so2 else "NH3", run_num=run, well=well, r=0.0 if r is None else r, g=draw.gauss(14 if so2 else -24, 1.5), spot="51.9.0" if so2 else "33.39.0")
            if so2 and run % 2:
                plate.add(batch_id=batch, run_num=run, well="C5,C6,D5,D6", spot_type="leak_spot", g=draw.gauss(12, 1), r=8.0)
        rows += plate.rows
    return frame(spark, rows).persist()


def test_turning_limits_turn_the_verdict(spark):
    plates = scattered_plates(spark)

    def judged(sheet):
        j = PlateJudgement(spark, plates, load_spec_sheet(specs_df(spark, sheet)))
        return j, {r.batch_id: r.perf_pass for r in j.batch_release.collect()}

    j, _ = judged(SHEET)
    margins = planning.spec_limit_margins(j.readings_all_files, j.sensors, j.batch_release, j.sheet).collect()
    assert len(margins) == 3 * 6 and {m.channel for m in margins} == {c for c, _, kind, *_ in SHEET if kind == "pass/fail"}
    turning = [m for m in margins if m.turning_limit is not None]
    assert len(turning) >= 6 and all(m.perf_pass == (m.margin > 0) for m in turning)
    for m in turning[:2] + turning[-2:]:
        strict, loose = (
            [(c, a, t, o, f"{m.turning_limit + (0 if side == 'strict' else -1e-9 if o == '>' else 1e-9)!r}%" if c == m.channel else v) for c, a, t, o, v in SHEET]
            for side in ("strict", "loose")
        )
        assert (judged(strict)[1][m.batch_id], judged(loose)[1][m.batch_id]) == (False, True)
    for m in (m for m in margins if m.turning_limit is None):
        extremes = {judged([(c, a, t, o, v if c != m.channel else f"{limit}%") for c, a, t, o, v in SHEET])[1][m.batch_id] for limit in (-1e6, 1e6)}
        assert extremes == {m.perf_pass}
        break


def test_smaller_tests_equal_all_choices(spark):
    sheet = load_spec_sheet(specs_df(spark))
    limits = sheet.rollup("Batch Performance"), sheet.rollup("Batch Uniformity")
    for makeup in ((5, 1, 0, 0), (3, 1, 2, 1), (0, 2, 2, 0), (7, 0, 1, 0)):
        sensors = [kind for kind, n in zip(((1, 1), (1, 0), (0, 1), (0, 0)), makeup) for _ in range(n)]
        for k in range(1, len(sensors) + 1):
            passes = [all(round(100 * sum(s[i] for s in chosen) / k, 4) > limits[i].limit for i in (0, 1)) for chosen in combinations(sensors, k)]
            assert planning.pass_probability(*makeup, k, *limits) == pytest.approx(np.mean(passes), abs=1e-12)


def test_smaller_test_risk_weighs_batches_alike(spark):
    rows = [("f", b, p, u) for b, flags in (("good", [(True, True)] * 5 + [(False, True)]), ("bad", [(True, True), (False, True)])) for p, u in flags]
    sensors = spark.createDataFrame(rows, "source_file string, batch_id string, sensor_pass boolean, uniform boolean")
    release = spark.createDataFrame([("f", "good", "PASS"), ("f", "bad", "FAIL"), ("f", "none", "FAIL")], "source_file string, batch_id string, disposition string")
    got = {r.k: tuple(r)[1:] for r in planning.smaller_test_risk(sensors, release, load_spec_sheet(specs_df(spark))).collect()}
    assert got[1] == (2, pytest.approx(1 / 2), pytest.approx(1 / 6)) and got[2] == (2, 0.0, pytest.approx(1 / 3))
    assert got[5] == (1, None, pytest.approx(5 / 6)) and got[6] == (1, None, 0.0) and len(got) == 6


def test_release_risk_equals_simulated_batches(spark):
    sheet = load_spec_sheet(specs_df(spark))
    names = "ink_channel string, mu_L double, sigma_L_prod_true double, sigma_lot_true_L double, sigma_sensor_L double, mu_P double, sigma_P_prod_true double, sigma_lot_true_P double, sigma_sensor_P double, rho_LP double, generated_at_utc string"
    model = ("51.9 G", 13.0, 1.5, 0.8, 1.0, 12.5, 1.2, 0.5, 0.9, 0.7, "")
    rows = [model, ("33.39 G", *[-x for x in (25.0, -2.0, 0.0, 0.0)], *[-x for x in (22.0, -2.0, -1.0, -1.0)], None, ""), ("51.9 R", *[None] * 4, 7.0, 0.0, 0.0, 0.0, 0.5, "")]
    got = {r.ink_channel: tuple(r)[1:] for r in planning.release_risk(spark.createDataFrame(rows, names), sheet).collect()}
    draw, batches = np.random.default_rng(1), 20000
    z = draw.normal(size=(2, batches))
    true = (13.0 + 1.5 * z[0], 12.5 + 1.2 * (0.7 * z[0] + np.sqrt(0.51) * z[1]))
    passed = []
    for mean, lot, well, wells in zip(true, (0.8, 0.5), (1.0, 0.9), (4, 96)):
        sensors = mean[:, None] + lot * draw.normal(size=(batches, 6))
        values = sensors[..., None] + well * draw.normal(size=(batches, 6, wells))
        passed.append((((values > 10).mean(axis=2) > 0.95).mean(axis=1)) > 0.8)
    assert got["51.9 G"] == pytest.approx((passed[0].mean(), passed[1].mean(), (passed[0] & passed[1]).mean()), abs=0.015)
    assert got["33.39 G"][0] == pytest.approx(0.99379, abs=0.005) and got["33.39 G"][2] is None  # P(N(-25, 2) < -20)
    assert got["51.9 R"] == (None, 1.0, None)


def test_system_offsets_equal_least_squares(spark):
    draw, rows, equations = random.Random(5), [], []
    true = {"Stonehenge": 0.0, "colosseum": 1.5, "ACROPOLIS": -0.7}
    letters = {"Stonehenge": "A", "colosseum": "J", "ACROPOLIS": "S"}
    for day in range(12):
        for system in draw.sample(sorted(true), draw.choice((1, 2, 3))):
            values = [20 + day + true[system] + draw.gauss(0, 0.3) for _ in range(3)]
            rows += [(f"202501{day + 10}{letters[system]}", s, "D6", system, "51.9 g", "so2", v + d) for s, v in enumerate(values) for d in (-1.0, 1.0)]
            equations.append((day, system, np.mean(values)))
    rows += [("20250301S", 1, "D6", "acropolis", "33.39 G", "NH3", 5.0), ("20250301A", 1, "D6", "stonehenge", "33.39 G", "NH3", None)]
    got = {(r.channel, r.system): (r.true_batches, r.offset) for r in system_offsets(spark.createDataFrame(rows, "batch_id string, sensor_id long, well_id string, system_name string, channel string, analyte string, pct_change double")).collect()}
    systems = ["colosseum", "ACROPOLIS"]
    matrix = np.zeros((len(equations), 14))
    for i, (day, system, _) in enumerate(equations):
        matrix[i, day] = 1
        if system in systems:
            matrix[i, 12 + systems.index(system)] = 1
    offsets = np.linalg.lstsq(matrix, np.array([y for *_, y in equations]), rcond=None)[0][12:]
    count = lambda name: sum(s == name for _, s, _ in equations)
    assert got == {
        ("51.9 G", "stonehenge"): (count("Stonehenge"), 0.0), ("51.9 G", "colosseum"): (count("colosseum"), pytest.approx(offsets[0])),
        ("51.9 G", "acropolis"): (count("ACROPOLIS"), pytest.approx(offsets[1])), ("33.39 G", "acropolis"): (1, None),
    }
