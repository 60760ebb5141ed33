"""Worked examples of the variance model (values computed by hand)."""

import math

import pytest

from plateqc.operators.variance import VarianceStudy

STUDY_SCHEMA = ("batch_id string, sensor_id long, well_id string, system_name string, channel string, "
                "analyte string, pct_change double")


def rows_for(batches, system, offsets=(-3, -1, 1, 3), wells=("D6", "D7", "E6", "E7")):
    out = []
    for batch, base in batches:
        for sensor in range(1, 7):
            for well, off in zip(wells, offsets):
                out.append((batch, sensor, well, system, "51.9 G", "SO2", float(base + sensor + off)))
    return out


def test_components_with_real_variance(spark):
    rows = rows_for([("20250101A", 10), ("20250102A", 14), ("20250103A", 21)], "Stonehenge")
    rows += rows_for([("20250101S", 11), ("20250102S", 17), ("20250103S", 20)], "acropolis")
    study = VarianceStudy(spark.createDataFrame(rows, STUDY_SCHEMA))
    comp = {r["family"]: r for r in study.components.collect()}
    legacy = comp["Legacy"]
    assert legacy["mu"] == pytest.approx(18.5)
    assert legacy["sigma_sensor"] == pytest.approx(2.581989, abs=1e-6)
    assert legacy["sigma_lot"] == pytest.approx(1.354006, abs=1e-6)
    assert legacy["sigma_prod"] == pytest.approx(5.515131, abs=1e-6)
    assert comp["Pillars"]["sigma_lot"] == pytest.approx(1.852176, abs=1e-6)
    corr = {r["channel"]: r for r in study.correlation.collect()}
    assert corr["51.9 G"]["n_pairs"] == 3
    assert corr["51.9 G"]["rho"] == pytest.approx(0.940634, abs=1e-6)
    assert corr["33.39 R"]["n_pairs"] == 0 and corr["33.39 R"]["rho"] is None


def test_one_batch_with_missing_wells(spark):
    """Sensor 3 has two centre wells at 4 and 8, sensor 5 three at 6, and sensor 7 one at 6 (no spread of its own).

    All sensor means are 6, so nothing is left for the lot once the spread within sensors is taken off.
    """
    wells = [(3, "D6", 4.0), (3, "E7", 8.0), (5, "D6", 6.0), (5, "D7", 6.0), (5, "E6", 6.0), (7, "E6", 6.0)]
    rows = [("20240311B", sensor, well, "Stonehenge", "33.39 R", "NH3", value) for sensor, well, value in wells]
    summary = {r["ink_channel"]: r for r in VarianceStudy(spark.createDataFrame(rows, STUDY_SCHEMA)).summary("2025-01-01T00:00:00Z").collect()}
    row = summary["33.39 R"]
    assert row["mu_L"] == pytest.approx(6.0) and row["sigma_sensor_L"] == pytest.approx(math.sqrt(8) / 2)
    assert row["sigma_lot_true_L"] == 0.0 and row["n_batches_legacy"] == 1
    assert row["n_batches_paired"] == 0 and row["rho_LP"] is None and row["mu_P"] is None
