import pytest

from helpers import data_dir
from plateqc.operators import specs as S
from plateqc.sources.tables import read_table
from plates import SHEET, specs_df


def test_shipped_sheet_parses(spark):
    sheet = S.load_spec_sheet(read_table(spark, data_dir("sf0.01"), "channel_specs"))
    assert len(sheet.channels) == 16
    assert sorted(c.channel for c in sheet.gating_channels) == [
        "33.39 G", "33.39 R", "51.9 G", "51.9 LD G", "51.9 LD R", "51.9 R"]
    limits = {r.level: (r.op, r.limit) for r in sheet.rollups.values()}
    assert limits == {"Sensor Performance": (">", 95.0), "Batch Performance": (">", 80.0),
                      "Sensor Uniformity CV": ("<", 1.0), "Batch Uniformity": (">", 80.0)}
    by_name = {c.channel: c for c in sheet.channels}
    assert by_name["70.13 R"].limit == -7.5 and by_name["70.13 R"].limit_text == "-7.50%"
    assert not by_name["51.9 LD G"].cv_eligible and by_name["51.9 G"].cv_eligible


def test_inconsistent_sheet_is_rejected(spark):
    with pytest.raises(S.SpecSheetError):
        S.load_spec_sheet(read_table(spark, data_dir("odd"), "channel_specs"))
    repeated = SHEET + [SHEET[0]]
    with pytest.raises(S.SpecSheetError, match="repeats"):
        S.load_spec_sheet(specs_df(spark, repeated))
    bad_op = [(c, a, t, "=", v) if c == "51.9 G" else (c, a, t, o, v) for c, a, t, o, v in SHEET]
    with pytest.raises(S.SpecSheetError, match="comparator"):
        S.load_spec_sheet(specs_df(spark, bad_op))


def test_labels(spark):
    rows = {r["channel"]: r for r in S.spec_labels(specs_df(spark)).collect()}
    assert rows["70.13 R"]["well_label"] == "< -7.50%"
    assert rows["51.9 R"]["sensor_label"] == "95% of wells pass"
    assert rows["51.9 R"]["batch_label"] == "80% of sensors"
    assert rows["51.9 R"]["cv_label"] == "1% (CV of Gci)"
