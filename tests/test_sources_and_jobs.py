"""File sources, the results store and the end-to-end jobs, on data the tests write themselves."""

import csv
import os

from pyspark.sql import functions as F
from plateqc.operators.wide import unpivot_results
from plateqc.plans.processor import PlateJudgement
from plates import Plate, frame, specs_df


def write_csv(path, columns, rows):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", newline="") as fh:
        w = csv.writer(fh)
        w.writerow(columns)
        for r in rows:
            w.writerow([r.get(c, "") for c in columns])


def plate_dicts(plate):
    names = ["source_file", "row_ord", "run_name", "run_date", "batch_id", "sensor_print_date", "batch", "analyte",
             "run_num", "frame", "img_type", "spot_type", "Well", "SpotID", "Gc", "Rc", "G_diff", "R_diff",
             "G_diff_perc", "R_diff_perc", "arrived_at"]
    return [dict(zip(names, r)) for r in plate.rows]


def _plates(spark):
    a = Plate("/mnt/plates/qc/a_proc.csv").sensor(run_num=8).sensor(run_num=9, failing=10)
    b = Plate("/mnt/plates/qc/b_proc.csv").sensor(batch_id="20250102C", run_num=1)
    return frame(spark, a.rows + b.rows)


def test_wide_results_round_trip(spark):
    j = PlateJudgement(spark, _plates(spark), specs_df(spark))
    wide = j.wide_results
    assert len(wide.columns) == 219
    back = unpivot_results(wide).select(
        "source_file", "run_name", "frame", F.col("Well").alias("well"), "channel", "value", "intensity"
    )
    clean = j.clean_readings.select("source_file", "run_name", "frame", "well", "channel", "value", "intensity")
    assert back.exceptAll(clean).count() == 0 and clean.exceptAll(back).count() == 0
    row = wide.where((F.col("Well") == "A1") & F.col("run_name").endswith("_9")).first().asDict()
    assert row["51.9 G Well Performance Result"] == "FAIL"
    assert row["51.9 G Well Pass Rate"] == 89.5833
    assert row["33.39 G Well Pass Rate"] is None
    assert row["Batch Disposition"] == "FAIL"


REQUEST_SCHEMA = "request_id long, requested_at timestamp, operator_name string, area string, lots array<string>, " \
                 "test_dates array<string>"


def test_results_read_by_name_and_bad_types_rejected(spark, scratch):
    import pytest

    from plateqc.sources.results_files import read_results

    cols = {"batch_id": "string", "sensor_num": "string", "well_pass_rate": "double"}
    write_csv(f"{scratch}/r/2025-01-02-QC-1_results.csv", ["sensor_num", "batch_id", "well_pass_rate"],
              [{"batch_id": "L1", "sensor_num": "SO2_1", "well_pass_rate": "95.5"}])
    write_csv(f"{scratch}/r/2025-01-03-QC-2_results.csv", ["well_pass_rate", "x", "batch_id", "sensor_num"],
              [{"batch_id": "L2", "sensor_num": "NH3_1", "well_pass_rate": "80"}])
    spark.createDataFrame([("L3", "SO2_2", 1.0)], "batch_id string, sensor_num string, well_pass_rate double") \
        .coalesce(1).write.parquet(f"{scratch}/p")
    pq = [os.path.join(f"{scratch}/p", f) for f in os.listdir(f"{scratch}/p") if f.endswith(".parquet")]
    csvs = [os.path.join(f"{scratch}/r", f) for f in sorted(os.listdir(f"{scratch}/r"))]
    got = sorted((r["results_file"][:10], r["batch_id"], r["sensor_num"], r["well_pass_rate"])
                 for r in read_results(spark, csvs + pq, cols)[0].collect())
    assert got[:2] == [("2025-01-02", "L1", "SO2_1", 95.5), ("2025-01-03", "L2", "NH3_1", 80.0)]
    assert got[2][1:] == ("L3", "SO2_2", 1.0)
    with pytest.raises(ValueError):
        read_results(spark, [f"{scratch}/r/notes.txt"], cols)


def test_wide_results_with_missing_columns_and_bad_values(spark, scratch):
    from pathlib import Path

    from plateqc.sources.results_files import read_results

    filler = [f"extra {i}" for i in range(150)]
    files = {"wide": [["Batch", *filler, "Rate"], ["20250101A", *["x"] * 150, "97.5"]], "short": [["Batch", "Well"], ["20250102B", "A1"]], "bad": [["Batch", "Rate"], ["20250103C", "many"]]}
    for name, lines in files.items():
        Path(scratch, f"{name}.csv").write_text("\n".join(",".join(line) for line in lines) + "\n")
    rows, rejects = read_results(spark, [f"{scratch}/{name}.csv" for name in files], {"Batch": "string", "Rate": "double", "Well": "string"})
    assert {(r.results_file, r.Batch, r.Rate, r.Well) for r in rows.collect()} == {("wide.csv", "20250101A", 97.5, None), ("short.csv", "20250102B", None, "A1")}
    assert [(r.source_file.rsplit("/")[-1], r.reason) for r in rejects.collect()] == [("bad.csv", "bad_value:Rate")]


def test_columns_named_by_the_caller(spark):
    from plateqc.operators.variance import harmonize_columns

    table = spark.createDataFrame([("L1", "old", 7, 1.5)], "`Lot No` string, Batch_ID string, SENSOR long, Mean double")
    got = harmonize_columns(table, {"LOT NO": "batch_id", "sensor": "sensor_id", "mean": "pct_change"})
    assert got.first().asDict() == {"batch_id": "L1", "sensor_id": 7, "pct_change": 1.5}
