from pyspark.sql import functions as F

from plateqc.functions import expressions as E


def one(spark, col, value, type_="string"):
    return spark.createDataFrame([(value,)], f"x {type_}").select(col(F.col("x")).alias("y")).first()["y"]


def test_round4_ties_to_even(spark):
    assert one(spark, E.round4, 0.78125, "double") == 0.7812
    assert one(spark, E.round4, 95.83333333333334, "double") == 95.8333
    assert one(spark, E.round4, 0.78135, "double") == 0.7814


def test_channel_names(spark):
    df = spark.createDataFrame([("51.9.0", "well_spot"), ("51.9.0", "leak_spot"), ("91.10.0", "well_spot")],
                               "s string, t string")
    got = [r[0] for r in df.select(E.channel_name(F.col("s"), F.col("t"), F.lit("G"))).collect()]
    assert got == ["51.9 G", "51.9 LD G", "91.1 G"]


def test_batch_decoding(spark):
    df = spark.createDataFrame([("20250402T",), ("20250402Z9",), ("B1",), ("20250402j",)], "b string")
    got = df.select(E.true_batch(F.col("b")), E.system_name(F.col("b"))).collect()
    assert [tuple(r) for r in got] == [
        ("20250402B", "Acropolis"), ("20250402Z", ""), ("B1", ""), ("20250402j", "")]


def test_percent_and_dates(spark):
    assert one(spark, E.percent_value, "-7.50%") == -7.5
    assert one(spark, E.percent_value, "abc") is None
    df = spark.createDataFrame([("2024-6-5",), ("2024-06-05",), ("2024-02-30",), ("30/09/2024",)], "d string")
    got = [r[0] for r in df.select(E.iso_date_text(F.col("d"))).collect()]
    assert [str(x) if x else None for x in got] == ["2024-06-05", "2024-06-05", None, None]


def test_strict_comparison_fails_equality_and_nan(spark):
    df = spark.createDataFrame([(10.0,), (10.5,), (float("nan"),), (None,)], "v double")
    got = [r[0] for r in df.select(E.strictly(F.col("v"), ">", 10.0)).collect()]
    assert got == [False, True, False, False]


def test_operator_names_lose_all_white_space_around(spark):
    from plateqc.functions.expressions import trimmed_or_null
    from pyspark.sql import functions as F

    rows = spark.createDataFrame([("\t Ada L \n",), (" \n\t",), (None,)], "name string").select(trimmed_or_null(F.col("name")))
    assert [r[0] for r in rows.collect()] == ["Ada L", None, None]


def test_only_decimal_percents_are_limits():
    from plateqc.operators.specs import _parse_percent

    assert [_parse_percent(x) for x in ("-7.50%", "10%", " .5 ", "nan%", "1_0%", "inf", "%", None)] == [-7.5, 10.0, 0.5, None, None, None, None, None]
