"""Column expressions shared by the quality-control operators.

Everything here returns a native Spark ``Column``: the expressions run inside
whole-stage code generation and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spot ids the imaging software writes for calibration spots; they are not readings.
IGNORED_SPOT_IDS = ("-1", "-2")

# Error marker the imaging software writes into the four diff columns.
SENTINEL_VALUE = -1000000.0
SENTINEL_COLUMNS = ("G_diff", "R_diff", "G_diff_perc", "R_diff_perc")

# Image type whose rows are judged; the comparison is case-sensitive.
INCUBATION = "incubation"
WELL_SPOT = "well_spot"
LEAK_SPOT = "leak_spot"

# Centre of the 96-well plate: regular wells, and the four leak spots that cover it.
CENTRE_WELLS = ("D6", "D7", "E6", "E7")
CENTRE_LEAK_SPOTS = ("C5,C6,D5,D6", "D5,D6,E5,E6", "C6,C7,D6,D7", "D6,D7,E6,E7")

# Leak-detector channels whose sensor centre mean is computed for every analyte.
CENTRE_CHANNELS_ANY_ANALYTE = ("51.9 LD G", "51.9 LD R")

# Ninth character of a batch id: imaging system, and the letter of the true batch.
SYSTEM_LETTERS = (
    ("ABCDE", "Stonehenge"),
    ("JKLMN", "Colosseum"),
    ("STUVW", "Acropolis"),
)
TRUE_BATCH_FROM = "JKLMNSTUVW"
TRUE_BATCH_TO = "ABCDEABCDE"


def nan_to_null(c: Column) -> Column:
    """Missing measures arrive as NaN or null; treat both as null."""
    return F.when(F.isnan(c), F.lit(None).cast("double")).otherwise(c)


def round4(c: Column) -> Column:
    """Round to four decimals, ties to even, the way NumPy rounds doubles."""
    return F.rint(c * F.lit(10000.0)) / F.lit(10000.0)


def percent_rate(numerator: Column, denominator: Column) -> Column:
    """``100 x numerator / denominator`` rounded to four places, 0.0 for an empty group."""
    return round4(
        F.when(denominator > 0, F.lit(100.0) * numerator / denominator).otherwise(F.lit(0.0))
    )


def strictly(value: Column, op: str | Column, limit: float | Column) -> Column:
    """Strict comparison against a limit; equality, null and NaN fail (never null)."""
    op_col = op if isinstance(op, Column) else F.lit(op)
    lim = limit if isinstance(limit, Column) else F.lit(float(limit))
    ok = F.when(op_col == "<", value < lim).when(op_col == ">", value > lim)
    return F.coalesce(F.when(~F.isnan(value), ok), F.lit(False))


def verdict(flag: Column) -> Column:
    """Boolean verdict as report text."""
    return F.when(flag, F.lit("PASS")).otherwise(F.lit("FAIL"))


def channel_base(spot_id: Column) -> Column:
    """Ink of a spot id: all trailing '.' and '0' characters are removed ('51.9.0' -> '51.9')."""
    return F.regexp_replace(spot_id, r"[.0]+$", "")


def channel_name(spot_id: Column, spot_type: Column, colour: Column) -> Column:
    """Channel key ``<ink>[ LD] <G|R>`` of one reading."""
    ld = F.when(spot_type == LEAK_SPOT, F.lit(" LD")).otherwise(F.lit(""))
    return F.concat(channel_base(spot_id), ld, F.lit(" "), colour)


def is_leak_channel(channel: Column) -> Column:
    return channel.contains(" LD ")


def is_centre(well: Column, channel: Column) -> Column:
    """Whether a reading lies in the plate centre (exact well text)."""
    return F.when(is_leak_channel(channel), well.isin(*CENTRE_LEAK_SPOTS)).otherwise(
        well.isin(*CENTRE_WELLS)
    )


def system_letter(batch_id: Column) -> Column:
    return F.substring(batch_id, 9, 1)


def true_batch(batch_id: Column) -> Column:
    """First eight characters plus the ninth with J-N and S-W mapped onto A-E."""
    mapped = F.concat(F.substring(batch_id, 1, 8), F.translate(system_letter(batch_id), TRUE_BATCH_FROM, TRUE_BATCH_TO))
    return F.when(F.length(batch_id) < 9, batch_id).otherwise(mapped)


def system_name(batch_id: Column) -> Column:
    """Imaging system encoded by the ninth character of a batch id, '' when unknown."""
    letter = system_letter(batch_id)
    expr = F.lit("")
    for letters, name in reversed(SYSTEM_LETTERS):
        expr = F.when(letter.isin(*letters), F.lit(name)).otherwise(expr)
    return F.when(batch_id.isNull(), F.lit(None).cast("string")).otherwise(expr)


def percent_value(text: Column) -> Column:
    """Parse a percent text such as '-7.50%' into a double (null when it does not parse)."""
    return F.regexp_replace(F.trim(text), "%$", "").try_cast("double")


def sensor_label_prefix(sensor_num: Column) -> Column:
    """Label prefix before the first underscore ('SO2_12' -> 'SO2')."""
    return F.substring_index(sensor_num, "_", 1)


def trimmed_or_null(text: Column) -> Column:
    """Operator names: surrounding white space removed, null when nothing is left."""
    t = F.regexp_replace(text, r"^\s+|\s+$", "")
    return F.when(F.length(t) > 0, t)


def iso_date_text(text: Column) -> Column:
    """A ``yyyy-M-d`` text (one- or two-digit month and day) as a date, null if invalid."""
    ok = text.rlike(r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$")
    return F.when(ok, F.try_to_date(text, "yyyy-M-d"))


# SQL text forms of the same expressions. Each output column is then created
# with a single ``F.expr`` call, which keeps plan construction cheap when a
# query builds hundreds of expressions.


def sql_list(values) -> str:
    return ", ".join("'" + str(v).replace("'", "''") + "'" for v in values)


def round4_sql(x: str) -> str:
    return f"(rint(({x}) * 10000.0D) / 10000.0D)"


def percent_rate_sql(num: str, den: str) -> str:
    return round4_sql(f"CASE WHEN {den} > 0 THEN 100.0D * {num} / {den} ELSE 0.0D END")


def strictly_sql(value: str, op: str, limit: float | str) -> str:
    """Strict comparison as SQL; ``op`` is '<' or '>' (text) or a column name holding it."""
    lim = repr(float(limit)) + "D" if isinstance(limit, (int, float)) else limit
    if op in ("<", ">"):
        test = f"({value}) {op} {lim}"
    else:
        test = f"CASE WHEN {op} = '<' THEN ({value}) < {lim} WHEN {op} = '>' THEN ({value}) > {lim} END"
    return f"coalesce(CASE WHEN NOT isnan({value}) THEN {test} END, false)"


def ink_sql(spot_id: str, spot_type: str) -> str:
    """Channel name without its colour, ``<ink>[ LD]``; the green and red readings of a row share it."""
    return (f"concat(regexp_replace({spot_id}, '[.0]+$', ''), "
            f"CASE WHEN {spot_type} = '{LEAK_SPOT}' THEN ' LD' ELSE '' END)")


def channel_name_sql(spot_id: str, spot_type: str, colour: str) -> str:
    return f"concat({ink_sql(spot_id, spot_type)}, ' ', {colour})"


def nan_to_null_sql(x: str) -> str:
    return f"CASE WHEN isnan({x}) THEN CAST(NULL AS DOUBLE) ELSE {x} END"


def is_centre_sql(well: str, channel: str) -> str:
    return (f"CASE WHEN {channel} LIKE '% LD %' THEN {well} IN ({sql_list(CENTRE_LEAK_SPOTS)}) "
            f"ELSE {well} IN ({sql_list(CENTRE_WELLS)}) END")
