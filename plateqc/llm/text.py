"""Helpers that the text operators share."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Characters that separate words.
WHITE_SPACE = r"[\x20\x09-\x0D]+"

#: Rows handed to a Python function at once, so that long texts do not pile up.
ROWS_AT_ONCE = 1000


def shared_checkpoints(spark: SparkSession) -> None:
    """Makes checkpoint() usable. A cluster names its shared folder in spark.checkpoint.dir, which stays as it is;
    only a session without one, such as a local test, gets a temporary folder."""
    context = spark.sparkContext
    if not spark.conf.get("spark.checkpoint.dir", None) and not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))


def stored(rows: DataFrame) -> DataFrame:
    """The rows, computed once and written to the shared checkpoint folder."""
    shared_checkpoints(rows.sparkSession)
    return rows.checkpoint()


def map_columns(rows: DataFrame, schema: str, function: Callable[..., dict[str, list]]) -> DataFrame:
    """function gets the columns of up to ROWS_AT_ONCE rows as lists and returns the columns of schema."""
    wanted = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                columns = function(*(column.to_pylist() for column in part.columns))
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in wanted], schema=wanted)

    return rows.mapInArrow(run, schema)


def word_list(text: Column) -> Column:
    """The words of a text between white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), WHITE_SPACE), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """body(value), with value computed once for each row although body names it several times."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def pack(values: np.ndarray) -> bytes:
    """Whole numbers as compressed bytes; those of equal weight stand together."""
    kind = values.astype(np.uint32 if values.itemsize == 4 or not len(values) or values.max() < 1 << 32 else np.uint64)
    return kind.itemsize.to_bytes(1, "big") + len(kind).to_bytes(8, "big") + pa.compress(np.ascontiguousarray(kind.view(np.uint8).reshape(-1, kind.itemsize).T), "zstd", asbytes=True)


def unpack(data: bytes) -> np.ndarray:
    """The numbers of pack(), unsigned."""
    size, count = data[0], int.from_bytes(data[1:9], "big")
    planes = np.frombuffer(pa.decompress(data[9:], size * count, "zstd", asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(size, count).T).view(f"u{size}").reshape(-1)
