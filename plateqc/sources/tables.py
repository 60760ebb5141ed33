"""Parquet tables of the plate workload, read by name from a tables folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "channel_specs",
    "measurements",
    "landed_files",
    "lot_results",
    "study_readings",
    "report_requests",
)


# Files up to which their names are sent to all executors: some ten megabytes of paths.
SHORT_LIST = 100_000


def only_files(rows: DataFrame, files: DataFrame, key: tuple[str, ...] = ("source_file",), drop: bool = False) -> DataFrame:
    """The rows of the listed files, or with ``drop`` those of all others.

    The list is counted first, so it should be stored. A short one goes to all executors, and the rows stay where they are."""
    count = files.count()
    if count == 0:
        return rows if drop else rows.limit(0)
    files = files.select(*key)
    return rows.join(F.broadcast(files) if count <= SHORT_LIST else files, list(key), "left_anti" if drop else "left_semi")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``; Spark prunes columns and pushes filters into the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
