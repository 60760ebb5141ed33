"""Archived results files read by column name.

Results are kept as Parquet (read by name, with schema merging across files)
or as headed CSV (read by each file's own header). Other extensions are
rejected, as the lot reporter only trusts files it can read by header.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateqc.sources.measurement_files import file_path, read_headed_csv

PARQUET_EXTENSIONS = (".parquet", ".pq")
CSV_EXTENSIONS = (".csv",)


def read_results(spark: SparkSession, paths: list[str], columns: dict[str, str]) -> tuple[DataFrame, DataFrame]:
    """Results rows with the requested ``columns`` (name -> type), plus ``results_file`` (the file name) and ``source_file``.

    ``paths`` are results files or folders of them, at any depth. Parquet files are read with schema merging and
    pruned to the requested columns; CSV files are bound by header name. Missing columns are null. The second
    DataFrame lists files left out, as ``(source_file, reason)``: of another type, or holding a line or value that
    does not fit. A file of another type that is named itself is an error.
    """
    folders = [p for p in paths if "." not in p.rstrip("/").rsplit("/", 1)[-1]]
    files = [p for p in paths if p not in folders]
    for path in files:
        if not path.lower().endswith(PARQUET_EXTENSIONS + CSV_EXTENSIONS):
            raise ValueError(f"unsupported results file type: {path}")
    frames = []
    rejects = spark.createDataFrame([], "source_file string, reason string")
    csv = [p for p in files if p.lower().endswith(CSV_EXTENSIONS)]
    for found, recursive in ((csv, False), (folders, True)):
        if found:
            rows, unfit = read_headed_csv(spark, found, columns, "*.[cC][sS][vV]", recursive, missing_as_null=True)
            frames.append(rows.drop("modified_at", "row_ord"))
            rejects = rejects.union(unfit)
    parquet = [p for p in files if p not in csv]
    if folders:
        source = F.col("_metadata.file_path")
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folders).select(file_path(source).alias("source_file"))
        kind = F.lower("source_file")
        is_one_of = lambda endings: reduce(or_, (kind.endswith(e) for e in endings))
        rejects = rejects.union(listed.where(~is_one_of(PARQUET_EXTENSIONS + CSV_EXTENSIONS)).select("source_file", F.lit("unsupported_type")))
        if not listed.where(is_one_of(PARQUET_EXTENSIONS)).isEmpty():
            parquet += folders
    if parquet:
        reader = spark.read.options(mergeSchema=True, recursiveFileLookup=True, pathGlobFilter="*.{parquet,pq,PARQUET,PQ}")
        df = reader.parquet(*parquet)
        frames.append(df.select(
            file_path(F.col("_metadata.file_path")).alias("source_file"),
            *[(F.col(f"`{n}`") if n in df.columns else F.lit(None)).cast(t).alias(n) for n, t in columns.items()],
        ))
    if not frames:
        raise ValueError("no results files given")
    return reduce(DataFrame.unionByName, frames).withColumn("results_file", F.substring_index("source_file", "/", -1)), rejects
