"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes (spark, docs, folder of the tables) and returns the documents it keeps, or at last the sequences.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plateqc.llm import mixing, packing, personal_data, quality, queries, simhash, text


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the quality rules reject; their cutoffs come from the labelled documents among docs."""
    return quality.screen(docs, queries.table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return simhash.keep_one_of_each(docs)


def mask_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replaces personal data by its kind."""
    return personal_data.masked(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeats and leaves out documents so that domains, languages and sources have their weights."""
    return mixing.mixed(docs, queries.domain(), queries.MIXTURE)


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packs the documents into training sequences; a document taken twice is never twice in one."""
    same_document = F.xxhash64(F.coalesce(F.col("doc_id").cast("string"), "text"))  # one of the copies may be cut
    return packing.pack(docs, same_document, queries.SEQUENCE_WORDS)


STAGES = [
    ("quality rules", keep_good_quality),
    ("near duplicates", drop_near_duplicates),
    ("personal data", mask_personal_data),
    ("source mixture", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table. What a stage returns is written to the shared checkpoint folder
    and read again as the next one's input."""
    text.shared_checkpoints(spark)
    work = f"{spark.sparkContext.getCheckpointDir() or spark.conf.get('spark.checkpoint.dir')}/corpus-{uuid.uuid4().hex}"
    docs = queries.table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
