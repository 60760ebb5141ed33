"""The operators with production parameters over the tables of a folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plateqc.llm import licenses, minhash, mixing, neighbours, packing, personal_data, quality, repeats, simhash, toxicity

#: Tokens wanted of each domain and language; sources of a language weigh the same.
MIXTURE = {"domain": {"web": 0.6, "curated": 0.4}, "lang": {"en": 0.55, "de": 0.15, "fr": 0.15, "es": 0.15}}

#: Words of a training sequence.
SEQUENCE_WORDS = 2048


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def domain() -> Column:
    """Sources with a number below ten are crawled, the others curated."""
    return F.when(F.regexp_extract("source", r"^\D*(\d+)$", 1).rlike(r"^\d$"), "web").otherwise("curated")


def same_text() -> Column:
    """Cluster of exact copies."""
    return F.xxhash64("text")


def scan_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """The license notices in each document."""
    return licenses.scan(table(spark, folder, "documents"))


def remove_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats earlier text, and a digest of what is left."""
    left = repeats.remove_repeats(table(spark, folder, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def doc_remainder(divisor: int) -> Column:
    """Deals documents out by their id."""
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(divisor))


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's toxicity; a third of the labels is held out, the others train and calibrate."""
    third = doc_remainder(3)
    found = toxicity.score(table(spark, folder, "documents"), table(spark, folder, "labels"), third == 0, third == 2)
    return found.select("doc_id", (third == 1).alias("held_out"), "score", "predicted")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's counts and whether the quality rules keep it."""
    measures = quality.measured(table(spark, folder, "documents"))
    return quality.judge(measures, quality.fit_cutoffs(measures, table(spark, folder, "labels"))).drop("text_hash")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's fingerprint and the component of near duplicates it is in."""
    found = simhash.near_duplicates(table(spark, folder, "documents"))
    return found.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """The places of personal data in each document."""
    return personal_data.personal_data(table(spark, folder, "documents"))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How often each document enters the training mixture."""
    return mixing.mix(table(spark, folder, "documents"), domain(), MIXTURE)


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences without two copies of a text in one."""
    return packing.pack(table(spark, folder, "documents"), same_text(), SEQUENCE_WORDS)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's component of documents that share four fifths of their shingles, and whether it is kept."""
    return minhash.near_duplicates(table(spark, folder, "documents"))
