"""The training corpus pipeline: from raw documents to shuffled shards.

Each stage takes the documents that its predecessor kept, and returns documents;
the last adds each one's shard and slot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.llm import decontamination, languages, mixing, near_duplicates, sharding
from moodwave.session import stored
from moodwave.sources.tables import read_table


def by_text(docs: DataFrame) -> DataFrame:
    """The documents with a key of their text as id, so that null and repeated ids get a decision per text."""
    return docs.withColumn("doc_id", F.xxhash64("text"))


def without_texts(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents whose text key is not among the ids of ``keys``."""
    return docs.alias("d").join(keys.alias("k"), F.xxhash64("d.text") == F.col("k.doc_id"), "left_anti")


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts and texts without a letter."""
    found = languages.identify_languages(by_text(docs), languages.train_language_model(docs))
    unknown = found.where(F.col("lang_pred") == languages.UNKNOWN).select("doc_id").distinct()
    return without_texts(docs, stored(unknown, "unknown-languages"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate component: the one with the smallest id, null last.

    Of rows that share this id, one text and one row of it stay.
    """
    found = near_duplicates.near_duplicates(by_text(docs), words=4, max_bits=4)
    component = found.select(F.col("doc_id").alias("text_key"), "component_id").distinct()
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_key")).groupBy("doc_id", "text_key").count()
    members = stored(rows.join(component, "text_key"), "near-duplicates")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")
    first = members.groupBy("component_id").agg(F.min_by(F.struct("doc_id", "text_key", "count"), order).alias("first")).select("first.*")
    first = stored(first, "first-of-components")

    def among(rows: DataFrame) -> DataFrame:
        same = F.col("d.doc_id").eqNullSafe(F.col("r.doc_id")) & (F.xxhash64("d.text") == F.col("r.text_key"))
        return docs.alias("d").join(rows.alias("r"), same, "left_semi")

    repeated = among(first.where("count > 1")).groupBy("doc_id", F.xxhash64("text")).agg(F.min(F.struct(*docs.columns)).alias("row"))
    return among(first.where("count = 1")).unionByName(repeated.select("row.*"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or edited; null texts hold none."""
    leaks = decontamination.benchmark_leaks(by_text(docs), read_table(spark, sf_dir, "benchmark"))
    return without_texts(docs, stored(leaks.select("doc_id").distinct(), "benchmark-leaks"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that the sources meet their target weights.

    Documents without a source are one source; those without words are as likely to stay as others.
    """
    mix = mixing.mix_sources(docs).where("copies > 0")
    return mix.select("row", F.explode(F.sequence(F.lit(1), F.col("copies")))).select("row.*")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every document its shard and slot in a reproducible global shuffle, in place of columns of these names."""
    return sharding.assign_shards(docs.drop("shard", "slot"), "doc_id", shards=40).select("row.*", "shard", "slot")


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each written and read again before the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
