"""The operators applied to whole tables, with their production settings."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodwave.llm import (archives, centroids, conversations, decontamination, divergence, languages, masked_lm, metric_search,
                          mixing, near_duplicates, packing, repeated_passages, sharding)
from moodwave.sources.tables import read_table


def identified_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of the labelled ones.

    ``held_out`` marks the fifth, by a hash of the id, whose labels train nothing.
    """
    docs = read_table(spark, root, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = languages.train_language_model(docs.where(~held_out))
    found = languages.identify_languages(docs, model)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "ambiguous")


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = near_duplicates.near_duplicates(read_table(spark, root, "documents"), words=4, max_bits=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def leaked_benchmark_items(spark: SparkSession, root: str) -> DataFrame:
    """Every document with each benchmark item that it holds, exact or edited."""
    return decontamination.benchmark_leaks(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of 150% of the corpus takes from each document."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"))
    return mix.select("row.doc_id", "size", "source_size", "target",
                      (F.col("copies") * F.col("size")).cast("long").alias("taken"))


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document in a reproducible shuffle over 40 shards."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("long").alias("size"),
        F.crc32("text").alias("text_crc32"))
    placed = sharding.assign_shards(docs, "doc_id", shards=40)
    return placed.select("row.*", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Words left of every document once passages of earlier documents are removed."""
    found = repeated_passages.remove_repeats(read_table(spark, root, "documents"))
    return found.select("doc_id", "n_words", "n_removed", "kept_sha256")


def rendered_conversations(spark: SparkSession, root: str) -> DataFrame:
    """Every maximal logged conversation in chat markup."""
    return conversations.render_conversations(read_table(spark, root, "conversations"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 greatest inner products of every twentieth embedding with all others.

    Components are taken as whole sixty-fourths; vectors with a null or non-finite component are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    vectors = read_table(spark, root, "embeddings").where(finite).select("vec_id", whole.alias("vector"))
    return metric_search.greatest_products(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to WARC bundles and return what reading them back gives."""
    index = archives.write_archives(read_table(spark, root, "pages"), archives.archive_folder(spark))
    return archives.read_archives(index).drop("payload")


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Masked pseudo-likelihood of every document under a network trained on all of them."""
    return masked_lm.score_documents(read_table(spark, root, "documents"))


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 2,048 tokens.

    The tokenizer ``word_bpe_49k.json`` lies in the folder that the environment variable TOKENIZER_DIR names; the
    driver alone reads it.  ``ids_crc32`` is a checksum of the piece's token ids.
    """
    tokenizer = Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text()
    packed = packing.pack_documents(read_table(spark, root, "documents"), tokenizer, end=1, length=2048)
    return packed.select("doc_id", "start", F.floor(F.octet_length("ids") / 4).alias("length"), F.crc32("ids").alias("ids_crc32"),
                         "doc_tokens", "sequence_id", "offset")


def diverging_sources(spark: SparkSession, root: str) -> DataFrame:
    """How far apart the sources of each language are, and which terms set each of them apart."""
    return divergence.source_divergence(read_table(spark, root, "documents"))


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Cluster of every embedding with 64 finite components, after five rounds from 40 vectors chosen by a hash.

    Components are taken as whole parts of 256; those beyond the greatest size that distances can hold count as that size.
    """
    most = centroids.GREATEST
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = F.transform("embedding", lambda x: F.greatest(F.least(F.floor(x.cast("double") * 256), F.lit(most)), F.lit(-most)))
    vectors = read_table(spark, root, "embeddings").where((F.size("embedding") == 64) & finite).select("vec_id", whole.alias("vector"))
    found = centroids.cluster_vectors(vectors, width=64, k=40, rounds=5, order="sha2(concat('2:', vec_id), 256)")
    return found.withColumn("centroid_sha256", F.sha2(F.array_join("centroid", ","), 256)).drop("centroid")
