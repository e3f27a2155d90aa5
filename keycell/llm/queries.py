"""Queries over the tables of a corpus folder: each applies one operator to a whole table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keycell.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    near_duplicates,
    quality,
    sharding,
    source_divergence,
    token_counts,
    toxicity,
    vector_codes,
    warc,
)
from keycell.llm.shared import mark_listed, saved
from keycell.tables.storage import run_folder


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def bpe_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token count, digest of the token ids and digest of the decoded text of each document."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    ids = F.concat_ws(",", F.col("token_ids").cast("array<string>"))
    return bpe.bpe_round_trip(docs).select(
        "doc_id",
        F.size("token_ids").cast("bigint").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words of each document that lie in benchmark passages, and the items they come from."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    leaks = decontamination.find_leaks(docs, _table(spark, data_dir, "benchmark"))
    return leaks.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.concat_ws(",", "item_ids"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def document_token_counts(spark: SparkSession, data_dir: str, limit: int = 4096) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds a context of ``limit`` tokens.

    The cache of counts begins empty and lies in the shared work folder.
    """
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    counted = token_counts.count_tokens(
        docs.withColumn("n_bytes", size), cache=run_folder(spark, "token-counts")
    )
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def shuffled_shards(spark: SparkSession, data_dir: str, n_shards: int = 24) -> DataFrame:
    """Documents in a uniformly random order, in shards whose row counts differ by one at most."""
    shards = sharding.shuffle_into_shards(_table(spark, data_dir, "documents"), n_shards, seed=17)
    return shards.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        F.col("slot").cast("bigint").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_archive_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed WARC archives and list the records read back from them."""
    folder = run_folder(spark, "archives")
    warc.write_archives(_table(spark, data_dir, "pages"), folder)
    return warc.read_archives(spark, folder).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 % of their five-word shingles, by their least doc_id."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return near_duplicates.link_near_duplicates(docs, percent=85).select(
        "doc_id", "n_shingles", "component_id", "kept"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics of each document and whether the quality rules keep it."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.apply_quality_rules(docs).select("doc_id", *quality.STATISTICS, "base_failed", "kept")


def quality_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much more each document reads like those labelled as good than like the whole corpus."""
    good = _table(spark, data_dir, "labels").filter("quality = 1").select("doc_id")
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    marked = mark_listed(docs, good, "doc_id", "target")
    return language_model.cross_entropy_difference(marked).drop("target")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of each document; a fifth of the ids is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = _table(spark, data_dir, "labels").filter(~held_out)
    model = toxicity.train_toxicity(docs, labels)
    return toxicity.score_toxicity(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= 0.5).cast("int").alias("predicted"),
        "threshold",
        "toxic",
    )


def term_divergence_of_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ in their terms, and the terms that set each apart."""
    return source_divergence.source_divergence(_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of each document; a quarter of the ids is held out from training."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language_id.train_languages(docs.filter(~held_out))
    return language_id.identify_language(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def compressed_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight-byte codes of all embeddings, and the error of each and of all with the same label."""
    vectors = _table(spark, data_dir, "embeddings").select("vec_id", "label", "embedding")
    books = vector_codes.learn_codebooks(vectors)
    coded, _ = saved(vector_codes.encode_vectors(vectors, books), "vector-codes")
    errors = coded.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error",
        F.lit(vector_codes.codebook_digest(books)).alias("codebooks_sha256"),
    )
