"""Queries that run each corpus operator on its full table with production settings. Each takes ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_join,
    coalesce,
    col,
    crc32,
    format_string,
    length,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
)

from moodline.llm import (
    decontamination,
    languages,
    licenses,
    mixing,
    neighbours,
    pseudonyms,
    sharding,
    simhash,
    substrings,
    toxicity,
)
from moodline.llm.tables import is_held_out, read_corpus_table, read_documents

SHINGLE_WORDS = 3
MAX_BIT_DISTANCE = 3
VECTOR_SCALE = 256
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
REPEAT_BYTES = 50
BENCHMARK_WINDOW = 10
SOURCE_WEIGHTS = (5, 2, 1)
MAX_EPOCHS = 3
MIN_LANGUAGE_SCORE = 0.1
SHARD_WEIGHTS = (1,) * 16
TOXICITY_THRESHOLD = 0.3
SECRET_CONFIG_KEY = "spark.moodline.pseudonyms.secret"
# This fallback is public and provides no security. It lets the query run when no secret is configured.
EXAMPLE_SECRET = "example"


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its connected component of near-duplicates."""
    docs = read_documents(spark, data_dir)
    groups = simhash.near_duplicate_groups(docs, SHINGLE_WORDS, MAX_BIT_DISTANCE)
    return groups.select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th id, return the five other embeddings with the highest quantized inner product."""
    vector = neighbours.quantize(col("embedding"), VECTOR_SCALE)
    vectors = read_corpus_table(spark, data_dir, "embeddings").select(
        "vec_id", vector.alias("vector")
    )
    return neighbours.top_neighbours(
        vectors.filter(col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and spans each document duplicates from documents with smaller ids, and hash the remaining text."""
    zero = lit(0).cast("long")
    return substrings.find_repeats(
        read_documents(spark, data_dir), REPEAT_BYTES
    ).select(
        "doc_id",
        coalesce(octet_length("text"), zero).alias("n_bytes"),
        aggregate(
            "spans", zero, lambda total, span: total + span["stop"] - span["start"]
        ).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document in a corpus-sized mix with round-robin source weights 5, 2 and 1."""
    docs = read_documents(spark, data_dir)
    mix = mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS), max_epochs=MAX_EPOCHS
    )
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate mentions of the four common licenses in each document, and list all licenses detected in it."""
    return licenses.scan_licenses(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        col("n_named").alias("n_base"),
        "first_word",
        "last_word",
        array_join("named_labels", ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using a model trained without the 25% held-out split."""
    docs = read_documents(spark, data_dir)
    predictions = languages.identify_languages(
        docs, languages.fit_languages(docs.filter(~is_held_out()))
    )
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def rendezvous_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot with 16 shards, and its shard after scaling out to 17."""
    text_bytes = coalesce(col("text"), lit("")).cast("binary")
    records = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(text_bytes).cast("long") + 1).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    scaled_out_shard = sharding.shard_for_key(col("doc_id"), (*SHARD_WEIGHTS, 1))
    return sharding.assign_shards(records, SHARD_WEIGHTS).select(
        *records.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        scaled_out_shard.alias("grown_shard"),
    )


def pseudonymized_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize PII in each text using the session's secret, and report the number and kinds of replacements."""
    secret = spark.conf.get(SECRET_CONFIG_KEY, EXAMPLE_SECRET)
    return pseudonyms.pseudonymize(read_documents(spark, data_dir), secret).select(
        "doc_id",
        "text",
        size("pseudonyms").cast("long").alias("n_replaced"),
        array_join(sort_array(array_distinct("pseudonyms.kind")), ",").alias("kinds"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability using a model trained without labels from the 25% held-out split."""
    docs = read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(
        docs, toxicity.fit_toxicity(docs, labels.filter(~is_held_out()))
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by a benchmark n-gram, and hash the ids of the matching items."""
    docs = read_documents(spark, data_dir)
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark, BENCHMARK_WINDOW).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )
