"""Five-stage pipeline that turns raw documents into a sharded training corpus.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. ``sf_dir`` is the
input table directory. All stages pass extra columns through and return an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from moodline.llm import decontamination, languages, mixing, queries, sharding, simhash
from moodline.llm.tables import is_held_out, read_corpus_table, read_documents
from moodline.sources.folders import materialize


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no detected language (e.g. null text or no letters) or a low-confidence prediction.

    The model is trained on the input's own labels. A null ``lang`` does not exclude a row, and duplicate rows get
    the same result.
    """
    model = languages.fit_languages(docs.filter(~is_held_out()))
    return languages.filter_by_language(docs, model, queries.MIN_LANGUAGE_SCORE)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls last) per near-duplicate group. Texts without words form one group."""
    return simhash.drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows whose text shares an n-gram with a benchmark item. Null and empty texts are kept."""
    benchmark = read_corpus_table(spark, sf_dir, "benchmark")
    return decontamination.drop_contaminated(docs, benchmark, queries.BENCHMARK_WINDOW)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row up to three times so that every source, including null, reaches its target weight.

    Texts without words are never sampled.
    """
    weights = mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS)
    return mixing.mixed_documents(
        docs, mixing.mix_sources(docs, weights, max_epochs=queries.MAX_EPOCHS)
    )


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns. Rows with the same id, including null, share a shard but not a slot."""
    return sharding.assign_shards(docs, queries.SHARD_WEIGHTS)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_weights),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``. Each result is written under ``spark.checkpoint.dir`` and read again."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
