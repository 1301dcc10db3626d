"""CLI commands for corpus preparation. Function names are used as command names, and docstrings as help text.

Each command takes a DataFrame of documents and writes to a new directory, so the steps can be chained.
"""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame

from moodline.llm import (
    decontamination,
    languages,
    licenses,
    mixing,
    pseudonyms,
    sharding,
    simhash,
    substrings,
    toxicity,
)


def learn_languages(docs: DataFrame, args: Namespace) -> None:
    """Train a language identification model on the text and lang columns, and save it."""
    languages.save_model(docs.sparkSession, languages.fit_languages(docs), args.output)


def keep_languages(docs: DataFrame, args: Namespace) -> None:
    """Filter documents by language using a saved model."""
    model = languages.load_model(docs.sparkSession, args.model)
    supported = {language for family in model.families for language in family}
    if not supported.issuperset(args.languages or ()):
        raise SystemExit(f"The model knows only the languages {sorted(supported)}.")
    languages.filter_by_language(
        docs, model, args.min_score, args.languages
    ).write.parquet(args.output)


def learn_toxicity(docs: DataFrame, args: Namespace) -> None:
    """Train a toxicity model on the labelled documents, and save it."""
    spark = docs.sparkSession
    toxicity.save_model(
        spark, toxicity.fit_toxicity(docs, spark.read.parquet(args.labels)), args.output
    )


def drop_toxic(docs: DataFrame, args: Namespace) -> None:
    """Drop documents that a saved model classifies as toxic."""
    model = toxicity.load_model(docs.sparkSession, args.model)
    toxicity.drop_toxic(docs, model, args.toxic_from).write.parquet(args.output)


def drop_licensed(docs: DataFrame, args: Namespace) -> None:
    """Drop documents that name or quote any of the given licenses."""
    licenses.drop_licensed(docs, args.licenses).write.parquet(args.output)


def drop_near_copies(docs: DataFrame, args: Namespace) -> None:
    """Keep one document from each group of near-duplicates."""
    simhash.drop_near_duplicates(docs, args.shingle_words, args.max_bits).write.parquet(
        args.output
    )


def remove_repeats(docs: DataFrame, args: Namespace) -> None:
    """Remove substrings that also occur in a document with a lower id, and record their spans."""
    substrings.remove_repeats(docs, args.min_bytes).write.parquet(args.output)


def decontaminate(docs: DataFrame, args: Namespace) -> None:
    """Drop documents that contain benchmark text, or remove only the matching spans."""
    remove = (
        decontamination.cut_contaminated_spans
        if args.cut
        else decontamination.drop_contaminated
    )
    remove(
        docs, docs.sparkSession.read.parquet(args.benchmark), args.window
    ).write.parquet(args.output)


def pseudonymize(docs: DataFrame, args: Namespace) -> None:
    """Replace PII with format-preserving pseudonyms, and record the replacements."""
    pseudonyms.pseudonymize(docs, args.secret_file.read_text().strip()).write.parquet(
        args.output
    )


def mix(docs: DataFrame, args: Namespace) -> None:
    """Mix sources by weight, as whole documents or as fixed-size blocks in training order."""
    weights = docs.sparkSession.createDataFrame(
        args.weights, "source string, weight double"
    )
    plan = mixing.mix_sources(
        docs, weights, args.budget, args.max_epochs, args.block_words, args.seed
    )
    (mixing.mixed_blocks if args.as_blocks else mixing.mixed_documents)(
        docs, plan
    ).write.parquet(args.output)


def shard(docs: DataFrame, args: Namespace) -> None:
    """Write the documents to one directory per shard."""
    sharding.write_shards(sharding.assign_shards(docs, [1] * args.shards), args.output)
