"""License detection by diagonal voting, as used in sequence alignment (Pearson and Lipman 1988).

Document and template word n-grams are joined on their hashes. Each match votes for its *diagonal*: its position in
the document minus its position in the template. A verbatim copy puts all votes on one diagonal, and each inserted or
deleted word shifts later votes to an adjacent one. Nearby diagonals are merged into a span, which is then verified
against the actual words. Only the matches are shuffled, never the texts.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    lag,
    least,
    lit,
    sequence,
    sort_array,
    stack,
    struct,
    transform,
    when,
    xxhash64,
)

from moodline.llm.license_texts import NAMES, NOTICES, Template
from moodline.llm.rows import left_join_lookup, document_key, unused_column_name
from moodline.llm.words import (
    WORD_PATTERN,
    count_words,
    normalize_bytes,
    extract_normalized_words,
)
from moodline.operators.rows import broadcast_if_small
from moodline.sources.folders import materialize


def find_license_spans(
    docs: DataFrame,
    templates: Sequence[Template] = NAMES + NOTICES,
    ngram_size: int = 3,
    max_drift: int = 4,
    min_score: float = 0.7,
) -> DataFrame:
    """Return one row per template match, with the ``document`` key, ``template`` index and license ``label``.

    ``start`` and ``stop`` are a half-open range over the normalized words. ``score`` is the fraction of words that the
    span and template share through matching n-grams, and must be 1 for an exact template. Diagonals up to ``max_drift``
    apart are merged. A template shorter than ``ngram_size`` words is a single n-gram; one with no words never matches.
    """
    sizes = sorted(
        {
            min(ngram_size, len(normalize_bytes(template.text.encode()).split()))
            for template in templates
        }
        - {0}
    )
    if not sizes:
        raise ValueError(
            "A scan needs a template with words, and k-grams of at least one word."
        )
    template_ngrams = _hash_ngrams(
        _build_template_table(docs.sparkSession, templates), sizes
    )
    template_ngrams = template_ngrams.filter(
        col("size") == least("length", lit(ngram_size))
    ).select(
        "hash",
        "template",
        "label",
        "exact",
        "length",
        col("at").alias("place"),
        _ngram_words().alias("expected"),
    )
    doc_ngrams = _hash_ngrams(
        docs.select(
            document_key().alias("document"),
            extract_normalized_words(col("text")).alias("words"),
        ),
        sizes,
    )
    hits = doc_ngrams.join(broadcast_if_small(template_ngrams), "hash")

    group_cols = ["document", "template", "label", "exact", "length"]
    vote = struct(
        "at", "place", "size", (_ngram_words() == col("expected")).alias("same_words")
    )
    diagonal = (col("at") - col("place")).alias("diagonal")
    diagonals = hits.groupBy(*group_cols, diagonal).agg(
        collect_set(vote).alias("votes")
    )

    window_spec = Window.partitionBy("document", "template").orderBy("diagonal")
    is_neighbour = ~col("exact") & (
        col("diagonal") - lag("diagonal").over(window_spec) <= max_drift
    )
    bands = (
        diagonals.withColumn("opens", when(is_neighbour, 0).otherwise(1))
        .withColumn("band", F.sum("opens").over(window_spec))
        .groupBy(*group_cols, "band")
        .agg(flatten(collect_list("votes")).alias("votes"))
    )
    return (
        _verify_bands(bands)
        .filter(col("score") >= when(col("exact"), 1.0).otherwise(min_score))
        .drop("exact")
    )


def scan_licenses(
    docs: DataFrame,
    names: Sequence[Template] = NAMES,
    notices: Sequence[Template] = NOTICES,
    **match_options,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and a summary of the ``find_license_spans`` matches for each input row.

    ``n_named`` counts the matches of ``names``; ``first_word`` and ``last_word`` are their first and last start
    positions, and ``named_labels`` lists their labels. ``labels`` also includes matches of ``notices``. Both arrays
    are sorted and distinct. ``score`` is the highest span score, or 0 if nothing matches.

    Null and empty texts have no words or labels, and long texts are not truncated. Each row's result depends only on
    its text, even for duplicate rows and null or duplicate ids. Empty input returns no rows.
    """
    is_name = col("template") < len(names)
    matches = find_license_spans(docs, [*names, *notices], **match_options).groupBy(
        col("document").alias("key")
    )
    matches = matches.agg(
        count_if(is_name).alias("n_named"),
        F.min(when(is_name, col("start"))).alias("first_word"),
        F.max(when(is_name, col("start"))).alias("last_word"),
        sort_array(collect_set(when(is_name, col("label")))).alias("named_labels"),
        sort_array(collect_set("label")).alias("labels"),
        F.max("score").alias("score"),
    )
    n_words = count_words(col("text"), WORD_PATTERN).alias("n_words")
    word_counts = docs.select("doc_id", document_key().alias("document"), n_words)
    scanned = (
        left_join_lookup(word_counts, col("document"), matches)
        .drop("document")
        .fillna({"n_named": 0, "score": 0.0})
    )
    return scanned.withColumns(
        {name: coalesce(name, array()) for name in ("named_labels", "labels")}
    )


def drop_licensed(
    docs: DataFrame,
    excluded_labels: Collection[str],
    templates: Sequence[Template] = NAMES + NOTICES,
) -> DataFrame:
    """Keep documents, unchanged, that match no license in ``excluded_labels``. Null and empty texts are kept.

    The texts are shuffled only if the set of document keys to drop is too large to broadcast.
    """
    known_labels = {template.label for template in templates}
    if not excluded_labels or not known_labels.issuperset(excluded_labels):
        raise ValueError(f"Choose among the labels {sorted(known_labels)}.")
    join_key = unused_column_name(docs, "key")
    spans = find_license_spans(
        docs, [template for template in templates if template.label in excluded_labels]
    )
    keys_to_drop = materialize(
        spans.select(col("document").alias(join_key)).distinct(), "licensed"
    )
    return docs.join(
        broadcast_if_small(keys_to_drop), document_key() == col(join_key), "left_anti"
    )


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template]
) -> DataFrame:
    payload = json.dumps(
        [
            asdict(template) | {"template": index}
            for index, template in enumerate(templates)
        ]
    )
    rows = from_json(
        lit(payload),
        "array<struct<template: int, label: string, text: string, exact: boolean>>",
    )
    table = spark.range(1, numPartitions=1).select(inline(rows))
    return table.withColumn("words", extract_normalized_words(col("text"))).withColumn(
        "length", F.size("words")
    )


def _hash_ngrams(texts: DataFrame, sizes: Sequence[int]) -> DataFrame:
    """Explode ``words`` into one row per n-gram, with its start position ``at``, its ``size`` and its ``hash``."""
    hashes = [
        xxhash64(*(get("words", col("at") + offset) for offset in range(size)))
        for size in sizes
    ]
    stacked = stack(
        lit(len(sizes)),
        *(part for size, value in zip(sizes, hashes) for part in (lit(size), value)),
    )
    starts = texts.withColumn("at", explode(sequence(lit(0), F.size("words"))))
    return starts.select("*", stacked.alias("size", "hash")).filter(
        col("at") + col("size") <= F.size("words")
    )


def _ngram_words() -> Column:
    return F.slice("words", col("at") + 1, col("size"))


def _verify_bands(bands: DataFrame) -> DataFrame:
    """Discard votes caused by hash collisions, then score each band by word coverage."""

    def get_covered_positions(start_field: str) -> Column:
        positions = transform(
            "votes",
            lambda vote: sequence(
                vote[start_field], vote[start_field] + vote["size"] - 1
            ),
        )
        return array_distinct(flatten(positions))

    verified = bands.withColumn(
        "votes", F.filter("votes", lambda vote: vote["same_words"])
    )
    spans = verified.withColumns(
        {
            "in_text": get_covered_positions("at"),
            "in_template": get_covered_positions("place"),
        }
    )
    start = array_min("in_text").cast("long")
    stop = array_max("in_text").cast("long") + 1
    score = least(F.size("in_text"), F.size("in_template")) / greatest(
        "length", stop - start
    )
    return spans.select(
        "document",
        "template",
        "label",
        "exact",
        start.alias("start"),
        stop.alias("stop"),
        score.alias("score"),
    )
