"""Lexicon diagnostics: word contributions, out-of-vocabulary words, and agreement with human ratings."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    get,
    inline,
    lit,
    posexplode,
    sort_array,
    struct,
    transform,
    when,
    zip_with,
)

from moodline.functions.scores import (
    POLARITIES,
    count_and_units,
    mean_of_units,
    mean_score,
    polarity,
)
from moodline.functions.text import clean
from moodline.operators.sentiment import Scorer


def word_contributions(posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the occurrence count, post count and total valence for each tag and lexicon word.

    Valences reflect every scoring rule except punctuation emphasis.
    """
    tokens = zip_with(
        "words",
        "valences",
        lambda word, value: struct(word.alias("word"), value.alias("value")),
    )
    sorted_tokens = sort_array(
        F.filter(tokens, lambda token: token["value"].isNotNull())
    )
    occurrences = scorer.explain(posts, clean("tweet_body")).select(
        "tag", sorted_tokens.alias("uses")
    )
    flagged_tokens = transform(
        "uses",
        lambda token, i: token.withField(
            "first", ~token["word"].eqNullSafe(get("uses", i - 1)["word"])
        ),
    )
    # Sum as decimals so the result does not depend on row order.
    total = F.sum(col("value").cast("decimal(18, 12)")).cast("double")
    return (
        occurrences.select("tag", inline(flagged_tokens))
        .groupBy("tag", "word")
        .agg(
            count("*").alias("uses"),
            count_if("first").alias("posts"),
            total.alias("total_valence"),
        )
    )


def unknown_words(posts: DataFrame, scorer: Scorer, limit: int = 500) -> DataFrame:
    """Return the top out-of-vocabulary words of three or more letters by post count, with their mean post score."""
    explained = scorer.explain(posts, clean("tweet_body"))
    words = explained.select("score", explode(array_distinct("words")).alias("word"))
    top_words = (
        words.filter(col("word").rlike(r"\A\p{L}{3,}\z"))
        .groupBy("word")
        .agg(count("*").alias("posts"), mean_score().alias("mean_score"))
        .join(scorer.known_words(), "word", "left_anti")
        .orderBy(desc("posts"), "word")
        .limit(limit)
    )
    sorted_rows = sort_array(
        collect_list(struct(-col("posts"), "word", "posts", "mean_score"))
    )
    ranked = top_words.agg(sorted_rows.alias("top")).select(
        posexplode("top").alias("index", "row")
    )
    return ranked.select(
        (col("index") + 1).alias("rank"), "row.word", "row.posts", "row.mean_score"
    )


def polarity_confusion_matrix(rated_posts: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the 3x3 confusion matrix of human-rated versus scored polarity, including empty cells."""
    scored_posts = scorer.clean_and_score(
        rated_posts.dropna(subset=["rating", "tweet_body"])
    )
    totals = scored_posts.groupBy(
        polarity(col("rating")).alias("rated"), polarity(col("score")).alias("scored")
    ).agg(*count_and_units("posts"))

    def build_cell(rated: str, scored: str) -> Column:
        in_row = col("rated") == rated
        in_cell = in_row & (col("scored") == scored)
        post_count = coalesce(F.sum(when(in_cell, col("posts"))), lit(0))
        return struct(
            lit(rated).alias("rated"),
            lit(scored).alias("scored"),
            post_count.alias("posts"),
            (post_count / F.sum(when(in_row, col("posts")))).alias("share"),
            mean_of_units(F.sum(when(in_cell, col("units"))), post_count).alias(
                "mean_score"
            ),
        )

    cells = array(*(build_cell(*pair) for pair in product(POLARITIES, repeat=2)))
    return totals.agg(cells.alias("cells")).select(inline("cells"))
