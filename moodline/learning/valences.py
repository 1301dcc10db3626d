"""Learn a sentiment lexicon from rated posts, so that slang and new words also get a valence."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    replace,
    when,
)

from moodline.functions.text import clean, extract_words
from moodline.learning.features import NEGATION_PREFIX, mark_negated
from moodline.learning.ridge import fit_ridge
from moodline.sources.folders import materialize

MAX_VALENCE = 4.0


def learn_valences(
    rated_posts: DataFrame, min_posts: int = 5, penalty: float = 3.0
) -> DataFrame:
    """Estimate the effect on the rating of each word in at least ``min_posts`` posts, controlling for other words.

    All words, including rare ones, are fitted jointly by ridge regression. The scorer applies negation itself, so a
    word's negated occurrences get a separate weight, which contributes with the opposite sign.
    """
    terms = array_distinct(mark_negated(extract_words(clean("tweet_body"))))
    valid_posts = rated_posts.dropna(subset=["rating", "tweet_body"])
    examples = materialize(
        valid_posts.select(col("rating").alias("label"), terms.alias("terms")), "rated"
    )

    sign = when(col("term") == col("word"), 1).otherwise(-1)
    valence = F.sum(sign * col("uses") * col("weight")) / F.sum("uses")
    clipped_valence = least(greatest(valence, lit(-MAX_VALENCE)), lit(MAX_VALENCE))
    return (
        _term_counts(examples)
        .join(fit_ridge(examples, penalty), "term")
        .groupBy("word")
        .agg(F.sum("posts").alias("posts"), clipped_valence.alias("valence"))
        .filter(col("posts") >= min_posts)
    )


def _term_counts(examples: DataFrame) -> DataFrame:
    """Return each ``term``'s base ``word``, occurrence count (``uses``) and contribution to the word's ``posts``.

    A post that contains both the plain and negated forms of a word counts once.
    """
    should_count_post = (col("term") == col("word")) | ~array_contains(
        "terms", col("word")
    )
    return (
        examples.select("terms", explode("terms").alias("term"))
        .withColumn("word", replace("term", lit(NEGATION_PREFIX)))
        .groupBy("term", "word")
        .agg(count("*").alias("uses"), count_if(should_count_post).alias("posts"))
    )
