"""Discover the themes discussed within each trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    array_position,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    get,
    least,
    length,
    lit,
    log,
    lower,
    sort_array,
    struct,
)

from moodline.functions.scores import mean_score
from moodline.functions.text import extract_words
from moodline.operators.rows import broadcast_if_small, top_per_group
from moodline.sources.folders import materialize

_MIN_WORD_LENGTH = 3


def discover_themes(
    posts: DataFrame,
    max_themes: int = 5,
    words: int = 5,
    min_posts: int = 3,
    min_lift: float = 3.0,
) -> DataFrame:
    """Group each tag's posts into up to ``max_themes`` themes, numbered from 1. Unmatched posts go to theme 0.

    Each theme is defined by an ``anchor``: a word that appears in at least ``min_posts`` of the tag's posts, has a lift
    of at least ``min_lift`` over other tags' posts, and is not a substring of the tag name. A post is assigned to the
    highest-ranked anchor it contains. Returns each theme's top ``words``, ``posts`` count, ``share`` and ``mean_score``.
    """
    long_words = F.filter(
        extract_words(col("tweet_body")), lambda word: length(word) >= _MIN_WORD_LENGTH
    )
    non_tag_words = array_except(long_words, extract_words(col("tag")))
    posts = materialize(
        posts.select("tag", "score", non_tag_words.alias("words")), "theme-posts"
    )
    tag_counts = materialize(
        posts.groupBy("tag").agg(count("*").alias("posts")), "theme-tags"
    )
    vocabulary = _Vocabulary(posts)

    candidates = vocabulary.lifts(posts, tag_counts, ["tag"]).filter(
        (col("count") >= min_posts)
        & (col("lift") >= min_lift)
        & ~lower("tag").contains(col("word"))
    )
    anchors = materialize(
        _select_top_words(candidates, ["tag"], max_themes).withColumnRenamed(
            "words", "anchors"
        ),
        "anchors",
    )
    anchor = get(array_intersect("anchors", "words"), 0)
    theme = coalesce(array_position("anchors", anchor), lit(0)).cast("int")
    assigned = posts.join(broadcast_if_small(anchors), "tag", "left").withColumns(
        {"theme": theme, "anchor": anchor}
    )

    key_cols = ["tag", "theme"]
    themes = assigned.groupBy(*key_cols, "anchor").agg(
        count("*").alias("posts"), mean_score().alias("mean_score")
    )
    themes = materialize(themes, "themes")
    is_theme_word = (col("count") >= least(col("posts"), lit(2))) & (
        col("lift") >= min_lift
    )
    top_words = _select_top_words(
        vocabulary.lifts(assigned, themes, key_cols).filter(is_theme_word),
        key_cols,
        words,
    )
    share = col("posts") / col("tag_posts")
    return (
        themes.join(top_words, key_cols, "left")
        .join(tag_counts.withColumnRenamed("posts", "tag_posts"), "tag")
        .select(
            *key_cols,
            "anchor",
            concat_ws(" ", "words").alias("words"),
            "posts",
            share.alias("share"),
            "mean_score",
        )
    )


class _Vocabulary:
    """Document frequency of each word across all posts."""

    def __init__(self, posts: DataFrame):
        self._all_posts = posts.count()
        occurrences = posts.select(explode("words").alias("word"))
        self._overall = materialize(
            occurrences.groupBy("word").agg(count("*").alias("overall")), "vocabulary"
        )

    def lifts(
        self, posts: DataFrame, group_sizes: DataFrame, group_cols: list[str]
    ) -> DataFrame:
        """Compute the ``count`` and ``lift`` of each word in each group.

        Lift is the fraction of the group's posts that contain the word, divided by the smoothed fraction among all
        other posts. The ``posts`` column of ``group_sizes`` gives the size of each group.
        """
        group_rate = col("count") / col("posts")
        background_rate = (col("overall") - col("count") + 1) / (
            self._all_posts - col("posts") + 1
        )
        return (
            posts.select(*group_cols, explode("words").alias("word"))
            .groupBy(*group_cols, "word")
            .count()
            .join(self._overall, "word")
            .join(
                broadcast_if_small(group_sizes.select(*group_cols, "posts")), group_cols
            )
            .withColumn("lift", group_rate / background_rate)
        )


def _select_top_words(lifts: DataFrame, group_cols: list[str], limit: int) -> DataFrame:
    """Return each group's top ``words`` by descending count * log(lift), which favors frequent, distinctive words."""
    ranked = top_per_group(
        lifts, group_cols, [(col("count") * log("lift")).desc(), "word"], limit
    )
    return ranked.groupBy(*group_cols).agg(
        sort_array(collect_list(struct("rank", "word")))["word"].alias("words")
    )
