"""Choosing keywords, and tracking and tagging with them. The posts are made up for the tests."""

from datetime import UTC, datetime

from pyspark.sql.functions import col

from moodline import schemas
from moodline.functions.keywords import Keyword, is_tracked
from moodline.operators import statuses, trends

NAMES = ["#BigSaleDay", "#BigSale", "Launch Party", "Norway", "St. Öl"]


def tags(frame, keywords, texts_and_authors) -> dict:
    rows = [
        (0, None, "1", None, text, False, "en", {"screen_name": author})
        for text, author in texts_and_authors
    ]
    tagged_df = frame(schemas.STATUS_SCHEMA, rows).select(
        "text", "user.screen_name", statuses.best_tag(keywords)
    )
    return {(text, author): tag for text, author, tag in tagged_df.collect()}


def test_tag_is_highest_ranked_keyword_anywhere_in_status(spark, frame):
    expected = {
        ("st. öl beats NORWAY", "u"): "Norway",
        ("#bigsaleday", "u"): "#BigSaleDay",
        ("#BigSales", "u"): "#BigSale",
        (None, "norway_fan"): "Norway",
        ("St\r ÖL", "u"): "St. Öl",
        ("St\n Öl", "u"): None,
        ("St. Ol", "u"): None,
        ("party after the launch", "u"): None,
        ("nor", "way"): None,
    }
    assert (
        tags(frame, trends.build_validated_keywords(spark, NAMES), expected) == expected
    )


def test_invalid_regex_is_logged_and_matches_nothing_unless_literal(
    spark, frame, caplog
):
    posts = [("a (live show", "u"), ("axb", "u")]
    assert set(
        tags(frame, trends.build_validated_keywords(spark, ["(Live"]), posts).values()
    ) == {None}
    assert "'(Live', is no valid regular expression" in caplog.text
    literal_keywords = trends.build_validated_keywords(
        spark, ["(Live", "a.b"], literal=True
    )
    assert tags(frame, literal_keywords, posts) == dict(zip(posts, ["(Live", None]))


def test_is_tracked_requires_whole_word_match_for_every_term(spark, frame):
    expected = {
        "party after the #launch": True,
        "@NORWAY's": True,
        "x#bigsale!": True,
        "öl, st": True,
        "launch": False,
        "bigsale @bigsale #bigsales": False,
        "norway_ énorway norway2": False,
        "st ol": False,
        "?!": False,
        None: False,
    }
    tracked = is_tracked(
        col("text"),
        trends.build_validated_keywords(spark, [*NAMES, "?!"], literal=True),
    )
    assert (
        dict(
            frame("text string", [(text,) for text in expected])
            .select("text", tracked)
            .collect()
        )
        == expected
    )


def test_keywords_are_nonblank_names_in_top_five_of_earliest_trend_list(frame):
    def make_trend_list(place, day, *names):
        return (
            place,
            datetime(2024, 3, day, tzinfo=UTC),
            [name and {"name": name} for name in names],
        )

    trend_lists = frame(
        schemas.TREND_LIST_SCHEMA,
        [
            make_trend_list(1, 3, "z"),
            make_trend_list(1, 2, "a", "\xa0", None, "a", "e", "f"),
            make_trend_list(2, 1, "y"),
        ],
    )
    assert trends.get_tracked_keywords(trend_lists, 1) == [
        Keyword(1, "a"),
        Keyword(4, "a"),
        Keyword(5, "e"),
    ]
    assert trends.get_tracked_keywords(trend_lists, 3) == []
