"""Cleaning, and the hashtags, mentions and retweet markers of a text. All texts are made up for the tests."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from moodline.functions import text
from tests import plain_python

CLEANING_CASES = {
    "RT @bob: good  game #Cup https://t.example/x": " good game",
    "a\nb\n\nc  ": "a b c",
    "a\tb\r\nc": "a\tb\r c",
    "mail a@b.example now": "mail a now",
    "START @bob go": "STA go",
    "http://x.example ok": "http://x.example ok",
    "HTTPS://X.EXAMPLE": "HTTPS://X.EXAMPLE",
    "C# is # fine @ 5": "C# is # fine @ 5",
    "RT @ https": "RT @ https",
    "#tag\xa0good": "\xa0good",
    "good\t\xa0\x1f\u3000": "good",
    "good\u200b": "good\u200b",
    "#only": "",
    None: None,
}
TEXT_FRAGMENTS = st.sampled_from(
    [*text.WHITE_SPACE, *"  \n@#aé😀\u200b", "RT ", "RT @", "http", "https"]
)


def apply_to_texts(frame, column_fn, texts) -> dict:
    return dict(
        frame("text string", [(raw_text,) for raw_text in texts])
        .select("text", column_fn(col("text")))
        .collect()
    )


def test_cleaning_examples(frame):
    assert apply_to_texts(frame, text.clean, CLEANING_CASES) == CLEANING_CASES


@settings(max_examples=15, deadline=None, database=None)
@given(
    st.lists(
        st.lists(TEXT_FRAGMENTS, max_size=12).map("".join), min_size=40, max_size=40
    )
)
def test_cleaning_matches_reference_implementation(frame, texts):
    assert apply_to_texts(frame, text.clean, texts) == {
        raw_text: plain_python.clean_text(raw_text) for raw_text in texts
    }


def test_whitespace_matches_python_isspace(frame):
    characters = [chr(code_point) for code_point in range(0x3100)]
    assert set(text.WHITE_SPACE) == {
        character for character in characters if character.isspace()
    }
    assert apply_to_texts(frame, text.is_blank, characters) == {
        character: character.isspace() for character in characters
    }


def test_hashtags_are_distinct_and_lowercase(frame):
    expected = {"#A x#b_1 #a ##É #": ["#a", "#b_1", "#é"], "none": [], None: None}
    assert apply_to_texts(frame, text.hashtags, expected) == expected


def test_mentions_exclude_email_addresses(frame):
    expected = {"@Ann, a@b.example é@c @d@e @ann": ["ann", "c", "d"]}
    assert apply_to_texts(frame, text.mentions, expected) == expected


def test_retweet_parsing_requires_full_prefix(frame):
    expected = {
        "RT @Ann_1: hi": "ann_1",
        "RT @ann:hi": None,
        "rt @ann: hi": None,
        "x\nRT @ann: hi": None,
        "RT @é: hi": None,
    }
    assert apply_to_texts(frame, text.retweeted_account, expected) == expected
    assert apply_to_texts(frame, text.retweet_quote, ["RT @a: RT @b: hi\n"]) == {
        "RT @a: RT @b: hi\n": "RT @b: hi\n"
    }
