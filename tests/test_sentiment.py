"""Test the sentiment scoring rules using the small synthetic lexicon from ``odd_tables``."""

import math
import random

import pytest
from pyspark.sql.functions import col

from moodline.operators.sentiment import Scorer
from moodline.plans.scoring import score_sentiment_full
from moodline.sources.lexicons import load_scorer, read_lexicon_file
from moodline.sources.tables import read_table
from tests import plain_python
from tests.odd_tables import EdgeCaseTableGenerator

VALENCE_SUMS = {
    "": 0,
    "kickoff at noon!!!": 0,
    "good game": 2,
    "very good game": 2 + 0.293,
    "very much good": 2 + 0.293 * 0.95,
    "very much too good": 2 + 0.293 * 0.9,
    "very much too far good": 2,
    "slightly bad call": -2.5 + 0.293,
    "slightly meh": -0.1 + 0.293,
    "not good at all": 2 * -0.74,
    "isn't very bad": (-2.5 - 0.293) * -0.74,
    "GREAT result today": 3 + 0.733,
    "GREAT RESULT": 3,
    "GREAT 4": 3 + 0.733,
    "love it!!!!!!": 3.25 + 4 * 0.292,
    "hate this?": -2.75,
    "hate this??": -2.75 - 0.36,
    "hate this?????": -2.75 - 0.96,
    "great awful!!!": 0,
    "good start but awful finish but good": 2 * 0.5 - 3 * 1.5 + 2 * 1.5,
    "see you there :)": 1.5,
    '"good," she said': 2,
    "kind of": 0,
    "kind words": 2.4,
    "super good": 2,
    "XD": 0,
    "yes😀": 2,
    "👎": -2.5 - 0.292,
}
SPECIAL_CASE_VALENCE_SUMS = {
    "oh Good grief": -1.6,
    "he has not lost the plot": -2.7 * -0.74,
    "they LOST THE PLOT.": -2.7 - 0.733,
    "good griefs": 2,
    "a great deal": 3,
    "no good": 2 * -0.74,
    "no real love": -1.2 + 3.25 * -0.74,
    "no": -1.2,
    "the least good": 2 * -0.74,
    "at least good": 2,
    "never so good": (2 + 0.293) * 1.25,
    "never been this good": 2 * 1.25,
    "never good": 2 * -0.74,
    "without doubt good": 2,
    "without a doubt good": 2,
    "without love": 3.25 * -0.74,
    "VERY good game": 2 + 0.293 + 0.733,
}


def scores(frame, scorer, texts) -> dict:
    return dict(
        scorer.score(
            frame("text string", [(text,) for text in texts]), col("text")
        ).collect()
    )


def normalize_scores(valence_sums: dict) -> dict:
    return {
        text: round(total / math.sqrt(total * total + 15), 4)
        for text, total in valence_sums.items()
    }


@pytest.fixture(scope="module")
def random_texts():
    generator = EdgeCaseTableGenerator(seed=5)
    return [generator.text(14) for _ in range(3000)]


def test_base_scoring_rules(frame, scorer):
    assert scores(frame, scorer, [*VALENCE_SUMS, None]) == {
        **normalize_scores(VALENCE_SUMS),
        None: None,
    }


def test_special_case_scoring_rules(spark, frame, odd_data):
    valence_sums = {**VALENCE_SUMS, **SPECIAL_CASE_VALENCE_SUMS}
    assert scores(
        frame, load_scorer(spark, odd_data, special_cases=True), valence_sums
    ) == normalize_scores(valence_sums)


def test_scores_match_reference_implementation(frame, scorer, random_texts):
    assert scores(frame, scorer, random_texts) == {
        text: plain_python.score(text) for text in random_texts
    }


def test_special_cases_match_reference_implementation(spark, frame, odd_data):
    words = "no or never so SO this without doubt at very least not good GOOD grief lost the plot bad but".split()
    rng = random.Random(0)
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 9))) for _ in range(8000)]
    actual = scores(frame, load_scorer(spark, odd_data, special_cases=True), texts)
    assert actual == {
        text: plain_python.score(text, special_cases=True) for text in texts
    }


def test_every_status_is_cleaned_and_scored_with_special_cases(
    spark, odd_rows, odd_data
):
    bodies = {
        status["seq"]: plain_python.body(status) for status in odd_rows["statuses"]
    }
    assert dict(score_sentiment_full(spark, odd_data).collect()) == {
        seq: (
            None
            if body is None
            else plain_python.score(plain_python.clean_text(body), special_cases=True)
        )
        for seq, body in bodies.items()
    }


@pytest.mark.parametrize("special_cases", [False, True])
def test_joined_and_inlined_lexicons_give_same_scores(
    spark, frame, odd_data, random_texts, special_cases
):
    lookup_tables = [
        read_table(spark, odd_data, name)
        for name in ("lexicon", "rule_words", "emoji_names")
    ]
    texts = [*random_texts[:300], *SPECIAL_CASE_VALENCE_SUMS, "", None]
    joined_scores = scores(
        frame, Scorer(*lookup_tables, special_cases, max_inline_entries=3), texts
    )
    assert joined_scores == scores(frame, Scorer(*lookup_tables, special_cases), texts)


def test_long_text_is_scored_without_truncation(frame, scorer):
    text = "great awful " * 50_000 + "." * 50_000 + " \t" * 50_000 + "so good"
    assert scores(frame, scorer, [text]) == normalize_scores({text: 2.293})


def test_explain_returns_valence_per_word(frame, scorer):
    row = scorer.explain(
        frame("text string", [("Not good, but GREAT",)]), col("text")
    ).first()
    assert row.words == ["not", "good", "but", "great"]
    assert row.valences == [
        None,
        pytest.approx(2 * -0.74 * 0.5),
        None,
        pytest.approx(3.733 * -0.74 * 1.5),
    ]


def test_lexicon_file_is_read_with_quoting_disabled(spark, tmp_path):
    (tmp_path / "words.txt").write_text(
        'fine\t0.8\t0.6\t[1, 0]\n":(\t-2\nok\t1\nok\t2\nno valence\n\n'
    )
    lexicon = read_lexicon_file(spark, str(tmp_path / "words.txt"))
    assert dict(lexicon.collect()) == {"fine": 0.8, '":(': -2.0, "ok": 1.5}


def test_built_in_lexicon_scores_everyday_english(spark, frame):
    valence_sums = {
        "really not bad": -2 * -0.74 + 0.293 * 0.95,
        "over the moon": 3,
        "😠": -2,
    }
    assert scores(
        frame, load_scorer(spark, special_cases=True), valence_sums
    ) == normalize_scores(valence_sums)
