"""Cleaning and scoring of one string at a time, written as simply as possible, to check the column versions with."""

import math
import re
import string

from tests.odd_tables import EMOJI_NAMES, LEXICON, RULE_WORDS

_KINDS = {term: kind for term, kind, _ in RULE_WORDS}
_IDIOMS = {term: valence for term, _, valence in RULE_WORDS if valence}
_DIRECTIONS = {"booster": 1, "dampener": -1}


def clean_text(text: str) -> str:
    kept, at = [], 0
    while at < len(text):
        end = at + next(
            (
                len(marker)
                for marker in ("RT @", "@", "https", "#")
                if text.startswith(marker, at)
            ),
            0,
        )
        if end > at and text[end : end + 1].strip():
            at = end + len(text[end:].split()[0])
            continue
        character = " " if text[at] == "\n" else text[at]
        if character != " " or kept[-1:] != [" "]:
            kept.append(character)
        at += 1
    return "".join(kept).rstrip()


def score(text: str, special_cases: bool = False) -> float:
    text = "".join(
        f" {EMOJI_NAMES[character]}" if character in EMOJI_NAMES else character
        for character in text
    )
    tokens = [
        run if len(run.strip(string.punctuation)) < 3 else run.strip(string.punctuation)
        for run in text.split()
    ]
    if special_cases:
        tokens = _join_idioms(tokens)
    total = round(
        sum(_compute_valence(tokens, at, special_cases) for at in range(len(tokens))), 9
    )
    if total:
        emphasis = (
            0.292 * min(text.count("!"), 4)
            + [0, 0, 0.36, 0.54, 0.96][min(text.count("?"), 4)]
        )
        total += math.copysign(emphasis, total)
    return round(total / math.sqrt(total * total + 15), 4)


def _join_idioms(tokens: list[str]) -> list[str]:
    if not tokens:
        return []
    size = max(
        (
            size
            for size in range(len(tokens) + 1)
            if " ".join(tokens[:size]).lower() in _IDIOMS
        ),
        default=1,
    )
    return [" ".join(tokens[:size]), *_join_idioms(tokens[size:])]


def _compute_valence(tokens: list[str], at: int, special_cases: bool) -> float:
    lexicon = LEXICON | _IDIOMS if special_cases else LEXICON
    words = [token.lower() for token in tokens]
    stress = [
        0.733 if token.isupper() and not all(map(str.isupper, tokens)) else 0
        for token in tokens
    ]
    before = words[:at][::-1]
    following = [*words, None][at + 1]
    if (
        words[at] not in lexicon
        or _KINDS.get(words[at]) in _DIRECTIONS
        or (words[at], following) == ("kind", "of")
    ):
        return 0.0
    if special_cases and words[at] == "no" and following in lexicon:
        return 0.0

    value = lexicon[words[at]] + math.copysign(stress[at], lexicon[words[at]])
    if special_cases and ("no" in before[:2] or before[:3:2] == ["or", "no"]):
        value *= -0.74
    for back, (word, weight) in enumerate(zip(before, (1, 0.95, 0.9))):
        if word not in lexicon:
            boost = 0.293 + (stress[at - back - 1] if special_cases else 0)
            value += (
                math.copysign(boost, value)
                * weight
                * _DIRECTIONS.get(_KINDS.get(word), 0)
            )
            value *= _get_negation_factor(before, back, special_cases)
    if "but" in words:
        value *= 0.5 if at < words.index("but") else 1.5
    return value


def _get_negation_factor(before: list[str], back: int, special_cases: bool) -> float:
    word, between = before[back], before[:back]
    if special_cases:
        if word == "never" and ("so" in between or "this" in between):
            return 1.25
        if word == "without" and "doubt" in between:
            return 1
        if word == "least" and not between and before[1:2] not in (["at"], ["very"]):
            return -0.74
    return -0.74 if _KINDS.get(word) == "negator" or "n't" in word else 1


def body(status: dict) -> str | None:
    return (
        (status["extended_tweet"] or {}).get("full_text")
        if status["truncated"]
        else status["text"]
    )


def hashtags(text: str | None) -> set[str]:
    return {hashtag.lower() for hashtag in re.findall(r"#\w+", text or "")}
