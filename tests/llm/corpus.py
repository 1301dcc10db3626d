"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"

# Names that the operators use for output or intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "_key",
    "_found",
    "_record",
    "_place",
    "_run",
    "_turn",
    "_rank",
    "_met",
    "row",
    "size",
    "Score",
    "spans",
    "fingerprint",
    "words",
    "label",
    "slot",
    "block",
    "document",
    "start",
    "dotted.name",
)


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


def generate_text(
    seed,
    num_words: int,
    syllables=("ka", "lo", "mi", "ne", "pu", "ré", "ti", "zo", "ßa", "vu"),
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def apply_random_edits(text: str, seed, num_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng.random(), 1)
    return " ".join(words)


def make_edge_case_documents() -> list[tuple]:
    """Return documents covering null, blank and long texts, duplicate rows, and null, negative or duplicate IDs."""
    duplicate_row = (9005, generate_text("twice", 40))
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, generate_text("long", 40_000)),
        duplicate_row,
        duplicate_row,
        (9005, generate_text("same id", 40)),
        (None, generate_text("no id", 40)),
        (None, duplicate_row[1]),
        (None, None),
        (-7, "ÀB İ \x00 \U0001f600 KK ΟΔΟΣ 12,5 \x1c"),
    ]
