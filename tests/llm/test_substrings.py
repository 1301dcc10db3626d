import random
import re
from collections import Counter

import numpy as np
import pytest

from moodline.llm import substrings, suffixes
from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpus import apply_random_edits, make_edge_case_documents, generate_text


def reference_repeats(rows, length):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_doc_ids.setdefault(data[start : start + length], doc_id)
    for doc_id, data in encoded_docs:
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + length]] < doc_id
            ):
                duplicate_mask[start : start + length] = b"x" * length
        spans = tuple(match.span() for match in re.finditer(b"x+", duplicate_mask))
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )


def collect_repeats(docs_df, length, **kwargs):
    for row in to_records(
        substrings.find_repeats(docs_df, length, **kwargs).select(
            "doc_id", "spans", "kept"
        )
    ):
        yield row["doc_id"], tuple(
            (span["start"], span["stop"]) for span in row["spans"]
        ), row["kept"]


def test_repeats_match_brute_force_reference(documents):
    passage = generate_text("passage", 60)
    letters = "".join(random.Random(0).choices("abcdefgh", k=200))
    texts = [
        letters,
        f"<{letters[:49]}>",
        f"<{letters[50:100]}>",
        letters[:50] + letters[150:],
        letters[100:130],
        letters[130:160],
        "a" * 500,
        "a" * 60,
        "ab" * 300,
        "ba" * 30,
        generate_text("itself", 30) * 3,
        *(
            f"{generate_text(seed, 20)} {apply_random_edits(passage, seed, seed % 3)} {generate_text(-seed, 9)}"
            for seed in range(1, 40)
        ),
    ]
    rows = [
        *enumerate(texts),
        *make_edge_case_documents(),
        (9999, apply_random_edits(generate_text("long", 40_000), 1, 3)),
    ]
    assert Counter(collect_repeats(documents(rows), 50, block_bytes=3000)) == Counter(
        reference_repeats(rows, 50)
    )


@pytest.mark.parametrize("length", [5, 17])
def test_short_repeats_match_reference_on_low_entropy_text(documents, length):
    rng = random.Random(length)
    alphabet = "ab" if length > 8 else "abcde\x00"
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(150))))
        for doc_id in range(60)
    ]
    actual = collect_repeats(documents(rows), length, block_bytes=500, sort_rows=2000)
    assert Counter(actual) == Counter(reference_repeats(rows, length))


def test_excerpts_are_colocated_with_their_source_to_limit_shuffle(
    documents, monkeypatch
):
    sources = [generate_text(f"source {i}", 120) for i in range(40)]
    excerpts = [
        source[start : start + 100] for start in range(0, 320, 40) for source in sources
    ]
    rows = list(enumerate(sources + excerpts))
    shuffled_counts = []
    original_sort = suffixes._with_sorted_runs

    def sort_spy(blocks_df, *args):
        shuffled_counts.append(
            sum(count for (count,) in blocks_df.select("sent").collect())
        )
        return original_sort(blocks_df, *args)

    monkeypatch.setattr(suffixes, "_with_sorted_runs", sort_spy)
    assert Counter(collect_repeats(documents(rows), 50, block_bytes=8000)) == Counter(
        reference_repeats(rows, 50)
    )
    assert max(shuffled_counts) < sum(map(len, excerpts)) / 4


def test_spliced_texts_with_frequent_passages_and_null_or_duplicate_ids(documents):
    sources = [generate_text(f"source {i}", 60) for i in range(6)]
    rng = random.Random(1)

    def splice_excerpts() -> str:
        return "".join(
            rng.choice(sources)[rng.randrange(100) :][: rng.randrange(30, 90)]
            for _ in range(5)
        )

    rows = [
        *enumerate(sources, -3),
        *((rng.choice([None, -9, 0, 7, 7, 8]), splice_excerpts()) for _ in range(30)),
    ]
    rows += [
        *((doc_id, sources[0][20:140]) for doc_id in range(20, 50)),
        *rows[4:12],
        (7, None),
        (7, ""),
        (None, None),
    ]
    assert Counter(collect_repeats(documents(rows), 50, block_bytes=2000)) == Counter(
        reference_repeats(rows, 50)
    )


def test_ranges_with_different_home_values_merge_only_on_overlap(frame):
    ranges = [
        (1, 0, 5, 7),
        (1, 5, 9, 7),
        (1, 9, 12, 3),
        (1, 9, 12, 3),
        (1, 20, 30, 5),
        (1, 25, 35, 4),
    ]
    merged_df = substrings._merge_ranges(
        frame("doc_id bigint, start int, stop int, home bigint", ranges),
        ["doc_id"],
        "home",
    )
    assert to_sorted_tuples(merged_df.selectExpr("inline(spans)")) == [
        (0, 9, 7),
        (9, 12, 3),
        (20, 35, 4),
    ]


def test_removal_does_not_split_multibyte_characters(documents):
    # In UTF-8, 'é' and 'è' share their first byte; 'é' and '©' share their last.
    rows = [(1, "é-shared-é"), (2, "x©-shared-èy"), (3, None)]
    cleaned_df = substrings.remove_repeats(documents(rows), length=8)
    assert to_sorted_tuples(
        cleaned_df.filter("key = 'extra'").select("doc_id", "text")
    ) == [rows[0], (2, "xy"), (3, None)]


def test_prefix_doubling_stops_at_target_length():
    assert [step.known + step.offset for step in suffixes.doubling_rounds(50)] == [
        16,
        32,
        50,
    ]
    assert [step.known + step.offset for step in suffixes.doubling_rounds(32)] == [
        16,
        32,
    ]


def test_pairs_are_grouped_correctly_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(suffixes, "_pair_hashes", lambda left, right: left)
    order, is_group_start = suffixes._group_equal_pairs(
        np.array([1, 1, 1, 1]), np.array([5, 6, 5, 6])
    )
    assert (order.tolist(), is_group_start.tolist()) == (
        [0, 2, 1, 3],
        [True, False, True, False],
    )
