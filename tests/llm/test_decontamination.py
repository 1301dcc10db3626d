import random
from collections import Counter

import pytest

from moodline.llm import decontamination
from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpus import make_edge_case_documents, reference_tokenize, generate_text

ITEM_SCHEMA = "item_id bigint, text string"
QUESTION = "How many legs have three spiders, two ants and one very old dog?"
ITEMS = [
    (10, QUESTION),
    (9, QUESTION),
    (9, QUESTION),
    (2, "Short item"),
    (3, generate_text("item", 30)),
    (4, "a b a b a b a b a b a"),
    (None, "nameless item"),
    (5, None),
    (6, " ?! "),
]


def reference_contamination_scan(doc_id, text):
    words = reference_tokenize(text)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, reference_tokenize(item_text))
        for item_id, item_text in ITEMS
        if reference_tokenize(item_text)
    ):
        width = min(10, len(item_words))
        ngrams = [
            item_words[start : start + width]
            for start in range(len(item_words) - width + 1)
        ]
        for start in (
            start
            for start in range(len(words))
            if words[start : start + width] in ngrams
        ):
            matched_positions.update(range(start, start + width))
            item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        tuple(sorted(str(item_id) for item_id in item_ids - {None})),
    )


@pytest.mark.parametrize(
    "max_broadcast_bytes", [decontamination.MAX_BROADCAST_BYTES, 0]
)
def test_contamination_matches_brute_force_scan(documents, max_broadcast_bytes):
    rng = random.Random(0)
    item_words = ITEMS[4][1].split()
    texts = [
        QUESTION.upper().replace(" ", " -\n"),
        " ".join(QUESTION.split()[:9]),
        "a SHORT_item, a shorter item, short ítem, short",
        "Nameless item",
        f"{generate_text(1, 20_000)} {QUESTION}",
        *(
            f"{generate_text(n, 5)} {' '.join(item_words[n : n + 8 + n % 5])} {generate_text(-n, 5)}"
            for n in range(1, 20)
        ),
        *(" ".join(rng.choices(["a b", "a b", "a b", "b"], k=20)) for _ in range(10)),
    ]
    rows = [
        *enumerate(texts),
        (0, texts[0]),
        (0, "short item"),
        (None, QUESTION),
        *make_edge_case_documents(),
    ]
    contamination_df = decontamination.find_contamination(
        documents(rows), documents(ITEMS, ITEM_SCHEMA), 10, max_broadcast_bytes
    )
    actual = [
        (row["doc_id"], row["n_words"], row["n_hit"], tuple(row["item_ids"]))
        for row in to_records(contamination_df)
    ]
    assert Counter(actual) == Counter(
        reference_contamination_scan(*row) for row in rows
    )


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(decontamination, "xxh3_64_intdigest", len)
    windows = decontamination.WindowSet([("1", b"red fox")], window=10)
    assert (
        windows.scan(b"big cat")["n_hit"],
        windows.scan(b"big red fox")["n_hit"],
    ) == (0, 2)


def test_removes_contaminated_documents_or_spans(documents, frame):
    docs_df = documents(
        [(1, f"Été: {QUESTION} Été, short item."), (2, "Clean."), (3, None)]
    )
    benchmark_df = frame(ITEM_SCHEMA, ITEMS)
    filtered_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert filtered_df.dtypes == docs_df.dtypes and to_sorted_tuples(
        filtered_df.select("doc_id", "spans")
    ) == [(2, "extra"), (3, "extra")]
    cleaned_df = decontamination.cut_contaminated_spans(docs_df, benchmark_df)
    assert to_sorted_tuples(cleaned_df.select("doc_id", "text")) == [
        (1, "Été: ? Été, ."),
        (2, "Clean."),
        (3, None),
    ]


def test_empty_benchmark_drops_no_documents(documents, frame):
    assert (
        decontamination.drop_contaminated(
            documents([(1, QUESTION)]), frame(ITEM_SCHEMA, [])
        ).count()
        == 1
    )
