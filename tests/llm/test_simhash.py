import random
import re
from collections import Counter
from itertools import combinations

import pytest
from xxhash import xxh64_intdigest

from moodline.llm import simhash
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    apply_random_edits,
    lowered,
    make_edge_case_documents,
    generate_text,
)


def reference_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    shingles = [
        words[start : start + 3] for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def group_by_hamming_distance(fingerprints, max_distance):
    edges = (
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    )
    return find_connected_components(fingerprints, edges)


@pytest.fixture(scope="module")
def rows():
    edit_chain = [generate_text("chain", 300)]
    for step in range(40):
        edit_chain.append(apply_random_edits(edit_chain[-1], step, 1))
    texts = [
        *edit_chain[::-1],
        *[generate_text("copy", 50)] * 20,
        "One",
        "one",
        "one Two",
        "ONE\ttwo",
        "É",
        "é",
    ]
    return [
        *enumerate(texts + [generate_text(seed, 30) for seed in range(20)]),
        *make_edge_case_documents(),
    ]


@pytest.fixture(scope="module")
def expected(rows):
    fingerprints = [
        (doc_id, to_signed_int64(reference_fingerprint(text))) for doc_id, text in rows
    ]
    groups = group_by_hamming_distance({value for _, value in fingerprints}, 3)
    rows_with_id = [
        (doc_id, value) for doc_id, value in fingerprints if doc_id is not None
    ]
    return [
        (
            *row,
            min(
                (
                    other_id
                    for other_id, value in rows_with_id
                    if value in groups[row[1]]
                ),
                default=None,
            ),
        )
        for row in fingerprints
    ]


def test_groups_match_brute_force_comparison(documents, rows, expected):
    groups_df = simhash.near_duplicate_groups(documents(rows)).select(
        "doc_id", "fingerprint", "component_id"
    )
    assert Counter(to_sorted_tuples(groups_df)) == Counter(expected)
    fingerprint_by_id = {doc_id: value for doc_id, value, _ in expected}
    assert any(
        ((value ^ fingerprint_by_id[component_id]) % 2**64).bit_count() > 3
        for _, value, component_id in expected[:41]
    ), "a chain is linked"


def test_deduplication_keeps_one_unchanged_row_per_group(documents, rows, expected):
    docs_df = documents(rows)
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    # doc_id 9005 has two distinct texts, so it appears twice.
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [*{row[2] for row in expected}, 9005]
    )


@pytest.mark.parametrize(
    "distance, max_cell", [(3, 4096), (3, 60), (0, 4096), (6, 4096)]
)
def test_edges_connect_all_near_duplicates_even_in_split_cells(
    frame, distance, max_cell
):
    rng = random.Random(distance)

    def flip_random_bits(value, num_bits):
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    center = rng.getrandbits(64)
    random_values = [rng.getrandbits(64) for _ in range(150)]
    cluster = [flip_random_bits(center, rng.randint(2, 5)) for _ in range(400)]
    fingerprints = {
        to_signed_int64(value)
        for value in cluster
        + random_values
        + [flip_random_bits(v, distance + v % 2) for v in random_values]
    }
    edges = to_sorted_tuples(
        simhash.find_near_duplicate_edges(
            frame("fingerprint bigint", [(value,) for value in fingerprints]),
            distance,
            max_cell,
        )
    )
    assert find_connected_components(fingerprints, edges) == group_by_hamming_distance(
        fingerprints, distance
    )


def test_rejects_distance_unsupported_by_index(frame):
    with pytest.raises(ValueError):
        simhash.find_near_duplicate_edges(frame("fingerprint bigint", []), 7, 4096)
