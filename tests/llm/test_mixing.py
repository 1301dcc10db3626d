from collections import Counter, defaultdict

import pytest

from moodline.llm import mixing
from tests.compare import to_records, to_sorted_tuples
from tests.llm.corpus import DOCUMENT_SCHEMA, make_edge_case_documents, generate_text

SOURCED_DOCUMENT_SCHEMA = f"{DOCUMENT_SCHEMA}, source string"
BLOCK_SIZE = 16
WEIGHTS = {"B": 5, "a": 2, "hot": 1, "small": 5, "wordless": 2, "é": 1, None: 5}


def reference_mix_targets(sizes, weights, max_epochs=3):
    targets, uncapped_sources = {}, set(sizes)
    while True:
        words_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            weights[source] for source in uncapped_sources
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if words_per_weight * weights[source] > max_epochs * sizes[source]
        }
        if not capped_sources:
            return targets | {
                source: words_per_weight * weights[source]
                for source in uncapped_sources
            }
        targets |= {source: max_epochs * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources


@pytest.fixture(scope="module")
def rows():
    sources = (
        ["hot"] * 80
        + ["B"] * 22
        + ["a"] * 30
        + ["é"] * 25
        + ["small"] * 2
        + [None] * 20
    )
    edge_case_rows = [
        (doc_id, text and text[:4000], None)
        for doc_id, text in make_edge_case_documents()
    ]
    return (
        [(n, generate_text(n, 5 + n % 40), source) for n, source in enumerate(sources)]
        + edge_case_rows
        + [(500, " ", "wordless")]
    )


@pytest.fixture(scope="module")
def docs(documents, rows):
    return documents(rows, SOURCED_DOCUMENT_SCHEMA)


@pytest.fixture(scope="module")
def mix(docs):
    return mixing.mix_sources(
        docs, mixing.cyclic_weights(docs, (5, 2, 1)), block_words=BLOCK_SIZE
    )


@pytest.fixture(scope="module")
def used(mix):
    return to_records(mix.documents)


@pytest.fixture(scope="module")
def pieces(mix):
    return sorted(
        to_records(mix.pieces), key=lambda piece: (piece["slot"], piece["at"])
    )


def test_each_source_meets_its_capped_target(rows, used):
    doc_sizes = [
        (doc_id, len((text or "").encode().split()), source)
        for doc_id, text, source in rows
    ]
    assert Counter(
        (row["doc_id"], row["size"], row["source"]) for row in used
    ) == Counter(doc_sizes)
    source_sizes = {
        source: sum(size for _, size, doc_source in doc_sizes if doc_source == source)
        for source in WEIGHTS
    }
    for source, target in reference_mix_targets(source_sizes, WEIGHTS).items():
        source_rows = [row for row in used if row["source"] == source]
        assert all(
            row["target"] == pytest.approx(target)
            and row["source_size"] == source_sizes[source]
            for row in source_rows
        )
        assert abs(sum(row["taken"] for row in source_rows) - target) <= 0.5
    assert all(0 <= row["taken"] <= 3 * row["size"] for row in used)
    assert all(
        row["taken"] == 3 * row["size"] for row in used if row["source"] == "small"
    )


def test_blocks_are_full_except_last_per_source(pieces):
    block_sizes = defaultdict(Counter)
    for piece in pieces:
        assert piece["at"] == block_sizes[piece["source"]][piece["slot"]]
        block_sizes[piece["source"]][piece["slot"]] += piece["words"]
    assert all(
        set(list(sizes.values())[:-1]) <= {BLOCK_SIZE} for sizes in block_sizes.values()
    )


def test_every_schedule_prefix_preserves_source_proportions(pieces):
    schedule = list({piece["slot"]: piece["source"] for piece in pieces}.values())
    for source, total in Counter(schedule).items():
        assert (
            max(
                abs(schedule[:stop].count(source) - total * stop / len(schedule))
                for stop in range(len(schedule))
            )
            < 3
        )


def test_mix_is_independent_of_row_order(frame, rows, mix):
    weights_df = frame("source string, weight int", WEIGHTS.items())
    reversed_input_mix = mixing.mix_sources(
        frame(SOURCED_DOCUMENT_SCHEMA, rows[::-1]), weights_df, block_words=BLOCK_SIZE
    )
    assert Counter(reversed_input_mix.pieces.collect()) == Counter(mix.pieces.collect())


def test_mixed_documents_repeat_by_rounded_epoch_count(docs, mix, used):
    mixed_df = mixing.mixed_documents(docs, mix)
    assert mixed_df.dtypes == docs.dtypes
    expected_ids = [
        row["doc_id"]
        for row in used
        if row["size"]
        for _ in range(int(row["taken"] / row["size"] + 0.5))
    ]
    assert Counter(
        doc_id for (doc_id,) in to_sorted_tuples(mixed_df.select("doc_id"))
    ) == Counter(expected_ids)


def test_blocks_contain_scheduled_words_in_order(rows, docs, mix, pieces):
    blocks = to_records(mixing.mixed_blocks(docs, mix))
    segments = [
        (block["slot"], *segment)
        for block in blocks
        for segment in zip(block["doc_ids"], block["texts"])
    ]
    actual = [
        (slot, doc_id, len(text.encode().split())) for slot, doc_id, text in segments
    ]
    assert actual == [
        (piece["slot"], piece["doc_id"], piece["words"]) for piece in pieces
    ]
    assert all(
        block["words"] == len(" ".join(block["texts"]).encode().split())
        for block in blocks
    )

    reassembled_texts = defaultdict(str)
    for piece, (*_, text) in zip(pieces, segments):
        reassembled_texts[
            piece["source"], piece["epoch"], piece["offset"], piece["doc_id"]
        ] += text
    truncated_sources = [
        source
        for (source, *_, doc_id), text in reassembled_texts.items()
        if (doc_id, text, source) not in rows
    ]
    assert len(truncated_sources) == len(
        set(truncated_sources)
    ), "only the last document of a source is cut short"


def test_blocks_preserve_whitespace_and_handle_empty_input(frame):
    docs_df = frame(
        SOURCED_DOCUMENT_SCHEMA, [(1, " one\ttwo\n\nthree ", "a"), (2, None, "a")]
    )
    weights_df = frame("source string, weight int", [("a", 1)])
    blocks_df = mixing.mixed_blocks(
        docs_df, mixing.mix_sources(docs_df, weights_df, budget=2, block_words=2)
    )
    expected_texts = [[" one\ttwo\n\n"], ["three ", " one\t"], ["two\n\nthree "]]
    assert [block["texts"] for block in to_records(blocks_df)] == expected_texts
    assert mixing.mixed_blocks(
        docs_df.limit(0), mixing.mix_sources(docs_df.limit(0), weights_df)
    ).isEmpty()


def test_texts_are_shuffled_only_once(spark, docs, mix):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = (
            mixing.mixed_documents(docs, mix)
            ._jdf.queryExecution()
            .executedPlan()
            .toString()
        )
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan and "Exchange" not in plan.partition("Window")[0]


def test_source_without_weight_is_not_sampled_even_when_others_are_capped(frame):
    docs_df = frame(
        SOURCED_DOCUMENT_SCHEMA, [(1, "one two", "a"), (2, generate_text(2, 50), "b")]
    )
    mix = mixing.mix_sources(
        docs_df, frame("source string, weight double", [("a", 1.0)]), max_epochs=2.5
    )
    assert to_sorted_tuples(mix.documents.select("doc_id", "target", "taken")) == [
        (1, 5.0, 5),
        (2, 0.0, 0),
    ]
