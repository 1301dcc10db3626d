from collections import Counter

import pytest

import corpus_pipeline
from moodline.llm.tables import SCHEMAS
from moodline.sources.folders import materialize
from tests.compare import to_records
from tests.llm.corpus import make_edge_case_documents, generate_text

QUESTION = generate_text("question", 14)


@pytest.fixture(scope="module")
def rows():
    texts = [(n, generate_text(n, 40)) for n in range(60)]
    texts += enumerate(
        [
            "1234 !!",
            texts[3][1],
            texts[4][1].replace("ka ", "KA\n"),
            f"Quiz: {QUESTION}",
        ],
        100,
    )
    texts += [
        (doc_id, text and text[:3000])
        for doc_id, text in make_edge_case_documents()[:-1]
    ]
    labelled_rows = [(*row, "en" if n % 3 else None) for n, row in enumerate(texts)]
    labelled_rows += [
        (n, generate_text(n, 40, ("eau", "qui", "gn", "ç")), "fr")
        for n in range(200, 220)
    ]
    return [
        (*row, ("a", "b", "c", None)[n % 4], None)
        for n, row in enumerate(labelled_rows)
    ]


def test_each_stage_makes_only_expected_changes(spark, documents, corpus_folder, rows):
    folder, docs_df = corpus_folder(benchmark=[(1, QUESTION)]), documents(
        rows, SCHEMAS["documents"]
    )
    input_dtypes = docs_df.dtypes
    id_counts_by_stage = [Counter(row[0] for row in rows)]
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        docs_df = materialize(stage(spark, docs_df, folder), name)
        id_counts_by_stage.append(
            Counter(row["doc_id"] for row in to_records(docs_df.select("doc_id")))
        )

    original, language_filtered, deduplicated, decontaminated, mixed, sharded = (
        id_counts_by_stage
    )
    assert original - language_filtered == Counter([100, 9001, 9002, 9003, None])
    assert language_filtered - deduplicated == Counter([101, 102, 9005, None])
    assert deduplicated - decontaminated == Counter([103])
    assert set(mixed) < set(decontaminated) and sharded == mixed
    words_by_source = Counter()
    for row in to_records(docs_df):
        words_by_source[row["source"]] += len(row["text"].split())
        assert 0 <= row["shard"] < 16
    observed_weights = {
        source: 13 * count / words_by_source.total()
        for source, count in words_by_source.items()
    }
    assert observed_weights == pytest.approx({"a": 5, "b": 2, "c": 1, None: 5}, abs=0.6)


def test_empty_corpus_produces_empty_output(spark, corpus_folder):
    result_df = corpus_pipeline.run(spark, corpus_folder())
    assert (
        result_df.columns
        == ["doc_id", "text", "lang", "source", "n_chars", "shard", "slot"]
        and result_df.isEmpty()
    )
