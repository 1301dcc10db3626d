from concurrent.futures import ThreadPoolExecutor
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from moodline.llm import queries, queries_sql
from moodline.llm.__main__ import main
from moodline.llm.tables import SCHEMAS
from tests.compare import assert_same_rows, to_records, run_sql

EXPECTED_SCHEMAS = {
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.nearest_embeddings: "query_id:bigint,rank:int,vec_id:bigint,score:bigint",
    queries.repeated_substrings: "doc_id:bigint,n_bytes:bigint,n_removed:bigint,n_spans:bigint,kept_sha256:string",
    queries.source_mix: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint,source:string",
    queries.license_labels: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,base_labels:string,"
        "labels:string,score:double"
    ),
    queries.predicted_languages: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.rendezvous_shards: (
        "doc_id:bigint,size:bigint,text_crc32:bigint,law:string,shard:int,slot:bigint,grown_shard:int"
    ),
    queries.pseudonymized_texts: "doc_id:bigint,text:string,n_replaced:bigint,kinds:string",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.benchmark_overlap: (
        "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string,contaminated:boolean"
    ),
}
JVM_ONLY_QUERIES = (
    queries.source_mix,
    queries.license_labels,
    queries.rendezvous_shards,
    queries.pseudonymized_texts,
)


def table(folder, name):
    columns = [column.split()[0] for column in SCHEMAS[name].split(", ")]
    return [
        tuple(row.values())
        for row in pq.read_table(
            f"{folder}/{name}.parquet", columns=columns
        ).to_pylist()
    ]


def held_out(doc_id):
    return crc32(str(doc_id).encode()) % 4 == 2


@pytest.fixture(scope="module")
def on_empty_tables(spark, corpus_folder):
    folder = corpus_folder()
    with ThreadPoolExecutor(max_workers=4) as pool:
        yield {query: pool.submit(query, spark, folder) for query in EXPECTED_SCHEMAS}


@pytest.mark.parametrize("query", EXPECTED_SCHEMAS, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows_with_expected_schema(on_empty_tables, query):
    result_df = on_empty_tables[query].result()
    assert (
        result_df.schema.simpleString() == f"struct<{EXPECTED_SCHEMAS[query]}>"
        and to_records(result_df) == []
    )


@pytest.mark.parametrize("query", JVM_ONLY_QUERIES, ids=lambda query: query.__name__)
def test_query_plan_has_no_python_operators(on_empty_tables, query):
    plan = on_empty_tables[query].result()._jdf.queryExecution().sparkPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.repeated_substrings, queries_sql.REPEATED_SUBSTRINGS),
    ],
    ids=["nearest_embeddings", "benchmark_overlap", "repeated_substrings"],
)
def test_query_matches_reference_sql(spark, medium_data, query, statement):
    assert_same_rows(
        query(spark, medium_data), run_sql(statement, medium_data, SCHEMAS)
    )


def test_query_runs_from_cli(spark, corpus_folder, tmp_path):
    folder = corpus_folder(documents=[(7, "é"), (7, None)])
    main(
        ["rendezvous_shards", "--input", folder, "--output", str(tmp_path / "saved")],
        spark,
    )
    output = pq.read_table(tmp_path / "saved").sort_by("size").to_pydict()
    assert (output["size"], output["text_crc32"], sorted(output["slot"])) == (
        [1, 3],
        [0, crc32("é".encode())],
        [0, 1],
    )


def test_language_predictions_are_accurate_despite_corrupted_holdout_labels(
    spark, medium_data, corpus_folder
):
    docs = table(medium_data, "documents")
    mislabelled_docs = [
        (doc_id, text, "xx" if held_out(doc_id) else lang)
        for doc_id, text, lang, *_ in docs
    ]
    predictions = {
        row["doc_id"]: row
        for row in to_records(
            queries.predicted_languages(
                spark, corpus_folder(documents=mislabelled_docs)
            )
        )
    }
    assert all(
        row["held_out"] == held_out(doc_id) and row["lang_pred"] != "xx"
        for doc_id, row in predictions.items()
    )
    is_correct = [
        predictions[doc_id]["lang_pred"] == lang
        for doc_id, _, lang, *_ in docs
        if held_out(doc_id)
    ]
    assert sum(is_correct) >= 0.98 * len(is_correct)


def test_toxicity_meets_f1_threshold_despite_flipped_holdout_labels(
    spark, medium_data, corpus_folder
):
    labels = dict(table(medium_data, "labels"))
    corrupted_labels = [
        (doc_id, toxic ^ held_out(doc_id)) for doc_id, toxic in labels.items()
    ]
    folder = corpus_folder(
        documents=table(medium_data, "documents"), labels=corrupted_labels
    )
    predictions = {
        row["doc_id"]: row["predicted"]
        for row in to_records(queries.toxicity_scores(spark, folder))
    }
    outcomes = [
        (toxic, predictions[doc_id])
        for doc_id, toxic in labels.items()
        if held_out(doc_id)
    ]
    assert 2 * outcomes.count((1, 1)) / sum(map(sum, outcomes)) >= 0.7
