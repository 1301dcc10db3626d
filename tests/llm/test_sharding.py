from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col

from moodline.llm import sharding
from tests.compare import to_sorted_tuples
from tests.llm.corpus import make_edge_case_documents, generate_text


@pytest.fixture(scope="module")
def ids(spark):
    return spark.range(20_000).toDF("doc_id")


def test_shard_sizes_are_proportional_to_weights(ids):
    counts = dict(
        to_sorted_tuples(
            ids.groupBy(sharding.shard_for_key(col("doc_id"), [1, 0, 3, 4])).count()
        )
    )
    assert counts == pytest.approx({0: 2500, 2: 7500, 3: 10_000}, rel=0.05)


def test_adding_shard_moves_records_only_to_new_shard(ids):
    move_counts = dict(
        to_sorted_tuples(
            sharding.find_shard_moves(ids, [1] * 16, [1] * 17)
            .groupBy("to_shard")
            .count()
        )
    )
    assert move_counts == pytest.approx({16: 20_000 / 17}, rel=0.1)


def test_thousands_of_shards_are_balanced_and_rebalance_minimally(ids):
    counts = dict(
        to_sorted_tuples(
            ids.groupBy(
                sharding.shard_for_key(col("doc_id"), [1] * 4000).alias("shard")
            ).count()
        )
    )
    assert (
        len(counts) > 3900
        and max(counts.values()) < 20
        and set(counts) <= set(range(4000))
    )
    moves = to_sorted_tuples(
        sharding.find_shard_moves(
            ids.filter("doc_id < 4000"), [1] * 4000, [1] * 5000
        ).select("to_shard")
    )
    assert len(moves) == pytest.approx(800, rel=0.1) and min(moves) >= (4000,)


def test_removing_shard_moves_only_its_records(ids):
    assert to_sorted_tuples(
        sharding.find_shard_moves(ids, [1, 1, 1], [1, 0, 1])
        .select("from_shard")
        .distinct()
    ) == [(1,)]


def test_slots_are_contiguous_and_deterministic(documents, tmp_path):
    rows = (
        [(n, generate_text(n, 3)) for n in range(200)]
        + [(5, "hot")] * 100
        + make_edge_case_documents()
    )
    sharded_df, reversed_sharded_df = (
        sharding.assign_shards(documents(input_rows), [1] * 4)
        for input_rows in (rows, rows[::-1])
    )
    assignments = to_sorted_tuples(
        sharded_df.select("shard", "slot", "doc_id", "text", "_turn")
    )
    assert assignments == to_sorted_tuples(
        reversed_sharded_df.select("shard", "slot", "doc_id", "text", "_turn")
    )
    assert Counter(row[2:] for row in assignments) == Counter(
        (*row, "extra") for row in rows
    )
    slots_by_shard = defaultdict(list)
    shards_by_doc_id = defaultdict(set)
    for shard, slot, doc_id, *_ in assignments:
        slots_by_shard[shard].append(slot)
        shards_by_doc_id[doc_id].add(shard)
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(len(shards) == 1 for shards in shards_by_doc_id.values())

    sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    slots_per_file = [
        pq.ParquetFile(path).read()["slot"].to_pylist()
        for path in tmp_path.glob("shards/shard=2/*.parquet")
    ]
    assert (
        all(slots == sorted(slots) for slots in slots_per_file)
        and sorted(sum(slots_per_file, [])) == slots_by_shard[2]
    )


@pytest.mark.parametrize("weights", [[], [0], [1, -1], [float("nan")]])
def test_rejects_invalid_weights(ids, weights):
    with pytest.raises(ValueError):
        sharding.assign_shards(ids, weights)
