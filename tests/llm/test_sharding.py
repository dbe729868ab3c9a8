import zlib
from collections import Counter

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from xxhash import xxh64_intdigest

from lacuna.llm.sharding import SlotMap, assign_shards, rebalance, write_shards
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_text
from tests.support import to_sorted_pandas, collect_tuples

ROWS = [
    (doc_id, random_text(doc_id % 2900, 5 + doc_id % 2900 % 90))
    for doc_id in range(3000)
]


def assert_balanced_and_contiguous(assignments, num_shards: int) -> None:
    sizes = assignments.groupby("shard")["size"].sum()
    assert (
        list(sizes.index) == list(range(num_shards))
        and sizes.max() < 1.01 * sizes.min()
    )
    assert all(
        sorted(positions) == list(range(len(positions)))
        for _, positions in assignments.groupby("shard").position
    )


def test_rebalancing_saves_new_map_version_and_minimizes_data_movement(spark, tmp_path):
    docs = documents(spark, ROWS)
    map_dir = str(tmp_path / "map")
    assignment_dfs = (
        assign_shards(docs, map_dir, num_shards, copies_together=True)
        for num_shards in (8, 8, 9)
    )
    before, rerun, after = (to_sorted_pandas(df, "doc_id") for df in assignment_dfs)
    assert_balanced_and_contiguous(before, 8)
    assert_balanced_and_contiguous(after, 9)
    assert (
        before.equals(rerun)
        and {*before.map_version} == {1}
        and {*after.map_version} == {2}
    )
    assert (before.groupby("text_crc32").shard.nunique() == 1).all()
    assert (
        before["size"][before.shard != after.shard].sum()
        < 1.05 * before["size"].sum() / 9
    )

    first_map = SlotMap.load(spark, map_dir, 1)
    latest_map = SlotMap.load(spark, map_dir)
    assert {slot for slot, *_ in latest_map.moves_since(first_map)} == {
        *before.virtual_slot[before.shard != after.shard]
    }
    assert collect_tuples(
        write_shards(docs, first_map, str(tmp_path)).select("doc_id", "shard")
    ) == list(before.shard.items())
    with pytest.raises(Py4JJavaError, match="exists"):
        latest_map.save(spark, map_dir)


def test_shards_stay_balanced_when_duplicates_exceed_shard_size(
    spark, tmp_path, any_size
):
    docs = documents(
        spark,
        ROWS
        + [(doc_id, random_text(1, 50)) for doc_id in range(3000, 4500)]
        + [(7, None)] * 300,
    )
    assert_balanced_and_contiguous(
        to_sorted_pandas(assign_shards(docs, str(tmp_path), 8)), 8
    )


@pytest.mark.parametrize("together", [False, True])
def test_assignments_match_reference_hash_and_saved_slot_map(spark, tmp_path, together):
    rows = ROWS + [(doc_id, random_text(1, 50)) for doc_id in range(3000, 4500)]
    assignments = to_sorted_pandas(
        assign_shards(
            documents(spark, rows), str(tmp_path), 8, copies_together=together
        ),
        "doc_id",
    )
    shard_by_slot = SlotMap.load(spark, str(tmp_path)).shard_of
    expected = []
    for doc_id, text in rows:
        # Spark hashes columns in order, using each hash as the seed for the next. The initial seed is 42.
        row_hash = xxh64_intdigest(zlib.crc32(text.encode()).to_bytes(8, "little"), 42)
        row_hash = (
            row_hash
            if together
            else xxh64_intdigest(doc_id.to_bytes(8, "little"), row_hash)
        )
        expected.append(shard_by_slot[row_hash % len(shard_by_slot)])
    assert list(assignments.shard) == expected and len(set(expected[3000:])) == (
        1 if together else 8
    )


def test_removing_a_shard_reassigns_only_its_slots():
    weights = np.random.default_rng(0).integers(0, 1000, 4096)
    before = np.array(rebalance(SlotMap.even(8).shard_of, weights, 8))
    after = np.array(rebalance(before.tolist(), weights, 7))
    loads = np.bincount(after, weights)
    assert (
        ((before != after) == (before == 7)).all()
        and len(loads) == 7
        and np.ptp(loads) < 0.002 * loads.mean()
    )


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs, tmp_path):
    rows = assign_shards(odd_docs, str(tmp_path), 3).collect()
    texts = [(doc_id, (text or "").encode()) for doc_id, text in EDGE_CASE_ROWS]
    assert Counter(row[:3] for row in rows) == Counter(
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts
    )
    assert len({(row.shard, row.position) for row in rows}) == len(rows)
    assert assign_shards(no_docs, str(tmp_path), 3).count() == 0
